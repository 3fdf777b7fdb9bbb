"""Trending hashtags over a stream of posts ``(post_id, ts, received_at, text)``.

Windows are half-open and aligned to the Unix epoch. In event-time mode a post
is late, and ignored, when it arrives more than ``late_after`` after its
``ts``; the watermark trails by that bound plus a margin, so no post that
counts is ever dropped by the watermark, and each window is emitted once, when
the watermark passes its end. Counting happens in Spark's state store; the
per-window top ten is taken in ``foreachBatch`` over the windows just closed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import hashtags
from cairn.streaming.sinks import BatchFolders

log = logging.getLogger(__name__)

COUNT_SCHEMA = "window_start timestamp, window_end timestamp, tag string, n bigint"
TOP_SCHEMA = "window_start timestamp, window_end timestamp, rank int, tag string, n bigint"


def on_time(posts: DataFrame, late_after: str = "60 seconds") -> DataFrame:
    """Posts that arrived at most ``late_after`` after their event time."""
    return posts.where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {late_after}"))


def tag_window_counts(posts: DataFrame, length: str, slide: str | None = None, time_col: str = "ts",
                      late_after: str | None = "60 seconds", watermark: str | None = "120 seconds") -> DataFrame:
    """Occurrences per (window, tag). Works on batch and streaming DataFrames alike.

    ``time_col='received_at'`` with ``late_after=None`` windows by arrival
    time, where nothing is late.
    """
    rows = on_time(posts, late_after) if late_after else posts
    if watermark and posts.isStreaming:
        rows = rows.withWatermark(time_col, watermark)
    tags = rows.select(F.col(time_col).alias("__t"), F.explode(hashtags(F.col("text"))).alias("tag"))
    window = F.window("__t", length, slide) if slide else F.window("__t", length)
    counts = tags.groupBy(window.alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "tag", "n")


def top_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k per window by count descending, then tag by code point.

    Spark applies the rank limit inside each task before the shuffle
    (``WindowGroupLimit``), so a window with very many tags is cut early.
    """
    order = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("window_start", "window_end", "rank", "tag", "n")


def run_window_counts(counts: DataFrame, sink: str, checkpoint: str, top_k: int | None = None,
                      echo: bool = False, available_now: bool = True, processing_time: str | None = None):
    """Start the windowed count in append mode; every batch writes the windows it closes
    (their full counts, or their top ``top_k``) to ``sink`` exactly once."""
    folders = BatchFolders(sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = top_per_window(batch, top_k) if top_k else batch
        if folders.write(out, batch_id) and echo:
            out.orderBy("window_start", *(["rank"] if top_k else ["tag"])).show(truncate=False)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 second")
    return writer.start()


def flush_open_windows(batch_posts: DataFrame, emitted: DataFrame, length: str, slide: str | None = None,
                       time_col: str = "ts", late_after: str | None = "60 seconds") -> DataFrame:
    """Counts of the windows a bounded replay left open, computed from the stored posts.

    The watermark closes windows in end order, so every window ending at or
    before the last emitted end has been emitted already; only posts recent
    enough to fall in a later window are read again.
    """
    last = emitted.agg(F.max("window_end")).first()[0]
    rows = batch_posts
    if last is not None:
        rows = rows.where(F.col(time_col) >= F.lit(last) - F.expr(f"INTERVAL {length}"))
    counts = tag_window_counts(rows, length, slide, time_col, late_after, watermark=None)
    return counts if last is None else counts.where(F.col("window_end") > F.lit(last))
