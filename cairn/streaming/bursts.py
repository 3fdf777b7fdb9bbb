"""Alerts for hashtags that suddenly appear far more often than usual, over a stream of posts.

Tags are counted per calendar minute in Spark's state store, which also passes over copies of a post. When the watermark
closes minutes, their counts are compared with those of the half hour before. That half hour is kept as a small table of
its own, so a batch never reads older counts. Each step writes once per batch, so that a batch which runs again after
a stop neither loses nor repeats an alert.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.functions.text import hashtags
from cairn.streaming.hashtags import on_time
from cairn.streaming.sinks import BatchFolders

log = logging.getLogger(__name__)

BEFORE = 30
ALERT_SCHEMA = "minute_start timestamp, tag string, n bigint, usual double, score double"


def minute_counts(posts: DataFrame, late_after: str = "60 seconds", watermark: str = "120 seconds") -> DataFrame:
    """Occurrences per minute and tag, and under a null tag the minute's posts; for batch and streaming DataFrames.

    Posts that arrive more than ``late_after`` after their time are ignored; those with the same post_id count once.
    """
    posts = on_time(posts, late_after)
    if posts.isStreaming:
        posts = posts.withWatermark("ts", watermark)
    posts = posts.dropDuplicates(["post_id", "ts"])
    tags = posts.select("ts", F.explode(F.array_prepend(hashtags(F.col("text")), F.lit(None))).alias("tag"))
    counts = tags.groupBy(F.window("ts", "1 minute").alias("w"), "tag").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("minute_start"), "tag", "n")


def find_bursts(counts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Minutes and tags of ``counts`` whose score is above ``threshold``.

    usual is the tag's mean count over the 30 minutes before, and the score (n - usual) / sqrt(usual + 1). The 30
    minutes from the earliest one in ``counts`` on give no alert.
    """
    minute = F.unix_seconds("minute_start") / 60
    before = Window.partitionBy("tag").orderBy(minute.cast("bigint")).rangeBetween(-BEFORE, -1)
    usual = F.coalesce(F.sum("n").over(before), F.lit(0)) / BEFORE
    scored = counts.where("tag is not null").withColumn("usual", usual).withColumn(
        "score", (F.col("n") - F.col("usual")) / F.sqrt(F.col("usual") + 1)).where(F.col("score") > threshold)
    start = counts.agg((F.min("minute_start") + F.expr(f"INTERVAL {BEFORE} MINUTES")).alias("start"))
    return scored.join(F.broadcast(start), F.col("minute_start") >= F.col("start")).drop("start")  # a single row


def _folders(root: str) -> tuple[BatchFolders, BatchFolders, BatchFolders]:
    return BatchFolders(f"{root}/closed"), BatchFolders(f"{root}/recent"), BatchFolders(f"{root}/alerts")


def _since(counts: DataFrame, newest) -> DataFrame:
    """The counts that minutes after ``newest`` are compared with, and the post count of the earliest minute of all."""
    first = counts.agg(F.min("minute_start")).first()[0]
    recent = F.col("minute_start") > F.lit(newest) - F.expr(f"INTERVAL {BEFORE} MINUTES")
    return counts.where(recent | (F.col("tag").isNull() & (F.col("minute_start") == F.lit(first))))


def run_alerts(counts: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the stream over ``minute_counts``: each batch stores the alerts of the minutes it closes under ``root``."""
    closed, recent, alerts = _folders(root)

    def compare(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        closed.write(batch, batch_id)
        new = closed.read_batch(spark, batch_id)
        oldest, newest = new.agg(F.min("minute_start"), F.max("minute_start")).first()
        if newest is None:
            return
        earlier = recent.latest_before(spark, batch_id)
        known = new if earlier is None else new.unionByName(earlier)
        if alerts.write(find_bursts(known).where(F.col("minute_start") >= F.lit(oldest)), batch_id):
            log.info("batch %d: %d bursts", batch_id, alerts.read_batch(spark, batch_id).count())
        recent.write(_since(known, newest), batch_id)

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(compare)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return _folders(root)[2].read_all(spark, ALERT_SCHEMA)


def alerts_of_open_minutes(posts: DataFrame, root: str) -> DataFrame:
    """Alerts for the minutes that a bounded replay of the stored ``posts`` left open."""
    recent = _folders(root)[1].latest(posts.sparkSession)
    if recent is None:
        return find_bursts(minute_counts(posts))
    last = F.lit(recent.agg(F.max("minute_start")).first()[0])
    rest = minute_counts(posts.where(F.col("ts") > last)).where(F.col("minute_start") > last)
    return find_bursts(rest.unionByName(recent)).where(F.col("minute_start") > last)
