"""Listening statistics and the track ranking.

Input is the typed listens table (``sources.logs.read_listens``):
``user_id, track_id, local_plays, radio_plays, skips``, one row per log line.
``plays`` means ``local_plays + radio_plays``. All sums are 64-bit. Every
aggregate per track is decomposable, so Spark combines map-side before the
shuffle and a hot track costs one partial row per task, not its raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import global_rank, keyed_rank, top_k

KEYS = ["user_id", "track_id"]
COUNTERS = ["local_plays", "radio_plays", "skips"]


def _plays() -> Column:
    return F.col("local_plays") + F.col("radio_plays")


def gathered(listens: DataFrame, *keys: str) -> DataFrame:
    """The lines dealt by ``keys`` before they are summed.

    Few lines share a pair, so summing them where they are read would save little and hold nearly all lines
    of a file split in memory; here memory falls with the number of shuffle partitions, which is fixed because
    adaptive execution would join them again by their compressed size.
    """
    return listens.repartition(int(listens.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def merge_listens(listens: DataFrame) -> DataFrame:
    """One row per (user_id, track_id) with each counter summed; the two ids stay separate keys."""
    return listens.groupBy(*KEYS).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def track_play_records(listens: DataFrame) -> DataFrame:
    """Per track, the number of lines with at least one play; never-played tracks are absent."""
    return listens.where(_plays() > 0).groupBy("track_id").agg(F.count(F.lit(1)).alias("play_records"))


def track_totals(listens: DataFrame) -> DataFrame:
    """Per track, total plays and total skips over all its lines, unfiltered."""
    return listens.groupBy("track_id").agg(
        F.sum(_plays()).cast("bigint").alias("plays"), F.sum("skips").cast("bigint").alias("skips")
    )


def merge_track_stats(listens: DataFrame) -> DataFrame:
    """Play records, plays and skips per track in one aggregation (a track missing a side gets 0)."""
    return listens.groupBy("track_id").agg(
        F.count_if(_plays() > 0).cast("bigint").alias("play_records"),
        F.sum(_plays()).cast("bigint").alias("plays"),
        F.sum("skips").cast("bigint").alias("skips"),
    )


def merge_keyed_results(play_records: DataFrame, totals: DataFrame) -> DataFrame:
    """Reduce-side full outer merge of two per-track results read back from text.

    Both inputs are stacked with missing columns as 0 and summed per track, so a
    key repeated on one side is added, never multiplied, and one shuffle does it.
    """
    stacked = play_records.unionByName(totals, allowMissingColumns=True).fillna(0)
    return stacked.groupBy("track_id").agg(
        F.sum("play_records").cast("bigint").alias("play_records"),
        F.sum("plays").cast("bigint").alias("plays"),
        F.sum("skips").cast("bigint").alias("skips"),
    )


def track_listeners(listens: DataFrame) -> DataFrame:
    """Per track, the exact number of distinct users whose merged plays are positive (0 kept)."""
    merged = merge_listens(gathered(listens, *KEYS))
    return merged.groupBy("track_id").agg(F.count_if(_plays() > 0).cast("bigint").alias("listeners"))


def track_scores(listens: DataFrame) -> DataFrame:
    """Per track, the sum of local + radio - skips over its lines; may be negative."""
    return listens.groupBy("track_id").agg(
        F.sum(_plays() - F.col("skips")).cast("bigint").alias("score")
    )


def _track_summary(listens: DataFrame) -> DataFrame:
    """All per-track measures from one pass: merge pairs, then one aggregate per track.

    ``pair_records`` carries the per-line play count through the pair merge, so
    play records need no second scan or join.
    """
    pairs = gathered(listens, *KEYS).groupBy(*KEYS).agg(
        *[F.sum(c).alias(c) for c in COUNTERS],
        F.count_if(_plays() > 0).alias("pair_records"),
    )
    return pairs.groupBy("track_id").agg(
        F.count_if(_plays() > 0).cast("bigint").alias("listeners"),
        F.sum(_plays() - F.col("skips")).cast("bigint").alias("score"),
        F.sum("pair_records").cast("bigint").alias("play_records"),
        F.sum(_plays()).cast("bigint").alias("plays"),
        F.sum("skips").cast("bigint").alias("skips"),
    )


def rank_order() -> list[Column]:
    """Listeners descending, score descending, then track id ascending by code point."""
    return [F.col("listeners").desc(), F.col("score").desc(), F.col("track_id").asc()]


def hit_parade(listens: DataFrame) -> DataFrame:
    """Every track ranked by listeners desc, score desc, then track id as text (code-point order)."""
    summary = _track_summary(listens).select("track_id", "listeners", "score")
    ranked = global_rank(summary, rank_order())
    return ranked.select("rank", "track_id", "listeners", "score")


def hit_parade_top_k(listens: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` tracks of the ranking; each task keeps only its own best ``k``."""
    summary = _track_summary(listens).select("track_id", "listeners", "score")
    return top_k(summary, rank_order(), k).select("rank", "track_id", "listeners", "score")


def track_report(listens: DataFrame) -> DataFrame:
    """Ranking position, listeners and score next to play records, plays and skips, per track."""
    ranked = global_rank(_track_summary(listens), rank_order())
    return ranked.select("rank", "track_id", "listeners", "score", "play_records", "plays", "skips")


def hit_parade_by_file(listens: DataFrame) -> DataFrame:
    """The track ranking computed inside every listen file on its own lines only.

    Listeners and score are measured per file (a user counts for a track when
    their merged plays of it in that file are positive). The ranking order is
    folded into one struct, with both measures bit-inverted (``~x`` reverses
    the order and never overflows), so one file with most of the log still
    ranks over many tasks.
    """
    pairs = gathered(listens, "file_name", *KEYS).groupBy("file_name", *KEYS).agg(*[F.sum(c).alias(c) for c in COUNTERS])
    per_track = pairs.groupBy("file_name", "track_id").agg(
        F.count_if(_plays() > 0).cast("bigint").alias("listeners"),
        F.sum(_plays() - F.col("skips")).cast("bigint").alias("score"),
    )
    keyed = per_track.withColumn(
        "__order", F.struct(F.bitwise_not("listeners").alias("l"), F.bitwise_not("score").alias("s"), "track_id"))
    ranked = keyed_rank(keyed, ["file_name"], "__order", "rank")
    return ranked.select("file_name", "rank", "track_id", "listeners", "score")


def upsert_counters(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The counter table after adding one batch of listens: new pairs inserted, known pairs added to."""
    incoming = merge_listens(batch)
    if stored is None:
        return incoming
    return merge_listens(stored.select(*KEYS, *COUNTERS).unionByName(incoming))
