"""Queries over the listening log (table ``listen_lines``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators import listening as ops
from cairn.operators import recommend
from cairn.sources import logs, text
from cairn.session import read_lines, read_table, scratch_path
from cairn.streaming.merged import runs_of

log = logging.getLogger("cairn")


def listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_listens(read_lines(spark, data_dir, "listen_lines"))


def read_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listens stored apart from rejected lines in a new folder, read back."""
    parsed = logs.parse_listen_lines(read_lines(spark, data_dir, "listen_lines"))
    return logs.store_parsed(parsed, logs.LISTEN_COLUMNS, scratch_path(spark, "listens"))


def track_play_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_play_records(listens(spark, data_dir))


def track_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_totals(listens(spark, data_dir))


def merge_track_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merge_track_stats(listens(spark, data_dir))


def merge_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.merge_listens(ops.gathered(listens(spark, data_dir), *ops.KEYS))


def track_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_listeners(listens(spark, data_dir))


def track_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_scores(listens(spark, data_dir))


def hit_parade(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hit_parade(listens(spark, data_dir))


def hit_parade_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hit_parade_by_file(listens(spark, data_dir))


def hit_parade_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.hit_parade_top_k(listens(spark, data_dir), k)


def track_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.track_report(listens(spark, data_dir))


def write_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-track totals written as key-sorted text, twice into the same new folder (the second
    write replaces the first), then read back in file order with line numbers."""
    totals = ops.track_totals(listens(spark, data_dir))
    target = scratch_path(spark, "track-totals-text")
    text.write_keyed_text(totals, "track_id", ["plays", "skips"], target)
    text.write_keyed_text(totals, "track_id", ["plays", "skips"], target, mode="overwrite")
    return text.read_text_numbered(spark, target).select("line_no", F.col("value").alias("text"))


def read_keyed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = ops.track_totals(listens(spark, data_dir))
    target = text.write_keyed_text(totals, "track_id", ["plays", "skips"], scratch_path(spark, "keyed"))
    return text.read_keyed_text(spark, target)


_STORED_COUNTERS = ", ".join([f"{k} string" for k in ops.KEYS] + [f"{c} bigint" for c in ops.COUNTERS])


def store_counter_batches(listens: DataFrame, table_root: str, parts: int = 16, fanout: int = 8) -> DataFrame:
    """Apply the listen files in name order to a counter table under the new folder ``table_root``, one batch per file.

    One pass over the log merges each file's lines per (user, track) pair; a batch holds only the pairs of its
    file, in at most ``parts`` part files. Every ``fanout`` batches are then merged into a larger one, and those in
    turn, so the snapshot after any batch is the sum of few folders (see ``runs_of``) and nothing stored is ever
    rewritten. Returns the table after the last batch.
    """
    spark = listens.sparkSession
    sums = [F.sum(c).cast("bigint").alias(c) for c in ops.COUNTERS]
    share = F.pmod(F.xxhash64(*ops.KEYS), F.lit(parts))
    # The prefix keeps folder names from being read back as numbers or dates, and an empty name from a missing one.
    named = F.coalesce(F.concat(F.lit("f"), "file_name"), F.lit("none"))
    per_file = listens.groupBy("file_name", *ops.KEYS).agg(*sums).withColumn("file", named).drop("file_name")
    per_file.repartition("file", share).write.partitionBy("file").parquet(f"{table_root}/level=0")
    stored = spark.read.schema(f"{_STORED_COUNTERS}, file string").parquet(f"{table_root}/level=0")
    # One row per file, so a single task can number them.
    batch = F.row_number().over(Window.orderBy("file")).cast("bigint") - 1
    stored.select("file").distinct().withColumn("batch", batch).write.parquet(f"{table_root}/files")
    files = spark.read.parquet(f"{table_root}/files")
    level, runs = 0, files.count()
    below = stored.join(files, "file").withColumnRenamed("batch", "run")
    while runs >= fanout:
        level, runs = level + 1, runs // fanout
        merged = below.withColumn("run", F.floor(F.col("run") / fanout)).where(F.col("run") < runs).groupBy("run", *ops.KEYS).agg(*sums)
        merged.repartition("run", share).write.partitionBy("run").parquet(f"{table_root}/level={level}")
        below = spark.read.schema(f"{_STORED_COUNTERS}, run bigint").parquet(f"{table_root}/level={level}")
    return counters_after(spark, table_root, fanout=fanout)


def counters_after(spark: SparkSession, table_root: str, file_name: str | None = None, fanout: int = 8) -> DataFrame:
    """The snapshot of the counter table once the batches up to ``file_name`` (default: all) are applied.

    ``fanout`` must be the one that the table was stored with.
    """
    files = spark.read.parquet(f"{table_root}/files")
    batches = files.count() if file_name is None else files.where(F.col("file") <= "f" + file_name).count()
    levels: dict[int, list[int]] = {}
    for level, number in runs_of(batches, fanout):
        levels.setdefault(level, []).append(number)
    rows = spark.createDataFrame([], _STORED_COUNTERS)
    for level, numbers in levels.items():
        key, wanted = "run", numbers
        if not level:  # single batches are stored under the names of their files
            key, wanted = "file", [r.file for r in files.where(F.col("batch").isin(numbers)).collect()]
        kind = "bigint" if level else "string"
        run = spark.read.schema(f"{_STORED_COUNTERS}, {key} {kind}").parquet(f"{table_root}/level={level}")
        rows = rows.unionByName(run.where(F.col(key).isin(wanted)).drop(key))
    return ops.merge_listens(rows)


def upsert_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter table after one batch per listen file, starting from an empty table."""
    return store_counter_batches(listens(spark, data_dir), scratch_path(spark, "counters"))


def load_counters_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the counter table only if absent: a second load with other input (every counter
    reset to zero) changes nothing, and the stored table is returned."""
    target = scratch_path(spark, "counters-once")
    merged = ops.merge_listens(ops.gathered(listens(spark, data_dir), *ops.KEYS))
    text.materialize_if_absent(merged, target)
    zeroed = merged.select(*ops.KEYS, *[F.lit(0).cast("bigint").alias(c) for c in ops.COUNTERS])
    return text.materialize_if_absent(zeroed, target)


def counter_table_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two attempts to create the counter table at one new path, and what each one found.

    The first attempt creates it from the merged listen log. The second offers
    different content (every counter reset to zero) and must leave the stored table
    untouched. One row per attempt: whether it created the table and the
    number of stored rows after it.
    """
    target = scratch_path(spark, "counters-attempts")
    merged = ops.merge_listens(ops.gathered(listens(spark, data_dir), *ops.KEYS))
    zeroed = merged.select(*ops.KEYS, *[F.lit(0).cast("bigint").alias(c) for c in ops.COUNTERS])
    rows = []
    for attempt, content in enumerate([merged, zeroed], start=1):
        created = text.create_if_absent(content, target)
        rows.append((attempt, created, spark.read.parquet(target).count()))
    return spark.createDataFrame(rows, "attempt int, created boolean, stored_rows bigint")


def replicate_table(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """``listen_lines`` scaled to ``factor`` times its rows, written to a new folder and read back."""
    from cairn.operators.generate import replicate_table as replicate

    source = read_lines(spark, data_dir, "listen_lines")
    target = scratch_path(spark, "replicated")
    n = source.count()
    replicate(source, max(1, factor * n), target, source_rows=n)
    return spark.read.parquet(target).select("copy", "file_name", "line_no", "line")


def recommend_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten tracks for every user to hear next, learned from nine tenths of the plays.

    Every tenth line is held back. How many recommended tracks their users play there is logged next to
    the same count for the tracks that most users have played.
    """
    listened = listens(spark, data_dir).where(F.col("local_plays") + F.col("radio_plays") > 0)
    held_back = F.col("line_no") % 10 == 0
    target = scratch_path(spark, "plays")
    listened.groupBy("user_id", "track_id").agg(F.count_if(~held_back).alias("n"), F.max(held_back).alias("later")).write.parquet(target)
    pairs = spark.read.parquet(target)
    learned, later = pairs.where("n > 0"), pairs.where("later")
    if learned.isEmpty():
        return spark.createDataFrame([], "user_id string, rank int, track_id string, score double")
    recommended = recommend.best_unplayed(*recommend.learn_vectors(learned), learned, k)
    log.info("recommended tracks played in the held-back lines: %d; of those most users have played: %d",
             recommend.count_hits(recommended, later), recommend.count_hits(recommend.most_played(learned, k), later))
    return recommended


# -- Reference SQL (DuckDB dialect) over the raw table ``listen_lines`` --------

LISTENS_CTE = r"""
WITH cleaned AS (
  SELECT file_name, line_no, regexp_replace(line, '[ \t\r]+$', '') AS cl FROM listen_lines
), listens AS (
  SELECT file_name, line_no,
         split_part(cl, ' ', 1) AS user_id,
         split_part(cl, ' ', 2) AS track_id,
         TRY_CAST(split_part(cl, ' ', 3) AS BIGINT) AS local_plays,
         TRY_CAST(split_part(cl, ' ', 4) AS BIGINT) AS radio_plays,
         TRY_CAST(split_part(cl, ' ', 5) AS BIGINT) AS skips
  FROM cleaned
  WHERE regexp_full_match(cl, '[^ \t]+ [^ \t]+ [0-9]+ [0-9]+ [0-9]+')
    AND TRY_CAST(split_part(cl, ' ', 3) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(cl, ' ', 4) AS BIGINT) IS NOT NULL
    AND TRY_CAST(split_part(cl, ' ', 5) AS BIGINT) IS NOT NULL
), pairs AS (
  SELECT user_id, track_id,
         CAST(sum(local_plays) AS BIGINT) AS local_plays,
         CAST(sum(radio_plays) AS BIGINT) AS radio_plays,
         CAST(sum(skips) AS BIGINT) AS skips,
         CAST(count(*) FILTER (WHERE local_plays + radio_plays > 0) AS BIGINT) AS records
  FROM listens GROUP BY user_id, track_id
), tracks AS (
  SELECT track_id,
         CAST(count(*) FILTER (WHERE local_plays + radio_plays > 0) AS BIGINT) AS listeners,
         CAST(sum(local_plays + radio_plays - skips) AS BIGINT) AS score,
         CAST(sum(records) AS BIGINT) AS play_records,
         CAST(sum(local_plays + radio_plays) AS BIGINT) AS plays,
         CAST(sum(skips) AS BIGINT) AS skips
  FROM pairs GROUP BY track_id
)
"""

READ_LISTENS_SQL = LISTENS_CTE + "SELECT file_name, line_no, user_id, track_id, local_plays, radio_plays, skips FROM listens"

MERGED_LISTENS_SQL = LISTENS_CTE + "SELECT user_id, track_id, local_plays, radio_plays, skips FROM pairs"

COUNTER_TABLE_ATTEMPTS_SQL = LISTENS_CTE + """
SELECT 1 AS attempt, true AS created, CAST(count(*) AS BIGINT) AS stored_rows FROM pairs
UNION ALL
SELECT 2 AS attempt, false AS created, CAST(count(*) AS BIGINT) AS stored_rows FROM pairs
"""

TRACK_PLAY_RECORDS_SQL = LISTENS_CTE + "SELECT track_id, play_records FROM tracks WHERE play_records > 0"

TRACK_TOTALS_SQL = LISTENS_CTE + "SELECT track_id, plays, skips FROM tracks"

TRACK_STATS_SQL = LISTENS_CTE + "SELECT track_id, play_records, plays, skips FROM tracks"

TRACK_LISTENERS_SQL = LISTENS_CTE + "SELECT track_id, listeners FROM tracks"

TRACK_SCORES_SQL = LISTENS_CTE + "SELECT track_id, score FROM tracks"

HIT_PARADE_SQL = LISTENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, score DESC, track_id) AS BIGINT) AS rank,
       track_id, listeners, score
FROM tracks
"""

HIT_PARADE_BY_FILE_SQL = LISTENS_CTE + """
, file_pairs AS (
  SELECT file_name, user_id, track_id,
         sum(local_plays) AS local_plays, sum(radio_plays) AS radio_plays, sum(skips) AS skips
  FROM listens GROUP BY file_name, user_id, track_id
), file_tracks AS (
  SELECT file_name, track_id,
         CAST(count(*) FILTER (WHERE local_plays + radio_plays > 0) AS BIGINT) AS listeners,
         CAST(sum(local_plays + radio_plays - skips) AS BIGINT) AS score
  FROM file_pairs GROUP BY file_name, track_id
)
SELECT file_name,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY listeners DESC, score DESC, track_id) AS BIGINT) AS rank,
       track_id, listeners, score
FROM file_tracks
"""

HIT_PARADE_TOP10_SQL = f"SELECT * FROM ({HIT_PARADE_SQL}) WHERE rank <= 10"

TRACK_REPORT_SQL = LISTENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY listeners DESC, score DESC, track_id) AS BIGINT) AS rank,
       track_id, listeners, score, play_records, plays, skips
FROM tracks
"""

TRACK_TOTALS_TEXT_SQL = LISTENS_CTE + r"""
SELECT CAST(row_number() OVER (ORDER BY track_id) AS BIGINT) AS line_no,
       track_id || chr(9) || CAST(plays AS VARCHAR) || ' ' || CAST(skips AS VARCHAR) AS text
FROM tracks
"""

TRACK_TOTALS_KEYED_SQL = LISTENS_CTE + "SELECT track_id AS key, [plays, skips] AS vals FROM tracks"

REPLICATED_LISTEN_LINES_SQL = """
WITH n AS (SELECT count(*) AS rows FROM listen_lines)
SELECT CAST(c.copy AS BIGINT) AS copy, l.file_name, l.line_no, l.line
FROM listen_lines l, n, range(0, CAST(ceil(10.0 * n.rows / n.rows) AS BIGINT)) AS c(copy)
"""


def generate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded synthetic listening log with as many lines as the stored one, in its text layout,
    parsed back by the listen reader: a scale-up source for load tests."""
    from cairn.operators import generate

    n = read_table(spark, data_dir, "listen_lines").count()
    fields = generate.listen_log_fields()
    files = spark.sparkContext.defaultParallelism
    rows = generate.generate_table(spark, fields, n, num_partitions=files)
    target = generate.write_generated(rows, fields, scratch_path(spark, "generated-listens"), files=files)
    return logs.read_listens(text.read_log_lines(spark, target)).select(
        "user_id", "track_id", "local_plays", "radio_plays", "skips")
