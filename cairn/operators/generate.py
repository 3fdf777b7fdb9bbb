"""Scaling data sets up by whole copies."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.sources.storage import path_exists


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Every row ``copies`` times, numbered ``copy`` 0..copies-1.

    Each row expands into its copies inside its own task (no join, no
    shuffle), so the work spreads exactly as the input does.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    return df.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(copies - 1).cast("bigint"))).alias("copy"), "*")


def replicate_table(df: DataFrame, target_rows: int, target: str, source_rows: int | None = None) -> int:
    """Write whole copies of ``df`` to the new folder ``target`` until it holds at least ``target_rows``.

    Returns the number of copies. An empty source is rejected, and so is a
    target that already exists.
    """
    if target_rows < 1:
        raise ValueError("target_rows must be at least 1")
    n = df.count() if source_rows is None else source_rows
    if n == 0:
        raise ValueError("cannot replicate an empty data set")
    if path_exists(df.sparkSession, target):
        raise FileExistsError(f"target already exists: {target}")
    copies = max(1, math.ceil(target_rows / n))
    replicate(df, copies).write.mode("errorifexists").parquet(target)
    return copies


# -- seeded synthetic tables -------------------------------------------------
#
# Every value is drawn from a hash of (seed, field name, key), where the key is
# the row id, or the parent field's value for a dependent field. The draw is a
# pure function of the row, so the output does not depend on partitioning and
# any task can be recomputed after a failure with the same result.


def draw(seed: int, name: str, key: Column) -> Column:
    """A non-negative 60-bit integer drawn from md5 of ``seed:name:key``."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(name), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


@dataclass
class IntField:
    """Uniform integer in [lo, hi)."""
    name: str
    lo: int = 1
    hi: int = 30
    parent: str | None = None

    def column(self, seed, key):
        return (F.lit(self.lo) + F.pmod(draw(seed, self.name, key), F.lit(self.hi - self.lo))).cast("string")


@dataclass
class LabelField:
    """The field name followed by a number in [0, n)."""
    name: str
    n: int = 30
    parent: str | None = None

    def column(self, seed, key):
        return F.concat(F.lit(self.name), F.pmod(draw(seed, self.name, key), F.lit(self.n)).cast("string"))


@dataclass
class DateField:
    """A minute within the ``years`` 365-day years before ``end`` (Unix seconds), as dd_MM_yyyy_HH_mm."""
    name: str
    years: int = 4
    end: int = 1735689600
    parent: str | None = None

    def column(self, seed, key):
        minutes = self.years * 365 * 24 * 60
        start = self.end - minutes * 60
        ts = F.timestamp_seconds(F.lit(start) + F.lit(60) * F.pmod(draw(seed, self.name, key), F.lit(minutes)))
        return F.date_format(ts, "dd_MM_yyyy_HH_mm")


@dataclass
class ListField:
    """``item`` values joined by ``sep``; the length is in [min_size, max_size), or max_size when min >= max."""
    name: str
    item: object = None
    sep: str = "."
    min_size: int = 1
    max_size: int = 10
    parent: str | None = None

    def column(self, seed, key):
        if self.min_size >= self.max_size:
            size = F.lit(self.max_size)
        else:
            size = F.lit(self.min_size) + F.pmod(draw(seed, self.name, key), F.lit(self.max_size - self.min_size))
        items = F.transform(F.sequence(F.lit(0), size.cast("int") - 1),
                            lambda i: self.item.column(seed, F.concat_ws("/", key.cast("string"), i.cast("string"))))
        return F.array_join(items, self.sep)


def generate_table(spark, fields: list, rows: int, seed: int = 5, num_partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic rows, one string column per field, keyed by ``row_id``.

    A field with ``parent`` draws from the parent's value instead of the row
    id, so equal parent values always give equal values. Each of the
    ``num_partitions`` tasks (Spark's default when None) generates its own
    range of row ids, so nothing is shuffled.
    """
    df = spark.range(0, rows, 1, num_partitions).withColumnRenamed("id", "row_id")
    for f in fields:
        key = F.col(f.parent) if f.parent else F.col("row_id")
        df = df.withColumn(f.name, f.column(seed, key))
    return df


def write_generated(df: DataFrame, fields: list, path: str, files: int) -> str:
    """Write generated rows as space-separated lines with a trailing space, over ``files`` files;
    refuses an existing target.

    Rows generated with ``num_partitions=files`` are written by the tasks that
    made them, one file each; any other partitioning is spread over ``files``
    tasks first.
    """
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"target already exists: {path}")
    line = F.concat(F.concat_ws(" ", *[F.col(f.name) for f in fields]), F.lit(" "))
    lines = df.select(line.alias("value"))
    if df.rdd.getNumPartitions() != files:
        lines = lines.repartition(files)
    lines.write.mode("errorifexists").text(path)
    return path


def listen_log_fields(users: int = 50, tracks: int = 100) -> list:
    """The listening-log layout: user, track, local plays, radio plays and skips."""
    return [LabelField("user", users), LabelField("track", tracks), IntField("local", 1, 20),
            IntField("radio", 1, 15), IntField("skip", 1, 10)]
