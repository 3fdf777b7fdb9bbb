"""Text sinks and readers: key-sorted result files, per-month outputs, 'key:value' pairs,
Hadoop sequence files, and line-numbered reading of text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.sources.storage import path_exists

SIGNED_INT = r"^-?[0-9]+\z"


def keyed_text_line(key: str, values: list[str]):
    """``key<TAB>v1 v2 ...`` as one string column."""
    return F.concat(F.col(key), F.lit("\t"), F.concat_ws(" ", *[F.col(v).cast("string") for v in values]))


def write_keyed_text(df: DataFrame, key: str, values: list[str], path: str, *,
                     single_file: bool = False, mode: str = "errorifexists") -> str:
    """Write ``key<TAB>v1 v2`` lines in ascending key order across the whole output.

    The global sort range-partitions by key, so part files are in key order and
    every task sorts only its own range. ``single_file`` sorts all lines in one
    task and writes one file, for small results.
    """
    lines = df.select(F.col(key), keyed_text_line(key, values).alias("value"))
    lines = lines.repartition(1).sortWithinPartitions(key) if single_file else lines.orderBy(key)
    lines.select("value").write.mode(mode).text(path)
    return path


def read_text_numbered(spark: SparkSession, path: str, per_folder: bool = False, per_file: bool = False) -> DataFrame:
    """Read a text folder as ``(file_path, line_no, value)`` with ``line_no`` the 1-based position
    in the whole output, files taken in name order. With ``per_folder``, numbering restarts in
    every sub-folder (such as the ``key=value`` folders of a partitioned write); with
    ``per_file``, in every file.

    Rows of one file split are consecutive in their partition, so the position
    inside a split is its generated id minus the split's smallest id. Adding the
    line counts of all earlier splits, a table with one row per split, gives the
    global position without moving the lines themselves.
    """
    raw = spark.read.text(path).select(
        "*",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("__id"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    group = [F.col("file_path")] if per_file else [F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)] if per_folder else []
    earlier = Window.partitionBy(*group).orderBy("file_path", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__offset", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    numbered = raw.join(blocks, ["file_path", "block_start"])
    return numbered.select(
        *[c for c in raw.columns if c not in ("value", "file_path", "block_start", "__id")],
        "file_path",
        (F.col("__offset") + F.col("__id") - F.col("__first") + 1).cast("bigint").alias("line_no"),
        "value",
    )


def parse_keyed_text(lines: DataFrame) -> DataFrame:
    """Split ``key<TAB>v1 v2 ...`` lines into ``key`` and the integer list ``vals``, with a ``reason``
    for lines without a tab or with a value that is not an integer."""
    value = F.col("value")
    has_tab = F.instr(value, "\t") > 0
    rest = F.regexp_replace(F.regexp_extract(value, r"^[^\t]*\t(.*)$", 1), " $", "")
    tokens = F.split(rest, " ", -1)
    reason = (
        F.when(~has_tab, F.lit("no tab after the key"))
        .when(~F.forall(tokens, lambda t: t.rlike(SIGNED_INT) & t.try_cast("bigint").isNotNull()),
              F.lit("value is not a 64-bit integer"))
    )
    return lines.select(
        "*",
        F.substring_index(value, "\t", 1).alias("key"),
        F.transform(tokens, lambda t: t.try_cast("bigint")).alias("vals"),
        reason.alias("reason"),
    )


def read_keyed_text(spark: SparkSession, path: str) -> DataFrame:
    """Valid ``(key, vals)`` rows of a keyed text folder; see ``parse_keyed_text``."""
    parsed = parse_keyed_text(spark.read.text(path))
    return parsed.where(F.col("reason").isNull()).select("key", "vals")


def write_by_month(df: DataFrame, path: str, *, mode: str = "errorifexists") -> str:
    """One output folder per calendar month (``month=N``) of ``slot<TAB>n_queries keyword`` lines,
    ascending by slot inside each month."""
    lines = df.select(
        "month", "slot",
        F.concat(F.col("slot").cast("string"), F.lit("\t"),
                 F.concat_ws(" ", F.col("n_queries").cast("string"), F.coalesce("keyword", F.lit("")))).alias("value"),
    )
    (lines.repartition("month").sortWithinPartitions("month", "slot")
     .select("month", "value").write.mode(mode).partitionBy("month").text(path))
    return path


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(month, slot, n_queries, keyword)`` back from a folder written by ``write_by_month``.

    The month comes from the ``month=N`` folder name, as partition discovery
    reads it; an empty keyword field is a group without keywords (NULL).
    """
    raw = spark.read.text(path)
    slot_and_rest = F.split(F.col("value"), "\t", 2)
    fields = F.split(slot_and_rest[1], " ", 2)
    keyword = F.coalesce(fields[1], F.lit(""))
    return raw.select(
        F.col("month").cast("int").alias("month"),
        slot_and_rest[0].cast("int").alias("slot"),
        fields[0].cast("bigint").alias("n_queries"),
        F.when(keyword != "", keyword).alias("keyword"),
    )


def write_pairs_text(df: DataFrame, key: str, value: str, path: str) -> str:
    """Write unordered ``key:value`` lines into a new folder; fails if the folder already exists."""
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"output folder already exists: {path}")
    df.select(F.concat_ws(":", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")) \
        .write.mode("errorifexists").text(path)
    return path


def write_sequence_file(df: DataFrame, key: str, value: str, path: str) -> str:
    """Export a (integer, text) pair table as an uncompressed Hadoop sequence file with 64-bit keys.

    Each task writes its own part file inside the JVM, through Spark's typed writer for such files. A null key
    or value fails the job, as the format has none.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")
    jvm = spark.sparkContext._jvm
    encoders, tag, writable = jvm.org.apache.spark.sql.Encoders, jvm.scala.reflect.ClassTag, jvm.org.apache.spark.WritableFactory
    refused = lambda what: F.raise_error(F.lit(f"a sequence file cannot hold a null {what}"))
    pairs = df.select(F.coalesce(F.col(key).cast("bigint"), refused("key").cast("bigint")).alias("_1"),
                      F.coalesce(F.col(value).cast("string"), refused("value").cast("string")).alias("_2"))
    typed = getattr(pairs._jdf, "as")(encoders.tuple(encoders.LONG(), encoders.STRING())).rdd()
    java_class = jvm.java.lang.Class.forName
    jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
        typed, tag.apply(java_class("java.lang.Long")), tag.apply(java_class("java.lang.String")),
        writable.longWritableFactory(), writable.stringWritableFactory(),
    ).saveAsSequenceFile(path, jvm.scala.Option.empty())
    return path


def read_sequence_file(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read (integer, text) pairs back from a sequence file."""
    schema = f"{key} bigint, {value} string"
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path), schema)


def materialize_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Create and fill a stored table only when it does not exist yet; return its content.

    ``path`` is a folder, or a catalog table name when it contains no '/'.
    """
    if "/" not in path:
        df.write.mode("ignore").saveAsTable(path)
        return df.sparkSession.table(path)
    df.write.mode("ignore").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_if_absent(df: DataFrame, path: str) -> bool:
    """Write ``df`` as a new table at ``path`` unless something is stored there; True when it wrote.

    An existing table is left exactly as it is, whatever ``df`` holds.
    """
    if path_exists(df.sparkSession, path):
        return False
    df.write.mode("errorifexists").parquet(path)
    return True


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw log lines ``(file_name, line_no, line)`` from a Parquet table of lines or from plain text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    numbered = read_text_numbered(spark, path, per_file=True)
    return numbered.select(F.col("file_path").alias("file_name"), "line_no", F.col("value").alias("line"))
