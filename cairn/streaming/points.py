"""The circle ratio (4 × share of points inside the unit circle) over a stream of point lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.sources.logs import read_points
from cairn.streaming.sinks import BatchFolders

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, n_points bigint, n_inside bigint, ratio double"
TOTAL_SCHEMA = "n_points bigint, n_inside bigint, ratio double"


def _ratio(counts: DataFrame) -> DataFrame:
    return counts.withColumn("ratio", F.try_divide(F.col("n_inside") * 4.0, F.col("n_points")))


def ratio_per_window(point_lines: DataFrame, length: str = "1 second", late_after: str | None = "60 seconds",
                     watermark: str = "120 seconds") -> DataFrame:
    """Per window of point time: points, points inside and the ratio; empty windows give no row."""
    points = read_points(point_lines)
    if late_after:
        points = points.where(F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {late_after}"))
    if points.isStreaming:
        points = points.withWatermark("ts", watermark)
    counts = points.groupBy(F.window("ts", length).alias("w")).agg(
        F.count(F.lit(1)).alias("n_points"), F.count_if("inside").cast("bigint").alias("n_inside"))
    return _ratio(counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                                "n_points", "n_inside"))


def running_ratio(point_lines: DataFrame) -> DataFrame:
    """Totals over every valid point so far; in a stream the two totals live in the state store."""
    counts = read_points(point_lines).agg(F.count(F.lit(1)).alias("n_points"),
                                          F.count_if("inside").cast("bigint").alias("n_inside"))
    return _ratio(counts)


def run_ratio_windows(windows: DataFrame, sink: str, checkpoint: str, echo: bool = False, available_now: bool = True):
    """Write the windows that each batch closes to ``sink``; ``echo`` prints them as stored."""
    folders = BatchFolders(sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if folders.write(batch, batch_id) and echo:
            folders.read_batch(batch.sparkSession, batch_id).orderBy("window_start").show(truncate=False)

    writer = windows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_running_ratio(totals: DataFrame, sink: str, checkpoint: str, echo: bool = False, available_now: bool = True):
    """Emit the updated totals after every batch (complete mode); each batch's row goes to ``sink``."""
    folders = BatchFolders(sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if folders.write(batch, batch_id) and echo:
            batch.show()

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def latest_totals(spark, sink: str) -> DataFrame:
    """The totals after the last batch; zero points and a NULL ratio before any batch."""
    latest = BatchFolders(sink).latest(spark)
    if latest is None:
        return spark.createDataFrame([(0, 0, None)], TOTAL_SCHEMA)
    return latest.select("n_points", "n_inside", "ratio")
