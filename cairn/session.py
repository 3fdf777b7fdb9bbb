"""Session helpers: shared scratch space and recommended settings."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution re-plans joins
# and coalesces shuffle partitions from runtime sizes, and splits skewed
# shuffle partitions in joins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "cairn", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage cuts and job scratch output go there, so that every executor can
    read them and they survive the loss of an executor. When the setting is
    absent, a local folder is created, but only for a local master: on a
    cluster the setting must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cairn jobs")
        root = tempfile.mkdtemp(prefix="cairn-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/cairn-scratch/{label}-{uuid.uuid4().hex}"


@contextmanager
def small_batches(spark: SparkSession, size: str = "1m", rows: int = 512):
    """Jobs started inside this context read Parquet ``rows`` rows at a time and hand Python batches of about ``size`` bytes.

    Spark's own limits are 4,096 rows read, and 10,000 rows and 64 MB handed to Python. A task holds several copies of
    a batch, in the JVM and in Python, so with whole texts those limits decide how much memory an executor needs.
    Results do not depend on either number.
    """
    sizes = {"spark.sql.execution.arrow.maxBytesPerBatch": size, "spark.sql.parquet.columnarReaderBatchSize": str(rows)}
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def table_path(data_dir: str, name: str) -> str:
    """Path of a stored table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name))


def spread(df):
    """Hash-partition ``df`` over the cluster's parallelism when its scan yields fewer splits.

    A large input already arrives in many splits and is left alone (no
    shuffle). A small one stored as a single block is spread so that the
    stages after the scan use every core; Catalyst still evaluates filters in
    the scan task. Hashing whole rows places each row by its content, so a
    retried task receives the same rows without the local sort that a
    round-robin spread needs for that.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target, *df.columns) if df.rdd.getNumPartitions() < target else df


def read_lines(spark: SparkSession, data_dir: str, name: str):
    """A raw log table, spread for parsing (see ``spread``)."""
    return spread(read_table(spark, data_dir, name))
