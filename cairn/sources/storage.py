"""Small file-system helpers over Hadoop's FileSystem API, so paths may be local or shared storage."""

from __future__ import annotations


from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete ``path`` recursively; callers pass only folders they created themselves in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


_COMPLETE = "_COMPLETE"


def new_version(spark: SparkSession, root: str) -> str:
    """An unused folder ``root/version=<n>`` behind all earlier ones, for a job that runs repeatedly on one output path."""
    taken = [int(name.split("=", 1)[1]) for name in list_names(spark, root) if name.startswith("version=")]
    return f"{root.rstrip('/')}/version={max(taken, default=0) + 1:06d}"


def complete_version(spark: SparkSession, version: str) -> None:
    """Mark a version as complete, which makes it the one that ``latest_version`` finds."""
    fs, hpath = _fs_path(spark, f"{version}/{_COMPLETE}")
    fs.create(hpath, False).close()


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """All complete versions under ``root``, oldest first; those that a failed run left behind are passed over."""
    versions = [f"{root.rstrip('/')}/{name}" for name in list_names(spark, root) if name.startswith("version=")]
    return [v for v in versions if path_exists(spark, f"{v}/{_COMPLETE}")]


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest complete version under ``root``."""
    return next(reversed(complete_versions(spark, root)), None)
