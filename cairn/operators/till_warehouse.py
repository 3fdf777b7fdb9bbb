"""A warehouse of linked sales tables, loaded from raw till logs file by file.

Every load adds a version folder under the warehouse's root. It holds the lines it added (``lines``: sales apart from
quarantined lines, each with its reason), and the tables as they are after it:

- ``products``: product, category, price, n_sales and n_other (sales naming another category)
- ``categories``: category, n_products and n_sales
- ``stores``: store, n_sales, first_sale and last_sale
- ``product_categories``: the counts from which the next load goes on, so that no load reads earlier sales again

Sales name their product, category and store, which are the keys of the other tables. A line is known by its file and
number; one that was loaded before is passed over, so neither the order of loads nor loading twice changes a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.logs import SALE_COLUMNS, parse_purchase_lines, store_parsed
from cairn.sources.storage import complete_version, complete_versions, latest_version, new_version, path_exists

_LINE = ["file_name", "line_no"]
_LINES_SCHEMA = ("file_name string, line_no bigint, ts timestamp_ntz, store string, price bigint, product string, "
                 "category string, line string, reason string")


def _stored_lines(spark: SparkSession, versions: list[str], outcomes: list[str]) -> DataFrame:
    """What the ``versions`` added, of the given outcomes; one without such lines has no folder for them."""
    folders = [f"{v}/lines/outcome={outcome}" for v in versions for outcome in outcomes]
    found = [folder for folder in folders if path_exists(spark, folder)]
    return spark.read.schema(_LINES_SCHEMA).parquet(*found) if found else spark.createDataFrame([], _LINES_SCHEMA)


def _unloaded(lines: DataFrame, versions: list[str]) -> DataFrame:
    """The lines that no earlier version holds, each once; only lines of the same files are compared."""
    lines = lines.dropDuplicates(_LINE)
    if not versions:
        return lines
    known = _stored_lines(lines.sparkSession, versions, ["valid", "quarantine"]).select(*_LINE)
    known = known.join(lines.select("file_name").distinct(), "file_name", "left_semi")
    return lines.join(known, _LINE, "left_anti")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def load_lines(lines: DataFrame, root: str) -> str:
    """Add raw till lines (file_name, line_no, line) to the warehouse at ``root``, creating it at the first load.

    Returns the folder of the new version. It counts only once it is complete, so a load that fails changes nothing and
    can be run again. One load runs at a time.
    """
    spark, versions = lines.sparkSession, complete_versions(lines.sparkSession, root)
    version = new_version(spark, root)
    sales = store_parsed(parse_purchase_lines(_unloaded(lines, versions)), SALE_COLUMNS, f"{version}/lines")
    counts = sales.groupBy("product", "category").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("ts", "price")).alias("latest"))
    stores = sales.groupBy("store").agg(
        F.count(F.lit(1)).alias("n_sales"), F.min("ts").alias("first_sale"), F.max("ts").alias("last_sale"))
    if versions:
        counts = counts.unionByName(spark.read.parquet(f"{versions[-1]}/product_categories")).groupBy("product", "category").agg(
            F.sum("n").alias("n"), F.max("latest").alias("latest"))
        stores = stores.unionByName(spark.read.parquet(f"{versions[-1]}/stores")).groupBy("store").agg(
            F.sum("n_sales").alias("n_sales"), F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale"))
    counts = _stored(counts, f"{version}/product_categories")
    stores.write.parquet(f"{version}/stores")
    best = F.min(F.struct((-F.col("n")).alias("n"), "category"))
    counts.groupBy("product").agg(best.alias("best"), F.max("latest").alias("latest"), F.sum("n").alias("n_sales")).select(
        "product", "best.category", "latest.price", "n_sales", (F.col("n_sales") + F.col("best.n")).alias("n_other"),
    ).write.parquet(f"{version}/products")
    counts.groupBy("category").agg(F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_sales")).write.parquet(
        f"{version}/categories")
    complete_version(spark, version)
    return version


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``products``, ``categories`` or ``stores`` as it is after the last load."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no sales warehouse at {root}")
    return spark.read.parquet(f"{version}/{name}")


def read_lines_loaded(spark: SparkSession, root: str, outcome: str = "valid") -> DataFrame:
    """All sales of the warehouse, or with ``outcome`` quarantine all lines that are none and why."""
    columns = SALE_COLUMNS if outcome == "valid" else [*_LINE, "line", "reason"]
    return _stored_lines(spark, complete_versions(spark, root), [outcome]).select(*columns)
