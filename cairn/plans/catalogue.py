"""Queries over the price catalogue (tables ``price_catalogue`` and ``price_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import catalogue as ops
from cairn.session import read_table, scratch_path

# Closed price range of the range query, and the default discount percentage.
PRICE_RANGE = (5.0, 100.0)
DEFAULT_DISCOUNT = 50


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "price_catalogue"), read_table(spark, data_dir, "price_changes")


def write_snapshot(df: DataFrame, label: str) -> DataFrame:
    """Write a result as a new snapshot folder (never over its input) and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def products_in_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue, _ = _tables(spark, data_dir)
    return ops.in_price_range(catalogue, *PRICE_RANGE)


def discount_prices(spark: SparkSession, data_dir: str, pc: float = DEFAULT_DISCOUNT) -> DataFrame:
    catalogue, _ = _tables(spark, data_dir)
    return ops.discount(catalogue, pc)


def lookup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue, changes = _tables(spark, data_dir)
    return ops.lookup(catalogue, changes)


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue, changes = _tables(spark, data_dir)
    return write_snapshot(ops.upsert(catalogue, changes), "catalogue-upserted")


def remove_products(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue, changes = _tables(spark, data_dir)
    return write_snapshot(ops.remove(catalogue, changes.where(F.col("action") == "remove")), "catalogue-removed")


def catalogue_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    catalogue, changes = _tables(spark, data_dir)
    return write_snapshot(ops.replay(catalogue, changes), "catalogue-replayed")


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price of every product at any point of the change log."""
    return ops.price_history(*_tables(spark, data_dir))


PRICE_HISTORY_SQL = """
WITH settings AS (
  SELECT name, NULL::BIGINT AS seq, 'store' AS action, price FROM price_catalogue
  UNION ALL SELECT name, seq, action, price FROM price_changes WHERE action IN ('store', 'remove')
), ended AS (
  SELECT *, lead(seq) OVER (PARTITION BY name ORDER BY seq NULLS FIRST) AS to_seq FROM settings
)
SELECT name, seq AS from_seq, to_seq, price FROM ended WHERE action = 'store'
"""

PRICE_RANGE_SQL = "SELECT name, price FROM price_catalogue WHERE price BETWEEN 5 AND 100"

DISCOUNT_50_SQL = "SELECT name, price * ((100.0 - 50) / 100.0) AS price FROM price_catalogue"

LOOKUP_PRICES_SQL = """
SELECT n.name, coalesce(c.price, -1.0) AS price
FROM (SELECT DISTINCT name FROM price_changes) n LEFT JOIN price_catalogue c ON c.name = n.name
"""

UPSERT_PRICES_SQL = """
WITH latest AS (
  SELECT name, price FROM (
    SELECT name, price, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS r
    FROM price_changes WHERE action = 'store'
  ) WHERE r = 1
)
SELECT name, price FROM price_catalogue WHERE name NOT IN (SELECT name FROM latest)
UNION ALL SELECT name, price FROM latest
"""

REMOVE_PRODUCTS_SQL = """
SELECT name, price FROM price_catalogue
WHERE name NOT IN (SELECT name FROM price_changes WHERE action = 'remove')
"""

CATALOGUE_REPLAY_SQL = """
WITH latest AS (
  SELECT name, action, price FROM (
    SELECT name, action, price, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS r FROM price_changes
  ) WHERE r = 1
)
SELECT name, price FROM price_catalogue WHERE name NOT IN (SELECT name FROM latest)
UNION ALL SELECT name, price FROM latest WHERE action = 'store'
"""
