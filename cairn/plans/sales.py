"""Queries over the shop till log (table ``purchase_lines``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import demand, till_warehouse
from cairn.operators import sales as ops
from cairn.session import read_lines, scratch_path
from cairn.sources import logs, text

log = logging.getLogger(__name__)

# Default year of the yearly revenue report.
DEFAULT_YEAR = 2019


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.read_sales(read_lines(spark, data_dir, "purchase_lines"))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales stored apart from rejected lines in a new folder, read back."""
    parsed = logs.parse_purchase_lines(read_lines(spark, data_dir, "purchase_lines"))
    return logs.store_parsed(parsed, logs.SALE_COLUMNS, scratch_path(spark, "sales"))


def revenue_for_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return ops.revenue_for_year(sales(spark, data_dir), year)


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_year(sales(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_by_category(sales(spark, data_dir))


def best_seller_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.best_seller_by_category(sales(spark, data_dir))


def write_pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category written as 'category:revenue' lines into a new folder, read back."""
    revenue = ops.revenue_by_category(sales(spark, data_dir))
    target = text.write_pairs_text(revenue, "category", "revenue", scratch_path(spark, "revenue-pairs"))
    return spark.read.text(target).select(F.col("value").alias("text"))


def store_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.store_months(sales(spark, data_dir))


def forecast_demand(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Sales of each product expected in every month of ``year``, from earlier years alone.

    The error on the sales that the log has for that year is logged next to the error of repeating the year before.
    """
    path = scratch_path(spark, "monthly-demand")
    demand.monthly_demand(sales(spark, data_dir)).write.parquet(path)
    known = spark.read.parquet(path)
    forecasts = demand.forecast_year(known, year)
    log.info("sum of absolute errors in %d: %.0f, repeating the year before: %.0f", year, *demand.forecast_errors(forecasts, known))
    return forecasts


def load_sales_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product table of a warehouse that first took half of the log's files and then the whole log."""
    root, lines = scratch_path(spark, "sales-warehouse"), read_lines(spark, data_dir, "purchase_lines")
    till_warehouse.load_lines(lines.where(F.crc32("file_name") % 2 == 0), root)
    till_warehouse.load_lines(lines, root)
    return till_warehouse.read_dimension(spark, root, "products")


SALES_CTE = r"""
WITH cleaned AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '[ \t\r]+$', ''), ' ') AS f FROM purchase_lines
), sales AS (
  SELECT file_name, line_no,
         try_strptime(f[1], '%d_%m_%Y_%H_%M') AS ts,
         f[2] AS store, TRY_CAST(f[3] AS BIGINT) AS price, f[4] AS product, f[5] AS category
  FROM cleaned
  WHERE len(f) = 5 AND f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> ''
    AND regexp_full_match(f[1], '[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}')
    AND try_strptime(f[1], '%d_%m_%Y_%H_%M') IS NOT NULL
    AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
)
"""

READ_SALES_SQL = SALES_CTE + "SELECT file_name, line_no, ts, store, price, product, category FROM sales"

REVENUE_2019_SQL = SALES_CTE + """
SELECT CAST(2019 AS INTEGER) AS year, CAST(coalesce(sum(price), 0) AS BIGINT) AS revenue
FROM sales WHERE year(ts) = 2019
"""

REVENUE_BY_YEAR_SQL = SALES_CTE + """
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(sum(price) AS BIGINT) AS revenue FROM sales GROUP BY 1
"""

REVENUE_BY_CATEGORY_SQL = SALES_CTE + """
SELECT category, CAST(sum(price) AS BIGINT) AS revenue FROM sales GROUP BY category
"""

REVENUE_PAIRS_SQL = SALES_CTE + """
SELECT category || ':' || CAST(sum(price) AS BIGINT) AS text FROM sales GROUP BY category
"""

BEST_SELLER_SQL = SALES_CTE + """
SELECT category, product, n_sales FROM (
  SELECT category, product, CAST(count(*) AS BIGINT) AS n_sales,
         row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product) AS r
  FROM sales GROUP BY category, product
) WHERE r = 1
"""

STORE_MONTHS_SQL = SALES_CTE + """
, months AS (
  SELECT store, CAST(date_trunc('month', ts) AS DATE) AS month_start, count(*) AS n_sales, CAST(sum(price) AS BIGINT) AS revenue
  FROM sales GROUP BY 1, 2
), best AS (
  SELECT store, CAST(date_trunc('month', ts) AS DATE) AS month_start, product,
         row_number() OVER (PARTITION BY store, CAST(date_trunc('month', ts) AS DATE) ORDER BY count(*) DESC, product) AS r
  FROM sales GROUP BY 1, 2, 3
), chain AS (SELECT month_start, sum(revenue) AS total FROM months GROUP BY month_start)
SELECT m.store, m.month_start, m.n_sales, m.revenue, m.revenue / nullif(CAST(c.total AS DOUBLE), 0) AS share,
       m.revenue - coalesce(p.revenue, 0) AS change, b.product AS best_product
FROM months m JOIN chain c USING (month_start) JOIN best b ON b.store = m.store AND b.month_start = m.month_start AND b.r = 1
LEFT JOIN months p ON p.store = m.store AND p.month_start = m.month_start - INTERVAL 1 MONTH
"""

WAREHOUSE_PRODUCTS_SQL = SALES_CTE + """
, once AS (SELECT DISTINCT * FROM sales),
per_category AS (SELECT product, category, count(*) AS n FROM once GROUP BY 1, 2),
best AS (SELECT product, category, n FROM per_category QUALIFY row_number() OVER (PARTITION BY product ORDER BY n DESC, category) = 1),
latest AS (SELECT product, price FROM once QUALIFY row_number() OVER (PARTITION BY product ORDER BY ts DESC, price DESC) = 1),
totals AS (SELECT product, count(*) AS n_sales FROM once GROUP BY 1)
SELECT product, category, price, n_sales, n_sales - n AS n_other
FROM totals JOIN best USING (product) JOIN latest USING (product)
"""
