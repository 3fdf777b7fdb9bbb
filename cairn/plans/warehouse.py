"""Queries over the keyed shop tables ``sale_facts``, ``products`` and ``categories``."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from cairn.operators import baskets
from cairn.operators import warehouse as ops
from cairn.session import read_table, scratch_path
from cairn.sources.text import materialize_if_absent

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "sale_facts"), read_table(spark, data_dir, "products"),
            read_table(spark, data_dir, "categories"))


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scan_columns(read_table(spark, data_dir, "sale_facts"), "sale_id", ["product_id", "sale_date"])


def stored_denormalized_products(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The denormalised product table at ``path``, built only when it does not exist yet."""
    _, products, categories = _tables(spark, data_dir)
    return materialize_if_absent(ops.denormalize_products(products, categories), path)


def stored_denormalized_sales(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The denormalised sale table at ``path``, built only when it does not exist yet."""
    sales, products, _ = _tables(spark, data_dir)
    return materialize_if_absent(ops.denormalize_sales(sales, products), path)


def denormalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_denormalized_products(spark, data_dir, scratch_path(spark, "products-denormalized"))


def denormalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_denormalized_sales(spark, data_dir, scratch_path(spark, "sales-denormalized"))


def sales_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sales_per_category(*_tables(spark, data_dir))


def sales_per_category_via_products(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    sales, _, _ = _tables(spark, data_dir)
    denorm = stored_denormalized_products(spark, data_dir, stored or scratch_path(spark, "products-denormalized"))
    return ops.sales_per_category_via_products(sales, denorm)


def sales_per_category_via_sales(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    _, _, categories = _tables(spark, data_dir)
    denorm = stored_denormalized_sales(spark, data_dir, stored or scratch_path(spark, "sales-denormalized"))
    return ops.sales_per_category_via_sales(denorm, categories)


def timed(df: DataFrame) -> tuple[DataFrame, float]:
    """Run ``df`` to the no-op sink and return it with the elapsed seconds."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return df, time.perf_counter() - start


def sales_per_category_all_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three variants side by side; each one is timed on its own and the times are logged."""
    normalised, t1 = timed(sales_per_category(spark, data_dir))
    via_products, t2 = timed(sales_per_category_via_products(spark, data_dir))
    via_sales, t3 = timed(sales_per_category_via_sales(spark, data_dir))
    log.info("sales per category: normalised %.3fs, via products %.3fs, via sales %.3fs", t1, t2, t3)
    return ops.compare_counts(n_normalised=normalised, n_via_products=via_products, n_via_sales=via_sales)


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.client_profiles(*_tables(spark, data_dir))


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the clients won in each month bought again in the months after."""
    return ops.client_retention(read_table(spark, data_dir, "sale_facts"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules 'who has these products also buys that one' from all sets of products that enough clients hold."""
    return baskets.purchase_rules(*baskets.frequent_sets(read_table(spark, data_dir, "sale_facts")))


CLIENT_PROFILES_SQL = """
WITH bought AS (
  SELECT s.client_id, s.product_id, p.price, c.category_name,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(sale_date AS DATE) END AS day
  FROM sale_facts s LEFT JOIN products p ON s.product_id = p.product_id
  LEFT JOIN categories c ON p.category_id = c.category_id WHERE s.client_id IS NOT NULL
), liked AS (
  SELECT client_id, category_name, row_number() OVER (PARTITION BY client_id ORDER BY count(*) DESC, category_name) AS r
  FROM bought WHERE category_name IS NOT NULL GROUP BY client_id, category_name
), totals AS (
  SELECT client_id, count(*) AS n_sales, count(DISTINCT product_id) AS n_products,
         CAST(coalesce(sum(price), 0) AS BIGINT) AS spent, min(day) AS first_sale, max(day) AS last_sale
  FROM bought GROUP BY client_id
)
SELECT client_id, n_sales, n_products, spent, category_name AS favourite_category, first_sale, last_sale
FROM totals LEFT JOIN (SELECT * FROM liked WHERE r = 1) USING (client_id)
"""

CLIENT_RETENTION_SQL = """
WITH months AS (
  SELECT DISTINCT client_id, date_trunc('month', TRY_CAST(sale_date AS DATE))::DATE AS month FROM sale_facts
  WHERE client_id IS NOT NULL AND regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(sale_date AS DATE) IS NOT NULL
), cohorts AS (SELECT client_id, min(month) AS cohort_month FROM months GROUP BY client_id),
sizes AS (SELECT cohort_month, count(*) AS n_clients FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, n_clients,
       count(*) AS n_active, count(*) / n_clients AS retention
FROM months JOIN cohorts USING (client_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, n_clients
"""

SCAN_COLUMNS_SQL = """
SELECT sale_id, product_id, sale_date FROM sale_facts WHERE product_id IS NOT NULL OR sale_date IS NOT NULL
"""

DENORMALIZED_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.price, p.category_id, c.category_name
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
"""

DENORMALIZED_SALES_SQL = """
SELECT s.sale_id, s.client_id, s.product_id, s.store_id, s.sale_date, p.category_id
FROM sale_facts s LEFT JOIN products p ON s.product_id = p.product_id
"""

SALES_PER_CATEGORY_SQL = """
SELECT c.category_name, CAST(count(*) AS BIGINT) AS n_sales
FROM sale_facts s
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN categories c ON p.category_id = c.category_id
WHERE s.product_id IS NOT NULL
GROUP BY c.category_name
"""

SALES_PER_CATEGORY_ALL_WAYS_SQL = f"""
SELECT category_name, n_sales AS n_normalised, n_sales AS n_via_products, n_sales AS n_via_sales
FROM ({SALES_PER_CATEGORY_SQL})
"""
