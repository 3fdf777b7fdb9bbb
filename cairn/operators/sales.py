"""Revenue reports over the shop log.

Input is the typed sales table (``sources.logs.read_sales``):
``ts TIMESTAMP_NTZ, store, price BIGINT, product, category``; one row is one
sale. Revenue is a 64-bit sum of prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def revenue_for_year(sales: DataFrame, year: int) -> DataFrame:
    """One row ``(year, revenue)``; 0 when the year has no sale.

    The year is a half-open range on the bare timestamp column, so a source
    that can prune by range gets to use it.
    """
    start = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp_ntz(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    in_year = sales.where((F.col("ts") >= start) & (F.col("ts") < end))
    return in_year.agg(F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("revenue")).select(
        F.lit(year).cast("int").alias("year"), "revenue"
    )


def revenue_by_year(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.year("ts").cast("int").alias("year")).agg(F.sum("price").cast("bigint").alias("revenue"))


def revenue_by_category(sales: DataFrame) -> DataFrame:
    """Revenue per category as written on each line, over all years."""
    return sales.groupBy("category").agg(F.sum("price").cast("bigint").alias("revenue"))


def best_seller_by_category(sales: DataFrame) -> DataFrame:
    """Per category, the product with the most sale lines (smallest product on a tie)."""
    counts = sales.groupBy("category", "product").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("category").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("product"))).alias("b"))
    return best.select("category", F.col("b.product").alias("product"), (-F.col("b.neg_n")).cast("bigint").alias("n_sales"))


def store_months(sales: DataFrame) -> DataFrame:
    """Per store and calendar month: sales, revenue, share of all stores, change from the month before, best product.

    A missing month before counts as no revenue. The best product has the most sales, the smallest name on a tie.
    """
    per_product = sales.groupBy("store", F.trunc("ts", "month").alias("month_start"), "product").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))
    months = per_product.groupBy("store", "month_start").agg(
        F.sum("n").alias("n_sales"), F.sum("revenue").alias("revenue"),
        F.min(F.struct((-F.col("n")).alias("n"), "product"))["product"].alias("best_product"))
    chain = F.sum(F.col("revenue").cast("decimal(38,0)")).over(Window.partitionBy("month_start")).cast("double")
    earlier = Window.partitionBy("store").orderBy("month_start")
    follows = F.lag("month_start").over(earlier) == F.add_months("month_start", -1)
    before = F.when(follows, F.lag("revenue").over(earlier)).otherwise(0)
    return months.withColumn("change", F.col("revenue") - before).select(
        "store", "month_start", "n_sales", "revenue", F.try_divide(F.col("revenue"), chain).alias("share"),
        "change", "best_product")
