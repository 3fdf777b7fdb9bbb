"""Keyed shop tables: denormalisation and sales per category.

Tables: ``categories(category_id, category_name)``, ``products(product_id,
product_name, price, category_id)`` and ``sale_facts(sale_id, client_id,
product_id, store_id, sale_date)``. Keys match only when exactly equal.

The three sales-per-category variants give the same counts. Each one first
counts sales per join key, so a best-selling product becomes one partial row
per task before any shuffle, and the joins that follow see one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small, is_small, skew_join


def scan_columns(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and the chosen columns of every row holding at least one of them (empty strings count)."""
    present = None
    for c in columns:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present | cond
    return table.select(key, *columns).where(present)


def denormalize_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with the name of its category (NULL when it has none, or it matches none)."""
    names = broadcast_if_small(categories.select("category_id", "category_name"))
    return products.join(names, "category_id", "left").select(*products.columns, "category_name")


def denormalize_sales(sales: DataFrame, products: DataFrame, max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every sale with its product's category id, copied as stored (NULL when unknown).

    A product table within the broadcast bound is sent to every task; a larger
    one is joined with the best-selling products salted over several tasks.
    """
    product_categories = products.select("product_id", "category_id")
    if is_small(product_categories, max_broadcast_rows):
        joined = sales.join(F.broadcast(product_categories), "product_id", "left")
        return joined.select(*sales.columns, "category_id")
    joined = skew_join(sales, product_categories, "product_id", how="left", salt_from="sale_id")
    return joined.select(*[F.col(f"b.{c}").alias(c) for c in sales.columns], F.col("s.category_id").alias("category_id"))


def _sales_per_product(sales: DataFrame) -> DataFrame:
    return sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def _total_by_name(counts: DataFrame) -> DataFrame:
    return counts.groupBy("category_name").agg(F.sum("n").cast("bigint").alias("n_sales"))


def sales_per_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Sales per category name through sale -> product -> category; missing links give NULL."""
    per_product = _sales_per_product(sales)
    with_category = per_product.join(products.select("product_id", "category_id"), "product_id", "left")
    named = with_category.join(categories.select("category_id", "category_name"), "category_id", "left")
    return _total_by_name(named)


def sales_per_category_via_products(sales: DataFrame, denormalized_products: DataFrame) -> DataFrame:
    """The same count with one lookup per sale in the denormalised product table."""
    per_product = _sales_per_product(sales)
    named = per_product.join(denormalized_products.select("product_id", "category_name"), "product_id", "left")
    return _total_by_name(named)


def sales_per_category_via_sales(denormalized_sales: DataFrame, categories: DataFrame) -> DataFrame:
    """The same count from the denormalised sale table, one category lookup per sale."""
    per_category = (
        denormalized_sales.where(F.col("product_id").isNotNull())
        .groupBy("category_id").agg(F.count(F.lit(1)).alias("n"))
    )
    named = per_category.join(categories.select("category_id", "category_name"), "category_id", "left")
    return _total_by_name(named)


def compare_counts(**variants: DataFrame) -> DataFrame:
    """Put several ``(category_name, n_sales)`` results side by side, 0 where a name is missing.

    Names are matched null-safely, so the NULL category forms one row.
    """
    names = list(variants)
    result = None
    for name, df in variants.items():
        renamed = df.select(F.col("category_name").alias("k"), F.col("n_sales").alias(name))
        if result is None:
            result = renamed
        else:
            joined = result.join(renamed, result["k"].eqNullSafe(renamed["k"]), "full")
            result = joined.select(F.coalesce(result["k"], renamed["k"]).alias("k"),
                                   *[c for c in result.columns if c != "k"], renamed[name])
    return result.select(F.col("k").alias("category_name"),
                         *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def sale_day() -> Column:
    """The sale_date text as a date; null unless it is exactly yyyy-MM-dd and names a real day."""
    written = F.when(F.col("sale_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("sale_date"))
    return F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date")


def client_profiles(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per client: sales, distinct products, cents spent, favourite category name, first and last sale date.

    Sales are counted per client and product before anything is joined, and a client's categories are counted
    under their names. Ties for the favourite go to the smallest name; sales without a client are left out.
    """
    day = sale_day()
    bought = sales.where("client_id is not null").groupBy("client_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("first"), F.max(day).alias("last"))
    priced = (bought.join(products.select("product_id", "price", "category_id"), "product_id", "left")
              .join(categories.select("category_id", "category_name"), "category_id", "left"))
    per_category = priced.groupBy("client_id", "category_name").agg(
        F.sum("n").alias("n"), F.count("product_id").alias("products"),
        F.sum(F.coalesce(F.col("n") * F.col("price"), F.lit(0))).alias("spent"),
        F.min("first").alias("first"), F.max("last").alias("last"))
    liked = F.when(F.col("category_name").isNotNull(), F.struct((-F.col("n")).alias("n"), "category_name"))
    return per_category.groupBy("client_id").agg(
        F.sum("n").alias("n_sales"), F.sum("products").alias("n_products"), F.sum("spent").cast("bigint").alias("spent"),
        F.min(liked)["category_name"].alias("favourite_category"),
        F.min("first").alias("first_sale"), F.max("last").alias("last_sale"))


def client_retention(sales: DataFrame) -> DataFrame:
    """Per month in which clients first bought and number of months since: how many of them bought again then.

    Sales without a client or a real date count for nothing. A client's many sales shrink to their distinct months
    before they are shuffled.
    """
    months = sales.select("client_id", F.trunc(sale_day(), "month").alias("month")).where(
        "client_id is not null and month is not null")
    active = months.groupBy("client_id").agg(F.collect_set("month").alias("months")).select(
        F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    won = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("n_clients", won).select(
        "cohort_month", "months_since", "n_clients", "n_active", (F.col("n_active") / F.col("n_clients")).alias("retention"))
