"""Products that clients buy together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import scratch_path


def frequent_sets(sales: DataFrame, one_in: int = 1000, min_baskets: int = 5) -> tuple[DataFrame, int]:
    """Sets of products that clients hold together: stored rows (items, n_baskets), and the number of all baskets.

    A client's basket is every product they ever bought. A set is frequent if at least one basket in ``one_in``
    holds all of it, and no fewer than ``min_baskets``. Items are in order of code point.
    """
    spark, root = sales.sparkSession, scratch_path(sales.sparkSession, "baskets")
    bought = sales.where("client_id is not null and product_id is not null").select("client_id", "product_id").distinct()
    bought.groupBy("client_id").agg(F.collect_list("product_id").alias("items")).select("items").write.parquet(f"{root}/all")
    baskets = spark.read.parquet(f"{root}/all")
    total = baskets.count()
    if total:
        # Half a basket below the wanted count, so that rounding of the share cannot move the limit.
        share = (max(-(-total // one_in), min_baskets) - 0.5) / total
        sets = FPGrowth(itemsCol="items", minSupport=min(1.0, share)).fit(baskets).freqItemsets if share <= 1 else None
    if not total or sets is None:
        return spark.createDataFrame([], "items array<string>, n_baskets bigint"), total
    sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_baskets")).write.parquet(f"{root}/sets")
    return spark.read.parquet(f"{root}/sets"), total


def purchase_rules(sets: DataFrame, total: int) -> DataFrame:
    """Rules 'who has all of given also has product' from the frequent sets among ``total`` baskets.

    Every set of two or more products gives one rule for each of them. Confidence is the share of the baskets
    with given that hold the product too, and lift compares it with the product's share of all baskets.
    """
    rules = sets.where("size(items) > 1").select("items", "n_baskets", F.explode("items").alias("product")).select(
        F.array_remove("items", F.col("product")).alias("given"), "product", "n_baskets")
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("product"), F.col("n_baskets").alias("n_product"))
    known = rules.join(sets.select(F.col("items").alias("given"), F.col("n_baskets").alias("n_given")), "given")
    confidence = F.col("n_baskets") / F.col("n_given")
    return known.join(single, "product").select(
        "given", "product", "n_baskets", confidence.alias("confidence"),
        (confidence / (F.col("n_product") / F.lit(total))).alias("lift"))
