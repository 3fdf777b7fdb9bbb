"""Monthly demand for products, and its forecast from level and season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_demand(sales: DataFrame) -> DataFrame:
    """Sales per product and calendar month: product, month_start and n."""
    return sales.groupBy("product", F.trunc("ts", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("n"))


def forecast_year(demand: DataFrame, year: int, memory: float = 0.97, prior: float = 60.0) -> DataFrame:
    """Expected sales in each month of ``year`` of every product sold before it: product, month_start and forecast.

    A product's level is its mean monthly demand since its first sale, where each month counts ``memory`` times as
    much as the one after it. Its season is the month's demand over what its plain mean lets expect; as one
    product's months are mostly chance, the season of all products joins in with the weight of ``prior`` sales.
    """
    age = 12 * (F.lit(year) - F.year("month_start")) - F.month("month_start") + 1
    past = demand.withColumn("age", age).where("age > 0").withColumn("month", F.month("month_start"))
    weight = F.pow(F.lit(memory), F.col("age") - 1)
    span = F.col("span")
    products = past.groupBy("product").agg(
        F.max("age").alias("span"), F.sum("n").alias("total"), F.sum(F.col("n") * weight).alias("recent"),
        F.array(*[F.sum(F.when(F.col("month") == m, F.col("n")).otherwise(0)) for m in range(1, 13)]).alias("months"))
    weights = span if memory == 1 else (1 - F.pow(F.lit(memory), span)) / (1 - memory)
    # How often a month has come round since the product's first sale.
    times = F.floor((span + F.col("at")) / 12)
    cells = products.select("product", "span", "total", (F.col("recent") / weights).alias("level"),
                            F.posexplode("months").alias("at", "n")).withColumn("expected", times * F.col("total") / span)
    season = cells.groupBy("at").agg(F.coalesce(F.try_divide(F.sum("n"), F.sum("expected")), F.lit(1.0)).alias("season"))
    own = (F.col("n") + prior * F.col("season")) / (F.col("expected") + prior)
    return cells.join(F.broadcast(season), "at").select(  # one row a month
        "product", F.make_date(F.lit(year), F.col("at") + 1, F.lit(1)).alias("month_start"),
        (F.col("level") * own).alias("forecast"))


def forecast_errors(forecasts: DataFrame, demand: DataFrame) -> tuple[float, float]:
    """Sum of absolute errors of ``forecasts``, and that of repeating the demand of twelve months earlier."""
    true = demand.select("product", "month_start", F.col("n").alias("true"))
    before = demand.select("product", F.add_months("month_start", 12).alias("month_start"), F.col("n").alias("before"))
    rows = forecasts.join(true, ["product", "month_start"], "left").join(before, ["product", "month_start"], "left").fillna(
        0, ["true", "before"])
    error, baseline = rows.agg(F.sum(F.abs(F.col("forecast") - F.col("true"))), F.sum(F.abs(F.col("before") - F.col("true")))).first()
    return float(error or 0), float(baseline or 0)
