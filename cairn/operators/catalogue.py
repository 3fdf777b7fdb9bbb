"""A price catalogue kept as a table ``(name, price)``, unique on name.

Changes arrive as a log ``(seq, action, name, price)`` with ``action`` either
``store`` or ``remove``; a larger ``seq`` is later. Names compare exactly, so
case and surrounding spaces make names different. Every result is a new table;
nothing is updated in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators.ordering import keyed_previous


def in_price_range(catalogue: DataFrame, lo: float, hi: float) -> DataFrame:
    """Entries with ``lo <= price <= hi``."""
    return catalogue.where(F.col("price").between(lo, hi)).select("name", "price")


def discount(catalogue: DataFrame, pc: float | Column) -> DataFrame:
    """Every price times ``(100 - pc) / 100``, in double precision; ``pc`` is not range-checked."""
    pct = pc if isinstance(pc, Column) else F.lit(float(pc))
    factor = (F.lit(100.0) - pct) / F.lit(100.0)
    return catalogue.select("name", (F.col("price") * factor).alias("price"))


def lookup(catalogue: DataFrame, names: DataFrame, default: float | None = -1.0) -> DataFrame:
    """The price of each distinct requested name, or ``default`` when the catalogue lacks it."""
    wanted = names.select("name").distinct()
    price = F.col("price") if default is None else F.coalesce(F.col("price"), F.lit(float(default)))
    return wanted.join(catalogue.select("name", "price"), "name", "left").select("name", price.alias("price"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change with the largest seq for each name, as ``(name, action, price)``.

    ``max_by`` aggregates map-side, so a name changed millions of times costs
    one partial row per task.
    """
    latest = changes.groupBy("name").agg(F.max_by(F.struct("action", "price"), "seq").alias("last"))
    return latest.select("name", F.col("last.action").alias("action"), F.col("last.price").alias("price"))


def upsert(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the ``store`` changes only: the latest store per name inserts or replaces its price."""
    stores = latest_changes(changes.where(F.col("action") == "store")).select("name", "price")
    kept = catalogue.select("name", "price").join(stores.select("name"), "name", "left_anti")
    return kept.unionByName(stores)


def remove(catalogue: DataFrame, names: DataFrame) -> DataFrame:
    """Delete entries by name; unknown names change nothing."""
    return catalogue.select("name", "price").join(names.select("name").distinct(), "name", "left_anti")


def replay(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the whole log: per name the latest change decides (store sets the price, remove deletes).

    Applying the log in consecutive seq ranges, one after the other, gives the
    same table, because only each name's last change matters.
    """
    latest = latest_changes(changes)
    kept = catalogue.select("name", "price").join(latest.select("name"), "name", "left_anti")
    return kept.unionByName(latest.where(F.col("action") == "store").select("name", "price"))


def price_history(catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """One row ``(name, from_seq, to_seq, price)`` per period in which a name is in the catalogue at one setting.

    Stored entries begin with from_seq NULL; the latest period of a name has to_seq NULL. Rows are walked from
    the last change to the first, spread by name and seq, so a name with very many changes fills many tasks.
    """
    first = catalogue.select("name", F.lit(None).cast("bigint").alias("seq"), F.lit("store").alias("action"), "price")
    settings = first.unionByName(changes.where(F.col("action").isin("store", "remove")).select("name", "seq", "action", "price"))
    newest_first = settings.withColumn("age", F.coalesce(-F.col("seq"), F.lit(2 ** 63 - 1)))
    ended = keyed_previous(newest_first, "name", "age", ["seq"])
    return ended.where("action = 'store'").select("name", F.col("seq").alias("from_seq"), F.col("prev_seq").alias("to_seq"), "price")
