"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The most rows, and the most bytes as text, that a lookup table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 200_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether a lookup table has few enough rows and bytes for every task to hold it, by one cheap scan."""
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(size.cast("bigint")), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    A larger table is left to a shuffle join, where adaptive execution still splits skewed keys.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> list:
    """Keys holding at least ``min_share`` of the rows of ``df``.

    There can be at most ``1 / min_share`` of them, so the list brought back
    to the driver has a fixed bound whatever the data size. The total is a
    plain count (a scan with no shuffle); only the per-key counts shuffle,
    and they combine map-side.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    hot = counts.where(F.col(key).isNotNull() & (F.col("__n") >= F.lit(min_share * total)))
    return [r[0] for r in hot.select(key).limit(int(1 / min_share) + 1).collect()]


def skew_join(big: DataFrame, small: DataFrame, key: str, condition=None, how: str = "inner",
              salt_from: str | None = None, buckets: int = 32, min_share: float = 0.01) -> DataFrame:
    """Equi-join on ``key`` that splits hot keys of ``big`` over ``buckets`` tasks.

    Rows of ``big`` with a hot key get a salt from a hash of ``salt_from`` (or
    of the whole row); the matching rows of ``small`` are copied once per salt.
    Cold keys keep salt 0 and are joined as usual. ``condition`` is an extra
    join predicate built from the two aliased frames ``b`` and ``s``.
    """
    hot = hot_keys(big, key, min_share)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    seed = F.col(salt_from) if salt_from else F.struct(*big.columns)
    b = big.withColumn("__salt", F.when(is_hot, F.pmod(F.xxhash64(seed), F.lit(buckets))).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint"))) \
        .otherwise(F.array(F.lit(0).cast("bigint")))
    s = small.withColumn("__salt", F.explode(copies))
    b, s = b.alias("b"), s.alias("s")
    cond = (F.col(f"b.{key}") == F.col(f"s.{key}")) & (F.col("b.__salt") == F.col("s.__salt"))
    if condition is not None:
        cond = cond & condition
    return b.join(s, cond, how)
