"""Least squares and principal components for matrices stored as rows, by repeated QR factorisation of row blocks.

For each pair (A, C) the rows of [A | C] are reduced block by block to triangular factors, and the factors of
neighbouring blocks again, until one is left. A block never holds more than a few times as many rows as
columns, and the conditioning is that of A, not of its square.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MERGED = 4


def _factor(table: pa.Table) -> np.ndarray:
    vectors = pa.concat_arrays(table["vec"].chunks).flatten().to_numpy().reshape(table.num_rows, -1)
    return np.linalg.qr(vectors, mode="r")


def _reduce(table: pa.Table) -> pa.Table:
    factor, first = _factor(table), table.slice(0, 1)
    ends = pa.array(np.arange(len(factor) + 1, dtype=np.int32) * factor.shape[1])
    same = {name: pa.repeat(first[name][0], len(factor)) for name in table.column_names if name != "vec"}
    return pa.table(same | {"vec": pa.ListArray.from_arrays(ends, pa.array(factor.reshape(-1)))})


def _solve(table: pa.Table) -> pa.Table:
    factor, k = _factor(table), table["k"][0].as_py()
    left, right = factor[:k, :k], factor[:k, k:]
    if len(left) < k or np.linalg.matrix_rank(left) < k:
        right, solution = right[:, :0], np.empty((0, 0))
    else:
        solution = np.linalg.solve(left, right)
    i, j = np.indices(solution.shape).reshape(2, -1)
    same = {name: pa.repeat(table[name][0], solution.size) for name in ("left_id", "right_id")}
    return pa.table(same | {"i": i, "j": j, "v": solution.reshape(-1)})


def triangular_factors(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Reduce the rows ``vec`` of each group of ``keys`` until one block is left, which one task can factor.

    ``rows`` has the keys, i (from 0), vec (doubles, equally many within a group) and any columns that are the same for a
    group. Blocks are as high as a few times their width.
    """
    rows = rows.withColumn("block", F.floor(F.col("i") / (F.size("vec") * _MERGED))).drop("i")
    rows = rows.select(*[c for c in rows.columns if c != "vec"], "vec")
    last = rows.agg(F.max("block")).first()[0] or 0
    while last:
        rows = rows.groupBy(*keys, "block").applyInArrow(_reduce, rows.schema)
        rows, last = rows.withColumn("block", F.floor(F.col("block") / _MERGED)), last // _MERGED
    return rows


def least_squares(paired: DataFrame) -> DataFrame:
    """Cells ``(left_id, right_id, i, j, v)`` of the X that makes A X - C smallest, for each pair of matrices.

    ``paired`` has left_id, right_id, i and the rows lvec of A and rvec of C, all of the same lengths within a
    pair. A pair whose A has linearly dependent columns has no unique solution and gives no rows.
    """
    stacked = F.concat(F.col("lvec"), F.col("rvec")).cast("array<double>")
    rows = paired.select("left_id", "right_id", "i", F.size("lvec").alias("k"), stacked.alias("vec")).where("k > 0")
    return triangular_factors(rows, ["left_id", "right_id"]).groupBy("left_id", "right_id").applyInArrow(
        _solve, "left_id string, right_id string, i bigint, j bigint, v double")


def _directions(table: pa.Table, most: int, least_share: float) -> pa.Table:
    # The first column holds ones, so the rest of the factor belongs to the columns without their means.
    centred = _factor(table)[1:, 1:]
    _, sizes, vectors = np.linalg.svd(centred, full_matrices=False) if centred.size else (None, np.empty(0), np.empty((0, 0)))
    shares = sizes ** 2 / max(np.sum(sizes ** 2), np.finfo(float).tiny)
    kept = min(most, int(np.sum(shares > least_share)))
    vectors = vectors[:kept]
    size = np.abs(vectors)
    top = np.argmax(size >= size.max(axis=1, initial=0, keepdims=True) * (1 - 1e-9), axis=1) if kept else np.empty(0, int)
    vectors = vectors * np.sign(vectors[np.arange(kept), top])[:, None]
    component, j = np.indices(vectors.shape).reshape(2, -1)
    return pa.table({"matrix_id": pa.repeat(table["matrix_id"][0], vectors.size), "component": pa.array(component + 1, pa.int32()),
                     "j": j, "weight": vectors.reshape(-1), "share": shares[component]})


def principal_components(rows: DataFrame, most: int = 10, least_share: float = 1e-9) -> DataFrame:
    """The directions along which the rows of each matrix vary most: matrix_id, component (from 1), j, weight and share.

    ``rows`` has matrix_id, i and vec, equally long within a matrix. At most ``most`` components are given, without
    those whose share of the variance is ``least_share`` or less. The weight largest in size is positive. One row is
    subtracted from all, so that columns of large, nearly equal numbers lose no digits, and a column of ones ahead of
    the others takes up the means: no pass over the data is needed to find them.
    """
    first = rows.groupBy("matrix_id").agg(F.min_by("vec", "i").alias("first"))
    moved = F.zip_with("vec", "first", lambda a, b: a.cast("double") - b.cast("double"))
    shifted = rows.join(first, "matrix_id").where("size(vec) > 0").select(
        "matrix_id", "i", F.concat(F.array(F.lit(1.0)), moved).alias("vec"))
    return triangular_factors(shifted, ["matrix_id"]).groupBy("matrix_id").applyInArrow(
        lambda table: _directions(table, most, least_share),
        "matrix_id string, component int, j bigint, weight double, share double")
