"""Exact products of integer matrices, tile by tile.

Matrices are rows ``(matrix_id, i, vec)``. The output is cut into square tiles and the inner dimension into
stretches. One task adds up a whole tile, stretch after stretch, so no partial result is shuffled and memory is
bounded whatever the sides of the matrices. Tiles grow with the matrices up to a limit, which keeps the number
of times that a row slice is sent small; slices travel in the narrowest integers that hold them.

Cells are split into limbs of 22 bits, whose products floating-point matrix multiplication adds up without
rounding. The sums stay in limbs until all stretches are added; a cell that does not fit 64 bits then fails
the job.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE = 256  # least side of an output tile
STRETCH = 1024  # inner positions multiplied at a time
_TILES, _LARGEST = 8, 2048  # tiles along the longer side of the output, unless they would get larger than this
_LIMB, _MASK = 22, (1 << 22) - 1
_EXACT = 512  # products of two limbs that a double can add up exactly
_UNCARRIED = 1 << 17  # inner positions whose limb products 64 bits can add up
_CHUNK = 1 << 18  # cells returned at a time
_KEYS = ["left_id", "right_id", "top", "first"]
_CELLS = "left_id string, right_id string, i bigint, j bigint, low bigint, mid bigint, high bigint"


def _limbs(values: np.ndarray) -> list[np.ndarray]:
    """Matrices that add up to ``values`` when weighted by 1, 2^22 and 2^44; zero ones at the end are left out."""
    size, sign = np.abs(values).view(np.uint64), np.sign(values).astype(np.float64)
    limbs = [sign * ((size >> np.uint64(shift)) & np.uint64(_MASK)).astype(np.float64) for shift in (0, _LIMB, 2 * _LIMB)]
    while len(limbs) > 1 and not limbs[-1].any():
        limbs.pop()
    return limbs


def _add_product(sums: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add ``left @ right`` to five matrices of sums, weighted by powers of 2^22."""
    for first in range(0, left.shape[1], _EXACT):
        rights = _limbs(right[first:first + _EXACT])
        for x, a in enumerate(_limbs(left[:, first:first + _EXACT])):
            for y, b in enumerate(rights):
                sums[x + y] += (a @ b).astype(np.int64)


def _carry(sums: np.ndarray) -> None:
    """Bring all sums but the last below 2^22."""
    for place in range(4):
        sums[place + 1] += sums[place] >> _LIMB
        sums[place] &= _MASK


def _packed(parts: pd.Series) -> pd.Series:
    """Each list of integers in the fewest bytes a cell, after a byte that tells how many."""

    def pack(part: np.ndarray) -> bytes:
        width = next(w for w in (1, 2, 4, 8) if not len(part) or (
            np.iinfo(f"i{w}").min <= part.min() and part.max() <= np.iinfo(f"i{w}").max))
        return bytes([width]) + part.astype(f"i{width}").tobytes()

    return parts.map(pack)


def _side(slices: list[tuple[int, bytes]]) -> np.ndarray:
    """The packed rows of one side as a matrix, in the order of their positions."""
    return np.stack([np.frombuffer(part, dtype=f"i{part[0]}", offset=1) for _, part in sorted(slices)]).astype(np.int64)


def _tile_cells(inner_first: bool):
    """Add up tiles from slices sorted by tile and stretch; with ``inner_first`` the left ones are rows of its transpose."""

    def cells(batches):
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (left_id, right_id, top, first), tile in groupby(rows, itemgetter(0, 1, 2, 3)):
            sums, added = None, 0
            for _, stretch in groupby(tile, itemgetter(4)):
                sides = [], []
                for *_, at, part, is_right in stretch:
                    sides[is_right].append((at, part))
                left, right = map(_side, sides)
                left = left.T if inner_first else left
                if sums is None:
                    sums = np.zeros((5, left.shape[0], right.shape[1]), dtype=np.int64)
                if added + len(right) > _UNCARRIED:
                    _carry(sums)
                    added = 0
                _add_product(sums, left, right)
                added += len(right)
            _, height, width = sums.shape
            step = max(1, _CHUNK // width)
            for row in range(0, height, step):
                part = sums[:, row:row + step]
                _carry(part)
                n = part.shape[1] * width
                i, j = top + row + np.arange(part.shape[1]), first + np.arange(width)
                low, mid = part[0] + (part[1] << _LIMB), part[2] + (part[3] << _LIMB)
                yield pa.RecordBatch.from_pydict({
                    "left_id": pa.repeat(left_id, n), "right_id": pa.repeat(right_id, n), "i": np.repeat(i, width),
                    "j": np.tile(j, len(i)), "low": low.reshape(-1), "mid": mid.reshape(-1), "high": part[4].reshape(-1)})

    return cells


def _tile_side(longest: Column, least: int) -> Column:
    return F.greatest(F.lit(least), F.least(F.lit(_LARGEST), F.ceil(longest / _TILES))).cast("bigint")


def _starts(length: str, step: Column) -> Column:
    """One row per block of ``step`` positions of a side ``length`` (a column) long: where it starts."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(length) - 1, step))


def _slice(start: str, size: Column) -> Column:
    return F.pandas_udf(_packed, "binary")(F.slice("vec", (F.col(start) + 1).cast("int"), size.cast("int")))


def _start_of(position: str, step: Column) -> Column:
    return F.col(position) - F.col(position) % step


def _add_up(left: DataFrame, right: DataFrame, inner_first: bool) -> DataFrame:
    """Multiply matching slices and add the results of all stretches."""
    columns = [*_KEYS, "stretch", "at", "part"]
    slices = left.select(*columns, F.lit(0).alias("is_right")).union(right.select(*columns, F.lit(1)))
    sums = slices.repartition(*_KEYS).sortWithinPartitions(*_KEYS, "stretch").mapInArrow(_tile_cells(inner_first), _CELLS)
    carried = F.col("mid") + F.shiftright("low", 44)
    top = F.try_add(carried, F.try_multiply(F.col("high"), F.lit(1 << 44)))
    value = F.shiftleft("top", 44) + F.col("low").bitwiseAND(F.lit((1 << 44) - 1))
    overflow = F.raise_error(F.concat_ws(" ", F.lit("a cell does not fit 64 bits:"), "left_id", "right_id", "i", "j"))
    return sums.withColumn("top", top).select(
        "left_id", "right_id", "i", "j",
        F.when(F.col("top").between(-(1 << 19), (1 << 19) - 1), value).otherwise(overflow.cast("bigint")).alias("v"))


def multiply(rows: DataFrame, sizes: DataFrame, tile: int = TILE, stretch: int = STRETCH) -> DataFrame:
    """Cells ``(left_id, right_id, i, j, v)`` of the products listed in ``sizes``, zeros included.

    ``sizes`` has left_id, right_id and the lengths a_rows, a_cols and b_cols; both matrices must be
    complete and rectangular, with as many rows on the right as the left has columns.
    """
    side, inner = F.col("side"), F.lit(stretch).cast("bigint")
    sizes = sizes.where("b_cols > 0").withColumn("side", _tile_side(F.greatest("a_rows", "b_cols"), tile))
    left = (rows.withColumnRenamed("matrix_id", "left_id").join(sizes, "left_id")
            .withColumn("stretch", _starts("a_cols", inner)).withColumn("part", _slice("stretch", inner))
            .select("*", _starts("b_cols", side).alias("first"), _start_of("i", side).alias("top"), F.col("i").alias("at")))
    right = (rows.withColumnRenamed("matrix_id", "right_id").join(sizes, "right_id")
             .withColumn("first", _starts("b_cols", side)).withColumn("part", _slice("first", side))
             .select("*", _starts("a_rows", side).alias("top"), _start_of("i", inner).alias("stretch"), F.col("i").alias("at")))
    return _add_up(left, right, inner_first=False)


def gram(rows: DataFrame, sizes: DataFrame, tile: int = TILE, stretch: int = STRETCH) -> DataFrame:
    """Cells ``(matrix_id, i, j, v)`` of the transpose of each matrix times the matrix itself.

    ``sizes`` has matrix_id and n_cols of the complete, rectangular matrices to use.
    """
    side = F.col("side")
    sizes = sizes.where("n_cols > 0").select("matrix_id", "n_cols", _tile_side(F.col("n_cols"), tile).alias("side"))
    placed = rows.join(sizes, "matrix_id").select(
        F.col("matrix_id").alias("left_id"), F.col("matrix_id").alias("right_id"), F.col("i").alias("at"),
        _start_of("i", F.lit(stretch).cast("bigint")).alias("stretch"), "vec", "n_cols", "side")
    left = placed.withColumn("top", _starts("n_cols", side)).withColumn("part", _slice("top", side))
    right = placed.withColumn("first", _starts("n_cols", side)).withColumn("part", _slice("first", side))
    cells = _add_up(left.withColumn("first", _starts("n_cols", side)), right.withColumn("top", _starts("n_cols", side)),
                    inner_first=True)
    return cells.select(F.col("left_id").alias("matrix_id"), "i", "j", "v")
