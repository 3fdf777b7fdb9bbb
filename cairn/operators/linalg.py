"""Integer vectors and matrices stored as tables.

A matrix is a set of rows ``(matrix_id, i, vec ARRAY<BIGINT>)`` with ``i`` from
0; its cell form is ``(matrix_id, i, j, v)``. Matrices come in sets: a set id
is the matrix id without its last letter, and the letter names the member
(``a``, ``b``, ...). Jobs that combine two matrices or vectors take a list of
``(left_member, right_member)`` pairs and apply them inside every set.

All arithmetic is on 64-bit integers; with ANSI mode on, an overflow raises
instead of wrapping. Shapes travel as small per-matrix tables, so checks are
joins, never driver-side loops; adaptive execution broadcasts those tables
once their measured size is below the broadcast threshold.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.operators import regression, tiles

log = logging.getLogger(__name__)

NOT_IN_INTEGERS = "[^0-9 -]"


def set_of(matrix_id: Column) -> Column:
    """The set a matrix belongs to: its id without the last letter."""
    return F.substring(matrix_id, F.lit(1), F.length(matrix_id) - 1)


def member_of(matrix_id: Column) -> Column:
    """The member letter of a matrix within its set."""
    return F.substring(matrix_id, F.lit(-1), F.lit(1))


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Parse one text line per matrix row: ``(matrix_id, i, vec, ok)``.

    Cells are separated by one or more spaces; leading and trailing spaces are
    ignored. ``ok`` is false when a token is not a 64-bit integer. Repeated
    copies of a line are kept once.
    """
    trimmed = F.trim(F.col("line"))
    tokens = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " +", -1))
    cells = tokens.try_cast("array<bigint>")
    ok = ~F.col("line").rlike(NOT_IN_INTEGERS) & F.forall(cells, lambda v: v.isNotNull())
    return (
        lines.dropDuplicates(["matrix_id", "line_no"])
        .select(
            "matrix_id",
            (F.col("line_no") - 1).cast("bigint").alias("i"),
            cells.alias("vec"),
            ok.alias("ok"),
        )
    )


def read_matrices(lines: DataFrame) -> DataFrame:
    """Matrix rows, leaving out every matrix that has a token which is not an integer."""
    return accepted_matrices(parse_matrix_lines(lines))


def accepted_matrices(parsed: DataFrame) -> DataFrame:
    """Rows of the matrices that ``parse_matrix_lines`` found no fault in."""
    rejected = parsed.where(~F.col("ok")).select("matrix_id").distinct()
    return parsed.join(rejected, "matrix_id", "left_anti").select("matrix_id", "i", "vec")


def unusable_matrices(parsed: DataFrame) -> DataFrame:
    """Ids of the matrices in the result of ``parse_matrix_lines`` that hold other tokens or rows of differing length."""
    size = F.size("vec")
    return parsed.groupBy("matrix_id").agg(F.every("ok").alias("ok"), F.min(size).alias("least"), F.max(size).alias("most")).where(
        "not ok or least <> most").select("matrix_id")


def rejected_matrices(lines: DataFrame) -> DataFrame:
    """Ids of matrices rejected by ``read_matrices``, to report."""
    return parse_matrix_lines(lines).where(~F.col("ok")).select("matrix_id").distinct()


def matrix_from_vectors(vectors: DataFrame, matrix_id: str, order: list[Column]) -> DataFrame:
    """Wrap an existing table of vectors (column ``vec``) as the matrix ``matrix_id``, numbering
    rows 0, 1, ... in ``order`` across the whole cluster."""
    from cairn.operators.ordering import global_rank

    ranked = global_rank(vectors.select(*[c for c in vectors.columns]), order, "__row")
    return ranked.select(F.lit(matrix_id).alias("matrix_id"), (F.col("__row") - 1).alias("i"),
                         F.col("vec").cast("array<bigint>").alias("vec"))


def read_vectors(lines: DataFrame) -> DataFrame:
    """Every line as a vector ``(matrix_id, i, vec)``; a line with a non-integer token is skipped."""
    return parse_matrix_lines(lines).where("ok").select("matrix_id", "i", "vec")


def to_cells(rows: DataFrame) -> DataFrame:
    return rows.select("matrix_id", "i", F.posexplode("vec").alias("j", "v")).withColumn("j", F.col("j").cast("bigint"))


def shape(rows: DataFrame) -> DataFrame:
    """Per matrix: rows, cells in row 0, fewest and most cells in a row, and whether it is ragged."""
    size = F.size("vec").cast("bigint")
    return rows.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(F.col("i") == 0, size)).alias("n_cols"),
        F.min(size).alias("min_cols"),
        F.max(size).alias("max_cols"),
    ).withColumn("ragged", F.col("min_cols") != F.col("max_cols"))


def corner_requests(shapes: DataFrame) -> DataFrame:
    """For each matrix: (0, 0), the last cell, one column past row 0, and one row past the end."""
    reqs = F.array(
        F.struct(F.lit(0).cast("bigint").alias("i"), F.lit(0).cast("bigint").alias("j")),
        F.struct((F.col("n_rows") - 1).alias("i"), (F.col("n_cols") - 1).alias("j")),
        F.struct(F.lit(0).cast("bigint").alias("i"), F.col("n_cols").alias("j")),
        F.struct(F.col("n_rows").alias("i"), F.lit(0).cast("bigint").alias("j")),
    )
    return shapes.select("matrix_id", F.explode(reqs).alias("r")).select("matrix_id", "r.i", "r.j")


def get_cells(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The cell at (i, j) for each distinct request whose row exists; -1 when j is outside the row.

    Requests for a row that does not exist give no row; they are counted and
    logged as errors.
    """
    wanted = requests.select("matrix_id", "i", "j").distinct()
    found = wanted.join(rows, ["matrix_id", "i"], "inner")
    in_row = (F.col("j") >= 0) & (F.col("j") < F.size("vec"))
    return found.select("matrix_id", "i", "j",
                        F.when(in_row, F.get(F.col("vec"), F.col("j").cast("int"))).otherwise(F.lit(-1)).cast("bigint").alias("v"))


def missing_row_requests(rows: DataFrame, requests: DataFrame) -> DataFrame:
    return requests.select("matrix_id", "i", "j").distinct().join(rows, ["matrix_id", "i"], "left_anti")


def member_pairs(rows: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """``(left_id, right_id)`` for each requested pair of members present in a set."""
    ids = rows.select("matrix_id").distinct().select(
        "matrix_id", set_of(F.col("matrix_id")).alias("set_id"), member_of(F.col("matrix_id")).alias("member"))
    wanted = rows.sparkSession.createDataFrame(pairs, "left_member string, right_member string")
    left = ids.select("set_id", F.col("member").alias("left_member"), F.col("matrix_id").alias("left_id"))
    right = ids.select("set_id", F.col("member").alias("right_member"), F.col("matrix_id").alias("right_id"))
    return (left.join(F.broadcast(wanted), "left_member")
            .join(right, ["set_id", "right_member"])
            .select("left_id", "right_id"))


def _paired_rows(rows: DataFrame, pair_ids: DataFrame, how: str = "inner") -> DataFrame:
    """Rows of both sides of each pair, matched on ``i``."""
    left = rows.select(F.col("matrix_id").alias("left_id"), "i", F.col("vec").alias("lvec"))
    right = rows.select(F.col("matrix_id").alias("right_id"), "i", F.col("vec").alias("rvec"))
    return left.join(pair_ids, "left_id").join(right, ["right_id", "i"], how)


def equals(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """Per pair: same number of rows, and every row i the same length and values on both sides."""
    shapes = shape(rows).select("matrix_id", "n_rows")
    same = (_paired_rows(rows, pair_ids)
            .groupBy("left_id", "right_id").agg(F.count_if(F.col("lvec") == F.col("rvec")).alias("n_equal")))
    ls = shapes.select(F.col("matrix_id").alias("left_id"), F.col("n_rows").alias("ln"))
    rs = shapes.select(F.col("matrix_id").alias("right_id"), F.col("n_rows").alias("rn"))
    joined = pair_ids.join(ls, "left_id").join(rs, "right_id").join(same, ["left_id", "right_id"], "left")
    eq = (F.col("ln") == F.col("rn")) & (F.coalesce(F.col("n_equal"), F.lit(0)) == F.col("ln"))
    return joined.select("left_id", "right_id", eq.alias("equal"))


def _conforming_pairs(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """Pairs with the same row count and the same length in every row."""
    shapes = shape(rows).select("matrix_id", "n_rows")
    same_len = (_paired_rows(rows, pair_ids)
                .groupBy("left_id", "right_id").agg(F.count_if(F.size("lvec") == F.size("rvec")).alias("n_same")))
    ls = shapes.select(F.col("matrix_id").alias("left_id"), F.col("n_rows").alias("ln"))
    rs = shapes.select(F.col("matrix_id").alias("right_id"), F.col("n_rows").alias("rn"))
    checked = pair_ids.join(ls, "left_id").join(rs, "right_id").join(same_len, ["left_id", "right_id"], "left")
    return checked.where((F.col("ln") == F.col("rn")) & (F.col("n_same") == F.col("ln"))).select("left_id", "right_id")


def add(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """Element-wise sums for pairs of the same shape; a pair whose shapes differ gives no rows."""
    ok = _conforming_pairs(rows, pair_ids)
    paired = _paired_rows(rows, ok)
    return paired.select("left_id", "right_id", "i",
                         F.zip_with("lvec", "rvec", lambda x, y: x + y).alias("vec"))


def mismatched_pairs(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    return pair_ids.join(_conforming_pairs(rows, pair_ids), ["left_id", "right_id"], "left_anti")


def rectangular(rows: DataFrame) -> DataFrame:
    """Rows of the matrices that are not ragged."""
    flat = shape(rows).where(~F.col("ragged")).select("matrix_id")
    return rows.join(flat, "matrix_id", "left_semi")


def transpose(rows: DataFrame, width: int = 64) -> DataFrame:
    """Swap rows and columns of every rectangular matrix; ragged ones give no rows.

    Rows travel in pieces of ``width`` cells. The pieces of the same columns meet in one task, which holds
    ``width`` of the new rows at a time and orders them by the old row index.
    """
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size("vec") - 1) / width)),
                         lambda piece: F.slice("vec", piece.cast("int") * width + 1, F.lit(width)))
    cut = rectangular(rows).where(F.size("vec") > 0).select("matrix_id", "i", F.posexplode(pieces).alias("piece", "cells"))
    bands = cut.groupBy("matrix_id", "piece").agg(F.array_sort(F.collect_list(F.struct("i", "cells"))).alias("band"))
    columns = F.transform(F.sequence(F.lit(0), F.size(F.col("band")[0]["cells"]) - 1),
                          lambda at: F.transform("band", lambda row: row["cells"][at]))
    return bands.select("matrix_id", "piece", F.posexplode(columns).alias("at", "vec")).select(
        "matrix_id", (F.col("piece").cast("bigint") * width + F.col("at")).alias("i"), "vec")


def transpose_cells(rows: DataFrame) -> DataFrame:
    """Transpose of every rectangular matrix in cell form ``(matrix_id, i, j, v)``.

    Only indices swap, so nothing is grouped: the form to keep for a tall
    matrix, whose transposed rows would each hold a whole column.
    """
    cells = to_cells(rectangular(rows))
    return cells.select("matrix_id", F.col("j").alias("i"), F.col("i").alias("j"), "v")


def _complete_shapes(rows: DataFrame) -> DataFrame:
    """Rows and columns of the matrices that are not ragged and lack no row."""
    size = F.size("vec").cast("bigint")
    return (rows.groupBy("matrix_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("i").alias("last"), F.min("i").alias("first"),
                 F.min(size).alias("n_cols"), F.max(size).alias("most"))
            .where("n_cols = most and first = 0 and last = n_rows - 1").select("matrix_id", "n_rows", "n_cols"))


def _conforming_products(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    shapes = _complete_shapes(rows)
    a_shape = shapes.toDF("left_id", "a_rows", "a_cols")
    b_shape = shapes.toDF("right_id", "b_rows", "b_cols")
    return (pair_ids.join(a_shape, "left_id").join(b_shape, "right_id").where("a_cols = b_rows")
            .select("left_id", "right_id", "a_rows", "a_cols", "b_cols"))


def multiply(rows: DataFrame, pair_ids: DataFrame, tile: int = tiles.TILE, stretch: int = tiles.STRETCH) -> DataFrame:
    """``A x B`` for each (left, right) pair where neither is ragged or lacks rows and A's row length is B's
    row count. Every output cell is produced, zeros included; one that does not fit 64 bits fails the job."""
    return tiles.multiply(rows, _conforming_products(rows, pair_ids), tile, stretch)


def multiply_mismatched(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """Pairs that ``multiply`` leaves out, found from the per-matrix shapes alone."""
    ok = _conforming_products(rows, pair_ids).select("left_id", "right_id")
    return pair_ids.join(ok, ["left_id", "right_id"], "left_anti")


def gram(rows: DataFrame, tile: int = tiles.TILE, stretch: int = tiles.STRETCH) -> DataFrame:
    """``A^T A`` of each complete, rectangular matrix: v(i, j) = sum over t of A[t][i] A[t][j], zeros included."""
    return tiles.gram(rows, _complete_shapes(rows), tile, stretch)


def least_squares(rows: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """For each pair (A, C) with equally many rows, the X that makes the squares of all cells of A X - C smallest.

    Ragged matrices, those lacking rows, and an A with linearly dependent columns give no rows.
    """
    shapes = _complete_shapes(rows)
    ok = (pair_ids.join(shapes.toDF("left_id", "a_rows", "k"), "left_id")
          .join(shapes.toDF("right_id", "c_rows", "m"), "right_id").where("a_rows = c_rows").select("left_id", "right_id"))
    return regression.least_squares(_paired_rows(rows, ok))


def to_text(rows: DataFrame) -> DataFrame:
    """Each row as ``(matrix_id, line_no, text)``: cells in decimal joined by one space."""
    return rows.select("matrix_id", (F.col("i") + 1).alias("line_no"),
                       F.array_join(F.transform("vec", lambda x: x.cast("string")), " ").alias("text"))


def write_text(rows: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write every matrix to its own folder ``matrix_id=<id>``, one line per row in row order.

    Rows are range-partitioned by (matrix, row) and sorted inside each task, so a
    large matrix spreads over several ordered part files instead of one task.
    """
    lines = to_text(rows)
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartitionByRange(n, "matrix_id", "line_no").sortWithinPartitions("matrix_id", "line_no")
     .select("matrix_id", F.col("text").alias("value"))
     .write.mode(mode).partitionBy("matrix_id").text(path))
    return path


# -- vectors -----------------------------------------------------------------

def vector_profile(vectors: DataFrame, p: int = 3) -> DataFrame:
    """Length, the element at position ``p`` (-1 outside the vector) and the text form."""
    inside = (F.lit(p) >= 0) & (F.lit(p) < F.size("vec"))
    return vectors.select(
        "matrix_id", "i",
        F.size("vec").cast("bigint").alias("length"),
        F.when(inside, F.get(F.col("vec"), F.lit(p))).otherwise(F.lit(-1)).cast("bigint").alias("element"),
        F.array_join(F.transform("vec", lambda x: x.cast("string")), " ").alias("text"),
    )


def vector_compare(vectors: DataFrame, pair_ids: DataFrame) -> DataFrame:
    paired = _paired_rows(vectors, pair_ids)
    return paired.select("left_id", "right_id", "i", (F.col("lvec") == F.col("rvec")).alias("equal"))


def vector_add(vectors: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """Element-wise sums; an empty vector (not NULL, not padded) when the lengths differ."""
    paired = _paired_rows(vectors, pair_ids)
    summed = F.when(F.size("lvec") == F.size("rvec"), F.zip_with("lvec", "rvec", lambda x, y: x + y)) \
        .otherwise(F.array().cast("array<bigint>"))
    return paired.select("left_id", "right_id", "i", summed.alias("vec"))


def vector_scale(vectors: DataFrame, k: int) -> DataFrame:
    return vectors.select("matrix_id", "i", F.transform("vec", lambda x: x * F.lit(k).cast("bigint")).alias("vec"))


def vector_outer(vectors: DataFrame, pair_ids: DataFrame) -> DataFrame:
    """Row r of the outer product is the right vector times element r of the left one."""
    paired = _paired_rows(vectors, pair_ids)
    exploded = paired.select("left_id", "right_id", "i", F.posexplode("lvec").alias("r", "x"), "rvec")
    return exploded.select("left_id", "right_id", "i", F.col("r").cast("bigint").alias("r"),
                           F.transform("rvec", lambda y: y * F.col("x")).alias("vec"))
