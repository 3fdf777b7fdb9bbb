"""Queries over stored integer matrices and vectors (table ``matrix_lines``).

Every set holds members a (n x k), b (k x p), c and d (shaped as a; d differs
from a in one cell), e (a with other spacing) and r (a with one short row).
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import linalg as ops
from cairn.operators import regression
from cairn.session import read_table, scratch_path, spread
from cairn.sources.text import read_text_numbered

log = logging.getLogger(__name__)


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.read_matrices(read_table(spark, data_dir, "matrix_lines"))


def stored_rows(spark: SparkSession, data_dir: str, table: str = "matrix_lines") -> DataFrame:
    """Matrix rows parsed once into a table of their own, for jobs that read them several times."""
    path = scratch_path(spark, "matrix-rows")
    ops.parse_matrix_lines(spread(read_table(spark, data_dir, table))).write.parquet(path)
    return ops.accepted_matrices(spark.read.parquet(path))


def report_pairs(pairs: DataFrame, problem: str, what: str = "pairs") -> DataFrame:
    """Store the pairs (or matrices) that a job leaves out in a table of their own and log how many there are and where."""
    spark, path = pairs.sparkSession, scratch_path(pairs.sparkSession, f"rejected-{what}")
    pairs.write.parquet(path)
    stored = spark.read.parquet(path)
    found = stored.count()
    if found:
        log.error("%d %s %s; they are listed in %s", found, what, problem, path)
    return stored


def _wanted_pairs(lines: DataFrame, left: str, right: str) -> DataFrame:
    """The (left, right) pair of every set that has either member, whether or not the other is there."""
    set_id = ops.set_of(F.col("matrix_id"))
    sets = lines.where(ops.member_of(F.col("matrix_id")).isin(left, right)).select(set_id.alias("set_id")).distinct()
    return sets.select(F.concat("set_id", F.lit(left)).alias("left_id"), F.concat("set_id", F.lit(right)).alias("right_id"))


def vector_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.read_vectors(read_table(spark, data_dir, "matrix_lines"))


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "matrix_lines")
    bad = ops.rejected_matrices(lines).count()
    if bad:
        log.warning("rejected %d matrices with non-integer cells", bad)
    return ops.read_matrices(lines)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.shape(matrix_rows(spark, data_dir))


def matrix_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corner cells of every matrix, plus one request past the last column and one past the last row."""
    rows = matrix_rows(spark, data_dir)
    requests = ops.corner_requests(ops.shape(rows))
    missing = ops.missing_row_requests(rows, requests).count()
    if missing:
        log.error("%d requested cells name a row that does not exist", missing)
    return ops.get_cells(rows, requests)


def matrix_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = matrix_rows(spark, data_dir)
    pairs = ops.member_pairs(rows, [("a", m) for m in "abcder"])
    return ops.equals(rows, pairs)


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_rows(spark, data_dir)
    pairs = ops.member_pairs(rows, [("a", "c"), ("a", "r")])
    report_pairs(ops.mismatched_pairs(rows, pairs), "differ in shape and were not added")
    return ops.add(rows, pairs)


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.transpose(matrix_rows(spark, data_dir))


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_rows(spark, data_dir)
    pairs = ops.member_pairs(rows, [("a", "b")])
    report_pairs(ops.multiply_mismatched(rows, pairs), "do not conform and were not multiplied")
    return ops.multiply(rows, pairs)


def matrix_multiply_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of large matrices (table ``large_matrix_lines``), stored; the elapsed time is logged."""
    start, rows = time.perf_counter(), stored_rows(spark, data_dir, "large_matrix_lines")
    pairs = _wanted_pairs(read_table(spark, data_dir, "large_matrix_lines"), "a", "b")
    report_pairs(ops.multiply_mismatched(rows, pairs), "do not conform and were not multiplied")
    path = scratch_path(spark, "large-product")
    ops.multiply(rows, pairs).write.parquet(path)
    log.info("large products took %.3f s", time.perf_counter() - start)
    return spark.read.parquet(path)


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.gram(stored_rows(spark, data_dir).where(ops.member_of(F.col("matrix_id")) == "a"))


def least_squares_solve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix c fitted by the columns of matrix a of its set; pairs without a unique solution are reported."""
    pairs, path = _wanted_pairs(read_table(spark, data_dir, "matrix_lines"), "a", "c"), scratch_path(spark, "least-squares")
    ops.least_squares(stored_rows(spark, data_dir), pairs).write.parquet(path)
    solved = spark.read.parquet(path)
    report_pairs(pairs.join(solved, ["left_id", "right_id"], "left_anti"), "have no unique solution")
    return solved


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten principal components of every matrix; matrices that are not rectangular tables of integers are reported."""
    path = scratch_path(spark, "matrix-rows")
    ops.parse_matrix_lines(spread(read_table(spark, data_dir, "matrix_lines"))).write.parquet(path)
    parsed = spark.read.parquet(path)
    unusable = report_pairs(ops.unusable_matrices(parsed), "are not rectangular tables of integers", "matrices")
    return regression.principal_components(parsed.join(unusable, "matrix_id", "left_anti").select("matrix_id", "i", "vec"))


def matrix_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix written to its own text folder, then read back with line numbers."""
    target = ops.write_text(matrix_rows(spark, data_dir), scratch_path(spark, "matrix-text"))
    back = read_text_numbered(spark, target, per_folder=True)
    return back.select(F.col("matrix_id").cast("string"), "line_no", F.col("value").alias("text"))


def vector_profile(spark: SparkSession, data_dir: str, p: int = 3) -> DataFrame:
    return ops.vector_profile(vector_rows(spark, data_dir), p)


def vector_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = vector_rows(spark, data_dir)
    return ops.vector_compare(rows, ops.member_pairs(rows, [("a", m) for m in "cder"]))


def vector_add(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = vector_rows(spark, data_dir)
    return ops.vector_add(rows, ops.member_pairs(rows, [("a", "c"), ("a", "r")]))


def vector_scale(spark: SparkSession, data_dir: str, k: int = -3) -> DataFrame:
    return ops.vector_scale(vector_rows(spark, data_dir), k)


def vector_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = vector_rows(spark, data_dir)
    return ops.vector_outer(rows, ops.member_pairs(rows, [("b", "c")]))


# -- Reference SQL (DuckDB) ---------------------------------------------------

ROWS_CTE = r"""
WITH lines AS (SELECT DISTINCT matrix_id, line_no, line FROM matrix_lines),
toks AS (
  SELECT matrix_id, line_no - 1 AS i,
         CASE WHEN trim(line) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(trim(line), ' +') END AS t
  FROM lines
),
parsed AS (
  SELECT matrix_id, CAST(i AS BIGINT) AS i, list_transform(t, lambda x: TRY_CAST(x AS BIGINT)) AS vec,
         list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS ok
  FROM toks
),
vectors AS (SELECT matrix_id, i, vec FROM parsed WHERE coalesce(ok, true)),
rows_ AS (
  SELECT matrix_id, i, vec FROM parsed
  WHERE matrix_id NOT IN (SELECT matrix_id FROM parsed WHERE NOT coalesce(ok, true))
),
shapes AS (
  SELECT matrix_id, CAST(count(*) AS BIGINT) AS n_rows,
         CAST(max(CASE WHEN i = 0 THEN len(vec) END) AS BIGINT) AS n_cols,
         CAST(min(len(vec)) AS BIGINT) AS min_cols, CAST(max(len(vec)) AS BIGINT) AS max_cols
  FROM rows_ GROUP BY matrix_id
),
cells AS (
  SELECT matrix_id, i, CAST(j - 1 AS BIGINT) AS j, vec[j] AS v
  FROM rows_, range(1, 100000) AS g(j) WHERE j <= len(vec)
),
sets AS (
  SELECT DISTINCT matrix_id, substr(matrix_id, 1, length(matrix_id) - 1) AS set_id, right(matrix_id, 1) AS member FROM rows_
)
"""

READ_MATRIX_SQL = ROWS_CTE + "SELECT matrix_id, i, vec FROM rows_"

MATRIX_SHAPE_SQL = ROWS_CTE + "SELECT matrix_id, n_rows, n_cols, min_cols, max_cols, min_cols <> max_cols AS ragged FROM shapes"

MATRIX_GET_SQL = ROWS_CTE + """
, req AS (
  SELECT DISTINCT matrix_id, i, j FROM (
    SELECT matrix_id, 0::BIGINT AS i, 0::BIGINT AS j FROM shapes
    UNION ALL SELECT matrix_id, n_rows - 1, n_cols - 1 FROM shapes
    UNION ALL SELECT matrix_id, 0, n_cols FROM shapes
    UNION ALL SELECT matrix_id, n_rows, 0 FROM shapes)
)
SELECT q.matrix_id, q.i, q.j,
       CAST(CASE WHEN q.j >= 0 AND q.j < len(r.vec) THEN r.vec[q.j + 1] ELSE -1 END AS BIGINT) AS v
FROM req q JOIN rows_ r ON q.matrix_id = r.matrix_id AND q.i = r.i
"""

MATRIX_EQUALS_SQL = ROWS_CTE + """
, pairs AS (
  SELECT l.matrix_id AS left_id, r.matrix_id AS right_id
  FROM sets l JOIN sets r ON l.set_id = r.set_id
  WHERE l.member = 'a' AND r.member IN ('a', 'b', 'c', 'd', 'e', 'r')
)
SELECT p.left_id, p.right_id,
       (SELECT count(*) FROM rows_ WHERE matrix_id = p.left_id) = (SELECT count(*) FROM rows_ WHERE matrix_id = p.right_id)
       AND (SELECT count(*) FROM rows_ WHERE matrix_id = p.left_id) =
           (SELECT count(*) FROM rows_ a JOIN rows_ b ON a.i = b.i AND a.vec = b.vec
            WHERE a.matrix_id = p.left_id AND b.matrix_id = p.right_id) AS equal
FROM pairs p
"""

MATRIX_ADD_SQL = ROWS_CTE + """
, pairs AS (
  SELECT l.matrix_id AS left_id, r.matrix_id AS right_id
  FROM sets l JOIN sets r ON l.set_id = r.set_id
  WHERE l.member = 'a' AND r.member IN ('c', 'r')
), ok AS (
  SELECT p.* FROM pairs p
  WHERE (SELECT count(*) FROM rows_ WHERE matrix_id = p.left_id) = (SELECT count(*) FROM rows_ WHERE matrix_id = p.right_id)
    AND (SELECT count(*) FROM rows_ WHERE matrix_id = p.left_id) =
        (SELECT count(*) FROM rows_ a JOIN rows_ b ON a.i = b.i AND len(a.vec) = len(b.vec)
         WHERE a.matrix_id = p.left_id AND b.matrix_id = p.right_id)
)
SELECT ok.left_id, ok.right_id, a.i, list_transform(list_zip(a.vec, b.vec), lambda z: z[1] + z[2]) AS vec
FROM ok JOIN rows_ a ON a.matrix_id = ok.left_id JOIN rows_ b ON b.matrix_id = ok.right_id AND b.i = a.i
"""

MATRIX_TRANSPOSE_SQL = ROWS_CTE + """
SELECT c.matrix_id, c.j AS i, list(c.v ORDER BY c.i) AS vec
FROM cells c JOIN shapes s USING (matrix_id) WHERE s.min_cols = s.max_cols
GROUP BY c.matrix_id, c.j
"""

MATRIX_MULTIPLY_SQL = ROWS_CTE + """
, pairs AS (
  SELECT l.matrix_id AS left_id, r.matrix_id AS right_id
  FROM sets l JOIN sets r ON l.set_id = r.set_id
  JOIN shapes sl ON sl.matrix_id = l.matrix_id JOIN shapes sr ON sr.matrix_id = r.matrix_id
  WHERE l.member = 'a' AND r.member = 'b' AND sl.min_cols = sl.max_cols AND sr.min_cols = sr.max_cols
    AND sl.n_cols = sr.n_rows
)
SELECT p.left_id, p.right_id, a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM pairs p JOIN cells a ON a.matrix_id = p.left_id JOIN cells b ON b.matrix_id = p.right_id AND b.i = a.j
GROUP BY p.left_id, p.right_id, a.i, b.j
"""

MATRIX_GRAM_SQL = ROWS_CTE + """
SELECT x.matrix_id, x.j AS i, y.j AS j, CAST(sum(x.v * y.v) AS BIGINT) AS v
FROM cells x JOIN cells y ON x.matrix_id = y.matrix_id AND x.i = y.i
JOIN shapes s ON s.matrix_id = x.matrix_id
WHERE right(x.matrix_id, 1) = 'a' AND s.min_cols = s.max_cols
GROUP BY x.matrix_id, x.j, y.j
"""

MATRIX_MULTIPLY_LARGE_SQL = MATRIX_MULTIPLY_SQL.replace("FROM matrix_lines", "FROM large_matrix_lines")

MATRIX_TO_TEXT_SQL = ROWS_CTE + """
SELECT matrix_id, i + 1 AS line_no, array_to_string(list_transform(vec, lambda x: CAST(x AS VARCHAR)), ' ') AS text FROM rows_
"""

VECTOR_PROFILE_SQL = ROWS_CTE + """
SELECT matrix_id, i, CAST(len(vec) AS BIGINT) AS length,
       CAST(CASE WHEN 3 < len(vec) THEN vec[4] ELSE -1 END AS BIGINT) AS element,
       array_to_string(list_transform(vec, lambda x: CAST(x AS VARCHAR)), ' ') AS text
FROM vectors
"""

VECTOR_PAIRS_CTE = """
, vsets AS (SELECT DISTINCT matrix_id, substr(matrix_id, 1, length(matrix_id) - 1) AS set_id, right(matrix_id, 1) AS member FROM vectors)
, vpairs AS (
  SELECT l.matrix_id AS left_id, r.matrix_id AS right_id, l.member AS lm, r.member AS rm
  FROM vsets l JOIN vsets r ON l.set_id = r.set_id
), vjoined AS (
  SELECT p.left_id, p.right_id, p.lm, p.rm, a.i, a.vec AS lvec, b.vec AS rvec
  FROM vpairs p JOIN vectors a ON a.matrix_id = p.left_id JOIN vectors b ON b.matrix_id = p.right_id AND b.i = a.i
)
"""

VECTOR_COMPARE_SQL = ROWS_CTE + VECTOR_PAIRS_CTE + """
SELECT left_id, right_id, i, lvec = rvec AS equal FROM vjoined WHERE lm = 'a' AND rm IN ('c', 'd', 'e', 'r')
"""

VECTOR_ADD_SQL = ROWS_CTE + VECTOR_PAIRS_CTE + """
SELECT left_id, right_id, i,
       CASE WHEN len(lvec) = len(rvec) THEN list_transform(list_zip(lvec, rvec), lambda z: z[1] + z[2])
            ELSE []::BIGINT[] END AS vec
FROM vjoined WHERE lm = 'a' AND rm IN ('c', 'r')
"""

VECTOR_SCALE_SQL = ROWS_CTE + "SELECT matrix_id, i, list_transform(vec, lambda x: x * -3) AS vec FROM vectors"

VECTOR_OUTER_SQL = ROWS_CTE + VECTOR_PAIRS_CTE + """
SELECT left_id, right_id, i, CAST(r - 1 AS BIGINT) AS r, list_transform(rvec, lambda y: y * lvec[r]) AS vec
FROM vjoined, range(1, 100000) AS g(r) WHERE lm = 'b' AND rm = 'c' AND r <= len(lvec)
"""
