"""Data-quality report over the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.session import read_lines
from cairn.sources import logs

PARSERS = {
    "listen_lines": logs.parse_listen_lines,
    "search_lines": logs.parse_search_lines,
    "purchase_lines": logs.parse_purchase_lines,
    "point_lines": logs.parse_point_lines,
}


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw log and outcome, the number of lines: ``reason`` is NULL for lines that parse,
    so the counts of each table add up to its row count."""
    parts = []
    for name, parse in PARSERS.items():
        parsed = parse(read_lines(spark, data_dir, name))
        parts.append(parsed.groupBy(F.lit(name).alias("table"), "reason").agg(F.count(F.lit(1)).alias("n_lines")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# -- Reference SQL (DuckDB dialect) over the four raw log tables --------------

MINUTE_PATTERN = "[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}"
NUMBER_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

QUARANTINE_SUMMARY_SQL = rf"""
WITH listen AS (
  SELECT cl, string_split(cl, ' ') AS f FROM (SELECT regexp_replace(line, '[ \t\r]+$', '') AS cl FROM listen_lines)
), search AS (
  SELECT cl, string_split(cl, ' ') AS f FROM (SELECT regexp_replace(line, '[ \t\r]+$', '') AS cl FROM search_lines)
), purchase AS (
  SELECT cl, string_split(cl, ' ') AS f FROM (SELECT regexp_replace(line, '[ \t\r]+$', '') AS cl FROM purchase_lines)
), point AS (
  SELECT line AS cl, string_split(line, ' ') AS f FROM point_lines
), outcomes AS (
  SELECT 'listen_lines' AS tbl, CASE
      WHEN regexp_full_match(cl, '[^ \t]+ [^ \t]+ [0-9]+ [0-9]+ [0-9]+')
           AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
           AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL THEN NULL
      WHEN cl = '' THEN 'empty line'
      WHEN len(f) <> 5 THEN 'expected 5 space-separated fields'
      WHEN list_contains(f, '') THEN 'empty field'
      WHEN contains(cl, chr(9)) THEN 'tab inside a field'
      ELSE 'counter is not an unsigned 64-bit integer' END AS reason
  FROM listen
  UNION ALL
  SELECT 'search_lines', CASE
      WHEN len(f) = 3 AND NOT list_contains(f, '') AND regexp_full_match(f[1], '{MINUTE_PATTERN}')
           AND try_strptime(f[1], '%d_%m_%Y_%H_%M') IS NOT NULL THEN NULL
      WHEN cl = '' THEN 'empty line'
      WHEN len(f) <> 3 THEN 'expected 3 space-separated fields'
      WHEN list_contains(f, '') THEN 'empty field'
      ELSE 'not a real dd_MM_yyyy_HH_mm minute' END
  FROM search
  UNION ALL
  SELECT 'purchase_lines', CASE
      WHEN len(f) = 5 AND NOT list_contains(f, '') AND regexp_full_match(f[1], '{MINUTE_PATTERN}')
           AND try_strptime(f[1], '%d_%m_%Y_%H_%M') IS NOT NULL
           AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL THEN NULL
      WHEN cl = '' THEN 'empty line'
      WHEN len(f) <> 5 THEN 'expected 5 space-separated fields'
      WHEN list_contains(f, '') THEN 'empty field'
      WHEN NOT regexp_full_match(f[1], '{MINUTE_PATTERN}') OR try_strptime(f[1], '%d_%m_%Y_%H_%M') IS NULL
        THEN 'not a real dd_MM_yyyy_HH_mm minute'
      ELSE 'price is not an unsigned 64-bit integer' END
  FROM purchase
  UNION ALL
  SELECT 'point_lines', CASE
      WHEN len(f) = 2 AND regexp_full_match(f[1], '{NUMBER_PATTERN}') AND regexp_full_match(f[2], '{NUMBER_PATTERN}')
           AND isfinite(TRY_CAST(f[1] AS DOUBLE)) AND isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN NULL
      WHEN cl = '' THEN 'empty line'
      WHEN len(f) <> 2 THEN 'expected 2 space-separated fields'
      ELSE 'not a finite decimal number' END
  FROM point
)
SELECT tbl AS "table", reason, CAST(count(*) AS BIGINT) AS n_lines FROM outcomes GROUP BY tbl, reason
"""
