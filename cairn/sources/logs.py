"""Typed readers for raw log lines, with a quarantine for lines that do not parse.

Each ``parse_*`` function takes a DataFrame of raw lines and returns every input
row with its parsed columns and a ``reason`` column: NULL for a valid line, a
short explanation otherwise. ``valid_rows`` and ``quarantined_rows`` split that
result, so valid output plus quarantine always equals the input. The schema is
fixed and positional; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.functions.lines import (
    MINUTE_FIELD,
    NUMBER_FIELD,
    first_failure,
    has_empty_field,
    is_finite,
    minute_timestamp,
    space_fields,
    strip_line_end,
)

LISTEN_COLUMNS = ["file_name", "line_no", "user_id", "track_id", "local_plays", "radio_plays", "skips"]
SEARCH_COLUMNS = ["file_name", "line_no", "ts", "ip", "keywords"]
SALE_COLUMNS = ["file_name", "line_no", "ts", "store", "price", "product", "category"]
POINT_COLUMNS = ["ts", "received_at", "x", "y", "inside"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


# Whole-line shapes: one anchored regular expression decides validity for the
# common case, and the per-check reasons below run only for rejected lines.
LISTEN_SHAPE = r"^[^ \t]+ [^ \t]+ [0-9]+ [0-9]+ [0-9]+\z"
SEARCH_SHAPE = rf"^{MINUTE_FIELD} [^ ]+ [^ ]+\z"
SALE_SHAPE = rf"^{MINUTE_FIELD} [^ ]+ [0-9]+ [^ ]+ [^ ]+\z"
POINT_SHAPE = rf"^{NUMBER_FIELD} {NUMBER_FIELD}\z"


def _reason(valid: Column, *checks: tuple[Column, str]) -> Column:
    return F.when(valid, F.lit(None).cast("string")).otherwise(
        F.coalesce(first_failure(*checks), F.lit("malformed line")))


def parse_listen_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user track local_plays radio_plays skips`` lines.

    After trailing blanks are removed, a valid line has exactly five
    non-empty fields separated by single spaces, with no tab inside a field,
    and three unsigned counters below 2^63.
    """
    clean = strip_line_end(F.col("line"))
    fields = space_fields(clean)
    counters = [F.get(fields, i).try_cast("bigint") for i in (2, 3, 4)]
    valid = clean.rlike(LISTEN_SHAPE) & counters[0].isNotNull() & counters[1].isNotNull() & counters[2].isNotNull()
    reason = _reason(
        valid,
        (clean == "", "empty line"),
        (F.size(fields) != 5, "expected 5 space-separated fields"),
        (has_empty_field(fields), "empty field"),
        (F.exists(fields, lambda f: f.contains("\t")), "tab inside a field"),
        (F.lit(True), "counter is not an unsigned 64-bit integer"),
    )
    return lines.select(
        "file_name", "line_no", "line",
        reason.alias("reason"),
        F.get(fields, 0).alias("user_id"),
        F.get(fields, 1).alias("track_id"),
        counters[0].alias("local_plays"),
        counters[1].alias("radio_plays"),
        counters[2].alias("skips"),
    )


def parse_search_lines(lines: DataFrame) -> DataFrame:
    """Parse ``dd_MM_yyyy_HH_mm ip kw+kw+...`` lines.

    Keywords are the '+'-separated pieces with empty pieces dropped, in order
    and with repeats, so '+' alone gives an empty list.
    """
    clean = strip_line_end(F.col("line"))
    fields = space_fields(clean)
    ts = minute_timestamp(F.get(fields, 0), checked=True)
    shaped = clean.rlike(SEARCH_SHAPE)
    reason = _reason(
        shaped & ts.isNotNull(),
        (clean == "", "empty line"),
        (F.size(fields) != 3, "expected 3 space-separated fields"),
        (has_empty_field(fields), "empty field"),
        (F.lit(True), "not a real dd_MM_yyyy_HH_mm minute"),
    )
    return lines.select(
        "file_name", "line_no", "line",
        reason.alias("reason"),
        ts.alias("ts"),
        F.get(fields, 1).alias("ip"),
        F.array_remove(F.split(F.get(fields, 2), "[+]", -1), "").alias("keywords"),
    )


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Parse shop till lines ``dd_MM_yyyy_HH_mm store price product category``; one line is one sale."""
    clean = strip_line_end(F.col("line"))
    fields = space_fields(clean)
    ts = minute_timestamp(F.get(fields, 0), checked=True)
    price = F.get(fields, 2).try_cast("bigint")
    reason = _reason(
        clean.rlike(SALE_SHAPE) & ts.isNotNull() & price.isNotNull(),
        (clean == "", "empty line"),
        (F.size(fields) != 5, "expected 5 space-separated fields"),
        (has_empty_field(fields), "empty field"),
        (minute_timestamp(F.get(fields, 0)).isNull(), "not a real dd_MM_yyyy_HH_mm minute"),
        (F.lit(True), "price is not an unsigned 64-bit integer"),
    )
    return lines.select(
        "file_name", "line_no", "line",
        reason.alias("reason"),
        ts.alias("ts"),
        F.get(fields, 1).alias("store"),
        price.alias("price"),
        F.get(fields, 3).alias("product"),
        F.get(fields, 4).alias("category"),
    )


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Parse ``x y`` point lines; works on batch and streaming DataFrames.

    The line is split as it is (no trimming): exactly two fields, each a finite
    decimal number. ``inside`` flags points strictly inside the unit circle.
    """
    fields = space_fields(F.col("line"))
    x, y = F.get(fields, 0).try_cast("double"), F.get(fields, 1).try_cast("double")
    reason = _reason(
        F.col("line").rlike(POINT_SHAPE) & is_finite(x) & is_finite(y),
        (F.col("line") == "", "empty line"),
        (F.size(fields) != 2, "expected 2 space-separated fields"),
        (F.lit(True), "not a finite decimal number"),
    )
    return lines.select(
        "ts", "received_at", "line",
        reason.alias("reason"),
        x.alias("x"),
        y.alias("y"),
        (x * x + y * y < 1).alias("inside"),
    )


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantined_rows(parsed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*(columns or QUARANTINE_COLUMNS))


def read_listens(lines: DataFrame) -> DataFrame:
    """Valid listen records: one row per valid line, repeats kept."""
    return valid_rows(parse_listen_lines(lines), LISTEN_COLUMNS)


def read_searches(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_search_lines(lines), SEARCH_COLUMNS)


def read_sales(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_purchase_lines(lines), SALE_COLUMNS)


def read_points(lines: DataFrame) -> DataFrame:
    return valid_rows(parse_point_lines(lines), POINT_COLUMNS)


def store_parsed(parsed: DataFrame, columns: list[str], target: str, quarantine_columns: list[str] | None = None) -> DataFrame:
    """Store a parsed log in the new folder ``target`` and return its typed rows as read back from there.

    Valid lines go to ``outcome=valid`` and rejects to ``outcome=quarantine``, in one write, so the log is read and
    parsed once. Columns that only the other side needs are empty.
    """
    bad_columns, valid = quarantine_columns or QUARANTINE_COLUMNS, F.col("reason").isNull()
    sides = [F.col(c) if c in columns and c in bad_columns else F.when(valid if c in columns else ~valid, F.col(c)).alias(c)
             for c in dict.fromkeys([*columns, *bad_columns])]
    stored = parsed.select(*sides, F.when(valid, "valid").otherwise("quarantine").alias("outcome"))
    stored.write.partitionBy("outcome").parquet(target)
    return parsed.sparkSession.read.schema(stored.schema).parquet(target).where("outcome = 'valid'").select(*columns)
