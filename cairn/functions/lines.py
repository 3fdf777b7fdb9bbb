"""Validation and parsing expressions for raw text log lines.

All of them are plain Spark column expressions, so parsing stays inside
whole-stage generated code; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trailing white space that log writers leave behind: spaces, tabs and CR.
TRAILING_BLANKS = r"[ \t\r]+$"
UNSIGNED = r"^[0-9]+\z"
MINUTE_TEXT = r"^[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}\z"
MINUTE_FIELD = r"[0-9]{2}_[0-9]{2}_[0-9]{4}_[0-9]{2}_[0-9]{2}"
# A finite decimal number: optional sign, digits with an optional fraction,
# and an optional exponent, such as -0.5, 3, 1e-3 or 2.5E+4.
NUMBER_FIELD = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_NUMBER = rf"^{NUMBER_FIELD}\z"


def strip_line_end(line: Column) -> Column:
    """Remove trailing spaces, tabs and carriage returns."""
    return F.rtrim(line, F.lit(" \t\r"))


def space_fields(text: Column) -> Column:
    """Split at every single space, keeping empty fields (so '  ' is visible)."""
    return F.split(text, " ", -1)


def has_empty_field(fields: Column) -> Column:
    return F.exists(fields, lambda f: f == F.lit(""))


def unsigned_bigint(text: Column) -> Column:
    """The value of an unsigned decimal integer below 2^63, else NULL."""
    return F.when(text.rlike(UNSIGNED), text.try_cast("bigint"))


def minute_timestamp(text: Column, checked: bool = False) -> Column:
    """Parse ``dd_MM_yyyy_HH_mm`` into a zone-less timestamp; NULL unless it names a real minute.

    The layout is fixed-width, so once it matches the pattern (or the caller
    has ``checked`` it) the parts are taken by position.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0))
    return ts if checked else F.when(text.rlike(MINUTE_TEXT), ts)


def finite_double(text: Column) -> Column:
    """The value of a finite decimal number written in plain or exponent form, else NULL."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_NUMBER) & (F.abs(value) < F.lit(float("inf"))), value)


def is_finite(value: Column) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or NULL when every check passes."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr
