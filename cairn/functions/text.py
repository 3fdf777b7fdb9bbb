"""Text expressions: hashtags and character counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hashtags(text: Column) -> Column:
    """Tokens split at the space character only that start with '#', kept exactly as written.

    Tabs and newlines stay inside tokens, empty tokens never match, and a bare
    '#' is a tag.
    """
    return F.filter(F.split(text, " ", -1), lambda t: t.startswith("#"))


def non_space_chars(text: Column) -> Column:
    """Number of code points other than U+0020."""
    return F.length(F.replace(text, F.lit(" "), F.lit("")))
