"""Text helpers shared by the cleaning and validation rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing spaces (tabs and other white space stay)."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """True when NULL or only spaces; never NULL."""
    c = col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed value, with '' turned into NULL."""
    return F.nullif(trimmed(c), F.lit(""))


def null_tokens(c: str | Column, tokens: list[str]) -> Column:
    """NULL when the value equals one of ``tokens`` exactly."""
    c = col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def title_words(c: str | Column) -> Column:
    """Each space-separated word capitalised, the rest lower case."""
    return F.initcap(col(c))


def matches(c: str | Column, pattern: str) -> Column:
    """Whole-value regex match (``pattern`` written without anchors)."""
    return col(c).rlike(r"\A(?:" + pattern + r")\z")


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")
