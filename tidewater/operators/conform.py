"""Conformance of rows to a target table: required keys and value widths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Reason code of the first failing check, NULL when all pass."""
    out = None
    for code, failing in checks:
        out = F.when(failing, F.lit(code)) if out is None else out.when(failing, F.lit(code))
    return out


def split_conforming(df: DataFrame, checks: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """``(good, rejects)``: rejects carry a ``reason`` column; good + rejects = input."""
    tagged = df.withColumn("reason", first_failure(checks))
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def missing(c: str) -> Column:
    """NULL or empty (values already trimmed)."""
    return F.col(c).isNull() | (F.col(c) == F.lit(""))


def overflows(c: str, type_name: str) -> Column:
    """A non-NULL value that does not fit ``type_name`` (after rounding)."""
    return F.col(c).isNotNull() & F.col(c).try_cast(type_name).isNull()


def width_checks(widths: dict[str, int]) -> list[tuple[str, Column]]:
    """Opt-in string-width checks, one reject reason per column: ``<COL>_TOO_LONG``."""
    return [(f"{c.upper()}_TOO_LONG", F.length(F.col(c)) > F.lit(w)) for c, w in widths.items()]


def conform(df: DataFrame, types: dict[str, str], not_null: list[str] | None = None,
            widths: dict[str, int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Cast columns to declared types without failing the batch: a value that does
    not cast, a NULL in a NOT NULL column, or a string over its width sends the row to
    rejects with the first reason; good + rejects = input."""
    checks = [(f"MISSING_{c.upper()}", F.col(c).isNull()) for c in (not_null or [])]
    checks += [(f"{c.upper()}_NOT_{t.split('(')[0].upper()}", overflows(c, t)) for c, t in types.items()]
    checks += width_checks(widths or {})
    good, bad = split_conforming(df, checks)
    return good.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()}), bad


def append_with_defaults(df: DataFrame, columns: list[str], defaults: dict[str, Column] | None = None) -> DataFrame:
    """Shape rows for an insert: columns in target order, omitted ones from
    ``defaults`` or NULL."""
    defaults = defaults or {}
    return df.select(*[F.col(c) if c in df.columns else defaults.get(c, F.lit(None)).alias(c) for c in columns])
