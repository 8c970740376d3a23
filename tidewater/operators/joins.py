"""Key-matching joins between a child and a parent table. All are equi-joins; the
parent keys are deduplicated first, so no join multiplies child rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    pk = parent_key or key
    return parent.select(F.col(pk).alias(key)).filter(F.col(key).isNotNull()).distinct()


def matched_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key equals a parent key (NULL keys never match)."""
    return child.join(_keys(parent, key, parent_key), key, "left_semi")


def unmatched_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows with no parent, NULL child keys included."""
    return child.join(_keys(parent, key, parent_key), key, "left_anti")


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows naming a key (not NULL or blank) that no parent carries."""
    named = child.filter(F.col(key).isNotNull() & (F.trim(F.col(key)) != F.lit("")))
    return unmatched_rows(named, parent, key, parent_key)


def flag_exists(child: DataFrame, parent: DataFrame, key: str, name: str, parent_key: str | None = None) -> DataFrame:
    """Adds boolean ``name``: whether the child's key is a parent key."""
    marks = _keys(parent, key, parent_key).withColumn("__hit", F.lit(True))
    return child.join(marks, key, "left").withColumn(name, F.col("__hit").isNotNull()).drop("__hit")


def rows_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key is among ``other``'s keys (an IN subquery)."""
    return matched_rows(df, other, key, other_key)
