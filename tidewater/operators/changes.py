"""Change feed between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: list[str], ignore: list[str] | None = None) -> DataFrame:
    """One row per changed key: 'INSERT' (only after), 'DELETE' (only before) or
    'UPDATE' (a compared column differs, NULL equal to NULL)."""
    ignore = set(ignore or [])
    value_cols = [c for c in after.columns if c not in keys and c not in ignore]

    def pack(df: DataFrame, tag: str) -> DataFrame:
        return df.select(*keys, F.struct(*value_cols).alias(tag), F.lit(True).alias(f"{tag}_here"))

    j = pack(before, "b").join(pack(after, "a"), keys, "full_outer")
    kind = (F.when(F.col("b_here").isNull(), F.lit("INSERT"))
            .when(F.col("a_here").isNull(), F.lit("DELETE"))
            .when(~F.col("a").eqNullSafe(F.col("b")), F.lit("UPDATE")))
    return j.select(*keys, kind.alias("change_type")).filter(F.col("change_type").isNotNull())
