"""Keeping the latest version per key and flagging repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_run_dir


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` values (compared in turn,
    NULLs lowest), remaining ties broken by the other columns.

    Written as ``max(struct(order..., row...))`` per key, so each map task reduces its
    rows to one per key before the shuffle (partial aggregation): a key holding a third
    of the table costs one row per task, not a third of the table in one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"r{i}") for i, c in enumerate(rest)])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    names = {c: f"__latest.o{i}" for i, c in enumerate(order)}
    names.update({c: f"__latest.r{i}" for i, c in enumerate(rest)})
    return agg.select(*[F.col(c) if c in keys else F.col(names[c]).alias(c) for c in df.columns])


def flag_repeats(df: DataFrame, partition: list[str], order: list[str], name: str,
                 eligible: Column | None = None) -> DataFrame:
    """``name`` is true on every row of a partition but the first in ascending ``order``
    (NULLs first); rows not ``eligible`` are never flagged. When the first row has exact
    copies, exactly one of them is left unflagged.

    The rows are written to shared storage once, so whatever made them runs once, and their
    place in the written files tells copies apart. Only keys that occur more than once take
    part in the join that follows, so it is small; a hot key costs one row per task there.
    Rows that are not eligible are spread over all tasks.
    """
    cols, spark = df.columns, df.sparkSession
    eligible = F.lit(True) if eligible is None else F.coalesce(eligible, F.lit(False))
    tagged, folder = df.withColumn("__elig", eligible), new_run_dir(spark, "rows")
    tagged.write.parquet(folder)
    place = F.struct(*order, F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    rows = spark.read.schema(tagged.schema).parquet(folder).select("*", place.alias("__pos"))
    firsts = (rows.filter("__elig").groupBy(*[F.col(p).alias(f"__k{i}") for i, p in enumerate(partition)])
              .agg(F.min("__pos").alias("__first"), F.count(F.lit(1)).alias("__n")).filter("__n > 1").withColumn("__s", F.lit(0).cast("bigint")))
    spread = F.when(F.col("__elig"), F.lit(0)).otherwise(1 + F.pmod(F.xxhash64("__pos"), F.lit(1 << 20)))
    cond = [F.col(p).eqNullSafe(F.col(f"__k{i}")) for i, p in enumerate(partition)] + [spread == F.col("__s")]
    return rows.join(firsts, on=cond, how="left").select(
        *cols, F.coalesce(F.col("__pos") != F.col("__first"), F.lit(False)).alias(name))


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a NULL or empty key."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull() & (F.col(k) != F.lit(""))
        cond = c if cond is None else cond & c
    return df.filter(cond)
