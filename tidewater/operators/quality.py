"""Data-quality report building blocks: row-predicate counts in one pass, repeated
keys, value frequencies, top offending values and labelled row counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_COLUMNS = ["check_name", "kind", "value", "cnt"]


def count_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """``(check_name, cnt)``: rows matching each predicate, all from one scan (a single
    aggregate of ``count_if`` with partial aggregation, then an unpivot)."""
    row = df.agg(*[F.count_if(F.coalesce(pred, F.lit(False))).alias(name) for name, pred in checks])
    names = [n for n, _ in checks]
    return row.unpivot([], names, "check_name", "cnt").select("check_name", F.col("cnt").cast("bigint"))


def duplicate_keys(df: DataFrame, key: str | Column, name: str = "key") -> DataFrame:
    """Key values seen more than once, with their counts; NULL is a group of its own."""
    k = F.col(key) if isinstance(key, str) else key
    return (df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias("cnt"))
            .filter(F.col("cnt") > 1))


def count_repeated_keys(df: DataFrame, key: str, check_name: str) -> DataFrame:
    """One ``(check_name, cnt)`` row: how many distinct non-NULL keys repeat."""
    d = duplicate_keys(df.filter(F.col(key).isNotNull()), key)
    return d.agg(F.count(F.lit(1)).cast("bigint").alias("cnt")).select(F.lit(check_name).alias("check_name"), "cnt")


def value_frequencies(df: DataFrame, exprs: list[tuple[str, Column]]) -> DataFrame:
    """``(check_name, value, cnt)`` for each labelled expression; NULL is a value."""
    packed = F.array(*[F.struct(F.lit(n).alias("check_name"), e.cast("string").alias("value"))
                       for n, e in exprs])
    return (df.select(F.explode(packed).alias("__p")).select("__p.check_name", "__p.value")
            .groupBy("check_name", "value").agg(F.count(F.lit(1)).alias("cnt")))


def top_bad_values(df: DataFrame, value: str | Column, where: Column, k: int, name: str) -> DataFrame:
    """The ``k`` most frequent values among rows matching ``where``; ties by value
    ascending. ``rank_no`` numbers them 1..k."""
    v = F.col(value) if isinstance(value, str) else value
    g = df.filter(where).groupBy(v.alias(name)).agg(F.count(F.lit(1)).alias("cnt"))
    top = g.orderBy(F.col("cnt").desc(), F.col(name).asc_nulls_first()).limit(k)
    w = Window.orderBy(F.col("cnt").desc(), F.col(name).asc_nulls_first())
    return top.withColumn("rank_no", F.row_number().over(w).cast("int"))


def labelled_counts(tables: dict[str, DataFrame], label: str = "table_name", count: str = "row_count") -> DataFrame:
    """One row per labelled table with its row count (a UNION ALL of counts)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias(count)).select(F.lit(name).alias(label), count)
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column, all from one scan: rows, filled values (not NULL or blank), about how
    many differ, true and false rows of flags, and the range of numbers, dates and times."""
    def describe(field: T.StructField) -> Column:
        c = F.col(f"`{field.name}`")
        filled = c.isNotNull() & (F.trim(c) != "") if isinstance(field.dataType, T.StringType) else c.isNotNull()
        flag = isinstance(field.dataType, T.BooleanType)
        ordered = isinstance(field.dataType, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType))
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(filled).alias("filled"),
            F.approx_count_distinct(F.when(filled, c)).alias("different"),
            (F.count_if(c) if flag else F.lit(None).cast("bigint")).alias("true_rows"),
            (F.count_if(~c) if flag else F.lit(None).cast("bigint")).alias("false_rows"),
            (F.min(c) if ordered else F.lit(None)).cast("string").alias("lowest"),
            (F.max(c) if ordered else F.lit(None)).cast("string").alias("highest"))

    return df.agg(F.array(*map(describe, df.schema)).alias("columns")).select(F.inline("columns"))


def as_report(df: DataFrame, kind: str, value: Column | None = None) -> DataFrame:
    """Normalise a ``(check_name, [value], cnt)`` frame to the long report shape."""
    v = value if value is not None else F.lit(None).cast("string")
    return df.select("check_name", F.lit(kind).alias("kind"), v.cast("string").alias("value"),
                     F.col("cnt").cast("bigint").alias("cnt"))


def union_all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def sort_report(df: DataFrame, count: str = "cnt", value: str | None = None) -> DataFrame:
    """Order a report by count, largest first, then by value."""
    order = [F.col(count).desc()] + ([F.col(value).asc_nulls_first()] if value else [])
    return df.orderBy(*order)


def distinct_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """``SELECT DISTINCT`` over entity columns."""
    return df.select(*cols).distinct()


def sample_rows(df: DataFrame, where: Column, n: int, order: list[str]) -> DataFrame:
    """A small peek of ``n`` matching rows, ordered by ``order`` so it is repeatable."""
    return df.filter(where).orderBy(*order).limit(n)


