"""Running aggregates within groups that stay balanced when one group is huge.

A per-group window puts a whole group into one task. Here the rows are first
range-partitioned on (group, order), so a hot group is cut into contiguous chunks
spread over many tasks. The chunks are written to shared storage once, as Spark would
choose other cuts if it had to partition the rows again. Each chunk computes its local running values; a small
per-(group, chunk) summary then supplies what earlier chunks contribute. No step
holds more than one chunk of a group, and no pairs of rows are formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

_COMBINE = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


def _local(kind: str, c: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "min": F.min, "max": F.max}[kind](c)


def running_within_groups(df: DataFrame, group: list[str], order: list[Column],
                          aggs: dict[str, tuple[str, Column]], partitions: int | None = None) -> DataFrame:
    """Adds one column per ``aggs`` entry ``name -> (kind, column)``: the running
    ``kind`` (count, sum, min, max) of ``column`` over the rows of the group from its
    first row in ``order`` up to and including the current row.

    ``order`` must be a total order within each group (add a unique tie-breaker).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group], *order).withColumn(
        "__chunk", F.spark_partition_id())
    folder = new_run_dir(spark, "chunks")
    ranged.write.parquet(folder)
    ranged = spark.read.schema(ranged.schema).parquet(folder)
    frame = (Window.partitionBy(*group, "__chunk").orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"__l_{k}": _local(kind, c).over(frame) for k, (kind, c) in aggs.items()})

    summary = ranged.groupBy(*group, "__chunk").agg(
        *[_local(kind, c).alias(f"__s_{k}") for k, (kind, c) in aggs.items()])
    before = (Window.partitionBy(*group).orderBy("__chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*group, "__chunk", *[
        getattr(F, _COMBINE[kind])(F.col(f"__s_{k}")).over(before).alias(f"__c_{k}")
        for k, (kind, _) in aggs.items()])

    joined = local.join(carry, on=[*group, "__chunk"], how="left")
    out = {}
    for k, (kind, _) in aggs.items():
        lc, cc = F.col(f"__l_{k}"), F.col(f"__c_{k}")
        if kind in ("count", "sum"):
            out[k] = lc + F.coalesce(cc, F.lit(0))
        elif kind == "min":
            out[k] = F.least(lc, cc)
        else:
            out[k] = F.greatest(lc, cc)
    drop = ["__chunk", *[f"__l_{k}" for k in aggs], *[f"__c_{k}" for k in aggs]]
    return reduce(lambda d, c: d.drop(c), drop, joined.withColumns(out))
