"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_run_dir


def written(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    """Write a table to shared storage and read it back: no lineage, no executor holds it."""
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``. Each round hooks every node under its smallest
    neighbour, follows the hooks to their roots, and goes on with the links between roots.
    Partial minima keep a node with any number of links to one row per task.
    """
    folder = new_run_dir(links.sparkSession, "components")
    edges = written(links.select("a", "b").where("a <> b").distinct(), f"{folder}/links-0")
    labels, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        either = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = written(either.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("b")), f"{folder}/hooks-{turn}")
        step, more = 0, True
        while more:
            step += 1
            up = hooks.select(F.col("a").alias("b"), F.col("b").alias("top"))
            hooks = written(hooks.join(up, "b").select("a", F.col("top").alias("b"), (F.col("top") < F.col("b")).alias("moved")), f"{folder}/hooks-{turn}-{step}")
            more, hooks = not hooks.where("moved").isEmpty(), hooks.select("a", "b")
        root = lambda name, to: hooks.select(F.col("a").alias(name), F.col("b").alias(to))
        if labels is None:
            labels = root("id", "component")
        else:
            labels = written(labels.join(root("component", "root"), "component", "left")
                             .select("id", F.coalesce("root", "component").alias("component")), f"{folder}/labels-{turn}")
        edges = written(edges.join(root("a", "a_root"), "a").join(root("b", "b_root"), "b").where("a_root <> b_root")
                        .select(F.greatest("a_root", "b_root").alias("a"), F.least("a_root", "b_root").alias("b")).distinct(), f"{folder}/links-{turn}")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) if labels is None else labels
