"""Table writes on plain Parquet folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir
from tidewater.streaming.store import KeyedTable, list_files, read_text, select_ddl, write_text


def replace_table(df: DataFrame, path: str) -> None:
    """Rebuild a table from a query (the previous contents are replaced)."""
    df.write.mode("overwrite").parquet(path)


def create_empty(spark: SparkSession, path: str, schema_ddl: str) -> None:
    """Recreate a table empty from a schema."""
    spark.createDataFrame([], schema_ddl).write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table."""
    df.write.mode("append").parquet(path)


class Layer:
    """Tables that change together: written aside, then switched to in one step.

    Every build goes to a folder of its own below ``root``. ``publish`` makes it the one that
    ``table`` reads; until then, and if a build fails, readers see the tables of the last one.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._build = new_run_dir(spark, "build").rsplit("/", 1)[1]

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this build; its rows as stored."""
        path = f"{self.root}/{self._build}/{name}"
        replace_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _published(self) -> list[int]:
        return sorted(int(n) for n in list_files(self.spark, f"{self.root}/_published") if n.isdigit())

    def publish(self) -> None:
        number = (self._published() or [0])[-1] + 1
        write_text(self.spark, f"{self.root}/_published/{number}", self._build)

    def table(self, name: str) -> DataFrame:
        """A table of the build published last."""
        build = read_text(self.spark, f"{self.root}/_published/{self._published()[-1]}")
        return self.spark.read.parquet(f"{self.root}/{build}/{name}")


def build_table(name: str, df: DataFrame, **beside: DataFrame) -> DataFrame:
    """Write a table, with those that belong to it such as its rejects, and return its rows as stored.

    They go to a new folder of the session's shared one, named after the table.
    """
    layer = Layer(df.sparkSession, new_run_dir(df.sparkSession, name))
    for other, rows in beside.items():
        layer.write(other, rows)
    stored = layer.write(name, df)
    layer.publish()
    return stored


def upsert_table(name: str, df: DataFrame, key: str, rejects: DataFrame | None = None) -> DataFrame:
    """Like ``build_table``, for a table that later batches are merged into: it is bucketed by ``key``."""
    root = new_run_dir(df.sparkSession, name)
    if rejects is not None:
        append_table(rejects, f"{root}/rejected")
    table = KeyedTable(df.sparkSession, f"{root}/{name}", select_ddl(df), key)
    table.merge(df, 0)
    return table.current()
