"""Batch-addressed storage for streaming sinks on plain Parquet."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.merge import upsert

BATCH_DIR = "batch_id="
VERSION_DIR = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()] if fs.exists(p) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path + "/_SUCCESS")
    return bool(fs.exists(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers see all of it or nothing."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, target):
        raise OSError(f"could not write {path}")


def stream_glob(path: str) -> str:
    """A glob naming exactly ``path`` (file or folder), as the file stream source wants."""
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


class AppendOnlyTable:
    """An append-only table written one batch folder at a time (replay-safe)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{BATCH_DIR}{batch_id}")

    def read(self, schema=None) -> DataFrame:
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        df = r.parquet(self.root)
        return df.drop("batch_id") if "batch_id" in df.columns else df

    def read_before(self, batch_id: int) -> DataFrame | None:
        done = [c for c in list_children(self.spark, self.root)
                if c.startswith(BATCH_DIR) and int(c[len(BATCH_DIR):]) < batch_id
                and is_committed(self.spark, f"{self.root}/{c}")]
        if not done:
            return None
        return self.spark.read.parquet(*[f"{self.root}/{c}" for c in done])


class PartTable:
    """A table in parts, of which each batch rewrites only those that it touches.

    A batch writes its parts below ``v=<batch id>`` and then, in one step, a manifest that says for
    every part which batch holds it now. Readers see the table as of the newest manifest. A batch
    whose manifest is there has been applied; offering it again changes nothing. The last ``keep``
    manifests stay readable. Older files go if this object wrote them; those of earlier runs stay.
    """

    def __init__(self, spark: SparkSession, root: str, schema_ddl: str, part: str = "part", keep: int | None = 2):
        self.spark, self.root, self.schema_ddl, self.part, self.keep = spark, root.rstrip("/"), schema_ddl, part, keep
        self._written: set[tuple[str, int]] = set()

    def _manifest_path(self, batch_id: int) -> str:
        return f"{self.root}/_manifests/{batch_id}.json"

    def _batches(self) -> list[int]:
        names = list_files(self.spark, f"{self.root}/_manifests")
        return sorted(int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit())

    def is_applied(self, batch_id: int) -> bool:
        return batch_id in self._batches()

    def parts(self, batch_id: int | None = None) -> dict[str, int]:
        """The batch that holds each part, as of ``batch_id`` (now, by default)."""
        known = [b for b in self._batches() if batch_id is None or b <= batch_id]
        if not known:
            return {}
        return json.loads(read_text(self.spark, self._manifest_path(known[-1])))

    def read(self, only: list[str] | None = None, as_of: int | None = None) -> DataFrame:
        """The rows of all parts, or of those in ``only``."""
        held = self.parts(as_of)
        paths = [f"{self.root}/{VERSION_DIR}{v}/{self.part}={p}" for p, v in held.items() if only is None or p in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema_ddl)
        return self.spark.read.schema(self.schema_ddl).parquet(*paths)

    def replace_parts(self, rows: DataFrame, touched: list[str], batch_id: int) -> None:
        """Write the new content of the parts ``touched``; ``rows`` has their names in the part column.

        Rows are dealt out by size: several tasks write a large part, and small parts share one.
        """
        held = {p: v for p, v in self.parts().items() if p not in touched}
        if touched:
            folder = f"{self.root}/{VERSION_DIR}{batch_id}"
            rows.hint("rebalance", F.col(self.part)).write.mode("overwrite").partitionBy(self.part).parquet(folder)
            made = [d.removeprefix(f"{self.part}=") for d in list_children(self.spark, folder) if d.startswith(f"{self.part}=")]
            held |= {p: batch_id for p in made}  # a part without rows has no folder
            self._written |= {(p, batch_id) for p in made}
        write_text(self.spark, self._manifest_path(batch_id), json.dumps(held))
        self._expire()

    def _expire(self) -> None:
        if self.keep is None:
            return
        needed = {(p, v) for b in self._batches()[-self.keep:] for p, v in self.parts(b).items()}
        for part, version in self._written - needed:
            fs, path = _fs(self.spark, f"{self.root}/{VERSION_DIR}{version}/{self.part}={part}")
            fs.delete(path, True)
        self._written &= needed


class KeyedTable(PartTable):
    """A table with one row per key, cut into buckets by a hash of the key.

    ``buckets`` is fixed when the table is first written, so choose it for the size that the table
    will have: about a gigabyte a bucket.
    """

    def __init__(self, spark: SparkSession, root: str, schema_ddl: str, key: str, buckets: int = 16,
                 public: list[str] | None = None, keep: int | None = 2):
        super().__init__(spark, root, schema_ddl, "bucket", keep)
        self.key, self.buckets, self.public = key, buckets, public

    def merge(self, source: DataFrame, batch_id: int, **rules) -> None:
        """Upsert ``source`` (unique per key) by the rules of ``upsert``, unless this batch has been applied."""
        if self.is_applied(batch_id):
            return
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("string")
        source = source.persist()
        try:
            touched = [r[0] for r in source.select(bucket).distinct().collect()]
            merged = upsert(self.read(touched), source, [self.key], **rules)
            self.replace_parts(merged.withColumn(self.part, bucket), touched, batch_id)
        finally:
            source.unpersist()

    def current(self) -> DataFrame:
        """The table now, with the public columns only."""
        rows = self.read()
        return rows.select(*self.public) if self.public else rows


def select_ddl(df: DataFrame) -> str:
    """Schema of ``df`` as DDL text (used to read snapshots with a fixed schema)."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
