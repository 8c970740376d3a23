"""Approximate nearest neighbours by inner product: inverted lists with an adaptive dimension scan.

Vectors get one more dimension that makes all norms equal, so the largest inner product is
the smallest distance. After a random rotation every block of columns is a fair sample of
the distance: a candidate whose partial distance is already too large for the current
k-th best, by a hypothesis test, is abandoned before its other columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import written
from tidewater.llm.textbytes import quoted
from tidewater.session import new_run_dir
from tidewater.tables import read_table

SAMPLE_ROWS = 20_000
ROWS_PER_LIST = 500
MAX_LISTS = 4096
WANTED_RECALL = 0.96
TRIAL_QUERIES = 200
BLOCK_ROWS = 512
COLUMNS = 16
REJECTION = 2.1


@dataclass
class Index:
    """Rotation of the extended vectors, list centres in that space, squared norm bound, rows per list.

    ``share`` is the part of all rows that a query must scan.
    """

    rotation: np.ndarray
    centres: np.ndarray
    bound: float
    sizes: np.ndarray
    share: float = 1.0


def usable(vector: str) -> F.Column:
    """True for vectors that have a direction: not null, only finite components, one of them not zero."""
    v = F.col(quoted(vector))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _rotated(x: np.ndarray, index: Index, query: bool = False) -> np.ndarray:
    extra = np.zeros(len(x)) if query else np.sqrt(np.maximum(index.bound - (x**2).sum(axis=1), 0))
    return np.column_stack([x, extra]) @ index.rotation


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * x @ centres.T


def fit_index(vectors: DataFrame, k: int = 20, seed: int = 5, rounds: int = 12) -> Index:
    """Choose list centres by k-means on a sample of about SAMPLE_ROWS vectors; ``vectors`` has id and vector.

    The k nearest of all rows lie as far from a query as proportionally fewer rows of the sample.
    """
    summary = vectors.agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("bound"), F.max(F.size("vector")).alias("width")).first()
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((summary["width"] + 1,) * 2))[0]
    index = Index(rotation, np.zeros((1, summary["width"] + 1)), summary["bound"], np.zeros(1, np.int64))
    share = min(1.0, SAMPLE_ROWS / summary["n"])
    sample = vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_003)) <= F.lit(int(share * 1_000_003)))
    x = _rotated(np.array([r[0] for r in sample.select("vector").orderBy("id").collect()], dtype=np.float64), index)
    lists = int(min(max(summary["n"] // ROWS_PER_LIST, 1), MAX_LISTS, max(len(x) // 4, 1)))
    centres = x[rng.permutation(len(x))[:lists]]
    for _ in range(rounds):
        near = _distances(x, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=lists)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], x[rng.integers(0, len(x), lists)])
    index.centres = centres
    index.share = _needed_share(x, index, max(1, round(k * len(x) / summary["n"])))
    return index


def _needed_share(x: np.ndarray, index: Index, k: int) -> float:
    """Part of the sample that must be scanned to find WANTED_RECALL of the k nearest of some trial rows."""
    near = _distances(x, index.centres).argmin(axis=1)
    sizes = np.bincount(near, minlength=len(index.centres))
    original = (x @ index.rotation.T)[:, :-1]
    trial = original[:: max(1, len(x) // TRIAL_QUERIES)]
    true = np.argsort(-trial @ original.T, axis=1)[:, 1 : k + 1]
    order = np.argsort(_distances(_rotated(trial, index, True), index.centres), axis=1)
    before = np.empty_like(order)
    np.put_along_axis(before, order, np.cumsum(sizes[order], axis=1), axis=1)
    needed = np.take_along_axis(before, near[true], axis=1).ravel() / len(x)
    return float(np.quantile(needed, WANTED_RECALL)) if len(needed) else 1.0


def _slack(done: int, width: int) -> float:
    """By how much a distance estimated from ``done`` columns may exceed the limit."""
    return (1 + (REJECTION / np.sqrt(done) if done < width else 1e-9)) ** 2


def first_columns(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Squared distances over the first COLUMNS columns, of all queries to all rows."""
    q, x = queries[:, :COLUMNS], rows[:, :COLUMNS]
    return np.maximum((q**2).sum(axis=1)[:, None] + (x**2).sum(axis=1) - 2 * q @ x.T, 0)


def scan_block(query: np.ndarray, rows: np.ndarray, partial: np.ndarray, k: int, limit: float = np.inf) -> np.ndarray:
    """Indices of the rows that may be among the k nearest to a query, both rotated.

    ``partial`` has the distances over the first columns. Rows at a squared distance over
    ``limit`` are known not to be near; without a limit, the block's own rows set one.

    Partial squared distances over the first d of D columns are scaled by D / d; a row goes
    when that exceeds the k-th best full distance by more than REJECTION standard errors.
    """
    width, alive = len(query), np.arange(len(rows))
    if limit == np.inf:
        if len(rows) <= k:
            return alive
        best = np.argpartition(partial, k - 1)[:k]
        limit = ((rows[best] - query) ** 2).sum(axis=1).max()
    done = min(COLUMNS, width)
    while True:
        stays = partial * (width / done) <= limit * _slack(done, width)
        alive, partial = alive[stays], partial[stays]
        if done >= width or not len(alive):
            return alive
        part = slice(done, done + COLUMNS)
        partial = partial + ((rows[alive, part] - query[part]) ** 2).sum(axis=1)
        done = min(done + COLUMNS, width)


def nearest_by_inner_product(candidates: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "id", vector: str = "vector") -> DataFrame:
    """The k candidates with the largest inner product found for each query.

    Returns ``query_id``, ``rank`` (from 1), ``id``, ``score``, computed in double precision on
    the original vectors; ties go to the smaller id. A query never finds its own id. Vectors
    that are null, zero, of another width than the widest, or that hold null or non-finite
    components take no part. Every candidate is indexed; each query scans as many of the nearest lists
    as a trial on the sample needed to find WANTED_RECALL of the true neighbours. The nearest of
    them come first; the others then only look for rows that beat the k-th best found there.
    """
    spark, result = candidates.sparkSession, "query_id long, id long, score double"
    read = lambda df: df.where(usable(vector) & F.col(quoted(id_column)).isNotNull()).select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(vector)).cast("array<double>").alias("vector"))
    rows, asked = read(candidates), read(queries)
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    rows, asked = (df.where(F.size("vector") == width) for df in (rows, asked))
    index = fit_index(rows, k)
    shared = spark.sparkContext.broadcast(index)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _distances(_rotated(_matrix(batch.column(1)), shared.value), shared.value.centres).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(near), *batch.columns], names=["list", "id", "vector"])

    assigned = rows.mapInArrow(assign, "list long, id long, vector array<double>")
    index.sizes = np.zeros(len(index.centres), dtype=np.int64)
    for r in assigned.groupBy("list").count().collect():
        index.sizes[r["list"]] = r["count"]
    sized = spark.sparkContext.broadcast(index)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sized.value
        need = max(m.share * m.sizes.sum(), k + 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            order = np.argsort(_distances(_rotated(_matrix(batch.column(1)), m, True), m.centres), axis=1)
            seen = np.cumsum(m.sizes[order], axis=1) - m.sizes[order]
            at, rank = np.nonzero((seen < need) & (m.sizes[order] > 0))
            yield pa.RecordBatch.from_arrays([pa.array(order[at, rank]), *(c.take(pa.array(at)) for c in batch.columns), pa.array(seen[at, rank] <= k)],
                                             names=["list", "id", "vector", "is_first"])

    def packed(df: DataFrame, side: str) -> DataFrame:
        """Blocks of about BLOCK_ROWS vectors of one list, as many as the list needs."""
        sizes = {r["list"]: r["count"] for r in df.groupBy("list").count().collect()}
        blocks = F.lit([max(1, -(-sizes.get(n, 0) // BLOCK_ROWS)) for n in range(len(index.centres))])
        dealt = df.withColumn("block", F.pmod(F.xxhash64("id"), F.element_at(blocks, (F.col("list") + 1).cast("int"))))
        columns = [c for c in df.columns if c != "list"]
        return dealt.groupBy("list", "block").agg(F.collect_list(F.struct(*columns)).alias(side)).drop("block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sized.value
        for batch in batches:
            for i in range(batch.num_rows):
                held, asks = (batch.column(c)[i].values for c in (0, 1))
                (ids, x), (asking, q) = ((s.field("id").to_numpy(), _matrix(s.field("vector"))) for s in (held, asks))
                turned, sought, lowest = _rotated(x, m), _rotated(q, m, True), asks.field("least").to_numpy()
                out = [(asking[:0], ids[:0], lowest[:0])]
                # All rotated rows have the norm ``bound``, so a score stands for a distance.
                limits, partial = (sought**2).sum(axis=1) + m.bound - 2 * lowest, first_columns(sought, turned)
                done = min(COLUMNS, turned.shape[1])
                hopeful = partial.min(axis=1) * (turned.shape[1] / done) <= limits * _slack(done, turned.shape[1])
                for n in np.flatnonzero(hopeful):
                    one, original, least = asking[n], q[n], lowest[n]
                    alive = scan_block(sought[n], turned, partial[n], k + 1, limits[n])
                    alive = alive[ids[alive] != one]
                    scores = (x[alive] * original).sum(axis=1)
                    alive, scores = alive[scores >= least], scores[scores >= least]
                    best = np.lexsort((ids[alive], -scores))[:k]
                    out.append((np.full(len(best), one), ids[alive][best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "id", "score"])

    folder = new_run_dir(spark, "nearest")
    lists = written(packed(assigned, "rows"), f"{folder}/lists")
    probes = asked.mapInArrow(probe, "list long, id long, vector array<double>, is_first boolean")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")

    def best_of(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def searched(asks: DataFrame) -> DataFrame:
        return lists.join(packed(asks, "asked"), "list").select("rows", "asked").mapInArrow(search, result)

    first = written(best_of(searched(probes.where("is_first").drop("is_first").withColumn("least", F.lit(float("-inf"))))), f"{folder}/first")
    least = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    others = probes.where("NOT is_first").drop("is_first").join(least, "id", "left").fillna(float("-inf"), "least").select("list", "id", "vector", "least")
    return best_of(first.drop("rank").unionByName(searched(others))).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest_by_inner_product(vectors, vectors.where("vec_id % 20 = 0"), 20, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
