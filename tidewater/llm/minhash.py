"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact check.

Documents with equal shingle sets form one class first, so copies never meet as pairs.
Within a band's bucket every class is compared with the bucket's most typical one; only
classes that this leaves in different components are compared with each other, block
against block, so that no row stands for a pair before it has become likely.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from tidewater.llm.components import connected_components, written
from tidewater.llm.keyfilter import key_filter, may_contain
from tidewater.llm.textbytes import binary_rows, frugal, mix, quoted, shingle_hashes, text_slices, with_text_columns, word_hashes
from tidewater.session import new_run_dir
from tidewater.tables import read_table

BANDS, ROWS = 40, 6
BATCH = 24
BLOCK_ROWS = 1024
MISS_PROBABILITY = 1e-6

_SEEDS = np.random.default_rng(7).integers(1, 2**32, (2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)


def _sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, and the boundaries between texts."""
    hashes, owner = shingle_hashes(*word_hashes(data, offsets), size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(offsets)))


def _signatures(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """MinHash values, one row per text; texts without shingles keep the largest value."""
    out = np.full((BANDS * ROWS, len(firsts) - 1), np.iinfo(np.uint32).max, dtype=np.uint32)
    filled = np.flatnonzero(np.diff(firsts))
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(len(out)) if len(filled) else []:
        h = (low ^ _SEEDS[0, k]) * _SEEDS[1, k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        out[k, filled] = np.minimum.reduceat(h, firsts[:-1][filled])
    return np.ascontiguousarray(out.T)


def signatures(documents: DataFrame, shingle: int, text: str = "text") -> DataFrame:
    """Per document: set size, a 128-bit key of the set, band keys and a signature of 16 bits a value."""

    def kernel(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        hashes, firsts = _sets(data, offsets, shingle)
        n = len(offsets) - 1
        sums = np.zeros((n, 2), dtype=np.uint64)
        filled = np.flatnonzero(np.diff(firsts))
        if len(filled):
            sums[filled, 0] = np.add.reduceat(hashes, firsts[:-1][filled])
            sums[filled, 1] = np.add.reduceat(mix(hashes + np.uint64(1)), firsts[:-1][filled])
        values = _signatures(hashes, firsts)
        bands = np.zeros((n, BANDS), dtype=np.uint64)
        for k in range(ROWS):
            bands = mix(bands + values[:, k::ROWS])
        bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
        return [pa.array(np.diff(firsts)), binary_rows(sums.ravel(), np.arange(n + 1) * 2), lists,
                binary_rows(values.astype(np.uint16).ravel(), np.arange(n + 1) * BANDS * ROWS)]

    fields = [StructField("n_shingles", LongType()), StructField("set_key", BinaryType()), StructField("bands", ArrayType(LongType())), StructField("signature", BinaryType())]
    return with_text_columns(documents, text, kernel, fields, ["doc_id"])


@lru_cache
def least_matches(similarity: float, miss: float = MISS_PROBABILITY) -> list[int]:
    """For each batch of compared values, the fewest matches at which a pair stays.

    With m of n values equal, the similarity's posterior under a flat prior is
    Beta(m + 1, n - m + 1); a pair goes once it is over ``similarity`` with a
    probability under ``miss``. That tail equals P(Binomial(n + 1, similarity) <= m).
    """
    out = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def _plausible(a: np.ndarray, b: np.ndarray, least: list[int]) -> np.ndarray:
    """Which rows of two signature tables stay likely pairs, compared batch by batch."""
    left, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for k, fewest in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (a[left, part] == b[left, part]).sum(axis=1)
        stays = matches >= fewest
        left, matches = left[stays], matches[stays]
    return left


def _values(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, BANDS * ROWS)


def plausible_pairs(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Drop the pairs (a, b) whose signatures make the wanted similarity too unlikely, batch by batch."""
    of = lambda side: sketches.select(F.col("doc_id").alias(side), F.col("signature").alias(f"{side}_values"))
    held = pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_values", "b_values")
    least = least_matches(similarity)

    def run(batches):
        for batch in batches:
            left = _plausible(_values(batch.column(2)), _values(batch.column(3)), least)
            yield pa.RecordBatch.from_arrays([batch.column(k).take(pa.array(left)) for k in (0, 1)], names=["a", "b"])

    return held.mapInArrow(frugal(run), "a long, b long")


def plausible_across(rows: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs among rows of one ``bucket`` with different ``component``.

    Buckets are cut into blocks of about BLOCK_ROWS and blocks compared with each other, so
    a large bucket is spread over many tasks. One row for each two blocks holds the pairs as
    the arrays ``a`` and ``b``; a pair that shares several bands is listed for the first.
    """
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    held = rows.join(sizes, "bucket").join(sketches.select("doc_id", "signature"), "doc_id")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")
    blocks = held.groupBy("band", "bucket", block).agg(F.collect_list(F.struct("doc_id", "component", "n_shingles", "signature")).alias("x"))
    other = blocks.select("bucket", F.col("block").alias("block_2"), F.col("x").alias("y"))
    least = least_matches(similarity)

    def run(batches):
        for batch in batches:
            pairs = []
            for i in range(batch.num_rows):
                x, y = (batch.column(k)[i].values for k in (4, 5))
                band = batch.column(0)[i].as_py()
                (a, a_group, a_size), (b, b_group, b_size) = ([s.field(k).to_numpy() for k in range(3)] for s in (x, y))
                a_values, b_values = _values(x.field(3)), _values(y.field(3))
                found = []
                for k in range(len(a)):
                    # Sets whose sizes differ too much cannot overlap enough.
                    near = np.flatnonzero((b_group != a_group[k]) & (np.minimum(b_size, a_size[k]) >= similarity * np.maximum(b_size, a_size[k]) - 1e-6))
                    near = near[_plausible(np.broadcast_to(a_values[k], (len(near), BANDS * ROWS)), b_values[near], least)]
                    agree = (b_values[near] == a_values[k]).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == band
                    found.append(np.column_stack([np.minimum(a[k], b[near]), np.maximum(a[k], b[near])])[agree])
                pairs.append(np.unique(np.concatenate(found), axis=0))
            keep = pa.array([len(p) > 0 for p in pairs], pa.bool_())
            lists = [pa.array([p[:, k] for p in pairs], pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:4], *lists], names=["bucket", "block", "block_2", "a", "b"]).filter(keep)

    return (blocks.join(other, "bucket").where("block <= block_2").select("band", "bucket", "block", "block_2", "x", "y")
            .mapInArrow(frugal(run), "bucket long, block long, block_2 long, a array<long>, b array<long>"))


def shingle_sets(documents: DataFrame, wanted: DataFrame, shingle: int, folder: str) -> DataFrame:
    """Full sets of the documents whose ``doc_id`` is wanted: column ``items``, sorted 64-bit hashes.

    Texts stay where they are read; only the sets of wanted documents are joined.
    """
    wanted = written(wanted.distinct(), f"{folder}-wanted")
    shared = documents.sparkSession.sparkContext.broadcast(key_filter(wanted.select(F.xxhash64("doc_id").alias("key"))))

    def run(batches):
        for batch in batches:
            batch = batch.filter(pa.array(may_contain(shared.value, batch.column(1).to_numpy().view(np.uint64))))
            for i, j, data, offsets in text_slices(batch.column(2)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), binary_rows(*_sets(data, offsets, shingle))], names=["doc_id", "items"])

    sets = documents.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("doc_id"), "text").mapInArrow(frugal(run), "doc_id long, items binary")
    return written(sets.join(wanted, "doc_id", "left_semi"), folder)


def _overlap_enough(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """100 x intersection >= percent x union, for two sorted sets of which one is not empty."""
    both = np.sort(np.concatenate([x, y]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs (a, b) whose full shingle sets overlap enough."""
    of = lambda side: sets.select(F.col("doc_id").alias(side), F.col("items").alias(f"{side}_items"))

    def run(batches):
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in batch.column(k)] for k in (2, 3))
            good = pa.array([_overlap_enough(a, b, percent) for a, b in zip(x, y)], pa.bool_())
            yield batch.select(["a", "b"]).filter(good)

    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "a_items", "b_items").mapInArrow(frugal(run), "a long, b long")


def verified_across(blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The same for pairs listed by blocks; each document's set travels once per two blocks."""
    key = ["bucket", "block", "block_2"]
    needed = blocks.select(*key, F.explode(F.array_union("a", "b")).alias("doc_id")).join(sets, "doc_id")
    held = blocks.join(needed.groupBy(*key).agg(F.collect_list(F.struct("doc_id", "items")).alias("sets")), key).select("a", "b", "sets")

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                a, b, owned = (batch.column(k)[i].values for k in range(3))
                items = dict(zip(owned.field(0).to_pylist(), (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in owned.field(1))))
                good = pa.array([_overlap_enough(items[x], items[y], percent) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())
                yield pa.RecordBatch.from_arrays([a.filter(good), b.filter(good)], names=["a", "b"])

    return held.mapInArrow(frugal(run), "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, percent: int = 80, text: str = "text") -> DataFrame:
    """Group documents linked, directly or through others, by near-equal sets of word shingles.

    Returns one row per row of ``documents`` (columns ``doc_id`` and ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (smallest id of the group) and ``kept`` (it is that
    document). A null, empty or blank text has no shingle and stays alone, and so does a
    row without an id. Ids must be unique for ``kept`` to leave one row of each group.
    """
    folder = new_run_dir(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(quoted(text)).alias("text"))
    sketches = written(signatures(documents, shingle), f"{folder}/signatures")
    classes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("class_id"))
    members = written(sketches.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left")
                      .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), f"{folder}/classes")
    heads = sketches.join(members.where("doc_id = class_id AND n_shingles > 0").select("doc_id").distinct(), "doc_id", "left_semi")
    buckets = heads.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    inside = written(buckets.join(shared, "bucket"), f"{folder}/buckets")
    # The text that others were copied from shares most buckets with most of them.
    typical = inside.groupBy("doc_id").agg(F.sum("n").alias("near"))
    centres = inside.join(typical, "doc_id").groupBy("bucket").agg(F.max(F.struct("near", (-F.col("doc_id")).alias("id"))).alias("top")).select("bucket", (-F.col("top.id")).alias("centre"))

    around = inside.join(centres, "bucket").where("doc_id <> centre").select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct()
    likely = written(plausible_pairs(around, heads, percent / 100), f"{folder}/first-likely")
    sets = shingle_sets(documents, likely.select(F.explode(F.array("a", "b")).alias("doc_id")), shingle, f"{folder}/first-sets")
    first = written(verified_links(likely, sets, percent), f"{folder}/first-links")
    groups = connected_components(first)
    # What is left to compare: classes of one bucket that are still in different components.
    placed = inside.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    open_buckets = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    rest = written(placed.join(open_buckets, "bucket", "left_semi").select("band", "bucket", "doc_id", "n_shingles", "component"), f"{folder}/open")
    likely = written(plausible_across(rest, heads, percent / 100), f"{folder}/second-likely")
    sets = shingle_sets(documents, likely.select(F.explode(F.array_union("a", "b")).alias("doc_id")), shingle, f"{folder}/second-sets")
    second = written(verified_across(likely, sets, percent), f"{folder}/second-links")
    groups = connected_components(first.unionByName(second))
    return (members.join(groups.withColumnRenamed("id", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of neighbouring words, at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=2, percent=80)
