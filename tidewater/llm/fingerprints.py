"""Document fingerprints from content-defined chunks.

A gear hash over a short window decides where a chunk ends, so an edit moves only the
boundaries near it. A fingerprint is the set of a text's chunk digests with their lengths.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textbytes import quoted, span_hashes
from tidewater.tables import read_table

SMALLEST, NORMAL, LARGEST = 24, 48, 256
WINDOW_STEPS = 4
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF0000000)
GROUP_CHARS = 1 << 20
_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)
_CHUNK = np.dtype([("digest", ">u4"), ("size", "u1")])


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End positions of the chunks of all texts.

    Chunks hold SMALLEST to LARGEST bytes (the last of a text may be shorter). Up to NORMAL
    bytes a boundary needs a rarer hash value than beyond, which evens out the sizes.
    """
    h = _GEAR[data]
    for step in range(WINDOW_STEPS):
        n = 1 << step
        h[n:] = h[n:] + (h[:-n] << np.uint32(2 * n))
    loose = np.flatnonzero(h & LOOSE == 0) + 1
    strict = loose[h[loose - 1] & STRICT == 0].tolist()
    loose, out = loose.tolist(), []
    strict.append(len(data) + LARGEST)
    loose.append(len(data) + LARGEST)
    for at, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while end - at > SMALLEST:
            cut = strict[bisect_left(strict, at + SMALLEST)]
            if cut > at + NORMAL:
                cut = min(loose[bisect_left(loose, at + NORMAL)], at + LARGEST)
            if cut >= end:
                break
            out.append(cut)
            at = cut
        if end > at:
            out.append(end)
    return np.array(out, dtype=np.int64)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """For each text its distinct chunks, by digest: arrays with the fields digest and size (less one)."""
    bodies = [t.encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(bodies), dtype=np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(b) for b in bodies])]).astype(np.int64)
    ends = chunk_ends(data, offsets)
    starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
    digests = span_hashes(data, starts, ends) >> np.uint64(32)
    keys = digests * np.uint64(256) + (ends - starts - 1).astype(np.uint64)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    order = np.lexsort((keys, owner))
    keys, owner = keys[order], owner[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[fresh], owner[fresh]
    chunks = np.empty(len(keys), dtype=_CHUNK)
    chunks["digest"], chunks["size"] = keys >> np.uint64(8), keys & np.uint64(255)
    return np.split(chunks, np.searchsorted(owner, np.arange(1, len(texts)))) if texts else []


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the first fingerprint's bytes whose chunks the second has too; 1 for two empty texts."""
    if not len(a):
        return float(not len(b))
    key = lambda x: x["digest"].astype(np.int64) << 8 | x["size"]
    sizes = a["size"].astype(np.int64) + 1
    return float(sizes[np.isin(key(a), key(b))].sum() / sizes.sum())


def replace_second_half(text: str, other: str) -> str:
    """The text with its second half replaced by as many characters from the start of another."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare_with_next(documents: DataFrame, text: str = "text", splits: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited form, and say how much of it they and the next text share.

    The next text is that of the next larger ``doc_id``; after the last comes the first. The
    edited form ends in the next text's first characters. Null texts read as empty; rows
    without an id come before all others, and rows that share one are ordered by text.
    Rows are dealt out by ranges of ids, and a copy of each range's first row goes to the
    range before it.
    """
    spark = documents.sparkSession
    splits = splits or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(quoted(text)).cast("string"), F.lit("")).alias("text"))
    ids = documents.select(F.col("doc_id").cast("long").alias("doc_id"))
    cuts = ids.agg(F.percentile_approx("doc_id", F.lit([k / splits for k in range(1, splits)]), 10_000)).first()[0] if splits > 1 else []
    cuts = F.lit(sorted(set(cuts or []))).cast("array<bigint>")
    part = F.size(F.filter(cuts, lambda cut: cut <= F.col("doc_id")))
    firsts = [tuple(r) for r in ids.where("doc_id IS NOT NULL").groupBy(part.alias("part")).agg(F.min("doc_id")).orderBy("part").collect()]
    before = spark.createDataFrame([(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)], "doc_id long, part int")
    ahead = rows.join(F.broadcast(before), "doc_id").select("part", F.lit(True).alias("ahead"), "doc_id", "text")
    dealt = rows.select(part.alias("part"), F.lit(False).alias("ahead"), "doc_id", "text").unionByName(ahead)
    dealt = dealt.repartition(splits, "part").sortWithinPartitions("part", "ahead", "doc_id", F.xxhash64("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bool, int, str]] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in range(3)), (x.as_py() for x in batch.column(3))):
                held.append(row)
                size += len(row[3])
                if size > GROUP_CHARS and len(held) > 1:
                    yield compare(held)
                    held, size = held[-1:], len(held[-1][3])
        if held:
            yield compare([*held, (-1, True, None, "")])

    def compare(held: list[tuple[int, bool, int, str]]) -> pa.RecordBatch:
        texts = [row[3] for row in held]
        mine = [k for k in range(len(held) - 1) if not held[k][1]]
        following = [k + 1 if held[k + 1][0] == held[k][0] else k for k in mine]
        edited = [replace_second_half(texts[k], texts[n]) for k, n in zip(mine, following)]
        own, changed = fingerprints(texts), fingerprints(edited)
        columns = [[held[k][2] for k in mine], [len(texts[k]) for k in mine], edited, [own[k].tobytes().hex() for k in mine], [c.tobytes().hex() for c in changed],
                   [containment(own[k], c) for k, c in zip(mine, changed)], [containment(own[k], own[n]) for k, n in zip(mine, following)]]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return dealt.mapInArrow(run, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited forms, with a digest in place of the edited text."""
    found = compare_with_next(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
