"""Removal of repeated passages by a distributed merge sort of suffixes.

A repeated passage is a string of ``LENGTH`` bytes that also starts earlier in the corpus.
Each such string has an anchor, the smallest hash among its substrings of ``SEED`` bytes,
so equal strings meet at equal anchors and only the suffixes at anchors need sorting.
Tasks sort their suffixes, drop common prefixes between neighbours (front coding) and
exchange these runs; loser trees merge them and hand on the prefix lengths, which tell
how far each suffix repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tidewater.llm.blocks import block_count, block_of, deal_into_blocks, pack_numbers, unpack_numbers, unpack_rows
from tidewater.llm.components import written
from tidewater.llm.keyfilter import key_filter, may_contain
from tidewater.llm.loser_tree import merge_runs
from tidewater.llm.textbytes import BYTE_VALUES, frugal, give_memory_back, mix, quoted, text_slices
from tidewater.session import new_run_dir
from tidewater.tables import read_table

LENGTH, SEED = 100, 24
WINDOW = LENGTH - SEED + 1
BLOCK = 1 << 20
RUN_ITEMS = 1 << 16
SCAN_BYTES = 1 << 19
_POSITION = np.uint64((1 << 24) - 1)


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the SEED bytes that start at each position, by doubling the hashed length."""
    base = 0x9E3779B97F4A7C15
    h, n, by_size = BYTE_VALUES[data], 1, {}
    while True:
        by_size[n] = h
        if 2 * n > SEED:
            break
        h = h[:-n] * np.uint64(pow(base, n, 2**64)) + h[n:]
        n *= 2
    left, at, out = SEED - n, n, h
    while left:
        n = 1 << (left.bit_length() - 1)
        size = len(data) - at - n + 1
        out = out[:size] * np.uint64(pow(base, n, 2**64)) + by_size[n][at : at + size]
        at, left = at + n, left - n
    return mix(out)


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of LENGTH bytes inside the texts.

    Returns for each anchor: its position, its seed's hash, and the first and last start of
    the strings it stands for.
    """
    found: list[tuple[np.ndarray, ...]] = []
    for begin in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        part = data[begin : begin + BLOCK + LENGTH - 1]
        seeds = _seed_hashes(part)
        least = (seeds & ~_POSITION) | np.arange(len(seeds), dtype=np.uint64)
        n = 1
        while 2 * n <= WINDOW:
            least = np.minimum(least[:-n], least[n:])
            n *= 2
        size = len(part) - LENGTH + 1
        at = np.minimum(least[:size], least[WINDOW - n : WINDOW - n + size])
        inside = np.ones(size, dtype=bool)
        ends = offsets[1:] - begin
        for end in ends[(ends > 0) & (ends < size + LENGTH - 1)]:
            inside[max(end - LENGTH + 1, 0) : end] = False
        starts = np.flatnonzero(inside)
        at = (at[starts] & _POSITION).astype(np.int64)
        if len(at):
            first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
            last = np.append(first[1:], len(at)) - 1
            found.append((at[first] + begin, seeds[at[first]], starts[first] + begin, starts[last] + begin))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def repeated_seeds(texts: DataFrame) -> tuple[int, bytes]:
    """A filter of the seeds that occur more than once as anchors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0), SCAN_BYTES):
                seeds, n = np.unique(anchors(data, offsets)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(n.astype(np.int32))], names=["seed", "n"])

    repeated = texts.select("text").mapInArrow(frugal(count), "seed long, n int").groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1").select("seed")
    return key_filter(written(repeated, new_run_dir(texts.sparkSession, "repeated-seeds")))


# Columns of a sorted run: common prefix with the entry before, bytes after it, length from the
# anchor, length and bytes before it, number of places, and these places.
_RUN_TYPES = {"shared": np.uint8, "rest": np.uint8, "right": np.uint8, "before": np.uint8, "left": np.uint8, "times": np.uint32, "docs": np.int64, "places": np.int64}


def _encode_run(rows: np.ndarray, right: np.ndarray, before: np.ndarray, docs: np.ndarray, places: np.ndarray) -> list[bytes]:
    """Sort suffixes (LENGTH bytes from the anchor, then up to WINDOW before it) and front-code them.

    Suffixes with equal bytes on both sides become one entry with all their places.
    """
    order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel(), kind="stable")
    rows, right, before, docs, places = rows[order], right[order], before[order], docs[order], places[order]
    same = (rows[1:] == rows[:-1]).all(axis=1) & (right[1:] == right[:-1]) & (before[1:] == before[:-1])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    times = np.diff(np.append(first, len(rows)))
    rows, right, before = rows[first], right[first], before[first]
    differ = rows[1:, :LENGTH] != rows[:-1, :LENGTH]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    shared = np.concatenate([[0], np.minimum(shared, np.minimum(right[1:], right[:-1]))])
    column = np.arange(LENGTH)
    rest = rows[:, :LENGTH][(column >= shared[:, None]) & (column < right[:, None])]
    left = rows[:, LENGTH:][np.arange(WINDOW) < before[:, None]]
    held = {"shared": shared, "rest": rest, "right": right, "before": before, "left": left, "times": times, "docs": docs, "places": places}
    return [pack_numbers(held[k].astype(t)) for k, t in _RUN_TYPES.items()]


def _decode_run(columns: list[bytes]) -> Iterator[tuple[int, bytes, tuple]]:
    """Entries of a run: common prefix with the one before, suffix, (bytes before the anchor, places)."""
    read = [unpack_numbers(c, t) for c, t in zip(columns, _RUN_TYPES.values())]
    shared, rest, right, before, left, times, docs, places = (c.tobytes() if k in (1, 4) else c.tolist() for k, c in enumerate(read))
    at_rest = at_left = at = 0
    suffix = b""
    for k in range(len(shared)):
        size = right[k] - shared[k]
        suffix = suffix[: shared[k]] + rest[at_rest : at_rest + size]
        n = times[k]
        yield shared[k], suffix, (left[at_left : at_left + before[k]], docs[at : at + n], places[at : at + n])
        at_rest, at_left, at = at_rest + size, at_left + before[k], at + n


def _resolve(group: list[tuple[int, bytes, tuple]], out: list[tuple[int, int, int]]) -> None:
    """Report the starts of repeated strings among suffixes that share their anchor's seed.

    ``out`` gets (document, first start, last start) for each stretch of them.
    """
    entries: list[tuple[tuple[int, int], int, int, bytes]] = []
    for k, (shared, suffix, (left, docs, places)) in enumerate(group):
        low, high = LENGTH - len(suffix), len(left)
        first = min(zip(docs, places)) if len(docs) > 1 else (docs[0], places[0])
        if len(docs) > 1:
            out.extend((d, p - high, p - low) for d, p in zip(docs, places) if (d, p) != first)
        # A string shared with another suffix cannot reach beyond the longest common prefix.
        reach = max(shared if k else 0, group[k + 1][0] if k + 1 < len(group) else 0)
        if max(low, LENGTH - reach) <= high:
            entries.append((first, max(low, LENGTH - reach), high, left + suffix))
    if not entries:
        return
    repeated: list[list[int]] = [[] for _ in entries]
    # Equal strings have their anchor at the same distance, so one distance is held at a time.
    for a in range(min(e[1] for e in entries), max(e[2] for e in entries) + 1):
        strings = [(k, both[high - a : high - a + LENGTH]) for k, (_, low, high, both) in enumerate(entries) if low <= a <= high]
        earliest: dict[bytes, tuple[int, int]] = {}
        for k, s in strings:
            earliest[s] = min(entries[k][0], earliest.get(s, entries[k][0]))
        for k, s in strings:
            if earliest[s] < entries[k][0]:
                repeated[k].append(a)
    for ((doc, place), *_), distances in zip(entries, repeated):
        for k, a in enumerate(distances):
            if not k or distances[k - 1] != a - 1:
                nearest = a
            if k + 1 == len(distances) or distances[k + 1] != a + 1:
                out.append((doc, place - a, place - nearest))


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Stretches of positions where a repeated string starts: ``doc_id``, ``first``, ``last``."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(repeated_seeds(texts))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            part, rows, right, before, docs, places = (np.concatenate(x) for x in zip(*held))
            held.clear()
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            runs = [[p, *_encode_run(*(x[order[a:b]] for x in (rows, right, before, docs, places)))] for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if not k else pa.binary()) for k, c in enumerate(zip(*runs))], names=["part", *_RUN_TYPES])

        for batch in batches:
            ids = batch.column(1).to_numpy()
            for i, j, data, offsets in text_slices(batch.column(0), SCAN_BYTES):
                at, seeds, first, last = anchors(data, offsets)
                hit = may_contain(shared.value, seeds)
                at, seeds, first, last = at[hit], seeds[hit], first[hit], last[hit]
                if not len(at):
                    continue
                text = np.searchsorted(offsets, at, side="right") - 1
                right, before = last + LENGTH - at, at - first
                column = np.arange(LENGTH + WINDOW)
                where = np.where(column < LENGTH, at[:, None] + column, first[:, None] + column - LENGTH)
                rows = data[np.minimum(where, len(data) - 1)]
                rows[column >= np.where(column < LENGTH, right[:, None], LENGTH + before[:, None])] = 0
                held.append(((seeds % np.uint64(parts)).astype(np.int64), rows, right, before, ids[i:j][text], at - offsets[text]))
                if sum(len(x[0]) for x in held) >= RUN_ITEMS:
                    yield from flush()
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = [[batch.column(k)[i].as_py() for k in range(1, 9)] for batch in batches for i in range(batch.num_rows)]
        out: list[tuple[int, int, int]] = []
        group: list[tuple[int, bytes, tuple]] = []

        def send() -> pa.RecordBatch:
            columns = zip(*out) if out else ((), (), ())
            batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "first", "last"])
            out.clear()
            return batch

        for entry in merge_runs(_decode_run(r) for r in runs):
            if entry[0] < SEED and group:
                if len(group) > 1 or len(group[0][2][1]) > 1:
                    _resolve(group, out)
                group = []
                if len(out) > 100_000:
                    yield send()
            group.append(entry)
        if group:
            _resolve(group, out)
        yield send()

    schema = StructType([StructField("part", LongType()), *(StructField(c, BinaryType()) for c in _RUN_TYPES)])
    runs = texts.select("text", "doc_id").mapInArrow(frugal(sort_runs), schema)
    return runs.repartitionById(parts, F.col("part").cast("int")).mapInArrow(frugal(merge), "doc_id long, first long, last long")


def remove_repeats(documents: DataFrame, text: str = "text") -> DataFrame:
    """Remove every byte that lies in a repeated string of LENGTH bytes.

    The first occurrence, by ``doc_id`` and then position, stays. Adds to the input columns
    ``n_bytes``, ``removed`` (spans as [start, end) byte positions) and ``kept_bytes``, the
    remaining UTF-8 bytes; a cut may fall inside a character. Input columns of those names
    are replaced. A null reads as an empty text. Rows without an id are returned whole and
    take no part; rows that share an id are treated as copies of one document.
    """
    fields = [StructField("n_bytes", LongType()), StructField("removed", ArrayType(ArrayType(LongType()))), StructField("kept_bytes", BinaryType())]
    new = [f.name for f in fields]
    kept = [c for c in documents.columns if c not in new]
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(quoted(text)).cast("string").alias("text"))
    stretches = repeated_starts(source.where(f"doc_id IS NOT NULL AND octet_length(text) >= {LENGTH}"))
    blocks = block_count(source)
    dealt = deal_into_blocks(documents.select(*(F.col(quoted(c)) for c in kept)), blocks)

    def cut(block: pa.Table, stretches: pa.Table) -> pa.Table:
        rows, stretches = unpack_rows(block.column("rows")), stretches.sort_by("doc_id")
        owners, starts, lasts = (stretches.column(c).to_numpy() for c in ("doc_id", "first", "last"))
        ids = pc.fill_null(rows.column("doc_id").cast(pa.int64()), -(2**63)).to_numpy()
        begin, end = np.searchsorted(owners, ids), np.searchsorted(owners, ids, side="right")
        sizes, spans, bodies = [], [], []
        for i, j, data, offsets in text_slices(rows.column(text).combine_chunks()):
            sizes.append(np.diff(offsets))
            for k in range(i, j):
                body = data[offsets[k - i] : offsets[k - i + 1]]
                if begin[k] == end[k]:
                    spans.append([])
                    bodies.append(body.tobytes())
                    continue
                depth = np.bincount(starts[begin[k] : end[k]], minlength=len(body) + 1)
                depth -= np.bincount(lasts[begin[k] : end[k]] + LENGTH, minlength=len(body) + 1)
                gone = np.cumsum(depth)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                spans.append(edges.reshape(-1, 2).tolist())
                bodies.append(body[~gone].tobytes())
        added = [pa.array(np.concatenate(sizes)), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(bodies, pa.binary())]
        give_memory_back()
        return pa.table([*rows.columns, *added], names=[*kept, *new])

    schema = StructType([documents.schema[c] for c in kept] + fields)
    placed = stretches.withColumn("block", block_of(blocks))
    return dealt.groupBy("block").cogroup(placed.groupBy("block")).applyInArrow(cut, schema)


# A run of ASCII bytes or one whole character of UTF-8, byte by byte; any other byte belongs to a broken one.
_WHOLE = (r"([\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
          r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})|[\x80-\xFF]")


def readable(kept_bytes: str) -> F.Column:
    """Text of the remaining bytes, without characters that a cut went through."""
    whole = F.regexp_replace(F.decode(F.col(kept_bytes), "ISO-8859-1"), _WHOLE, "$1")
    return F.decode(F.encode(whole, "ISO-8859-1"), "UTF-8")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once repeated passages are removed, as sizes and a digest."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))
