"""Packing of tokenised documents into sequences of fixed length by minimum bin slack.

Each sequence gets the fullest combination of pieces that are still there. Combinations
depend on lengths alone, so they are searched over a table of counts per length, at most
as many rows as a sequence has tokens, however many pieces there are; a combination found
is used as often as its pieces last.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.components import written
from tidewater.llm.textbytes import frugal, quoted
from tidewater.session import new_run_dir
from tidewater.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY_FILE = "byte_bpe_50k.json"
# How the byte-level vocabulary splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_BUCKETS = 256


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str) -> Callable[[str], list[int]]:
    """A function that encodes texts as the tokenizer file's content says.

    In a byte-level vocabulary whose ids follow the order of merges, an id is its token's rank,
    so tiktoken gives the same ids in a fifth of the time. It can't split every text: a very long
    run of white space is too much for it. Such texts are encoded by tokenizers itself.
    """
    content = json.loads(definition)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # Tokens are spelled with one letter per byte: printable ones stand for themselves, the rest follow from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            return _tokenizer(definition).encode(text, add_special_tokens=False).ids

    return encode


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def fullest(counts: list[int], capacity: int) -> list[tuple[int, int]]:
    """The combination of available lengths with the largest sum up to ``capacity``.

    ``counts[n]`` pieces have length ``n``; returns (length, how many) with the longest first.
    The longest piece is always part of it, so none is left to the end. The sums that some
    combination reaches are the bits of one integer, extended length by length.
    """
    lengths = [n for n in range(min(capacity, len(counts) - 1), 0, -1) if counts[n]]
    room = capacity - lengths[0]
    counts = dict.fromkeys(lengths, 0) | {n: counts[n] for n in lengths}
    counts[lengths[0]] -= 1
    limit = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for n in lengths:
        left, times = min(counts[n], room // n), 1
        while left:
            k = min(times, left)
            steps.append((n, k, reached))
            reached |= (reached << (n * k)) & limit
            left, times = left - k, times * 2
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {lengths[0]: 1}
    for n, k, before in reversed(steps):
        if not before >> total & 1:
            used[n] = used.get(n, 0) + k
            total -= n * k
    return sorted(used.items(), reverse=True)


def plan_sequences(counts: list[int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Combinations that use up all pieces: (number of sequences, [(length, pieces in each)])."""
    left, plan = list(counts), []
    while any(left):
        chosen = fullest(left, capacity)
        times = min(left[n] // k for n, k in chosen)
        for n, k in chosen:
            left[n] -= times * k
        plan.append((times, chosen))
    return plan


def token_pieces(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """Tokenise whole texts, add the end id, and cut what is longer than a sequence.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian unsigned
    32-bit) for every piece; the first piece of a cut document takes the odd rest. A null
    text is an empty one, a single end id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_encoder(shared.value)
        for batch in batches:
            rows: list[tuple] = []
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(body.as_py() or ""), END_ID], dtype="<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                rows.extend((doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])))
                if len(rows) > 5000:
                    yield _batch(rows)
            yield _batch(rows)

    return documents.select("doc_id", F.col(quoted(text)).cast("string").alias("text")).mapInArrow(
        frugal(run), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    rows.clear()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (None if columns[0] else pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                                      names=["doc_id", "piece", "start", "length", "ids"])


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece its sequence and offset: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and must give the
    same rows each time it is read. Pieces of one length are numbered bucket by bucket, so
    even a length that most pieces share is dealt over many tasks.
    """
    dealt = pieces.withColumn("__bucket__", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).cast("int"))
    sizes = dealt.groupBy("length", "__bucket__").count().toPandas()
    counts = np.zeros((capacity + 1, RANK_BUCKETS), dtype=np.int64)
    counts[sizes["length"], sizes["__bucket__"]] = sizes["count"]
    before = np.cumsum(counts, axis=1) - counts
    # Pieces of a length take the places of each combination in turn: [first rank, sequences, in each, first sequence, offset].
    places: dict[int, list[tuple[int, ...]]] = {}
    taken, sequence = np.zeros(capacity + 1, dtype=np.int64), 0
    for times, chosen in plan_sequences(counts.sum(axis=1).tolist(), capacity):
        offset = 0
        for n, k in chosen:
            places.setdefault(n, []).append((int(taken[n]), times, k, sequence, offset))
            taken[n] += times * k
            offset += n * k
        sequence += times
    tables = {n: np.array(rows) for n, rows in places.items()}
    shared = pieces.sparkSession.sparkContext.broadcast((before, tables))
    names = pieces.columns
    rank = F.row_number().over(Window.partitionBy("length", "__bucket__").orderBy("doc_id", "piece")).cast("long") - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, tables = shared.value
        for batch in batches:
            length, bucket, rank = (batch.column(k).to_numpy() for k in (names.index("length"), len(names), len(names) + 1))
            rank = rank + before[length, bucket]
            sequence, offset = np.zeros(len(rank), dtype=np.int64), np.zeros(len(rank), dtype=np.int64)
            for n in np.unique(length):
                mine, table = np.flatnonzero(length == n), tables[int(n)]
                first, _, each, start, base = table[np.searchsorted(table[:, 0], rank[mine], side="right") - 1].T
                at = rank[mine] - first
                sequence[mine], offset[mine] = start + at // each, base + at % each * n
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(sequence), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    schema = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.withColumn("__rank__", rank).mapInArrow(frugal(run), schema)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def checksummed(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their crc32."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum in place of each piece's ids."""
    return checksummed(pack(read_table(spark, data_dir, "documents")))


def pack(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each piece of each document, and where in which sequence they go."""
    pieces = token_pieces(documents, read_vocabulary(VOCABULARY_FILE, tokenizer_dir).decode())
    return place_pieces(written(pieces, new_run_dir(documents.sparkSession, "token-pieces"), compression="zstd"))
