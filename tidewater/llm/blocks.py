"""Lookups in tables too large to broadcast: blocks of documents ask, shards of keys answer.

Documents are dealt into blocks. Each block asks once for every distinct key it holds;
the questions travel, sorted and compressed, to the shard that owns the key's range. The
shard sees all blocks' questions about its keys, builds its part of the table and sends
one answer per question back, in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textbytes import frugal, quoted

BLOCK_BYTES = 1 << 23
PACK_BYTES = 1 << 24


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress an array of integers, byte plane by byte plane."""
    values = np.ascontiguousarray(values)
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, codec="zstd", asbytes=True) if planes else b""


def unpack_numbers(packed: bytes, dtype: type) -> np.ndarray:
    if not packed:
        return np.zeros(0, dtype=dtype)
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8]), codec="zstd", asbytes=True)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T).view(dtype).ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Compress ascending unsigned 64-bit values by their differences."""
    return pack_numbers(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed, np.uint64), dtype=np.uint64)


def block_count(documents: DataFrame, text: str = "text") -> int:
    """Number of blocks of about BLOCK_BYTES of text that a table needs."""
    total = documents.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, -(-total // BLOCK_BYTES))


def block_of(blocks: int) -> F.Column:
    """The block that a row's ``doc_id`` belongs to."""
    return F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(blocks))


def deal_into_blocks(documents: DataFrame, blocks: int) -> DataFrame:
    """Rows of ``documents`` dealt by hash of ``doc_id``, compressed together: columns ``block``, ``rows``."""
    names = documents.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            block = table.column(0).to_numpy()
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
            packed = []
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                rows = table.select(range(1, len(names) + 1)).take(pa.array(order[a:b])).combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                    writer.write_table(rows)
                packed.append(sink.getvalue().to_pybytes())
            return pa.RecordBatch.from_arrays([pa.array(block[order[cuts]]), pa.array(packed, pa.binary())], names=["block", "rows"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.nbytes for b in held) > PACK_BYTES:
                yield flush()
        if held:
            yield flush()

    keyed = documents.select(block_of(blocks).alias("block"), *(F.col(quoted(n)) for n in names))
    return keyed.mapInArrow(frugal(pack), "block long, rows binary").repartition(blocks, "block")


def unpack_rows(packed: pa.ChunkedArray) -> pa.Table:
    """The rows of one block."""
    return pa.concat_tables(pa.ipc.open_stream(p.as_buffer()).read_all() for p in packed).combine_chunks()


def shard_bounds(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of 64-bit keys begins in an ascending array, and its end."""
    return np.searchsorted(keys, np.array([(k << 64) // shards for k in range(shards)], dtype=np.uint64)).tolist() + [len(keys)]


def ask(dealt: DataFrame, question: Callable[[pa.Table], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Questions of every block: ``question`` yields (shard, packed question) from the block's columns."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        rows = list(question(table))
        return pa.table({"block": pa.array([key[0].as_py()] * len(rows), pa.int64()), "shard": pa.array([s for s, _ in rows], pa.int64()), "packed": pa.array([q for _, q in rows], pa.binary())})

    return dealt.groupBy("block").applyInArrow(run, "block long, shard long, packed binary")


def answer(questions: DataFrame, reply: Callable[[list[bytes]], list[bytes]], shards: int) -> DataFrame:
    """One answer for each question, by the shard that sees all questions about its keys."""

    def run(table: pa.Table) -> pa.Table:
        return table.set_column(2, "packed", pa.array(reply(table.column(2).to_pylist()), pa.binary()))

    return questions.repartition(shards, "shard").groupBy("shard").applyInArrow(run, questions.schema)


def in_order(answers: pa.Table) -> list[bytes]:
    """A block's answers by shard, which is the order of its sorted keys."""
    return answers.sort_by("shard").column("packed").to_pylist()
