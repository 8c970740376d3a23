"""A bit map of hashed keys, small enough for every task, that thins out a scan before a join.

It grows with the number of keys up to 2**MAX_BITS bits. A false positive costs a row that
the join drops later; no key is ever missed. The low bits of a hash are its index, as keys
that were chosen for being small agree in their high bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BITS = 28


def key_filter(hashes: DataFrame) -> tuple[int, bytes]:
    """Number of index bits and bit map of the 64-bit hashes in the only column of a stored table."""
    name = hashes.columns[0]
    bits = min(max(16, (16 * hashes.count()).bit_length()), MAX_BITS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            at = batch.column(0).to_numpy()
            for segment in np.unique(at >> 16):
                parts.setdefault(int(segment), np.zeros(1 << 16, dtype=bool))[at[at >> 16 == segment] & 0xFFFF] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int64()), pa.array([np.packbits(x).tobytes() for x in parts.values()], pa.binary())], names=["segment", "bits"])

    at = hashes.select(F.col(name).bitwiseAND(F.lit((1 << bits) - 1)).alias("at"))
    out = bytearray(1 << (bits - 3))
    for segment, packed in at.repartition(F.shiftright("at", 16)).mapInArrow(pack, "segment long, bits binary").collect():
        out[segment << 13 : (segment + 1) << 13] = packed
    return bits, bytes(out)


def may_contain(found: tuple[int, bytes], hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that are not in the filter."""
    bits, packed = found
    slot = (hashes & np.uint64((1 << bits) - 1)).astype(np.int64)
    return (np.frombuffer(packed, dtype=np.uint8)[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
