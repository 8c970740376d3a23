"""Vectorised work on the UTF-8 bytes of an Arrow text column.

Texts stay in Arrow's buffers: one array of bytes and one of offsets per slice, so a
batch costs a handful of numpy passes and no Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"

BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_table(members: bytes) -> np.ndarray:
    """A table that is True at the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_table(WHITE_SPACE)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) for runs of whole texts of about ``limit`` bytes.

    Nulls read as empty texts. A text over the limit is a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1)
        j = min(j, n)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, at least."""
    return _powers(1 << max(10, int(n - 1).bit_length()))


def word_spans(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (plus the total)."""
    inside = ~breaks[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    before[first] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    after[last] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty, non-overlapping span of bytes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    where = within + np.repeat(starts, lengths)
    terms = BYTE_VALUES[data[where]] * powers(int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts with A-Z lower-cased, and each text's first word index."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(data, starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, with the text each belongs to.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    counts = np.diff(firsts)
    each = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), each)
    at = np.arange(int(each.sum())) - np.repeat(np.cumsum(each) - each, each) + np.repeat(firsts[:-1], each)
    end = np.repeat(firsts[1:], each)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        here = at + k
        inside = here < end
        out = out * _BASE + np.where(inside, words[np.minimum(here, max(len(words) - 1, 0))] if len(words) else 0, np.uint64(k + 1))
    return mix(out), owner


def give_memory_back() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later stages, several for each core, and each would go on
    holding what its largest task once needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def frugal(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that gives memory back at the end of each task."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        give_memory_back()

    return wrapped


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_text_columns(df: DataFrame, text: str, kernel: Callable[[np.ndarray, np.ndarray], list[pa.Array]],
                      fields: list[StructField], keep: list[str] | None = None) -> DataFrame:
    """Add columns that ``kernel`` derives from the bytes and offsets of whole texts.

    ``keep`` names the input columns that stay (all of them by default). One with the
    name of a new column is replaced by it.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    source = df.select(*(F.col(quoted(c)) for c in kept), F.col(quoted(text)).cast("string").alias("__text__"))
    schema = StructType([source.schema[c] for c in kept] + fields)
    names = [*kept, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_slices(batch.column(len(kept))):
                held = [batch.column(k).slice(i, j - i) for k in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*held, *kernel(data, offsets)], names=names)

    return source.mapInArrow(frugal(run), schema)


def binary_rows(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Cut an array into one binary value per row at the given boundaries."""
    values = np.ascontiguousarray(values)
    ends = np.asarray(firsts, dtype=np.int64) * values.itemsize
    if ends[-1] < 2**31:
        return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])
    return pa.array([values[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])], pa.binary())
