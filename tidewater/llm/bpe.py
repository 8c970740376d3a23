"""BPE encoding and decoding through a table of distinct words.

No merge crosses white space, so a text's ids are those of its words in turn. Spark splits
the texts, every distinct word is encoded once in the whole job, and the ids are joined
back by the position of each word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.blocks import answer, ask, block_count, deal_into_blocks, in_order, pack_numbers, shard_bounds, unpack_numbers, unpack_rows
from tidewater.llm.packing import read_vocabulary
from tidewater.llm.textbytes import LOWER, binary_rows, quoted, span_hashes, text_slices, word_spans
from tidewater.tables import read_table

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"


@lru_cache(maxsize=2)
def load_tokenizer(content: bytes) -> Tokenizer:
    """The tokenizer of a file's content, without truncation and padding."""
    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _words(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Bytes, word starts, ends, hashes, and each text's first word, for the texts of a block.

    Words of ASCII letters are lower-cased here so that fewer differ. Others stay as they are: the
    tokenizer composes accents before it lower-cases, and some compose with small letters only. So
    do words that may spell a special token.
    """
    parts = []
    base = words = 0
    for _, _, data, offsets in text_slices(table.column("text").combine_chunks()):
        starts, ends, firsts = word_spans(data, offsets)
        as_is = np.unique(np.searchsorted(starts, np.flatnonzero((data > 127) | (data == 60)), side="right") - 1)
        edges = np.zeros(len(data) + 1, dtype=np.int8)
        edges[starts[as_is]] += 1
        edges[ends[as_is]] -= 1
        lower = np.where(np.cumsum(edges[:-1], dtype=np.int8) > 0, data, LOWER[data])
        parts.append((lower, starts + base, ends + base, span_hashes(lower, starts, ends), firsts[:-1] + words))
        base, words = base + len(data), words + len(starts)
    data, starts, ends, hashes, firsts = (np.concatenate(p) for p in zip(*parts))
    return data, starts, ends, hashes, np.append(firsts, words)


def _questions(table: pa.Table, shards: int) -> Iterator[tuple[int, bytes]]:
    """The distinct words of a block in the order of their hashes, by shard."""
    data, starts, ends, hashes, _ = _words(unpack_rows(table.column("rows")))
    keys, first = np.unique(hashes, return_index=True)
    sizes = ends[first] - starts[first] + 1
    where = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes - starts[first], sizes)
    body = data[np.minimum(where, max(len(data) - 1, 0))] if len(data) else data
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    body[cuts[1:] - 1] = 10
    bounds = shard_bounds(keys, shards)
    for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            yield shard, pack_numbers(body[cuts[a] : cuts[b]])


def _ids_of_words(questions: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
    """Encode each distinct word of a shard once; answer with the number of ids and the ids of each word asked for."""
    asked = [unpack_numbers(q, np.uint8).tobytes().decode().split("\n")[:-1] for q in questions]
    words = list(dict.fromkeys(w for ws in asked for w in ws))
    encoded: dict[str, np.ndarray] = {}
    for k in range(0, len(words), 20_000):
        part = words[k : k + 20_000]
        encoded.update(zip(part, (np.array(e.ids, dtype="<u4").tobytes() for e in tokenizer.encode_batch_fast(part, add_special_tokens=False))))
    out = []
    for ws in asked:
        ids = [encoded[w] for w in ws]
        sizes, body = pack_numbers(np.array([len(i) // 4 for i in ids], dtype=np.uint32)), pack_numbers(np.frombuffer(b"".join(ids), dtype="<u4"))
        out.append(len(sizes).to_bytes(8) + sizes + body)
    return out


def encode(documents: DataFrame, tokenizer: bytes, text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit).

    ``tokenizer`` is the content of a tokenizer file that never merges across white space.
    Special tokens spelled out in a text are recognised, none are added. Null and blank
    texts have no ids.
    """
    documents = documents.select("doc_id", F.col(quoted(text)).cast("string").alias("text"))
    blocks = block_count(documents)
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    dealt = deal_into_blocks(documents, blocks)
    answers = answer(ask(dealt, lambda table: _questions(table, blocks)), lambda questions: _ids_of_words(questions, load_tokenizer(shared.value)), blocks)

    def join_back(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = unpack_rows(block.column("rows"))
        _, _, _, hashes, firsts = _words(rows)
        word = np.unique(hashes, return_inverse=True)[1]
        sizes, ids = [np.zeros(0, np.uint32)], [np.zeros(0, "<u4")]
        for a in in_order(answers):
            n = 8 + int.from_bytes(a[:8])
            sizes.append(unpack_numbers(a[8:n], np.uint32))
            ids.append(unpack_numbers(a[n:], np.uint32))
        sizes, ids = np.concatenate(sizes).astype(np.int64), np.concatenate(ids)
        begin, each = (np.cumsum(sizes) - sizes)[word], sizes[word]
        cuts = np.concatenate([[0], np.cumsum(each)])
        where = np.repeat(begin - cuts[:-1], each)
        where += np.arange(cuts[-1])
        return pa.table({"doc_id": rows.column("doc_id"), "ids": binary_rows(ids[where].astype("<u4", copy=False), cuts[firsts])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(join_back, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, tokenizer: bytes, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: each id joined with its piece of the vocabulary, pieces separated by spaces.

    This is what a tokenizer without a decoder step returns, special tokens included. The
    vocabulary has a fixed size, so its table goes to every task. A null gives a null.
    """
    vocabulary = load_tokenizer(tokenizer).get_vocab(with_added_tokens=True)
    pieces = np.full(max(vocabulary.values()) + 1, "", dtype=object)
    pieces[list(vocabulary.values())] = list(vocabulary)
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    names = encoded.columns
    at = names.index(ids)
    schema = encoded.select("*", F.lit("").alias("decoded")).schema
    schema["decoded"].nullable = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [" ".join(shared.value[np.frombuffer(x.as_buffer(), dtype="<u4")].tolist()) if x.is_valid else None for x in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*names, "decoded"])

    return encoded.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of the ids of every document and of the text they decode to."""
    tokenizer = read_vocabulary(TOKENIZER_FILE)
    coded = decode(encode(read_table(spark, data_dir, "documents"), tokenizer), tokenizer)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
