"""Perplexity under an interpolated modified Kneser-Ney model of any order.

Blocks of documents send their distinct word sequences of the highest order, with counts,
to the shards that own them. A shard adds the counts up in sorted arrays of hashes, answers
how often each sequence occurs in the corpus, and names one block as its owner. Sums over
owned sequences give each shorter sequence its numbers of predecessors and followers, which
a second exchange adds up, and so on down to single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.blocks import block_count, deal_into_blocks, in_order, pack_numbers, pack_sorted, shard_bounds, unpack_numbers, unpack_rows, unpack_sorted
from tidewater.llm.components import written
from tidewater.llm.language_id import held_out
from tidewater.llm.textbytes import mix, quoted, text_slices, word_hashes
from tidewater.session import new_run_dir
from tidewater.tables import read_table

BEGIN, END = np.uint64(0x5BD1E9955BD1E995), np.uint64(0xC2B2AE3D27D4EB4F)
KEY_BITS = ~np.uint64(0xFFFF)
ORDER = 3
# What a shard reports of its keys; see _add_up.
STATISTICS = ["one", "two", "three", "four", "kinds", "total", "types", "tokens"]


def _tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block, each text closed by END, and the token offsets of the texts."""
    words, counts = [], []
    for _, _, data, offsets in text_slices(rows.column("text").combine_chunks()):
        hashes, firsts = word_hashes(data, offsets)
        words.append(hashes)
        counts.append(np.diff(firsts))
    words, counts = np.concatenate(words), np.concatenate(counts)
    cuts = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.full(cuts[-1], END, dtype=np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(counts)), counts)] = words
    return tokens & KEY_BITS, cuts


class Sequences:
    """The word sequences of one block.

    Places are its tokens and one more, the begin mark, which comes before each text's first
    token and before itself. So every place ends a sequence of every length.
    """

    def __init__(self, packed: pa.ChunkedArray, order: int):
        self.rows = unpack_rows(packed)
        tokens, self.cuts = _tokens(self.rows)
        self.size = len(tokens)
        self.before = np.arange(-1, self.size)
        self.before[self.cuts[:-1]] = self.before[-1] = self.size
        words = np.append(tokens, BEGIN & KEY_BITS)
        self.hashes = [words]
        for _ in range(order - 1):
            self.hashes.append(mix(self.hashes[-1][self.before] * np.uint64(0x9E3779B97F4A7C15) + words) & KEY_BITS)

    def distinct(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Sorted hashes of the distinct sequences of a length, and which of them ends at each place."""
        return np.unique(self.hashes[length - 1], return_inverse=True)

    def learnt(self) -> np.ndarray:
        """Whether each token belongs to a text to learn from."""
        return np.repeat(self.rows.column("learn").to_numpy().astype(bool), np.diff(self.cuts))


def pack_columns(columns: list[np.ndarray]) -> bytes:
    """Compress columns of counts, each in the smallest integers that hold its values."""
    out = []
    for c in columns:
        c = c.astype(np.min_scalar_type(int(c.max(initial=0))))
        packed = pack_numbers(c)
        out += [c.itemsize.to_bytes(1), len(packed).to_bytes(8), packed]
    return b"".join(out)


def unpack_columns(data: bytes) -> list[np.ndarray]:
    out, at = [], 0
    while at < len(data):
        end = at + 9 + int.from_bytes(data[at + 1 : at + 9])
        out.append(unpack_numbers(data[at + 9 : end], np.dtype(f"u{data[at]}")))
        at = end
    return out


def _split(keys: np.ndarray, counts: list[np.ndarray], shards: int) -> Iterator[tuple[int, bytes]]:
    """Questions by shard: sorted keys with their counts."""
    bounds = shard_bounds(keys, shards)
    for shard, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            packed = pack_sorted(keys[a:b])
            yield shard, len(packed).to_bytes(8) + packed + pack_columns([c[a:b] for c in counts])


def _add_up(questions: list[bytes]) -> tuple[list[bytes], list[int]]:
    """Sum each key's counts over all blocks.

    Answers hold the sums and, in a last column, whether the block owns the key: the first
    block with a count other than 0 does. Also returns the shard's STATISTICS: keys whose first
    count is 1, 2, 3, 4, any, and its sum; keys whose last count is any, and its sum.
    """
    asked, counts = [], []
    for q in questions:
        n = 8 + int.from_bytes(q[:8])
        asked.append(unpack_sorted(q[8:n]))
        counts.append(unpack_columns(q[n:]))
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    sums = [np.bincount(at, np.concatenate(c), minlength=len(keys)).astype(np.int64) for c in zip(*counts)]
    free, out, end = np.ones(len(keys), dtype=bool), [], 0
    for mine in counts:
        where = at[end : end + len(mine[0])]
        end += len(where)
        own = free[where] & np.logical_or.reduce([c > 0 for c in mine])
        free[where[own]] = False
        out.append(pack_columns([*(s[where] for s in sums), own.astype(np.uint8)]))
    first, last = sums[0], sums[-1]
    return out, [*(int((first == k).sum()) for k in (1, 2, 3, 4)), int((first > 0).sum()), int(first.sum()), int((last > 0).sum()), int(last.sum())]


def _answers(table: pa.Table) -> list[np.ndarray]:
    """The columns of a block's answers about all its distinct sequences of one length."""
    return [np.concatenate(c).astype(np.int64) for c in zip(*(unpack_columns(a) for a in in_order(table)))]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts 1, 2 and 3 or more, from the numbers of items counted 1 to 4 times."""
    if not n.all():
        return np.array([0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.1, [1, 2, 3])


def _statistics(answers: DataFrame) -> dict[str, int]:
    """STATISTICS of all keys, added up over the shards."""
    sums = answers.where("statistics IS NOT NULL").agg(*(F.sum(F.col("statistics")[k]).alias(name) for k, name in enumerate(STATISTICS))).first()
    return {name: int(sums[name] or 0) for name in STATISTICS}


def score_texts(documents: DataFrame, learn: str = "learn", text: str = "text", order: int = ORDER) -> DataFrame:
    """Log probability of every whole text under a model of the texts whose ``learn`` is true.

    Tokens are words with A-Z lower-cased and one end mark; each is predicted from the
    ``order - 1`` tokens before it (``order`` is 2 or more), begin marks where a text has none.
    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (add-one unigram model) and ``score`` (this model), both as log10 of the
    text's probability. Null texts are empty ones: a single end mark. Unseen words share one
    place in the vocabulary. Repeated rows count, and are scored, once each.
    """
    if order < 2:
        raise ValueError("a model needs an order of 2 or more")
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "ngrams")
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", F.coalesce(F.col(quoted(learn)), F.lit(False)).alias("learn"), F.col(quoted(text)).cast("string").alias("text"))
    # Several arrays a token are held at a time, so blocks are a third of the usual size.
    shards = block_count(documents)
    dealt = deal_into_blocks(documents, 3 * shards)

    def questions(key: tuple, keys: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
        rows = list(_split(keys, counts, shards))
        return pa.table({"block": pa.array([key[0].as_py()] * len(rows), pa.int64()), "shard": pa.array([r[0] for r in rows], pa.int64()), "packed": pa.array([r[1] for r in rows], pa.binary())})

    def ask_longest(key: tuple, block: pa.Table) -> pa.Table:
        here = Sequences(block.column("rows"), order)
        keys, at = here.distinct(order)
        return questions(key, keys, [np.bincount(at[:-1][here.learnt()], minlength=len(keys))])

    def ask_shorter(length: int):
        def ask(key: tuple, block: pa.Table, longer: pa.Table) -> pa.Table:
            here = Sequences(block.column("rows"), length + 1)
            longer_keys, at = here.distinct(length + 1)
            place = np.empty(len(longer_keys), dtype=np.int64)
            place[at] = np.arange(len(at))
            amount, *_, own = _answers(longer)
            mine = (own > 0) & (amount > 0)
            place, amount = place[mine], amount[mine]
            keys, at = here.distinct(length)
            count = lambda which, weights=None: np.bincount(which, weights, minlength=len(keys))
            context = at[here.before[place]]
            counts = [count(at[place]), count(context, amount), *(count(context[seen]) for seen in (amount == 1, amount == 2, amount > 2))]
            return questions(key, keys, counts + ([count(at[:-1][here.learnt()])] if length == 1 else []))

        return ask

    def add_up(table: pa.Table) -> pa.Table:
        packed, statistics = _add_up(table.column("packed").to_pylist())
        return table.set_column(2, "packed", pa.array(packed, pa.binary())).append_column("statistics", pa.array([statistics] + [None] * (len(packed) - 1), pa.list_(pa.int64())))

    schema = "block long, shard long, packed binary"
    answers, statistics = {}, {}
    for length in range(order, 0, -1):
        if length == order:
            asked = dealt.groupBy("block").applyInArrow(ask_longest, schema)
        else:
            asked = dealt.groupBy("block").cogroup(answers[length + 1].groupBy("block")).applyInArrow(ask_shorter(length), schema)
        summed = asked.repartition(shards, "shard").groupBy("shard").applyInArrow(add_up, schema + ", statistics array<long>")
        summed = written(summed, f"{folder}/length-{length}")
        answers[length], statistics[length] = summed.drop("statistics"), _statistics(summed)

    discounts = {n: _discounts(np.array([s[k] for k in STATISTICS[:4]], dtype=np.float64)) for n, s in statistics.items()}
    words = statistics[1]
    more = words["kinds"] - words["one"] - words["two"]
    left = discounts[1] @ [words["one"], words["two"], more] / words["total"] if words["total"] else 1.0

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        here = Sequences(block.column("rows"), order)
        cut = lambda c, by: np.where(c > 0, c - by[np.clip(c, 1, 3) - 1], 0)
        length = found.column("length").to_numpy()
        for n in range(1, order + 1):
            at = here.distinct(n)[1]
            columns = _answers(found.filter(pa.array(length == n)))
            if n == 1:
                known = columns[5][at[:-1]]
                p = (cut(columns[0], discounts[1]) / max(words["total"], 1) + left / (words["types"] + 1))[at[:-1]]
            else:
                p = cut(columns[0], discounts[n])[at[:-1]] / seen + kept_back * p
            if n < order:
                context = at[here.before[:-1]]
                total = columns[1]
                seen = np.maximum(total, 1)[context]
                kept_back = np.where(total > 0, np.column_stack(columns[2:5]) @ discounts[n + 1] / np.maximum(total, 1), 1.0)[context]
        base = np.log10((known + 1) / (words["tokens"] + words["types"] + 1))
        add = lambda x: np.add.reduceat(x, here.cuts[:-1])
        return pa.table({"doc_id": here.rows.column("doc_id"), "n_tokens": pa.array(np.diff(here.cuts)), "n_known": pa.array(add((known > 0).astype(np.int64))),
                         "train_tokens": pa.array(np.full(len(here.rows), words["tokens"])), "base_score": pa.array(add(base)), "score": pa.array(add(np.log10(p)))})

    everything = reduce(DataFrame.unionByName, (a.withColumn("length", F.lit(n)) for n, a in answers.items()))
    return dealt.groupBy("block").cogroup(everything.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model that never saw the held-out seventh."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text").withColumn("learn", ~held_out("doc_id", 7))
    return score_texts(documents).select("doc_id", held_out("doc_id", 7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
