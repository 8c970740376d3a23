"""Packing, BPE and language-model scores against the tokenizers library and brute force."""

import math
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import made_text
from tidewater.llm import bpe, ngram_lm, packing


def reference(folder, name):
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_fullest_combination_matches_brute_force():
    for counts in ([0, 0, 1, 2, 0, 1], [0, 0, 0, 0, 3], [0, 1, 0, 2, 0, 0, 1, 0, 0, 1], [0, 9]):
        chosen = packing.fullest(counts, 11)
        longest = max(n for n, c in enumerate(counts) if c)
        sums = (sum(n * k for n, k in enumerate(c)) for c in product(*(range(c + 1) for c in counts)) if c[longest])
        assert sum(n * k for n, k in chosen) == max(s for s in sums if s <= 11)
        assert all(k <= counts[n] for n, k in chosen)


def test_packed_pieces_hold_every_token_once(spark, odd_documents, odd_rows, tokenizer_dir):
    rows = dict(odd_rows) | {100 + k: made_text(k, 5 + 3 * k) for k in range(200)}
    found = packing.pack(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), tokenizer_dir).collect()
    tokenizer = reference(tokenizer_dir, "byte_bpe_50k.json")
    pieces, places = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append(r)
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    total = 0
    for i, text in rows.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        total, at = total + len(ids), 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r["piece"])):
            part = ids[at : at + r["length"]]
            assert (r["piece"], r["start"], bytes(r["ids"])) == (k, at, struct.pack(f"<{len(part)}I", *part))
            at += r["length"]
        assert at == len(ids) and len(pieces[i]) == math.ceil(len(ids) / 1024)
    for held in places.values():
        held.sort()
        assert [a for a, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 1024
    assert len(places) <= math.ceil(total / 1024) + 1


def test_packed_documents_have_checksums_of_their_ids(spark, odd_documents, tokenizer_dir, tmp_path):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    place = lambda r: (r["doc_id"], r["piece"], r["start"], r["length"])
    want = sorted((*place(r), zlib.crc32(r["ids"])) for r in packing.pack(odd_documents, tokenizer_dir).collect())
    assert sorted((*place(r), r["ids_crc32"]) for r in packing.packed_documents(spark, str(tmp_path)).collect()) == want


def test_packing_handles_repeated_and_missing_rows(odd_documents, odd_rows, no_documents, tokenizer_dir):
    found = packing.pack(odd_documents, tokenizer_dir)
    assert found.where("piece = 0").count() == len(odd_rows)
    assert found.select("sequence_id", "offset").distinct().count() == found.count()
    assert packing.pack(no_documents, tokenizer_dir).collect() == []


def test_bpe_matches_the_library(odd_documents, odd_rows, no_documents, tokenizer_dir):
    content = packing.read_vocabulary(bpe.TOKENIZER_FILE, tokenizer_dir)
    tokenizer = reference(tokenizer_dir, bpe.TOKENIZER_FILE)
    found = bpe.decode(bpe.encode(odd_documents, content), content).collect()
    want = []
    for i, text in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((r["doc_id"], bytes(r["ids"]), r["decoded"]) for r in found) == sorted(want)
    assert bpe.decode(bpe.encode(no_documents, content), content).collect() == []


def test_bpe_keeps_capitals_that_have_no_composed_form(spark, tokenizer_dir):
    # Made-up words; only the small letters compose with these marks.
    rows = [(k, f"Plain {pair}amel {pair} END") for k, pair in enumerate(["H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a"])]
    tokenizer = reference(tokenizer_dir, bpe.TOKENIZER_FILE)
    found = bpe.encode(spark.createDataFrame(rows, "doc_id long, text string"), packing.read_vocabulary(bpe.TOKENIZER_FILE, tokenizer_dir)).collect()
    want = [(k, tokenizer.encode(text, add_special_tokens=False).ids) for k, text in rows]
    assert sorted((r["doc_id"], list(struct.unpack(f"<{len(r['ids']) // 4}I", r["ids"]))) for r in found) == want


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)})), None]


def discounts(counts):
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    if not all(n):
        return [0.5, 1.0, 1.5]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k) for k in (1, 2, 3)]


class PlainModel:
    """The same model over plain counters. "Begin of text" (0) stands before a text's first token."""

    def __init__(self, texts, order):
        self.order, self.words = order, Counter(w for t in texts for w in tokens(t))
        self.counts = {order: Counter(s for t in texts for s in self.sequences(t))}
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(s[1:] for s in self.counts[n + 1])
        self.followers = defaultdict(list)
        for counts in self.counts.values():
            for s, c in counts.items():
                self.followers[s[:-1]].append(c)
        self.discounts = {n: discounts(c.values()) for n, c in self.counts.items()}

    def sequences(self, text):
        padded = [0] * (self.order - 1) + tokens(text)
        return [tuple(padded[k : k + self.order]) for k in range(len(padded) - self.order + 1)]

    def p(self, sequence):
        if not sequence:
            return 1 / (len(self.words) + 1)
        followers, by = self.followers[sequence[:-1]], self.discounts[len(sequence)]
        shorter = self.p(sequence[1:])
        if not followers:
            return shorter
        off = lambda c: by[min(c, 3) - 1] if c else 0
        c = self.counts[len(sequence)][sequence]
        return (c - off(c) + sum(map(off, followers)) * shorter) / sum(followers)


@pytest.mark.parametrize("texts, order", [(8, 3), (60, 2), (60, 3), (30, 4)])
def test_scores_match_a_plain_model(spark, texts, order):
    rows = [(k, made_text(k, 5 + k, 60), k % 4 > 0) for k in range(texts)] + [(900, None, True), (901, "", False), (902, "Never SEEN before", False)]
    model = PlainModel([t for _, t, learn in rows if learn], order)
    known = sum(model.words.values())
    for context in ((0,) * (order - 1), next(iter(model.counts[order]))[1:], ("unseen",) * (order - 1)):
        assert math.isclose(sum(model.p((*context, v)) for v in [*model.words, "unseen"]), 1.0)
    found = {r["doc_id"]: r for r in ngram_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), order=order).collect()}
    for i, text, _ in rows:
        words, r = tokens(text), found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(model.words[w] > 0 for w in words), known)
        assert math.isclose(r["base_score"], sum(math.log10((model.words[w] + 1) / (known + len(model.words) + 1)) for w in words), rel_tol=1e-9)
        assert math.isclose(r["score"], sum(math.log10(model.p(s)) for s in model.sequences(text)), rel_tol=1e-6)


def test_large_counts_are_added_up_whole():
    keys = np.array([1 << 20, 1 << 40], dtype=np.uint64)
    questions = [q for _, q in ngram_lm._split(keys, [np.array([3 << 31, 0])], 1)] * 2
    answers, statistics = ngram_lm._add_up(questions)
    assert [[c.tolist() for c in ngram_lm.unpack_columns(a)] for a in answers] == [[[3 << 32, 0], [1, 0]], [[3 << 32, 0], [0, 0]]]
    assert statistics[4:6] == [1, 3 << 32]


def test_scores_of_odd_and_no_rows(odd_documents, odd_rows, no_documents):
    found = ngram_lm.score_texts(odd_documents.withColumn("learn", F.lit(True))).collect()
    assert len(found) == len(odd_rows) and all(r["score"] < 0 and math.isfinite(r["score"]) for r in found)
    nothing_learnt = ngram_lm.score_texts(odd_documents.withColumn("learn", F.lit(None).cast("boolean"))).collect()
    assert all(r["n_known"] == 0 and math.isfinite(r["score"]) for r in nothing_learnt)
    assert ngram_lm.score_texts(no_documents.withColumn("learn", F.lit(True))).collect() == []


def test_packing_encodes_as_tokenizers_does(spark, tokenizer_dir, odd_rows):
    # Text made up to break splitters: a million spaces, one endless word, the end mark, control characters.
    texts = [" " * 1_000_000, " " * 999_999 + "x", "ab" * 50_000, "a <|endoftext|> b", "\x00\x7f\xad\xa0 \r\n\t x", *(t or "" for _, t in odd_rows)]
    definition = packing.read_vocabulary(packing.VOCABULARY_FILE, tokenizer_dir).decode()
    encode, reference = packing.byte_level_encoder(definition), tokenizers.Tokenizer.from_str(definition)
    for text in texts:
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids
    found = packing.pack(spark.createDataFrame([(1, texts[0])], "doc_id long, text string"), tokenizer_dir)
    assert found.agg({"length": "sum"}).first()[0] == len(encode(texts[0])) + 1
