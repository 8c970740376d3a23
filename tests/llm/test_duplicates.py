"""Near-duplicate groups, repeated passages and fingerprints against brute force."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.conftest import made_text
from tidewater.llm import fingerprints, minhash, suffix_dedup
from tidewater.llm.components import connected_components
from tidewater.llm.keyfilter import key_filter, may_contain
from tidewater.llm.loser_tree import merge_runs

UPPER = {c: c + 32 for c in range(65, 91)}


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()


def brute_groups(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    label = [i for i, _ in rows]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {(i, len(s), low, low == i) for (i, _), s, low in zip(rows, sets, label)}


def edited(text, seed, changes):
    words = text.split(" ")
    for k in np.random.default_rng(seed).integers(0, len(words), changes):
        words[k] = f"new{seed}x{k}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, odd_documents, odd_rows, size):
    rows = list(dict.fromkeys(odd_rows))
    for base in range(12):
        text = made_text(100 + base, 40 + 10 * base)
        rows += [(1000 + 50 * base + k, edited(text, k, k % 6)) for k in range(14)]
    found = minhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), size, 80)
    assert {tuple(r) for r in found.collect()} == brute_groups(rows, size, 80)


def test_one_row_per_document_row(odd_documents, odd_rows, no_documents):
    assert minhash.near_duplicate_groups(odd_documents).count() == len(odd_rows)
    assert minhash.near_duplicate_groups(no_documents).collect() == []


def test_pruning_gets_stricter_with_evidence():
    least = minhash.least_matches(0.8)
    assert least == sorted(least) and least[0] < 0.8 * minhash.BATCH
    assert least[-1] / (minhash.BANDS * minhash.ROWS) > least[0] / minhash.BATCH


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(100)] + [(200, 300), (300, 250), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {k: 0 for k in range(101)} | {200: 200, 250: 200, 300: 200}


def test_key_filter_misses_no_key(spark):
    keys = np.random.default_rng(1).integers(0, 2**40, 5000)
    found = key_filter(spark.createDataFrame([(int(k),) for k in keys], "key long"))
    assert may_contain(found, keys.astype(np.uint64)).all()
    assert may_contain(found, np.random.default_rng(2).integers(0, 2**40, 5000).astype(np.uint64)).mean() < 0.1


def brute_removal(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, dtype=bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        out[i] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_removal_matches_brute_force(spark):
    passages = [made_text(50 + k, 12 + 4 * k) for k in range(6)]
    rows = [(k, " ".join([made_text(k, 15), passages[k % 6], made_text(900 + k, k), passages[k * 7 % 5], "ß" * (k % 3)])) for k in range(80)]
    rows += [(100, "ab" * 300), (101, "b" + "ab" * 60), (102, None), (103, ""), (104, "y" * 99), (105, "y" * 100), (106, "y" * 101), (-5, "y" * 100)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    want = brute_removal([(i, t or "") for i, t in rows])
    assert {r["doc_id"]: bytes(r["kept_bytes"]) for r in found} == want
    texts = {i: (t or "").encode() for i, t in rows}
    for r in found:
        body = texts[r["doc_id"]]
        assert r["n_bytes"] == len(body)
        assert sum(b - a for a, b in r["removed"]) == len(body) - len(want[r["doc_id"]])
        assert all(a[1] < b[0] for a, b in zip(r["removed"], r["removed"][1:]))


def test_removal_keeps_rows_and_columns(odd_documents, odd_rows, no_documents):
    found = suffix_dedup.remove_repeats(odd_documents)
    assert found.columns == [*odd_documents.columns, "n_bytes", "removed", "kept_bytes"]
    kept = {r["doc_id"]: bytes(r["kept_bytes"]) for r in found.collect()}
    assert kept[1] == dict(odd_rows)[1].encode() and kept[2] == b"" and len(kept[3]) < 100
    assert suffix_dedup.remove_repeats(no_documents).collect() == []


def test_merging_hands_on_common_prefixes():
    def run(words):
        words = sorted(words)
        for k, w in enumerate(words):
            yield len(shared(words[k - 1], w)) if k else 0, w, None

    def shared(a, b):
        n = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[:n]

    rng = np.random.default_rng(3)
    lists = [[bytes(rng.integers(97, 99, rng.integers(0, 9)).tolist()) for _ in range(n)] for n in (0, 1, 30, 7, 50)]
    merged = list(merge_runs(run(words) for words in lists))
    assert [w for _, w, _ in merged] == sorted(w for words in lists for w in words)
    assert [n for n, _, _ in merged[1:]] == [len(shared(a[1], b[1])) for a, b in zip(merged, merged[1:])]


def test_fingerprints_tell_edits_from_other_texts(spark, odd_documents, odd_rows, no_documents):
    rows = [(k, made_text(k, 300)) for k in range(40)]
    found = fingerprints.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string"), splits=7).orderBy("doc_id").collect()
    for r, (i, text), (_, following) in zip(found, rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        assert (r["doc_id"], r["n_chars"], r["edited"]) == (i, len(text), text[: len(text) - half] + following[:half])
    assert min(r["near_edited"] for r in found) > 0.25 and max(r["near_next"] for r in found) < 0.2
    odd = {r["doc_id"]: r for r in fingerprints.compare_with_next(odd_documents).collect()}
    assert odd[1]["fingerprint"] == odd[2]["fingerprint"] and odd[1]["near_next"] == 1.0 and odd[2]["near_next"] > 0.99
    assert odd[4]["n_chars"] == 0 and odd[4]["near_next"] == 1.0
    assert fingerprints.compare_with_next(no_documents).collect() == []


def test_an_insertion_moves_few_chunk_boundaries():
    text = made_text(5, 2000)
    before, after = fingerprints.fingerprints([text, text[:3000] + "inserted" + text[3000:]])
    assert fingerprints.containment(before, after) > 0.95
