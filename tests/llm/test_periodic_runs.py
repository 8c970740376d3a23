"""Runs of repeated words against a search over all periods."""

import random
import re

import pytest

from tests.llm.conftest import made_text
from tidewater.llm.periodic_runs import find_runs, runs_of


def all_periods(words, least):
    """Runs by comparing every word with the one a period before it, for every period."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i < len(words) and words[i] == words[i - period]:
                continue
            if i - start >= max(least, 2 * period) and not any(s <= start and s + n >= i for s, n, _ in found):
                found.append((start, i - start, period))
            start = i - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [2, 12])
def test_random_words(least):
    rng = random.Random(least)
    for letters in (1, 2, 3, 6) * 100:
        words = [rng.randrange(letters) for _ in range(rng.randrange(50))]
        if words and rng.random() < 0.5:
            begin, period = rng.randrange(len(words)), rng.randint(1, 9)
            for i in range(begin + period, len(words)):
                words[i] = words[i - period]
        assert runs_of(words, least) == all_periods(words, least)


def test_documents(spark, odd_documents, odd_rows):
    loops = ["say it again " * 40, "one two three " + "x\n" * 12, "a  b\tc d e f " * 2, "a b c d e f " * 2 + "a", "A a " * 6 + "a a " * 6,
             " ".join(made_text(k, 30) for k in (5, 5, 6, 6, 6, 5, 5)), made_text(7, 9000) + " " + made_text(7, 9000)]
    rows = [*odd_rows, *((100 + k, t) for k, t in enumerate(loops))]
    more = spark.createDataFrame([(i, t, 1.5, "kept?") for i, t in rows[len(odd_rows):]], "doc_id long, text string, runs double, score string")
    found = find_runs(odd_documents.unionByName(more, allowMissingColumns=True)).collect()
    assert len(found) == len(rows)
    expected = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if len(words) > 10_000:
            expected[i] = ([(0, 18_000, 9000)], made_text(7, 9000)) if i == 106 else ([], " ".join(words))
            continue
        runs = all_periods(words, 12)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected[i] = runs, " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found} == expected
    assert all(r.score == "kept?" for r in found)


def test_empty_table(no_documents):
    assert find_runs(no_documents).collect() == []
