"""Language, toxicity, transcripts and neighbours: held-out accuracy, recall and odd rows."""

import random

import numpy as np
import pytest

from tests.llm.conftest import made_text
from tidewater.llm import chat, language_id, nearest, toxicity

# Common words of three languages, from which made-up sentences are drawn.
COMMON = {
    "en": "the and that with from this which there their would about people other after first because through water little under",
    "de": "der und dass mit von diese welche nicht ihre würde über menschen andere nach erste weil durch wasser kleine unter",
    "es": "el que con de esta cual donde su haría sobre gente otro después primero porque través agua pequeño bajo también",
}


def sentence(rng, lang):
    return " ".join(rng.choices(COMMON[lang].split(), k=12))


def test_language_of_unseen_texts(spark, odd_documents, no_documents):
    rng = random.Random(4)
    rows = [(k, sentence(rng, lang), lang if k % 4 else None) for k, lang in enumerate(rng.choices(list(COMMON), k=300))]
    df = spark.createDataFrame([(*r, "x") for r in rows] + [(999, None, "en", "x")], "doc_id long, text string, lang string, score string")
    model = language_id.fit(df)
    found = language_id.identify(df, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    right = {w: lang for lang, words in COMMON.items() for w in words.split()}
    unseen = [r for r in found.collect() if r["text"] and r["lang"] is None]
    assert np.mean([r["lang_pred"] == right[r["text"].split()[0]] for r in unseen]) > 0.95
    odd = {r["doc_id"]: r for r in language_id.identify(odd_documents, model).collect()}
    assert all((odd[k]["lang_pred"], odd[k]["score"]) == ("und", 0.0) for k in (4, 5, 6, 9))
    assert all(0 < odd[k]["score"] <= 1 and odd[k]["lang_pred"] in COMMON for k in (1, 7, 10, 12))
    assert language_id.identify(no_documents, model).collect() == []
    for unlabelled in (df.where("lang IS NULL"), df.limit(0)):
        found = language_id.identify(odd_documents, language_id.fit(unlabelled)).collect()
        assert len(found) == odd_documents.count() and {(r["lang_pred"], r["score"]) for r in found} == {("und", 0.0)}


def test_severity_follows_the_grades(spark, odd_documents, no_documents):
    # "vile", "foul" and "rotten" stand for abusive words; texts with more of them have a higher grade.
    rng = random.Random(6)
    rows = []
    for k in range(900):
        grade = rng.choice([0, 0, 0, 1, 2, 3])
        words = made_text(k, 30).split() + rng.sample(["vile", "foul", "rotten"], grade)
        rng.shuffle(words)
        rows.append((k, " ".join(words), grade))
    df = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit(df.where("doc_id < 600"))
    assert (np.diff(model.thresholds) > 0).all()
    found = toxicity.score_toxicity(df.where("doc_id >= 600"), model).toPandas()
    assert ((found["grade"] > 0) == found["is_toxic"]).mean() > 0.97
    means = found.groupby("grade")["severity"].mean()
    assert means.is_monotonic_increasing and means[3] - means[0] > 2
    odd = toxicity.score_toxicity(odd_documents, model).collect()
    assert not any(r["is_toxic"] for r in odd) and all(0 <= r["severity"] <= 3 for r in odd)
    assert toxicity.score_toxicity(no_documents, model).collect() == []


def test_labels_become_grades_by_their_marks(spark):
    # These words stand for abusive ones; clean texts have none of them.
    abusive = ["vile", "foul", "rotten", "nasty", "putrid", "wretched"]
    rng = random.Random(7)
    rows = []
    for k in range(1200):
        found = rng.sample(abusive, rng.choice([1, 6])) if k % 3 == 0 else []
        rows.append((k, " ".join(made_text(k, 20).split() + found), k % 3 == 0, len(found)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic boolean, abusive int")
    graded = toxicity.grade_by_markers(df)
    found = graded.join(df, "text").toPandas()
    assert len(found) == len(rows) and ((found["grade"] > 0) == found["toxic"]).all()
    assert (found["grade"][found["abusive"] == 6] == 3).all() and found["grade"][found["abusive"] == 1].mean() < 2
    assert toxicity.grade_by_markers(df.limit(0)).collect() == []


def test_nothing_is_toxic_without_toxic_examples(spark):
    df = spark.createDataFrame([(k, made_text(k, 9), 0) for k in range(9)], "doc_id long, text string, grade int")
    for examples in (df, df.where("false")):
        assert toxicity.score_toxicity(df, toxicity.fit(examples)).where("is_toxic").count() == 0


# Made-up chat logs in two styles; the last turn of some has no marker.
def log(rng, style):
    names = {"user": ("User:", "[human]"), "assistant": ("Assistant:", "[ai]")}
    turns = [("user" if k % 2 == 0 else "assistant", made_text(rng.randrange(10**6), 8) + ("?" if k % 2 == 0 else ".\nSecond line of it.")) for k in range(rng.choice([2, 4, 6]))]
    return turns, [(role, f"{names[role][style]} {text}") for role, text in turns]


def test_transcripts_get_their_roles_back(spark):
    rng = random.Random(8)
    logs = [log(rng, k % 2) for k in range(300)]
    rows = [(k, "\n".join(t for _, t in written), [{"role": r, "text": t} for r, t in written], "mine") for k, (_, written) in enumerate(logs)]
    df = spark.createDataFrame(rows, "conv_id long, transcript string, turns array<struct<role:string,text:string>>, canonical string")
    model = chat.fit(df.where("conv_id < 200"))
    found = chat.parse_transcripts(df.where("conv_id >= 200"), model).collect()
    assert np.mean([[tuple(t) for t in r["turns"]] == logs[r["conv_id"]][0] for r in found]) > 0.97
    turn = found[0]["turns"][0]
    assert found[0]["canonical"].startswith(f"<|{turn['role']}|>\n{turn['text']}\n<|end|>\n")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n "), (4, "no marker at all"), (5, "User:"), (6, "a: b\n" * 5000)], "id long, transcript string")
    sizes = {r["id"]: len(r["turns"]) for r in chat.parse_transcripts(odd, model).collect()}
    assert [sizes[k] for k in (1, 2, 3)] == [0, 0, 0] and sizes[4] == sizes[5] == 1 and sizes[6] >= 1
    assert chat.parse_transcripts(odd.where("false"), model).collect() == []


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(9)
    centres = rng.standard_normal((40, 32))
    x = (centres[rng.integers(0, 40, 6000)] + 0.5 * rng.standard_normal((6000, 32))) * rng.uniform(0.5, 2, 6000)[:, None]
    x[1] = x[0]
    rows = [(k, v.tolist()) for k, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (9005, [1e9]), (None, [1.0] * 32), (9007, [float("inf")] * 32)]
    df = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = nearest.nearest_by_inner_product(df, df.where("id % 50 = 0 OR id > 9000"), 20).toPandas()
    assert set(found["query_id"]) == set(range(0, 6000, 50)) and (found["id"] < 6000).all()
    hits = 0
    for query, mine in found.sort_values("rank").groupby("query_id"):
        assert mine["rank"].tolist() == list(range(1, 21))
        scores = x @ x[query]
        assert np.allclose(mine["score"], scores[mine["id"]], rtol=1e-12)
        assert mine.sort_values(["score", "id"], ascending=[False, True])["id"].tolist() == mine["id"].tolist()
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(mine["id"]))
    assert hits / len(found) >= 0.9


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(3, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0])], "id long, vector array<double>")
    found = nearest.nearest_by_inner_product(df, df, 20).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["id"]) for r in found] == [(1, 3), (1, 2), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert nearest.nearest_by_inner_product(df.where("false"), df, 20).collect() == []
