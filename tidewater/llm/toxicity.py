"""Toxicity severity by cumulative-link ordinal regression over sparse word features.

One weight per feature is shared by all thresholds between neighbouring grades, so
``P(grade >= k) = sigmoid(w.x - threshold_k)`` and the grades stay ordered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField

from tidewater.llm.components import written
from tidewater.llm.textbytes import LOWER, byte_table, frugal, quoted, span_hashes, text_slices, with_text_columns, word_spans
from tidewater.session import new_run_dir
from tidewater.tables import read_table

NOT_IN_WORDS = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))
PREFIXES = (4, 5, 6)
MAX_TRAINING_TEXTS = 20_000
MAX_FEATURES = 4096
MIN_TEXTS = 3
GRADE_MARKERS = (3, 6)


@dataclass
class ToxicityModel:
    """Sorted feature hashes with their weights, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features (each word and its leading bytes) and the text each occurs in.

    Leading bytes let inflected and compounded forms of one stem share a weight.
    """
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets, NOT_IN_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    hashes, owners = [span_hashes(data, starts, ends)], [owner]
    for n in PREFIXES:
        longer = ends - starts > n
        hashes.append(span_hashes(data, starts[longer], starts[longer] + n) ^ np.uint64(n))
        owners.append(owner[longer])
    return np.concatenate(hashes), np.concatenate(owners)


def _known(features: np.ndarray, hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each known feature and its text, once per text."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = features[at] == hashes
    pairs = np.unique(owner[hit] * len(features) + at[hit])
    return pairs % len(features), pairs // len(features)


def select_features(rows: DataFrame, max_features: int = MAX_FEATURES) -> np.ndarray:
    """Hashes of the features that mark toxic texts: ``rows`` has text and grade (over 0: toxic).

    Kept are those whose log odds ratio is above 1 by 2.5 standard errors, the surest first.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column(1).to_pylist(), dtype=np.int64) > 0
            for i, j, data, offsets in text_slices(batch.column(0)):
                hashes, owner = _features(data, offsets)
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                fresh = np.ones(len(hashes), dtype=bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, marked = hashes[fresh], toxic[i:j][owner[fresh]]
                if not len(hashes):
                    continue
                at = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
                bad = np.add.reduceat(marked.astype(np.int64), at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)), pa.array(bad), pa.array(np.diff(np.append(at, len(hashes))) - bad)], names=["h", "bad", "good"])

    sizes = rows.agg(F.count_if(F.col("grade") > 0).alias("bad"), F.count_if(F.col("grade") <= 0).alias("good")).first()
    a, b = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(a / (F.lit(sizes["bad"]) + 1 - a)) - F.log(b / (F.lit(sizes["good"]) + 1 - b))
    found = (rows.select("text", "grade").mapInArrow(frugal(count), "h long, bad long, good long")
             .groupBy("h").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where(F.col("bad") >= MIN_TEXTS)
             .select("h", (odds - 2.5 * F.sqrt(1 / a + 1 / b)).alias("surely")).where("surely > 1")
             .orderBy(F.desc("surely"), "h").limit(max_features).toPandas())
    return np.sort(found["h"].to_numpy(dtype=np.int64).view(np.uint64))


def _fit(x: np.ndarray, owner: np.ndarray, grades: np.ndarray, n_features: int, penalty: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the penalised negative log likelihood by Adam; thresholds stay in order."""
    top, n = int(grades.max()), len(grades)
    w, first, gaps = np.zeros(n_features), 1.0, np.zeros(max(top - 1, 0))
    moments = [np.zeros(n_features + 1 + len(gaps)) for _ in range(2)]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for step in range(1, steps + 1):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        margin = np.bincount(owner, w[x], minlength=n)
        over = np.column_stack([np.ones(n), sigmoid(margin[:, None] - thresholds), np.zeros(n)])
        here, above = over[np.arange(n), grades], over[np.arange(n), grades + 1]
        p = np.maximum(here - above, 1e-12)
        d_here, d_above = here * (1 - here) / p, above * (1 - above) / p
        d_margin = -(d_here - d_above) / n
        d_threshold = np.zeros(top)
        np.add.at(d_threshold, grades[grades > 0] - 1, d_here[grades > 0] / n)
        np.add.at(d_threshold, grades[grades < top], -d_above[grades < top] / n)
        later = np.cumsum(d_threshold[::-1])[::-1]
        slope = np.concatenate([np.bincount(x, d_margin[owner], minlength=n_features) + penalty * w, [later[0]], later[1:] * np.exp(gaps)])
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-9)
        w, first, gaps = w - move[:n_features], first - move[n_features], gaps - move[n_features + 1 :]
    return w, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def _gather(rows: DataFrame, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse matrix of the known features of the training texts, with their grades."""
    found = with_text_columns(rows, "text", lambda data, offsets: [_as_lists(*_known(features, *_features(data, offsets)), len(offsets) - 1)],
                              [StructField("x", ArrayType(LongType()))], ["grade"]).toPandas()
    sizes = found["x"].map(len).to_numpy(dtype=np.int64)
    x = np.concatenate([np.zeros(0, np.int64), *found["x"]]).astype(np.int64)
    return x, np.repeat(np.arange(len(found)), sizes), found["grade"].to_numpy(dtype=np.int64)


def _as_lists(x: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(x, pa.int64()))


def fit(df: DataFrame, text: str = "text", grade: str = "grade", max_texts: int = MAX_TRAINING_TEXTS,
        penalty: float = 1e-6, steps: int = 800) -> ToxicityModel:
    """Learn severity grades 0 (clean), 1, 2, ... from the graded rows of ``df``.

    Trains on a sample of about ``max_texts`` texts, chosen by hash of their content; what
    reaches the driver is at most ``MAX_FEATURES`` feature numbers for each of them. Rows
    without a text or grade take no part; without any toxic text nothing is ever toxic.
    """
    rows = df.select(F.col(quoted(text)).cast("string").alias("text"), F.col(quoted(grade)).cast("int").alias("grade"))
    rows = rows.where("text IS NOT NULL AND grade IS NOT NULL")
    share = max_texts / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= F.lit(int(share * 1_000_003)))
    features = select_features(rows)
    x, owner, grades = _gather(rows, features)
    if not len(features) or not len(grades) or grades.max() <= 0:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 40.0))
    return ToxicityModel(features, *_fit(x, owner, grades, len(features), penalty, steps))


def grade_by_markers(df: DataFrame, text: str = "text", toxic: str = "toxic", max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Turn yes/no labels into grades: 0 clean, then 1 to 3 by how many distinct marks of toxicity a toxic text has.

    The marks of each half of the texts are chosen on the other half, so no text's own label decides
    which of its words count. Returns text and grade for a sample of about ``max_texts`` labelled texts.
    """
    rows = df.select(F.col(quoted(text)).cast("string").alias("text"), F.col(quoted(toxic)).cast("int").alias("grade"))
    rows = rows.where("text IS NOT NULL AND grade IS NOT NULL")
    share = max_texts / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= F.lit(int(share * 1_000_003)))
    rows = rows.withColumn("half", F.pmod(F.hash("text"), F.lit(2)))

    def graded(half: int) -> DataFrame:
        features = select_features(rows.where(F.col("half") != half))
        count = lambda data, offsets: [pa.array(np.bincount(_known(features, *_features(data, offsets))[1], minlength=len(offsets) - 1).astype(np.float64))]
        mine = rows.where(F.col("half") == half).withColumn("body", F.col("text"))
        marked = with_text_columns(mine, "body", count, [StructField("marks", DoubleType())], ["text", "grade"])
        more = sum(F.when(F.col("marks") >= m, 1).otherwise(0) for m in GRADE_MARKERS)
        return marked.select("text", F.when(F.col("grade") > 0, 1 + more).otherwise(0).alias("grade"))

    return graded(0).unionByName(graded(1))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``severity`` (expected grade), ``p_toxic`` (chance of a grade over 0) and ``is_toxic`` (chance of half or more).

    Whole texts are scored; a null reads as an empty text, which has the base rate.
    Input columns of those names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def kernel(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        m = shared.value
        x, owner = _known(m.features, *_features(data, offsets))
        margin = np.bincount(owner, m.weights[x], minlength=len(offsets) - 1)
        over = 1 / (1 + np.exp(-np.clip(margin[:, None] - m.thresholds, -40, 40)))
        return [pa.array(over.sum(axis=1)), pa.array(over[:, 0]), pa.array(over[:, 0] >= 0.5)]

    fields = [StructField("severity", DoubleType()), StructField("p_toxic", DoubleType()), StructField("is_toxic", BooleanType())]
    return with_text_columns(df, text, kernel, fields, keep)


def labelled_texts(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> DataFrame:
    """Texts and ``toxic`` marks of about ``max_texts`` labelled documents, read back from shared storage.

    The labels are thinned out before the join: what is left of them has a fixed size and can
    be broadcast, so no text is shuffled.
    """
    marks = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_texts / max(marks.count(), 1)
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) <= F.lit(int(share * 1_000_003)))
    found = documents.select("doc_id", "text").join(F.broadcast(marks), "doc_id").select("text", "toxic")
    return written(found, f"{new_run_dir(documents.sparkSession, 'toxicity')}/labelled")


def fit_from_labels(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from documents whose ``labels`` row says toxic or not."""
    return fit(grade_by_markers(labelled_texts(documents, labels)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, fit_from_labels(documents, read_table(spark, data_dir, "labels")), keep=["doc_id"])
