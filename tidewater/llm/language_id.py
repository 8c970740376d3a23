"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tidewater.llm.textbytes import frugal, quoted, text_slices, with_text_columns
from tidewater.tables import read_table

BUCKETS = 1 << 16
ORDERS = (2, 3)
MAX_TRAINING_TEXTS = 20_000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Log probabilities: one row per n-gram bucket (plus an empty one), one column per language."""

    languages: list[str]
    log_prior: np.ndarray
    log_likelihood: np.ndarray


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Lower case of every letter's code point; 0 for anything that is no letter."""
    out = np.zeros(0x110000, dtype=np.uint32)
    for c in range(0x323B0):
        ch = chr(c)
        if ch.isalpha():
            low = ch.lower()
            out[c] = ord(low) if len(low) == 1 else c
    return out


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket numbers at every character for each order, character offsets, and letters per text.

    An n-gram that would leave its text, or that holds no letter, has the number BUCKETS.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    lead = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=lead[1:])
    ends = lead[offsets]
    folded = _folding()[codes].astype(np.uint64)
    seen = np.concatenate([[0], np.cumsum(folded > 0)])
    letters = seen[ends[1:]] - seen[ends[:-1]]
    out = []
    for n in ORDERS:
        buckets = np.full(len(codes), BUCKETS, dtype=np.int64)
        if len(codes) >= n:
            h = np.full(len(codes) - n + 1, n, dtype=np.uint64)
            for k in range(n):
                h = h * np.uint64(0x9E3779B97F4A7C15) + folded[k : len(codes) - n + 1 + k]
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            buckets[: len(h)] = (h >> np.uint64(48)).astype(np.int64)
            filled = seen[n:] > seen[:-n]
            buckets[: len(h)][~filled] = BUCKETS
        for k in range(1, n):
            last = ends[1:] - k
            buckets[last[last >= ends[:-1]]] = BUCKETS
        out.append(buckets)
    return out, ends, letters


def fit(df: DataFrame, text: str = "text", language: str = "lang", max_texts: int = MAX_TRAINING_TEXTS,
        smoothing: float = 0.5) -> LanguageModel:
    """Learn a model from the labelled rows of ``df``.

    Trains on a sample of about ``max_texts`` whole texts, chosen by hash of their
    content; rows without a text or label take no part. The counts that reach the
    driver are bounded by languages x buckets. When nothing is labelled, the model knows
    no language, and ``identify`` finds every text undetermined.
    """
    labelled = df.select(F.col(quoted(text)).cast("string").alias("text"), F.col(quoted(language)).cast("string").alias("lang"))
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    priors = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not priors:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), dtype=np.float32))
    total = sum(priors.values())
    share = min(1.0, max_texts / total)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= F.lit(int(share * 1_000_003))) if share < 1 else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            for i, j, data, offsets in text_slices(batch.column(0)):
                grams, ends, _ = _grams(data, offsets)
                for name in set(names[i:j]):
                    mine = np.repeat(names[i:j] == name, np.diff(ends))
                    held = sums.setdefault(name, np.zeros(BUCKETS + 1, dtype=np.int64))
                    for g in grams:
                        held += np.bincount(g[mine], minlength=BUCKETS + 1)
        for name, held in sums.items():
            at = np.flatnonzero(held[:BUCKETS])
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(held[at])], names=["lang", "bucket", "n"])

    counts = sample.mapInArrow(frugal(count), "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(priors)
    at = {name: k for k, name in enumerate(languages)}
    table = np.full((BUCKETS, len(languages)), smoothing)
    if len(counts):
        table[counts["bucket"].to_numpy(), counts["lang"].map(at).to_numpy()] += counts["n"].to_numpy()
    likelihood = np.zeros((BUCKETS + 1, len(languages)), dtype=np.float32)
    likelihood[:BUCKETS] = np.log(table / table.sum(axis=0))
    return LanguageModel(languages, np.log([priors[x] / total for x in languages]), likelihood)


def identify(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the posterior probability of that language.

    Whole texts are scored. A text that is null or holds no letter gets ``und`` with score 0.
    Input columns of those two names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def kernel(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        m = shared.value
        if not m.languages:
            return [pa.array([UNDETERMINED] * (len(offsets) - 1)), pa.array(np.zeros(len(offsets) - 1))]
        grams, ends, letters = _grams(data, offsets)
        scores = np.tile(m.log_prior, (len(letters), 1))
        filled = np.flatnonzero(np.diff(ends))
        for g in grams if len(filled) else []:
            for k in range(len(m.languages)):
                scores[filled, k] += np.add.reduceat(m.log_likelihood[:, k][g], ends[:-1][filled], dtype=np.float64)
        best = scores.argmax(axis=1)
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(m.languages, dtype=object)[best]
        names[letters == 0] = UNDETERMINED
        return [pa.array(names, pa.string()), pa.array(np.where(letters > 0, posterior, 0.0))]

    return with_text_columns(df, text, kernel, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], keep)


def held_out(id_column: str, parts: int) -> F.Column:
    """True for the rows that training leaves out: crc32 of the id's digits leaves remainder 2."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fourth."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents.where(~held_out("doc_id", 4)))
    return identify(documents, model, keep=["doc_id"]).select("doc_id", held_out("doc_id", 4).alias("held_out"), "lang_pred", "score")
