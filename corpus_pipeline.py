"""From raw documents to packed training sequences, stage by stage.

``run`` writes every stage's rows to the session's shared folder and reads them back, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import language_id, minhash, packing, suffix_dedup, toxicity
from tidewater.session import new_run_dir
from tidewater.tables import read_table

LEAST_CERTAINTY = 0.5
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping(*names: str) -> Callable[[Stage], Stage]:
    """Columns of the documents that are called like one that the stage makes pass it by unchanged."""

    def wrap(stage: Stage) -> Stage:
        def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
            aside = {c: f"__{c}_of_document__" for c in docs.columns if c in names}
            return stage(spark, docs.withColumnsRenamed(aside), sf_dir).withColumnsRenamed({v: k for k, v in aside.items()})

        return run

    return wrap


@keeping("lang_pred", "score")
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told, and name it in ``lang``.

    Texts that are null, blank or without letters go; so do all if no document has a label to learn from.
    """
    found = language_id.identify(docs, language_id.fit(docs))
    found = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


@keeping("severity", "p_toxic", "is_toxic")
def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, as learnt from the ``labels`` table."""
    model = toxicity.fit_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where("NOT is_toxic").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one row of a document that is there repeatedly."""
    kept = docs.join(minhash.near_duplicate_groups(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)


@keeping("n_bytes", "removed", "kept_bytes")
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has too; a document of which nothing is left goes."""
    text = suffix_dedup.readable("kept_bytes")
    cut = suffix_dedup.remove_repeats(docs).withColumn("text", F.when(F.size("removed") > 0, text).otherwise(F.col("text")))
    return cut.where("size(removed) = 0 OR trim(text) <> ''").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the ``documents`` table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{k}")
        docs = spark.read.parquet(f"{folder}/stage-{k}")
    return docs
