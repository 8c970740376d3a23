"""The corpus pipeline, stage by stage, on a small table."""

import os

import corpus_pipeline
from tests.llm.conftest import made_text


def test_stages_hand_on_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == columns, name
        kept = spark.createDataFrame(kept.toPandas(), docs.schema)
        assert before / 2 < kept.count() <= before, name
        docs, before = kept, kept.count()
    name, last = corpus_pipeline.STAGES[-1]
    packed = last(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_repeated_rows_leave_one_document(spark):
    rows = [(1, made_text(1, 50)), (1, made_text(1, 50)), (2, made_text(1, 50)), (3, made_text(3, 50)), (3, made_text(3, 50))]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3]


def test_run_returns_packed_pieces(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.where("piece = 0").count() > 0
    assert packed.where("octet_length(ids) = 4 * length").count() == packed.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 1024").count() == 0


def test_odd_documents_pass_all_stages(spark, odd_documents, no_documents, tmp_path):
    """Null, blank and very long texts, a repeated row, and a column that stages use themselves."""
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    named = odd_documents.selectExpr("*", "if(doc_id < 8, 'xx', null) AS lang", "'web' AS source", "length(text) AS n_chars", "'mine' AS removed")
    for docs in (named, named.limit(0)):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, str(tmp_path))
            assert kept.columns == columns, name
            docs = spark.createDataFrame(kept.collect(), kept.schema)
        rows = docs.collect()
        assert all(r["score"] == "kept?" and r["removed"] == "mine" and r["text"].strip() for r in rows)
        assert len({r["doc_id"] for r in rows}) == len(rows)
        assert corpus_pipeline.packed(spark, docs, "").select("doc_id").distinct().count() == len(rows)
    assert named.limit(0).count() == len(rows) == 0
