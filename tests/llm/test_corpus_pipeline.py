"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm.mixing import mixed_documents


def test_rows_without_an_id_of_their_own(spark):
    text = lambda i: " ".join(f"{chr(97 + i)}{k * (i + 3)}" for k in range(60))
    rows = [(None, text(0)), (None, text(1)), (7, text(2)), (7, text(3)), (8, text(4)), (8, text(4)), (None, text(4)), (9, text(2))]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    wanted = sorted([(i, t) for i, t in rows[:5]], key=str)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str) == wanted
    unlike = docs.limit(5)
    assert sorted(((r.doc_id, r.text) for r in mixed_documents(unlike).collect()), key=str) == wanted


def test_columns_of_any_name_come_through(spark):
    docs = spark.createDataFrame([(i, f"one two three {i} " * 30, "s") for i in range(5)], "doc_id long, text string, source string")
    for name in ("_row", "_mix", "row", "key", "doc", "id", "_all", "_text", "size"):
        docs = docs.withColumn(name, F.col("doc_id") + 100)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r._row == r.size == r.key == r.doc_id + 100 for r in rows)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (None, "", "a"), (None, "", "a"), (2, "a few words", None), (2, "x " * 50_000, "b")]])
def test_whole_run_on_odd_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(2, 0), (7, 1), (8, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in got} == ({2} if rows else set())  # documents without words are not taken
    assert all(r.n_tokens == len(r.ids) // 4 > 0 for r in got)
