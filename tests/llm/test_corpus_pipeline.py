from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_columns_and_drop_what_they_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = docs.limit(2).selectExpr("doc_id + 100000 as doc_id", "text", "lang", "source", "n_chars")
    blank = docs.limit(1).selectExpr("200000 as doc_id", "'123 --' as text", "lang", "source", "n_chars")
    docs = docs.union(extra).union(blank).union(blank.selectExpr("200001", "null", "lang", "source", "n_chars"))
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.dtypes
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.dtypes == columns
        counts.append(docs.count())
    assert counts[1] == counts[0] - 2 and counts[2] <= counts[1] - 2 and counts[-1] > counts[0] / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in pieces.collect()} == {r.doc_id for r in docs.collect()}
