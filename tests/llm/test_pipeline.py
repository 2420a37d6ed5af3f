"""The stages from documents to sequences."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F
from tickwise.llm import near_duplicates


def test_stages_keep_clean_documents_and_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").join(docs, "doc_id")
    long = F.size(F.split(F.trim("text"), r"\s+")) >= 50
    for _, stage in corpus_pipeline.STAGES[:2]:
        left = stage(spark, docs, folder)
        assert left.schema == docs.schema
        assert good.where(long).join(left, "doc_id", "left_anti").count() <= 2
    assert {"doc_id", "sequence_id", "ids"} <= {*corpus_pipeline.run(spark, folder).columns}


def test_odd_rows_pass_each_stage(spark, documents, no_documents):
    for docs in (documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, "").collect()


def test_columns_may_be_named_like_those_that_stages_add(spark, documents):
    clashing = documents.selectExpr("*", "n_chars kept", "block distance", "key n_words", "block quality")
    for (_, stage), least in zip(corpus_pipeline.STAGES[:3], (1, 1, 20), strict=True):
        left = stage(spark, clashing, "")
        assert left.schema == clashing.schema
        found = left.collect()
        assert len(found) >= least and all((r.kept, r.distance, r.n_words) == (r.n_chars, r.block, r.key) for r in found)


def test_one_document_of_each_group_stays(documents):
    judged = near_duplicates.near_duplicates(documents).where("kept").select("doc_id").distinct()
    left = near_duplicates.deduplicated(documents)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {r.doc_id for r in judged.collect()}
    assert left.groupBy("doc_id", "text").count().where("count > 1").count() == 0
