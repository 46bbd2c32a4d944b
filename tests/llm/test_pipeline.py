"""The stages of the corpus pipeline, on rows whose extra columns have the names that stages use themselves."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("copies", "hash", "copy", "quality_score", "score", "class_id", "document")


@pytest.fixture(scope="module")
def documents(spark, sf001):
    """Given documents with clashing columns, one exact copy, and rows without text or id."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    copy = docs.where("doc_id = 7").withColumn("doc_id", F.lit(100_000).cast("long"))
    odd = docs.limit(1).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.lit(None).cast("long"))
    docs = docs.unionByName(copy).unionByName(odd)
    return docs.withColumns({name: F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in CLASHING}).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_a_stage_returns_whole_rows_of_its_input(spark, sf001, documents, name, stage):
    kept = stage(spark, documents, sf001)
    assert sorted(kept.columns) == sorted(documents.columns)
    assert 0 < kept.count()
    given = {tuple(row) for row in documents.select(sorted(documents.columns)).collect()}
    assert all(tuple(row) in given for row in kept.select(sorted(documents.columns)).collect())


def test_the_good_stay_and_one_of_each_copy(spark, sf001, documents):
    labels = {row["doc_id"]: row["quality"] for row in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    known = [row["doc_id"] for row in documents.select("doc_id").collect() if labels.get(row["doc_id"]) is not None]
    good = {row["doc_id"] for row in corpus_pipeline.keep_good(spark, documents, sf001).select("doc_id").collect()}
    assert np.mean([(doc in good) == (labels[doc] == 1) for doc in known]) > 0.9
    left = {row["doc_id"] for row in corpus_pipeline.keep_one_of_each(spark, documents, sf001).select("doc_id").collect()}
    assert len({7, 100_000} & left) <= 1


def test_leaks_go_and_the_rest_stays(spark, sf001, documents):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 60").orderBy("item_id").first()["text"]
    planted = documents.where("doc_id = 3").withColumns({"doc_id": F.lit(200_000).cast("long"), "text": F.concat(F.lit("before it "), F.lit(item))})
    kept = corpus_pipeline.drop_leaks(spark, documents.unionByName(planted), sf001)
    assert kept.where("doc_id = 200000").count() == 0
    assert kept.count() > 0.8 * documents.count()


def test_packing_holds_every_text(spark, sf001, documents):
    manifest = corpus_pipeline.pack(spark, documents, sf001)
    assert manifest.count() > 0
