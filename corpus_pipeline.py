"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns, except the last, which returns what the packed matrices
hold.  ``run`` writes each stage's result to shared storage and reads it from there,
so a stage that fails or loses executors starts again from a finished table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.decontamination import benchmark_matches
from ordermart.llm.near_duplicates import near_duplicate_classes
from ordermart.llm.quality import GOOD, fit_quality, score_quality
from ordermart.llm.source_mixing import mix_sources, row_hash
from ordermart.llm.storage import stored
from ordermart.llm.token_packing import pack_documents
from ordermart.llm.tokenizing import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = "score" + "_" * max(map(len, docs.columns))  # longer than any name of theirs
    return score_quality(docs, model, score).where(F.col(score) >= GOOD).drop(score)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    classes = near_duplicate_classes(docs)
    others = classes.where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    taken = mix_sources(docs).where("copies > 0").select("hash", "copies").distinct()
    rows = docs.select(F.struct("*").alias("document"), row_hash().alias("hash")).join(taken, "hash")
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token matrices, and what each of their rows holds."""
    _, manifest = pack_documents(docs, default_tokenizer())
    return manifest


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("token packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
