"""The operators applied to the tables of one folder, with production parameters.

Each function takes ``(spark, source_dir)`` and returns the result for the
whole table, in the columns that downstream jobs compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.chat_perspectives import rotate_perspectives
from ordermart.llm.decontamination import benchmark_matches
from ordermart.llm.language_id import identify_languages
from ordermart.llm.near_duplicates import near_duplicate_classes
from ordermart.llm.quality import GOOD, fit_quality, is_held_out, score_quality
from ordermart.llm.repeated_passages import remove_repeated_passages
from ordermart.llm.repetitions import find_runs
from ordermart.llm.source_mixing import mix_sources
from ordermart.llm.token_alignment import default_vocabularies, weigh_links
from ordermart.llm.token_packing import pack_documents
from ordermart.llm.tokenizing import default_tokenizer
from ordermart.llm.toxicity import TOXIC, fit_toxicity, score_toxicity
from ordermart.llm.vector_search import scaled_floor, top_inner_products
from ordermart.llm.web_archives import read_archives, write_archives


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, half as large again as the corpus, takes from each document."""
    mixed = mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product in steps of 1/64."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", scaled_floor(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that repeat earlier ones."""
    kept = remove_repeated_passages(_table(spark, source_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page written to web archives and read back, repeated payloads stored once."""
    folder, index = write_archives(_table(spark, source_dir, "pages"))
    records = read_archives(index, folder, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of each document, learned from the labels of three quarters of the ids."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = fit_quality(documents, labels.where(~is_held_out(F.col("doc_id"))))
    return score_quality(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each page, with text models from the labelled documents."""
    return identify_languages(_table(spark, source_dir, "pages"), _table(spark, source_dir, "documents"))


def packed_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as packed token matrices; returns what each row of the matrices holds."""
    _, manifest = pack_documents(_table(spark, source_dir, "documents"), default_tokenizer())
    return manifest


def chat_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation from the point of view of each participant."""
    return rotate_perspectives(_table(spark, source_dir, "conversations"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels and texts of three quarters of the ids."""
    documents, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    known = ~is_held_out(F.col("doc_id"))
    model = fit_toxicity(documents.where(known), labels.where(known))
    return score_toxicity(documents, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of at least 12 words in each document: their number, the longest one, and digests of all."""
    found = find_runs(documents, least=12)
    # Greatest length first, then smallest start, then smallest period: the least of these triples.
    longest = F.array_min(F.transform("runs", lambda run: F.struct((-run["length"]).alias("shorter"), run["start"].alias("start"), run["period"].alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.shorter")).alias("length"), "longest.period",
        F.floor(F.lit(-1000) * F.col("longest.shorter") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual their pairs are."""
    found = weigh_links(_table(spark, source_dir, "documents"), *default_vocabularies())
    n_links = F.size("links").cast("long")
    return found.select(
        "doc_id", "n_a", "n_b", n_links.alias("n_groups"), n_links.alias("n_links"), "n_best", "count_sum",
        F.when(n_links == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"),
    )
