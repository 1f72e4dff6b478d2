"""Each operator applied to its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm import (
    decontamination, divergence, hnsw, licenses, packing, quality, repeats, secret_scan, simhash, toxicity, warc,
)
from almanac.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The byte-pair vocabulary in the folder that TOKENIZER_DIR names, on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fold(folds: int) -> Column:
    """Documents by the checksum of their id, to hold some back from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives and read back, repeated payloads stored once."""
    return warc.archive_pages(_table(spark, folder, "pages"), scratch_path(spark, "warc"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every 20th vector among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return hnsw.search_table(vectors, vectors.where("vec_id % 20 = 0"), 20)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and random strings in every document."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"), ranks_path())
    return found.withColumnRenamed("known_sha256", "base_sha256")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_contained(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words_per_shingle=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def _scored(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labels."""
    documents, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    model = quality.fit_quality(documents, _table(spark, folder, "labels"), ~held_out)
    return _scored(quality.score_quality(documents, model), held_out, 0.7)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 1024, with a checksum in place of the ids."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), ranks_path(), 1024)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model from four fifths of the labels."""
    return toxicity.fit_toxicity(documents, labels, _fold(5) != 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    documents = _table(spark, folder, "documents")
    model = toxicity_model(documents, _table(spark, folder, "labels"))
    return _scored(toxicity.score_toxicity(documents, model), _fold(5) == 0, 0.5)


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Size and checksum of what every document keeps without strings of 400 bytes that occur again."""
    return repeats.remove_repeats(_table(spark, folder, "documents"), 400).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words, and the terms that set each apart."""
    return divergence.audit_sources(_table(spark, folder, "documents"), min_docs=30, top_terms=50)
