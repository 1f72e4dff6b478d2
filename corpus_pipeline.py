"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns what the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.llm import decontamination, packing, queries, secret_scan, simhash, toxicity
from almanac.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return simhash.keep_one_per_group(docs, words_per_shingle=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain benchmark items go."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Secrets are replaced in the texts; every document stays."""
    return secret_scan.redact_secrets(docs, queries.ranks_path())


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 1024."""
    return packing.pack_documents(docs, queries.ranks_path(), 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each result is kept as Parquet on the shared folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
