"""Streaming quarantine: rejected payloads, with their reason, go to a quarantine folder.

The quarantine is a Parquet file sink, which commits each micro-batch's files in its own log,
so a restart never adds a payload twice and readers only see committed files.  Valid payloads
are returned as a stream for further processing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators.payloads import parse_payloads
from almanac.schema import LOCATION
from almanac.streaming.incremental import payload_stream

QUARANTINE_COLUMNS = ("payload_id", LOCATION, "batch_id", "fetched_at", "status", "reason")


def split_payloads(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid payloads, rejected payloads with reason) of a payload stream."""
    parsed = parse_payloads(stream)
    rejected = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    valid = parsed.where(F.col("valid")).select(*stream.columns)
    return valid, rejected


def stream_payload_quarantine(
    spark: SparkSession,
    landing: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the quarantine stream; returns the ``StreamingQuery``."""
    _, rejected = split_payloads(payload_stream(spark, landing, max_files_per_trigger))
    writer = (
        rejected.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(spark: SparkSession, landing: str, quarantine: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landing folder and return the quarantined rows."""
    query = stream_payload_quarantine(spark, landing, quarantine, checkpoint, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(quarantine).select(*QUARANTINE_COLUMNS)


__all__ = ["run_to_completion", "split_payloads", "stream_payload_quarantine"]
