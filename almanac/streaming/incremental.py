"""Streaming incremental load: each new landed payload file is cleaned and its unseen dates
appended to the stored table.

The stored table is the only state; no watermark is used, because a late date must still be
inserted however old it is.  Fetches compete by landing time, then payload id, and each row is stored
with its fetch: an earlier fetch that arrives late replaces what a later one has inserted.  So the
table does not depend on the order in which files land.  Rows that were there before stay.

Restarts: the source offsets live in the checkpoint, and so does a journal of the rows that the last
micro-batch appends.  A micro-batch that is run again after a failure appends what the store still
lacks of its journal, so every payload is applied once, wherever the first attempt stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators.payloads import clean_payload_days
from almanac.schema import FETCH_ORDER, PAYLOAD_SCHEMA
from almanac.session import remove_folder
from almanac.sources import store
from almanac.sources.tables import scan_table


def payload_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of payload rows, read with the declared schema."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _load_batch(store_path: str, checkpoint: str):
    written = []

    def apply(batch: DataFrame, epoch_id: int) -> None:
        spark, journal = batch.sparkSession, f"{checkpoint}/loads/{epoch_id}"
        rows = clean_payload_days(batch, carry=FETCH_ORDER)
        store.incremental_load(spark, rows, store_path, order=FETCH_ORDER, recount=False, journal=journal, any_order=True)
        # A next micro-batch means that those before it are committed, so their journals have served.
        while written:
            remove_folder(spark, written.pop())
        written.append(journal)

    return apply


def stream_incremental_load(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start the stream; with ``available_now`` it drains what has landed and stops.

    Returns the ``StreamingQuery``.
    """
    writer = (
        payload_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(_load_batch(store_path, checkpoint))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(spark: SparkSession, landing: str, store_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landing folder into the store and return the stored rows."""
    query = stream_incremental_load(spark, landing, store_path, checkpoint, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return scan_table(spark, store_path)


__all__ = ["payload_stream", "run_to_completion", "stream_incremental_load"]
