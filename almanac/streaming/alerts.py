"""Weather alerts from the stream of landed forecasts, one for each place, coming day and kind.

An alert belongs to the earliest forecast that gave it.  The alerts table is append-only: a micro-batch
adds a row when its alert is new or was issued earlier than the one known so far, and readers take the
earliest.  So neither the order of files, nor a restart, nor a repeated micro-batch changes the result.
The table is partitioned by month, and a micro-batch reads only the months it has alerts for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.functions.dates import utc_date
from almanac.functions.numeric import nan_to_null
from almanac.operators.advice import DEFAULTS, Thresholds
from almanac.operators.payloads import clean_payload_days
from almanac.schema import DATE, LOCATION, TMAX, TMIN, TOTAL
from almanac.sources.store import MONTH, store_exists
from almanac.streaming.incremental import payload_stream

KEYS = (LOCATION, DATE, "alert")
ALERT_SCHEMA = f"{LOCATION} long, {DATE} date, alert string, issued_at timestamp, payload_id long"


def _earliest(alerts: DataFrame) -> DataFrame:
    first = F.min(F.struct("issued_at", "payload_id")).alias("_first")
    return alerts.groupBy(*KEYS).agg(first).select(*KEYS, "_first.*")


def payload_alerts(payloads: DataFrame, t: Thresholds = DEFAULTS) -> DataFrame:
    """The alerts that valid payloads give for the day they landed (in UTC) and later days."""
    days = clean_payload_days(payloads, carry=("fetched_at", "payload_id"))
    kinds = F.array_compact(F.array(
        F.when(nan_to_null(TMAX) > t.heat_max, F.lit("heat")),
        F.when(nan_to_null(TMIN) < t.frost_min, F.lit("frost")),
        F.when(nan_to_null(TOTAL) > t.wet_total, F.lit("wet_roads")),
    ))
    coming = days.where(F.col(DATE) >= utc_date("fetched_at"))
    return _earliest(coming.select(
        LOCATION, DATE, F.explode(kinds).alias("alert"), F.col("fetched_at").alias("issued_at"), "payload_id"
    ))


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The alerts table: one row for each place, day and kind, with the forecast that gave it first."""
    return _earliest(spark.read.schema(ALERT_SCHEMA).parquet(path))


def _add_alerts(path: str, t: Thresholds):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        # Written down first: the months are taken from it, and the plan reads the table it appends to.
        found = payload_alerts(batch, t).withColumn(MONTH, F.date_format(DATE, "yyyy-MM")).checkpoint(eager=True)
        months = [r[0] for r in found.select(MONTH).distinct().collect()]
        if months and store_exists(batch.sparkSession, path):
            table = batch.sparkSession.read.schema(f"{ALERT_SCHEMA}, {MONTH} string").parquet(path)
            known = _earliest(table.where(F.col(MONTH).isin(months))).select(*KEYS, F.struct("issued_at", "payload_id").alias("_known"))
            later = F.col("_known") <= F.struct("issued_at", "payload_id")
            found = found.join(known, [*KEYS], "left").where(~F.coalesce(later, F.lit(False))).drop("_known").checkpoint(eager=True)
        found.write.mode("append").partitionBy(MONTH).parquet(path)

    return apply


def stream_weather_alerts(
    spark: SparkSession,
    landing: str,
    alerts: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    thresholds: Thresholds = DEFAULTS,
):
    """Start the alert stream; returns the ``StreamingQuery``."""
    writer = (
        payload_stream(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(_add_alerts(alerts, thresholds))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_completion(spark: SparkSession, landing: str, alerts: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the landing folder and return the alerts; none while nothing has landed."""
    query = stream_weather_alerts(spark, landing, alerts, checkpoint, True, max_files_per_trigger)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_alerts(spark, alerts) if store_exists(spark, alerts) else spark.createDataFrame([], ALERT_SCHEMA)


__all__ = ["payload_alerts", "read_alerts", "run_to_completion", "stream_weather_alerts"]
