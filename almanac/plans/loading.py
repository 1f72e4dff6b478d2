"""Load jobs: build and extend the stored table, audit loads, run the daily ETL.

Each job takes the landed tables' folder and the path of the stored table it writes.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from almanac.operators import payloads as payload_ops
from almanac.operators import quality
from almanac.operators.loads import new_rows
from almanac.plans.cleaning import batch_to_load, clean_batch, raw
from almanac.schema import CLEAN_COLUMNS, DATE, LOCATION
from almanac.session import scratch_path
from almanac.sources import store
from almanac.sources.tables import read_payloads, scan_table, stored_table, table_path

log = logging.getLogger(__name__)

RUN_SUMMARY_SCHEMA = (
    "payloads long, rejected long, raw_rows long, inserted long, skipped long, total_rows long, "
    "checks_failed int, all_passed boolean, seconds double"
)
REJECTED_COLUMNS = ("payload_id", LOCATION, "batch_id", "fetched_at", "status", "reason")


def initial_load(spark: SparkSession, tables: str, store_path: str | None = None) -> DataFrame:
    """Create the stored table at ``store_path`` (default: a new folder under the shared work
    folder) from all cleaned raw readings, every row written."""
    store_path = store_path or scratch_path(spark, "weather_store")
    return store.initial_load(spark, clean_batch(spark, tables).select(*CLEAN_COLUMNS), store_path)


def _load(spark: SparkSession, tables: str, store_path: str) -> store.LoadResult:
    return store.incremental_load(spark, batch_to_load(spark, tables, store.stored_keys(spark, store_path)), store_path)


def incremental_load(spark: SparkSession, tables: str, store_path: str) -> DataFrame:
    """Append the cleaned raw readings' unseen location-dates; returns the appended rows."""
    return _load(spark, tables, store_path).appended.select(*CLEAN_COLUMNS)


def replay_by_landing_day(spark: SparkSession, batch: DataFrame, store_path: str) -> list[store.LoadResult]:
    """Load a cleaned batch one landing day at a time, oldest first, as daily re-runs would.

    Each day's rows are committed before the next day is judged.  The batch is written once,
    partitioned by landing day, so that each load reads its own day only.  The list of days, one
    entry for each, drives the loop.
    """
    staged = scratch_path(spark, "by_landing_day")
    by_day = batch.withColumn("landing_day", F.to_date("fetched_at")).hint("rebalance", "landing_day")
    by_day.write.partitionBy("landing_day").parquet(staged)
    landed = spark.read.schema(by_day.schema).parquet(staged)
    days = landed.groupBy("landing_day").agg(F.min(DATE).alias("first"), F.max(DATE).alias("last")).orderBy("landing_day")

    def load(day: Row) -> store.LoadResult:
        rows = landed.where(F.col("landing_day").eqNullSafe(F.lit(day.landing_day))).drop("landing_day")
        return store.incremental_load(spark, store.Staged(rows, day.first, day.last), store_path, recount=False)

    return [load(day) for day in days.collect()]


def replay_daily_loads(spark: SparkSession, tables: str, store_path: str) -> DataFrame:
    """Apply every landed raw fetch day by day; one row per appended row with its batch.

    Within a day the earliest fetch of each location and date wins, which is what applying the
    day's fetches one after another gives.  Fetches that are first with no unseen date can add
    nothing on any day, so they are neither cleaned nor replayed.  Nor are dates replayed that were
    stored before the first load: no load replaces them.
    """
    before = store.stored_keys(spark, store_path)
    batch = new_rows(batch_to_load(spark, tables, before), before)
    results = replay_by_landing_day(spark, batch, store_path)
    appended = [r.appended.select(*CLEAN_COLUMNS, "batch_id") for r in results if r.inserted]
    if not appended:
        return batch.select(*CLEAN_COLUMNS, "batch_id").limit(0)
    return reduce(DataFrame.unionByName, appended)


def load_audit(spark: SparkSession, tables: str, store_path: str) -> DataFrame:
    """Per location in the batch: rows found, inserted, skipped, stored before and after."""
    before = scan_table(spark, store_path, keys_only=True).groupBy(LOCATION).agg(
        F.count(F.lit(1)).alias("existing")
    ).checkpoint(eager=True)
    result = _load(spark, tables, store_path)
    found = raw(spark, tables).groupBy(LOCATION).agg(F.count(F.lit(1)).alias("found"))
    inserted = result.appended.groupBy(LOCATION).agg(F.count(F.lit(1)).alias("inserted"))
    joined = found.join(inserted, LOCATION, "left").join(before, LOCATION, "left")
    ins = F.coalesce(F.col("inserted"), F.lit(0)).cast("long")
    existing = F.coalesce(F.col("existing"), F.lit(0)).cast("long")
    return joined.select(
        LOCATION,
        F.col("found").cast("long").alias("found"),
        ins.alias("inserted"),
        (F.col("found") - ins).cast("long").alias("skipped"),
        existing.alias("existing"),
        (existing + ins).alias("total"),
    )


def load_and_validate(spark: SparkSession, tables: str, store_path: str, report_path: str) -> DataFrame:
    """Load the raw fetches (first fetch wins), then write and return the six checks."""
    _load(spark, tables, store_path)
    report = quality.validation_report(stored_table(spark, store_path))
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path).select(
        LOCATION, "check_no", "check", "passed", "observed", "detail"
    )


def etl_run(
    spark: SparkSession,
    payloads_path: str,
    store_path: str,
    report_path: str,
    rejected_path: str,
    strict: bool = False,
) -> DataFrame:
    """The daily job: payloads -> checks -> clean rows -> append unseen dates -> validate.

    Rejected payloads are appended to ``rejected_path`` with their reason; the table is created
    when absent; the validation report is written to ``report_path``.  Read and write errors
    abort the run; failed checks only warn and never undo the load.  Returns one summary row.
    """
    started = time.monotonic()
    payloads = read_payloads(spark, payloads_path)
    parsed = payload_ops.parse_payloads(payloads, strict).drop("body", "error").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = parsed.agg(
            F.count(F.lit(1)).alias("payloads"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.coalesce(F.sum("days"), F.lit(0)).alias("raw_rows"),
        ).first()
        rejected = parsed.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)
        if store.store_exists(spark, rejected_path):
            # Record each rejected payload once, however often the run is repeated.
            seen = spark.read.schema("payload_id long").parquet(rejected_path)
            rejected = rejected.join(seen, "payload_id", "left_anti").checkpoint(eager=True)
        rejected.write.mode("append").parquet(rejected_path)
        batch = payload_ops.clean_payload_days(parsed, carry=("payload_id", "fetched_at"))
        result = store.incremental_load(spark, batch, store_path, order=("fetched_at", "payload_id"))
    finally:
        parsed.unpersist()
    report = quality.validation_report(stored_table(spark, store_path))
    report.write.mode("overwrite").parquet(report_path)
    failed = spark.read.parquet(report_path).where(~F.col("passed")).select("check_no").distinct().count()
    if failed:
        log.warning("validation: %d of 6 checks failed on %s; the load is kept", failed, store_path)
    raw_rows = int(counts["raw_rows"])
    row = (
        int(counts["payloads"]),
        int(counts["rejected"]),
        raw_rows,
        result.inserted,
        raw_rows - result.inserted,
        result.total,
        int(failed),
        failed == 0,
        round(time.monotonic() - started, 3),
    )
    return spark.createDataFrame([row], RUN_SUMMARY_SCHEMA)


def daily_run(
    spark: SparkSession,
    places: DataFrame,
    fetch: Callable[[DataFrame], DataFrame],
    landing: str,
    store_path: str,
    report_path: str,
) -> DataFrame:
    """Fetch a forecast for every active place, land and load the answers, validate, report by place.

    ``fetch`` turns places into payload rows, one for each place, as ``sources.fetch.fetch_forecasts``
    does.  It is run once: all answers, failures included, are written to the new folder ``landing``
    before any is parsed.  Returns each requested place's status, rejection reason, days and
    appended rows.
    """
    fetch(places.where("active")).write.parquet(landing)
    parsed = payload_ops.parse_payloads(read_payloads(spark, landing)).drop("body")
    batch = payload_ops.clean_payload_days(parsed, carry=("fetched_at", "payload_id"))
    result = store.incremental_load(spark, batch, store_path, order=("fetched_at", "payload_id"), recount=False)
    quality.validation_report(stored_table(spark, store_path)).write.mode("overwrite").parquet(report_path)
    inserted = result.appended.groupBy(LOCATION).agg(F.count(F.lit(1)).alias("inserted"))
    return parsed.join(inserted, LOCATION, "left").select(
        LOCATION, "status", "reason",
        F.coalesce("days", F.lit(0)).cast("long").alias("raw_rows"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
    )


def copy_stored_table(spark: SparkSession, tables: str, store_path: str) -> DataFrame:
    """Create a store at ``store_path`` holding the landed stored table's rows."""
    return store.initial_load(spark, stored_table(spark, table_path(tables, "weather_data")), store_path)


__all__ = [
    "copy_stored_table",
    "daily_run",
    "replay_by_landing_day",
    "etl_run",
    "incremental_load",
    "initial_load",
    "load_and_validate",
    "load_audit",
    "replay_daily_loads",
]
