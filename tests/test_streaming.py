"""Streaming load and quarantine: a stop and restart applies every payload once."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from almanac.plans import loading
from almanac.schema import CLEAN_SCHEMA, PAYLOAD_SCHEMA
from almanac.session import names_in, scratch_path
from almanac.sources import store
from almanac.sources.tables import read_table, scan_table
from almanac.streaming import incremental, quarantine
from tests.compare import rows_of_spark


def test_restart_gives_the_same_table(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    payloads = read_table(spark, tables, "forecast_payloads")
    cut = payloads.select(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    first_half = payloads.where(F.unix_micros("fetched_at") <= cut)
    second_half = payloads.where(F.unix_micros("fetched_at") > cut)

    # One drain over everything.
    landing_all = scratch_path(spark, "landing")
    first_half.coalesce(1).write.parquet(landing_all)
    second_half.coalesce(1).write.mode("append").parquet(landing_all)
    store_all = scratch_path(spark, "store")
    loading.copy_stored_table(spark, tables, store_all)
    once = incremental.run_to_completion(spark, landing_all, store_all, scratch_path(spark, "cp"))

    # Drain the first half, stop, land the rest, restart from the same checkpoint twice.
    landing = scratch_path(spark, "landing")
    store_path = scratch_path(spark, "store")
    checkpoint = scratch_path(spark, "cp")
    loading.copy_stored_table(spark, tables, store_path)
    first_half.coalesce(1).write.parquet(landing)
    incremental.run_to_completion(spark, landing, store_path, checkpoint)
    second_half.coalesce(1).write.mode("append").parquet(landing)
    incremental.run_to_completion(spark, landing, store_path, checkpoint)
    restarted = incremental.run_to_completion(spark, landing, store_path, checkpoint)

    assert rows_of_spark(restarted) == rows_of_spark(once)


def test_quarantine_holds_each_rejected_payload_once(spark, tables_root):
    tables = f"{tables_root}/odd"
    payloads = read_table(spark, tables, "forecast_payloads")
    landing = scratch_path(spark, "landing")
    payloads.coalesce(2).write.parquet(landing)
    out, cp = scratch_path(spark, "quarantine"), scratch_path(spark, "cp")
    quarantine.run_to_completion(spark, landing, out, cp)
    rows = quarantine.run_to_completion(spark, landing, out, cp)
    assert rows.count() == rows.select("payload_id").distinct().count() > 0
    assert rows.where(F.col("reason").isNull()).count() == 0


def body(days):
    """A made-up response: one maximum for each date, repeated dates allowed."""
    fields = {
        "time": [day for day, _ in days], "temperature_2m_max": [high for _, high in days],
        "temperature_2m_min": [40.0] * len(days), "precipitation_sum": [0.0] * len(days),
        "precipitation_probability_max": [5] * len(days),
    }
    return json.dumps({"daily": fields})


def test_landing_order_does_not_matter(spark):
    """The earliest fetch of a date wins whenever its file lands, also across a restart."""
    at = dt.datetime(2024, 3, 1, 6)
    fetches = [  # payload_id, hours after the first fetch, days with their maximum
        (7, 0, [("2024-03-01", 61.0), ("2024-03-02", 62.0), ("2024-03-02", 62.5)]),
        (3, 1, [("2024-03-02", 71.0), ("2024-03-03", 73.0), ("2024-04-01", 74.0)]),
        (4, 1, [("2024-03-03", 83.0), ("2024-04-01", 84.0), ("2024-04-02", 85.0)]),
        (1, 2, [("2024-02-01", 90.0), ("2024-03-01", 91.0), ("2024-04-02", 92.0)]),
    ]
    before = spark.createDataFrame(
        [(1, dt.date(2024, 2, 1), 50.0, 40.0, 5.0, 0.0, 10.0, "Mild"), (1, dt.date(2024, 2, 1), None, 40.0, 5.0, 0.0, None, "Mild")],
        CLEAN_SCHEMA,
    )
    expected = [
        ("02-01", 0.0), ("02-01", 50.0), ("03-01", 61.0), ("03-02", 62.0), ("03-02", 62.5), ("03-03", 73.0),
        ("04-01", 74.0), ("04-02", 85.0),
    ]
    for order in ((0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1)):
        landing, path, checkpoint = (scratch_path(spark, name) for name in ("landing", "store", "cp"))
        store.initial_load(spark, before, path)
        for step, i in enumerate(order):
            payload, hours, days = fetches[i]
            row = (payload, 1, 1, at + dt.timedelta(hours=hours), 200, body(days), None)
            spark.createDataFrame([row], PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            if step != 1:  # the second and third file are taken by one start, one file at a time
                rows = incremental.run_to_completion(spark, landing, path, checkpoint, max_files_per_trigger=1)
        got = sorted((r.forecast_date.strftime("%m-%d"), r.temperature_max or 0.0) for r in rows.collect())
        assert got == expected, order


def test_a_replacement_that_broke_off_is_finished(spark):
    late, early = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 1, 6)
    schema = "location_id long, forecast_date date, temperature_max double, temperature_min double, " \
             "precipitation_probability double, precipitation_total double, temp_range double, " \
             "weather_category string, fetched_at timestamp, payload_id long"

    def fetch(high, fetched, payload):
        return spark.createDataFrame([(1, dt.date(2024, 3, 1), high, 40.0, 5.0, 0.0, 1.0, "Mild", fetched, payload)], schema)

    def load(rows, path, **options):
        return store.incremental_load(spark, rows, path, order=("fetched_at", "payload_id"), any_order=True, **options)

    path, journal = scratch_path(spark, "store"), scratch_path(spark, "journal")
    load(fetch(70.0, late, 2), path)
    assert load(fetch(60.0, early, 1), path, journal=journal).inserted == 1
    for _ in range(2):  # run again, as after a stop between the rows and the end of the micro-batch
        load(fetch(60.0, early, 1), path, journal=journal)
        assert [r.temperature_max for r in scan_table(spark, path).collect()] == [60.0]


def test_old_journals_go(spark):
    landing, path, checkpoint = (scratch_path(spark, name) for name in ("landing", "store", "cp"))
    for day in range(1, 5):
        row = (day, 1, 1, dt.datetime(2024, 3, day), 200, body([(f"2024-03-0{day}", 60.0)]), None)
        spark.createDataFrame([row], PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    assert incremental.run_to_completion(spark, landing, path, checkpoint, max_files_per_trigger=1).count() == 4
    assert names_in(spark, f"{checkpoint}/loads") == ["3"]
