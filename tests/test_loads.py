"""Loads into the month-partitioned store: create, skip, insert, idempotent re-runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almanac.plans import loading
from almanac.session import scratch_path
from almanac.sources import store
from almanac.sources.tables import scan_table, stored_table
from almanac.operators import quality
from almanac.schema import CLEAN_COLUMNS
from tests.rows import clean_frame, raw_frame


def batch(spark, first: int, last: int, fetched: dt.datetime, bump: float = 0.0, batch_id: int = 1):
    rows = [(1, dt.date(2024, 1, d), 60.0 + bump, 40.0, 10.0, 0.0, 20.0, "Mild", fetched, batch_id)
            for d in range(first, last + 1)]
    schema = ", ".join(["location_id long", "forecast_date date", "temperature_max double", "temperature_min double",
                        "precipitation_probability double", "precipitation_total double", "temp_range double",
                        "weather_category string", "fetched_at timestamp", "batch_id long"])
    return spark.createDataFrame(rows, schema)


def test_load_sequence(spark):
    path = scratch_path(spark, "test-store")
    t0 = dt.datetime(2024, 1, 28, 6)
    first = store.incremental_load(spark, batch(spark, 1, 28, t0), path)
    assert (first.inserted, first.total) == (28, 28)
    again = store.incremental_load(spark, batch(spark, 1, 28, t0), path)
    assert (again.inserted, again.total) == (0, 28)
    revised = store.incremental_load(spark, batch(spark, 2, 29, t0 + dt.timedelta(days=1), bump=5.0), path)
    assert (revised.inserted, revised.total) == (29 - 28, 29)
    stored = scan_table(spark, path)
    assert stored.where(F.col("temperature_max") == 65.0).count() == 1  # only Jan 29 from the revision
    twice = batch(spark, 30, 30, t0 + dt.timedelta(days=2)).unionByName(batch(spark, 30, 30, t0 + dt.timedelta(days=2)))
    dup = store.incremental_load(spark, twice, path)
    assert (dup.inserted, dup.total) == (2, 31)
    checks = {r.check: r for r in quality.validation_report(scan_table(spark, path)).collect()}
    assert checks["duplicates"].observed == 2
    assert list(scan_table(spark, path).columns) == list(CLEAN_COLUMNS)


def test_earliest_fetch_wins_within_a_batch(spark):
    path = scratch_path(spark, "test-store")
    early = batch(spark, 1, 3, dt.datetime(2024, 1, 3, 1), bump=0.0, batch_id=2)
    late = batch(spark, 2, 4, dt.datetime(2024, 1, 4, 1), bump=9.0, batch_id=1)
    result = store.incremental_load(spark, late.unionByName(early), path)
    got = {(r.forecast_date.day, r.temperature_max) for r in result.appended.collect()}
    assert got == {(1, 60.0), (2, 60.0), (3, 60.0), (4, 69.0)}


def test_initial_load_refuses_an_existing_table(spark):
    path = scratch_path(spark, "test-store")
    store.initial_load(spark, batch(spark, 1, 2, dt.datetime(2024, 1, 2)).select(*CLEAN_COLUMNS), path)
    with pytest.raises(FileExistsError):
        store.initial_load(spark, batch(spark, 1, 2, dt.datetime(2024, 1, 2)).select(*CLEAN_COLUMNS), path)


def test_replay_by_landing_day_equals_one_load(spark, tables_root):
    from almanac.plans import loading
    from almanac.plans.cleaning import clean_batch
    from tests.compare import rows_of_spark

    tables = f"{tables_root}/sf0.001"
    at_once, by_day = scratch_path(spark, "store"), scratch_path(spark, "store")
    loading.copy_stored_table(spark, tables, at_once)
    loading.copy_stored_table(spark, tables, by_day)
    batch = clean_batch(spark, tables)
    store.incremental_load(spark, batch, at_once)
    per_day = [r.inserted for r in loading.replay_by_landing_day(spark, batch, by_day)]
    assert len(per_day) > 1
    assert rows_of_spark(scan_table(spark, by_day)) == rows_of_spark(scan_table(spark, at_once))


def test_etl_run_twice_inserts_nothing_the_second_time(spark, tables_root):
    from almanac.plans import loading

    tables = f"{tables_root}/sf0.001"
    store_path = scratch_path(spark, "store")
    loading.copy_stored_table(spark, tables, store_path)
    args = (f"{tables}/forecast_payloads.parquet", store_path, scratch_path(spark, "report"), scratch_path(spark, "rejected"))
    first = loading.etl_run(spark, *args).first()
    second = loading.etl_run(spark, *args).first()
    assert first.payloads == second.payloads and first.rejected == second.rejected > 0
    assert first.inserted > 0 and second.inserted == 0
    assert second.skipped == second.raw_rows and second.total_rows == first.total_rows
    assert 0 <= first.checks_failed <= 6 and first.all_passed == (first.checks_failed == 0)
    recorded = spark.read.parquet(args[3])
    assert recorded.count() == recorded.select("payload_id").distinct().count() == first.rejected


def test_an_unreadable_store_ends_the_load(spark):
    from pathlib import Path

    path = scratch_path(spark, "test-store").removeprefix("file:")
    rows = batch(spark, 1, 28, dt.datetime(2024, 1, 28, 6))
    assert store.incremental_load(spark, rows, path).inserted == 28
    damaged = Path(path) / "forecast_month=2024-01" / "part-damaged.parquet"
    damaged.write_bytes(b"PAR1 made-up damage PAR1")
    with pytest.raises(Exception, match="part-damaged"):
        store.incremental_load(spark, rows, path)
    damaged.unlink()
    assert scan_table(spark, path).count() == 28


def test_a_load_without_rows_creates_an_empty_table(spark):
    path = scratch_path(spark, "test-store")
    rows = batch(spark, 1, 3, dt.datetime(2024, 1, 28, 6))
    empty = store.incremental_load(spark, rows.limit(0), path)
    assert (empty.inserted, empty.total) == (0, 0)
    assert store.incremental_load(spark, rows, path).total == 3


def test_an_older_table_keeps_its_columns(spark):
    path = scratch_path(spark, "test-store")
    rows = batch(spark, 1, 28, dt.datetime(2024, 1, 28, 6))
    store.initial_load(spark, rows.drop("temp_range", "fetched_at", "batch_id"), path)
    store.incremental_load(spark, batch(spark, 29, 30, dt.datetime(2024, 1, 29, 6)), path)
    report = quality.validation_report(stored_table(spark, path)).collect()
    assert {(r.check_no, r.observed) for r in report if r.check == "schema"} == {(6, 1)}


def test_a_broken_off_load_is_finished_from_its_journal(spark):
    journal, t0 = scratch_path(spark, "journal"), dt.datetime(2024, 1, 28, 6)
    twice = batch(spark, 2, 4, t0).unionByName(batch(spark, 3, 4, t0))  # dates 3 and 4 are repeated
    planned = store.incremental_load(spark, twice, scratch_path(spark, "other-store"), journal=journal)
    assert planned.inserted == 5
    # As after a crash between the files of one commit: one copy of date 3 got in.
    partly = scratch_path(spark, "test-store")
    store.write_rows(batch(spark, 3, 3, t0), partly)
    store.incremental_load(spark, twice, partly, journal=journal)
    store.incremental_load(spark, twice, partly, journal=journal)
    days = sorted(r.forecast_date.day for r in scan_table(spark, partly).collect())
    assert days == [2, 3, 3, 4, 4]


def test_load_audit_counts(spark):
    from almanac.plans import loading
    from tests.rows import CLEANING_INPUT, raw_frame

    tables, path = scratch_path(spark, "tables"), scratch_path(spark, "test-store")
    raw_frame(spark, CLEANING_INPUT).write.parquet(f"{tables}/raw_readings.parquet")  # January 1 to 7 of place 1
    store.incremental_load(spark, batch(spark, 5, 9, dt.datetime(2024, 1, 1)), path)
    (r,) = loading.load_audit(spark, tables, path).collect()
    assert (r.found, r.inserted, r.skipped, r.existing, r.total) == (7, 4, 3, 5, 9)


def test_replay_leaves_out_dates_stored_before(spark, tmp_path, monkeypatch):
    """A fetch with one unseen date is replayed for that date only, and its median still covers all days."""
    tables, path = str(tmp_path / "tables"), str(tmp_path / "store")
    rows = [("2024-01-01", "50", "40", "0", "0"), ("2024-01-02", "70", "40", "0", "0"), ("2024-01-03", None, "40", "0", "0")]
    raw_frame(spark, rows).write.parquet(f"{tables}/raw_readings.parquet")
    stored = [("2024-01-01", 1.0, 1.0, 1.0, 1.0, 0.0, "Mild"), ("2024-01-02", 1.0, 1.0, 1.0, 1.0, 0.0, "Mild")]
    clean_frame(spark, stored).write.parquet(f"{tables}/weather_data.parquet")
    loading.copy_stored_table(spark, tables, path)
    replayed, replay = [], loading.replay_by_landing_day

    def watched(spark, batch, store_path):
        replayed.extend(r.forecast_date.day for r in batch.collect())
        return replay(spark, batch, store_path)

    monkeypatch.setattr(loading, "replay_by_landing_day", watched)
    appended = loading.replay_daily_loads(spark, tables, path).collect()
    assert [(r.forecast_date.day, r.temperature_max) for r in appended] == [(3, 60.0)]
    assert replayed == [3]
