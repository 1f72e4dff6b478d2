"""The daily run and the alert stream against values worked out by hand, on made-up forecasts."""

from __future__ import annotations

import datetime as dt
import json

from almanac.plans import loading
from almanac.schema import CLEAN_SCHEMA, LOCATIONS_SCHEMA, PAYLOAD_SCHEMA
from almanac.session import scratch_path
from almanac.sources import store
from almanac.sources.tables import scan_table
from almanac.streaming import alerts

D = dt.date


def forecast(*days):
    """A response with (date, maximum, minimum, rain) for each day."""
    dates, highs, lows, rain = zip(*days, strict=True)
    return json.dumps({"daily": {
        "time": dates, "temperature_2m_max": highs, "temperature_2m_min": lows, "precipitation_sum": rain,
        "precipitation_probability_max": [10] * len(days),
    }})


def test_daily_run(spark):
    added, now = dt.datetime(2020, 1, 1), dt.datetime(2024, 5, 1, 6)
    places = spark.createDataFrame(
        [(i, f"Place {i}", "xx", 0.0, 0.0, "UTC", 0.0, i != 5, added) for i in range(1, 6)], LOCATIONS_SCHEMA
    )
    answers = {
        1: (200, forecast(("2024-05-01", 70, 50, 0), ("2024-05-02", None, 52, 0.5), ("2024-05-03", 80, 54, 0), ("2024-05-03", 81, 54, 0)), None),
        2: (503, None, "unavailable"),
        3: (200, '{"daily": {"time": ["2024-05-01"]}}', None),
        4: (200, '{"daily": ', None),
        5: (200, forecast(("2024-05-01", 1, 1, 1)), None),
    }

    def fetch(asked):
        rows = [(r.location_id, r.location_id, 1, now, *answers[r.location_id]) for r in asked.collect()]
        return spark.createDataFrame(rows, PAYLOAD_SCHEMA)

    path, report = scratch_path(spark, "store"), scratch_path(spark, "report")
    stored = (1, D(2024, 5, 1), 60.0, 40.0, 5.0, 0.0, 20.0, "Mild")
    store.initial_load(spark, spark.createDataFrame([stored], CLEAN_SCHEMA), path)
    for appended in (3, 0):  # the same answers again add nothing
        landing = scratch_path(spark, "landing")
        summary = loading.daily_run(spark, places, fetch, landing, path, report)
        assert sorted(tuple(r) for r in summary.collect()) == [
            (1, 200, None, 4, appended), (2, 503, "http_error", 0, 0),
            (3, 200, "missing_array", 0, 0), (4, 200, "bad_json", 0, 0),
        ]
        assert spark.read.parquet(landing).count() == 4  # failures are landed too
        rows = sorted((r.forecast_date.day, r.temperature_max, r.weather_category) for r in scan_table(spark, path).collect())
        # The missing maximum is the median of 70, 80 and 81; the stored first day stays as it was.
        assert rows == [(1, 60.0, "Mild"), (2, 80.0, "Hot"), (3, 80.0, "Hot"), (3, 81.0, "Hot")]
    assert spark.read.parquet(report).select("check_no").distinct().count() == 6


def test_alerts(spark):
    early, late = dt.datetime(2024, 5, 2, 6), dt.datetime(2024, 5, 2, 18)
    payloads = [
        # Yesterday never warns, today does; 88 degrees, 32 degrees and 0.1 inches are not enough.
        (9, 1, 1, early, 200, forecast(("2024-05-01", 99, 10, 3), ("2024-05-02", 88.01, 32, 0.1), ("2024-06-01", 88, 31.99, 0.11)), None),
        (8, 1, 1, early, 200, forecast(("2024-06-01", 50, 20, 0)), None),
        # A later forecast repeats an alert, adds one and withdraws nothing.
        (1, 1, 2, late, 200, forecast(("2024-05-02", 95, 40, 0), ("2024-06-01", 90, 40, 0)), None),
        (2, 2, 2, late, 500, forecast(("2024-05-02", 95, 10, 1)), None),
    ]
    expected = [
        (1, D(2024, 5, 2), "heat", early, 9), (1, D(2024, 6, 1), "frost", early, 8),
        (1, D(2024, 6, 1), "heat", late, 1), (1, D(2024, 6, 1), "wet_roads", early, 9),
    ]
    for order in (payloads, payloads[::-1]):
        landing, path, checkpoint = (scratch_path(spark, name) for name in ("landing", "alerts", "cp"))
        for half in (order[:2], order[2:]):  # stopped and started again between the two
            for row in half:
                spark.createDataFrame([row], PAYLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
            found = alerts.run_to_completion(spark, landing, path, checkpoint, max_files_per_trigger=1)
        columns = ("location_id", "forecast_date", "alert", "issued_at", "payload_id")
        assert sorted(tuple(r) for r in found.select(*columns).collect()) == expected
