"""Charts, audits and added reports against values worked out by hand, on made-up rows."""

from __future__ import annotations

import datetime as dt

from almanac.operators import charts, cleaning, loads, metrics, quality, series
from almanac.schema import LOCATIONS_SCHEMA, PAYLOAD_SCHEMA
from tests.rows import CLEANING_INPUT, clean_frame, raw_frame

D = dt.date
ROWS = [
    ("2024-01-01", 50.0, 30.0, 10.0, 0.25, 20.0, "Mild"),
    ("2024-01-02", 90.0, 60.0, 70.0, 0.0, 30.0, "Rainy"),
    ("2024-01-03", 121.0, 61.0, 101.0, -0.01, 60.0, "Rainy"),
]


def test_swing_calendar(spark):
    df = clean_frame(spark, ROWS)
    swings = sorted(tuple(r) for r in charts.swing_calendar(series.ordered_series(df)).select("forecast_date", "temp_range").collect())
    assert swings == [(D(2024, 1, 1), 20.0), (D(2024, 1, 2), 30.0), (D(2024, 1, 3), 60.0)]


def test_imputation_report(spark):
    (r,) = cleaning.fetch_imputation_report(raw_frame(spark, CLEANING_INPUT)).collect()
    assert (r.rows, r.missing_max, r.missing_min, r.missing_total, r.missing_probability) == (7, 1, 2, 1, 1)
    # Maxima 32, 32.01, 50, 79.996, 80, 95 and minima 20, 40, 50, 60, 70.
    assert abs(r.median_max - 64.998) < 1e-9 and r.median_min == 50.0 and r.unfilled == 0


def test_remaining_nulls(spark):
    raw = raw_frame(spark, [("2024-01-01", "n/a", "5", None, None), ("2024-01-02", None, "7", "0", "0")])
    (r,) = cleaning.remaining_nulls(cleaning.clean_weather(raw)).collect()
    assert (r.rows, r.null_cells) == (2, 4)  # no maximum to take a median from, so no range either


def test_out_of_range_rows(spark):
    bad = quality.out_of_range_rows(clean_frame(spark, ROWS)).collect()
    assert {r.forecast_date for r in bad} == {D(2024, 1, 3)}


def test_temperature_charts(spark):
    view = series.ordered_series(clean_frame(spark, ROWS[:2]))
    lines = charts.temperature_series(view, D(2024, 1, 2)).orderBy("position").collect()
    assert [tuple(r)[1:] for r in lines] == [
        (0, D(2024, 1, 1), 50.0, 30.0, False, 1704067200000),
        (1, D(2024, 1, 2), 90.0, 60.0, True, 1704153600000),
    ]
    outline = charts.temperature_band(view).orderBy("seq").collect()
    assert [(r.seq, r.forecast_date.day, r.value) for r in outline] == [(0, 1, 50.0), (1, 2, 90.0), (2, 2, 60.0), (3, 1, 30.0)]


def test_precipitation_charts(spark):
    view = series.ordered_series(clean_frame(spark, ROWS[:2]))
    bars = charts.precipitation_series(view).orderBy("position").collect()
    assert [(r.precipitation_total, r.wet) for r in bars] == [(0.25, True), (0.0, False)]
    dots = charts.temp_vs_precipitation(view).orderBy("position").collect()
    assert [(r.temperature_max, r.precipitation_probability, r.label) for r in dots] == [
        (50.0, 10.0, "Jan 01 - Mild"), (90.0, 70.0, "Jan 02 - Rainy")]


def test_schema_check(spark):
    df = clean_frame(spark, ROWS)
    found = {r.table_name: (r.observed, r.missing, r.passed)
             for r in quality.check_schema(spark, {"whole": df, "older": df.drop("temp_range")}).collect()}
    assert found == {"whole": (0, "", True), "older": (1, "temp_range", False)}


def test_dashboard_overview(spark):
    (r,) = metrics.dashboard_overview(clean_frame(spark, ROWS), D(2024, 1, 2)).collect()
    assert (r.peak_temp, r.lowest_temp, r.avg_precip) == (121.0, 30.0, 0.08)  # 0.24 inches over three days
    assert (r.hot_days, r.rainy_days, r.mild_days, r.today_category) == (0, 2, 1, "Rainy")
    assert (r.span_label, r.mark_middle) == ("Jan 01 - Jan 03, 2024", D(2024, 1, 2))


def test_monthly_summary(spark):
    february = ("2024-02-01", 20.0, 10.0, 0.0, 0.5, 10.0, "Freezing")
    rows = metrics.monthly_climate_summary(clean_frame(spark, [*ROWS[:2], february])).orderBy("month").collect()
    assert [(r.month, r.days, r.peak_temp, r.lowest_temp, r.avg_temp_range, r.rainy_days, r.freezing_days) for r in rows] == [
        (D(2024, 1, 1), 2, 90.0, 30.0, 25.0, 1, 0), (D(2024, 2, 1), 1, 20.0, 10.0, 10.0, 0, 1)]


def test_forecast_revisions_and_backup_drift(spark):
    stored = clean_frame(spark, ROWS[:2])
    other = clean_frame(spark, [("2024-01-01", 53.0, 30.0, 5.0, 0.25, 23.0, "Hot"), ("2024-01-09", *ROWS[0][1:])])
    fetched = other.selectExpr("*", "1L AS batch_id", "TIMESTAMP '2024-01-01 06:00:00' AS fetched_at")
    (r,) = loads.forecast_revisions(fetched, stored).collect()  # only the first date is on both sides
    assert (r.fetches, r.stored_rows, r.max_change_max, r.max_change_min, r.max_change_probability) == (1, 1, 3.0, 0.0, 5.0)
    (d,) = quality.backup_drift(stored, other).collect()
    assert (d.forecast_date, d.max_change_max, d.max_change_total, d.category_differs) == (D(2024, 1, 1), 3.0, 0.0, True)


def test_data_freshness(spark):
    added = dt.datetime(2020, 1, 1)
    places = [(i, f"Place {i}", "xx", 0.0, 0.0, "UTC", 0.0, active, added) for i, active in ((1, True), (2, True), (3, False))]
    answers = [(1, 1, 1, dt.datetime(2024, 1, 3, 12), 200, "{}", None), (2, 1, 2, dt.datetime(2024, 1, 5, 12), 500, "", None)]
    rows = quality.location_data_freshness(
        spark.createDataFrame(places, LOCATIONS_SCHEMA), clean_frame(spark, ROWS),
        spark.createDataFrame(answers, PAYLOAD_SCHEMA), D(2024, 1, 6),
    ).orderBy("location_id").collect()
    assert [(r.last_stored_date, r.days_since_landing, r.stale) for r in rows] == [
        (D(2024, 1, 3), 1, False), (None, None, True), (None, None, False)]
