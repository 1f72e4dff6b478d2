"""Cleaning raw readings: typing, filling, rounding, range and category."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almanac.functions.numeric import parse_measure, rnd
from almanac.operators import cleaning
from tests.rows import CLEANING_EXPECTED, CLEANING_INPUT, raw_frame


def test_clean_weather_matches_expected_values(spark):
    out = cleaning.clean_weather(raw_frame(spark, CLEANING_INPUT)).collect()
    got = {r.forecast_date.isoformat(): tuple(r)[2:] for r in out}
    assert got == CLEANING_EXPECTED
    assert [c for c in out[0].asDict()] == [
        "location_id", "forecast_date", "temperature_max", "temperature_min",
        "precipitation_probability", "precipitation_total", "temp_range", "weather_category",
    ]


def test_fetch_medians_are_exact(spark):
    med = cleaning.fetch_medians(cleaning.coerce_measures(raw_frame(spark, CLEANING_INPUT))).first()
    assert med.median_max == pytest.approx(64.998, abs=1e-12)
    assert med.median_min == 50.0


def test_invalid_calendar_date_fails_the_job(spark):
    df = raw_frame(spark, [("2024-02-30", "1", "1", "0", "0")])
    with pytest.raises(Exception):
        cleaning.coerce_measures(df).collect()


def test_fetch_without_any_maximum_keeps_it_missing(spark):
    rows = [("2024-01-01", None, "10", "0", "70"), ("2024-01-02", "n/a", "12", "0", "10")]
    out = {r.forecast_date: r for r in cleaning.clean_weather(raw_frame(spark, rows)).collect()}
    first, second = out[dt.date(2024, 1, 1)], out[dt.date(2024, 1, 2)]
    assert first.temperature_max is None and first.temp_range is None
    assert first.weather_category == "Rainy"
    assert second.weather_category == "Mild"


def test_medians_are_per_fetch(spark):
    a = raw_frame(spark, [("2024-01-01", "10", "0", "0", "0"), ("2024-01-02", None, "0", "0", "0")], batch=1)
    b = raw_frame(spark, [("2024-01-02", "90", "0", "0", "0"), ("2024-01-03", None, "0", "0", "0")], batch=2)
    out = cleaning.impute_measures(cleaning.coerce_measures(a.unionByName(b))).collect()
    filled = {(r.batch_id, r.forecast_date.day): r.temperature_max for r in out}
    assert filled[(1, 2)] == 10.0 and filled[(2, 3)] == 90.0


@pytest.mark.parametrize(
    "text, value",
    [(" 41.3 ", 41.3), ("1e2", 100.0), ("-5", -5.0), ("5.", 5.0), ("−5.2", None), ("NaN", None),
     ("n/a", None), ("", None), ("--", None), ("ERR", None), ("null", None), (None, None), ("1d", None)],
)
def test_measure_text_parsing(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(parse_measure(F.col("t")).alias("v")).first().v
    assert got == value


@pytest.mark.parametrize("x, digits, want", [(1.015, 2, 1.01), (0.125, 2, 0.12), (79.996, 2, 80.0),
                                             (-0.001, 2, 0.0), (93.25, 1, 93.2), (2.5, 0, 2.0)])
def test_project_rounding(spark, x, digits, want):
    got = spark.range(1).select(rnd(F.lit(x), digits).alias("v")).first().v
    assert got == want
    assert str(got) != "-0.0"


def test_rounding_twice_equals_once(spark):
    df = spark.range(0, 20000).select((F.col("id") / 997.0 - 10).alias("x"))
    once = df.select(rnd("x", 2).alias("a"))
    assert once.where(rnd("a", 2) != F.col("a")).count() == 0


def test_approximate_median_is_within_rank_bound(spark):
    # 1..1001 as maxima of one location, one of them missing and filled.
    rows = [(1, 1, dt.datetime(2024, 1, 1), f"2024-01-{(i % 28) + 1:02d}", str(float(i)), "0", "0", "0") for i in range(1, 1002)]
    rows.append((1, 1, dt.datetime(2024, 1, 1), "2024-02-01", None, "0", "0", "0"))
    from almanac.schema import RAW_SCHEMA

    df = spark.createDataFrame(rows, RAW_SCHEMA)
    out = cleaning.impute_measures_approx(cleaning.coerce_measures(df))
    v = out.where(F.col("forecast_date") == F.lit("2024-02-01").cast("date")).first().temperature_max
    n = 1001
    lo, hi = -(-n // 2) - -(-n // 100), -(-n // 2) + -(-n // 100)
    assert lo <= v <= hi


def test_complete_rows_need_no_approximate_median(spark):
    """Only rows that lack a temperature are joined, so a large location's other rows stay where they are."""
    df = cleaning.coerce_measures(raw_frame(spark, [("2024-01-01", "80", "60", "0", "0"), ("2024-01-02", "n/a", "61", "0", "0")]))
    plan = cleaning.impute_measures_approx(df)._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join"):]
    assert plan.index("Union") < plan.index("Join") and "isnull" in joined
