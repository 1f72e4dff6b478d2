"""KPIs, advice rules, series positions and quality checks on one small location."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from almanac.operators import advice, metrics, quality, series
from tests.rows import ADVICE_SCORES, advice_frame, clean_frame

D = dt.date


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def by_insight(df):
    return {r.insight: r for r in df.collect()}


def test_kpis(spark):
    k = one(metrics.kpi_summary(advice_frame(spark)))
    assert (k.peak_temp, k.lowest_temp, k.avg_precip, k.avg_temp_range) == (93.0, 10.0, 0.1, 19.1)
    assert (k.hot_days, k.rainy_days, k.mild_days) == (4, 1, 4)
    assert k.span_label == "Mar 01 - Mar 11, 2024"


def test_category_mix_shares_sum_to_one(spark):
    mix = {r.weather_category: r for r in metrics.category_mix(advice_frame(spark)).collect()}
    assert {c: r.days for c, r in mix.items()} == {"Hot": 4, "Mild": 4, "Rainy": 1, "Freezing": 1}
    assert mix["Hot"].rank == 1 and mix["Mild"].rank == 2 and mix["Freezing"].rank == 3
    assert sum(r.share for r in mix.values()) == pytest.approx(1.0)
    assert all(r.total_days == 10 for r in mix.values())


def test_outdoor_scores(spark):
    got = {r.forecast_date.isoformat(): r.score for r in advice.scored(advice_frame(spark)).collect()}
    assert got == ADVICE_SCORES


def test_rules(spark):
    df = advice_frame(spark)
    assert one(advice.traffic_risk_days(df)).dates == "Mar 05, Mar 07, Mar 08"
    assert one(advice.wet_road_days(df)).dates == "Mar 05, Mar 07, Mar 08"
    assert one(advice.best_commute_days(df)).dates == "Mar 01, Mar 02, Mar 09"
    heat = one(advice.heat_advisory(df))
    assert heat.amount == 2.0 and heat.dates is None
    frost = one(advice.frost_risk(df))
    assert frost.insight == "frost_risk" and frost.dates == "Mar 08, Mar 09, Mar 11" and frost.amount == 3.0
    rain = one(advice.rainfall_advice(df))
    assert rain.insight == "irrigate" and rain.amount == 1.0
    assert one(advice.planting_window(df)).dates == "Mar 01, Mar 02, Mar 09, Mar 10"
    assert advice.no_irrigation_days(df).count() == 0
    assert one(advice.avoid_outdoor_days(df)).dates == "Mar 08"
    assert one(advice.longest_streak(df)).streak == 4
    top = [(r.rank, r.forecast_date) for r in advice.top_outdoor_days(df).orderBy("rank").collect()]
    assert top == [(1, D(2024, 3, 1)), (2, D(2024, 3, 10)), (3, D(2024, 3, 2))]


def test_no_frost_row_and_empty_rules(spark):
    warm = clean_frame(spark, [("2024-05-01", 70.0, 55.0, 10.0, 0.0, 15.0, "Mild")])
    frost = one(advice.frost_risk(warm))
    assert (frost.insight, frost.dates, frost.amount) == ("no_frost", None, 0.0)
    assert advice.heat_advisory(warm).count() == 0


def test_panels(spark):
    df = advice_frame(spark)
    panels = advice.insight_panels(df).collect()
    by_aud = {}
    for r in panels:
        by_aud.setdefault(r.audience, []).append((r.position, r.insight))
    assert sorted(by_aud["traffic"]) == [(1, "traffic_risk"), (2, "best_commute"), (3, "wet_roads"), (4, "heat_advisory")]
    assert sorted(by_aud["agriculture"]) == [(1, "frost_risk"), (2, "irrigate"), (3, "planting_window")]
    assert sorted(by_aud["tourism"]) == [(1, "sightseeing_downtown"), (2, "sightseeing_park"),
                                         (3, "airport_delays"), (4, "avoid_outdoor"), (5, "good_streak")]


def test_range_marks_and_slices(spark):
    df = advice_frame(spark)
    m = one(series.range_marks(df))
    assert (m.first_date, m.middle_date, m.last_date, m.rows) == (D(2024, 3, 1), D(2024, 3, 7), D(2024, 3, 11), 10)
    view = series.filtered_view(df, 1, 5, "Hot").collect()
    assert sorted(r.forecast_date for r in view) == [D(2024, 3, 2), D(2024, 3, 3), D(2024, 3, 5), D(2024, 3, 6)]
    t = {r.location_id: r for r in series.today_category(df, D(2024, 3, 8)).collect()}
    assert t[1].category == "Rainy" and t[1].has_row
    t = one(series.today_category(df, D(2024, 3, 4)))
    assert t.category == "Mild" and not t.has_row


def test_positions_with_copies_and_nan(spark, monkeypatch):
    # Repeated rows, a NaN and a NULL maximum on one date; made up for the test.
    base = [("2024-01-02", 50.0, 40.0, 0.0, 0.0, 10.0, "Mild")] * 5
    odd = [("2024-01-01", float("nan"), 1.0, 0.0, 0.0, None, "Mild"), ("2024-01-01", None, 1.0, 0.0, 0.0, None, "Mild"),
           ("2024-01-01", 3.0, 1.0, 0.0, 0.0, 2.0, "Mild"), ("2024-01-03", 60.0, 40.0, 70.0, 0.2, 20.0, "Rainy")]
    df = clean_frame(spark, base + odd)
    monkeypatch.setattr(series, "EXPAND_CHUNK", 2)
    rows = series.ordered_series(df).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(9))
    assert rows[0].temperature_max is None
    assert str(rows[1].temperature_max) == "nan" and rows[2].temperature_max == 3.0
    assert [r.forecast_date.day for r in rows] == [1, 1, 1, 2, 2, 2, 2, 2, 3]
    sliced = series.slice_by_position(df, 2, 6).collect()
    assert sorted(r.position for r in sliced) == [2, 3, 4, 5, 6]
    unbounded = series.slice_by_position(df, 7, None).collect()
    assert sorted(r.position for r in unbounded) == [7, 8]


def test_quality_checks_each_change(spark):
    good = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 70.0, 50.0, 10.0, 0.0, 20.0, "Mild") for i in range(28)]
    good[0] = (good[0][0], 120.0, -30.0, 0.0, 0.0, 150.0, "Hot")
    good[1] = (good[1][0], 70.0, 50.0, 100.0, 0.0, 20.0, "Rainy")

    def report(rows):
        return {r.check: (r.passed, r.observed) for r in quality.validation_report(clean_frame(spark, rows)).collect()}

    assert all(p for p, _ in report(good).values())
    assert report(good[1:])["row_count"] == (False, 27)
    nan_max = list(good)
    nan_max[5] = (nan_max[5][0], float("nan"), 50.0, 10.0, 0.0, 20.0, "Mild")
    r = report(nan_max)
    assert r["nulls"] == (False, 1) and r["temperature_range"][0]
    dup = list(good)
    dup[3] = (dup[2][0], *dup[3][1:])
    assert report(dup)["duplicates"] == (False, 2)
    hot = list(good)
    hot[4] = (hot[4][0], 120.01, -30.01, 10.0, 0.0, 20.0, "Hot")
    assert report(hot)["temperature_range"] == (False, 1)
    wet = list(good)
    wet[6] = (wet[6][0], 70.0, 50.0, 101.0, 0.0, 20.0, "Rainy")
    wet[7] = (wet[7][0], 70.0, 50.0, 10.0, -0.01, 20.0, "Mild")
    assert report(wet)["precipitation_range"] == (False, 2)
    dropped = clean_frame(spark, good).drop("temp_range")
    rep = {r.check: r for r in quality.validation_report(dropped).collect()}
    assert not rep["schema"].passed and "temp_range" in rep["schema"].detail
    extra = clean_frame(spark, good).withColumn("extra", F.lit(1))
    assert all(r.passed for r in quality.validation_report(extra).collect())


def test_duplicate_rows_identity(spark):
    rows = [("2024-01-01", float("nan"), 1.0, 0.0, None, 2.0, "Mild")] * 2 + [
        ("2024-01-02", 5.0, 1.0, 0.0, 0.0, 4.0, "Mild"), ("2024-01-02", 6.0, 1.0, 0.0, 0.0, 5.0, "Mild"),
        ("2024-01-03", 5.0, 1.0, 0.0, 0.0, 4.0, "Mild")]
    out = quality.duplicate_date_rows(clean_frame(spark, rows)).collect()
    flags = {(r.forecast_date.day, r.copies, r.identical) for r in out}
    assert flags == {(1, 2, True), (2, 2, False)} and len(out) == 4


def test_first_n_dates_helper(spark):
    from almanac.operators.advice import first_n_dates

    df = advice_frame(spark)
    row = one(first_n_dates(df, F.col("temperature_max") > 80, 2))
    assert row.dates == "Mar 02, Mar 03" and row.amount == 4.0
    assert one(first_n_dates(df, F.col("temperature_max") > 80, None)).dates == "Mar 02, Mar 03, Mar 05, Mar 06"


def test_row_count_modes_and_coverage(spark):
    import datetime as dt

    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 60.0, 40.0, 10.0, 0.0, 20.0, "Mild") for i in range(29)]
    stored = clean_frame(spark, days, location=1).unionByName(clean_frame(spark, days[:28], location=2))
    counts = {r.location_id: (r.observed, r.passed_exact, r.passed_at_least) for r in quality.check_row_count(stored).collect()}
    assert counts == {1: (29, False, True), 2: (28, True, True)}
    # Made-up registry: place 3 has no stored rows, place 2 is inactive.
    places = spark.createDataFrame([(1, True), (2, False), (3, True)], "location_id long, active boolean")
    cover = {r.location_id: (r.active, r.observed, r.passed) for r in quality.location_coverage(places, stored).collect()}
    assert cover == {1: (True, 29, True), 2: (False, 28, True), 3: (True, 0, False)}
