"""Spells, normals, neighbours, forecast skill, settled observations and repairs on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest

from almanac.operators import history, observations, repair, upkeep
from almanac.schema import BACKUP_SCHEMA, CLEAN_COLUMNS, PAYLOAD_SCHEMA
from tests.rows import clean_frame, raw_frame
from tests.test_plans import plan_text

D = dt.date


def day(date, tmax=60.0, tmin=40.0, prob=10.0, total=0.2, category="Mild"):
    return (date, tmax, tmin, prob, total, None if tmax is None or tmin is None else round(tmax - tmin, 2), category)


def test_spells_end_at_gaps_and_missing_values(spark):
    rows = [day(f"2024-02-{d:02}", tmin=20.0) for d in (27, 28, 29)] + [day("2024-03-01", tmin=20.0)] * 2
    rows += [day("2024-03-03", tmin=20.0), day("2024-03-04", tmin=float("nan")), day("2024-03-05", tmin=20.0)]
    rows += [day(f"2024-07-{d:02}", tmax=95.0, total=0.0) for d in (1, 2, 3)] + [day("2024-07-04", tmax=88.0, total=0.0)]
    found = {tuple(r)[1:] for r in history.weather_spells(clean_frame(spark, rows)).collect()}
    assert found == {
        ("frost", D(2024, 2, 27), D(2024, 3, 1), 4),
        ("heat", D(2024, 7, 1), D(2024, 7, 3), 3),
        ("dry", D(2024, 7, 1), D(2024, 7, 4), 4),
    }


def test_normals_look_back_only(spark):
    rows = [day("2021-02-21", 10.0), day("2021-03-07", 30.0), day("2021-03-08", 99.0), day("2023-02-28", 50.0),
            day("2023-02-28", 40.0), day("2024-02-29", 70.0), day("2024-02-28", None), day("2025-02-28", 80.0)]
    got = {r.forecast_date: (r.temperature_max, r.normal_max, r.days) for r in history.seasonal_normals(clean_frame(spark, rows)).collect()}
    assert got[D(2021, 2, 21)] == (10.0, None, 0)
    assert got[D(2023, 2, 28)] == (50.0, 20.0, 2)  # 21 February and 7 March are seven days away, 8 March is not
    assert got[D(2024, 2, 29)] == (70.0, 30.0, 3)
    assert got[D(2025, 2, 28)] == (80.0, 40.0, 4)
    assert D(2024, 2, 28) not in got


def test_neighbours_meet_across_the_date_line(spark):
    schema = "location_id long, latitude double, longitude double"
    places = spark.createDataFrame([(1, 0.0, 179.0), (2, 0.0, -179.0), (3, 0.0, -179.0), (4, 0.0, 170.0), (5, 0.0, 174.4)], schema)
    frames = [clean_frame(spark, [day("2024-01-01", 10.0 * i)], location=i) for i in range(1, 7)]
    weather = frames[0]
    for f in frames[1:]:
        weather = weather.unionByName(f)
    got = {r.location_id: (r.neighbours, r.neighbour_max) for r in history.neighbour_check(weather, places).collect()}
    # Places 4 and 5 are 489 km apart, places 1 and 5 are 511 km apart; place 6 is unknown.
    assert got == {1: (2, 25.0), 2: (2, 20.0), 3: (2, 15.0), 4: (1, 50.0), 5: (1, 40.0)}


def distance_km(a, b):
    (la, lo), (lb, mo) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_neighbours_in_a_dense_network(spark):
    """Cells summed as a whole give what comparing all pairs gives, also at a pole and the date line."""
    rng = random.Random(6)
    centres = [(88.5, 0.0, 180.0), (10.0, 180.0, 5.0), (47.0, 8.0, 7.0)]
    spots = [(min(lat + rng.uniform(-6, 6), 90.0), (lon + rng.uniform(-w, w) + 180) % 360 - 180) for lat, lon, w in centres for _ in range(90)]
    spots += spots[:5]
    highs = {(i, d): float(rng.randint(0, 90)) for i in range(len(spots)) for d in (1, 2) if rng.random() < 0.9}
    places = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], "location_id long, latitude double, longitude double")
    rows = [(i, dt.date(2024, 1, d), high) for (i, d), high in highs.items()]
    weather = spark.createDataFrame(rows, "location_id long, forecast_date date, temperature_max double")
    near = {i: [j for j in range(len(spots)) if j != i and distance_km(spots[i], spots[j]) <= 500] for i in range(len(spots))}
    expected = {}
    for i, d in highs:
        others = [highs[j, d] for j in near[i] if (j, d) in highs]
        if others:
            expected[i, d] = (len(others), pytest.approx(sum(others) / len(others)))
    got = {(r.location_id, r.forecast_date.day): (r.neighbours, r.neighbour_max) for r in history.neighbour_check(weather, places).collect()}
    assert got == expected
    points = history.in_cells(places, history._chord(500.0) / history.CELLS_PER_RADIUS)
    assert history.near_cells(points.select("cell").distinct()).where("whole AND cell <> near_cell").count() > 0


def fetches(spark):
    def landed(day_of_month):
        return dt.datetime(2024, 1, day_of_month, 6, tzinfo=dt.timezone.utc)

    forecast = raw_frame(spark, [("2024-01-03", "50", "30", "0", "80"), ("2024-01-04", "60", "n/a", "0", "50")], batch=1, fetched=landed(2))
    early = raw_frame(spark, [("2024-01-03", "40", "20", "0", "0"), ("2024-01-04", "41", "21", "0", "0")], batch=2, fetched=landed(5))
    late = raw_frame(spark, [("2024-01-03", "44", "--", "0.5", "0"), ("2024-01-05", "70", "60", "0", "0")], batch=3, fetched=landed(6))
    return forecast.unionByName(early).unionByName(late)


def test_skill_compares_with_the_last_value_observed(spark):
    raw = fetches(spark)
    got = {r.days_ahead: r for r in observations.forecast_skill(raw.unionByName(raw)).collect()}
    assert sorted(got) == [1]  # 4 January was observed a day later only, which is too early
    assert (got[1].forecasts, got[1].error_max, got[1].error_min) == (1, 6.0, 10.0)
    assert got[1].rain_score == pytest.approx(0.04)


def test_settling_replaces_forecasts_once(spark):
    stored = clean_frame(spark, [day("2024-01-02", 1.0), day("2024-01-03", 2.0), day("2024-01-03", 3.0), day("2024-01-05", 4.0)])
    settled = observations.settle_observations(stored, fetches(spark))
    got = sorted((r.forecast_date.day, r.temperature_max, r.source) for r in settled.collect())
    assert got == [(2, 1.0, "stored"), (3, 40.0, "observed"), (5, 4.0, "stored")]
    again = observations.settle_observations(settled.select(*CLEAN_COLUMNS), fetches(spark))
    assert sorted(map(tuple, again.select(*CLEAN_COLUMNS).collect())) == sorted(map(tuple, settled.select(*CLEAN_COLUMNS).collect()))


def test_repair_prefers_good_stored_rows(spark):
    stored = clean_frame(spark, [day("2024-01-01", 50.0), day("2024-01-01", 55.0), day("2024-01-02", 121.0), day("2024-01-03", None),
                                 day("2024-01-04", total=-0.01)])
    columns = ("location_id long, forecast_date string, temperature_max double, temperature_min double, "
               "precipitation_probability long, precipitation_total double, weather_category string, loaded_at timestamp")
    now = dt.datetime(2024, 2, 1)
    backup = spark.createDataFrame([
        (1, "2024-01-01", 70.0, 50.0, 5, 0.0, "Mild", now), (1, "2024-01-02 00:00:00", 70.25, 50.0, 5, 0.0, "Mild", now),
        (1, "2024-01-03", None, 50.0, 5, 0.0, "Mild", now), (1, "2024-02-31", 70.0, 50.0, 5, 0.0, "Mild", now),
    ], columns)
    judged = repair.judged_rows(stored, backup)
    best = repair.best_rows(judged)
    assert sorted((r.forecast_date.day, r.temperature_max, r.temp_range, r.source) for r in best.collect()) == [
        (1, 55.0, 15.0, "stored"), (2, 70.25, 20.25, "backup")]
    reasons = sorted((r.source, r.reason) for r in judged.where("reason IS NOT NULL").collect())
    assert reasons == [("backup", "missing_value")] * 2 + [
        ("stored", "missing_value"), ("stored", "precipitation_range"), ("stored", "temperature_range")]
    lost = [json.loads(r.original) for r in judged.where("source = 'backup' AND forecast_date IS NULL").collect()]
    assert [(row["forecast_date"], row["loaded_at"][:10]) for row in lost] == [("2024-02-31", "2024-02-01")]
    assert repair.best_rows(repair.judged_rows(best.select(*CLEAN_COLUMNS), backup.limit(0))).count() == 2


PLACE = "location_id long, latitude double, longitude double, added_at timestamp"


def test_merged_places_lose_no_date(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    places = spark.createDataFrame([(1, 5.0, 5.0, new), (2, 5.0, 5.0, old), (3, 5.0, 5.0, new), (4, 5.0, 6.0, old)], PLACE)
    stored = clean_frame(spark, [day("2024-01-01", 10.0), day("2024-01-02", 11.0)], 1)
    for place, rows in ((2, [day("2024-01-02", 20.0)] * 2), (3, [day("2024-01-01", 30.0), day("2024-01-03", 31.0)]),
                        (4, [day("2024-01-01", 40.0)]), (9, [day("2024-01-01", 90.0)])):
        stored = stored.unionByName(clean_frame(spark, rows, place))
    merged = upkeep.merge_places(stored, places)
    got = sorted((r.location_id, r.forecast_date.day, r.temperature_max, r.source_id) for r in merged.collect())
    assert got == [(2, 1, 10.0, 1), (2, 2, 20.0, 2), (2, 2, 20.0, 2), (2, 3, 31.0, 3), (4, 1, 40.0, 4), (9, 1, 90.0, 9)]
    assert upkeep.merge_places(merged, places).count() == len(got)
    assert sorted(map(tuple, upkeep.retired_places(places).collect())) == [(1, 2), (3, 2)]


def payload_frame(spark, rows):
    """rows: (payload_id, day of January 2024 when it landed, [(date, max, min), ...])."""
    data = []
    for number, landed, days in rows:
        times, highs, lows = ([d[i] for d in days] for i in range(3))
        daily = {"time": times, "temperature_2m_max": highs, "temperature_2m_min": lows,
                 "precipitation_sum": [0] * len(days), "precipitation_probability_max": [0] * len(days)}
        at = dt.datetime(2024, 1, landed, 6, tzinfo=dt.timezone.utc)
        data.append((number, 1, 1, at, 200, json.dumps({"daily": daily}), None))
    return spark.createDataFrame(data, PAYLOAD_SCHEMA)


def test_gaps_are_split_by_their_best_source(spark):
    stored = clean_frame(spark, [day("2024-01-01"), day("2024-01-09"), day("2024-01-09"), day("2024-01-10")])
    raw = raw_frame(spark, [("2024-01-02", None, None, None, None), ("2024-01-12", "1", "1", "0", "0")])
    payloads = payload_frame(spark, [(1, 2, [("2024-01-03", None, None), ("soon", 1, 1), ("2024-01-06", 1, 1)])])
    copies = [(1, f"2024-01-0{d}", high, 50.0, 5, 0.0, "Mild", None) for d, high in ((3, 60.0), (4, 60.0), (5, 500.0), (7, 60.0))]
    plan = upkeep.backfill_plan(stored, raw.unionByName(raw), payloads, spark.createDataFrame(copies, BACKUP_SCHEMA))
    assert sorted((r.start_date.day, r.end_date.day, r.days, r.source) for r in plan.collect()) == [
        (2, 3, 2, "landed"), (4, 4, 1, "backup"), (5, 5, 1, "request"), (6, 6, 1, "landed"), (7, 7, 1, "backup"), (8, 8, 1, "request")]


def test_forecasts_are_corrected_by_past_errors(spark):
    """One day ahead, the fetches above were off by 6 and 10 degrees; other distances have no past."""
    payloads = payload_frame(spark, [
        (1, 20, [("2024-01-21", 99, 99), ("2024-01-22", 50, 30), ("2024-01-23", 51, 31), ("2024-01-24", 52, 32)]),
        (2, 21, [("2024-01-22", 60, None), ("2024-01-23", 61, 41), ("2024-01-23", 63, 40), ("2024-01-22", 62, 42)]),
        (3, 21, [("2024-01-23", "n/a", 1)]), (4, 21, []),
    ])
    got = {r.forecast_date.day: tuple(r)[2:] for r in observations.correct_forecasts(fetches(spark), payloads).collect()}
    assert got == {22: (1, 62.0, 56.0, 42.0, 32.0), 23: (2, 63.0, 63.0, 41.0, 41.0), 24: (4, 52.0, 52.0, 32.0, 32.0)}
    later = payloads.unionByName(payload_frame(spark, [(5, 23, [])]))  # an empty answer still moves the last day
    assert [r.forecast_date.day for r in observations.newest_forecasts(later).collect()] == [24]


def test_nearest_better_weather_in_a_dense_network(spark):
    """Searching few cells finds what comparing all pairs finds, also at a pole and the date line."""
    rng = random.Random(8)
    centres = [(88.5, 0.0, 180.0), (10.0, 180.0, 5.0), (47.0, 8.0, 7.0)]
    spots = [(min(lat + rng.uniform(-6, 6), 90.0), (lon + rng.uniform(-w, w) + 180) % 360 - 180) for lat, lon, w in centres for _ in range(60)]
    spots += spots[:20]
    chance = {(i, d): rng.choice([0.0, 50.0, 100.0] if d == 1 else [50.0] * 20 + [0.0, 100.0]) for i in range(len(spots)) for d in (1, 2)}
    places = spark.createDataFrame([(i, *spot) for i, spot in enumerate(spots)], "location_id long, latitude double, longitude double")
    rows = [(i, dt.date(2024, 1, d), 60.0, p) for (i, d), p in chance.items()]
    weather = spark.createDataFrame(rows + rows[:9], "location_id long, forecast_date date, temperature_max double, precipitation_probability double")
    expected = {}
    for (i, d), p in chance.items():
        far = [(distance_km(spots[i], spots[j]), j) for j in range(len(spots)) if p == 100.0 and chance[j, d] == 0.0 and spots[i] != spots[j]]
        if far and min(far)[0] <= 500:
            expected[i, d] = (40, min(far)[1], pytest.approx(min(far)[0]))
    found = history.better_weather_nearby(weather, places, poor_below=41).collect()
    assert {(r.location_id, r.forecast_date.day): (r.score, r.nearby_id, r.distance_km) for r in found} == expected
    assert len(expected) > 50


PLACES = "location_id long, latitude double, longitude double"


def test_neighbours_are_found_without_joining_days(spark):
    """The one join adds the coordinates: no day's row is repeated for each place around it."""
    text = plan_text(history.neighbour_check(clean_frame(spark, [day("2024-01-01")]), spark.createDataFrame([(1, 0.0, 0.0)], PLACES)))
    assert text.split("\n\n")[0].count("Join") == 1


def test_better_weather_is_found_without_joining_days(spark):
    text = plan_text(history.better_weather_nearby(clean_frame(spark, [day("2024-01-01")]), spark.createDataFrame([(1, 0.0, 0.0)], PLACES)))
    assert text.split("\n\n")[0].count("Join") == 1


def test_normals_do_not_repeat_days(spark):
    text = plan_text(history.seasonal_normals(clean_frame(spark, [day("2024-01-01")])))
    assert "Generate" not in text.split("\n\n")[0]
