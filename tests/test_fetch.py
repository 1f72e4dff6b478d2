"""The forecast fetcher with a stand-in transport (no network is used)."""

from __future__ import annotations
from almanac.sources.fetch import Request, fetch_forecasts, request_url

# A made-up service response for the test.
BODY = ('{"daily": {"time": ["2024-01-01"], "temperature_2m_max": [41.3], "temperature_2m_min": [28.0], '
        '"precipitation_sum": [0.0], "precipitation_probability_max": [5]}}')


def fake_transport(url: str, timeout: float):
    if "latitude=0.0" in url:
        return None, None, "connection refused"
    if "latitude=1.0" in url:
        return 500, "<html>upstream error</html>", None
    return 200, BODY, None


def test_request_asks_for_four_daily_variables():
    url = request_url(Request(), 41.9, -87.6)
    for part in ("temperature_unit=fahrenheit", "precipitation_unit=inch", "past_days=14", "forecast_days=14",
                 "timezone=auto", "precipitation_probability_max"):
        assert part in url


def test_landing_adds_each_active_place_once(spark):
    from almanac.session import scratch_path
    from almanac.sources.fetch import land_forecasts

    locations = spark.createDataFrame([(1, 41.9, -87.6, True), (2, 41.9, -87.6, False), (3, 41.9, -87.6, None)],
                                      "location_id long, latitude double, longitude double, active boolean")
    landing = scratch_path(spark, "landing")
    for run in (1, 2):
        land_forecasts(locations, run, landing, transport=fake_transport)
    landed = spark.read.parquet(landing).select("location_id", "batch_id").collect()
    assert sorted(map(tuple, landed)) == [(1, 1), (1, 2), (3, 1), (3, 2)]
