"""Properties: keyed runs equal single-series runs; results ignore input order and partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from almanac.operators import advice, metrics, quality, series
from almanac.sources.tables import read_table
from tests.compare import rows_of_spark

OPERATORS = {
    "kpi_summary": metrics.kpi_summary,
    "category_mix": metrics.category_mix,
    "range_marks": series.range_marks,
    "longest_streak": advice.longest_streak,
    "traffic_insights": advice.traffic_insights,
    "tourism_insights": advice.tourism_insights,
    "validation_report": quality.validation_report,
    "ordered_series": series.ordered_series,
}


@pytest.fixture(scope="module")
def weather(spark, tables_root):
    return read_table(spark, f"{tables_root}/odd", "weather_data")


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_keyed_run_equals_single_series_runs(spark, weather, name):
    op = OPERATORS[name]
    ids = [r[0] for r in weather.select("location_id").distinct().orderBy("location_id").limit(3).collect()]
    keyed = op(weather.where(F.col("location_id").isin(ids)))
    expected = None
    for i in ids:
        one = op(weather.where(F.col("location_id") == i).drop("location_id"), keys=()).select(
            F.lit(i).cast("long").alias("location_id"), "*"
        )
        expected = one if expected is None else expected.unionByName(one)
    assert rows_of_spark(keyed.select(*expected.columns)) == rows_of_spark(expected)


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_input_order_and_partitioning_do_not_matter(spark, weather, name):
    op = OPERATORS[name]
    shuffled = weather.repartition(7).orderBy(F.rand(seed=3)).repartition(5)
    assert rows_of_spark(op(shuffled)) == rows_of_spark(op(weather))


def test_a_large_group_of_copies(spark, monkeypatch):
    """One stored row repeated many times (made-up rows) keeps exact positions and counts."""
    from tests.rows import clean_frame

    monkeypatch.setattr(series, "EXPAND_CHUNK", 64)
    hot = clean_frame(spark, [("2024-01-02", 50.0, 40.0, 0.0, 0.0, 10.0, "Mild")], location=9)
    hot = hot.select("*", F.explode(F.sequence(F.lit(1), F.lit(1000))).alias("_copy")).drop("_copy").unionByName(
        clean_frame(spark, [("2024-01-01", 40.0, 30.0, 0.0, 0.0, 10.0, "Mild"),
                            ("2024-01-03", 60.0, 40.0, 0.0, 0.0, 20.0, "Mild")], location=9)
    )
    positions = sorted(r.position for r in series.ordered_series(hot).collect())
    assert positions == list(range(1002))
    marks = series.range_marks(hot).first()
    assert (marks.rows, marks.first_date.day, marks.middle_date.day, marks.last_date.day) == (1002, 1, 2, 3)
    report = {r.check: r.observed for r in quality.validation_report(hot).collect()}
    assert report["duplicates"] == 1000 and report["row_count"] == 1002
    assert advice.longest_streak(hot).first().streak == 1002
