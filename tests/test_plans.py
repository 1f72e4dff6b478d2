"""Plan shape: no Python in the query plans, limits before shuffles, no shuffle where none is needed."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from almanac.operators import advice, loads, series
from almanac.plans import reports
from almanac.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["kpi_summary", "insight_panels", "validation_report", "ordered_series",
                                  "dashboard_overview", "temperature_band", "check_nulls", "duplicate_date_rows"])
def test_no_python_evaluation(spark, tables_root, name):
    df = getattr(reports, name)(spark, f"{tables_root}/sf0.001")
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text


def test_first_matches_are_limited_before_the_shuffle(spark, tables_root):
    df = advice.traffic_risk_days(read_table(spark, f"{tables_root}/sf0.001", "weather_data"))
    text = plan_text(df)
    head = text.split("\n\n")[0]
    assert head.count("WindowGroupLimit") == 2


@pytest.mark.parametrize("name,scans", [("frost_risk", 1), ("best_outdoor_days", 1), ("traffic_insights", 1),
                                        ("agriculture_insights", 1), ("tourism_insights", 2), ("insight_panels", 2)])
def test_panels_read_the_table_once_for_all_rules(spark, tables_root, name, scans):
    text = plan_text(getattr(reports, name)(spark, f"{tables_root}/sf0.001"))
    assert text.split("\n\n")[0].count("Scan parquet") == scans


def test_bounded_slice_uses_a_group_limit(spark, tables_root):
    df = series.slice_by_position(read_table(spark, f"{tables_root}/sf0.001", "weather_data"), 30, 89)
    assert "WindowGroupLimit" in plan_text(df)


def test_scan_prunes_columns_and_pushes_filters(spark, tables_root):
    df = reports.filter_category(spark, f"{tables_root}/sf0.001", "Rainy")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(weather_category), EqualTo(weather_category,Rainy)]" in text
    kpi = plan_text(reports.kpi_day_counts(spark, f"{tables_root}/sf0.001"))
    assert "ReadSchema: struct<location_id:bigint,weather_category:string>" in kpi


def test_load_shuffles_the_batch_on_its_key_only(spark, tables_root):
    from almanac.plans.cleaning import clean_batch

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = loads.rows_to_append(clean_batch(spark, f"{tables_root}/sf0.001"),
                                  read_table(spark, f"{tables_root}/sf0.001", "weather_data"))
        text = plan_text(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(struct" not in text
