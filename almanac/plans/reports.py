"""Reports over the stored weather table: KPIs, series, charts, advice and quality checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import advice, charts, metrics, quality, series
from almanac.schema import CLEAN_COLUMNS
from almanac.session import scratch_path
from almanac.sources.tables import (
    backup_as_clean,
    read_table,
    scan_table,
    scan_with_fallback as _fallback,
    stored_table,
    table_path,
)

# The dashboard's "today" for the stored history, and the default chart view.
AS_OF = dt.date(2026, 11, 20)
# The last daily fetch run of the landed payloads, for freshness checks.
LAST_RUN = dt.date(2026, 12, 31)
VIEW_START, VIEW_END, VIEW_CATEGORY = 0, 364, "Hot"


def weather(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table in its clean columns (a store written here adds a month partition column)."""
    return read_table(spark, tables, "weather_data").select(*CLEAN_COLUMNS)


def scan_weather_table(spark: SparkSession, tables: str, keys_only: bool = False) -> DataFrame:
    """The stored table as stored (or only its location and date keys)."""
    return scan_table(spark, table_path(tables, "weather_data"), keys_only)


def scan_with_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """The stored table, or the backup copy if the stored table cannot be read."""
    return _fallback(spark, table_path(tables, "weather_data"), table_path(tables, "weather_backup"))


def kpi_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.kpi_extremes(weather(spark, tables))


def kpi_means(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.kpi_means(weather(spark, tables))


def kpi_day_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.kpi_day_counts(weather(spark, tables))


def date_span(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.date_span(weather(spark, tables))


def kpi_summary(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.kpi_summary(weather(spark, tables))


def monthly_climate_summary(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.monthly_climate_summary(weather(spark, tables))


def category_mix(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.category_mix(weather(spark, tables))


def dashboard_overview(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    return metrics.dashboard_overview(weather(spark, tables), as_of)


def ordered_series(spark: SparkSession, tables: str) -> DataFrame:
    return series.ordered_series(weather(spark, tables))


def slice_by_position(spark: SparkSession, tables: str, start: int = 30, end: int | None = 89) -> DataFrame:
    return series.slice_by_position(weather(spark, tables), start, end)


def range_marks(spark: SparkSession, tables: str) -> DataFrame:
    return series.range_marks(weather(spark, tables))


def filter_category(spark: SparkSession, tables: str, category: str = "Rainy") -> DataFrame:
    return series.filter_category(weather(spark, tables), category)


def filtered_view(
    spark: SparkSession, tables: str, start: int = VIEW_START, end: int | None = VIEW_END,
    category: str = VIEW_CATEGORY,
) -> DataFrame:
    return series.filtered_view(weather(spark, tables), start, end, category)


def today_category(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    return series.today_category(weather(spark, tables), as_of)


def temperature_series(spark: SparkSession, tables: str, as_of=AS_OF) -> DataFrame:
    return charts.temperature_series(filtered_view(spark, tables), as_of)


def temperature_band(spark: SparkSession, tables: str) -> DataFrame:
    return charts.temperature_band(filtered_view(spark, tables))


def precipitation_series(spark: SparkSession, tables: str) -> DataFrame:
    return charts.precipitation_series(filtered_view(spark, tables))


def temp_vs_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    return charts.temp_vs_precipitation(filtered_view(spark, tables))


def swing_calendar(spark: SparkSession, tables: str) -> DataFrame:
    return charts.swing_calendar(filtered_view(spark, tables))


def outdoor_score(spark: SparkSession, tables: str) -> DataFrame:
    return advice.scored(weather(spark, tables))


def top_outdoor_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.top_outdoor_days(weather(spark, tables))


def longest_streak(spark: SparkSession, tables: str) -> DataFrame:
    return advice.longest_streak(weather(spark, tables))


def traffic_risk_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.traffic_risk_days(weather(spark, tables))


def best_commute_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.best_commute_days(weather(spark, tables))


def wet_road_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.wet_road_days(weather(spark, tables))


def heat_advisory(spark: SparkSession, tables: str) -> DataFrame:
    return advice.heat_advisory(weather(spark, tables))


def frost_risk(spark: SparkSession, tables: str) -> DataFrame:
    return advice.frost_risk(weather(spark, tables))


def rainfall_advice(spark: SparkSession, tables: str) -> DataFrame:
    return advice.rainfall_advice(weather(spark, tables))


def planting_window(spark: SparkSession, tables: str) -> DataFrame:
    return advice.planting_window(weather(spark, tables))


def no_irrigation_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.no_irrigation_days(weather(spark, tables))


def best_outdoor_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.best_outdoor_days(weather(spark, tables))


def avoid_outdoor_days(spark: SparkSession, tables: str) -> DataFrame:
    return advice.avoid_outdoor_days(weather(spark, tables))


def traffic_insights(spark: SparkSession, tables: str) -> DataFrame:
    return advice.traffic_insights(weather(spark, tables))


def agriculture_insights(spark: SparkSession, tables: str) -> DataFrame:
    return advice.agriculture_insights(weather(spark, tables))


def tourism_insights(spark: SparkSession, tables: str) -> DataFrame:
    return advice.tourism_insights(weather(spark, tables))


def insight_panels(spark: SparkSession, tables: str) -> DataFrame:
    return advice.insight_panels(weather(spark, tables))


def check_row_count(spark: SparkSession, tables: str, expected: int = 28) -> DataFrame:
    return quality.check_row_count(weather(spark, tables), expected)


def location_coverage(spark: SparkSession, tables: str, expected: int = 28) -> DataFrame:
    return quality.location_coverage(read_table(spark, tables, "locations"), weather(spark, tables), expected)


def location_data_freshness(spark: SparkSession, tables: str, as_of=LAST_RUN, max_age_days: int = 2) -> DataFrame:
    """Per registered place: latest stored date, latest landing, and whether fetches went stale."""
    return quality.location_data_freshness(
        read_table(spark, tables, "locations"), weather(spark, tables),
        read_table(spark, tables, "forecast_payloads"), as_of, max_age_days,
    )


def backup_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Per location-date in both the stored table and its backup: how far the copies differ."""
    backup = backup_as_clean(read_table(spark, tables, "weather_backup"))
    return quality.backup_drift(weather(spark, tables), backup)


def check_nulls(spark: SparkSession, tables: str) -> DataFrame:
    return quality.check_nulls(weather(spark, tables))


def check_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.check_duplicates(weather(spark, tables))


def duplicate_date_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_date_rows(weather(spark, tables))


def check_temperature_range(spark: SparkSession, tables: str) -> DataFrame:
    return quality.check_temperature_range(weather(spark, tables))


def check_precipitation_range(spark: SparkSession, tables: str) -> DataFrame:
    return quality.check_precipitation_range(weather(spark, tables))


def out_of_range_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.out_of_range_rows(weather(spark, tables))


def check_schema(spark: SparkSession, tables: str) -> DataFrame:
    """The schema check on the stored table and on its backup copy."""
    stored = {
        name: spark.read.parquet(table_path(tables, name)) for name in ("weather_data", "weather_backup")
    }
    return quality.check_schema(spark, stored)


def validation_report(spark: SparkSession, tables: str, report_path: str | None = None) -> DataFrame:
    """All six checks per location, written to ``report_path`` (default: a new folder under
    the shared work folder) and read back."""
    report = quality.validation_report(stored_table(spark, table_path(tables, "weather_data")))
    report_path = report_path or scratch_path(spark, "validation_report")
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)
