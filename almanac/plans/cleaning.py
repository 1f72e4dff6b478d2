"""Jobs over the landed raw readings: typing, filling, rounding, cleaning and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.operators import cleaning, loads, metrics
from almanac.operators.cleaning import parse_iso_date
from almanac.schema import DATE, LOCATION
from almanac.sources.tables import read_table

FETCH_CARRY = ("batch_id", "fetched_at")


def raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_readings")


def coerce_measures(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.coerce_measures(raw(spark, tables))


def impute_measures(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.impute_measures(cleaning.coerce_measures(raw(spark, tables)))


def impute_measures_approx(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.impute_measures_approx(cleaning.coerce_measures(raw(spark, tables)))


def round_measures(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.round_measures(impute_measures(spark, tables))


def clean_weather(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.clean_weather(raw(spark, tables))


def clean_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned raw readings carrying the fetch columns that decide which fetch loads first."""
    return cleaning.clean_weather(raw(spark, tables), keep=FETCH_CARRY)


def batch_to_load(spark: SparkSession, tables: str, existing: DataFrame) -> DataFrame:
    """The cleaned fetches from which a load takes rows, given the stored keys ``existing``.

    Which fetch is first with an unseen date follows from the raw keys alone, so only those
    fetches are cleaned, each whole, as its medians need all of its days.
    """
    fetch = F.struct("fetched_at", "batch_id").alias("_fetch")
    readings = raw(spark, tables)
    keys = readings.select(LOCATION, parse_iso_date(F.col("time")).alias(DATE), "fetched_at", "batch_id")
    chosen = loads.rows_to_append(keys, existing).select(LOCATION, fetch).distinct()
    wanted = readings.select("*", fetch).join(chosen, [LOCATION, "_fetch"], "left_semi").select(*readings.columns)
    return cleaning.clean_weather(wanted, keep=FETCH_CARRY)


def remaining_nulls(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.remaining_nulls(clean_weather(spark, tables))


def fetch_imputation_report(spark: SparkSession, tables: str) -> DataFrame:
    return cleaning.fetch_imputation_report(raw(spark, tables))


def clean_and_summarize(spark: SparkSession, tables: str) -> DataFrame:
    """Clean the raw readings and give each location's KPI row (without the span label)."""
    summary = metrics.kpi_summary(clean_weather(spark, tables))
    return summary.drop("span_label")


def first_fetch_wins(spark: SparkSession, tables: str) -> DataFrame:
    """Per location and date, only the rows of the earliest fetch carrying it."""
    return loads.earliest_fetch_rows(clean_batch(spark, tables))


def new_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned raw rows whose location and date the stored table lacks (before any load)."""
    batch = cleaning.clean_weather(raw(spark, tables), keep=("batch_id",))
    return loads.new_rows(batch, read_table(spark, tables, "weather_data"))


def forecast_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """How far the fetched values of already stored location-dates stray from the stored ones."""
    return loads.forecast_revisions(clean_batch(spark, tables), read_table(spark, tables, "weather_data"))
