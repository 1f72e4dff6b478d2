"""Jobs over the stored history, what fetches observed later, and the backup copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almanac.operators import history, observations, repair, upkeep
from almanac.plans.cleaning import raw
from almanac.plans.reports import weather
from almanac.session import scratch_path
from almanac.sources.tables import read_payloads, read_table, table_path


def weather_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Heat waves, frost periods and dry spells of at least three days."""
    return history.weather_spells(weather(spark, tables))


def seasonal_normals(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored day's maximum beside the place's normal for that time of year."""
    return history.seasonal_normals(weather(spark, tables))


def neighbour_check(spark: SparkSession, tables: str, radius_km: float = 500.0) -> DataFrame:
    """Each stored day's maximum beside that of nearby places, to find wrong values."""
    return history.neighbour_check(weather(spark, tables), read_table(spark, tables, "locations"), radius_km)


def forecast_skill(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of forecasts against later observations, by place and days ahead."""
    return observations.forecast_skill(raw(spark, tables))


def settle_observations(spark: SparkSession, tables: str, corrected_path: str | None = None) -> DataFrame:
    """Write the stored table with forecasts replaced by observations to a new folder.

    Without ``corrected_path`` the folder is made under the shared work folder.
    """
    path = corrected_path or scratch_path(spark, "settled_weather")
    observations.settle_observations(weather(spark, tables), raw(spark, tables)).write.parquet(path)
    return spark.read.parquet(path)


def repair_store(
    spark: SparkSession, tables: str, repaired_path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Write the repaired table, and the bad rows of both copies with their reason, to new folders.

    Without paths the folders are made under the shared work folder.
    """
    judged = repair.judged_rows(weather(spark, tables), read_table(spark, tables, "weather_backup"))
    judged.where("reason IS NOT NULL").write.parquet(quarantine_path or scratch_path(spark, "bad_weather_rows"))
    path = repaired_path or scratch_path(spark, "repaired_weather")
    repair.best_rows(judged).write.parquet(path)
    return spark.read.parquet(path)


def correct_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """The newest forecasts of the coming days, corrected by the place's past errors."""
    payloads = read_payloads(spark, table_path(tables, "forecast_payloads"))
    return observations.correct_forecasts(raw(spark, tables), payloads)


def better_weather_nearby(spark: SparkSession, tables: str, radius_km: float = 500.0) -> DataFrame:
    """For each poor day, the nearest place with very good outdoor weather."""
    return history.better_weather_nearby(weather(spark, tables), read_table(spark, tables, "locations"), radius_km)


def backfill_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Gaps of the stored history and where their days can be had."""
    payloads = read_payloads(spark, table_path(tables, "forecast_payloads"))
    return upkeep.backfill_plan(weather(spark, tables), raw(spark, tables), payloads, read_table(spark, tables, "weather_backup"))


def merge_places(
    spark: SparkSession, tables: str, merged_path: str | None = None, retired_path: str | None = None
) -> DataFrame:
    """Write the stored table with one id for each place, and the ids given up, to new folders.

    Without paths the folders are made under the shared work folder.
    """
    places = read_table(spark, tables, "locations")
    upkeep.retired_places(places).write.parquet(retired_path or scratch_path(spark, "retired_places"))
    path = merged_path or scratch_path(spark, "merged_weather")
    upkeep.merge_places(weather(spark, tables), places).write.parquet(path)
    return spark.read.parquet(path)


__all__ = [
    "backfill_plan",
    "better_weather_nearby",
    "correct_forecasts",
    "forecast_skill",
    "merge_places",
    "neighbour_check",
    "repair_store",
    "seasonal_normals",
    "settle_observations",
    "weather_spells",
]
