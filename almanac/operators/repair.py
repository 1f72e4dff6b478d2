"""Repairing the stored table from its good rows and those of its backup copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numeric import nan_to_null
from almanac.operators.cleaning import ISO_DATE, temp_range
from almanac.operators.quality import DEFAULT_RULES, QualityRules, precipitation_bad, temperature_bad
from almanac.schema import CATEGORY, CLEAN_COLUMNS, DATE, DOUBLE_COLUMNS, LOCATION, PROB, RANGE, TMAX, TMIN, TOTAL


def backup_in_stored_form(backup: DataFrame, *extra: Column) -> DataFrame:
    """Backup rows in the clean columns; a text that is no ISO date gives a missing date.

    ``extra`` are computed from the backup's own columns.
    """
    return backup.select(
        LOCATION,
        F.try_to_date(F.substring(DATE, 1, 10), ISO_DATE).alias(DATE),
        TMAX, TMIN, F.col(PROB).cast("double").alias(PROB), TOTAL,
        temp_range().alias(RANGE),
        CATEGORY,
        *extra,
    )


def fault(rules: QualityRules = DEFAULT_RULES) -> Column:
    """Why a clean row is bad: the first of its faults, or NULL for a good row."""
    missing = F.lit(False)
    for c in CLEAN_COLUMNS:
        missing = missing | (nan_to_null(c) if c in DOUBLE_COLUMNS else F.col(c)).isNull()
    return (
        F.when(missing, "missing_value")
        .when(temperature_bad(rules), "temperature_range")
        .when(precipitation_bad(rules), "precipitation_range")
    )


def _as_it_was(rows: DataFrame) -> Column:
    """The whole row as JSON, missing values included."""
    return F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("original")


def judged_rows(weather: DataFrame, backup: DataFrame) -> DataFrame:
    """All rows of both tables with their ``source`` and their fault as ``reason``.

    ``original`` holds the row as it was stored, so that a value which does not fit the clean
    columns, such as a text that is no date, can still be looked up.
    """
    stored = weather.select(*CLEAN_COLUMNS, F.lit("stored").alias("source"), _as_it_was(weather))
    copied = backup_in_stored_form(backup, _as_it_was(backup)).withColumn("source", F.lit("backup"))
    return stored.unionByName(copied).withColumn("reason", fault())


def best_rows(judged: DataFrame) -> DataFrame:
    """One good row per place and date: a stored one before a backup one, then the last in series order.

    A single partial aggregate, so repeated rows collapse before the shuffle.
    """
    order = F.struct((F.col("source") == "stored").alias("_stored"), *DOUBLE_COLUMNS, CATEGORY, "source")
    best = judged.where("reason IS NULL").groupBy(LOCATION, DATE).agg(F.max(order).alias("_best"))
    return best.select(LOCATION, DATE, "_best.*").select(*CLEAN_COLUMNS, "source")


__all__ = ["backup_in_stored_form", "best_rows", "fault", "judged_rows"]
