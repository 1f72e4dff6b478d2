"""Upkeep of the stored history: places registered twice, and days that were never stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.cleaning import ISO_DATE
from almanac.operators.history import calendar_runs
from almanac.operators.payloads import explode_daily
from almanac.operators.repair import backup_in_stored_form, fault
from almanac.schema import CLEAN_COLUMNS, DATE, LOCATION


def shared_registrations(places: DataFrame) -> DataFrame:
    """Ids that share their coordinates with another id, and ``kept_id``, the one registered first.

    ``added_at`` is when each was registered.  Equal times are ordered by id.
    """
    point = ["latitude", "longitude"]
    known = places.select(LOCATION, "added_at", *point).dropna(subset=[LOCATION, *point])
    own = known.groupBy(LOCATION).agg(F.min(F.struct("added_at", *point)).alias("_own")).select(LOCATION, "_own.*")
    first = own.groupBy(*point).agg(
        F.min(F.struct("added_at", LOCATION))[LOCATION].alias("kept_id"), F.count("*").alias("ids")
    )
    return own.join(first.where("ids > 1"), point).select(LOCATION, "added_at", "kept_id")


def retired_places(places: DataFrame) -> DataFrame:
    """Each id that is given up when places are merged, with the id that replaces it."""
    shared = shared_registrations(places).where(F.col(LOCATION) != F.col("kept_id"))
    return shared.select(F.col(LOCATION).alias("retired_id"), F.col("kept_id").alias(LOCATION))


def merge_places(weather: DataFrame, places: DataFrame) -> DataFrame:
    """The stored rows with one id for each place; ``source_id`` is the id a row was stored under.

    Of the ids that have rows for a place's date, only the one registered first keeps them, all of
    them.  Only rows of places with several ids are grouped; all others pass as they are.
    """
    shared = shared_registrations(places)
    stored = weather.select(*CLEAN_COLUMNS)
    untouched = stored.join(shared, LOCATION, "left_anti").withColumn("source_id", F.col(LOCATION))
    several = stored.join(shared, LOCATION)
    first = several.groupBy("kept_id", DATE).agg(F.min(F.struct("added_at", LOCATION))[LOCATION].alias(LOCATION))
    moved = several.join(first, ["kept_id", DATE, LOCATION]).select(
        F.col("kept_id").alias(LOCATION), *CLEAN_COLUMNS[1:], F.col(LOCATION).alias("source_id")
    )
    return untouched.unionByName(moved)


#: Where a missing day can be had, best first.
GAP_SOURCES = ("landed", "backup", "request")


def missing_days(weather: DataFrame) -> DataFrame:
    """Dates between a place's first and last stored date that have no row."""
    following = F.lead(DATE).over(Window.partitionBy(LOCATION).orderBy(DATE))
    gaps = weather.select(LOCATION, DATE).distinct().withColumn("_next", following)
    between = F.sequence(F.date_add(DATE, 1), F.date_sub("_next", 1))
    return gaps.where(F.datediff("_next", DATE) > 1).select(LOCATION, F.explode(between).alias(DATE))


def backfill_plan(weather: DataFrame, raw: DataFrame, payloads: DataFrame, backup: DataFrame) -> DataFrame:
    """Runs of missing days with the best source that has them: landed, backup or request.

    Missing days and the days that each source has meet in one partial aggregate, so however often
    a day was fetched, it is shuffled about once.  A landed text that is no date offers no day.
    """
    iso = F.try_to_date("time", ISO_DATE).alias(DATE)
    good = backup_in_stored_form(backup).where(fault().isNull())
    offers = [raw.select(LOCATION, iso), explode_daily(payloads).select(LOCATION, iso), good.select(LOCATION, DATE)]
    days = missing_days(weather).select(LOCATION, DATE, F.lit(2).alias("rank"), F.lit(True).alias("missing"))
    for rank, offered in zip((0, 0, 1), offers, strict=True):
        days = days.unionByName(offered.select(LOCATION, DATE, F.lit(rank).alias("rank"), F.lit(False).alias("missing")))
    best = days.groupBy(LOCATION, DATE).agg(F.min("rank").alias("rank"), F.max("missing").alias("missing")).where("missing")
    source = F.get(F.array(*map(F.lit, GAP_SOURCES)), F.col("rank")).alias("source")
    return calendar_runs(best.select(LOCATION, DATE, source), "source").select(LOCATION, "start_date", "end_date", "days", "source")


__all__ = ["GAP_SOURCES", "backfill_plan", "merge_places", "missing_days", "retired_places", "shared_registrations"]
