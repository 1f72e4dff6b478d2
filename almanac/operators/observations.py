"""What fetches observed, against what earlier fetches forecast.

A fetch also covers past days.  Two days after a date that day is over in every time zone, so a
fetch that lands then or later observes the date; one that lands before it forecasts the date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import utc_date
from almanac.operators.cleaning import add_derived, coerce_measures, round_measures
from almanac.operators.payloads import explode_daily
from almanac.schema import (
    CATEGORY, CLEAN_COLUMNS, DATE, DOUBLE_COLUMNS, FETCH_KEYS, FETCH_ORDER, LOCATION, MEASURES, PROB, TMAX, TMIN, TOTAL,
)

DAYS_UNTIL_OBSERVED = 2


def _days_ahead() -> Column:
    return F.datediff(F.col(DATE), utc_date("fetched_at"))


def forecast_pairs(raw: DataFrame) -> DataFrame:
    """What each fetch forecast for a date, beside what was observed later as ``seen_<measure>``.

    Of several values that a fetch has for a date the greatest counts; the observed value is the
    latest fetch's that has one.
    """
    typed = coerce_measures(raw).withColumn("days_ahead", _days_ahead())
    latest = {
        m: F.max(F.when(F.col(m).isNotNull(), F.struct("fetched_at", "batch_id", m)))[m].alias(f"seen_{m}")
        for m in (TMAX, TMIN, TOTAL)
    }
    observed = typed.where(F.col("days_ahead") <= -DAYS_UNTIL_OBSERVED).groupBy(LOCATION, DATE).agg(*latest.values())
    forecast = typed.where("days_ahead >= 1").groupBy(*FETCH_KEYS, DATE, "days_ahead").agg(
        *[F.max(m).alias(m) for m in (TMAX, TMIN, PROB)]
    )
    return forecast.join(observed, [LOCATION, DATE])


def forecast_skill(raw: DataFrame) -> DataFrame:
    """Per place and days ahead: pairs of forecast and observed maximum, and the mean errors.

    error_max and error_min are mean absolute differences; rain_score is the mean squared difference
    between the rain probability and whether it rained.
    """
    rained = F.when(F.col(f"seen_{TOTAL}") > 0, 1.0).when(F.col(f"seen_{TOTAL}").isNotNull(), 0.0)
    error_max = F.abs(F.col(TMAX) - F.col(f"seen_{TMAX}"))
    return (
        forecast_pairs(raw)
        .groupBy(LOCATION, "days_ahead")
        .agg(
            F.count(error_max).alias("forecasts"),
            F.avg(error_max).alias("error_max"),
            F.avg(F.abs(F.col(TMIN) - F.col(f"seen_{TMIN}"))).alias("error_min"),
            F.avg(F.pow(F.col(PROB) / 100 - rained, 2)).alias("rain_score"),
        )
        .where("forecasts > 0")
    )


def newest_forecasts(payloads: DataFrame) -> DataFrame:
    """Each place's newest landed forecast of every date after its last good landing.

    A forecast needs both temperatures.  ``days_ahead`` counts from the day that forecast landed.
    """
    landed = utc_date("fetched_at")
    typed = coerce_measures(explode_daily(payloads, carry=FETCH_ORDER[:1], keep_empty=True))
    # Days that were over at landing only tell when that was, so they collapse to one row.
    coming = typed.withColumn(DATE, F.when(F.col(DATE) > landed, F.col(DATE)))
    values = coming.groupBy(LOCATION, DATE, *FETCH_ORDER).agg(F.max(TMAX).alias(TMAX), F.max(TMIN).alias(TMIN))
    complete = F.col(DATE).isNotNull() & F.col(TMAX).isNotNull() & F.col(TMIN).isNotNull()
    newest = values.groupBy(LOCATION, DATE).agg(
        F.max(F.when(complete, F.struct(*FETCH_ORDER, TMAX, TMIN))).alias("_new"), F.max(landed).alias("_landed")
    )
    last_day = F.max("_landed").over(Window.partitionBy(LOCATION))
    return newest.withColumn("_last", last_day).where(F.col("_new").isNotNull() & (F.col(DATE) > F.col("_last"))).select(
        LOCATION, DATE, F.datediff(DATE, utc_date("_new.fetched_at")).alias("days_ahead"), f"_new.{TMAX}", f"_new.{TMIN}"
    )


def correct_forecasts(raw: DataFrame, payloads: DataFrame) -> DataFrame:
    """The newest forecasts, less the mean error of the place's past forecasts as many days ahead.

    Without past forecasts to compare, a forecast stays as it is.
    """
    bias = forecast_pairs(raw).groupBy(LOCATION, "days_ahead").agg(
        *[F.avg(F.col(m) - F.col(f"seen_{m}")).alias(f"bias_{m}") for m in (TMAX, TMIN)]
    )
    columns = []
    for m, name in ((TMAX, "max"), (TMIN, "min")):
        corrected = F.col(m) - F.coalesce(f"bias_{m}", F.lit(0.0))
        columns += [F.col(m).alias(f"forecast_{name}"), corrected.alias(f"corrected_{name}")]
    return newest_forecasts(payloads).join(bias, [LOCATION, "days_ahead"], "left").select(LOCATION, DATE, "days_ahead", *columns)


def latest_observations(raw: DataFrame) -> DataFrame:
    """One clean row per place and date: the last complete observation, nothing filled in."""
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    seen = coerce_measures(raw).where((_days_ahead() <= -DAYS_UNTIL_OBSERVED) & complete)
    clean = add_derived(round_measures(seen))
    last = F.max(F.struct("fetched_at", "batch_id", *DOUBLE_COLUMNS, CATEGORY)).alias("_last")
    return clean.groupBy(LOCATION, DATE).agg(last).select(LOCATION, DATE, "_last.*").select(*CLEAN_COLUMNS)


def settle_observations(weather: DataFrame, raw: DataFrame) -> DataFrame:
    """The stored rows, those of observed dates replaced by the observation.

    ``source`` tells observed rows from stored ones.  Observed dates that were not stored are added.
    """
    observed = latest_observations(raw)
    untouched = weather.select(*CLEAN_COLUMNS).join(observed.select(LOCATION, DATE), [LOCATION, DATE], "left_anti")
    return untouched.select(*CLEAN_COLUMNS, F.lit("stored").alias("source")).unionByName(
        observed.withColumn("source", F.lit("observed"))
    )


__all__ = [
    "correct_forecasts", "forecast_pairs", "forecast_skill", "latest_observations", "newest_forecasts", "settle_observations",
]
