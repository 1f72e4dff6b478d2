"""Dashboard KPIs and the category mix, each one partial aggregate per key.

Means and sums work on exact integer hundredths of the stored two-decimal values, so results
do not depend on summation order or partitioning, and rounding half to even is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import date_label
from almanac.functions.numeric import hundredths, nan_to_null, rnd, round_ratio_half_even
from almanac.operators.keyed import join_on_keys
from almanac.operators.series import order_struct, range_marks
from almanac.schema import CATEGORY, DATE, LOCATION, RANGE, TMAX, TMIN, TOTAL

KPI_COLUMNS = (
    "peak_temp",
    "lowest_temp",
    "avg_precip",
    "avg_temp_range",
    "hot_days",
    "rainy_days",
    "mild_days",
    "first_date",
    "last_date",
    "span_label",
)


def _mean_parts(name: str, col: str) -> list[Column]:
    h = hundredths(col)
    return [F.sum(h).alias(f"_{name}_sum"), F.count(h).alias(f"_{name}_n")]


def _mean_value(name: str, digits: int) -> Column:
    """Exact mean of hundredths, rounded half to even at ``digits`` places (digits <= 2)."""
    scale = 10 ** (2 - digits)
    units = round_ratio_half_even(F.col(f"_{name}_sum"), F.col(f"_{name}_n") * F.lit(scale))
    return units.cast("double") / F.lit(float(10**digits)) + F.lit(0.0)


def extreme_aggs() -> list[Column]:
    return [
        rnd(F.max(nan_to_null(F.col(TMAX))), 1).alias("peak_temp"),
        rnd(F.min(nan_to_null(F.col(TMIN))), 1).alias("lowest_temp"),
    ]


def day_count_aggs() -> list[Column]:
    return [
        F.count_if(F.col(CATEGORY) == "Hot").alias("hot_days"),
        F.count_if(F.col(CATEGORY) == "Rainy").alias("rainy_days"),
        F.count_if(F.col(CATEGORY) == "Mild").alias("mild_days"),
    ]


def span_label(first: Column | str = "first_date", last: Column | str = "last_date") -> Column:
    """'MMM dd - MMM dd, yyyy' from the first and last date (the first year is not shown)."""
    return F.concat(date_label(first, "short"), F.lit(" - "), date_label(last, "year"))


def kpi_extremes(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: highest maximum and lowest minimum, one decimal; NaN counts as missing."""
    return df.groupBy(*keys).agg(*extreme_aggs())


def kpi_means(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: mean precipitation (2 decimals) and mean temperature swing (1 decimal)."""
    agg = df.groupBy(*keys).agg(*_mean_parts("precip", TOTAL), *_mean_parts("range", RANGE))
    return agg.select(
        *keys,
        _mean_value("precip", 2).alias("avg_precip"),
        _mean_value("range", 1).alias("avg_temp_range"),
    )


def kpi_day_counts(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: stored Hot, Rainy and Mild days (there is no Freezing count)."""
    return df.groupBy(*keys).agg(*day_count_aggs())


def date_span(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: first and last date and the span label."""
    agg = df.groupBy(*keys).agg(F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"))
    return agg.withColumn("span_label", span_label())


def kpi_summary(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Every KPI card per key from one aggregate over one scan."""
    agg = df.groupBy(*keys).agg(
        *extreme_aggs(),
        *_mean_parts("precip", TOTAL),
        *_mean_parts("range", RANGE),
        *day_count_aggs(),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    return agg.select(
        *keys,
        "peak_temp",
        "lowest_temp",
        _mean_value("precip", 2).alias("avg_precip"),
        _mean_value("range", 1).alias("avg_temp_range"),
        "hot_days",
        "rainy_days",
        "mild_days",
        "first_date",
        "last_date",
        span_label().alias("span_label"),
    )


def monthly_climate_summary(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key and calendar month: stored days, KPI cards and days per category.

    One partial aggregate over (key, month); months compare a long history at a glance.
    """
    month = F.trunc(F.col(DATE), "month").alias("month")
    agg = df.groupBy(*keys, month).agg(
        F.count(F.lit(1)).alias("days"),
        *extreme_aggs(),
        *_mean_parts("precip", TOTAL),
        *_mean_parts("range", RANGE),
        *day_count_aggs(),
        F.count_if(F.col(CATEGORY) == "Freezing").alias("freezing_days"),
    )
    return agg.select(
        *keys,
        "month",
        "days",
        "peak_temp",
        "lowest_temp",
        _mean_value("precip", 2).alias("avg_precip"),
        _mean_value("range", 1).alias("avg_temp_range"),
        "hot_days",
        "rainy_days",
        "mild_days",
        "freezing_days",
    )


def category_mix(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key and stored category: days, share of the key's days and rank (most days first)."""
    counts = df.groupBy(*keys, CATEGORY).agg(F.count(F.lit(1)).alias("days"))
    per_key = Window.partitionBy(*keys)
    ranked = Window.partitionBy(*keys).orderBy(F.col("days").desc(), F.col(CATEGORY).asc_nulls_first())
    total = F.sum("days").over(per_key)
    return counts.select(
        *keys,
        CATEGORY,
        "days",
        (F.col("days") / total).alias("share"),
        total.cast("long").alias("total_days"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def dashboard_overview(df: DataFrame, as_of, keys=(LOCATION,)) -> DataFrame:
    """Per key: the KPI cards, span label, today's category and the slider's three dates.

    KPIs and today's category share one aggregate; the slider marks need series positions.
    """
    today = F.col(DATE) == F.lit(as_of).cast("date")
    picked = F.min_by(F.when(today, F.col(CATEGORY)), F.when(today, order_struct()))
    agg = df.groupBy(*keys).agg(
        *extreme_aggs(),
        *_mean_parts("precip", TOTAL),
        *day_count_aggs(),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
        picked.alias("_picked"),
        F.count_if(today).alias("_hits"),
    )
    marks = range_marks(df, keys).select(
        *keys,
        F.col("first_date").alias("mark_first"),
        F.col("middle_date").alias("mark_middle"),
        F.col("last_date").alias("mark_last"),
    )
    cards = agg.select(
        *keys,
        "peak_temp",
        "lowest_temp",
        _mean_value("precip", 2).alias("avg_precip"),
        "hot_days",
        "rainy_days",
        "mild_days",
        span_label().alias("span_label"),
        F.when(F.col("_hits") > 0, F.col("_picked")).otherwise(F.lit("Mild")).alias("today_category"),
    )
    return join_on_keys(cards, marks, keys, "left")


__all__ = [
    "KPI_COLUMNS",
    "dashboard_overview",
    "category_mix",
    "date_span",
    "kpi_day_counts",
    "kpi_extremes",
    "kpi_means",
    "kpi_summary",
    "monthly_climate_summary",
    "span_label",
]
