"""Cleaning raw readings into the seven-column clean table.

The steps run in a fixed order and the order matters: junk becomes missing, missing
precipitation becomes 0, a missing temperature takes the median of its fetch, the four
measures are rounded, and only then are the range and category derived from rounded values.

A fetch is the set of raw rows of one response (``FETCH_KEYS``).  Its medians come from an
aggregate, not a window: ``median`` keeps a value -> count map per group and merges partial
maps after the shuffle, so a fetch landed many times collapses to its distinct values before
any task sees it.  Rows that lack a temperature are joined to that result on the fetch keys, a join
that adaptive execution broadcasts when the measured side is small and splits when a key is hot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almanac.functions.numeric import nan_to_null, parse_measure, rnd
from almanac.operators.keyed import join_on_keys
from almanac.schema import (
    CATEGORY,
    CLEAN_COLUMNS,
    DATE,
    FETCH_KEYS,
    LOCATION,
    MEASURES,
    PROB,
    PROVIDER_NAMES,
    RANGE,
    TMAX,
    TMIN,
    TOTAL,
)

ISO_DATE = "yyyy-MM-dd"


@dataclass(frozen=True)
class CategoryRules:
    """Thresholds of the weather category; the first rule that matches wins."""

    rainy_probability: float = 60.0  # probability >= this is Rainy
    hot_max: float = 80.0  # else maximum >= this is Hot
    freezing_max: float = 32.0  # else maximum <= this is Freezing; otherwise Mild


DEFAULT_CATEGORIES = CategoryRules()


def parse_iso_date(c: Column) -> Column:
    """ISO text to DATE; a text that is not a calendar date fails the job, NULL passes."""
    parsed = F.try_to_date(c, ISO_DATE)
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not an ISO date: "), c))).otherwise(parsed)


def rename_columns(raw: DataFrame, mapping: dict[str, str] = PROVIDER_NAMES) -> DataFrame:
    """Provider field names to table column names (names absent from ``raw`` are skipped)."""
    return raw.withColumnsRenamed({k: v for k, v in mapping.items() if k in raw.columns})


def fill_constant(df: DataFrame, values: dict[str, float] | None = None) -> DataFrame:
    """Fill missing values with constants; by default precipitation total and probability with 0."""
    values = {TOTAL: 0.0, PROB: 0.0} if values is None else values
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def _typed_measure(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.NumericType):
        return nan_to_null(F.col(name).cast("double"))
    return parse_measure(F.col(name))


def coerce_measures(raw: DataFrame) -> DataFrame:
    """Rename provider columns to table names and type them.

    ``time`` becomes the DATE ``forecast_date``; the four measures become doubles, with junk
    text (``n/a``, ``NaN``, a Unicode minus, ...) missing.  Other columns (location, fetch
    keys) are kept in front.  Nothing is filled or rounded.
    """
    keep = [F.col(c) for c in raw.columns if c not in PROVIDER_NAMES]
    typed = [parse_iso_date(F.col("time")).alias(DATE)]
    for provider, name in PROVIDER_NAMES.items():
        if provider != "time":
            typed.append(_typed_measure(raw, provider).alias(name))
    out = raw.select(*keep, *typed)
    return out.select(*[c for c in out.columns if c not in MEASURES], *(TMAX, TMIN, PROB, TOTAL))


def fetch_medians(coerced: DataFrame, fetch_keys=FETCH_KEYS) -> DataFrame:
    """Exact median of the maximum and minimum per fetch (NULL when the fetch has none)."""
    return coerced.groupBy(*fetch_keys).agg(
        F.median(TMAX).alias("median_max"), F.median(TMIN).alias("median_min")
    )


def _fill(df: DataFrame, median_max: Column, median_min: Column) -> list[Column]:
    zero = F.lit(0.0)
    return [
        F.coalesce(F.col(TMAX), median_max).alias(TMAX),
        F.coalesce(F.col(TMIN), median_min).alias(TMIN),
        F.coalesce(F.col(PROB), zero).alias(PROB),
        F.coalesce(F.col(TOTAL), zero).alias(TOTAL),
    ]


def impute_measures(coerced: DataFrame, fetch_keys=FETCH_KEYS) -> DataFrame:
    """Missing precipitation becomes 0; a missing temperature its fetch's exact median.

    Present values are unchanged and nothing is rounded.  One row per input row.  Medians are
    computed for fetches that lack a temperature, and joined only to the rows that lack it: other
    fetches are dropped before the shuffle.
    """
    others = [F.col(c) for c in coerced.columns if c not in MEASURES]
    lacking = F.col(TMAX).isNull() | F.col(TMIN).isNull()
    complete = coerced.where(~lacking).select(*others, *_fill(coerced, F.col(TMAX), F.col(TMIN)))
    needed = coerced.where(lacking).select(*fetch_keys).distinct()
    medians = fetch_medians(coerced.join(needed, list(fetch_keys), "left_semi"), fetch_keys)
    joined = coerced.where(lacking).join(medians, list(fetch_keys), "left")
    return complete.unionByName(joined.select(*others, *_fill(joined, F.col("median_max"), F.col("median_min"))))


def impute_measures_approx(
    coerced: DataFrame, keys=(LOCATION,), accuracy: int = 10_000
) -> DataFrame:
    """Like ``impute_measures`` but fills temperatures with one approximate median per key.

    ``percentile_approx`` merges bounded sketches, so a key holding a large share of the rows
    costs no more memory than any other; its rank error is at most 1/accuracy of the count.  Only rows
    that lack a temperature are joined to the medians.
    """
    medians = coerced.groupBy(*keys).agg(
        F.percentile_approx(TMAX, 0.5, accuracy).alias("median_max"),
        F.percentile_approx(TMIN, 0.5, accuracy).alias("median_min"),
    )
    others = [F.col(c) for c in coerced.columns if c not in MEASURES]
    lacking = F.col(TMAX).isNull() | F.col(TMIN).isNull()
    complete = coerced.where(~lacking).select(*others, *_fill(coerced, F.col(TMAX), F.col(TMIN)))
    joined = join_on_keys(coerced.where(lacking), medians, keys, "left")
    return complete.unionByName(joined.select(*others, *_fill(joined, F.col("median_max"), F.col("median_min"))))


def round_measures(df: DataFrame, digits: int = 2) -> DataFrame:
    """Round the four measures half to even at ``digits`` places (the project rule)."""
    return df.withColumns({m: rnd(F.col(m), digits) for m in MEASURES})


def temp_range(tmax: Column | None = None, tmin: Column | None = None) -> Column:
    """Maximum minus minimum, rounded to two places; NULL if either is NULL; may be negative."""
    tmax = F.col(TMAX) if tmax is None else tmax
    tmin = F.col(TMIN) if tmin is None else tmin
    return rnd(tmax - tmin, 2)


def weather_category(rules: CategoryRules = DEFAULT_CATEGORIES) -> Column:
    """Rainy, Hot, Freezing or Mild from probability and maximum; NULL maximum is Mild."""
    prob, tmax = nan_to_null(F.col(PROB)), nan_to_null(F.col(TMAX))
    return (
        F.when(prob >= rules.rainy_probability, "Rainy")
        .when(tmax >= rules.hot_max, "Hot")
        .when(tmax <= rules.freezing_max, "Freezing")
        .otherwise("Mild")
    )


def add_temp_range(df: DataFrame) -> DataFrame:
    """Append ``temp_range`` (max - min, rounded to two places)."""
    return df.withColumn(RANGE, temp_range())


def add_weather_category(df: DataFrame, rules: CategoryRules = DEFAULT_CATEGORIES) -> DataFrame:
    """Append ``weather_category`` from probability and maximum."""
    return df.withColumn(CATEGORY, weather_category(rules))


def add_derived(df: DataFrame, rules: CategoryRules = DEFAULT_CATEGORIES) -> DataFrame:
    """Append ``temp_range`` and ``weather_category`` computed from the (rounded) measures."""
    return df.withColumn(RANGE, temp_range()).withColumn(CATEGORY, weather_category(rules))


def select_clean(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The clean columns in stored order (plus ``extra``); a missing one raises."""
    return df.select(*CLEAN_COLUMNS, *extra)


def clean_weather(
    raw: DataFrame,
    fetch_keys=FETCH_KEYS,
    keep: tuple[str, ...] = (),
    rules: CategoryRules = DEFAULT_CATEGORIES,
) -> DataFrame:
    """Raw text readings to the clean table: type, fill, round, derive, select.

    ``keep`` names input columns (e.g. ``batch_id``) carried after the clean columns.
    """
    coerced = coerce_measures(raw)
    filled = impute_measures(coerced, fetch_keys)
    return select_clean(add_derived(round_measures(filled), rules), keep)


def fetch_imputation_report(raw: DataFrame, fetch_keys=FETCH_KEYS) -> DataFrame:
    """Per fetch: rows, missing cells per measure, the fill medians and cells left unfilled.

    One aggregate over the fetch keys; no join back to the rows is needed.
    """
    coerced = coerce_measures(raw)
    missing = {m: F.count_if(F.col(m).isNull()) for m in MEASURES}
    agg = coerced.groupBy(*fetch_keys).agg(
        F.count(F.lit(1)).alias("rows"),
        missing[TMAX].alias("missing_max"),
        missing[TMIN].alias("missing_min"),
        missing[TOTAL].alias("missing_total"),
        missing[PROB].alias("missing_probability"),
        F.median(TMAX).alias("median_max"),
        F.median(TMIN).alias("median_min"),
    )
    unfilled = F.when(F.col("median_max").isNull(), F.col("missing_max")).otherwise(0) + F.when(
        F.col("median_min").isNull(), F.col("missing_min")
    ).otherwise(0)
    return agg.withColumn("unfilled", unfilled.cast("long"))


def remaining_nulls(clean: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: rows and the number of NULL cells left across all clean columns."""
    nulls = sum(
        (F.when(F.col(c).isNull(), 1).otherwise(0) for c in CLEAN_COLUMNS), F.lit(0)
    )
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(nulls).cast("long").alias("null_cells")
    )


__all__ = [
    "CategoryRules",
    "DEFAULT_CATEGORIES",
    "add_derived",
    "add_temp_range",
    "add_weather_category",
    "fill_constant",
    "rename_columns",
    "clean_weather",
    "coerce_measures",
    "fetch_imputation_report",
    "fetch_medians",
    "impute_measures",
    "impute_measures_approx",
    "parse_iso_date",
    "remaining_nulls",
    "round_measures",
    "select_clean",
    "temp_range",
    "weather_category",
]
