"""Chart datasets: the table behind each dashboard chart, from a ``filtered_view``.

The view carries each row's ``position`` in the full series; the datasets keep it as the
row identity.  The donut chart's table is ``metrics.category_mix``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import date_label, epoch_ms, iso_week, weekday
from almanac.schema import CATEGORY, DATE, LOCATION, PROB, RANGE, TMAX, TMIN, TOTAL


def temperature_series(view: DataFrame, as_of, keys=(LOCATION,)) -> DataFrame:
    """Per viewed row: date, max, min, whether it is ``as_of`` and its epoch milliseconds."""
    today = F.lit(as_of).cast("date")
    return view.select(
        *keys, "position", DATE, TMAX, TMIN,
        F.coalesce(F.col(DATE) == today, F.lit(False)).alias("is_today"),
        epoch_ms(DATE).alias("epoch_ms"),
    )


def temperature_band(view: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Outline of the max-min band: maxima forward (seq p), then minima backward (2n-1-p)."""
    p = F.row_number().over(Window.partitionBy(*keys).orderBy("position")) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    numbered = view.select(*keys, DATE, TMAX, TMIN, p.alias("_p"), n.alias("_n"))
    points = F.array(
        F.struct(F.col("_p").alias("seq"), F.col(DATE).alias(DATE), F.col(TMAX).alias("value")),
        F.struct((F.col("_n") * 2 - 1 - F.col("_p")).alias("seq"), F.col(DATE).alias(DATE), F.col(TMIN).alias("value")),
    )
    out = numbered.select(*keys, F.inline(points))
    return out.select(*keys, F.col("seq").cast("int").alias("seq"), DATE, "value")


def precipitation_series(view: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per viewed row: date, total and ``wet`` (total above 0; NULL is dry)."""
    wet = F.coalesce(F.col(TOTAL) > 0, F.lit(False))
    return view.select(*keys, "position", DATE, TOTAL, wet.alias("wet"))


def temp_vs_precipitation(view: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Scatter data: max against probability, labelled 'MMM dd - Category'."""
    label = F.concat(date_label(DATE), F.lit(" - "), F.col(CATEGORY))
    return view.select(*keys, "position", TMAX, PROB, CATEGORY, label.alias("label"))


def swing_calendar(view: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Swing bars: date, max, min, stored swing, ISO week as text and short weekday."""
    return view.select(
        *keys, "position", DATE, TMAX, TMIN, RANGE,
        iso_week(DATE).alias("week"), weekday(DATE).alias("weekday"),
    )


__all__ = [
    "precipitation_series",
    "swing_calendar",
    "temp_vs_precipitation",
    "temperature_band",
    "temperature_series",
]
