"""Each place's history compared with thresholds, with earlier years and with nearby places.

All work on calendar days: the rows stored for a place and date are reduced to one value first,
so repeated rows change nothing and shrink before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions import sphere
from almanac.functions.dates import years_before
from almanac.functions.numeric import nan_to_null
from almanac.operators.advice import DEFAULTS, Thresholds, outdoor_score
from almanac.schema import DATE, LOCATION, TMAX, TMIN, TOTAL

EARTH_RADIUS_KM = sphere.EARTH_RADIUS_KM
POINT = ("latitude", "longitude")


def daily_maxima(weather: DataFrame) -> DataFrame:
    """The greatest maximum temperature of each place and date that has one."""
    known = weather.select(LOCATION, DATE, nan_to_null(TMAX).alias(TMAX)).where(F.col(TMAX).isNotNull())
    return known.groupBy(LOCATION, DATE).agg(F.max(TMAX).alias(TMAX))


def calendar_runs(days: DataFrame, kind: str) -> DataFrame:
    """Runs of consecutive dates of one place and ``kind``, from distinct (place, date, kind) rows."""
    nth = F.row_number().over(Window.partitionBy(LOCATION, kind).orderBy(DATE))
    # Within a run of calendar days the date and its number grow alike.
    return days.withColumn("_run", F.date_sub(DATE, nth)).groupBy(LOCATION, kind, "_run").agg(
        F.min(DATE).alias("start_date"), F.max(DATE).alias("end_date"), F.count("*").cast("int").alias("days")
    )


def weather_spells(weather: DataFrame, min_days: int = 3, t: Thresholds = DEFAULTS) -> DataFrame:
    """Heat waves, frost periods and dry spells: runs of at least ``min_days`` matching calendar days.

    A day matches when any of its rows does; a missing value never matches, and a date that is not
    stored ends a spell.
    """
    kinds = F.array_compact(F.array(
        F.when(nan_to_null(TMAX) > t.heat_max, F.lit("heat")),
        F.when(nan_to_null(TMIN) < t.frost_min, F.lit("frost")),
        F.when(nan_to_null(TOTAL) <= 0, F.lit("dry")),
    ))
    days = weather.select(LOCATION, DATE, F.explode(kinds).alias("kind")).distinct()
    return calendar_runs(days, "kind").where(F.col("days") >= min_days).select(LOCATION, "kind", "start_date", "end_date", "days")


def seasonal_normals(weather: DataFrame, half_width: int = 7) -> DataFrame:
    """Each day's maximum beside the mean maximum around the same day of all earlier years.

    A place's days are sorted once; the days around a date of an earlier year are then a slice of them.
    29 February takes 28 February in years without one.
    """

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(DATE)
        days, high = rows[DATE].to_numpy().astype("datetime64[D]"), rows[TMAX].to_numpy()
        count, total = np.zeros(len(days), dtype=np.int64), np.zeros(len(days))
        for back in range((days[-1] - days[0]).astype(int) // 365 + 1, 0, -1):  # the oldest year first
            centre = years_before(days, back)
            first, end = np.searchsorted(days, centre - half_width), np.searchsorted(days, centre + half_width, side="right")
            # Sums of the slices alternate with those of what lies between them.
            sums = np.add.reduceat(np.append(high, 0.0), np.stack((first, end), axis=1).ravel())[::2]
            count += end - first
            total += np.where(end > first, sums, 0.0)
        mean = pa.array(total / np.maximum(count, 1), mask=count == 0)
        return rows.select([LOCATION, DATE, TMAX]).append_column("normal_max", mean).append_column("days", pa.array(count))

    return daily_maxima(weather).where(F.col(DATE).isNotNull()).groupBy(LOCATION).applyInArrow(
        compare, f"{LOCATION} long, {DATE} date, {TMAX} double, normal_max double, days long"
    )


#: Cells that the radius spans.  More of them leave fewer places to compare one by one.
CELLS_PER_RADIUS = 8


def _chord(radius_km: float) -> float:
    """Straight distance, on a unit sphere, of points that lie ``radius_km`` apart on the Earth."""
    return 2 * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2))


def in_cells(points: DataFrame, width: float) -> DataFrame:
    """Points (latitude, longitude) with their ``cell``: cubes of this width fill a unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return points.withColumn("cell", F.struct(*(F.floor(x / width).alias(c) for x, c in zip(place, "xyz"))))


def near_cells(cells: DataFrame, reach: int = CELLS_PER_RADIUS) -> DataFrame:
    """Pairs of cells (cell, near_cell) that may hold points within ``reach`` cell widths.

    ``least`` and ``most`` bound the squared distance of their points, in cell widths; ``whole`` tells
    that any two of them are within reach.  Cells first meet in blocks as wide as the
    reach, so only cells of touching blocks are paired, also across the 180th meridian and the poles.
    """
    block = [F.floor((F.col(f"cell.{c}")) / (reach + 1)).alias(c) for c in "xyz"]
    blocks = cells.select("cell", *block)
    near = cells.select(F.col("cell").alias("near_cell"), *block)
    for c in "xyz":
        near = near.withColumn(c, F.explode(F.array(F.col(c) - 1, F.col(c), F.col(c) + 1)))
    apart = [F.abs(F.col(f"cell.{c}") - F.col(f"near_cell.{c}")) for c in "xyz"]
    least = sum((F.pow(F.greatest(d - 1, F.lit(0)), 2) for d in apart), F.lit(0.0))
    most = sum((F.pow(d + 1, 2) for d in apart), F.lit(0.0))
    pairs = blocks.join(near, [*"xyz"]).select("cell", "near_cell", least.alias("least"), most.alias("most"))
    return pairs.where(F.col("least") <= reach**2).withColumn("whole", F.col("most") < reach**2)


def _located(places: DataFrame) -> DataFrame:
    """Location, latitude and longitude of the places that have coordinates."""
    known = [F.abs(c) < float("inf") for c in POINT]  # neither null nor NaN
    return places.select(LOCATION, *POINT).where(known[0] & known[1])


def neighbour_check(weather: DataFrame, places: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Each stored day's maximum beside the mean maximum of all other places within the radius.

    The places of one date are compared together.  Groups of places that lie wholly within the radius
    of others count as one sum; only those at its edge are compared one by one.  Days without
    a neighbour and places without coordinates are left out.
    """

    def compare(rows: pa.Table) -> pa.Table:
        n, total = sphere.sums_around(*(rows[c].to_numpy() for c in (*POINT, TMAX)), radius_km)
        mean = total / np.maximum(n, 1)
        found = rows.select([LOCATION, DATE, TMAX]).append_column("neighbours", pa.array(n))
        return found.append_column("neighbour_max", pa.array(mean)).filter(pa.array(n > 0))

    days = daily_maxima(weather).where(F.col(DATE).isNotNull()).join(_located(places), LOCATION)
    return days.groupBy(DATE).applyInArrow(
        compare, f"{LOCATION} long, {DATE} date, {TMAX} double, neighbours long, neighbour_max double"
    )


def better_weather_nearby(
    weather: DataFrame, places: DataFrame, radius_km: float = 500.0, poor_below: int = 40, good_from: int = 80
) -> DataFrame:
    """For each day too poor for outdoor visits, the nearest place within the radius with a very good one.

    A place's score of a date is its rows' least.  The places of one date are searched together; groups
    of places that are farther than the nearest good one can be are passed over.  Another
    registration at the same coordinates is not another place.
    """

    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(LOCATION)  # of equally near places the least id counts
        score = rows["score"].to_numpy()
        poor, good = rows.filter(pa.array(score < poor_below)), rows.filter(pa.array(score >= good_from))
        nearest, distance = sphere.nearest_elsewhere(*(side[c].to_numpy() for side in (poor, good) for c in POINT), radius_km)
        found, ids = np.flatnonzero(np.isfinite(distance)), poor[LOCATION].to_numpy()
        # One row for each place, also if it is registered at two spots.
        found = found[np.lexsort((nearest[found], distance[found], ids[found]))]
        found = found[np.unique(ids[found], return_index=True)[1]]
        near = good.take(pa.array(nearest[found]))
        return pa.table({
            **{c: poor[c].take(pa.array(found)) for c in (LOCATION, DATE, "score")},
            "nearby_id": near[LOCATION], "nearby_score": near["score"], "distance_km": distance[found],
        })

    scores = weather.where(F.col(DATE).isNotNull()).groupBy(LOCATION, DATE).agg(F.min(outdoor_score()).alias("score"))
    useful = scores.where((F.col("score") < poor_below) | (F.col("score") >= good_from))
    return useful.join(_located(places), LOCATION).groupBy(DATE).applyInArrow(
        search, f"{LOCATION} long, {DATE} date, score int, nearby_id long, nearby_score int, distance_km double"
    )


__all__ = ["better_weather_nearby", "calendar_runs", "daily_maxima", "in_cells", "near_cells", "neighbour_check", "seasonal_normals", "weather_spells"]
