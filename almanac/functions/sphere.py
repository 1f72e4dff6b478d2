"""Which of many points on the Earth lie near each other.

Points are dealt to tiles of close points.  Where two tiles are clearly near or clearly far, one
comparison settles all of their points, so only points of the tiles in between are compared.
"""

from __future__ import annotations

import math

import numpy as np

EARTH_RADIUS_KM = 6371.0
#: Points in a tile.
TILE = 64
#: Angles and cosines within these of a bound may be rounding errors.
ANGLE_ERROR, COSINE_ERROR = 1e-7, 1e-12


def distance_km(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Great-circle distance by the haversine formula."""
    h = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(
        np.radians(lon2 - lon1) / 2
    ) ** 2
    return np.arcsin(np.sqrt(np.minimum(h, 1.0))) * (2 * EARTH_RADIUS_KM)


def _angle(cosine: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1.0, 1.0))


class Tiles:
    """Points in runs of up to ``size`` close ones: slabs of latitude, cut by longitude.

    ``order`` lists the points run by run; ``centre`` and ``radius`` (an angle) are a circle around
    each run.
    """

    def __init__(self, lat: np.ndarray, lon: np.ndarray, size: int = TILE):
        n = len(lat)
        wide = (np.ptp(lon) + 1) / (np.ptp(lat) + 1)
        slab = np.empty(n, dtype=np.int64)
        slab[np.argsort(lat, kind="stable")] = np.arange(n) // (size * max(1, round(math.sqrt(wide * n / size))))
        self.size, self.order, self.starts = size, np.lexsort((lon, slab)), np.arange(0, n, size)
        self.lengths = np.diff(self.starts, append=n)
        a, o = np.radians(lat[self.order]), np.radians(lon[self.order])
        self.points = np.stack((np.cos(a) * np.cos(o), np.cos(a) * np.sin(o), np.sin(a)), axis=1)
        middle = np.add.reduceat(self.points, self.starts)
        length = np.linalg.norm(middle, axis=1, keepdims=True)
        self.centre = np.where(length > 1e-6, middle / np.maximum(length, 1e-6), self.points[self.starts])
        cosine = (self.points * np.repeat(self.centre, self.lengths, axis=0)).sum(axis=1)
        self.radius = _angle(np.minimum.reduceat(cosine, self.starts))

    def bounds(self, centre: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Per tile, the least and greatest angle that its points can be from those of a circle."""
        apart, slack = _angle(self.centre @ centre), self.radius + radius + ANGLE_ERROR
        return apart - slack, apart + slack

    def members(self, chosen: np.ndarray) -> np.ndarray:
        """Positions in ``order`` of the points of the chosen tiles."""
        found = (self.starts[chosen][:, None] + np.arange(self.size)).ravel()
        return found[found < len(self.order)]


def sums_around(lat: np.ndarray, lon: np.ndarray, values: np.ndarray, radius_km: float) -> tuple[np.ndarray, np.ndarray]:
    """Per point, the number of other points within the radius and the sum of their values."""
    tiles = Tiles(lat, lon)
    lat, lon, values = lat[tiles.order], lon[tiles.order], values[tiles.order]
    tile_sums = np.add.reduceat(values, tiles.starts)
    reach = min(radius_km / EARTH_RADIUS_KM, math.pi)
    cosine = math.cos(reach)
    counts, sums = np.empty(len(lat), dtype=np.int64), np.empty(len(lat))
    for i, start in enumerate(tiles.starts):
        own = np.arange(start, start + tiles.lengths[i])
        least, most = tiles.bounds(tiles.centre[i], tiles.radius[i])
        whole = most < reach
        whole[i] = False  # a point is not its own neighbour
        edge = (least <= reach) & ~whole
        near = tiles.members(edge)
        cosines = tiles.points[own] @ tiles.points[near].T
        within = cosines > cosine + COSINE_ERROR
        unsure = (cosines >= cosine - COSINE_ERROR) & ~within
        if unsure.any():
            a, b = np.nonzero(unsure)
            within[a, b] = distance_km(lat[own[a]], lon[own[a]], lat[near[b]], lon[near[b]]) <= radius_km
        within[np.arange(len(own)), np.searchsorted(near, own)] = False
        counts[tiles.order[own]] = np.count_nonzero(within, axis=1) + tiles.lengths[whole].sum()
        sums[tiles.order[own]] = np.where(within, values[near], 0.0).sum(axis=1) + tile_sums[whole].sum()
    return counts, sums


def nearest_elsewhere(
    lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray, radius_km: float
) -> tuple[np.ndarray, np.ndarray]:
    """Per point, which target is nearest, and its distance; infinite if none is within the radius.

    Targets at the point's own coordinates do not count; of equally near ones the first does.
    """
    nearest, distance = np.zeros(len(lat), dtype=np.int64), np.full(len(lat), np.inf)
    if not len(lat) or not len(to_lat):
        return nearest, distance
    # One target for each pair of coordinates: so a tile of two or more has one elsewhere for any point.
    by_place = np.lexsort((to_lon, to_lat))
    first = np.ones(len(by_place), dtype=bool)
    first[1:] = (np.diff(to_lat[by_place]) != 0) | (np.diff(to_lon[by_place]) != 0)
    kept = np.sort(by_place[first])
    tiles, targets = Tiles(lat, lon, TILE // 2), Tiles(to_lat[kept], to_lon[kept], TILE // 4)
    reach = radius_km / EARTH_RADIUS_KM + ANGLE_ERROR
    for i, start in enumerate(tiles.starts):
        least, most = targets.bounds(tiles.centre[i], tiles.radius[i])
        bound = most[targets.lengths > 1].min(initial=reach)
        near = kept[np.sort(targets.order[targets.members(least <= bound)])]
        if not len(near):
            continue
        own = tiles.order[start:start + tiles.lengths[i]]
        a, o = lat[own][:, None], lon[own][:, None]
        apart = np.where((a == to_lat[near]) & (o == to_lon[near]), np.inf, distance_km(a, o, to_lat[near], to_lon[near]))
        best = apart.argmin(axis=1)
        nearest[own], distance[own] = near[best], apart[np.arange(len(own)), best]
    distance[distance > radius_km] = np.inf
    return nearest, distance
