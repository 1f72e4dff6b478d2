"""Tiled searches against comparing all pairs, on made-up points."""

from __future__ import annotations

import numpy as np
import pytest

from almanac.functions.sphere import Tiles, distance_km, nearest_elsewhere, sums_around


def network(n=1500, seed=3):
    """A dense region, one around a pole, one across the date line, and repeated points."""
    rng = np.random.default_rng(seed)
    lat = np.concatenate([rng.uniform(40, 50, n), rng.uniform(84, 90, n // 3), rng.uniform(-3, 3, n // 3)]).round(2)
    lon = np.concatenate([rng.uniform(0, 15, n), rng.uniform(-180, 180, n // 3), (rng.uniform(175, 185, n // 3) + 180) % 360 - 180]).round(2)
    return np.append(lat, lat[:50]), np.append(lon, lon[:50]), rng


@pytest.mark.parametrize("radius", [0.0, 500.0, 30_000.0])
def test_sums_equal_those_over_all_pairs(radius):
    lat, lon, rng = network()
    values = rng.integers(-50, 120, len(lat)).astype(float)
    values[:2] = [np.inf, 1e300]
    near = distance_km(lat[:, None], lon[:, None], lat, lon) <= radius
    np.fill_diagonal(near, False)
    counts, sums = sums_around(lat, lon, values, radius)
    assert (counts == near.sum(axis=1)).all()
    np.testing.assert_allclose(sums, np.where(near, values, 0.0).sum(axis=1))


def test_nearest_is_that_of_all_pairs():
    lat, lon, rng = network()
    targets = rng.random(len(lat)) < 0.3
    to_lat, to_lon = lat[targets], lon[targets]
    apart = distance_km(lat[:, None], lon[:, None], to_lat, to_lon)
    apart[(lat[:, None] == to_lat) & (lon[:, None] == to_lon)] = np.inf
    apart[apart > 40.0] = np.inf
    nearest, distance = nearest_elsewhere(lat, lon, to_lat, to_lon, 40.0)
    assert (distance == apart.min(axis=1)).all()
    found = np.isfinite(distance)
    assert 0 < found.sum() < len(lat) and (nearest[found] == apart.argmin(axis=1)[found]).all()


def test_most_near_tiles_of_a_dense_network_need_no_comparison():
    rng = np.random.default_rng(4)
    tiles = Tiles(rng.uniform(40, 50, 20_000), rng.uniform(0, 15, 20_000))
    least, most = tiles.bounds(tiles.centre[150], tiles.radius[150])
    assert (most < 500 / 6371).sum() > ((least <= 500 / 6371) & (most >= 500 / 6371)).sum()
