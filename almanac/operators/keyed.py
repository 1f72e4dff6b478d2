"""Joining per-key results, including the single-series case with no key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_on_keys(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys``; with no keys both sides are one-row summaries of one series."""
    keys = list(keys)
    if keys:
        return left.join(right, keys, how)
    return left.join(right, how=how)
