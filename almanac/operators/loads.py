"""Which cleaned rows a load may append.

A stored (location, date) is never replaced.  Among the rows of a batch whose key is not
stored yet, only those of the earliest fetch carrying that key are appended, every copy
included; this is what applying the fetches one after another, in landing order, would do,
since fetches of different places never interact.

Both steps are keyed on (location, date): the anti-join and the earliest-fetch choice share
one hash partitioning, so a load shuffles the batch once and the stored keys once.  The
earliest fetch per key is a partial aggregate joined back, not a window, so a hot key is
split by adaptive skew-join handling instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numeric import nan_to_null
from almanac.schema import DATE, LOCATION, PROB, TMAX, TMIN, TOTAL

LOAD_KEYS = (LOCATION, DATE)


def stored_keys(existing: DataFrame, keys=LOAD_KEYS) -> DataFrame:
    """Distinct keys of the stored table (copies collapse in a partial aggregate)."""
    return existing.select(*keys).distinct()


def new_rows(batch: DataFrame, existing: DataFrame, keys=LOAD_KEYS) -> DataFrame:
    """Batch rows whose key is absent from ``existing``; every fetch and copy survives."""
    return batch.join(stored_keys(existing, keys), list(keys), "left_anti")


def earliest_fetch_rows(
    batch: DataFrame, order=("fetched_at", "batch_id"), keys=LOAD_KEYS
) -> DataFrame:
    """Per key, the rows of the earliest fetch by ``order`` (all its copies), others dropped."""
    rank = F.struct(*order)
    first = batch.groupBy(*keys).agg(F.min(rank).alias("_first"))
    joined = batch.join(first, list(keys), "inner")
    # ``_first`` is the key's minimum, so "<=" means "equal"; unlike "==" it is not turned into
    # a third join key, which would re-shuffle the batch on the struct.
    return joined.where(F.struct(*[F.col(c) for c in order]) <= F.col("_first")).select(*batch.columns)


def rows_to_append(
    batch: DataFrame, existing: DataFrame, order=("fetched_at", "batch_id"), keys=LOAD_KEYS
) -> DataFrame:
    """The rows an incremental load appends: unseen keys, earliest fetch only."""
    return earliest_fetch_rows(new_rows(batch, existing, keys), order, keys)


def rows_that_win(batch: DataFrame, existing: DataFrame, order, keys=LOAD_KEYS) -> DataFrame:
    """The rows that a load appends when fetches may arrive in any order.

    ``existing`` has the ``order`` columns too, null in rows that no fetch may replace.  Per key the
    batch's earliest fetch wins if the key is unseen or was stored by a later fetch; the column
    ``replaces`` then holds that fetch's order.
    """
    rank = F.struct(*order)
    stored = existing.groupBy(*keys).agg(
        F.min(rank).alias("_stored"), F.bool_or(F.col(order[0]).isNull()).alias("_fixed")
    )
    met = earliest_fetch_rows(batch, order, keys).join(stored, list(keys), "left")
    later = ~F.col("_fixed") & (rank < F.col("_stored"))
    return met.where(F.col("_fixed").isNull() | later).select(*batch.columns, F.col("_stored").alias("replaces"))


def forecast_revisions(batch: DataFrame, existing: DataFrame, keys=LOAD_KEYS) -> DataFrame:
    """Per stored (location, date) that fetches also carry: how far fetched values stray from it.

    ``fetches`` counts the distinct fetches carrying the key; ``max_change_*`` is the largest
    absolute difference between any fetched and any stored value of a measure (NaN and NULL
    ignored).  Each side is reduced to its least and greatest value per key first, since
    max |a - b| = max(max(a) - min(b), max(b) - min(a)): no row is paired with another.
    """
    measures = {"max": TMAX, "min": TMIN, "probability": PROB, "total": TOTAL}

    def bounds(df: DataFrame, side: str) -> list[Column]:
        out = []
        for name, col in measures.items():
            v = nan_to_null(F.col(col))
            out += [F.min(v).alias(f"{side}_lo_{name}"), F.max(v).alias(f"{side}_hi_{name}")]
        return out

    fetched = batch.groupBy(*keys).agg(
        F.count_distinct(F.col("batch_id"), F.col("fetched_at")).alias("fetches"), *bounds(batch, "f")
    )
    stored = existing.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_rows"), *bounds(existing, "s"))
    joined = fetched.join(stored, list(keys), "inner")
    changes = [
        F.greatest(
            F.col(f"f_hi_{n}") - F.col(f"s_lo_{n}"), F.col(f"s_hi_{n}") - F.col(f"f_lo_{n}")
        ).alias(f"max_change_{n}")
        for n in measures
    ]
    return joined.select(*keys, "fetches", "stored_rows", *changes)


__all__ = [
    "LOAD_KEYS", "earliest_fetch_rows", "forecast_revisions", "new_rows", "rows_that_win", "rows_to_append", "stored_keys",
]
