"""Each location's days as an ordered series, and the operators that use row positions.

Row order within a key: forecast_date, then max, min, probability, total, range and category,
ascending with NULL (and NaN) first.  Identical rows are interchangeable, so positions are
well defined even with repeated rows.

Scale design.  Positions need every row of a key in order, which a plain window would put in
one task per key.  Here identical rows are first collapsed into one row with a ``copies`` count
(a partial aggregate, so a large group of copies shrinks before the shuffle), the window runs
over distinct rows only, and rows are re-expanded at the end; very large copy groups are
re-expanded in chunks spread over tasks.  Distinct rows per key are bounded by its dates and
revisions, not by how often a row was stored.

When only the first positions are wanted (a slice with a bounded end, the first N matches),
a ``row_number() <= N`` filter is used instead: Spark plans it as a per-partition group limit
before the shuffle, so no key ever ships more than N rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.dates import date_label
from almanac.functions.numeric import nan_to_null
from almanac.schema import CATEGORY, CLEAN_COLUMNS, DATE, DOUBLE_COLUMNS, LOCATION

# Positions made from one array when copies of a row are expanded again.
EXPAND_CHUNK = 1 << 12


def _c(name: str) -> Column:
    return F.col(name)


def order_columns() -> list[Column]:
    """Sort expressions of the series order (NULL first, NaN with NULL, then NaN after NULL)."""
    cols = [_c(DATE).asc_nulls_first()]
    for name in DOUBLE_COLUMNS:
        cols.append(nan_to_null(_c(name)).asc_nulls_first())
        cols.append(F.isnan(_c(name)).asc())
    cols.append(_c(CATEGORY).asc_nulls_first())
    return cols


def order_struct() -> Column:
    """The series order after the date as a comparable struct, for ``min_by``/``max_by``.

    Struct comparison puts NULL fields first, matching ``order_columns``.
    """
    fields = []
    for name in DOUBLE_COLUMNS:
        fields.append(nan_to_null(_c(name)).alias(name))
        fields.append(F.isnan(_c(name)).alias(f"{name}_nan"))
    fields.append(_c(CATEGORY).alias(CATEGORY))
    return F.struct(*fields)


def _window(keys) -> Window:
    return Window.partitionBy(*keys).orderBy(*order_columns())


def distinct_runs(df: DataFrame, keys=(LOCATION,), columns=CLEAN_COLUMNS) -> DataFrame:
    """Distinct rows with ``copies``, their first position ``start`` and the key's row count ``n``."""
    # Grouping normalises -0.0 to 0.0; keep the sign of zeros so rows come back unchanged.
    doubles = [c for c in columns if c in DOUBLE_COLUMNS]
    negative_zero = {c: f"_negz_{c}" for c in doubles}
    flags = [((F.col(c) == 0) & F.col(c).cast("string").startswith("-")).alias(f) for c, f in negative_zero.items()]
    grouped = df.groupBy(*columns, *flags).agg(F.count(F.lit(1)).alias("copies"))
    grouped = grouped.withColumns(
        {c: F.when(F.col(f), F.lit(-0.0)).otherwise(F.col(c)) for c, f in negative_zero.items()}
    ).drop(*negative_zero.values())
    w = _window(keys)
    before = F.sum("copies").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return grouped.withColumn("start", F.coalesce(before, F.lit(0)).cast("long")).withColumn(
        "n", F.sum("copies").over(Window.partitionBy(*keys)).cast("long")
    )


def _expand(runs: DataFrame, lo: Column, hi: Column, columns) -> DataFrame:
    """One row per position lo..hi of each distinct row.

    Positions are made in chunks, so that no row ever holds a long array.
    """
    spans = runs.select(*columns, lo.alias("_lo"), hi.alias("_hi")).where(F.col("_lo") <= F.col("_hi"))
    chunk = F.lit(EXPAND_CHUNK).cast("long")
    chunks = spans.select(*columns, "_hi", F.explode(F.sequence("_lo", "_hi", chunk)).alias("_from"))
    last = F.least(F.col("_hi"), F.col("_from") + EXPAND_CHUNK - 1)
    out = chunks.select(*columns, F.explode(F.sequence("_from", last)).alias("position"))
    return out.withColumn("position", F.col("position").cast("int"))


def ordered_series(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Every row with ``position``, its zero-based place in the key's series order."""
    columns = list(df.columns)
    runs = distinct_runs(df, keys, columns)
    return _expand(runs, F.col("start"), F.col("start") + F.col("copies") - 1, columns)


def slice_by_position(
    df: DataFrame, start: int = 0, end: int | None = None, keys=(LOCATION,)
) -> DataFrame:
    """Rows whose zero-based series position lies in start..end (both included; end=None: last)."""
    columns = list(df.columns)
    if end is not None:
        rn = F.row_number().over(_window(keys))
        limited = df.withColumn("_rn", rn).where(F.col("_rn") <= end + 1)
        return limited.where(F.col("_rn") >= start + 1).select(
            *columns, (F.col("_rn") - 1).cast("int").alias("position")
        )
    runs = distinct_runs(df, keys, columns)
    lo = F.greatest(F.col("start"), F.lit(start))
    last = F.col("start") + F.col("copies") - 1
    return _expand(runs, lo, last, columns)


def filter_category(df: DataFrame, category: str = "All") -> DataFrame:
    """Rows of one stored category (exact text); ``All`` keeps every row."""
    if category == "All":
        return df
    return df.where(F.col(CATEGORY) == F.lit(category))


def filtered_view(
    df: DataFrame, start: int = 0, end: int | None = None, category: str = "All", keys=(LOCATION,)
) -> DataFrame:
    """The chart view: slice by position first, then keep one category (positions stay)."""
    return filter_category(slice_by_position(df, start, end, keys), category)


def range_marks(df: DataFrame, keys=(LOCATION,)) -> DataFrame:
    """Per key: row count and the dates at positions 0, n div 2 and n - 1, with their labels."""
    dates = df.groupBy(*keys, DATE).agg(F.count(F.lit(1)).alias("copies"))
    in_order = Window.partitionBy(*keys).orderBy(F.col(DATE).asc_nulls_first())
    before = F.sum("copies").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = dates.withColumns({
        "start": F.coalesce(before, F.lit(0)).cast("long"),
        "n": F.sum("copies").over(Window.partitionBy(*keys)).cast("long"),
    })

    def at(pos: Column) -> Column:
        hit = (F.col("start") <= pos) & (pos < F.col("start") + F.col("copies"))
        return F.max(F.when(hit, F.col(DATE)))

    n = F.col("n")
    marks = runs.groupBy(*keys).agg(
        F.max("n").alias("rows"),
        at(F.lit(0)).alias("first_date"),
        at(F.floor(n / 2)).alias("middle_date"),
        at(n - 1).alias("last_date"),
    )
    labels = F.concat_ws(
        ", ", date_label("first_date"), date_label("middle_date"), date_label("last_date")
    )
    return marks.withColumn("labels", labels)


def today_category(df: DataFrame, as_of, default: str = "Mild", keys=(LOCATION,)) -> DataFrame:
    """Per key: the category of the first row dated ``as_of`` in series order, else ``default``."""
    today = F.col(DATE) == F.lit(as_of).cast("date")
    picked = F.min_by(F.when(today, F.col(CATEGORY)), F.when(today, order_struct()))
    agg = df.groupBy(*keys).agg(picked.alias("_picked"), F.count_if(today).alias("_hits"))
    has_row = F.col("_hits") > 0
    return agg.select(
        *keys,
        F.when(has_row, F.col("_picked")).otherwise(F.lit(default)).alias("category"),
        has_row.alias("has_row"),
    )


def first_n(df: DataFrame, n: int, order: list[Column], keys=(LOCATION,)) -> DataFrame:
    """The first ``n`` rows per key in ``order`` with their 1-based ``rank``.

    Planned as a per-partition group limit before the shuffle plus a final limit.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


__all__ = [
    "distinct_runs",
    "filter_category",
    "filtered_view",
    "first_n",
    "order_columns",
    "order_struct",
    "ordered_series",
    "range_marks",
    "slice_by_position",
    "today_category",
]
