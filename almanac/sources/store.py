"""The stored weather table as a month-partitioned Parquet folder, and loads into it.

Layout: ``<store>/forecast_month=YYYY-MM/part-*.parquet``.  Loads append; stored rows are
never rewritten.  Writes go through a rebalance so adaptive execution sizes files evenly and
splits a hot month across tasks, and an append first reads only the stored months the batch
touches (partition pruning) plus row groups in its date range (Parquet statistics).

A load computes its batch once, into its journal folder, and learns its date range on the way.  The
rows to append are written there too before the store is touched.  The append then reads only the
journal, so a retried task never sees the load's own output, and a load that broke off while its
files were being committed can be finished from there.

Loads whose fetches may arrive in any order store each row's fetch with it.  When an earlier fetch
turns up for a date, its rows are appended and the later fetch is listed under ``<store>/_replaced``,
which every read of the store honours.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almanac.operators.loads import LOAD_KEYS, rows_that_win, rows_to_append
from almanac.schema import CLEAN_COLUMNS, DATE, FETCH_ORDER, LOCATION
from almanac.session import names_in, remove_folder, scratch_path
from almanac.sources.tables import REPLACED, open_table, scan_table, stored_table

log = logging.getLogger(__name__)

MONTH = "forecast_month"


def _opened(spark: SparkSession, path: str, fetches: bool = False) -> DataFrame | None:
    """The table at ``path``, empty or not; None when there is none.

    Only a missing path counts as absent: taking an unreadable table for an absent one would make
    a load append everything again.
    """
    try:
        return open_table(spark, path, fetches=fetches)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def store_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``, empty or not; an unreadable one raises."""
    return _opened(spark, path) is not None


def stored_keys(spark: SparkSession, path: str) -> DataFrame:
    """Location and date of every stored row; none while the store is absent."""
    if store_exists(spark, path):
        return scan_table(spark, path, keys_only=True)
    return spark.createDataFrame([], f"{LOCATION} long, {DATE} date")


def write_rows(df: DataFrame, path: str, mode: str = "append", extra: tuple[str, ...] = ()) -> None:
    """Write clean rows into the store, partitioned by month, with evenly sized files.

    ``extra`` names further columns to store.
    """
    columns = [c for c in (*CLEAN_COLUMNS, *extra) if c in df.columns]
    (
        df.select(*columns).withColumn(MONTH, F.date_format(DATE, "yyyy-MM"))
        .hint("rebalance", MONTH)
        .write.mode(mode)
        .partitionBy(MONTH)
        .parquet(path)
    )


def initial_load(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Create the store from a first batch, writing every row (copies included).

    Raises if a table already exists at ``path``: later batches go through ``incremental_load``.
    """
    if store_exists(spark, path):
        raise FileExistsError(f"a table already exists at {path}; use incremental_load")
    write_rows(batch, path, mode="errorifexists")
    return stored_table(spark, path)


def _stored_between(
    spark: SparkSession, path: str, first: dt.date | None, last: dt.date | None, fetches: bool
) -> DataFrame | None:
    """The stored rows of these dates, with all columns; None when there is no store.

    Only the folders of these months are listed and read.
    """
    months = sorted(name for name in names_in(spark, path) or [] if name.startswith(f"{MONTH}="))
    if not months:  # flat, empty or absent
        stored = _opened(spark, path, fetches)
    else:
        near = [m for m in months if first and f"{first:%Y-%m}" <= m.partition("=")[2] <= f"{last:%Y-%m}"]
        # Without a month in range, one still tells the columns.
        stored = open_table(spark, path, [f"{path}/{m}" for m in near or months[:1]], fetches)
    if stored is None:
        return None
    return stored.where(F.col(DATE).between(F.lit(first).cast("date"), F.lit(last).cast("date")))


@dataclass
class Staged:
    """Rows on the shared folder, with what a load has to know of them before it reads them."""

    rows: DataFrame
    first: dt.date | None
    last: dt.date | None
    count: int = -1


def _stage(rows: DataFrame, path: str) -> Staged:
    seen = Observation()
    found = rows.observe(seen, F.min(DATE).alias("first"), F.max(DATE).alias("last"), F.count("*").alias("count"))
    found.write.mode("overwrite").parquet(path)
    return Staged(rows.sparkSession.read.schema(rows.schema).parquet(path), **({"first": None, "last": None, "count": 0} | seen.get))


@dataclass
class LoadResult:
    """What a load did: the appended rows and the stored row count after it."""

    appended: DataFrame
    inserted: int
    total: int


def incremental_load(
    spark: SparkSession,
    batch: DataFrame | Staged,
    path: str,
    order=("fetched_at", "batch_id"),
    recount: bool = True,
    journal: str | None = None,
    any_order: bool = False,
) -> LoadResult:
    """Append the batch rows whose (location, date) the store lacks, earliest fetch only.

    ``batch`` carries the clean columns plus the ``order`` columns; it is written down first unless
    it is ``Staged`` already.  Writes nothing when no row is new, so running the same batch again
    appends nothing.  A missing store is created.  ``recount`` recounts the stored rows afterwards
    (``total``; -1 when skipped).

    ``journal`` names the load (default: a new folder under the shared work folder).  Running a
    load again under the same journal appends exactly those of its rows that the store still
    lacks, every copy of a repeated date included.

    With ``any_order`` a fetch also replaces the rows that a later fetch has stored by such a load,
    so the table does not depend on the order of loads.  ``order`` must then be ``FETCH_ORDER``.
    """
    if any_order and tuple(order) != FETCH_ORDER:
        raise ValueError(f"loads in any order compare {', '.join(FETCH_ORDER)}")
    extra = FETCH_ORDER if any_order else ()
    resumed = journal is not None and _is_planned(spark, journal)
    folder = journal or scratch_path(spark, "load")
    if resumed:
        rows = spark.read.parquet(f"{folder}/rows")
        planned = Staged(rows, *rows.agg(F.min(DATE), F.max(DATE), F.count("*")).first())
        stored = _stored_between(spark, path, planned.first, planned.last, any_order)
    else:
        staged = batch if isinstance(batch, Staged) else _stage(batch, f"{folder}/batch")
        stored = _stored_between(spark, path, staged.first, staged.last, any_order)
        existing = staged.rows.limit(0) if stored is None else stored
        wanted = rows_that_win if any_order else rows_to_append
        planned = _stage(wanted(staged.rows, existing, order), f"{folder}/rows")
        if staged is not batch:
            remove_folder(spark, f"{folder}/batch")
        if journal:
            spark.range(1).write.mode("overwrite").parquet(f"{folder}/planned")
    appended, inserted = planned.rows, planned.count
    if inserted or stored is None:
        # An older table keeps its columns.
        columns = [c for c in CLEAN_COLUMNS if stored is None or c in stored.columns] + list(extra)
        rows = appended.select(*columns)
        if resumed and stored is not None:
            rows = rows.exceptAll(stored.select(*columns))
        write_rows(rows, path, extra=extra)
        if any_order:
            _retire(appended, path)
    else:
        log.info("no new rows for %s; nothing written", path)
    total = -1
    if recount:
        total = scan_table(spark, path, keys_only=True).count()
    return LoadResult(appended, inserted, total)


def _retire(appended: DataFrame, path: str) -> None:
    """List the later fetches whose rows ``appended`` replaces."""
    replaced = appended.where("replaces IS NOT NULL").select(*LOAD_KEYS, "replaces.*").distinct()
    if not replaced.isEmpty():
        replaced.write.mode("append").parquet(f"{path}/{REPLACED}")


def _is_planned(spark: SparkSession, journal: str) -> bool:
    """Whether the journal's rows are complete: its one-row mark is written after them."""
    mark = _opened(spark, f"{journal}/planned")
    return mark is not None and not mark.isEmpty()


__all__ = ["LoadResult", "MONTH", "Staged", "incremental_load", "initial_load", "store_exists", "stored_keys", "write_rows"]
