"""Reading landed tables and the stored weather table.

Tables are Parquet, one folder or file per table; reads use the declared schemas so a drifted
file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almanac.operators.cleaning import parse_iso_date
from almanac.schema import (
    CLEAN_COLUMNS,
    FETCH_SCHEMA,
    DATE,
    LOCATION,
    PROB,
    RANGE,
    TABLE_SCHEMAS,
)

log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Landed payloads with the declared schema.

    Bodies are parsed where they are read; ``spark.sql.files.maxPartitionBytes`` and the row
    groups of the landed files set how many tasks share that work.
    """
    return spark.read.schema(TABLE_SCHEMAS["forecast_payloads"]).parquet(path)


#: Under a store: the fetches whose rows an earlier fetch has replaced, by place and date.
REPLACED = "_replaced"


def open_table(spark: SparkSession, path: str, parts: list[str] | None = None, fetches: bool = False) -> DataFrame:
    """The stored table at ``path`` with every column it really has, its partition column included.

    ``parts`` limits the read to some partition folders.  ``fetches`` adds the fetch that each row
    came from, null where the load did not store it.  Rows that an earlier fetch has replaced are
    left out.  A column stored with another type than declared is an error.
    """
    declared = TABLE_SCHEMAS["weather_data"]

    def read(schema: StructType | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.option("basePath", path).parquet(*parts) if parts else reader.parquet(path)

    try:
        df = read()
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = read(declared)  # created, but no row was ever loaded
    changed = [f.name for f in declared if f.name in df.columns and df.schema[f.name].dataType != f.dataType]
    if changed:
        raise TypeError(f"columns of {path} are stored with other types than declared: {', '.join(changed)}")
    replaced = _replaced_fetches(spark, path)
    if replaced is None and not fetches:
        return df
    # The schema comes from one file, and not every load stores the fetch.
    wanted = StructType([*df.schema, *(f for f in FETCH_SCHEMA if f.name not in df.columns)])
    rows = read(wanted)
    if replaced is not None:
        rows = rows.join(replaced, [LOCATION, DATE, *FETCH_SCHEMA.names], "left_anti").select(rows.columns)
    return rows if fetches else rows.select(df.columns)


def _replaced_fetches(spark: SparkSession, path: str) -> DataFrame | None:
    """Place, date and fetch of rows that no longer count; None where no load has replaced any."""
    schema = StructType([f for f in TABLE_SCHEMAS["weather_data"] if f.name in (LOCATION, DATE)] + list(FETCH_SCHEMA))
    try:
        return spark.read.schema(schema).parquet(f"{path}/{REPLACED}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at ``path`` with those of the clean columns that it really has.

    Works for a flat Parquet table and for the month-partitioned store this library writes, also
    while that is still empty.
    """
    df = open_table(spark, path)
    return df.select(*[c for c in CLEAN_COLUMNS if c in df.columns])


def scan_table(spark: SparkSession, path: str, keys_only: bool = False) -> DataFrame:
    """The stored table at ``path`` in its eight clean columns (or only location and date)."""
    return stored_table(spark, path).select(*((LOCATION, DATE) if keys_only else CLEAN_COLUMNS))


def backup_as_clean(backup: DataFrame) -> DataFrame:
    """The older backup schema in clean columns: text date, integer probability, no range."""
    return backup.select(
        F.col(LOCATION).cast("long").alias(LOCATION),
        parse_iso_date(F.substring(F.col(DATE), 1, 10)).alias(DATE),
        "temperature_max",
        "temperature_min",
        F.col(PROB).cast("double").alias(PROB),
        "precipitation_total",
        F.lit(None).cast("double").alias(RANGE),
        "weather_category",
    )


def scan_with_fallback(spark: SparkSession, primary: str, backup: str) -> DataFrame:
    """Read the primary store; if that read fails in any way, the backup copy instead.

    The primary counts as readable when one pass over all of its columns and files succeeds.  A
    ``source`` column says which store was used; rows are never mixed from both.
    """
    try:
        df = scan_table(spark, primary)
        df.agg(F.bit_xor(F.xxhash64(*CLEAN_COLUMNS))).collect()
        return df.withColumn("source", F.lit("primary"))
    except Exception as err:  # any failure of the primary read selects the backup
        log.warning("primary store %s unreadable (%s); reading backup %s", primary, type(err).__name__, backup)
    df = backup_as_clean(spark.read.parquet(backup))
    return df.withColumn("source", F.lit("backup"))


__all__ = [
    "REPLACED",
    "backup_as_clean",
    "open_table",
    "read_payloads",
    "read_table",
    "scan_table",
    "scan_with_fallback",
    "stored_table",
    "table_path",
]
