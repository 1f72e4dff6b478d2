"""The stored table in a relational database reached over JDBC.

Connection settings (URL, driver, user, password) come from the caller; nothing is fixed
here.  Writes batch inserts; reads split the table by location into parallel range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.schema import CATEGORY, CLEAN_COLUMNS, LOCATION

# Column types for databases whose default text type cannot be filtered or compared.
TEXT_COLUMN_TYPES = f"{CATEGORY} VARCHAR(16)"


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batchsize: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Write clean rows to ``table``; ``partitions`` caps concurrent database connections."""
    out = df.select(*CLEAN_COLUMNS)
    if partitions:
        out = out.coalesce(partitions)
    opts = {"batchsize": str(batchsize), "createTableColumnTypes": TEXT_COLUMN_TYPES}
    opts.update(properties or {})
    out.write.format("jdbc").options(url=url, dbtable=table, **opts).mode(mode).save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partitions: int = 8,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read the table back split by location into ``partitions`` range queries.

    Without ``bounds`` the location range is asked from the database first.
    """
    opts = dict(properties or {})
    if bounds is None:
        probe = (
            spark.read.format("jdbc")
            .options(url=url, query=f"SELECT MIN({LOCATION}) AS lo, MAX({LOCATION}) AS hi FROM {table}", **opts)
            .load()
            .first()
        )
        bounds = (int(probe[0] or 0), int(probe[1] or 0))
    lo, hi = bounds
    df = (
        spark.read.format("jdbc")
        .options(
            url=url,
            dbtable=table,
            partitionColumn=LOCATION,
            lowerBound=str(lo),
            upperBound=str(hi + 1),
            numPartitions=str(max(1, partitions)),
            **opts,
        )
        .load()
    )
    return df.select(
        F.col(LOCATION).cast("long").alias(LOCATION),
        F.col("forecast_date").cast("date").alias("forecast_date"),
        *[F.col(c).cast("double").alias(c) for c in CLEAN_COLUMNS[2:7]],
        F.col(CATEGORY).cast("string").alias(CATEGORY),
    )


def jdbc_round_trip(
    spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Write the stored table to the database and read it back, split by location."""
    write_jdbc(df, url, table, properties, mode="overwrite")
    return read_jdbc(spark, url, table, properties, partitions)


__all__ = ["jdbc_round_trip", "read_jdbc", "write_jdbc"]
