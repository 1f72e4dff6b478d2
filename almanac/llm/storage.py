"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from almanac.session import scratch_path

#: Removes a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new Parquet table on the shared folder, and read back.

    Unlike a checkpoint it is compressed and read by column, and the shuffle files behind it go as
    soon as it is written.  The table stays until the shared folder is cleared.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
