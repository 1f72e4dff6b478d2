"""Reading the stored table: declared columns, keys only, and the backup fallback."""

from __future__ import annotations

import datetime as dt

from almanac.schema import CLEAN_COLUMNS
from almanac.session import scratch_path
from almanac.sources.tables import scan_table, scan_with_fallback, table_path


def test_primary_is_used_when_readable(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    df = scan_with_fallback(spark, table_path(tables, "weather_data"), table_path(tables, "weather_backup"))
    assert df.columns == [*CLEAN_COLUMNS, "source"]
    assert {r.source for r in df.select("source").distinct().collect()} == {"primary"}


def test_backup_is_read_when_primary_fails(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    missing = scratch_path(spark, "no-such-table")
    df = scan_with_fallback(spark, missing, table_path(tables, "weather_backup"))
    rows = df.collect()
    backup = spark.read.parquet(table_path(tables, "weather_backup"))
    assert len(rows) == backup.count()
    assert {r.source for r in rows} == {"backup"}
    assert all(r.temp_range is None and isinstance(r.forecast_date, dt.date) for r in rows)


def test_keys_only_scan(spark, tables_root):
    df = scan_table(spark, table_path(f"{tables_root}/sf0.001", "weather_data"), keys_only=True)
    assert df.columns == ["location_id", "forecast_date"]


def test_backup_is_read_when_primary_is_corrupt(spark, tables_root):
    import os
    import tempfile

    # A made-up corrupt primary store: a folder holding a file that is not Parquet.
    folder = tempfile.mkdtemp(prefix="almanac-corrupt-")
    with open(os.path.join(folder, "part-00000.parquet"), "w") as fh:
        fh.write("not parquet")
    tables = f"{tables_root}/sf0.001"
    df = scan_with_fallback(spark, folder, table_path(tables, "weather_backup"))
    assert {r.source for r in df.select("source").distinct().collect()} == {"backup"}


def test_backup_is_read_when_one_of_many_files_is_corrupt(spark, tables_root):
    from pathlib import Path

    tables = f"{tables_root}/sf0.001"
    folder = scratch_path(spark, "partly-corrupt").removeprefix("file:")
    scan_table(spark, table_path(tables, "weather_data")).repartition(4).write.parquet(folder)
    (Path(folder) / "part-99999.parquet").write_bytes(b"PAR1 made-up damage PAR1")
    df = scan_with_fallback(spark, folder, table_path(tables, "weather_backup"))
    assert {r.source for r in df.select("source").distinct().collect()} == {"backup"}


def test_a_changed_type_fails_the_scan(spark, tables_root):
    import pytest

    folder = scratch_path(spark, "other-types")
    table = scan_table(spark, table_path(f"{tables_root}/sf0.001", "weather_data"))
    table.withColumn("temperature_max", table.temperature_max.cast("string")).write.parquet(folder)
    with pytest.raises(TypeError, match="temperature_max"):
        scan_table(spark, folder)
