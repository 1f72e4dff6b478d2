"""The command line runs a report job and the daily job."""

from __future__ import annotations

from almanac.__main__ import main
from almanac.plans import loading
from almanac.session import scratch_path


def test_report_command_writes_the_report(spark, tables_root):
    out = scratch_path(spark, "cli-report")
    assert main(["report", "kpi_day_counts", "--tables", f"{tables_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["location_id", "hot_days", "rainy_days", "mild_days"]


def test_etl_command(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    store = scratch_path(spark, "cli-store")
    loading.copy_stored_table(spark, tables, store)
    args = ["etl", "--payloads", f"{tables}/forecast_payloads.parquet", "--store", store,
            "--report", scratch_path(spark, "cli-rep"), "--rejected", scratch_path(spark, "cli-rej")]
    assert main(args) == 0
