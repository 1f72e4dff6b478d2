"""Command line: run the daily job, the streams or one report on a Spark cluster.

    python -m almanac fetch --locations T --landing L --batch N
    python -m almanac etl --payloads P --store S --report R --rejected Q
    python -m almanac stream --landing L --store S --checkpoint C
    python -m almanac quarantine --landing L --quarantine Q --checkpoint C
    python -m almanac report kpi_summary --tables T --out O

The session comes from the environment (spark-defaults, ``PYSPARK_SUBMIT_ARGS`` or a
spark-submit wrapper calling ``main``); ``--cluster-settings`` applies
``almanac.session.CLUSTER_SETTINGS`` on top.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from almanac.plans import cleaning, history, loading, payloads, reports
from almanac.schema import TABLE_SCHEMAS
from almanac.session import apply_cluster_settings
from almanac.sources.fetch import land_forecasts
from almanac.streaming import incremental, quarantine

REPORT_MODULES = (reports, cleaning, payloads, history)


def _report_job(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="almanac")
    parser.add_argument("--cluster-settings", action="store_true", help="apply the recommended settings")
    sub = parser.add_subparsers(dest="command", required=True)

    get = sub.add_parser("fetch", help="fetch a forecast for every active place into the landing folder")
    get.add_argument("--locations", required=True)
    get.add_argument("--landing", required=True)
    get.add_argument("--batch", required=True, type=int, help="number of this fetch run")

    etl = sub.add_parser("etl", help="validate, clean and load landed payloads, then check the table")
    etl.add_argument("--payloads", required=True)
    etl.add_argument("--store", required=True)
    etl.add_argument("--report", required=True)
    etl.add_argument("--rejected", required=True)
    etl.add_argument("--strict", action="store_true")

    stream = sub.add_parser("stream", help="load newly landed payload files into the store")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--store", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true", help="keep running instead of draining once")

    quar = sub.add_parser("quarantine", help="divert rejected payloads to a quarantine folder")
    quar.add_argument("--landing", required=True)
    quar.add_argument("--quarantine", required=True)
    quar.add_argument("--checkpoint", required=True)
    quar.add_argument("--continuous", action="store_true")

    rep = sub.add_parser("report", help="run one report job over the landed tables and write it")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"almanac-{args.command}").getOrCreate()
    if args.cluster_settings:
        apply_cluster_settings(spark)

    if args.command == "fetch":
        locations = spark.read.schema(TABLE_SCHEMAS["locations"]).parquet(args.locations)
        land_forecasts(locations, args.batch, args.landing)
    elif args.command == "etl":
        summary = loading.etl_run(spark, args.payloads, args.store, args.report, args.rejected, args.strict)
        summary.show(truncate=False)
    elif args.command == "stream":
        query = incremental.stream_incremental_load(
            spark, args.landing, args.store, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()
    elif args.command == "quarantine":
        query = quarantine.stream_payload_quarantine(
            spark, args.landing, args.quarantine, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()
    else:
        _report_job(args.name)(spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
