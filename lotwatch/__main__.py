"""Command line for schedulers: run one report, or the daily chain, with spark-submit.

    python -m lotwatch report market_deals --tables /data/site --out /data/out/deals
    spark-submit --py-files lotwatch.zip lotwatch/__main__.py daily --tables /data/site \
        --root /data/daily --jdbc-url jdbc:postgresql://db/cars --jdbc-user etl \
        --jdbc-password-env CARS_DB_PASSWORD

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings are
whatever spark-submit or spark-defaults give it.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from lotwatch.plans import analysis, crawl, fair_price, jobs, loads, marts, offers, raw_reports, scan_replay, tracking
from lotwatch.streaming import jobs as streams
from lotwatch.sources.jdbc import jdbc_writer, parquet_writer
from lotwatch.sources.tables import read_table

REPORT_MODULES = (marts, raw_reports, loads, crawl, analysis, tracking, offers, fair_price, scan_replay, jobs, streams)


def report_names() -> list[str]:
    """Every report that reads a folder of stored tables (``run_<name>`` functions)."""
    return sorted(n[4:] for m in REPORT_MODULES for n in dir(m) if n.startswith("run_"))


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, f"run_{name}", None)
        if fn is not None:
            return fn
    raise SystemExit(f"unknown report {name!r}; choose from: {', '.join(report_names())}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lotwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the names of all reports")
    rep = sub.add_parser("report", help="compute one report and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    rep.add_argument("--out", required=True, help="new Parquet folder for the result")
    day = sub.add_parser("daily", help="ingest one crawl run, load it, publish the marts")
    day.add_argument("--tables", required=True, help="folder with index_pages, detail_pages, price_state, listings")
    day.add_argument("--root", required=True, help="shared folder for batches, states and table versions")
    day.add_argument("--scan-id", type=int, help="crawl run to ingest (default: the newest)")
    day.add_argument("--batch-id", type=int, help="batch id to give it (default: the scan id)")
    day.add_argument("--jdbc-url", help="publish the marts to this database instead of Parquet")
    day.add_argument("--jdbc-user")
    day.add_argument("--jdbc-password-env", help="environment variable holding the database password")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(report_names()))
        return

    spark = SparkSession.builder.appName(f"lotwatch-{args.command}").getOrCreate()
    if args.command == "report":
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
        return
    index_pages = read_table(spark, args.tables, "index_pages")
    scan_id = args.scan_id if args.scan_id is not None else jobs.newest_scan(index_pages)
    paths = jobs.DailyPaths(args.root)
    writer = parquet_writer(paths.marts_root)
    if args.jdbc_url:
        props = {"user": args.jdbc_user or ""}
        if args.jdbc_password_env:
            props["password"] = os.environ[args.jdbc_password_env]
        writer = jdbc_writer(args.jdbc_url, props)
    summary = jobs.daily_run(
        spark,
        index_pages,
        read_table(spark, args.tables, "detail_pages"),
        paths,
        scan_id,
        args.batch_id if args.batch_id is not None else scan_id,
        read_table(spark, args.tables, "price_state"),
        read_table(spark, args.tables, "listings"),
        writer,
    )
    for row in summary.collect():
        print(f"{row.mart}\t{row.row_count}")


if __name__ == "__main__":
    main()
