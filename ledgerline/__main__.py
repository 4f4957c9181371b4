"""Command line for scheduled runs (``python -m ledgerline``, or ``spark-submit`` of this file).

    python -m ledgerline report daily_product_revenue --tables DIR --out DIR [--format csv]
    python -m ledgerline report monthly_product_revenue --tables DIR --out DIR --partition-by month
    python -m ledgerline snapshot --tables DIR --out DIR
    python -m ledgerline snapshot --jdbc-env BANK_DB --out DIR [--split trans=trans_id:64]
    python -m ledgerline marts-catalog --snapshot DIR --database NAME
    python -m ledgerline marts-database --snapshot DIR --jdbc-env MARTS_DB
    python -m ledgerline log-summary --pattern 'logs/*.log' --out DIR
    python -m ledgerline hourly-load --source DIR --checkpoint DIR --target DIR --run-ts ISO
    python -m ledgerline hourly-merge --source DIR --checkpoint DIR --target DIR
    python -m ledgerline sales-nightly --drops DIR --checkpoint DIR --metrics-env METRICS_DB
        --metrics-table NAME --sales-env SALES_DB --query SQL [--split COLUMN] --export DIR
        --transactions FILE --report DIR --run-ts ISO
    python -m ledgerline history --snapshot DIR --key COLUMN --day DATE --target DIR
    python -m ledgerline erase-clients --snapshot DIR --clients FILE --work DIR
    python -m ledgerline changes --old DIR --new DIR --out DIR
    LEDGERLINE_COPY_SECRET=... python -m ledgerline test-copy --tables DIR --out DIR
    python -m ledgerline log-table --lines DIR --table DIR --quarantine DIR

This module is the application: it owns the SparkSession it creates (master, memory and the
checkpoint folder come from spark-submit or the environment) and stops it at the end.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import bank_publish, file_reports, reports
from ledgerline.plans.anonymous_copy import SECRET_VARIABLE, copy_for_tests
from ledgerline.plans.changes import write_changes
from ledgerline.plans.erasure import erase_clients
from ledgerline.plans.history import HistoryTable
from ledgerline.plans.log_tables import load_log_table
from ledgerline.plans.sales_nightly import NightlySales, run_nightly_sales
from ledgerline.settings import apply_recommended_conf
from ledgerline.sources.files import read_csv, write_csv, write_parquet
from ledgerline.sources.jdbc import JdbcConnection
from ledgerline.streaming import hourly_loads
from ledgerline.streaming.targets import ParquetAppendTarget

REPORTS = sorted(
    name
    for name, fn in vars(reports).items()
    if callable(fn)
    and not name.startswith("_")
    and getattr(fn, "__module__", "") == reports.__name__
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="run one report over a folder of tables")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    report.add_argument(
        "--partition-by",
        action="append",
        default=[],
        help="Parquet only: partition the output by this column (repeatable), so later reads "
        "filtering on it skip whole folders",
    )
    snap = sub.add_parser("snapshot", help="copy the seven bank tables to Parquet folders")
    source = snap.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables")
    source.add_argument("--jdbc-env", help="prefix of the *_URL, *_USER, ... variables")
    snap.add_argument("--split", action="append", default=[], help="table=column:parts")
    snap.add_argument("--out", required=True)
    cat = sub.add_parser("marts-catalog", help="publish the catalog marts from a snapshot")
    cat.add_argument("--snapshot", required=True)
    cat.add_argument("--database", required=True)
    db = sub.add_parser("marts-database", help="publish the database marts from a snapshot")
    db.add_argument("--snapshot", required=True)
    db.add_argument("--jdbc-env", required=True)
    logs = sub.add_parser("log-summary", help="write the three-line keyword summary")
    logs.add_argument("--pattern", required=True)
    logs.add_argument("--out", required=True)
    load = sub.add_parser("hourly-load", help="append metrics of newly arrived drop files")
    load.add_argument("--source", required=True)
    load.add_argument("--checkpoint", required=True)
    load.add_argument("--target", required=True, help="Parquet folder of the metrics table")
    load.add_argument("--run-ts", required=True, help="the run's logical time, ISO format")
    load.add_argument("--all-days", action="store_true")
    load.add_argument("--archive", help="move handled files to this folder")
    merge = sub.add_parser("hourly-merge", help="merge newly arrived drop files into daily rows")
    merge.add_argument("--source", required=True)
    merge.add_argument("--checkpoint", required=True)
    merge.add_argument("--target", required=True)
    night = sub.add_parser("sales-nightly", help="load metrics, export sales, write the report")
    for name in ("drops", "checkpoint", "metrics-table", "query", "export", "transactions", "report"):
        night.add_argument(f"--{name}", required=True)
    night.add_argument("--metrics-env", required=True, help="prefix of the metrics database's variables")
    night.add_argument("--sales-env", required=True, help="prefix of the sales database's variables")
    night.add_argument("--split", help="numeric column to read a large export in parallel by")
    night.add_argument("--run-ts", required=True, help="the run's logical time, ISO format")
    past = sub.add_parser("history", help="add one daily snapshot of a table to its history")
    for name in ("snapshot", "key", "day", "target"):
        past.add_argument(f"--{name}", required=True)
    erase = sub.add_parser("erase-clients", help="erase clients from a bank snapshot's folders")
    erase.add_argument("--snapshot", required=True)
    erase.add_argument("--clients", required=True, help="CSV with a header and a client_id column")
    erase.add_argument("--work", required=True, help="folder that all erasures of the snapshot share")
    changes = sub.add_parser("changes", help="find what changed between two bank snapshots")
    for name in ("old", "new", "out"):
        changes.add_argument(f"--{name}", required=True)
    hidden = sub.add_parser("test-copy", help="copy the bank tables without recognisable people")
    hidden.add_argument("--tables", required=True)
    hidden.add_argument("--out", required=True)
    table = sub.add_parser("log-table", help="load log lines into a table with one folder per day")
    for name in ("lines", "table", "quarantine"):
        table.add_argument(f"--{name}", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ledgerline-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    try:
        if args.command == "report":
            df = getattr(reports, args.name)(spark, args.tables)
            if args.format == "csv":
                write_csv(df, args.out)
            elif args.partition_by:
                # One task per output partition value keeps the file count per folder small.
                (
                    df.repartition(*args.partition_by)
                    .write.mode("overwrite")
                    .partitionBy(*args.partition_by)
                    .parquet(args.out)
                )
            else:
                write_parquet(df, args.out)
        elif args.command == "snapshot":
            if args.tables:
                read = bank_publish.parquet_reader(spark, args.tables)
            else:
                splits = {}
                for item in args.split:
                    table, spec = item.split("=", 1)
                    column, parts = spec.rsplit(":", 1)
                    splits[table] = (column, int(parts))
                conn = JdbcConnection.from_env(args.jdbc_env)
                read = bank_publish.jdbc_reader(spark, conn, partitioning=splits)
            bank_publish.snapshot_tables(spark, read, args.out).show(truncate=False)
        elif args.command == "marts-catalog":
            bank_publish.publish_marts_to_catalog(spark, args.snapshot, args.database).show()
        elif args.command == "marts-database":
            conn = JdbcConnection.from_env(args.jdbc_env)
            bank_publish.publish_marts_to_database(spark, args.snapshot, conn).show()
        elif args.command == "log-summary":
            file_reports.log_summary(spark, args.pattern, args.out).show(truncate=False)
        elif args.command == "hourly-load":
            hourly_loads.load_metrics(
                spark,
                args.source,
                args.checkpoint,
                ParquetAppendTarget(args.target),
                dt.datetime.fromisoformat(args.run_ts),
                all_days=args.all_days,
                archive_dir=args.archive,
            )
        elif args.command == "hourly-merge":
            hourly_loads.merge_daily_metrics(spark, args.source, args.checkpoint, args.target)
        elif args.command == "sales-nightly":
            job = NightlySales(
                args.drops, args.checkpoint, JdbcConnection.from_env(args.metrics_env),
                args.metrics_table, JdbcConnection.from_env(args.sales_env), args.query, args.export,
                args.transactions, args.report, args.split,
            )
            run_nightly_sales(spark, job, dt.datetime.fromisoformat(args.run_ts)).show()
        elif args.command == "history":
            day = dt.date.fromisoformat(args.day)
            HistoryTable(args.target, args.key).apply(spark.read.parquet(args.snapshot), day)
        elif args.command == "erase-clients":
            asked = read_csv(spark, args.clients, "client_id bigint")
            erase_clients(spark, args.snapshot, asked, args.work).show()
        elif args.command == "changes":
            found = write_changes(spark, args.old, args.new, args.out)
            found.groupBy("dataset", "change").count().show(truncate=False)
        elif args.command == "test-copy":
            read = bank_publish.parquet_reader(spark, args.tables)
            copy_for_tests(spark, read, args.out, os.environ[SECRET_VARIABLE]).show()
        elif args.command == "log-table":
            load_log_table(spark.read.parquet(args.lines), args.table, args.quarantine)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
