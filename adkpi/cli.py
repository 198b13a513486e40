"""Command line for the jobs a data team schedules.

    spark-submit adkpi/cli.py refresh --tables /landing --out /reports
    spark-submit adkpi/cli.py refresh --tables /landing --changed --out /reports
    spark-submit adkpi/cli.py refresh --tables /landing --guarded --out /reports-guarded
    spark-submit adkpi/cli.py refresh --tables /landing --csv /landing/csv --year 2026 --compare 2025 --out /reports
    spark-submit adkpi/cli.py report scorecard --tables /landing --year 2026 --compare 2025 --out /reports/scorecard
    spark-submit adkpi/cli.py merge --tables /landing --history /warehouse/export_history
    spark-submit adkpi/cli.py sync --exports /landing/exports --rows /landing/rows --state /state/ledger

``--tables`` names a folder with workbooks, sheet_exports and sheet_rows as
Parquet.  ``report`` writes one report into a fresh run folder under
``--out`` and marks it complete; it never replaces an earlier run.
"""

from __future__ import annotations

import argparse
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from adkpi import jobs
from adkpi.plans import dashboard, history_merge, storage
from adkpi.sources import tables
from adkpi.streaming import ledger_sync

REPORTS = {
    name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.startswith(("dashboard_", "guarded_"))
}


def _add_years(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--year", type=int, help="report year of this run, instead of each workbook's own")
    parser.add_argument("--compare", type=int, help="year to compare --year with")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="adkpi")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="write every dashboard table")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--csv", help="folder of CSV export files to read instead of sheet_rows")
    p.add_argument("--changed", action="store_true", help="renew only the workbooks whose current export changed since the last refresh")
    p.add_argument("--guarded", action="store_true", help="hold broken exports back and show each workbook's newest sound one")
    _add_years(p)
    p = sub.add_parser("report", help="write one report")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    _add_years(p)
    p = sub.add_parser("merge", help="merge landed lines into the export history")
    p.add_argument("--tables", required=True)
    p.add_argument("--history", required=True)
    p = sub.add_parser("sync", help="bring the streamed current ledger up to date")
    p.add_argument("--exports", required=True)
    p.add_argument("--rows", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--landing", action="store_true", help="files are still landing: keep the old sheet where a new one's lines came just now")
    args = parser.parse_args(argv)
    year, compare = getattr(args, "year", None), getattr(args, "compare", None)
    if compare and not year:
        parser.error("--compare needs --year")
    if getattr(args, "changed", False) and (year or args.csv):
        parser.error("--changed takes neither --year nor --csv")
    if getattr(args, "guarded", False) and (args.changed or args.csv):
        parser.error("--guarded takes neither --changed nor --csv")
    if args.command == "report" and year and args.name != "scorecard":
        parser.error("only the scorecard takes --year")

    spark = SparkSession.builder.appName(f"adkpi-{args.command}").getOrCreate()
    if args.command == "refresh":
        workbooks, exports = tables.workbooks(spark, args.tables), tables.sheet_exports(spark, args.tables)
        if year:
            workbooks = dashboard.with_years(workbooks, year, compare)
        if args.csv:
            dashboard.refresh_from_csv(spark, workbooks, exports, args.csv, args.out)
        else:
            refresh = dashboard.refresh_changed if args.changed else dashboard.guarded_refresh if args.guarded else dashboard.refresh
            refresh(spark, workbooks, exports, tables.sheet_rows(spark, args.tables), args.out)
    elif args.command == "report":
        run = storage.new_run(args.out)
        chosen = {"report_year": year, "compare_year": compare} if year else {}
        REPORTS[args.name](spark, args.tables, **chosen).write.parquet(f"{run}/{args.name}")
        storage.mark_complete(spark, run)
    elif args.command == "merge":
        history_merge.ExportHistory(spark, args.history).merge(
            tables.sheet_rows(spark, args.tables), tables.sheet_exports(spark, args.tables))
    elif args.command == "sync":
        ledger_sync.LedgerSync(spark, args.exports, args.rows, args.state).run(ended=not args.landing)


if __name__ == "__main__":
    main()
