"""The whole dashboard job: current snapshots to every report table.

The current ledger is computed once and written first; every other output
is derived from that written copy, so all of a workbook's outputs come from
one snapshot.  Outputs go to a fresh run folder that is marked complete
last: readers take the newest complete run, so a refresh replaces all
outputs together and a rerun on the same input gives identical outputs.

``refresh_changed`` writes a run that holds only the workbooks whose current
export changed.  Readers take each workbook from the newest run that has it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ratios
from ..operators import guards, kpis, ledger, series, views
from ..schema import SCOPE
from ..sources import csv_exports
from . import storage

SERIES_TABLES = {
    "yoy_spend_series": "spend",
    "yoy_funnel_series": "funnel",
    "yoy_cum_revenue_series": "cum_revenue",
    "yoy_cpa_series": "cpa",
    "yoy_channel_cpa_series": "channel_cpa",
}
SINGLE_SERIES_TABLES = {
    "funnel_series": "funnel",
    "revenue_series": "revenue",
    "cpa_series": "all_cpa",
}

#: Table of the workbooks that a run renews; a run without one holds all workbooks.
RENEWED = "_renewed"
#: Runs of changed workbooks that readers put together before they are merged into one.
MERGE_AFTER = 24


def _write(df: DataFrame, run: str, name: str) -> DataFrame:
    df.write.parquet(f"{run}/{name}")
    return df.sparkSession.read.parquet(f"{run}/{name}")


def refresh(spark: SparkSession, workbooks: DataFrame, exports: DataFrame, rows: DataFrame,
            root: str) -> DataFrame:
    """Write all dashboard tables into a new run under ``root`` and return one
    row per workbook with a current export: its export, mode, scopes and cards."""
    run = storage.new_run(root)
    result = _write_tables(workbooks, exports, rows, run)
    storage.mark_complete(spark, run)
    return result


def refresh_from_csv(spark: SparkSession, workbooks: DataFrame, exports: DataFrame, csv_root: str,
                     root: str) -> DataFrame:
    """The same tables from a folder of CSV export files.

    ``exports`` says which workbook a file belongs to and when it was exported.
    Each workbook shows its newest readable file; files with colliding headers
    are listed in the output table ``rejected_files``.
    """
    run = storage.new_run(root)
    records = _write(csv_exports.read_records(spark, csv_root), run, "_csv_records")
    files = csv_exports.files_of(records)
    _write(files.where(F.size("collisions") > 0), run, "rejected_files")
    accepted = exports.join(files.where(F.size("collisions") == 0), "export_id", "left_semi")
    result = _write_tables(workbooks, accepted, csv_exports.lines_of(records), run)
    storage.mark_complete(spark, run)
    return result


def guarded_refresh(spark: SparkSession, workbooks: DataFrame, exports: DataFrame, rows: DataFrame,
                    root: str) -> DataFrame:
    """The same tables from each workbook's newest sound export, so that a broken one never reaches the cards.

    Also writes ``export_checks`` (returned: one row per export with the reasons to
    hold it back), ``quarantined_lines`` (lines of the exports held back) and
    ``held_without_lines``.  Give guarded runs a ``root`` of their own: an unguarded
    refresh or ``refresh_changed`` would show the newest export, sound or not.
    """
    run = storage.new_run(root)
    counted = _write(guards.count_lines(rows, exports), run, "_counted_exports")
    checks = _write(guards.check_exports(counted), run, "export_checks")
    held = checks.where(F.size("reasons") > 0).select("export_id", "workbook_id", "exported_at", "lines", "reasons")
    _write(ledger.distinct_lines(rows.join(held.drop("lines"), "export_id")), run, "quarantined_lines")
    _write(held.where("lines = 0").drop("lines"), run, "held_without_lines")
    _write_tables(workbooks, exports.join(checks.where(F.size("reasons") == 0), "export_id", "left_semi"), rows, run)
    storage.mark_complete(spark, run)
    return checks


def with_years(workbooks: DataFrame, report_year: int, compare_year: int | None = None) -> DataFrame:
    """The workbooks set to one report year and, for the year-over-year mode, a compare year."""
    return workbooks.withColumns({"report_year": F.lit(report_year), "compare_year": F.lit(compare_year).cast("int")})


def cards_for_years(spark: SparkSession, exports: DataFrame, rows: DataFrame,
                    choices: Sequence[tuple[int, int | None]], root: str) -> DataFrame:
    """Write the scorecard and chart series of every (report year, compare year)
    in ``choices``, each in its own folder of one run, and return all cards.

    The current ledger is read once for all choices.
    """
    run = storage.new_run(root)
    current = _write(ledger.current_ledger(rows, exports), run, "current_ledger")
    scope_rows = _write(views.scope_rows(current), run, "_scope_rows")
    stats = _write(views.month_stats(current), run, "_month_stats")
    cards = []
    for report_year, compare_year in choices:
        workbooks = with_years(exports.select("workbook_id").distinct(), report_year, compare_year)
        folder = f"{run}/{report_year}" + (f"-{compare_year}" if compare_year else "")
        cards.append(_write(kpis.scorecard(stats, workbooks), folder, "scorecard"))
        if compare_year:
            _write_yoy_series(scope_rows, workbooks, folder)
        else:
            _write_series(scope_rows.where(F.col("year") == str(report_year)), folder)
    storage.mark_complete(spark, run)
    return reduce(DataFrame.unionByName, cards)


def _write_yoy_series(scope_rows: DataFrame, workbooks: DataFrame, run: str) -> None:
    for name, kind in SERIES_TABLES.items():
        _write(series.yoy_series(scope_rows, workbooks, kind), run, name)


def _write_series(scope_rows: DataFrame, run: str) -> None:
    for name, kind in SINGLE_SERIES_TABLES.items():
        _write(series.series(scope_rows, kind), run, name)


def _write_tables(workbooks: DataFrame, exports: DataFrame, rows: DataFrame, run: str) -> DataFrame:
    current = _write(ledger.current_ledger(rows, exports), run, "current_ledger")
    _write(views.portfolio_monthly(current), run, "portfolio_monthly")
    _write(views.service_monthly(current), run, "service_monthly")
    scope_rows = _write(views.scope_rows(current), run, "_scope_rows")
    stats = _write(views.month_stats(current), run, "_month_stats")
    cards = _write(kpis.scorecard(stats, workbooks), run, "scorecard")
    _write(series.channel_spend_share(stats), run, "channel_spend_share")
    _write(series.monthly_channel_share(stats), run, "monthly_channel_share")
    _write_yoy_series(scope_rows, workbooks, run)
    _write_series(scope_rows, run)

    per_workbook = cards.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_distinct(F.struct(*SCOPE[1:])).alias("scopes"),
    )
    latest = ledger.latest_snapshot(exports).select("workbook_id", "export_id")
    mode = F.when(F.col("compare_year").isNotNull(), F.lit("yoy")).otherwise(F.lit("single"))
    summary = (
        latest.join(workbooks.select("workbook_id", mode.alias("mode")), "workbook_id")
        .join(per_workbook, "workbook_id", "left")
        .select(
            "workbook_id", "export_id", "mode",
            F.coalesce("scopes", F.lit(0)).cast("long").alias("scopes"),
            F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        )
    )
    return _write(summary, run, "refresh_summary")


def refresh_changed(spark: SparkSession, workbooks: DataFrame, exports: DataFrame, rows: DataFrame,
                    root: str) -> DataFrame:
    """Renew the workbooks under ``root`` whose current export is not the one shown.

    Returns one row per renewed workbook: the export that was shown (null for a new
    workbook), the one shown now, and the number of cards that appeared, went or
    changed their value.  If nothing changed, nothing is written.  The shown tables
    then equal those of a full refresh, as long as ``workbooks`` is the same; after a
    change of report years a full refresh is needed.
    """
    shown = read_output(spark, root, "refresh_summary").select("workbook_id", F.col("export_id").alias("previous_export_id"))
    changed = (
        ledger.latest_snapshot(exports).join(shown, "workbook_id", "left")
        .where(~F.col("export_id").eqNullSafe(F.col("previous_export_id"))).select("workbook_id", "previous_export_id", "export_id")
    )
    if changed.isEmpty():
        return changed.withColumn("cards_changed", F.lit(0).cast("long"))
    run = storage.new_run(root)
    changed = _write(changed, run, RENEWED)
    _write_tables(workbooks.join(changed, "workbook_id", "left_semi"), exports.join(changed, ["workbook_id", "export_id"], "left_semi"), rows, run)
    old, new = read_output(spark, root, "scorecard").join(changed, "workbook_id", "left_semi"), spark.read.parquet(f"{run}/scorecard")
    renewals = _write(changed.join(_changed_cards(old, new), "workbook_id", "left").fillna(0, "cards_changed"), run, "renewals")
    storage.mark_complete(spark, run)
    if len(_runs(spark, root)) > MERGE_AFTER:
        merge_runs(spark, root)
    return renewals


def _changed_cards(old: DataFrame, new: DataFrame) -> DataFrame:
    """Cards per workbook that only one side has or whose values differ."""
    sides = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))

    def value(name: str, is_new: bool):
        return F.max(F.when(F.col("is_new") == is_new, F.col(name)))

    both = F.count(F.lit(1)) == 2
    same = both & ~ratios.differs(value("current", False), value("current", True)) & ~ratios.differs(value("prior", False), value("prior", True))
    cards = sides.groupBy(*SCOPE, "metric").agg(same.alias("same"))
    return cards.groupBy("workbook_id").agg(F.count_if(~F.col("same")).alias("cards_changed"))


def merge_runs(spark: SparkSession, root: str) -> None:
    """Write what readers see under ``root`` as one run, so that they need to open no other."""
    run = storage.new_run(root)
    for folder in storage.folders(spark, _runs(spark, root)[0]):
        name = folder.rsplit("/", 1)[-1]
        _write(read_output(spark, root, name), run, name)
    storage.mark_complete(spark, run)


def _runs(spark: SparkSession, root: str) -> list[str]:
    """The newest complete run of all workbooks and the later ones of changed workbooks."""
    runs: list[str] = []
    for run in reversed(storage.complete_runs(spark, root)):
        runs.insert(0, run)
        if not storage.exists(spark, f"{run}/{RENEWED}"):
            return runs
    return []


def read_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An output table as the complete refreshes under ``root`` left it."""
    runs = _runs(spark, root)
    if not runs:
        raise FileNotFoundError(f"no complete dashboard run under {root}")
    shown, renewed = None, None
    for run in reversed(runs):
        if not storage.exists(spark, f"{run}/{name}"):
            continue
        table = spark.read.parquet(f"{run}/{name}")
        if renewed is not None:
            table = table.join(renewed, "workbook_id", "left_anti")
        shown = table if shown is None else table.unionByName(shown)
        if run != runs[0]:
            ids = spark.read.parquet(f"{run}/{RENEWED}").select("workbook_id")
            renewed = ids if renewed is None else renewed.union(ids)
    return shown
