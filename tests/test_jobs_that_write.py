"""Refresh, history merge and ledger sync on invented exports of the hand-made sheet."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adkpi.operators import ledger
from adkpi.plans import dashboard, history_merge
from adkpi.schema import SHEET_EXPORTS_SCHEMA, SOURCE_HEADERS

from .golden import HEADER, T0, golden_tables


def _two_snapshots(spark):
    """Export 10 (older) and export 11 (newer, one line edited, one removed)."""
    wb, ex, rows = golden_tables(spark)
    newer = rows.withColumn("export_id", F.lit(11).cast("long")).where(F.col("row_no") != 3).withColumn(
        "ad_spend", F.when(F.col("row_no") == 1, F.lit("1500")).otherwise(F.col("ad_spend")))
    ex2 = spark.createDataFrame(
        [(11, 1, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, minutes=1), "exports/1/b.csv", HEADER)],
        SHEET_EXPORTS_SCHEMA)
    return wb, ex.unionByName(ex2), rows.unionByName(newer)


def _key(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_guarded_refresh_shows_the_newest_sound_export(spark):
    """The newer export lost most of its lines, so the older one stays on show."""
    wb, ex, rows = _two_snapshots(spark)
    ex = ex.withColumn("header", F.array(*[F.lit(source) for source, _ in SOURCE_HEADERS]))
    short = rows.where("export_id = 10 or row_no < 3")
    empty = ex.where("export_id = 11").withColumns({"export_id": F.lit(12).cast("long"), "exported_at": F.expr("exported_at + interval 1 day")})
    root, plain = tempfile.mkdtemp(prefix="guarded-"), tempfile.mkdtemp(prefix="plain-")
    checks = dashboard.guarded_refresh(spark, wb, ex.union(empty), short.unionByName(short), root)
    assert _key(checks, ["export_id", "lines", "reasons", "published_export_id"]) == [
        (10, 12, [], 10), (11, 2, ["few lines"], 10), (12, 0, ["no lines"], 10)]
    dashboard.refresh(spark, wb, ex.where("export_id = 10"), rows, plain)
    for name in ("current_ledger", "scorecard", "funnel_series"):
        mine, sound = (sorted(map(str, dashboard.read_output(spark, r, name).collect())) for r in (root, plain))
        assert mine == sound
    assert _key(dashboard.read_output(spark, root, "quarantined_lines"), ["export_id", "row_no", "reasons"]) == [
        (11, 1, ["few lines"]), (11, 2, ["few lines"])]
    assert _key(dashboard.read_output(spark, root, "held_without_lines"), ["export_id", "reasons"]) == [(12, ["no lines"])]


def test_history_merge_is_idempotent(spark):
    wb, ex, rows = _two_snapshots(spark)
    h = history_merge.ExportHistory(spark, os.path.join(tempfile.mkdtemp(prefix="hist-"), "t"))
    h.merge(rows.where(F.col("export_id") == 10), ex)
    h.merge(rows, ex)
    h.merge(rows, ex)  # rerun
    h.merge(rows.unionByName(rows), ex)  # every line delivered twice
    got = h.read()
    want = ledger.clean_ledger(rows, ex)
    assert got.count() == want.count() == 23
    assert _key(got, ["export_id", "row_no", "ad_spend"]) == _key(want, ["export_id", "row_no", "ad_spend"])


def test_history_merge_starts_from_an_empty_merge(spark):
    wb, ex, rows = _two_snapshots(spark)
    history = history_merge.ExportHistory(spark, tempfile.mkdtemp(prefix="history-") + "/table")
    history.merge(rows.limit(0), ex)
    history.merge(rows, ex)
    history.merge(rows, ex)
    assert history.read().count() == ledger.clean_ledger(rows, ex).count()
