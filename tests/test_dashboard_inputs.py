"""The dashboard from CSV files and for chosen years, repaired cards and settling months.

The sheets are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adkpi.operators import history, ledger, repairs
from adkpi.plans import dashboard
from adkpi.schema import KPI_METRICS, SHEET_EXPORTS_SCHEMA, SHEET_ROWS_SCHEMA

from .golden import EXPECTED, T0, golden_tables


def _scope(row) -> str:
    return "ALL" if row["is_portfolio"] else row["service"]


def _exports(spark, *taken):
    return spark.createDataFrame([(i, 1, t, t, f"{i}.csv", []) for i, t in taken], SHEET_EXPORTS_SCHEMA)


def test_cards_for_chosen_years(spark):
    _, exports, rows = golden_tables(spark)
    root = tempfile.mkdtemp(prefix="years-")
    cards = dashboard.cards_for_years(spark, exports, rows, [(2026, 2025), (2025, None), (2026, None)], root)
    got = {(r["mode"], _scope(r), r["year"], r["metric"]): r for r in cards.collect()}
    assert len(got) == 7 * (4 + 4 + 4)
    for (mode, scope, year), values in EXPECTED.items():
        for metric, value in zip(KPI_METRICS, values):
            if mode == "year":
                assert got[("single", scope, year, metric)]["current"] == pytest.approx(value, abs=1e-4)
            else:
                side = "current" if year == "2026" else "prior"
                assert got[("yoy", scope, "2026", metric)][side] == pytest.approx(value, abs=1e-4)
    years = dashboard.read_output(spark, root, "2025/funnel_series").select("year").distinct().collect()
    assert [r["year"] for r in years] == ["2025"]


def test_newest_readable_csv_file_is_shown(spark):
    files = {
        10: "연도,월,서비스명,전체광고비\n2026,1월,A,100\n",
        11: "연도,월,서비스명,전체광고비\n2026,1월,A,250\n2025,1월,A,200\n",
        12: "연도,월,서비스명,전체광고비,전체 광고비\n2026,1월,A,900,900\n",
    }
    folder = tempfile.mkdtemp(prefix="csv-")
    for export_id, text in files.items():
        os.makedirs(f"{folder}/export_id={export_id}")
        with open(f"{folder}/export_id={export_id}/part-0.csv", "w", encoding="utf-8") as f:
            f.write(text)
    workbooks, _, _ = golden_tables(spark)
    exports = _exports(spark, *[(i, T0 + dt.timedelta(days=i)) for i in files])
    root = tempfile.mkdtemp(prefix="reports-")
    (summary,) = dashboard.refresh_from_csv(spark, workbooks, exports, folder, root).collect()
    assert (summary["export_id"], summary["mode"]) == (11, "yoy")
    spend = dashboard.read_output(spark, root, "scorecard").where("metric = 'spend' and service = 'A'").first()
    assert (spend["current"], spend["prior"]) == (250, 200)
    rejected = dashboard.read_output(spark, root, "rejected_files").collect()
    assert [(r["export_id"], r["collisions"]) for r in rejected] == [(12, ["전체광고비"])]


def test_repaired_cards(spark):
    misread = {"year": "2026년", "month": "01", "service": "A", "ad_spend": "1,000"}
    workbooks, exports, rows = golden_tables(spark, extra_lines=[misread])
    cards = repairs.repaired_scorecard(ledger.current_lines(rows, exports), workbooks)
    got = {_scope(r): (r["shown"], r["repaired"]) for r in cards.where("metric = 'spend'").collect()}
    assert got == {"A": (4500, 5500), "B": (800, 800), "C": (0, 0), "ALL": (5300, 6300)}


def test_month_settling(spark):
    exports = _exports(spark, (1, dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)), (2, dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)))
    lines = [(1, 1, "1월", "100"), (1, 2, "2월", "200"), (2, 1, "1월", "60"), (2, 2, "01월", "40"), (2, 3, "2월", "250"), (2, 4, "4월", "5"),
             (2, 5, "월", "7"), (2, 5, "월", "7"), (2, 6, "3월", None)]
    cells = [{"export_id": e, "row_no": n, "year": "2025", "month": m, "ad_spend": s} for e, n, m, s in lines]
    rows = spark.createDataFrame([tuple(c.get(f) for f in SHEET_ROWS_SCHEMA.fieldNames()) for c in cells], SHEET_ROWS_SCHEMA)
    got = history.month_settling(rows, exports).where(F.col("metric") == "ad_spend").orderBy("age").collect()
    assert [tuple(r)[2:] for r in got] == [(0, 1, 1, 0.0, 0.0), (1, 1, 0, 200.0, 250.0), (2, 1, 1, 100.0, 100.0)]
