"""The history table, merged in runs that overlap (lines are made up for the test)."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from adkpi.plans import history_merge
from adkpi.schema import SHEET_EXPORTS_SCHEMA, SHEET_ROWS_SCHEMA


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_only_new_lines_are_cleaned(spark, monkeypatch):
    cleaned, clean = [], history_merge.clean_ledger

    def counted(rows, exports):
        cleaned.append(rows.count())
        return clean(rows, exports)

    at = datetime(2026, 3, 1)
    exports = _table(spark, SHEET_EXPORTS_SCHEMA, [
        {"export_id": 1, "workbook_id": 7, "exported_at": at, "received_at": at, "source_file": "a.csv", "header": ["월"]}])
    rows = _table(spark, SHEET_ROWS_SCHEMA, [{"export_id": 1, "row_no": n, "month": "3월"} for n in range(1, 6)])
    history = history_merge.ExportHistory(spark, os.path.join(tempfile.mkdtemp(prefix="history-"), "table"))
    monkeypatch.setattr(history_merge, "clean_ledger", counted)
    for lines in (rows.where("row_no < 4"), rows, rows):
        history.merge(lines, exports)
    assert [n for n in cleaned if n] == [3, 2]
    assert sorted(r.row_no for r in history.read().collect()) == [1, 2, 3, 4, 5]
