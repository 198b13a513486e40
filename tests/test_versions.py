"""Sheets rebuilt from line versions equal the snapshots they came from."""

from __future__ import annotations

import math

from adkpi import jobs
from adkpi.operators import versions
from adkpi.sources import tables


def test_every_snapshot_can_be_rebuilt(spark, sf0001):
    ledger, exports = jobs.clean_ledger(spark, sf0001).persist(), tables.sheet_exports(spark, sf0001)
    lines = ledger.select("export_id", *versions.CONTENT)
    for stretch in (2, versions.STRETCH):
        table = versions.ledger_versions(ledger, exports, stretch).persist()
        rebuilt = versions.lines_of_exports(table, exports, exports)
        assert rebuilt.exceptAll(lines).isEmpty() and lines.exceptAll(rebuilt).isEmpty()
        assert table.count() < lines.count()


def test_kpis_from_versions_equal_those_from_snapshots(spark, sf0001, tmp_path):
    path = str(tmp_path / "versions")
    versions.ledger_versions(jobs.clean_ledger(spark, sf0001), tables.sheet_exports(spark, sf0001)).write.parquet(path)
    found = jobs.kpis_per_export(spark, sf0001, path)
    assert not any("sheet_rows" in f for f in found.inputFiles())
    got, want = ({(r.export_id, r.is_portfolio, r.service): r[2:3] + r[5:] for r in df.collect()} for df in (found, jobs.kpis_per_export(spark, sf0001)))
    assert got.keys() == want.keys() and len(want) > 100
    for key, values in want.items():
        assert all(a == b or isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[key], values)), key


def test_lines_move_once_for_copies_exports_and_positions(spark, sf0001, monkeypatch):
    given, build = [], versions.ledger_versions
    monkeypatch.setattr(versions, "ledger_versions", lambda lines, exports: given.append(lines) or build(lines, exports))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables have no small side
    try:
        assert jobs.ledger_versions(spark, sf0001).count() > 0
        plan = given[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2  # of the lines and of the exports
