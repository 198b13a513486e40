"""Physical plans: built-in expressions only, no all-pairs joins, one ledger read."""

from __future__ import annotations

import inspect
import re

import pytest

from adkpi import jobs

WRITERS = {"dashboard_refresh", "dashboard_for_years", "guarded_refresh", "ledger_versions"}
BATCH = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITERS
)


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udf_and_no_cartesian(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


@pytest.mark.parametrize("name", BATCH)
def test_reports_read_sheet_rows_once(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    scans = [m for m in re.findall(r"Location: InMemoryFileIndex \[[^\]]*\]", plan) if "sheet_rows" in m]
    assert len(scans) <= 1, (name, len(scans))


def test_clean_ledger_shuffles_once(spark, sf0001):
    plan = _plan(jobs.clean_ledger(spark, sf0001))
    exchanges = re.findall(r"\(\d+\) Exchange", plan)
    assert len(exchanges) == 1, exchanges


@pytest.mark.parametrize("name,columns", [
    ("period_labels", {"export_id", "row_no", "year", "month"}),
    ("roas_audit", {"export_id", "row_no", "roas"}),
    ("late_exports", {"export_id", "workbook_id", "exported_at", "received_at"}),
    ("header_map", {"export_id", "header"}),
])
def test_scans_read_only_needed_columns(spark, sf0001, name, columns):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas, plan
    read = set()
    for schema in schemas:
        read |= {field.split(":")[0] for field in re.split(r",(?![^<]*>)", schema)}
    assert read == columns, (name, read)


def test_copies_are_folded_after_the_shuffle(spark):
    """A task that reads many lines hands them on; it does not keep them to look for copies."""
    from adkpi.operators.ledger import distinct_lines

    rows = spark.range(20).selectExpr("id % 5 as export_id", "cast(id % 2 as int) as row_no", "'3월' as month")
    lines = distinct_lines(rows)
    shuffled = lines._jdf.queryExecution().sparkPlan().toString().split("Exchange", 1)
    assert len(shuffled) == 2 and "HashAggregate" not in shuffled[1]
    assert lines.count() == 10
