"""KPIs, YoY labels and shares of the hand-made sheet against hand-derived values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adkpi.operators import kpis, ledger, series, views
from adkpi.schema import KPI_METRICS

from .golden import EXPECTED, golden_tables


def _scope(row) -> str:
    return "ALL" if row["is_portfolio"] else row["service"]


@pytest.fixture(scope="module")
def golden(spark):
    wb, ex, rows = golden_tables(spark)
    cur = ledger.current_ledger(rows, ex)
    stats = views.month_stats(cur)
    return wb, ex, rows, cur, stats


def test_year_kpis(golden):
    *_, stats = golden
    got = {(_scope(r), r["year"]): r for r in kpis.year_kpis(stats).collect()}
    want = {(s, y): v for (m, s, y), v in EXPECTED.items() if m == "year"}
    assert set(got) == set(want)
    for k, values in want.items():
        for metric, value in zip(KPI_METRICS, values):
            assert got[k][metric] == pytest.approx(value, abs=1e-4), (k, metric)


def test_yoy_kpis(golden):
    wb, *_, stats = golden
    got = {(_scope(r), r["metric"]): r for r in kpis.yoy_kpis(stats, wb).collect()}
    assert {s for s, _ in got} == {"A", "B", "C", "ALL"}  # D has no 2026 rows
    for (mode, scope, year), values in EXPECTED.items():
        if mode != "yoy":
            continue
        side = "current" if year == "2026" else "prior"
        for metric, value in zip(KPI_METRICS, values):
            assert got[(scope, metric)][side] == pytest.approx(value, abs=1e-4), (scope, year, metric)


def test_labels(golden):
    wb, *_, stats = golden
    cards = {(_scope(r), r["metric"]): r for r in kpis.scorecard(stats, wb).collect()}
    assert all(cards[("C", m)]["label"] == "YoY: -" for m in KPI_METRICS)
    roas = cards[("A", "roas")]
    assert roas["label"] == "YoY: ↓ -4.8%p"
    assert roas["diff"] == pytest.approx(-8.3333, abs=1e-4)
    assert cards[("A", "spend")]["label"] == "YoY: ↑ +50.0%"
    assert cards[("A", "spend")]["display"] == "4,500원"
    assert cards[("A", "signups")]["display"] == "35명"
    assert cards[("A", "roas")]["display"] == "166.7%"


def test_channel_cpa_kept_then_recomputed(golden):
    _, _, _, cur, _ = golden
    jan = cur.where((F.col("service") == "A") & (F.col("year") == "2026") & (F.col("month") == "1월"))
    assert jan.first()["naver_cpa"] == 999
    svc = views.service_monthly(cur).where(
        (F.col("service") == "A") & (F.col("year") == "2026") & (F.col("month") == "1월"))
    assert svc.first()["naver_cpa"] == 150


def test_portfolio_infinite_cpa(golden):
    _, _, _, cur, _ = golden
    nov = views.portfolio_monthly(cur).where((F.col("year") == "2025") & (F.col("month") == "11월")).first()
    assert nov["ad_cpa"] == float("inf") and nov["paid_cpa"] == float("inf")
    d = views.service_monthly(cur).where(F.col("service") == "D").first()
    assert d["ad_cpa"] == 0 and d["paid_cpa"] == 0


def test_channel_share(golden):
    *_, stats = golden
    got = {(_scope(r), r["year"], r["channel"]): r for r in series.channel_spend_share(stats).collect()}
    assert got[("A", "2025", "naver")]["spend"] == 3600
    assert got[("A", "2025", "naver")]["share"] == pytest.approx(65.4545, abs=1e-4)
    assert got[("A", "2025", "google")]["share"] == pytest.approx(34.5455, abs=1e-4)
    assert not [k for k in got if k[0] in ("C", "D")]


def test_idle_row_in_active_month_counts(spark):
    blank = {"year": "2025", "month": "1월", "service": "B"}
    wb, ex, rows = golden_tables(spark, extra_lines=[blank])
    stats = views.month_stats(ledger.current_ledger(rows, ex))
    b = kpis.year_kpis(stats).where((F.col("service") == "B") & (F.col("year") == "2025")).first()
    assert b["roas"] == pytest.approx(33.3333, abs=1e-4)


def test_single_mode_cards(spark):
    wb, ex, rows = golden_tables(spark, compare_year=None, report_year=2025)
    stats = views.month_stats(ledger.current_ledger(rows, ex))
    cards = kpis.scorecard(stats, wb).collect()
    assert {r["mode"] for r in cards} == {"single"}
    assert {_scope(r) for r in cards} == {"A", "B", "D", "ALL"}
    assert all(r["label"] is None and r["prior"] is None for r in cards)


def test_tab_scorecard_and_no_data_tabs(spark):
    wb, ex, rows = golden_tables(spark, compare_year=None, report_year=2025)
    stats = views.month_stats(ledger.current_ledger(rows, ex))
    tabbed = kpis.tab_scorecard(kpis.scorecard(stats, wb), wb).collect()
    assert {_scope(r) for r in tabbed} == {"A", "B", "ALL"}  # D has no tab, C no 2025 rows
    missing = kpis.no_data_tabs(stats, wb).collect()
    assert [(r["is_portfolio"], r["service"], r["mode"]) for r in missing] == [(False, "C", "single")]
