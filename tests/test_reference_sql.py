"""Spark operators against the DuckDB reference SQL over the landing tables."""

from __future__ import annotations

import os

import pytest

from adkpi import jobs
from adkpi.operators import reference_sql
from adkpi.schema import MEASURES

from .conftest import assert_same_rows, data_root, duck_views, rows_of

KEYS = {
    "clean_ledger": ["export_id", "row_no"],
    "current_ledger": ["workbook_id", "row_no"],
    "latest_snapshot": ["workbook_id"],
    "portfolio_monthly": ["workbook_id", "year", "month"],
    "service_monthly": ["workbook_id", "row_no"],
    "active_months": ["workbook_id", "is_portfolio", "service", "year", "month"],
    "comparison_months": ["workbook_id", "is_portfolio", "service", "month"],
    "year_kpis": ["workbook_id", "is_portfolio", "service", "year"],
    "yoy_kpis": ["workbook_id", "is_portfolio", "service", "metric"],
    "scorecard": ["workbook_id", "is_portfolio", "service", "metric"],
    "channel_spend_share": ["workbook_id", "is_portfolio", "service", "year", "channel"],
    "header_map": ["export_id", "position"],
    "header_drift_report": ["export_id"],
    "coercion_audit": ["export_id", "column_name"],
    "period_labels": ["raw_year", "raw_month"],
    "roas_audit": ["export_id", "row_no"],
    "manual_cpa_overrides": ["workbook_id", "row_no", "channel"],
    "duplicate_grain_report": ["workbook_id", "year", "month", "service"],
    "month_label_conflicts": ["workbook_id", "service", "year", "month_num"],
    "service_name_variants": ["workbook_id", "folded"],
    "unreadable_periods": ["workbook_id", "row_no"],
    "cum_revenue_check": ["workbook_id", "row_no"],
    "tab_coverage": ["workbook_id", "service"],
    "repeated_deliveries": ["export_id"],
    "late_exports": ["export_id"],
    "export_freshness": ["workbook_id"],
    "snapshot_diff": ["export_id", "year", "month", "service"],
    "ledger_versions": ["workbook_id", "year", "month", "service", *MEASURES, "first_export_id"],
    "kpis_per_export": ["export_id", "is_portfolio", "service"],
    "kpi_revisions": ["export_id", "is_portfolio", "service", "metric"],
    "no_data_tabs": ["workbook_id", "is_portfolio", "service"],
    "tab_scorecard": ["workbook_id", "is_portfolio", "service", "metric"],
    "kpi_basis_rows": ["workbook_id", "is_portfolio", "service", "year", "month", "row_no"],
    "yoy_basis_rows": ["workbook_id", "is_portfolio", "service", "year", "month", "row_no"],
    "chronological_view": ["workbook_id", "is_portfolio", "service", "position"],
    "monthly_channel_share": ["workbook_id", "is_portfolio", "service", "year", "month", "channel"],
    "monthly_yoy_deltas": ["workbook_id", "is_portfolio", "service", "month", "metric"],
    "guarded_refresh": ["export_id"],
    "year_end_forecast": ["workbook_id", "is_portfolio", "service", "metric"],
    "cpa_change_drivers": ["workbook_id", "service"],
    "roas_weighting_gap": ["workbook_id", "is_portfolio", "service", "year"],
}
for _s in ("yoy_spend_series", "yoy_funnel_series", "yoy_cum_revenue_series", "yoy_cpa_series",
           "yoy_channel_cpa_series", "funnel_series", "revenue_series", "cpa_series"):
    KEYS[_s] = ["workbook_id", "is_portfolio", "service", "year", "month", "row_no", "metric"]


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, tables, name):
    folder = os.path.join(data_root(), tables)
    if not os.path.isdir(folder):
        pytest.skip(f"no {tables} tables")
    df = getattr(jobs, name)(spark, folder)
    columns = df.columns
    actual = rows_of([r.asDict() for r in df.collect()], columns)
    con = duck_views(folder)
    cur = con.execute(reference_sql.QUERIES[name])
    ref_cols = [d[0] for d in cur.description]
    assert ref_cols == columns
    expected = rows_of([dict(zip(ref_cols, r)) for r in cur.fetchall()], columns)
    assert_same_rows(actual, expected, KEYS[name], columns)
