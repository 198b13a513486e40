"""Query entry points: each takes a SparkSession and the folder holding the
landing tables (``workbooks``, ``sheet_exports``, ``sheet_rows`` as Parquet)
and returns the query's result as a DataFrame, without running an action.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.cells import strip_ws
from .operators import audits, benchmarks, exports, history, kpis, ledger, periods, planning, repairs, series, versions, views
from .plans import dashboard, storage
from .schema import SCOPE
from .sources import tables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.current_ledger(tables.sheet_rows(spark, data_dir), tables.sheet_exports(spark, data_dir))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.scope_rows(_current(spark, data_dir))


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.month_stats(_current(spark, data_dir))


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every export, cleaned and typed."""
    return ledger.clean_ledger(tables.sheet_rows(spark, data_dir), tables.sheet_exports(spark, data_dir))


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned lines of each workbook's newest export."""
    return _current(spark, data_dir)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook's current export and its number of exports."""
    return ledger.latest_snapshot(tables.sheet_exports(spark, data_dir))


def portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One portfolio row per workbook, year and month label."""
    return views.portfolio_monthly(_current(spark, data_dir))


def service_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines with CPAs recomputed from spend and sign-ups."""
    return views.service_monthly(_current(spark, data_dir))


def active_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-year and YoY activity per scope, year and month label."""
    return periods.active_months(_stats(spark, data_dir))


def comparison_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year months each scope's YoY comparison uses."""
    return kpis.comparison_months(_stats(spark, data_dir), tables.workbooks(spark, data_dir))


def year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven KPIs per scope and year over active months."""
    return kpis.year_kpis(_stats(spark, data_dir))


def yoy_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report-year KPIs against the same months of the compare year."""
    return kpis.yoy_kpis(_stats(spark, data_dir), tables.workbooks(spark, data_dir))


def yoy_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """YoY of every year of every scope against the year before."""
    return kpis.yoy_all_years(_stats(spark, data_dir))


def scorecard(spark: SparkSession, data_dir: str, report_year: int | None = None,
              compare_year: int | None = None) -> DataFrame:
    """Every KPI card, for each workbook's own years or for those given."""
    workbooks = tables.workbooks(spark, data_dir)
    if report_year:
        workbooks = dashboard.with_years(workbooks, report_year, compare_year)
    return kpis.scorecard(_stats(spark, data_dir), workbooks)


def tab_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards of the portfolio and the tabbed services only."""
    wb = tables.workbooks(spark, data_dir)
    return kpis.tab_scorecard(kpis.scorecard(_stats(spark, data_dir), wb), wb)


def no_data_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabs that would show a no-data notice for the report year."""
    return kpis.no_data_tabs(_stats(spark, data_dir), tables.workbooks(spark, data_dir))


def kpi_basis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """View rows behind each single-year KPI."""
    return periods.kpi_basis_rows(_rows(spark, data_dir))


def yoy_basis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """View rows behind each YoY comparison, by role."""
    return periods.yoy_basis_rows(_rows(spark, data_dir), tables.workbooks(spark, data_dir))


def chronological_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both monthly views with an explicit report-order position."""
    return periods.chronological_view(_rows(spark, data_dir))


def channel_spend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naver/Google split of each scope-year's channel spend."""
    return series.channel_spend_share(_stats(spark, data_dir))


def monthly_channel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naver/Google split of each scope's monthly channel spend."""
    return series.monthly_channel_share(_stats(spark, data_dir))


def monthly_yoy_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-by-month change of four measures against the compare year."""
    return series.monthly_yoy_deltas(_stats(spark, data_dir), tables.workbooks(spark, data_dir))


def _yoy_series(kind: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return series.yoy_series(_rows(spark, data_dir), tables.workbooks(spark, data_dir), kind)
    return run


def _series(kind: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return series.series(_rows(spark, data_dir), kind)
    return run


def yoy_spend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ad spend of both compared years, in 100 million won."""
    return _yoy_series("spend")(spark, data_dir)


def yoy_funnel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sign-ups and new paying customers of both compared years."""
    return _yoy_series("funnel")(spark, data_dir)


def yoy_cum_revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cumulative new revenue of both compared years, in 100 million won."""
    return _yoy_series("cum_revenue")(spark, data_dir)


def yoy_cpa_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ad sign-up and paying-customer CPA of both compared years."""
    return _yoy_series("cpa")(spark, data_dir)


def yoy_channel_cpa_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly recomputed Naver and Google CPA of both compared years."""
    return _yoy_series("channel_cpa")(spark, data_dir)


def funnel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sign-ups and new paying customers per scope and year."""
    return _series("funnel")(spark, data_dir)


def revenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly new and cumulative new revenue, in 100 million won."""
    return _series("revenue")(spark, data_dir)


def cpa_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ad, paying-customer and channel CPAs per scope and year."""
    return _series("all_cpa")(spark, data_dir)


def _raw(spark: SparkSession, data_dir: str):
    return tables.sheet_rows(spark, data_dir), tables.sheet_exports(spark, data_dir)


def header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export header cell mapped to its declared column."""
    return audits.header_map(tables.sheet_exports(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and colliding headers per export."""
    return audits.header_drift_report(tables.sheet_exports(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable cells silently turned into 0, per export and column."""
    return audits.coercion_audit(*_raw(spark, data_dir))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw year/month label pairs with their cleaned forms."""
    return audits.period_labels(tables.sheet_rows(spark, data_dir))


def roas_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each typed ROAS cell was read."""
    return audits.roas_audit(tables.sheet_rows(spark, data_dir))


def manual_cpa_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-typed channel CPAs kept in the current ledger."""
    return audits.manual_cpa_overrides(ledger.current_lines(*_raw(spark, data_dir)))


def duplicate_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated on several lines of a current sheet."""
    return audits.duplicate_grain_report(_current(spark, data_dir))


def month_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months written with more than one label."""
    return audits.month_label_conflicts(_current(spark, data_dir))


def service_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service labels differing only by case or spaces."""
    return audits.service_name_variants(_current(spark, data_dir))


def unreadable_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose year or month cannot be placed."""
    return audits.unreadable_periods(_current(spark, data_dir))


def cum_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-kept cumulative revenue against the running sum of new revenue."""
    return audits.cum_revenue_check(_current(spark, data_dir))


def tab_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tabbed services against services with rows."""
    return audits.tab_coverage(_current(spark, data_dir), kpis.trimmed_tabs(tables.workbooks(spark, data_dir)))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files whose lines landed more than once."""
    return exports.repeated_deliveries(*_raw(spark, data_dir))


def late_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports that landed after a newer one of the same workbook."""
    return exports.late_exports(tables.sheet_exports(spark, data_dir))


def export_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate landing-delay percentiles per workbook."""
    return exports.export_lag_quantiles(tables.sheet_exports(spark, data_dir))


def export_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export counts and newest snapshot times per workbook."""
    return exports.export_freshness(tables.workbooks(spark, data_dir), tables.sheet_exports(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines added, removed or edited by each export."""
    rows, exp = _raw(spark, data_dir)
    return exports.snapshot_diff(ledger.clean_ledger(rows, exp), exp)


def ledger_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all snapshots as line versions with the time they were valid, and return that table."""
    rows, exp = _raw(spark, data_dir)
    run = storage.new_run(_output_root(spark, data_dir, "ledger-versions"))
    # Copies of a line, its export and its position all meet by export: the lines move once for the three.
    lines = ledger.clean_ledger(rows.repartition("export_id"), exp)
    versions.ledger_versions(lines, exp).write.parquet(run)
    storage.mark_complete(spark, run)
    return spark.read.parquet(run)


def kpis_per_export(spark: SparkSession, data_dir: str, line_versions: str | None = None) -> DataFrame:
    """Report-year KPIs of every snapshot.

    ``line_versions`` names a table that ``ledger_versions`` wrote; it is then read
    instead of all sheet lines.
    """
    rows, exp = _raw(spark, data_dir)
    if line_versions:
        return history.kpis_from_versions(spark.read.parquet(line_versions), exp, tables.workbooks(spark, data_dir))
    return history.kpis_per_export(ledger.clean_ledger(rows, exp), tables.workbooks(spark, data_dir))


def kpi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs that changed between consecutive snapshots."""
    rows, exp = _raw(spark, data_dir)
    per_export = history.kpis_per_export(ledger.clean_ledger(rows, exp), tables.workbooks(spark, data_dir))
    return history.kpi_revisions(per_export, exp)


def cpa_benchmark_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate CPA quartiles across all services per year."""
    return benchmarks.cpa_benchmark_quantiles(kpis.year_kpis(_stats(spark, data_dir)))


def approx_active_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct spending services per calendar month."""
    return benchmarks.approx_active_services(_current(spark, data_dir))


def _output_root(spark: SparkSession, data_dir: str, name: str) -> str:
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return f"{storage.work_dir(spark).rstrip('/')}/{name}-{tag}"


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole dashboard job into the session's shared work folder and
    return the per-workbook refresh summary."""
    return dashboard.refresh(
        spark, tables.workbooks(spark, data_dir), tables.sheet_exports(spark, data_dir),
        tables.sheet_rows(spark, data_dir), _output_root(spark, data_dir, "dashboard"),
    )


def guarded_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the dashboard job on sound exports only and return, per export, why it is held back."""
    return dashboard.guarded_refresh(
        spark, tables.workbooks(spark, data_dir), tables.sheet_exports(spark, data_dir),
        tables.sheet_rows(spark, data_dir), _output_root(spark, data_dir, "dashboard-guarded"),
    )


def dashboard_for_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards for the dashboard menu's three choices: 2026 against 2025, 2025 alone and 2026 alone."""
    rows, exp = _raw(spark, data_dir)
    cards = dashboard.cards_for_years(
        spark, exp, rows, [(2026, 2025), (2025, None), (2026, None)], _output_root(spark, data_dir, "dashboard-years"))
    return cards.select(*SCOPE, "mode", "year", "metric", "current", "prior")


def repaired_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card as shown and as it would be without misread numbers and periods."""
    return repairs.repaired_scorecard(ledger.current_lines(*_raw(spark, data_dir)), tables.workbooks(spark, data_dir))


def month_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a month's figures keep changing after the month."""
    return history.month_settling(*_raw(spark, data_dir))


def roas_weighting_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain-mean card ROAS against spend-weighted and revenue-based ROAS."""
    return kpis.roas_weighting_gap(_stats(spark, data_dir))


def service_share_of_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's share of its workbook's monthly spend and sign-ups."""
    return planning.service_share_of_portfolio(_current(spark, data_dir))


def channel_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one more sign-up costs, per service and ad channel."""
    return planning.channel_response(_current(spark, data_dir))


def budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split of each workbook's ad budget that promises the most sign-ups."""
    return planning.budget_plan(_current(spark, data_dir), tables.workbooks(spark, data_dir))


def year_end_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where spend, sign-ups, paying customers and revenue will end the report year."""
    return planning.year_end_forecast(_current(spark, data_dir), tables.workbooks(spark, data_dir))


def cpa_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which services moved the cost per ad sign-up, by their price or by their share."""
    return kpis.cpa_change_drivers(_stats(spark, data_dir), tables.workbooks(spark, data_dir))


def tab_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that a tab without rows may have meant, for configured and requested tabs."""
    asked = spark.read.parquet(tables.table_path(data_dir, "tab_requests")).select(
        "workbook_id", strip_ws(F.col("label")).alias("service")).where("service is not null")
    return planning.tab_name_suggestions(_current(spark, data_dir), kpis.trimmed_tabs(tables.workbooks(spark, data_dir)).unionByName(asked))
