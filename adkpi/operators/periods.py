"""Which months count: activity flags, KPI and YoY basis rows, report order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .kpis import comparison_frame, scope_columns
from .views import WORKBOOK, kpi_active, yoy_active


def active_months(stats: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Per scope, year and month label: whether the month is active for the
    single-year KPIs and for the YoY comparison (the two tests differ)."""
    return stats.select(*scope_columns(unit), "year", "month", "month_num", "kpi_active", "yoy_active")


def kpi_basis_rows(rows: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """The view rows each single-year KPI is computed from: all rows of the
    year's active months, or every row of the year (``fallback``) without one.

    Both windows share the partitioning on (scope, year): at most one sheet's
    lines of a year.
    """
    year = [*scope_columns(unit), "year"]
    return (
        rows.withColumn("fallback", ~F.bool_or(kpi_active()).over(Window.partitionBy(*year)))
        .withColumn("active", F.bool_or(kpi_active()).over(Window.partitionBy(*year, "month")))
        .where(F.col("active") | F.col("fallback"))
        .select(*year, "month", "row_no", "fallback")
    )


def yoy_basis_rows(rows: DataFrame, workbooks: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """View rows of both compared years whose label is a comparison month."""
    flagged = rows.withColumns({"kpi_active": kpi_active(), "yoy_active": yoy_active()})
    role = F.explode(F.array_compact(F.array(
        F.when(F.col("is_cur"), F.lit("current")), F.when(F.col("is_pri"), F.lit("prior"))
    )))
    return comparison_frame(flagged, workbooks, unit).select("*", role.alias("role")).select(
        *scope_columns(unit), "role", "year", "month", "row_no")


def chronological_view(rows: DataFrame, unit: Sequence[str] = WORKBOOK) -> DataFrame:
    """Both monthly views in report order with an explicit 1-based position:
    year text, then month ordinal, then month label, then row_no."""
    order = Window.partitionBy(*scope_columns(unit)).orderBy("year", "month_num", "month", "row_no")
    return rows.select(
        *scope_columns(unit), "year", "month", "month_num", "row_no", F.row_number().over(order).alias("position"))
