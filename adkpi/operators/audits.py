"""Data-quality reports over headers, cells and the current ledger.

Sheets are kept by hand, so headers drift, cells hold text the cleaning turns
into 0, months are written with several labels and service names split by
case or spacing.  These reports make each of those visible; none of them
changes what the dashboard computes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..schema import CHANNELS, MEASURES, MEMO_HEADER, SOURCE_HEADERS
from .ledger import distinct_lines


def _normalized_header(x: Column) -> Column:
    """Header cell with outer white space and every inner U+0020 removed; case kept."""
    return F.regexp_replace(cells.strip_ws(x), " ", "")


def _header_lookup() -> Column:
    pairs = [*SOURCE_HEADERS, MEMO_HEADER]
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def header_map(exports: DataFrame) -> DataFrame:
    """One row per export and 1-based header position with the declared
    column the normalized header names, or null."""
    cells_ = exports.select("export_id", F.posexplode("header").alias("pos", "raw"))
    norm = _normalized_header(F.col("raw"))
    return cells_.select(
        "export_id",
        (F.col("pos") + 1).alias("position"),
        "raw",
        norm.alias("normalized"),
        F.try_element_at(_header_lookup(), norm).alias("column"),
    )


def header_drift_report(exports: DataFrame) -> DataFrame:
    """Per export: declared columns missing, extra headers and collisions.

    An export whose normalized headers collide is not valid: two cells would
    claim the same column.
    """
    norm = F.transform("header", _normalized_header)
    declared = F.array(*[F.struct(F.lit(src).alias("src"), F.lit(name).alias("name"))
                         for src, name in SOURCE_HEADERS])
    sources = F.array(*[F.lit(src) for src, _ in SOURCE_HEADERS])
    with_norm = exports.select("export_id", "workbook_id", norm.alias("norm"))
    missing = F.transform(
        F.filter(declared, lambda d: ~F.array_contains(F.col("norm"), d["src"])), lambda d: d["name"]
    )
    extra = F.filter("norm", lambda h: ~F.array_contains(sources, h))
    collisions = F.array_distinct(
        F.filter("norm", lambda h: F.size(F.filter(F.col("norm"), lambda g: g == h)) > 1)
    )
    return with_norm.select(
        "export_id", "workbook_id",
        missing.alias("missing"), extra.alias("extra"), collisions.alias("collisions"),
    ).withColumn("valid", F.size("collisions") == 0)


def _zeroed(c: str) -> Column:
    """1 when a typed cell is unreadable and so silently becomes 0."""
    raw = F.col(c)
    text = cells.roas_text(raw) if c == "roas" else raw
    bad = raw.isNotNull() & (cells.strip_ws(raw) != "") & ~cells.is_readable(text)
    return F.when(bad, F.lit(1)).otherwise(F.lit(0))


def coercion_audit(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Per export and measure, the number of unreadable cells turned into 0.

    Counts are summed per export first (map-side partial aggregation), and
    only the per-export totals are unpivoted.
    """
    per_export = distinct_lines(rows, MEASURES).groupBy("export_id").agg(
        *[F.sum(_zeroed(c)).alias(c) for c in MEASURES]
    )
    long = per_export.select(
        "export_id",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("zeroed"))
                           for c in MEASURES])),
    ).where(F.col("zeroed") > 0)
    return long.join(exports.select("export_id", "workbook_id"), "export_id").select(
        "export_id", "workbook_id", "column_name", "zeroed"
    )


def period_labels(rows: DataFrame) -> DataFrame:
    """Every raw (year, month) label pair with what cleaning makes of it."""
    pairs = distinct_lines(rows, ["year", "month"]).groupBy(
        F.col("year").alias("raw_year"), F.col("month").alias("raw_month")
    ).agg(F.count(F.lit(1)).alias("lines"))
    month = cells.key_text(F.col("raw_month"))
    return pairs.select(
        "raw_year", "raw_month",
        cells.year_label(F.col("raw_year")).alias("year"),
        month.alias("month"),
        cells.month_ordinal(month).alias("month_num"),
        "lines",
    )


def roas_audit(rows: DataFrame) -> DataFrame:
    """How each typed ROAS cell was read: kept, scaled from a multiple, or unreadable."""
    return distinct_lines(rows, ["roas"]).where(F.col("roas").isNotNull()).select(
        "export_id", "row_no", F.col("roas").alias("raw"),
        cells.roas(F.col("roas")).alias("roas"),
        cells.roas_rule(F.col("roas")).alias("rule"),
    )


def manual_cpa_overrides(current_raw: DataFrame) -> DataFrame:
    """Current lines whose hand-typed channel CPA survived cleaning, next to
    channel spend / sign-ups (null when undefined or not finite)."""
    per_channel = F.array(*[
        F.struct(
            F.lit(name).alias("channel"),
            cells.read_number(F.col(cpa)).alias("entered"),
            cells.measure(F.col(spend)).alias("spend"),
            cells.measure(F.col(signups)).alias("signups"),
        )
        for name, spend, signups, cpa in CHANNELS
    ])
    long = current_raw.select(
        "workbook_id", "row_no",
        cells.year_label(F.col("year")).alias("year"),
        cells.key_text(F.col("month")).alias("month"),
        cells.key_text(F.col("service")).alias("service"),
        F.inline(per_channel),
    ).where(F.col("entered").isNotNull() & cells.is_finite(F.col("entered")) & (F.col("entered") > 0))
    quotient = F.when(F.col("signups") > 0, F.col("spend") / F.col("signups"))
    computed = F.when(quotient.isNotNull() & cells.is_finite(quotient), quotient)
    return long.select(
        "workbook_id", "row_no", "year", "month", "service", "channel", "entered",
        computed.alias("computed"),
    )


def duplicate_grain_report(ledger: DataFrame) -> DataFrame:
    """(year, month, service) keys on more than one line of a current sheet."""
    same = F.lit(True)
    for m in MEASURES:
        same = same & (F.min(m) == F.max(m))
    return (
        ledger.groupBy("workbook_id", "year", "month", "service")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_list("row_no")).alias("row_nos"),
            same.alias("identical"),
        )
        .where(F.col("lines") > 1)
    )


def month_label_conflicts(ledger: DataFrame) -> DataFrame:
    """Months a sheet writes with two or more labels ('1월', '01월', '1')."""
    return (
        ledger.where(F.col("month_num") > 0)
        .groupBy("workbook_id", "service", "year", "month_num")
        .agg(F.array_sort(F.collect_set("month")).alias("labels"), F.count(F.lit(1)).alias("lines"))
        .where(F.size("labels") >= 2)
    )


def service_name_variants(ledger: DataFrame) -> DataFrame:
    """Service labels of one sheet that differ only by case or white space."""
    folded = F.lower(F.regexp_replace("service", cells.WHITESPACE, ""))
    return (
        ledger.groupBy("workbook_id", folded.alias("folded"))
        .agg(F.array_sort(F.collect_set("service")).alias("variants"), F.count(F.lit(1)).alias("lines"))
        .where(F.size("variants") >= 2)
    )


def unreadable_periods(ledger: DataFrame) -> DataFrame:
    """Current lines whose labels cannot place them in a calendar month."""
    bad_year = ~cells.is_calendar_year(F.col("year"))
    bad_month = ~F.col("month_num").between(1, 12)
    reason = (
        F.when(bad_year & bad_month, F.lit("both"))
        .when(bad_year, F.lit("year"))
        .when(bad_month, F.lit("month"))
    )
    return ledger.where(bad_year | bad_month).select(
        "workbook_id", "row_no", "year", "month", "month_num", "service", reason.alias("reason")
    )


def cum_revenue_check(ledger: DataFrame) -> DataFrame:
    """Lines whose hand-kept cumulative new revenue is off the running sum of
    new revenue (same workbook, service and year, months up to the line's).

    Lines without a month number (0) come first in their year: they count, but
    are not checked.
    """
    # A range of months, so that all lines of the same month are in the sum.
    so_far = Window.partitionBy("workbook_id", "service", "year").orderBy("month_num").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (
        ledger.where(F.col("month_num").between(0, 12))
        .withColumn("expected", F.sum("new_revenue").over(so_far)).where("month_num > 0")
        .where((F.col("cum_new_revenue") != F.col("expected")) & (F.abs(F.col("cum_new_revenue") - F.col("expected")) > 0.5))
        .select("workbook_id", "row_no", "year", "month", "month_num", "service",
                F.col("cum_new_revenue").alias("supplied"), "expected")
    )


def tab_coverage(ledger: DataFrame, tabs: DataFrame) -> DataFrame:
    """Services with rows against services with a tab, per workbook."""
    have = ledger.groupBy("workbook_id", "service").agg(F.count(F.lit(1)).alias("lines")).select(
        "workbook_id", "service", "lines", F.lit(True).alias("has_rows"), F.lit(False).alias("has_tab")
    )
    tabbed = tabs.select(
        "workbook_id", "service", F.lit(0).cast("long").alias("lines"),
        F.lit(False).alias("has_rows"), F.lit(True).alias("has_tab"),
    )
    return have.unionByName(tabbed).groupBy("workbook_id", "service").agg(
        F.bool_or("has_rows").alias("has_rows"), F.bool_or("has_tab").alias("has_tab"),
        F.sum("lines").alias("lines"),
    )
