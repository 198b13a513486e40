"""From landed sheet lines to the cleaned ledger and the current snapshot.

A sheet export is a full snapshot of a workbook's sheet.  ``clean_ledger``
keeps every line of every export; ``current_ledger`` keeps only each
workbook's newest export, so a deleted line disappears and a corrected value
replaces the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..schema import CHANNELS, LEDGER_COLUMNS, MEASURES

EXPORT_KEY = ["export_id", "row_no"]


def distinct_lines(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One line per (export_id, row_no): lines sharing that key are exact
    copies of one delivery, so a whole-row distinct removes them.

    Lines are brought together by export first.  Copies are then folded among the
    lines of one share of the exports, where folding them before the shuffle would
    keep every line that a task reads in memory.  Joins by export need no other
    shuffle.  ``columns`` limits the line to the cells a report needs (the key is
    always kept), so a narrow report hashes narrow rows.
    """
    if columns is not None:
        rows = rows.select(*EXPORT_KEY, *[c for c in columns if c not in EXPORT_KEY])
    return rows.repartition("export_id").distinct()


def latest_snapshot(exports: DataFrame) -> DataFrame:
    """Each workbook's current export: greatest exported_at, ties to the greater
    export_id (received_at plays no part), with the workbook's export count."""
    newest = F.max(F.struct("exported_at", "export_id", "received_at"))
    return (
        exports.groupBy("workbook_id")
        .agg(newest.alias("s"), F.count(F.lit(1)).alias("exports"))
        .select(
            "workbook_id",
            F.col("s.export_id").alias("export_id"),
            F.col("s.exported_at").alias("exported_at"),
            F.col("s.received_at").alias("received_at"),
            "exports",
        )
    )


def with_export(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Attach workbook_id and exported_at of each line's export."""
    return lines.join(exports.select("export_id", "workbook_id", "exported_at"), "export_id")


def clean_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """Type the raw cells of lines that carry workbook_id and exported_at.

    Keys are trimmed of any Unicode white space (null -> ''), the year loses
    one trailing '.0', measures become doubles with unreadable text as 0,
    ROAS multiples are scaled to percent and channel CPAs are filled from
    spend / sign-ups unless typed by hand.  No line is dropped.  ``kept`` names
    further columns to keep.
    """
    parsed = lines.select(
        *kept, "workbook_id", "export_id", "exported_at", "row_no",
        cells.year_label(F.col("year")).alias("year"),
        cells.key_text(F.col("month")).alias("month"),
        cells.key_text(F.col("service")).alias("service"),
        *[
            (cells.roas(F.col(m)) if m == "roas" else cells.measure(F.col(m))).alias(m)
            for m in MEASURES
        ],
        "memo",
    )
    cpa = {
        cpa_col: cells.channel_cpa(F.col(cpa_col), F.col(spend), F.col(signups))
        for _, spend, signups, cpa_col in CHANNELS
    }
    return parsed.withColumns(cpa).withColumn(
        "month_num", cells.month_ordinal(F.col("month"))
    ).select(*kept, *LEDGER_COLUMNS)


def clean_ledger(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Every distinct line of every export, cleaned."""
    return clean_lines(with_export(distinct_lines(rows), exports))


def current_lines(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Raw distinct lines of each workbook's current export.

    The join to the current exports runs first: it keeps a small share of all
    lines, so the de-duplication only sees current lines.
    """
    current = latest_snapshot(exports).select("export_id", "workbook_id", "exported_at")
    return distinct_lines(rows.join(current, "export_id"))


def current_ledger(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """The cleaned lines of current exports: the ledger every report reads."""
    return clean_lines(current_lines(rows, exports))
