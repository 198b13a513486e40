"""KPIs of every snapshot, not only the newest, and how they were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..schema import KPI_METRICS
from . import kpis, views
from .exports import BUCKET_SECONDS, neighbours, positions
from .ledger import distinct_lines, latest_snapshot

SNAPSHOT = ("workbook_id", "export_id", "exported_at")


def kpis_per_export(ledger: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Report-year KPIs of each export's own lines, as if it were current.

    ``ledger`` is the cleaned ledger of all exports.  Lines outside the
    report year are dropped before any aggregation.
    """
    years = workbooks.select("workbook_id", F.col("report_year").cast("string").alias("year"))
    lines = ledger.join(years, ["workbook_id", "year"], "left_semi")
    stats = views.month_stats(lines, SNAPSHOT)
    return kpis.year_kpis(stats, SNAPSHOT).select(
        "export_id", "workbook_id", "exported_at", "is_portfolio", "service", *KPI_METRICS
    )


def kpis_from_versions(versions: DataFrame, exports: DataFrame, workbooks: DataFrame) -> DataFrame:
    """The same KPIs from line versions (``versions.ledger_versions``).

    They change only with the exports at which a line of the report year begins or
    ends, so they are computed once for each such state of the sheet, and every
    export shows its state's KPIs.
    """
    years = workbooks.select("workbook_id", F.col("report_year").cast("string").alias("year"))
    order = positions(exports.select("workbook_id", "export_id", "exported_at")).withColumnRenamed("of", "all")
    begin = order.select(F.col("export_id").alias("first_export_id"), F.col("position").alias("begins"))
    lines = (versions.join(years, ["workbook_id", "year"], "left_semi").join(begin, "first_export_id")
             .withColumn("ends", F.col("begins") + F.col("exports")))

    changes = lines.select("workbook_id", F.explode(F.array("begins", "ends")).alias("position")).distinct()
    states = positions(order.join(changes, ["workbook_id", "position"]).withColumnRenamed("position", "begins")).withColumnRenamed("position", "state")
    following = states.select("workbook_id", F.col("begins").alias("ends"), F.col("state").alias("until"))
    held = (lines.join(states.select("workbook_id", "begins", "state", "of"), ["workbook_id", "begins"]).join(following, ["workbook_id", "ends"], "left")
            .withColumn("state", F.explode(F.sequence("state", F.coalesce("until", "of") - 1)))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))))
    unit = ("workbook_id", "state")
    found = kpis.year_kpis(views.month_stats(held, unit), unit)

    ends = following.select("workbook_id", (F.col("until") - 1).alias("state"), "ends")
    shown = (states.select("workbook_id", "state", "begins", "all").join(ends, ["workbook_id", "state"], "left")
             .select("workbook_id", "state", F.explode(F.sequence("begins", F.coalesce("ends", "all") - 1)).alias("position"))
             .join(order, ["workbook_id", "position"]))
    return found.join(shown, ["workbook_id", "state"]).select(
        "export_id", "workbook_id", "exported_at", "is_portfolio", "service", *KPI_METRICS)


def kpi_revisions(per_export: DataFrame, exports: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """KPIs that changed between consecutive snapshots of a workbook.

    Each export's KPI rows go to the comparison with its predecessor (as
    current) and with its successor (as previous); a group per comparison,
    scope and metric then holds at most one value of each side.
    """
    links = neighbours(exports, bucket_seconds).select("export_id", "previous_export_id", "next_export_id")
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in KPI_METRICS])
    long = per_export.select("export_id", "workbook_id", "is_portfolio", "service", F.inline(values))
    sides = F.array(
        F.struct(F.col("export_id").alias("pair"), F.col("previous_export_id").alias("other"),
                 F.lit(True).alias("is_cur")),
        F.struct(F.col("next_export_id").alias("pair"), F.col("export_id").alias("other"),
                 F.lit(False).alias("is_cur")),
    )
    spread = long.join(links, "export_id").select(
        "workbook_id", "is_portfolio", "service", "metric", "value", F.inline(sides)
    ).where(F.col("pair").isNotNull() & F.col("other").isNotNull())
    # Comparisons whose current side has no KPI rows still pair with the
    # predecessor's rows, so both sides come from the links, not from KPI rows.
    agg = spread.groupBy("workbook_id", "pair", "other", "is_portfolio", "service", "metric").agg(
        F.max(F.when(F.col("is_cur"), F.col("value"))).alias("current"),
        F.max(F.when(~F.col("is_cur"), F.col("value"))).alias("previous"),
        F.bool_or("is_cur").alias("has_cur"),
        F.bool_or(~F.col("is_cur")).alias("has_pre"),
    )
    scale = F.greatest(F.abs("current"), F.abs("previous"))
    # Equal infinite values are no change; a finite value against an infinite one is.
    differ = F.when(F.col("current") == F.col("previous"), False).when(scale == float("inf"), True).otherwise(
        F.abs(F.col("current") - F.col("previous")) > F.lit(1e-9) * scale
    )
    changed = (F.col("has_cur") != F.col("has_pre")) | differ
    return agg.where(changed).select(
        "workbook_id", F.col("pair").alias("export_id"), F.col("other").alias("previous_export_id"),
        "is_portfolio", "service", "metric", "previous", "current",
    )


SETTLING_METRICS = ["ad_spend", "ad_signups", "new_paid", "new_revenue"]


def month_settling(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """How often, and by how much, a month's figures still differed from today's
    when the month was ``age`` months old, per workbook and metric.

    Every export is compared with its workbook's current one over all calendar
    months that either holds.  A month's sums are sent to the comparisons they
    take part in: those of an older export to its own, those of the current
    export to each older one's.
    """
    month = cells.month_ordinal(cells.key_text(F.col("month")))
    lines = distinct_lines(rows, ["year", "month", *SETTLING_METRICS]).select(
        "export_id", cells.year_label(F.col("year")).alias("year"), month.alias("month_num"),
        *[cells.measure(F.col(m)).alias(m) for m in SETTLING_METRICS])
    monthly = (
        lines.where(cells.is_calendar_year(F.col("year")) & F.col("month_num").between(1, 12))
        .groupBy("export_id", (F.col("year").cast("int") * 12 + F.col("month_num")).alias("month"))
        .agg(*[F.sum(m).alias(m) for m in SETTLING_METRICS])
    )
    latest = latest_snapshot(exports).select("workbook_id", F.col("export_id").alias("latest_id"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / 86_400_000_000).cast("int"))
    sides = F.array(F.struct(F.col("export_id").alias("source"), F.lit(False).alias("now")),
                    F.struct(F.col("latest_id").alias("source"), F.lit(True).alias("now")))
    links = exports.join(latest, "workbook_id").where("export_id != latest_id").select(
        "workbook_id", F.col("export_id").alias("pair"), (F.year(day) * 12 + F.month(day)).alias("taken"), F.inline(sides))
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in SETTLING_METRICS])

    def side(now: bool):
        return F.sum(F.when(F.col("now") == now, F.col("value")).otherwise(0.0))

    compared = (
        monthly.join(links, monthly.export_id == links.source).where("taken >= month")
        .select("workbook_id", "pair", "month", (F.col("taken") - F.col("month")).alias("age"), "now", F.inline(values))
        .groupBy("workbook_id", "pair", "month", "age", "metric").agg(side(False).alias("then"), side(True).alias("today"))
    )
    scale = F.greatest(F.abs("then"), F.abs("today"))
    same = (F.col("then") == F.col("today")) | (
        (scale < float("inf")) & (F.abs(F.col("then") - F.col("today")) <= F.lit(1e-9) * scale))
    return compared.groupBy("workbook_id", "metric", "age").agg(
        F.count(F.lit(1)).alias("compared"), F.count_if(same).alias("settled"),
        F.sum("then").alias("value_then"), F.sum("today").alias("value_now"))
