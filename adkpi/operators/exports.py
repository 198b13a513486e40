"""Reports over the export files themselves: deliveries, lateness, lag,
freshness, and what each snapshot changed against the one before.

A single workbook can be exported far more often than the rest, so nothing
here puts all exports of a workbook into one window partition.  Ordering
within a workbook is split by time buckets (one hour by default): windows
run per (workbook, bucket) and a second, much smaller window links each
bucket to its neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import MEASURES
from .ledger import latest_snapshot

BUCKET_SECONDS = 3_600


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def lag_seconds() -> Column:
    """received_at minus exported_at, in seconds with fraction."""
    return (_micros("received_at") - _micros("exported_at")) / F.lit(1_000_000.0)


def repeated_deliveries(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Export files with at least one line delivered more than once."""
    per_line = rows.groupBy("export_id", "row_no").agg(F.count(F.lit(1)).alias("n"))
    per_export = per_line.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("n") - 1).alias("extra_copies")
    ).where(F.col("extra_copies") > 0)
    return per_export.join(exports.select("export_id", "workbook_id"), "export_id").select(
        "export_id", "workbook_id", "lines", "extra_copies"
    )


def export_lag_quantiles(exports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per workbook: export count, approximate lag percentiles and the maximum.

    percentile_approx merges per-partition sketches, so a workbook with a
    huge number of exports is reduced map-side like any other.
    """
    q = F.percentile_approx(lag_seconds(), [0.5, 0.9, 0.99], accuracy)
    return exports.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("exports"), q.alias("q"), F.max(lag_seconds()).alias("max_lag")
    ).select(
        "workbook_id", "exports",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"), "max_lag",
    )


def export_freshness(workbooks: DataFrame, exports: DataFrame) -> DataFrame:
    """Per workbook: exports landed, first arrival, newest snapshot taken and received."""
    latest = latest_snapshot(exports).select(
        "workbook_id", "exports",
        F.col("exported_at").alias("last_exported_at"), F.col("received_at").alias("last_received_at"),
    )
    first = exports.groupBy("workbook_id").agg(F.min("received_at").alias("first_received_at"))
    return (
        workbooks.select("workbook_id")
        .join(latest, "workbook_id", "left")
        .join(first, "workbook_id", "left")
        .select(
            "workbook_id", F.coalesce("exports", F.lit(0)).cast("long").alias("exports"),
            "first_received_at", "last_exported_at", "last_received_at",
        )
    )


def _bucket(micros: Column, bucket_seconds: int) -> Column:
    return F.floor(micros / F.lit(bucket_seconds * 1_000_000))


def neighbours(exports: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each export with the previous and next export of its workbook in
    (exported_at, export_id) order; null at either end."""
    order = ["exported_at", "export_id"]
    e = exports.select("workbook_id", "export_id", "exported_at",
                       _bucket(_micros("exported_at"), bucket_seconds).alias("bucket"))
    inside = Window.partitionBy("workbook_id", "bucket").orderBy(*order)
    e = e.withColumn("prev_in", F.lag("export_id").over(inside)).withColumn(
        "next_in", F.lead("export_id").over(inside)
    )
    ends = e.groupBy("workbook_id", "bucket").agg(
        F.min(F.struct(*order))["export_id"].alias("first_id"),
        F.max(F.struct(*order))["export_id"].alias("last_id"),
    )
    across = Window.partitionBy("workbook_id").orderBy("bucket")
    ends = ends.select(
        "workbook_id", "bucket",
        F.lag("last_id").over(across).alias("prev_bucket_last"),
        F.lead("first_id").over(across).alias("next_bucket_first"),
    )
    return e.join(ends, ["workbook_id", "bucket"]).select(
        "workbook_id", "export_id", "exported_at",
        F.coalesce("prev_in", "prev_bucket_last").alias("previous_export_id"),
        F.coalesce("next_in", "next_bucket_first").alias("next_export_id"),
    )


def positions(exports: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Exports with ``position``, their number (from 0) in the workbook's
    (exported_at, export_id) order, and ``of``, the workbook's exports."""
    cell = ["workbook_id", "bucket"]
    e = exports.withColumn("bucket", _bucket(_micros("exported_at"), bucket_seconds))
    inside = F.row_number().over(Window.partitionBy(*cell).orderBy("exported_at", "export_id"))
    workbook = Window.partitionBy("workbook_id")
    earlier = workbook.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = e.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).select(
        *cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(workbook).alias("of"))
    return e.withColumn("inside", inside).join(sizes, cell).select(
        *exports.columns, (F.col("before") + F.col("inside") - 1).alias("position"), "of")


def last_known(exports: DataFrame, value: str, name: str, with_own: bool = False,
               bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null among the workbook's earlier
    exports, or the export's own value if it has one and ``with_own`` is set."""
    order, cell = ["exported_at", "export_id"], ["workbook_id", "bucket"]
    e = exports.withColumn("bucket", _bucket(_micros("exported_at"), bucket_seconds))
    inside = Window.partitionBy(*cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if with_own else -1)
    across = Window.partitionBy("workbook_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("value")))
    ends = e.groupBy(*cell).agg(F.max(known)["value"].alias("latest")).select(
        *cell, F.last("latest", ignorenulls=True).over(across).alias("before"))
    return e.withColumn("inside", F.last(value, ignorenulls=True).over(inside)).join(ends, cell).select(
        *exports.columns, F.coalesce("inside", "before").alias(name))


def late_exports(exports: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Exports that landed after a newer export of the same workbook had landed.

    Overtakers are counted, not paired.  The positions of an export and a newer
    one agree down to some binary digit, where the newer one has 1 and the
    other 0.  So each export takes part once per digit, in the group of those
    that agree above it, and an export with 0 there counts the members with 1
    that landed before it.  Work grows with n log n for a workbook of n exports.
    """
    known = exports.where("workbook_id is not null and exported_at is not null and received_at is not null")
    fields = ["workbook_id", "export_id", "exported_at", "received_at"]
    digits = F.sequence(F.lit(0), F.length(F.bin(F.col("of") - 1)) - 1)
    group, cell = ["workbook_id", "digit", "above"], ["workbook_id", "digit", "above", "bucket"]
    halves = (
        positions(known.select(*fields), bucket_seconds).where("of > 1")
        .select(*fields, "position", _micros("received_at").alias("landed"), F.explode(digits).alias("digit"))
        .withColumn("above", F.expr("shiftright(position, digit + 1)"))
        .withColumn("newer", F.expr("shiftright(position, digit) & 1"))
        .withColumn("bucket", _bucket(F.col("landed"), bucket_seconds))
    )
    inside = Window.partitionBy(*cell).orderBy("landed").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cells = halves.groupBy(*cell).agg(F.sum("newer").alias("n")).select(*cell, F.sum("n").over(earlier).alias("before"))
    overtakers = F.coalesce("inside", F.lit(0)) + F.coalesce("before", F.lit(0))
    return (
        halves.withColumn("inside", F.sum("newer").over(inside)).join(cells, cell).where("newer = 0")
        .groupBy(*fields, "position").agg(F.sum(overtakers).alias("overtaken_by")).where("overtaken_by > 0")
        .select("export_id", "workbook_id", "exported_at", "received_at", "overtaken_by", lag_seconds().alias("lag_seconds"))
    )


def snapshot_diff(ledger: DataFrame, exports: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """What each export changed against the previous export of its workbook.

    Lines are keyed by cleaned (year, month, service); a key is 'changed'
    when the multisets of its 18-measure tuples differ.  Each line is sent
    to the two comparisons it takes part in (as current and as previous),
    then compared per (comparison, key, tuple) by counting, not by pairing.
    """
    links = neighbours(exports, bucket_seconds)
    tup = F.struct(*MEASURES)
    sides = F.array(
        F.struct(F.col("export_id").alias("pair"), F.col("previous_export_id").alias("other"),
                 F.lit(1).alias("cur"), F.lit(0).alias("pre")),
        F.struct(F.col("next_export_id").alias("pair"), F.col("export_id").alias("other"),
                 F.lit(0).alias("cur"), F.lit(1).alias("pre")),
    )
    keyed = ledger.select("export_id", "year", "month", "service", tup.alias("t")).join(
        links.select("export_id", "workbook_id", "previous_export_id", "next_export_id"), "export_id"
    )
    spread = keyed.select("workbook_id", "year", "month", "service", "t", F.inline(sides)).where(
        F.col("pair").isNotNull() & F.col("other").isNotNull()
    )
    per_tuple = spread.groupBy("workbook_id", "pair", "other", "year", "month", "service", "t").agg(
        F.sum("cur").alias("c"), F.sum("pre").alias("p")
    )
    per_key = per_tuple.groupBy("workbook_id", "pair", "other", "year", "month", "service").agg(
        F.sum("c").alias("c"), F.sum("p").alias("p"), F.bool_or(F.col("c") != F.col("p")).alias("differs")
    )
    change = (
        F.when(F.col("p") == 0, F.lit("added"))
        .when(F.col("c") == 0, F.lit("removed"))
        .when(F.col("differs"), F.lit("changed"))
    )
    return per_key.select(
        "workbook_id", F.col("pair").alias("export_id"), F.col("other").alias("previous_export_id"),
        "year", "month", "service", change.alias("change"),
    ).where(F.col("change").isNotNull())
