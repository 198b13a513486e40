"""Which exports are fit to be shown: broken ones are held back with their reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import SOURCE_HEADERS
from .audits import header_drift_report
from .exports import BUCKET_SECONDS, last_known

#: Columns that cards or charts read.
SHOWN = ["year", "month", "service", "ad_spend", "naver_spend", "google_spend", "ad_signups", "naver_signups",
         "google_signups", "total_signups", "new_paid", "new_revenue", "roas", "cum_new_revenue"]


def count_lines(rows: DataFrame, exports: DataFrame) -> DataFrame:
    """Exports with ``lines``, the number of their different lines (0 if none landed)."""
    counts = rows.select("export_id", "row_no").distinct().groupBy("export_id").agg(F.count(F.lit(1)).alias("lines"))
    return exports.join(counts, "export_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)).cast("long"))


def check_exports(counted: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per export of ``count_lines``: why it is held back, and which export its workbook shows from then on.

    ``reasons`` is empty for a sound export.  A sheet that lost more than half of its
    lines is held back once: the next export is compared with the short one, so a
    sheet that stays short is accepted.  Exports are taken in the order in which they
    were made, not in which they landed.
    """
    drift = header_drift_report(counted)
    headers = drift.select(
        "export_id", F.arrays_overlap("missing", F.array(*map(F.lit, SHOWN))).alias("incomplete"),
        F.arrays_overlap("collisions", F.array(*[F.lit(source) for source, _ in SOURCE_HEADERS])).alias("colliding"))
    seen = counted.select("workbook_id", "export_id", "exported_at", "lines", F.nullif("lines", F.lit(0)).alias("some"))
    reasons = F.array_compact(F.array(
        F.when(F.col("incomplete"), F.lit("missing column")),
        F.when(F.col("colliding"), F.lit("colliding headers")),
        F.when(F.col("lines") == 0, F.lit("no lines")),
        F.when((F.col("lines") > 0) & (F.col("lines") * 2 < F.col("earlier")), F.lit("few lines"))))
    checked = last_known(seen, "some", "earlier", bucket_seconds=bucket_seconds).join(headers, "export_id").select(
        "workbook_id", "export_id", "exported_at", "lines", reasons.alias("reasons"))
    sound = checked.withColumn("sound", F.when(F.size("reasons") == 0, F.col("export_id")))
    return last_known(sound, "sound", "published_export_id", True, bucket_seconds).drop("sound")
