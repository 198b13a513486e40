"""Count landed export files per workbook and arrival day as a stream.

Each micro-batch appends its export records, then recomputes the touched
workbooks' day counts over all their landed exports: a late flag depends
on exports received earlier, so files arriving out of order are still
counted, and flagged, in their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import exports as export_ops
from ..schema import SHEET_EXPORTS_SCHEMA
from .ledger_sync import EXPORT_FIELDS
from .runner import BatchRunner
from .store import BatchLog, LandingStore, WorkbookVersions

_EXPORTS = T.StructType([f for f in SHEET_EXPORTS_SCHEMA.fields if f.name in EXPORT_FIELDS])
COUNTS_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("exports", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("max_lag_seconds", T.DoubleType()),
])


def day_counts(exports: DataFrame) -> DataFrame:
    """Exports, late exports and the worst lag per workbook and UTC arrival day."""
    late = export_ops.late_exports(exports).select("export_id", F.lit(1).alias("is_late"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int"))
    return (
        exports.join(late, "export_id", "left")
        .groupBy("workbook_id", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("exports"),
            F.coalesce(F.sum("is_late"), F.lit(0)).cast("long").alias("late"),
            F.max(export_ops.lag_seconds()).alias("max_lag_seconds"),
        )
    )


class ArrivalCounts:
    def __init__(self, spark: SparkSession, exports_landing: str, state: str, files_per_batch: int = 1,
                 compact_every: int = 50):
        self.spark, self.exports_landing, self.state = spark, exports_landing, state
        self.compact_every = compact_every
        self.files_per_batch = files_per_batch
        self.log = BatchLog(spark, f"{state}/store")
        self.landed = LandingStore(self.log, "landed_exports", _EXPORTS, "workbook_id")
        self.counts = WorkbookVersions(self.log, "counts", COUNTS_SCHEMA)
        self._runner = BatchRunner(self.handle)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.landed.append(batch, batch_id)
        touched = self.landed.read(among=[batch_id]).select("workbook_id").distinct()
        self.counts.write(batch_id, touched, day_counts(self.landed.read(touched)))
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.counts.compact(batch_id)

    def run(self, max_batches: int | None = None) -> None:
        """Process landed export records; with ``max_batches``, pause after
        that many micro-batches (the next run resumes from the checkpoint)."""
        stream = (
            self.spark.readStream.schema(SHEET_EXPORTS_SCHEMA)
            .option("maxFilesPerTrigger", str(self.files_per_batch))
            .option("recursiveFileLookup", "true").parquet(self.exports_landing)
        )
        self._runner.run(stream, f"{self.state}/_checkpoint", max_batches)

    def current(self) -> DataFrame:
        return self.counts.read()
