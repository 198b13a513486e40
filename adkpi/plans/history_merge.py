"""A history table of every cleaned line of every export, merged run by run.

Export files are immutable snapshots: lines sharing (export_id, row_no) are
copies.  Upserting by that key is therefore insert-if-absent, which needs
no rewrite of stored data: each merge appends only keys the table lacks.
A rerun, a file delivered twice or a resumed run after a failure appends
nothing twice, and no line is ever deleted.  The table is partitioned by
the export's UTC month, so a merge only reads the months its lines belong
to, and of those only the two key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ledger import EXPORT_KEY, clean_ledger
from ..schema import LEDGER_COLUMNS, SHEET_EXPORTS_SCHEMA, SHEET_ROWS_SCHEMA
from . import storage

MONTH = "export_month"


class ExportHistory:
    """The history table at ``path`` (Parquet, partitioned by export month)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self) -> DataFrame | None:
        if not storage.exists(self.spark, self.path):
            return None
        empty = clean_ledger(self.spark.createDataFrame([], SHEET_ROWS_SCHEMA), self.spark.createDataFrame([], SHEET_EXPORTS_SCHEMA))
        schema = T.StructType([*empty.select(*LEDGER_COLUMNS).schema.fields, T.StructField(MONTH, T.StringType())])
        return self.spark.read.schema(schema).parquet(self.path)

    def merge(self, rows: DataFrame, exports: DataFrame) -> None:
        """Clean ``rows`` (raw sheet lines) and append the keys not yet stored."""
        utc_day = F.date_from_unix_date(F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int"))
        month = F.date_format(utc_day, "yyyy-MM")
        stored = self._stored()
        if stored is not None:
            own = exports.join(rows.select("export_id").distinct(), "export_id", "left_semi")
            months = [r[0] for r in own.select(month).distinct().collect()]
            if not months:
                return
            known = stored.where(F.col(MONTH).isin(months)).select(*EXPORT_KEY)
            # Before the cleaning, which costs far more than the look-up.
            rows = rows.join(known, EXPORT_KEY, "left_anti")
        new = clean_ledger(rows, exports).withColumn(MONTH, month)
        (new.select(*LEDGER_COLUMNS, MONTH).sortWithinPartitions(MONTH)
         .write.mode("append").partitionBy(MONTH).parquet(self.path))

    def read(self) -> DataFrame:
        """The merged lines, in clean_ledger's columns."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(self.path)
        return stored.select(*LEDGER_COLUMNS)
