"""Landing tables read with declared schemas: every sheet cell stays text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schema import SHEET_EXPORTS_SCHEMA, SHEET_ROWS_SCHEMA, WORKBOOKS_SCHEMA

_SCHEMAS = {
    "workbooks": WORKBOOKS_SCHEMA,
    "sheet_exports": SHEET_EXPORTS_SCHEMA,
    "sheet_rows": SHEET_ROWS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workbooks")


def sheet_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_exports")


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")
