"""Vectors of a table as matrices, without those that can't be searched."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm import wordhash as W


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id`` and ``embedding`` (array of double) of the rows whose vector has only finite numbers."""
    found = vectors.select(vectors[vec_id].cast("long").alias("vec_id"), vectors[embedding].cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return found.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)


def matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """A list column as a matrix of at least ``width`` columns; shorter vectors are filled up with zeros."""
    values, row = W.list_values(column)
    length = np.bincount(row, minlength=len(column))
    if len(length) and length.min() == length.max() >= width:
        return values.reshape(len(column), -1)
    out = np.zeros((len(column), length.max(initial=width)))
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)] = values
    return out
