"""Global order over a distributed table: running totals and row numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, LongType, StructType

from adkpi.llm.storage import checkpoint


def running_total(df: DataFrame, order: list[str], value: str, name: str) -> tuple[DataFrame, int]:
    """Add ``name``: the sum of ``value`` over all rows that come before a row in ``order``.

    Also returns the sum over all rows.  Rows are dealt out by ranges of the
    order and summed in each range; the driver gets one number per range.  The
    ranges are written down once, so that a task that runs again after a lost
    executor cannot draw them differently.
    """
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sums = total + np.cumsum(batch.column(columns.index(value)).to_numpy(zero_copy_only=False), dtype=np.int64)
            if len(sums):
                before, total = np.append(total, sums[:-1]), int(sums[-1])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(before), pa.array(np.full(len(sums), part, np.int64))], names=[*columns, "_before", "_part"])

    schema = StructType([*df.schema.fields, StructField("_before", LongType()), StructField("_part", LongType())])
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = checkpoint(ranged.mapInArrow(run, schema))
    sizes = dict(summed.groupBy("_part").agg(F.max(F.col("_before") + F.col(value))).collect())
    starts, total = [], 0
    for part in sorted(sizes):
        starts.append((part, total))
        total += sizes[part]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    return (summed.join(F.broadcast(offsets), "_part").select(*columns, (F.col("_start") + F.col("_before")).alias(name)), total)
