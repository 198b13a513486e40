"""Exact top-k search by inner product with a vector-approximation file.

Vectors are integers.  The approximation file keeps one byte for each component,
the cell that it lies in, which bounds every score from both sides.  Queries are
sent to large parts of this file and leave each with the rows whose bounds let them
be among the best.  Exact vectors are then read in the order of these bounds: first
for twice as many rows as are asked for, whose scores decide which of the others are
still open, and last for those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adkpi.llm import wordhash as W
from adkpi.llm.storage import checkpoint, written
from adkpi.llm.vector_scan import matrix, usable

#: Parts of the file at least, its rows in a part at most, and queries and rows that are scored at a time.
PARTS, PART_ROWS, QUERIES, ROWS = 16, 1 << 18, 32, 1 << 14


def _byte_rows(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    size = values.shape[1] * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(values), [None, pa.py_buffer(np.arange(len(values) + 1) * size), pa.py_buffer(np.ascontiguousarray(values))])


def _wide(vectors: pa.Array, width: int) -> np.ndarray:
    found = matrix(vectors).astype(np.int64)
    return np.pad(found, ((0, 0), (0, width - found.shape[1])))


def _approximate(width: int, shift: int):
    """The cell of each component: its high bits, without the last ``shift``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (_wide(batch.column("embedding"), width) >> shift).astype(np.int8)
            yield pa.record_batch([batch.column("row"), batch.column("vec_id"), _byte_rows(cells).cast(pa.binary())], names=["row", "vec_id", "vector"])

    return run


def _bounds(width: int, shift: int, k: int):
    """Rows that may be among a query's ``k`` best, as far as one part of the file tells, with their highest possible scores."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, held = None, [], None
        for batch in batches:
            parts, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "asks"))
            for a, b in zip(edges := W.runs(parts, asks), edges[1:]):
                if parts[a] != part:
                    part, waiting, held = parts[a], [], None
                if not asks[a]:
                    waiting.append(batch.slice(a, b - a))
                elif waiting:
                    if not held:
                        ids, rows, cells = (pa.concat_arrays([w.column(c) for w in waiting]) for c in ("vec_id", "row", "vector"))
                        held = ids.to_numpy(), rows, np.frombuffer(b"".join(cells.to_pylist()), np.int8).reshape(len(ids), width)
                    for at in range(a, b, QUERIES):
                        yield compare(*held, batch.slice(at, min(QUERIES, b - at)))

    def compare(ids: np.ndarray, rows: pa.Array, cells: np.ndarray, queries: pa.RecordBatch) -> pa.RecordBatch:
        own = queries.column("vec_id").to_numpy()
        asked = np.frombuffer(b"".join(queries.column("vector").to_pylist()), np.int64).reshape(len(own), width).astype(np.float64)
        base = np.hstack([asked @ cells[i: i + ROWS].T.astype(np.float64) for i in range(0, len(ids), ROWS)]) * 2.0**shift
        # Within its cell a component exceeds the cell's start by 0 to 2**shift - 1; the rest allows for rounding.
        size = np.abs(asked).sum(axis=1)
        above = (2.0**shift - 1) * np.maximum(asked, 0).sum(axis=1) + 1e-11 * 2.0 ** (shift + 7) * size
        gap = (2.0**shift - 1) * size + 2e-11 * 2.0 ** (shift + 7) * size
        base[own[:, None] == ids] = -np.inf
        best = np.partition(base, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        query, row = np.nonzero((base >= (best - gap)[:, None]) & (base > -np.inf))
        return pa.record_batch([own[query], rows.take(pa.array(row)), base[query, row] + above[query]], names=["query_id", "row", "bound"])

    return scan


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", embedding: str = "embedding",
                     scale: int = 1024) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, its own id left out.

    Components x count as floor(scale * x).  ``is_query`` is a condition on
    ``vec_id``.  Returns query_id, rank (from 1), vec_id and score (long), ties
    to the smaller vec_id.  With fewer candidates all are returned.  Vectors that
    are null, empty or hold null or non-finite numbers take no part; shorter
    vectors are filled up with zeros.  Rows that repeat an id are candidates each,
    and one of them is the query.  No queries give an empty result, and other
    columns are ignored.
    """
    whole = usable(vectors, vec_id, embedding).withColumn("embedding", F.transform("embedding", lambda x: F.floor(x * scale)))
    queries = whole.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("asked"))
    # Of equal vectors no more than the first k besides the query itself can be in an answer.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    exact = written(whole.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                    .select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding"))
    size = exact.agg(F.count("*"), F.max(F.size("embedding")), F.max(F.array_max("embedding")), F.min(F.array_min("embedding"))).first()
    count, width, shift = size[0], size[1] or 1, max(0, max(size[2] or 0, -(size[3] or 0)).bit_length() - 7)
    parts = max(PARTS, -(-count // PART_ROWS))

    cells = exact.mapInArrow(_approximate(width, shift), "row long, vec_id long, vector binary")
    packed = queries.select(F.lit(-1).cast("long").alias("row"), "vec_id", F.col("asked").alias("embedding")).mapInArrow(
        lambda batches: (pa.record_batch([b.column("row"), b.column("vec_id"), _byte_rows(_wide(b.column("embedding"), width)).cast(pa.binary())],
                                         names=["row", "vec_id", "vector"]) for b in batches), "row long, vec_id long, vector binary")
    sent = (cells.select(F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), F.lit(False).alias("asks"), "*")
            .union(packed.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), F.lit(True).alias("asks"), "*")))
    bounds = (sent.repartition("part").sortWithinPartitions("part", "asks")
              .mapInArrow(_bounds(width, shift, k), "query_id long, row long, bound double"))
    by_bound = Window.partitionBy("query_id").orderBy(F.desc("bound"), "row")
    candidates = checkpoint(bounds.withColumn("turn", F.row_number().over(by_bound)))

    def score(rows: DataFrame) -> DataFrame:
        products = F.zip_with("embedding", "asked", lambda x, y: F.coalesce(x, F.lit(0)) * F.coalesce(y, F.lit(0)))
        return (rows.join(exact, "row").join(queries.withColumnRenamed("vec_id", "query_id"), "query_id")
                .select("query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score")))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = checkpoint(score(candidates.where(F.col("turn") <= 2 * k)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    certain = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("least"))
    still_open = candidates.where(F.col("turn") > 2 * k).join(certain, "query_id").where(F.col("bound") >= F.col("least"))
    found = first.drop("rank").union(score(still_open.select("query_id", "row")))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
