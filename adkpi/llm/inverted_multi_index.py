"""Approximate nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised separately, so two short lists of
centroids make a fine grid of cells.  A query visits cells in the order of the
summed distance of their two centroids, taken from a heap, until the cells hold
a given share of all vectors and enough rows for a full answer, and ranks the
entries of these cells exactly.

The index lies in parts of bounded size, each with the rows of a few cells; a cell
with many rows spans several.  Every row moves once, to its part, and a query goes
only to the parts that hold cells it visits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adkpi.llm import wordhash as W
from adkpi.llm.vector_scan import matrix, usable

#: Centroids for each half, and the vectors they are fitted to at most.
CENTROIDS, SAMPLE = 64, 20_000
#: Part of all different vectors that the visited cells hold.
VISITED = 0.5
#: Parts of the index at least, numbers in the vectors of a part at most, and scores held at a time.
PARTS, PART_NUMBERS, SCORES = 16, 1 << 23, 1 << 21
#: Queries whose visits are planned at a time.
PLANNED = 128


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Plain k-means from evenly spaced points."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(count, len(centres))).astype(int)]
    for _ in range(rounds):
        near = nearest(points, centres)
        size = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def visit(first: np.ndarray, second: np.ndarray, entries: np.ndarray, wanted: float, rows: np.ndarray, least: int) -> list[int]:
    """Cells in the order of their summed distances, until they hold ``wanted`` entries and ``least`` rows."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen, cells, held, found = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, [], 0, 0
    while heap and (held < wanted or found < least):
        _, i, j = heapq.heappop(heap)
        cell = int(a[i]) * len(b) + int(b[j])
        if entries[cell]:
            cells.append(cell)
            held += entries[cell]
            found += rows[cell]
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


@dataclass
class _Layout:
    """Where the rows of each cell lie: cells follow each other, and every ``size`` rows begin a part."""

    n_rows: np.ndarray
    size: int

    def __post_init__(self):
        self.start = np.cumsum(self.n_rows) - self.n_rows

    def part_of(self, cell: np.ndarray, vec_id: np.ndarray) -> np.ndarray:
        """The part of each row; the rows of a cell are dealt over its parts by their ids."""
        at = W.mix(vec_id.view(np.uint64)) % self.n_rows[cell].astype(np.uint64)
        return (self.start[cell] + at.astype(np.int64)) // self.size

    def parts_with(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a part and one of ``cells`` that may have rows in it, ordered by part."""
        first, last = self.start[cells] // self.size, (self.start[cells] + self.n_rows[cells] - 1) // self.size
        part = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
        order = np.argsort(part, kind="stable")
        return part[order], np.repeat(cells, last - first + 1)[order]


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, pa.int32()))


def _sent(batch: pa.RecordBatch, row: np.ndarray, part: np.ndarray, cells: pa.Array, asks: bool) -> pa.RecordBatch:
    """Rows of the batch on their way to parts of the index."""
    vec_id, embedding = (batch.column(c).take(pa.array(row)) for c in ("vec_id", "embedding"))
    return pa.record_batch([pa.array(part, pa.int64()), pa.array(np.full(len(part), asks)), vec_id, embedding, cells],
                           names=["part", "asks", "vec_id", "embedding", "cells"])


class _Part:
    """The rows of one part of the index, ordered by cell."""

    def __init__(self, rows: pa.RecordBatch, width: int):
        cell = W.list_values(rows.column("cells"))[0]
        order = np.argsort(cell, kind="stable")
        self.ids, self.points = rows.column("vec_id").to_numpy()[order], matrix(rows.column("embedding"), width)[order]
        self.edges = W.runs(cell[order])
        self.cells = cell[order[self.edges[:-1]]]
        self.longest = np.sqrt((self.points**2).sum(axis=1).max())

    def best(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """The ``k`` best rows of the cells that each query visits, ties by the smaller id."""
        own, asked = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"), self.points.shape[1])
        scores = np.full((len(own), len(self.ids)), -np.inf)
        cell, query = W.list_values(queries.column("cells"))
        order = np.argsort(cell, kind="stable")
        begins = np.searchsorted(cell[order], self.cells)
        ends = np.searchsorted(cell[order], self.cells, side="right")
        for i in np.flatnonzero(ends > begins):
            visitors, a, b = query[order[begins[i]: ends[i]]], self.edges[i], self.edges[i + 1]
            scores[visitors, a:b] = asked[visitors] @ self.points[a:b].T
        scores[own[:, None] == self.ids] = -np.inf
        found = [self._top(*pair, k) for pair in zip(asked, scores)]
        ids, exact = (np.concatenate(c) for c in zip(*found))
        return pa.record_batch([np.repeat(own, [len(i) for i, _ in found]), ids, exact], names=["query_id", "vec_id", "score"])

    def _top(self, query: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        # Matrix products may round equal vectors differently, so rows close to the kth score are summed one by one.
        slack = 1e-12 * self.longest * np.sqrt((query**2).sum())
        least = np.partition(scores, -k)[-k] - slack if len(scores) > k else -np.inf
        at = np.flatnonzero((scores >= least) & (scores > -np.inf))
        exact = (self.points[at] * query).sum(axis=1)
        keep = np.lexsort((self.ids[at], -exact))[:k]
        return self.ids[at[keep]], exact[keep]


def _rerank(width: int, k: int):
    """Best rows of each part for the queries sent there; its rows come first and stay in memory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, held = None, [], None
        for batch in batches:
            parts, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("part", "asks"))
            for a, b in zip(edges := W.runs(parts, asks), edges[1:]):
                if parts[a] != part:
                    part, waiting, held = parts[a], [], None
                if not asks[a]:
                    waiting.append(batch.slice(a, b - a))
                elif waiting:
                    held = held or _Part(pa.concat_batches(waiting), width)
                    step = max(1, SCORES // len(held.ids))
                    for at in range(a, b, step):
                        yield held.best(batch.slice(at, min(step, b - at)), k)

    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", embedding: str = "embedding",
                       visited: float = VISITED) -> DataFrame:
    """About the ``k`` rows with the largest inner product for every query row, its own id left out.

    A query has fewer than ``k`` only where the table has no more other rows.

    Every row is indexed; only the centroids are fitted to a sample of at most
    SAMPLE vectors.  ``is_query`` is a condition on ``vec_id``.  Returns
    query_id, rank (from 1), vec_id and score (double), ties to the smaller
    vec_id.  Vectors that are null, empty, zero or hold null or non-finite
    numbers take no part; shorter vectors are filled up with zeros.  Rows that
    repeat an id are candidates each, and one of them is the query.  No queries
    give an empty result, and other columns are ignored.
    """
    rows = usable(vectors, vec_id, embedding).where(F.exists("embedding", lambda x: x != 0))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()["embedding"]
    width = max(2, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)
    half = max(1, width // 2)
    points = np.array([np.pad(np.asarray(v, dtype=float), (0, width - len(v))) for v in sample]).reshape(-1, width)
    if not len(points):
        points = np.zeros((1, width))
    books = fit_centroids(points[:, :half], CENTROIDS), fit_centroids(points[:, half:], CENTROIDS)
    grid = len(books[0]) * len(books[1])

    def cells_of(points: np.ndarray) -> np.ndarray:
        return nearest(points[:, :half], books[0]) * len(books[1]) + nearest(points[:, half:], books[1])

    @F.pandas_udf("int")
    def cell_of(series: pd.Series) -> pd.Series:
        return pd.Series(cells_of(matrix(pa.array(series, pa.list_(pa.float64())), width)), dtype="int32")

    # Copies of a vector count once, or a frequent one would use up a query's visits.
    held = (rows.groupBy(cell_of("embedding").alias("cell"), F.xxhash64("embedding").alias("vector")).agg(F.count("*").alias("n"))
            .groupBy("cell").agg(F.count("*").alias("vectors"), F.sum("n").alias("n")).toPandas())
    entries, n_rows = np.zeros(grid), np.zeros(grid, np.int64)
    entries[held["cell"]], n_rows[held["cell"]] = held["vectors"], held["n"]
    layout = _Layout(n_rows, int(max(1, min(PART_NUMBERS // width, -(-n_rows.sum() // PARTS)))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, every = cells_of(matrix(batch.column("embedding"), width)), np.arange(batch.num_rows + 1)
            yield _sent(batch, every[:-1], layout.part_of(cell, batch.column("vec_id").to_numpy()), _lists(cell, every), False)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, PLANNED) for b in batches for at in range(0, b.num_rows, PLANNED)):
            points = matrix(batch.column("embedding"), width)
            near = zip(-points[:, :half] @ books[0].T, -points[:, half:] @ books[1].T)
            visits = [layout.parts_with(np.array(visit(a, b, entries, visited * entries.sum(), n_rows, k + 1))) for a, b in near]
            part, cell = (np.concatenate(c) for c in zip(*visits))
            row = np.repeat(np.arange(len(visits)), [len(p) for p, _ in visits])
            edges = W.runs(row, part)
            yield _sent(batch, row[edges[:-1]], part[edges[:-1]], _lists(cell, edges), True)

    schema = "part long, asks boolean, vec_id long, embedding array<double>, cells array<int>"
    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found = (rows.mapInArrow(place, schema).union(queries.mapInArrow(plan, schema))
             .repartition("part").sortWithinPartitions("part", "asks")
             .mapInArrow(_rerank(width, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
