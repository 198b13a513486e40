"""Best-fit packing of documents into training sequences, with conflicts.

Documents are dealt out at random and packed in each part, longest first.  Open
sequences are kept in the order of their free space.  A document goes to the
fullest one that it fits into and that has no conflict: the search starts at the
least space that suffices and moves on to the next until one is compatible.

Bitmaps on each sequence hold the duplicate clusters and the sources in it.  No
sequence takes two documents of one cluster.  A source has as many bits as its
share of the corpus warrants, so that sequences are mixed and yet a source with a
third of all documents can still be packed.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that are packed together.
PART = 10_000


def pack(sizes: list[int], clusters: list[int], sources: list[int], lanes: dict[int, int], capacity: int) -> list[tuple[int, int]]:
    """Sequence and offset for every document; sizes come in falling order and fit the capacity."""
    free: list[tuple[int, int]] = []  # (space left, sequence), in order
    held: list[int] = []  # clusters in each sequence, one bit each
    mixed: list[dict[int, int]] = []  # lanes that each source has taken, one bit each
    cluster_bit = {c: 1 << i for i, c in enumerate(dict.fromkeys(clusters))} if len(set(clusters)) < len(clusters) else {}
    placed, last = [], (None, (0, -1))
    for size, cluster, source in zip(sizes, clusters, sources):
        bit, full = cluster_bit.get(cluster, 0), (1 << lanes[source]) - 1
        # Sequences passed over for an equal document are no better for its copy.
        start = last[1] if last[0] == (size, cluster, source) else (size, -1)
        at = bisect_left(free, start)
        while at < len(free) and (held[free[at][1]] & bit or mixed[free[at][1]].get(source, 0) == full):
            at += 1
        if at < len(free):
            space, sequence = free.pop(at)
            last = ((size, cluster, source), (space, sequence))
        else:
            space, sequence = capacity, len(held)
            held.append(0)
            mixed.append({})
            last = ((size, cluster, source), (capacity, sequence))
        placed.append((sequence, capacity - space))
        held[sequence] |= bit
        taken = mixed[sequence].get(source, 0)
        mixed[sequence][source] = taken << 1 | 1
        if space > size:
            insort(free, (space - size, sequence))
    return placed


def pack_documents(docs: DataFrame, capacity: int = 16_384, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source", cluster: str | None = None) -> DataFrame:
    """Assign every document to places in sequences of ``capacity`` bytes.

    Sizes are UTF-8 bytes, the most tokens that any byte-level vocabulary can
    make of a text.  Longer texts are cut into pieces of full sequences and a
    rest.  ``cluster`` names a column of duplicate clusters; without it equal
    texts are one.  Empty texts are no copies of each other.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``begin`` and
    ``size`` (bytes within the text), ``sequence`` and ``position``.  Null and
    empty texts have one piece of size 0.  A null source counts as a source of
    its own.  Rows that occur more than once are packed separately, as copies.
    An empty table gives an empty result.
    """
    size = F.coalesce(F.octet_length(docs[text]), F.lit(0)).cast("long")
    slim = docs.select(
        docs[doc_id].alias("doc_id"), size.alias("bytes"), F.xxhash64(docs[source].cast("string")).alias("source"),
        F.when(size == 0, F.xxhash64(docs[doc_id], F.lit("empty"))).otherwise(F.xxhash64(docs[cluster] if cluster else docs[text])).alias("cluster"))
    sources = slim.groupBy("source").agg(F.count("*").alias("n"))
    total = slim.agg(F.count("*"), F.sum(F.least("bytes", F.lit(capacity)))).first()
    each = capacity * total[0] / max(total[1] or 1, 1)  # documents in an average sequence
    lanes = sources.select("source", F.greatest(F.lit(2), F.least(F.lit(4096), F.ceil(2 * each * F.col("n") / max(total[0], 1)))).cast("int").alias("lanes"))

    pieces = slim.join(lanes, "source").select(
        "*", F.posexplode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(capacity).cast("long"))).alias("piece", "begin")
    ).withColumn("size", F.least(F.col("bytes") - F.col("begin"), F.lit(capacity)))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, done, waiting = TaskContext.get().partitionId(), 0, []
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) >= 2 * PART:
                yield packed(pd.concat(waiting), part, done)
                waiting, done = [], done + 1
        if waiting:
            yield packed(pd.concat(waiting), part, done)

    def packed(frame: pd.DataFrame, part: int, done: int) -> pd.DataFrame:
        frame = frame.sort_values(["size", "cluster", "source"], ascending=False, kind="stable")
        quota = dict(zip(frame["source"], frame["lanes"]))
        placed = np.array(pack(*(frame[c].tolist() for c in ("size", "cluster", "source")), quota, capacity), dtype=np.int64).reshape(-1, 2)
        first = (part << 40) + (done << 24)
        return frame[["doc_id", "piece", "begin", "size"]].assign(sequence=first + placed[:, 0], position=placed[:, 1])

    schema = slim.select("doc_id").schema.add("piece", "integer").add("begin", "long").add("size", "long").add("sequence", "long").add("position", "long")
    parts = max(1, math.ceil(total[0] / PART))
    # In a fixed random order, so that a task that is run again packs as it did before.
    dealt = pieces.repartition(parts, "doc_id", "piece").sortWithinPartitions(F.xxhash64("doc_id", "piece"), "doc_id", "piece", "cluster", "bytes")
    return dealt.mapInPandas(run, schema)
