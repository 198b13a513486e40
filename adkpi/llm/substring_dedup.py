"""Removal of word passages that repeat anywhere in a corpus, found by difference-cover anchors.

A window is ``window`` consecutive words of one text.  A word is removed if a
window covers it whose word sequence also starts at any other place of the
corpus, the same text included.  Hashing every window would shuffle a row per
word, so the search has two steps:

1. *Anchors*: shorter windows are hashed only where their position modulo a
   period lies in a difference cover.  For any two positions some shift below
   the period takes both into the cover, so two equal windows always contain an
   equal pair of anchors at the same shift.
2. *Extension*: around each anchor that occurs again, the full windows that
   contain it are hashed and compared.

Each task first settles what repeats within its own rows and sends one row per
hash, so a passage in a third of all texts is as cheap to compare as any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm import wordhash as W

#: Perfect difference sets: every difference modulo the period occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18),
          57: (0, 1, 3, 13, 32, 36, 43, 52)}
#: Hashes that a task gathers before it compares them among themselves.
GATHER = 1 << 20

# Rows between the steps: a hash with its check bits, and the text and word at
# which it starts.  ``at`` below 0 marks rows that need no comparing: MARKER
# says that a hash repeats within the task that sent it, and SETTLED - at is a
# start already known to repeat, with the number of successive ones in ``part``.
# ``part`` and ``at`` share one column, and ``owner`` comes last, next to the same
# owner in the row behind it: so the rows take little room in a shuffle.
_SENT = "hash long, place long, owner long"
_MARKER, _SETTLED = -1, -2


def anchor_plan(window: int) -> tuple[int, tuple[int, ...], int]:
    """Period, cover and anchor width for a window length: anchors keep at least a third of it."""
    period = max(p for p in COVERS if p == 1 or 3 * p <= 2 * window)
    return period, COVERS[period], window - period + 1


def _groups(hashes: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal (hash, part) together, and the size of each element's group."""
    order = np.argsort(hashes, kind="stable")
    edges = W.runs(hashes[order])
    firsts = np.repeat(part[order][edges[:-1]], np.diff(edges))
    if (firsts != part[order]).any():  # two sequences share the hash
        order = np.lexsort((part, hashes))
        edges = W.runs(hashes[order], part[order])
    return order, np.repeat(np.diff(edges), np.diff(edges))


def _send(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Settle repeats among the gathered windows; one row per hash is left to compare elsewhere."""
    hashes, part, owner, at = (np.concatenate(c) for c in zip(*gathered))
    order, size = _groups(hashes, part)
    again = size > 1
    single = np.sort(order[~again])  # a text's rows stay together, which compresses well
    first = order[again & np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(part[order]) != 0))]
    known = np.sort(order[again])
    spans = np.zeros(0, dtype=np.int64)
    if len(known):
        spans = W.runs(owner[known], at[known] - np.arange(len(known)))
    heads = known[spans[:-1]] if len(spans) else known
    spread = W.mix(owner[heads].view(np.uint64) + at[heads].astype(np.uint64)).view(np.int64)
    part = np.concatenate([part[single], part[first], np.diff(spans)]).astype(np.int64)
    at = np.concatenate([at[single], np.full(len(first), _MARKER), _SETTLED - at[heads]]).astype(np.int64)
    return pa.record_batch([
        np.concatenate([hashes[single], hashes[first], spread]),
        part << 32 | at & 0xFFFFFFFF,
        np.concatenate([owner[single], np.zeros(len(first), np.int64), owner[heads]]),
    ], names=["hash", "place", "owner"])


def _sender(pick):
    """A mapInArrow function that hashes the windows ``pick`` chooses from each slice of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for piece in W.text_slices(batch, "text"):
                found = pick(piece)
                gathered.append(found)
                size += len(found[0])
                if size >= GATHER:
                    yield _send(gathered)
                    gathered, size = [], 0
        if size:
            yield _send(gathered)

    return run


def _places(words: W.Words, piece: pa.RecordBatch, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.searchsorted(words.first, chosen, side="right") - 1
    owner = piece.column("owner").to_numpy(zero_copy_only=False)
    return owner[rows], (chosen - words.first[rows]).astype(np.int32)


def _anchors(window: int):
    period, cover, width = anchor_plan(window)
    in_cover = np.isin(np.arange(period), cover)

    def pick(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = W.hash_words(piece.column("text"))
        at = W.window_starts(words, width)
        owner, place = _places(words, piece, at)
        keep = in_cover[place % period]
        hashes = W.span_hashes(words, at[keep], at[keep] + width)
        return hashes.view(np.int64), np.zeros(len(hashes), np.int32), owner[keep], place[keep]

    return pick


def _spread(words: W.Words, spans: pa.Array, before: int, after: int) -> np.ndarray:
    """Words from ``before`` ahead of each span to ``after`` behind its last start, within its text."""
    packed, row = W.list_values(spans)
    first, size = packed >> 32, packed & 0xFFFFFFFF
    low = words.first[row] + np.maximum(first - before, 0)
    high = np.minimum(words.first[row] + first + size + after, words.first[row + 1])
    n = len(words.hashes) + 1
    return np.cumsum(np.bincount(low, minlength=n) - np.bincount(high, minlength=n))[:-1] > 0


def _full_windows(window: int):
    _, _, width = anchor_plan(window)

    def pick(piece: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = W.hash_words(piece.column("text"))
        near = _spread(words, piece.column("spans"), window - width, 0)
        at = W.window_starts(words, window)
        at = at[near[at]]
        hashes, check = (W.span_hashes(words, at, at + window, seed) for seed in (0, 1))
        owner, place = _places(words, piece, at)
        return hashes.view(np.int64), (check >> np.uint64(33)).astype(np.int32), owner, place

    return pick


def _receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts whose hash came from more than one place, as (owner, start << 32 | successive starts)."""
    for hashes, place, owner in map(W.columns, W.whole_runs(batches)):
        part, at = (place >> 32).astype(np.int32), place.astype(np.int32)
        settled = at <= _SETTLED
        known = (owner[settled], (_SETTLED - at[settled]).astype(np.int64) << 32 | part[settled])
        hashes, part, owner, at = (c[~settled] for c in (hashes, part, owner, at))
        order, size = _groups(hashes, part)
        again = order[size > 1]
        again = again[at[again] >= 0]
        # A lone marker needs no answer; a lone start next to a marker has company.
        yield pa.record_batch([
            np.concatenate([known[0], owner[again]]),
            np.concatenate([known[1], at[again].astype(np.int64) << 32 | 1]),
        ], names=["owner", "span"])


def _repeated(sent: DataFrame) -> DataFrame:
    """Per text, the starts of windows that occur again."""
    together = sent.repartition("hash").sortWithinPartitions("hash")
    found = together.mapInArrow(_receive, "owner long, span long")
    # Rows that are stored many times answer alike, each for all of them.
    return found.groupBy("owner").agg(F.collect_set("span").alias("spans"))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.text_slices(batch, "text"):
                text = piece.column("text")
                words = W.hash_words(text)
                gone = _spread(words, piece.column("spans"), 0, window - 1)
                kept = np.ones(len(words.data) + 1, dtype=np.int8)
                until = np.append(words.starts[1:], len(words.data))
                until = np.minimum(until, words.offsets[words.rows() + 1])  # up to the text's next word or end
                step = np.bincount(words.starts[gone], minlength=len(kept)) - np.bincount(until[gone], minlength=len(kept))
                kept = np.cumsum(step)[:-1] == 0
                offsets = np.append(0, np.cumsum(kept))[words.offsets]
                left = pa.LargeStringArray.from_buffers(
                    len(text), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[kept]))
                removed = np.append(0, np.cumsum(gone))[words.first]
                yield pa.record_batch(
                    [piece.column("row"), left.cast(pa.string()), pa.array(words.counts()), pa.array(np.diff(removed))],
                    names=["row", "kept_text", "n_words", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text") -> DataFrame:
    """Cut repeated passages out of every text.

    Returns one row per input row: ``row`` (its other columns as a struct),
    ``kept_text`` (the text without its repeated words and the white space
    behind each), ``n_words`` and ``n_removed``.  Words are runs of characters
    other than ASCII white space, compared exactly.  All places of a repeated
    passage go, so nothing depends on the order of the rows.

    A null text counts as empty.  Texts shorter than ``window`` words lose
    nothing.  Rows that occur more than once repeat each other.  An empty table
    gives an empty result.
    """
    others = [docs[c] for c in docs.columns if c != text]
    owned = docs.select(
        F.struct(*others).alias("row") if others else F.struct(F.lit(None).alias("none")).alias("row"),
        F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"),
    ).withColumn("owner", F.xxhash64("row", "text"))
    anchors = _repeated(owned.select("owner", "text").mapInArrow(_sender(_anchors(window)), _SENT))
    # Both joins take the same columns of the texts, so Spark shuffles these once.
    near = owned.join(anchors, "owner").select("row", "text", "owner", "spans")
    windows = _repeated(near.mapInArrow(_sender(_full_windows(window)), _SENT))
    schema = owned.select("row").schema.add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    return owned.join(windows, "owner", "left").select("row", "text", "owner", "spans").mapInArrow(_cut(window), schema)
