"""Vectorised hashing of words and word windows over Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Every function works on a whole Arrow batch with
numpy, so no Python code runs per word.  Hashes are polynomials modulo 2**64
over well-mixed values: equal word sequences always have equal hashes, and
``seed`` selects independent functions where 64 bits are too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at a time; a longer single text is still hashed whole.
SLICE_BYTES = 1 << 18

_PLACE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95


@dataclass
class Words:
    """Words of the rows of one text column, in order.

    ``first[r]:first[r + 1]`` are the words of row r; ``starts`` and ``ends``
    are byte offsets into ``data``, the texts joined without separators.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        steps = np.full(size, b, dtype=np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(maxsize=8)
def _places(size: int, seed: int) -> np.ndarray:
    """Odd random factors of the places in a word."""
    return mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_PLACE_BASE + 2 * seed)) | np.uint64(1)


def _running(values: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(10, int(len(values) + 1).bit_length())
    up, down = _powers(base, size)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return total, down


def _spread(starts: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the last start up to it, or 0."""
    last = np.zeros(size, dtype=np.int64)
    last[starts] = starts
    return np.maximum.accumulate(last)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about SLICE_BYTES of text, so that arrays stay small."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes.astype(np.int64) + 8) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and each row's offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def hash_words(column: pa.Array, lower: bool = False, seed: int = 0) -> Words:
    """Hash every word of every row; ``lower`` folds A-Z to a-z first."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] |= inside[1:-1][edge]  # a text's end also ends its last word
    stops[edge - 1] |= inside[1:-1][edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(2 * seed + 1) + np.uint64(seed))
    if lower:
        table[65:91] = table[97:123]
    sizes = ends - starts
    longest = int(sizes.max()) if len(sizes) else 0
    place = np.arange(len(data)) - _spread(starts, len(data))
    factors = _places(1 << max(10, longest.bit_length()), seed)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(np.take(table, data) * np.take(factors, place, mode="clip"), out=total[1:])
    hashes = mix(total[ends] - total[starts])
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data, offsets)


def span_hashes(words: Words, start: np.ndarray, stop: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the words ``start`` up to but without ``stop``."""
    total, down = _running(words.hashes, _WORD_BASE + 2 * seed)
    return mix((total[stop] - total[start]) * down[start])


def window_starts(words: Words, width: int) -> np.ndarray:
    """First words of all runs of ``width`` consecutive words of one row."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    rows = words.rows()
    return np.flatnonzero(rows[:n] == rows[width - 1:])


def runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Start index of each run of equal keys, with the length appended."""
    n = len(sorted_keys[0])
    new = np.zeros(n, dtype=bool)
    new[:1] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return np.append(np.flatnonzero(new), n)


def whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches sorted by their first column, cut so that no run of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(key, key[-1]))
        if cut or held and key[0] != held[0].column(0)[0].as_py():
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.concat_batches(held)


def columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False) for c in batch.columns]


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined values of a list column, and the row of each."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)
