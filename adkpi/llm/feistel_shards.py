"""Reproducible shuffling into shards by a Feistel permutation of row numbers.

Rows are numbered in the order of their key, and a keyed permutation of
0 .. n - 1 gives each its place.  The place alone tells shard and slot, so both
can be computed for any row number, and the inverse permutation names the row in
any slot, without a lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm.ordering import running_total
from adkpi.llm.wordhash import mix

ROUNDS = 6


def _network(value: np.ndarray, bits: int, seed: int, rounds) -> np.ndarray:
    half = np.uint64(bits)
    mask = np.uint64((1 << bits) - 1)
    left, right = value >> half, value & mask
    for r in rounds:
        key = np.uint64((seed * 1_000_003 + r * 0x9E3779B97F4A7C15) % (1 << 64))
        left, right = right, left ^ (mix(right ^ key) & mask)
    return right << half | left


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Permute numbers below ``size``: values that leave the range walk on along their cycle."""
    bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    rounds = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
    out = _network(np.asarray(numbers, dtype=np.uint64), bits, seed, rounds)
    while (outside := out >= size).any():
        out[outside] = _network(out[outside], bits, seed, rounds)
    return out.astype(np.int64)


def assign_shards(docs: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps in a shard).

    Shards differ by at most one row.  ``order`` names the columns that number
    the rows; the result is the same for any partitioning of the input.  Rows
    equal in all of them are interchangeable.  Nulls come first.  Input columns
    of the added names are replaced.  An empty table gives an empty result.
    """
    added = ["row_number", "shard", "slot"]
    # The rows travel as one column, so that no name of theirs can clash.
    plain = docs.select(F.struct(*[docs[c] for c in docs.columns if c not in added]).alias("row"), F.lit(1).cast("long").alias("one"),
                        *[docs[c].alias(f"key{i}") for i, c in enumerate(order)])
    numbered, size = running_total(plain, [f"key{i}" for i in range(len(order))], "one", "number")

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), size, seed))

    return numbered.withColumn("place", place("number")).select(
        "row.*", F.col("number").alias("row_number"), (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot"))
