"""Language identification that allows for several languages in one text.

Each language has a model of byte trigrams, smoothed and hashed into a fixed
number of buckets.  A text is a mixture: every segment of a few words is in one
language, and expectation-maximisation estimates the share of each.  A text
starts with its single best language; further ones join, largest share first,
while the gain in log-likelihood exceeds a penalty that grows with the logarithm
of the number of segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType

from adkpi.llm import wordhash as W

#: Buckets of hashed trigrams in a model.
BUCKETS = 1 << 16
#: Words that are taken to be in one language.
SEGMENT_WORDS = 4
#: Rounds of expectation-maximisation for each set of languages.
ROUNDS = 8
#: Share of a text that an added language must at least explain.
LEAST_SHARE = 0.05
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that ends at each byte; texts are preceded by white space."""
    codes = np.concatenate([[32, 32], _FOLD[data]]).astype(np.uint32)
    joined = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for piece in W.text_slices(batch, "text"):
            data, offsets = W.text_bytes(piece.column("text"))
            lang = np.array(piece.column("lang").to_pylist(), dtype=object)
            grams, row = _trigrams(data), np.repeat(np.arange(len(lang)), np.diff(offsets))
            for name in set(lang):
                found = np.bincount(grams[(lang == name)[row]], minlength=BUCKETS)
                totals[name] = totals.get(name, 0) + found
    for name, found in totals.items():
        at = np.flatnonzero(found)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), at.astype(np.int32), found[at]],
                              names=["lang", "bucket", "n"])


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-probability of every trigram bucket per language, from columns ``text`` and ``lang``.

    All rows with a text and a language count.  The driver receives at most
    BUCKETS numbers for each language, whatever the size of the table.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.mapInArrow(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    models = {}
    for lang, part in found.groupby("lang"):
        n = np.full(BUCKETS, 0.1)
        n[part["bucket"].to_numpy()] += part["n"].to_numpy()
        models[str(lang)] = np.log(n / n.sum()).astype(np.float32)
    return dict(sorted(models.items()))


def _sum_rows(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over first[i]:first[i + 1]; every range has at least one element."""
    return np.add.reduceat(values, first[:-1], axis=0)


def _fit(likelihood: np.ndarray, best: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the text's log-likelihood under them."""
    count = np.diff(first)
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * np.repeat(share, count, axis=0)
        total = joint.sum(axis=1, keepdims=True)
        share = _sum_rows(joint / total, first) / count[:, None]
    total = (likelihood * np.repeat(share, count, axis=0)).sum(axis=1)
    return share, _sum_rows(np.log(total) + best, first)


def mixtures(column: pa.Array, table: np.ndarray) -> np.ndarray:
    """Share of each language (columns of ``table``) in every text; rows of 0 for texts without words."""
    words = W.hash_words(column)
    counts = words.counts()
    out = np.zeros((len(column), table.shape[1]))
    full = np.flatnonzero(counts > 0)
    if not len(full):
        return out
    scores = table[_trigrams(words.data)]
    place = np.arange(len(words.starts)) - words.first[words.rows()]
    heads = np.flatnonzero(place % SEGMENT_WORDS == 0)
    logs = np.add.reduceat(scores, words.starts[heads], axis=0).astype(np.float64)
    first = np.append(np.searchsorted(heads, words.first[full]), len(heads))
    best = logs.max(axis=1)
    likelihood = np.maximum(np.exp(logs - best[:, None]), 1e-30)

    single = _sum_rows(np.log(likelihood) + best[:, None], first)
    chosen = np.zeros((len(full), table.shape[1]))
    chosen[np.arange(len(full)), single.argmax(axis=1)] = 1
    result, reached = chosen.copy(), single.max(axis=1)
    share, _ = _fit(likelihood, best, first, np.ones_like(chosen))
    penalty = np.log(np.diff(first) + 1.0)
    open_ = np.arange(len(full))
    while len(open_):
        # Each open text tries the language with the largest share outside its set.
        left = np.where(chosen[open_] > 0, -1.0, share[open_])
        extra = left.argmax(axis=1)
        worth = left[np.arange(len(open_)), extra] >= LEAST_SHARE
        open_, extra = open_[worth], extra[worth]
        if not len(open_):
            break
        tried = chosen[open_]
        tried[np.arange(len(open_)), extra] = 1
        size = np.diff(first)[open_]
        at = np.repeat(first[open_] - np.append(0, np.cumsum(size)[:-1]), size) + np.arange(size.sum())
        fitted, now = _fit(likelihood[at], best[at], np.append(0, np.cumsum(size)), tried)
        better = now - reached[open_] > penalty[open_]
        open_ = open_[better]
        chosen[open_], result[open_], reached[open_] = tried[better], fitted[better], now[better]
    out[full] = result
    return out


def identify(docs: DataFrame, models: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Main language and language shares of every text.

    Returns one row per input row: ``row`` (the input row as a struct), ``lang``
    (the language with the largest share, ``und`` for a text that is null or has
    no letter), ``score`` (that share, 0 for ``und``) and ``shares`` (a map of
    the languages found).  Equal shares go to the name that sorts first.  Without
    any model every text is ``und``.  An empty table gives an empty result.
    """
    names = list(models)
    table = np.ascontiguousarray(np.stack(list(models.values()), axis=1)) if models else np.zeros((BUCKETS, 0), np.float32)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].cast("string").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast((names, table))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = sent.value
        for batch in batches:
            for piece in W.text_slices(batch, "text"):
                lettered = np.array([t is not None and _LETTER.search(t) is not None for t in piece.column("text").to_pylist()])
                share = np.zeros((len(lettered), 1))
                if names:
                    share = mixtures(piece.column("text"), table) * lettered[:, None]
                score, top = share.max(axis=1), share.argmax(axis=1)
                lang = [names[t] if s > 0 else UNDETERMINED for t, s in zip(top, score)]
                found = [[(names[i], float(r[i])) for i in np.flatnonzero(r)] for r in share]
                yield pa.record_batch([
                    piece.column("row"), pa.array(lang, pa.string()), np.minimum(score, 1.0),
                    pa.array(found, pa.map_(pa.string(), pa.float64()))], names=["row", "lang", "score", "shares"])

    schema = rows.select("row").schema.add("lang", "string").add("score", "double").add("shares", MapType(StringType(), DoubleType()))
    return rows.mapInArrow(run, schema)
