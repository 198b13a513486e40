"""Ranked lexical search that scans the documents and keeps no index of them.

The terms of all items form one Aho-Corasick automaton.  Each stands there
between two spaces, which guard it against matching inside a longer word, and
texts are read with every separator turned into a space.  One pass over the
documents counts how many hold each term; a second counts the terms again and
sends each count to the items that ask for it.  A task keeps the best documents of
every item, so what is shuffled does not grow with the texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

#: Bytes of item texts whose terms one automaton holds; more items are searched for in further scans.
ITEM_BYTES = 8 << 20
#: Scores of documents and items that a task adds up at a time.
SCORES = 1 << 20

#: Digits, a to z and bytes beyond ASCII stay, capitals become small and all others are separators.
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() and not chr(b).isupper() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def folded(text: str) -> bytes:
    """The text in lower case between spaces, with a space for each separator."""
    return b" " + text.encode().translate(_FOLD) + b" "


@lru_cache(maxsize=1)
def _automaton(terms: tuple[bytes, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _found(terms: tuple[bytes, ...], text: bytes) -> Iterator[int]:
    """The number of each term at each place where it stands."""
    return map(itemgetter(1), _automaton(terms).iter(text.decode("latin-1")))


class Items:
    """Terms of a block of items, and for each term the items that hold it and how often."""

    def __init__(self, texts: list[str]):
        counts = [Counter(folded(t).split()) for t in texts]
        self.size, self.terms = len(texts), tuple(sorted(set().union(*counts)))
        number = {t: i for i, t in enumerate(self.terms)}
        rows = sorted((number[t], item, times) for item, count in enumerate(counts) for t, times in count.items())
        term, self.item, self.times = np.array(rows, dtype=np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))


class Best:
    """The k best documents so far of every item, ties to the smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, id, score

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.least)
        self.rows = np.hstack([self.rows, [item, ids[doc], scores[doc, item]]])
        if self.rows.shape[1] > 4 * self.k * len(self.least):
            self.prune()

    def prune(self) -> None:
        item, ids, score = self.rows
        self.rows = self.rows[:, np.lexsort((ids, -score, item))]
        item = self.rows[0]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = self.rows[:, rank == self.k - 1]
        self.least[last[0]] = last[2]
        self.rows = self.rows[:, rank < self.k]


def _statistics(terms: tuple[bytes, ...]):
    """Documents that hold each term; under -1 those with any term at all, under -2 all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                text = folded(text.as_py())
                size = len(text.split())
                documents, length = documents + (size > 0), length + size
                holding[list(set(_found(terms, text)))] += 1
        yield pa.record_batch([np.append(np.arange(len(terms)), [-1, -2]), np.append(holding, [documents, length])], names=["term", "n"])

    return count


def _scorer(items: Items, weights: np.ndarray, documents: int, length: int, k: int):
    def add_up(ids: list[int], counts: list[Counter], norms: list[int], best: Best) -> None:
        sizes = list(map(len, counts))
        doc = np.repeat(np.arange(len(ids)), sizes)
        term, tf = (np.fromiter((x for c in counts for x in part(c)), np.int64, sum(sizes)) for part in (Counter.keys, Counter.values))
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * np.array(norms, np.int64)[doc]))
        asking = items.first[term + 1] - items.first[term]
        match = np.repeat(np.arange(len(term)), asking)
        at = np.arange(len(match)) + np.repeat(items.first[term] - np.cumsum(asking) + asking, asking)
        scores = np.zeros(len(ids) * items.size, np.int64)
        np.add.at(scores, doc[match] * items.size + items.item[at], value[match] * items.times[at])
        best.offer(np.array(ids, np.int64), scores.reshape(len(ids), -1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = Best(items.size, k), []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = folded(text.as_py())
                found = Counter(_found(items.terms, text))
                if found:
                    held.append((doc_id, found, 75 + 25 * len(text.split()) * documents // length))
                if len(held) * items.size >= SCORES:
                    add_up(*map(list, zip(*held)), best)
                    held = []
            if held:
                add_up(*map(list, zip(*held)), best)
                held = []
        best.prune()
        yield pa.record_batch([best.rows[0].astype(np.int32), *best.rows[1:]], names=["item", "doc_id", "score"])

    return score


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    A term is a run of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  It counts the more, the fewer documents hold it and the oftener
    it stands in a document for the document's length (BM25 in whole numbers);
    terms that an item repeats count as often.  Equal scores rank by doc_id, and
    documents without a common term are left out.

    Null texts have no terms.  Rows without a doc_id count as documents but are
    never returned, and a doc_id that occurs in several rows may be returned for each.
    All texts of one item_id, equal ones once, make one item, also those without an
    id.  No documents or items give an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text")).where("text is not null")
    asked = (items.select(items[item_id].alias("item_id"), items[item_text].cast("string").alias("text"))
             .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text")))
    blocks = -(-(asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // ITEM_BYTES)
    schema = StructType([StructField("item", IntegerType()), asked.schema["item_id"]])
    results = [spark.createDataFrame([], "item int, doc_id long, score long").join(spark.createDataFrame([], schema), "item")]
    for block in range(blocks):
        # The blocks are of bounded size, so their terms may go to every task.
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        block_items = Items([r.text for r in rows])
        if not block_items.terms:
            continue
        counted = texts.select("text").mapInArrow(_statistics(block_items.terms), "term long, n long")
        n = dict(counted.groupBy("term").agg(F.sum("n")).collect())
        documents, length = n.get(-1, 0), n.get(-2, 0)
        if not length:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n[t] + 1))) for t in range(len(block_items.terms))])
        scored = texts.where("doc_id is not null").mapInArrow(
            _scorer(block_items, weights, documents, length, k), "item int, doc_id long, score long")
        results.append(scored.join(F.broadcast(spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], schema)), "item"))
    found = results[0]
    for result in results[1:]:
        found = found.union(result)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
