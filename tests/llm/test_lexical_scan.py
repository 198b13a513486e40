"""Ranked search against a plain version, on texts made up for the test."""

from __future__ import annotations

import math
import random
import re

import pytest

from adkpi.llm import lexical_scan
from adkpi.llm.lexical_scan import rank_documents

DOCS, ITEMS = "doc_id long, text string, score string, item long", "item_id long, text string, rank int, term string"


def _terms(text: str | None) -> list[str]:
    small = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", small)


def _plain(docs: list[tuple], items: dict, k: int) -> set[tuple]:
    split = [(i, _terms(t)) for i, t in docs]
    count, length = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = set()
    for item, text in items.items():
        scored = []
        for doc, terms in split:
            m, score = 100 - 25 + 25 * len(terms) * count // length, 0
            for term in _terms(text):
                tf, df = terms.count(term), sum(term in t for _, t in split)
                score += math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 12 * m))
            if score and doc is not None:
                scored.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def docs():
    dice = random.Random(8)
    words = ["a", "B2", "été", "Über", "x-y", "日本", "ab", "abc", "b", "İ", "no break", *(f"w{i}" for i in range(30))]
    texts = [dice.choice(" .\n").join(dice.choices(words, k=dice.randrange(1, 40))) for _ in range(80)]
    return list(enumerate([*texts, *texts[:9], None, "", "-- !", "ab " * 60_000])) + [(None, "ab w1 été")]


@pytest.mark.parametrize("item_bytes, scores", [(8 << 20, 1 << 20), (60, 5)])
def test_ranking_equals_the_plain_version(spark, docs, monkeypatch, item_bytes, scores):
    """Also where the items need several scans and scores are added up in small steps."""
    monkeypatch.setattr(lexical_scan, "ITEM_BYTES", item_bytes)
    monkeypatch.setattr(lexical_scan, "SCORES", scores)
    items = {1: "ab ABC a ab", 2: "été W1, w2", 3: "nowhere", 4: "", 5: "日本 break  no break b2"}
    rows = [(i, t, 1, "clash") for i, t in items.items()] + [(1, items[1], 1, "clash"), (6, None, 0, None), (7, "w4", 0, None), (7, "w3 w4", 0, None)]
    got = rank_documents(spark.createDataFrame([(*d, "clash", 3) for d in docs], DOCS).repartition(3), spark.createDataFrame(rows, ITEMS), k=7)
    assert {tuple(r) for r in got.collect()} == _plain(docs, {**items, 7: "w3 w4 w4"}, 7)


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a", "", 0)], DOCS), spark.createDataFrame([(1, "a", 0, "")], ITEMS)
    assert rank_documents(docs.limit(0), items).count() == rank_documents(docs, items.limit(0)).count() == 0
