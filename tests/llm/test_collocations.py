"""Phrase mining against a plain count, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from adkpi.llm import collocations as C

SCHEMA = "text string, lang string, word string, n int, run long"


def _texts() -> list[tuple[str | None, str | None]]:
    dice = random.Random(3)
    words = ["New", "york", "city", "é", "of", "the", "a-b", "日本", *(f"w{i}" for i in range(6))]
    texts = []
    for i in range(600):
        text = " ".join(dice.choices(words, weights=range(len(words), 0, -1), k=dice.randrange(0, 40)))
        texts.append((text.replace("of the", "of the").replace("w3", dice.choice(["w3.", "w3\t", "\n", "in spite of"])), dice.choice(["en", "fr", None])))
    return [*texts, (None, "en"), ("", None), ("same " * 9000, "en"), (" . ,", "xx"), *[("once upon a time", "en")] * 12]


def _plain(texts, least: int, share: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in texts:
        count = counts.setdefault(lang or "und", Counter())
        small = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            count.update(tuple(words[i: i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, count in counts.items():
        n, found = sum(c for p, c in count.items() if len(p) == 1), []
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        for p, a in often.items():
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= share * a for q, b in often.items()):
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("entries, cut_bits, top", [(4 << 20, 8, 2000), (500, 2, 20)])
def test_phrases_equal_the_plain_count(spark, monkeypatch, entries, cut_bits, top):
    """Also with filters that are merged in several steps, and runs of a few texts each."""
    monkeypatch.setattr(C, "ENTRIES", entries)
    monkeypatch.setattr(C, "CUT_BITS", cut_bits)
    if cut_bits == 2:
        monkeypatch.setattr(C, "RUN_BYTES", 1000)
    docs = spark.createDataFrame([(t, lang, "clash", 1, 2) for t, lang in _texts()], SCHEMA).repartition(3)
    got = C.collocations(docs, top=top).collect()
    assert len(got) > 40 and {tuple(r) for r in got} == _plain(_texts(), 10, 50, top)


@pytest.mark.parametrize("bits", [1, 17, 21, 22, 32])
def test_filters_lose_nothing(bits):
    """Phrases come back from a filter at every width of word numbers."""
    numbers = np.random.default_rng(bits).integers(0, min(1 << bits, 50), 3000).astype(np.uint64)
    numbers[numbers > 0] += np.uint64((1 << bits) - min(1 << bits, 50))
    want = Counter()
    for k in (2, 3):
        rows = [(*map(int, numbers[i: i + k]), 0)[:3] for i in range(len(numbers) - k + 1)]
        want.update(r for r in rows if all(r[:k]))
    whole = C.QuotientFilter.of_text(numbers, bits)
    blocks = [b for _, b in whole.cut(min(bits, 3))]
    for found, times in ((whole, 1), (C.QuotientFilter.merged(blocks * 2, bits), 2)):
        assert {tuple(r.values())[:3]: r["n"] for r in found.phrases(1).to_pylist()} == {p: times * n for p, n in want.items()}


def test_products_beyond_64_bits(spark):
    a, b = 2 * 10**12, 3 * 10**12
    row = spark.createDataFrame([(a, b, b + 1)], "a long, l long, r long").select(C._score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (b * (b + 1))


def test_no_phrases(spark):
    assert C.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert C.collocations(spark.createDataFrame([("a b", None, "", 0, 0)], SCHEMA)).count() == 0
