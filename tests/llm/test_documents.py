"""Document operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adkpi.llm import ngram_jaccard
from adkpi.llm.best_fit_packing import pack_documents
from adkpi.llm.feistel_shards import assign_shards, permute
from adkpi.llm.language_mixture import identify, learn
from adkpi.llm.license_scan import scan_licenses
from adkpi.llm.ngram_jaccard import near_duplicates
from adkpi.llm.substring_dedup import COVERS, remove_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row int"


def _texts() -> list[str | None]:
    """Random texts with copies, near copies and shared passages, and odd ones."""
    dice = random.Random(5)
    word = lambda: "".join(dice.choice("abcdeé") for _ in range(4))
    texts = [" ".join(word() for _ in range(dice.randrange(30, 120))) for _ in range(25)]
    passage = " ".join(word() for _ in range(40))
    texts += texts[:3] + [t + " " + passage for t in texts[3:6]] + [t.replace("a", "A", 3) + " end" for t in texts[6:10]]
    return [*texts, None, "", " \n\t", "one two", "one two", "same " * 200, word() * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", None, "clash", i) for i, t in enumerate(_texts())], SCHEMA)


def test_every_difference_has_a_pair_in_the_cover():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 35])
def test_repeated_passages(docs, window):
    split = [(t or "").split() for t in _texts()]
    seen: dict[tuple, int] = {}
    for words in split:
        for i in range(len(words) - window + 1):
            seen[tuple(words[i: i + window])] = seen.get(tuple(words[i: i + window]), 0) + 1
    got = {r.row.doc_id: (r.n_words, r.n_removed, r.kept_text.split()) for r in remove_repeats(docs, window).collect()}
    for i, words in enumerate(split):
        gone = {j for k in range(len(words) - window + 1) if seen[tuple(words[k: k + window])] > 1 for j in range(k, k + window)}
        assert got[i] == (len(words), len(gone), [w for j, w in enumerate(words) if j not in gone])


def _near_groups(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Each text's number of shingles and smallest near duplicate, by comparing all pairs."""
    sets = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a, b in ((a, b) for a in range(len(sets)) for b in range(a)):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_near_duplicates_find_every_link(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == _near_groups(_texts())


def _count_passes(monkeypatch, block: int) -> list:
    """Make blocks small, and note each time that whole blocks are compared."""
    passes, compare = [], ngram_jaccard._block_links
    monkeypatch.setattr(ngram_jaccard, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(ngram_jaccard, "_block_links", lambda *args: passes.append(args) or compare(*args))
    return passes


def test_large_groups_lose_no_link(spark, monkeypatch):
    """Families that share a passage, and texts each near the next only, in blocks of a few texts."""
    passes = _count_passes(monkeypatch, 400)
    dice = random.Random(8)
    passage = [f"p{i}" for i in range(80)]
    texts = []
    for family in range(12):
        words = passage + [f"f{family}x{i}" for i in range(16)]
        for i in range(6):
            words = words[:]
            words[dice.randrange(len(words))] = f"edit{family}x{i}"  # edits add up, so the ends of a family are apart
            texts.append(" ".join(words))
    dice.shuffle(texts)
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = _near_groups(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert 12 <= len({group for _, group in expected.values()}) < len(texts) and len(passes) == 2


def test_near_copies_of_one_text_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Two orders connect all of them, so that no pairs of blocks are needed."""
    passes = _count_passes(monkeypatch, 4000)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join(words[: i % 120] + [f"edit{i}"] + words[i % 120 + 1:]) for i in range(1500)]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0} and len(passes) == 1


def test_long_words_of_two_letters_are_told_apart(spark):
    """Made-up words whose letters alternate in ever larger mirrored halves, and the same with both letters swapped."""
    word, swap = "a", str.maketrans("ab", "ba")
    while len(word) < 4096:
        word += word.translate(swap)
    rest = " one two three four"
    texts = [word, word.translate(swap), word + rest + " " + word.translate(swap) + rest, word + rest + " " + word + rest]
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _near_groups(texts)


def test_links_of_a_chain_lead_to_its_least_member():
    """Sets each near the next only: joining their groups takes as many rounds as links lie between two of them."""
    n, size = 40, 20
    tokens = np.concatenate([np.arange(i, i + size) for i in range(n)]).astype(np.int64)
    node = np.random.default_rng(3).permutation(n)
    links = ngram_jaccard.local_links(node, node, np.full(n, size), tokens, np.arange(n + 1) * size, ngram_jaccard._Rule(90))
    assert sorted(links) == [(i, 0) for i in range(1, n)]


def test_rows_stored_twice_are_no_nearer(spark):
    """Two texts with 46 of 100 shingles in common stay apart, however often each is stored."""
    common = [f"c{i}" for i in range(50)]
    texts = [" ".join(common + [f"{name}{i}" for i in range(54)]) for name in "ab"]
    rows = [(i, text) for i, text in enumerate(texts)] * 2
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [(0, 100, 0)] * 2 + [(1, 100, 1)] * 2


def test_texts_under_one_id_are_compared_apart(spark):
    """A text made of halves of two others is near neither, also where both have the same id."""
    a, b = ([f"{name}{i}" for i in range(104)] for name in "ab")
    rows = [(1, " ".join(a)), (1, " ".join(b)), (2, " ".join(a[:52] + b[:52]))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 2)]


def test_licences(spark):
    # Notices made up for the test, one of them with a word left out.
    rows = [(1, "x Under the MIT-License. under the mit license"), (2, None), (3, "cc by"),
            (4, "Permission is hereby granted, free of any charge, to any person obtaining a copy of software and associated documentation files")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 2, 1, 5, "mit")
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, 0, None, "", 0)
    assert (got[3].labels, got[4].base_labels, got[4].labels) == ("", "", "mit")


def test_licences_need_different_parts_of_a_notice(spark):
    """One recurring run is no notice; a later paragraph without the opening is."""
    rows = [(1, "gnu general public " * 4), (2, "x The above copyright notice and this permission notice shall be included in all copies.")]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "", 2: "mit"}


def test_languages_and_their_mixtures(spark):
    labelled = spark.createDataFrame([("the cat and the dog " * 9, "a"), ("über größe für schön " * 9, "b"), (None, "a"), ("x", None)], "text string, lang string")
    texts = [(1, "the dog and the cat"), (2, "schön über größe"), (3, None), (4, "12 !?"), (5, "the cat and the dog " * 20 + "für schön über größe " * 9)]
    got = {r.row.doc_id: r for r in identify(spark.createDataFrame(texts, "doc_id long, text string"), learn(labelled)).collect()}
    assert [got[i].lang for i in range(1, 6)] == ["a", "b", "und", "und", "a"]
    assert set(got[5].shares) == {"a", "b"} and 0.6 < got[5].score < 0.8


def test_shards(docs):
    for size in (1, 2, 7, 64, 1000):
        places = permute(range(size), size, 3)
        assert sorted(places) == list(range(size)) and list(permute(places, size, 3, inverse=True)) == list(range(size))
    rows = assign_shards(docs, ["doc_id"], 4).collect()
    assert {(r.shard, r.slot) for r in rows} == {(i % 4, i // 4) for i in range(len(rows))}
    again = assign_shards(docs.repartition(7), ["doc_id"], 4).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in rows} == {(r.doc_id, r.shard, r.slot) for r in again}


def test_packing_separates_copies_and_fills_no_sequence_twice(docs):
    rows = pack_documents(docs, capacity=1000).collect()
    sizes = {i: len((t or "").encode()) for i, t in enumerate(_texts())}
    assert {i: sum(r.size for r in rows if r.doc_id == i) for i in sizes} == sizes
    texts, held = _texts(), {}
    for r in rows:
        held.setdefault(r.sequence, []).append(r)
    for parts in held.values():
        parts.sort(key=lambda r: (r.position, r.size))
        assert all(a.position + a.size <= b.position for a, b in zip(parts, parts[1:])) and parts[-1].position + parts[-1].size <= 1000
        assert len({texts[r.doc_id] for r in parts}) == len(parts)


def test_shards_keep_columns_of_any_name(spark):
    names = ["doc_id", "_part", "_before", "_start", "_one", "one", "row", "key0", "slot"]
    rows = assign_shards(spark.createDataFrame([tuple(range(i, i + 9)) for i in range(20)], names), ["doc_id"], 3).collect()
    assert all(tuple(r)[:8] == tuple(range(r.doc_id, r.doc_id + 8)) for r in rows)
    assert {(r.shard, r.slot) for r in rows} == {(i % 3, i // 3) for i in range(20)}


def test_empty_texts_share_sequences(spark):
    rows = [(i, None if i % 2 else "", "s") for i in range(200)] + [(200, "short", "s")]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=1000).collect()
    assert len(packed) == 201 and len({r.sequence for r in packed}) < 10


def test_repeated_rows_answer_once(spark):
    """Thousands of copies of one text keep one list of repeated spans."""
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text)] * 20_000, "doc_id long, text string")
    got = remove_repeats(docs).groupBy("n_words", "n_removed", "kept_text").count().collect()
    assert [tuple(r) for r in got] == [(60, 60, "", 20_000)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [remove_repeats(none), near_duplicates(none), scan_licenses(none), identify(none, {}), assign_shards(none, ["doc_id"], 4), pack_documents(none)]
    assert [r.count() for r in results] == [0] * 6
