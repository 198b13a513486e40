"""Exact deduplication against a plain version, on texts made up for the test."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from adkpi.llm import streaming_dedup
from adkpi.llm.streaming_dedup import deduplicate, sha256

SCHEMA = "doc_id long, text string, digest string, n int, place string"
TEXTS = ["a b", "a  b", "a\n\tb", " a b", "A b", None, "", " ", " ", "long " * 50_000, "long  " * 50_000, "é", "é"]


def _rows(start: int) -> list[tuple]:
    return [(start - i, t, "clash", i, None) for i, t in enumerate(TEXTS)]


def _plain(rows: list[tuple]) -> list[tuple]:
    """doc_id, keep_id, group_size and kept of every row, sorted."""
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(doc_id)
    out = []
    for ids in groups.values():
        ids.sort(key=lambda i: (i is None, i))
        out += [(i, ids[0], len(ids), at == 0) for at, i in enumerate(ids)]
    return sorted(out, key=str)


def _got(result) -> list[tuple]:
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in result.collect()), key=str)


@pytest.mark.parametrize("digest, copies", [(sha256, 4096), (lambda text: F.length(text) % 3, 2)])
def test_files_that_land_later_meet_the_first_ones(spark, tmp_path, monkeypatch, digest, copies):
    """Also with a digest that most texts share, and with copies compared in many parts."""
    monkeypatch.setattr(streaming_dedup, "COPIES", copies)
    files, state, landed = str(tmp_path / "docs.parquet"), str(tmp_path / "state"), []
    for start in (100, 50, 30):
        rows = _rows(start) + _rows(start)[:3] + [(None, "a b", "", 0, ""), (None, f"only {start}", "", 0, "")]
        landed += rows
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(files)
        assert _got(deduplicate(spark, files, state, digest=digest, batch=1000)) == _plain(landed)


def test_a_single_file_and_no_rows(spark, tmp_path):
    spark.createDataFrame(_rows(20), SCHEMA).coalesce(1).write.parquet(str(tmp_path / "docs"))
    file = next(str(p) for p in (tmp_path / "docs").glob("part-*"))
    assert _got(deduplicate(spark, file)) == _plain(_rows(20))
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none"))
    assert deduplicate(spark, str(tmp_path / "none")).count() == 0
