"""Licence notices in texts, found by diagonal voting.

Every run of three words of a text is joined to the places where known notices
have it.  A match at word q of the text and word p of a notice votes for the
diagonal q - p, the place where the notice would begin.  Where words were added
or left out, a notice leaves several neighbouring diagonals, which are merged;
the merged span is accepted if enough different runs of the notice stand in it.

Everything is a DataFrame expression; the notices are a short fixed list, so
their side of the join is broadcast.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Short phrases that name a licence; they count only word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening words of licence notices; they may be slightly changed in a text.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files",
    "apache-2": "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance "
                "with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "gpl": "licensed under the GNU General Public License, version",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    "cc-by": "This work is licensed under a Creative Commons Attribution",
}

#: Later paragraphs of the notices, for texts that quote a licence without its opening.  Wording that
#: other licences share is left out, as it would name the wrong one.
PARAGRAPHS = [
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the Software"),
    ("mit", "purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages "
            "or other liability, whether in an action of contract, tort or otherwise"),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
                 "distributed on an as is basis, without warranties or conditions of any kind, either express or implied"),
    ("apache-2", "See the License for the specific language governing permissions and limitations under the License"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
            "following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission"),
    ("bsd", "This software is provided by the copyright holders and contributors as is and any express or implied warranties"),
    ("gpl-notice", "This program is distributed in the hope that it will be useful, but without any warranty; without even "
                   "the implied warranty of merchantability or fitness for a particular purpose"),
    ("gpl-notice", "You should have received a copy of the GNU General Public License along with this program"),
    ("mpl-2", "If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("isc", "provided that the above copyright notice and this permission notice appear in all copies"),
    ("isc", "The software is provided as is and the author disclaims all warranties with regard to this software"),
]

#: Words in a run.
RUN = 3
#: Diagonals at most this far apart belong to one place.
SLACK = 3
#: Share of a notice's runs that must stand in its span.
LEAST_SHARE = 0.6

_CAPITALS = "".join(map(chr, range(65, 91)))
_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())


def words(text: Column) -> Column:
    """Words of a text: runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    plain = F.translate(text, _CAPITALS + _SEPARATORS, _CAPITALS.lower() + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _runs(spark: SparkSession, notices: list[tuple[str, str, bool]]) -> DataFrame:
    rows = []
    for number, (label, phrase, exact) in enumerate(notices):
        found = re.findall("[a-z0-9]+", phrase.lower())
        if len(found) < RUN:
            raise ValueError(f"a notice needs at least {RUN} words: {phrase!r}")
        runs = len(found) - RUN + 1
        rows += [(number, label, exact, runs, p, *found[p: p + RUN]) for p in range(runs)]
    return spark.createDataFrame(
        rows, "notice int, label string, exact boolean, runs int, p int, g0 string, g1 string, g2 string")


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None) -> DataFrame:
    """Find licence phrases and notices in every text.

    Returns one row per input row: ``doc_id``; ``n_words``; ``n_base``, the
    places of exact phrases, with ``first_word`` and ``last_word``, the smallest
    and largest word at which one begins (null without any); ``base_labels`` and
    ``labels``, distinct, sorted and joined by commas, the latter with the
    notices' labels too; and ``score``, the largest share of a phrase or notice
    that was found, 0 without labels.

    A null text counts as empty.  Rows that occur more than once are scanned
    one by one.  An empty table gives an empty result.
    """
    known = _runs(docs.sparkSession, [
        *((label, phrase, True) for phrase, label in (PHRASES if phrases is None else phrases).items()),
        *((label, notice, False) for label, notice in ([*NOTICES.items(), *PARAGRAPHS] if notices is None else notices.items()))])
    texts = docs.select(docs[doc_id].alias("doc_id"), words(F.coalesce(docs[text].cast("string"), F.lit(""))).alias("words"))
    placed = (texts.withColumn("row", F.monotonically_increasing_id()).withColumn("n_words", F.size("words").cast("long"))
              .select("row", "doc_id", "n_words", "words", F.posexplode_outer("words").alias("q", "w0")))
    following = [F.get("words", F.col("q") + i) for i in range(1, RUN)]
    hashed = placed.select("row", "doc_id", "n_words", "q", "w0", following[0].alias("w1"), following[1].alias("w2"))
    matches = hashed.withColumn("run", F.xxhash64("w0", "w1", "w2")).join(
        F.broadcast(known.withColumn("run", F.xxhash64("g0", "g1", "g2"))), "run", "left")
    same = (F.col("w0") == F.col("g0")) & (F.col("w1") == F.col("g1")) & (F.col("w2") == F.col("g2"))
    row = ["row", "doc_id", "n_words"]
    notice = ["notice", "label", "exact", "runs"]
    # One row stays for a text without matches.
    votes = (matches.where(same | (F.coalesce("q", F.lit(0)) == 0))
             .groupBy(*row, *[F.when(same, F.col(c)).alias(c) for c in notice], F.when(same, F.col("q") - F.col("p")).alias("start"))
             .agg(F.collect_set(F.when(same, F.col("p"))).alias("found")))

    along = Window.partitionBy("row", "notice").orderBy("start")
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(along) > SLACK)
    places = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("place", F.sum("apart").over(along))
    # A run that recurs within a span is still one part of the notice.
    spans = (places.select(*row, *notice, "place", "start", F.explode_outer("found").alias("p"))
             .groupBy(*row, *notice, "place").agg(F.min("start").alias("start"), F.size(F.collect_set("p")).alias("votes")))
    share = F.when(F.col("runs").isNotNull(), F.least(F.lit(1.0), F.col("votes") / F.col("runs")))
    found = spans.withColumn("share", F.when(share >= F.when(F.col("exact"), 1.0).otherwise(LEAST_SHARE), share))
    base = F.col("exact") & F.col("share").isNotNull()

    def joined(condition: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ",")

    return found.groupBy(*row).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("share").isNotNull()).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row")
