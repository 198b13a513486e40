"""Phrases whose words stand together more often than apart, counted in quotient filters.

Texts are first stored as runs of word numbers.  A phrase of two or three numbers
is packed into one integer and spread by an invertible permutation; the high part
is the quotient, which orders the filter and says where it may be cut, and the
whole rest is kept as the remainder, so a filter counts without loss and its
entries can be turned back into words.  Each run of text gives one small sorted
filter.  They are cut by quotient and merged like sorted files, in as many steps
as the corpus needs to keep every merge small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from adkpi.llm import wordhash as W
from adkpi.llm.ordering import running_total
from adkpi.llm.storage import checkpoint, written

#: Bytes of text in a run, entries that are merged at a time, and bits of the quotient by which one step cuts.
RUN_BYTES, ENTRIES, CUT_BITS = 8 << 20, 4 << 20, 8
#: Parts in which each language's phrases are ranked before the best of all parts are compared.
PARTS = 64

_END, _BLANK = np.zeros(256, bool), np.zeros(256, bool)
_END[list(b".,;:!?\n\v\f\r")] = _BLANK[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _numbered(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Different words of some texts, how often each occurs, and the texts as word numbers from 1 with 0 between pieces."""
    data = np.frombuffer("\n".join(t or "" for t in texts).encode(), dtype=np.uint8)
    ends = _END[data]
    inside = ~(ends | _BLANK[data])
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(stops - starts))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    numbers = words.indices.to_numpy(zero_copy_only=False).astype(np.uint32)
    piece = np.cumsum(ends)[starts]
    return words.dictionary, np.bincount(numbers, minlength=len(words.dictionary)), np.insert(numbers + 1, np.flatnonzero(np.diff(piece)) + 1, 0)


def _store(run_bytes: int):
    """Runs of texts in one language, each with its own word numbers."""
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for lang in batch.column("lang").unique():
                texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
                part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // run_bytes
                for a, b in zip(edges := W.runs(part), edges[1:]):
                    words, counts, numbers = _numbered(texts.slice(a, b - a).to_pylist())
                    if len(words):
                        yield pa.record_batch([[run], [lang.as_py()], pa.array([words], pa.list_(pa.large_string())), pa.array([counts]),
                                               pa.array([_packed(numbers)], pa.binary())], names=["run", "lang", "words", "counts", "numbers"])
                        run += 1

    return store


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers with their first bytes together, then their second and so on; leading zeros take no room so."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(block: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(block[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(block[8:], size * width, "zstd"), dtype=np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def permute(pair: np.ndarray, third: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Spread packed phrases over all values of ``third`` (``bits`` bits) and ``pair`` (twice as many), or turn that back."""
    for step in (2, 1, 0) if back else (0, 1, 2):
        if step == 1:
            pair = pair ^ (W.mix(third + np.uint64(step)) >> np.uint64(64 - 2 * bits))
        else:
            third = third ^ (W.mix(pair + np.uint64(step)) >> np.uint64(64 - bits))
    return pair, third


class QuotientFilter:
    """Counts of phrases, sorted by quotient and remainder."""

    def __init__(self, quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray, bits: int):
        order = np.argsort(quotient << np.uint64(2 * bits) | remainder) if 3 * bits <= 64 else np.lexsort((remainder, quotient))
        quotient, remainder = quotient[order], remainder[order]
        first = W.runs(quotient, remainder)[:-1]
        self.bits, self.quotient, self.remainder = bits, quotient[first], remainder[first]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts

    @classmethod
    def of_text(cls, numbers: np.ndarray, bits: int) -> QuotientFilter:
        """All phrases of two and three words in a run of word numbers, of which none contains a 0."""
        a, b = numbers[:-1], numbers[1:]
        c = np.append(b[1:], np.uint64(0))
        pairs = (a > 0) & (b > 0)
        packed = a << np.uint64(bits) | b
        triples = pairs & (c > 0)
        remainder, quotient = permute(
            np.append(packed[pairs], packed[triples]), np.append(np.zeros(np.count_nonzero(pairs), np.uint64), c[triples]), bits)
        return cls(quotient, remainder, np.ones(len(quotient), np.uint64), bits)

    @classmethod
    def merged(cls, blocks: list[bytes], bits: int) -> QuotientFilter:
        steps, remainder, counts = np.hstack([_unpacked(b, np.uint64).reshape(3, -1) for b in blocks])
        return cls(steps, remainder, counts, bits)

    def cut(self, bits: int) -> Iterator[tuple[int, bytes]]:
        """Blocks of entries whose quotients begin with the same ``bits`` bits, each with these bits."""
        prefix = self.quotient >> np.uint64(self.bits - bits)
        for a, b in zip(edges := W.runs(prefix), edges[1:]):
            yield int(prefix[a]), _packed(np.concatenate([self.quotient[a:b], self.remainder[a:b], self.counts[a:b]]))

    def phrases(self, least: int) -> pa.RecordBatch:
        """Word numbers and counts of the phrases that occur ``least`` times or oftener; ``c`` is 0 for two words."""
        often = self.counts >= least
        pair, third = permute(self.remainder[often], self.quotient[often], self.bits, back=True)
        return pa.record_batch([x.astype(np.int64) for x in (pair >> np.uint64(self.bits), pair & np.uint64((1 << self.bits) - 1), third, self.counts[often])],
                               names=["a", "b", "c", "n"])


def _count_phrases(runs: DataFrame, n_words: int, n_phrases: int, least: int) -> DataFrame:
    """Phrases that occur ``least`` times or oftener; runs have their number, their text and the words' final numbers."""
    bits = max(1, n_words.bit_length())
    depth = min(bits, (n_phrases // ENTRIES).bit_length())

    def blocks(quotients: QuotientFilter, bits: int, group: int) -> Iterator[pa.RecordBatch]:
        # While many groups share a prefix, they are merged apart.
        part = group % (1 << depth - bits)
        for prefix, block in quotients.cut(bits):
            yield pa.record_batch([[prefix << 32 | part], pa.array([block], pa.binary())], names=["lane", "block"])

    def count(cut: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for number, text, at, final in zip(*(batch.column(c) for c in ("run", "numbers", "at", "id"))):
                    numbers = _unpacked(text.as_py(), np.uint32)
                    # Words that are too rare to be part of a frequent phrase have no final number and split the text.
                    table = np.zeros(int(numbers.max()) + 1, np.uint64)
                    table[at.values.to_numpy() + 1] = final.values.to_numpy()
                    yield from blocks(QuotientFilter.of_text(table[numbers], bits), cut, number.as_py())

        return run

    def merge(cut: int | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in W.whole_runs(batches):
                lanes = batch.column("lane").to_numpy()
                for a, b in zip(edges := W.runs(lanes), edges[1:]):
                    quotients = QuotientFilter.merged(batch.column("block").slice(a, b - a).to_pylist(), bits)
                    yield from [quotients.phrases(least)] if cut is None else blocks(quotients, cut, int(lanes[a]) & 0xFFFFFFFF)

        return run

    cut = min(depth, CUT_BITS)
    filters = runs.mapInArrow(count(cut), "lane long, block binary")
    while cut < depth:
        cut = min(depth, cut + CUT_BITS)
        filters = filters.repartition("lane").sortWithinPartitions("lane").mapInArrow(merge(cut), "lane long, block binary")
    return filters.repartition("lane").sortWithinPartitions("lane").mapInArrow(merge(None), "a long, b long, c long, n long")


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)) without rounding."""
    a, left, right = (f"cast({x} as decimal(15, 0))" for x in (a, left, right))
    return F.expr(f"(1000000BD * {a} * {a}) div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 10, share: int = 50, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two or three words, by how firmly their words belong together.

    Texts are split at full stops, commas, semicolons, colons, exclamation and
    question marks and line ends; words are what stands between blanks and tabs,
    with A-Z in lower case.  A phrase occurs in one piece of text, ``least`` times at
    least.  Cut in two, it scores its count squared by the product of the parts'
    counts, in millionths; the cut with the lowest score decides, and of equal ones
    the first.  A phrase of two words is left out if at least ``share`` percent as many
    phrases of three words contain it.

    Returns lang, rank (from 1; by score, count and phrase), phrase, its count ``a``,
    the parts' counts ``l`` and ``r``, the language's number of words ``n`` and
    score.  A null language is ``und``.  Null texts are empty, repeated rows count
    each, and no phrases give an empty result.  Other columns are ignored.
    """
    given = docs.select(F.coalesce(docs[lang].cast("string"), F.lit("und")).alias("lang"), docs[text].cast("string").alias("text"))
    runs = written(given.mapInArrow(_store(RUN_BYTES), "run long, lang string, words array<string>, counts array<long>, numbers binary"))
    words = runs.select("run", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select("run", "lang", "at", "w.words", "w.counts")
    sizes = checkpoint(words.groupBy("lang").agg(F.sum("counts").alias("total")))
    frequent = words.groupBy("lang", F.col("words").alias("word")).agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
    known, n_words = running_total(frequent.withColumn("one", F.lit(1).cast("long")), ["lang", "word"], "one", "id")
    known = checkpoint(known.select("lang", "word", "f", (F.col("id") + 1).alias("id")))

    final = (words.join(known.select("lang", F.col("word").alias("words"), "id"), ["lang", "words"])
             .groupBy("run").agg(F.collect_list(F.struct("at", "id")).alias("final")))
    n_phrases = 2 * (sizes.agg(F.sum("total")).first()[0] or 0)
    phrases = checkpoint(_count_phrases(runs.select("run", "numbers").join(final, "run").select(
        "run", "numbers", "final.at", "final.id"), n_words, n_phrases, least))

    for column in "abc":
        word = known.select(F.col("id").alias(column), F.col("word").alias(f"word_{column}"), F.col("f").alias(f"f_{column}"), *["lang"] * (column == "a"))
        phrases = phrases.join(word, column, "left" if column == "c" else "inner")
    pairs, triples = phrases.where("c = 0"), phrases.where("c > 0")
    within = (triples.select("n", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))).alias("pair"))
              .groupBy("pair.a", "pair.b").agg(F.max("n").alias("longest")))
    pairs = (pairs.join(within, ["a", "b"], "left").where(F.coalesce(100 * F.col("longest") < share * F.col("n"), F.lit(True)))
             .select("lang", F.concat_ws(" ", "word_a", "word_b").alias("phrase"), F.col("n").alias("a"), F.col("f_a").alias("l"), F.col("f_b").alias("r")))
    known_pairs = phrases.where("c = 0").select("a", "b", "n")
    first = known_pairs.withColumnRenamed("n", "n_ab")
    last = known_pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("n_bc"))
    cuts = F.array(F.struct(_score("n", "f_a", "n_bc").alias("score"), F.lit(1).alias("k"), F.col("f_a").alias("l"), F.col("n_bc").alias("r")),
                   F.struct(_score("n", "n_ab", "f_c").alias("score"), F.lit(2).alias("k"), F.col("n_ab").alias("l"), F.col("f_c").alias("r")))
    triples = (triples.join(first, ["a", "b"]).join(last, ["b", "c"]).withColumn("cut", F.array_min(cuts))
               .select("lang", F.concat_ws(" ", "word_a", "word_b", "word_c").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r"))

    scored = pairs.union(triples).withColumn("score", _score("a", "l", "r")).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return scored.join(sizes.withColumnRenamed("total", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
