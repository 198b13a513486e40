"""Near-duplicate documents by the Jaccard similarity of word n-grams, joined on multi-match prefixes.

A document's set holds its distinct shingles (runs of ``width`` words).  Under
any fixed order of all shingles, two sets that share at least ``need`` of them
share at least L within their first ``size - need + L``: a prefix lengthened by
L must have L matches.  This is used twice, without losing a link:

1. *Filter*: prefixes in hash order are lengthened by a share of the set.  Only
   sets with enough prefix shingles that some other set also has go on; most
   documents of a corpus end here.
2. *Join*: the sets left are ordered by rarity and grouped by shared prefix
   shingles.  Within a group each set lengthens its prefix by the level at which
   scanning and verifying its estimated candidates costs least, and only sets
   with that many matches are compared in full.

Equal sets are one class throughout, and a pair whose sets are already connected
is not compared, so a group yields a forest of links, never all of its pairs.  A
group too large for one block is first compared among neighbours in two orders, by
a common prefix shingle and at random, which connects near copies at a cost in
proportion to the group.  Only sets that share a prefix shingle with a set they are
not connected to by then meet in all pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adkpi.llm import wordhash as W
from adkpi.llm.components import components
from adkpi.llm.storage import checkpoint

#: Prefix shingles a task gathers before it compares them among themselves.
GATHER = 1 << 20
#: Shingles in one block of a group that is compared in parts.
BLOCK_SHINGLES = 1 << 17
#: Classes with more than this part of all rows are joined by broadcast.
OFTEN = 10_000
#: The filter lengthens a set's prefix by this part of its size.
FILTER_SHARE = 8
#: Shingle hashes keep 48 bits, so that a set is sorted together with its row in one 64-bit sort.
_TOKEN = np.uint64(48)


def shingle_sets(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of every row, and where each row's begin.

    Words are compared with A-Z in lower case.  A text of fewer words than
    ``width`` has its whole sequence as one shingle; one without words has none.
    """
    words = W.hash_words(text, lower=True)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    start = np.concatenate([W.window_starts(words, width), words.first[short]])
    stop = start + width
    stop[len(start) - len(short):] = words.first[short + 1]
    row = np.searchsorted(words.first, start, side="right") - 1
    keyed = np.sort(row.astype(np.uint64) << _TOKEN | W.span_hashes(words, start, stop) >> np.uint64(16))
    keyed = keyed[W.runs(keyed)[:-1]]
    first = np.searchsorted(keyed, np.arange(len(text) + 1, dtype=np.uint64) << _TOKEN)
    return keyed & np.uint64((1 << 48) - 1), first


def _class_ids(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One id per set: equal sets have equal ids."""
    total = np.append(np.uint64(0), np.cumsum(W.mix(tokens + np.uint64(1)), dtype=np.uint64))
    return W.mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


class _Rule:
    """Sizes that the similarity threshold, in percent, implies."""

    def __init__(self, percent: int):
        self.percent = percent

    def need(self, size):
        """Least overlap of a set with any set similar to it."""
        return -(-size * self.percent // 100)

    def level(self, size):
        """Matches asked for in the filter; it never falls with the size."""
        return np.maximum(1, size // FILTER_SHARE)

    def similar(self, overlap, size, other):
        return 100 * overlap >= self.percent * (size + other - overlap)


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.text_slices(batch, "text"):
                tokens, first = shingle_sets(piece.column("text"), width)
                yield pa.record_batch([piece.column("doc_id"), piece.column("digest"), pa.array(np.diff(first)), pa.array(_class_ids(tokens, first))],
                                      names=["doc_id", "digest", "n_shingles", "class"])

    return run


def _shared(tokens: np.ndarray, owner: np.ndarray, double: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (token, owner) pairs in order, and whether others have the token too."""
    order = np.lexsort((owner, tokens))
    order = order[W.runs(tokens[order], owner[order])[:-1]]
    edges = W.runs(tokens[order])
    weight = np.add.reduceat(1 + double[order], edges[:-1]) if len(order) else np.zeros(0, int)
    return order, edges, np.repeat(weight > 1, np.diff(edges))


def _tally(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = np.unique(owner, return_counts=True)
    return ids, counts.astype(np.int32)


def _prefixes(width: int, rule: _Rule):
    """Rows (token, owner, shared): shared 0 asks whether another set has the token, -1 says that
    several have, and a positive number is a count of tokens already found to be shared."""

    def settle(gathered: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        tokens, owner = (np.concatenate(c) for c in zip(*gathered))
        order, edges, shared = _shared(tokens, owner, np.zeros(len(tokens), int))
        ask = np.sort(order[~shared])  # a text's rows stay together, which compresses well
        told = tokens[order[edges[:-1]]][shared[edges[:-1]]]
        ids, counts = _tally(owner[order[shared]])
        return pa.record_batch([
            np.concatenate([tokens[ask], told, W.mix(ids.view(np.uint64)) >> np.uint64(16)]).view(np.int64),
            np.concatenate([owner[ask], np.zeros(len(told), np.int64), ids]),
            np.concatenate([np.zeros(len(ask), np.int32), np.full(len(told), -1, np.int32), counts]),
        ], names=["token", "owner", "shared"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for piece in W.text_slices(batch, "text"):
                tokens, first = shingle_sets(piece.column("text"), width)
                sizes = np.diff(first)
                length = np.minimum(sizes, sizes - rule.need(sizes) + rule.level(sizes))
                row = np.repeat(np.arange(len(sizes)), sizes)
                keep = np.arange(len(tokens)) - first[row] < length[row]
                gathered.append((tokens[keep], _class_ids(tokens, first)[row[keep]]))
                size += len(gathered[-1][0])
                if size >= GATHER:
                    yield settle(gathered)
                    gathered, size = [], 0
        if size:
            yield settle(gathered)

    return run


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens, owner, shared in map(W.columns, W.whole_runs(batches)):
        told = shared > 0
        open_ = ~told
        order, _, again = _shared(tokens[open_], owner[open_], (shared[open_] < 0).astype(int))
        order = order[again]
        ids, counts = _tally(owner[open_][order[shared[open_][order] == 0]])
        yield pa.record_batch([np.concatenate([owner[told], ids]), np.concatenate([shared[told], counts])],
                              names=["class", "shared"])


def _tokens_of(width: int):
    """Shingles of the texts whose set is the class asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in W.text_slices(batch, "text"):
                tokens, first = shingle_sets(piece.column("text"), width)
                wanted = piece.column("class").to_numpy(zero_copy_only=False)
                row = np.repeat(np.arange(len(wanted)), np.diff(first))
                keep = (_class_ids(tokens, first) == wanted)[row]
                owner = piece.column("set").to_numpy(zero_copy_only=False)
                yield pa.record_batch([tokens[keep].view(np.int64), owner[row[keep]]], names=["token", "set"])

    return run


def _gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every span, joined."""
    ends = np.cumsum(size)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - ends + size, size)


def local_links(node: np.ndarray, known: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, first: np.ndarray,
                rule: _Rule) -> list[tuple[int, int]]:
    """Links among some sets that connect what is similar and not yet connected.

    Each linked set is given with the least of its group, so that long chains need no
    more rounds than short ones when groups are joined.

    Sets with the same ``known`` are connected already.  ``sizes`` counts all
    shingles of each set; ``tokens`` has those that other sets share, in the
    global order and behind the ones left out.
    """
    order = np.argsort(tokens, kind="stable")
    edges = W.runs(tokens[order])
    holder = (np.searchsorted(first, order, side="right") - 1)
    length = np.diff(edges)
    token_id = np.empty(len(tokens), np.int64)
    token_id[order] = np.repeat(np.arange(len(length)), length)
    group, links = np.unique(known, return_inverse=True)[1], []
    for x in range(len(node)):
        n, ids = int(sizes[x]), token_id[first[x]: first[x + 1]]
        need, others = int(rule.need(n)), length[ids] - 1
        if np.count_nonzero(others) < need:
            continue
        # Sets with at least L matches are at most the matches divided by L; each costs a comparison.
        levels = np.unique(np.clip([1, n // 16, n // 6, n // 3], 1, need))
        scanned = np.cumsum(others)[len(ids) - need + levels - 1]
        level = int(levels[np.argmin(scanned + np.minimum(scanned / levels, len(node)) * n)])
        cut = len(ids) - need + level
        met = np.bincount(holder[_gather(edges[ids[:cut]], length[ids[:cut]])], minlength=len(node))
        near = np.flatnonzero((met >= level) & (sizes >= need) & (rule.need(sizes) <= n) & (group != group[x]))
        if not len(near):
            continue
        rest = np.bincount(holder[_gather(edges[ids[cut:]], length[ids[cut:]])], minlength=len(node))
        for y in near[rule.similar(met[near] + rest[near], n, sizes[near])]:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                links += [x, y]
    linked = np.unique(np.array(links, np.int64))
    least = np.full(len(node), np.iinfo(np.int64).max)
    np.minimum.at(least, group[linked], node[linked])
    return [(a, b) for a, b in zip(node[linked].tolist(), least[group[linked]].tolist()) if a != b]


def _compare(batch: pa.RecordBatch, edges: np.ndarray, rule: _Rule) -> Iterator[pa.RecordBatch]:
    """Links within each block, a run of rows that begins at an edge."""
    node, known, size = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("node", "known", "size"))
    for a, b in zip(edges, edges[1:]):
        tokens, row = W.list_values(batch.column("tokens").slice(a, b - a))
        first = np.searchsorted(row, np.arange(b - a + 1))
        found = np.array(local_links(node[a:b], known[a:b], size[a:b], tokens, first, rule), dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch([found[:, 0].copy(), found[:, 1].copy()], names=["a", "b"])


def _block_links(blocks: DataFrame, rule: _Rule) -> DataFrame:
    """Links within whole blocks: rows (block, node, known, size, tokens)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.whole_runs(batches):
            yield from _compare(batch, W.runs(batch.column(0).to_numpy()), rule)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long")


def _neighbour_links(large: DataFrame, rule: _Rule) -> DataFrame:
    """Links among sets of a group that are close in one of two orders, a block at a time."""
    most = BLOCK_SHINGLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            component, order = (batch.column(c).to_numpy() for c in ("component", "order"))
            length = np.bincount(W.list_values(batch.column("tokens"))[1], minlength=batch.num_rows)
            yield from _compare(batch, W.runs(component, order, np.cumsum(length) // most), rule)

    alike = F.array_min(F.transform("prefix", lambda token: F.xxhash64(token)))
    place = ["component", "order", "place", "set"]
    return (large.select("component", "set", "node", F.col("node").alias("known"), "size", "tokens",
                         F.posexplode(F.array(alike, F.xxhash64("set"))).alias("order", "place"))
            .repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(run, "a long, b long"))


def _groups(prefix: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets connected by shared prefix shingles: set, component, and the group's number of shingles as ``weight``."""
    hubs = prefix.groupBy("token").agg(F.min("set").alias("hub"))
    groups = (components(prefix.join(hubs, "token").select(F.col("set").alias("a"), F.col("hub").alias("b")))
              .withColumnRenamed("node", "set"))
    weights = groups.join(sets.select("set", F.size("tokens").alias("n")), "set").groupBy("component").agg(F.sum("n").alias("weight"))
    return groups.join(weights, "component")


def _connect(sets: DataFrame, rule: _Rule) -> DataFrame:
    """Connected nodes among sets (set, node, size, tokens, prefix): columns node and component."""
    groups = checkpoint(_groups(sets.select("set", F.explode("prefix").alias("token")), sets))
    whole, large = (sets.join(groups.where(rows), "set") for rows in (F.col("weight") <= BLOCK_SHINGLES, F.col("weight") > BLOCK_SHINGLES))
    links = _block_links(whole.select(F.col("component").alias("block"), "node", F.col("node").alias("known"), "size", "tokens"), rule)
    near = components(links.union(_neighbour_links(large, rule)))

    held = (large.select("component", "set", "node", F.explode("prefix").alias("token"))
            .join(near.withColumnRenamed("component", "known"), "node", "left")
            .select("component", "set", "token", F.coalesce("known", "node").alias("known")))
    apart = held.groupBy("token").agg(F.min("known").alias("least"), F.max("known").alias("most")).where("least < most")
    left = checkpoint(held.join(apart.select("token"), "token").select("component", "set", "known").distinct())
    if left.isEmpty():
        return near
    blocks = (left.join(sets.select("set", F.size("tokens").alias("n")), "set")
              .groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set"), F.col("blocks"))
    pairs = (sets.join(left.join(blocks, "component"), "set")
             .select("component", "node", "known", "size", "tokens", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node", "known", "size", "tokens"))
    return components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).union(_block_links(pairs, rule)))


def _with_components(described: DataFrame, found: DataFrame) -> DataFrame:
    """Give each described row the component of its class.

    At most OFTEN classes can have more than one in OFTEN of all rows.  These are
    broadcast, so that the many copies of one text need not meet in one task.
    """
    often = F.col("n") * OFTEN > described.count()
    compared = described.where("n_shingles > 0 and doc_id is not null")
    copied = F.broadcast(found.where(often).drop("n"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return (compared.join(copied, "class").select(columns)
            .union(compared.join(copied, "class", "left_anti").join(found.where(~often), "class").select(columns))
            .union(described.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Link documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles`` (the size of the set) and
    ``component_id`` (the smallest doc_id reachable over links, its own
    included), one row per input row.  All links count; none is estimated.

    Texts that are null or have no word are linked with nothing.  Rows that
    share a doc_id count as one document with several texts.  A row without
    doc_id has a null component_id and links nothing.  An empty table gives an
    empty result.
    """
    rule = _Rule(percent)
    texts = (docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
             .withColumn("digest", F.xxhash64("text")))
    described = checkpoint(texts.mapInArrow(_describe(width), "doc_id long, digest long, n_shingles long, class long"))
    classes = (described.where("n_shingles > 0 and doc_id is not null").groupBy("class")
               .agg(F.min("doc_id").alias("node"), F.min_by("digest", "doc_id").alias("digest"), F.first("n_shingles").alias("size"), F.count("*").alias("n")))

    prefixes = texts.mapInArrow(_prefixes(width, rule), "token long, owner long, shared int")
    shared = (prefixes.repartition("token").sortWithinPartitions("token")
              .mapInArrow(_count_shared, "class long, shared int").groupBy("class").agg(F.sum("shared").alias("shared")))
    least = F.ceil(F.col("size") * percent / 100)
    promising = checkpoint(classes.join(shared, "class").where(F.col("shared") >= F.greatest(F.lit(1), F.floor(least / FILTER_SHARE)))
                           .select("class", "node", "digest", "size", F.monotonically_increasing_id().alias("set")))

    # One text stands for each set: a row stored twice would count every shingle twice, and a doc_id may have several sets.
    pairs = (texts.withColumnRenamed("doc_id", "node").join(promising, ["node", "digest"]).dropDuplicates(["node", "digest"])
             .select("text", "class", "set").mapInArrow(_tokens_of(width), "token long, set long"))
    # A shingle that only one set has can't match, wherever it stands in the order: it comes first and is left out.
    common = pairs.groupBy("token").count().where("count > 1")
    ranked = pairs.join(common, "token").select("set", F.struct("count", "token").alias("t"))
    need = F.ceil(F.col("size") * percent / 100)
    sets = checkpoint(ranked.groupBy("set").agg(F.sort_array(F.collect_list("t"))["token"].alias("tokens"))
                      .join(promising, "set").where(F.size("tokens") >= need).select("set", "node", "size", "tokens"))
    prefix = F.slice("tokens", F.lit(1), (F.size("tokens") - need + 1).cast("int"))
    linked = _connect(sets.withColumn("prefix", prefix), rule)
    found = checkpoint(classes.join(linked, "node", "left").select("class", "n", F.coalesce("component", "node").alias("component_id")))
    return _with_components(described, found)
