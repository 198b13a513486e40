"""Chat conversations as prefix trees: turns that conversations share are written once.

Conversations that begin with the same turns share a path of a tree.  The trees
are written depth first as one stream of tokens, in one segment per distinct turn
after its predecessors.  A segment has the position its first token has in a
conversation, and the stream intervals of its ancestors: exactly what it may
attend to.  Ancestors that touch in the stream are one interval, so a conversation
without branches has one interval per segment, however long it is.

The parts of a turn before, under and after the loss mask are encoded separately,
so the mask always covers whole tokens.  Control strings are ordinary text to the
byte-level vocabulary; texts cannot forge them, because they are escaped.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from tokenizers import Tokenizer

from adkpi.llm.ordering import running_total
from adkpi.llm.storage import checkpoint
from adkpi.llm.wordhash import text_slices

START, END = "<|im_start|>", "<|im_end|>\n"
#: Texts have this in place of the two signs that begin every control string.
_ESCAPED, _PLAIN = "<||", "<|"
_LINE = "<|nl|>"


class ChatForest(NamedTuple):
    """``segments``: token_ids, start, size, position, loss_start, loss_size, attends.
    ``conversations``: conv_id and its spans (start and size in the stream) in order.
    All places and sizes count tokens."""

    segments: DataFrame
    conversations: DataFrame


def escape(text: str) -> str:
    return text.replace(_PLAIN, _ESCAPED)


def _unescape(text: Column) -> Column:
    return F.replace(text, F.lit(_ESCAPED), F.lit(_PLAIN))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


def _broadcast_vocabulary(df: DataFrame, vocabulary: str | None):
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def _formatted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per conversation its turns as text, each with a digest of all turns up to it, and the path these make."""
    for frame in frames:
        rows = []
        for conv_id, turns in zip(frame["conv_id"], frame["turns"]):
            node, path, parts = b"", [], []
            for turn in turns:
                head, body = START + escape(turn["role"]).replace("\n", _LINE) + "\n", escape(turn["text"])
                node = hashlib.sha256(node + (head + body + END).encode()).digest()[:16]
                path.append(node[:8])
                parts.append({"node": node, "head": head, "body": body, "learned": turn["role"] == "assistant"})
            rows.append((conv_id, b"".join(path), parts, 1))
        yield pd.DataFrame(rows, columns=["conv_id", "path", "parts", "one"])


def _attention(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Position and ancestor intervals of the segments that a conversation is the first to have."""
    for frame in frames:
        rows = []
        for rank, spans in zip(frame["rank"], frame["spans"]):
            position, before = 0, []
            for span in spans:
                start, size = span["start"], span["size"]
                if span["owner"] == rank:
                    rows.append((start, position, [{"start": a, "size": b - a} for a, b in before]))
                position += size
                if before and before[-1][1] == start:
                    before[-1] = (before[-1][0], start + size)
                else:
                    before.append((start, start + size))
        yield pd.DataFrame(rows, columns=["start", "position", "attends"])


def build_forest(conversations: DataFrame, vocabulary: str | None = None) -> ChatForest:
    """Merge conversations (rows ``conv_id, turn, role, text``) that share initial turns.

    Turns are ordered by ``turn`` with nulls last, then by role and text; equal
    rows stay separate turns.  A null role or text counts as empty.  Only texts
    of the role ``assistant`` are under the loss mask.  Rows with a null conv_id
    form one conversation.  Other columns are ignored.  An empty table gives
    empty results.  Whole texts are encoded, however long; one conversation must
    fit into a task's memory.  ``vocabulary`` is a file on the driver, which sends
    its fixed content to the executors.
    """
    definition = _broadcast_vocabulary(conversations, vocabulary)
    rows = conversations.select(
        "conv_id", F.struct(F.coalesce(F.col("turn").cast("long"), F.lit((1 << 63) - 1)).alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    formatted = turns.mapInPandas(_formatted, turns.select("conv_id").schema.add("path", "binary").add(
        "parts", DataType.fromDDL("array<struct<node: binary, head: string, body: string, learned: boolean>>")).add("one", "long"))
    # Sorted by their paths, conversations that share turns are neighbours.  The first of
    # them owns the shared turns, so (owner, depth) is the depth-first order.  Equal
    # conversations are told apart by their ids, so that many of them fill several ranges.
    ranked, _ = running_total(formatted, ["path", "conv_id"], "one", "rank")
    parts = ranked.select("conv_id", "rank", F.posexplode("parts").alias("depth", "part")).select("conv_id", "rank", "depth", "part.*")
    nodes = parts.groupBy("node").agg(F.min("rank").alias("owner"), *[F.first(c).alias(c) for c in ("depth", "head", "body", "learned")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        end = tokenizer.encode(END, add_special_tokens=False).ids
        for batch in batches:
            for piece in text_slices(batch, "body"):
                heads, bodies = ([tokenizer.encode(text, add_special_tokens=False).ids for text in piece.column(c).to_pylist()]
                                 for c in ("head", "body"))
                learned = piece.column("learned").to_numpy(zero_copy_only=False)
                yield pa.record_batch([
                    piece.column("node"), piece.column("owner"), piece.column("depth"),
                    pa.array([np.array(head + body + end, np.int32) for head, body in zip(heads, bodies)], pa.list_(pa.int32())),
                    pa.array([len(head) + len(body) + len(end) for head, body in zip(heads, bodies)], pa.int64()),
                    pa.array([len(head) for head in heads], pa.int64()),
                    pa.array([len(body) if learn else 0 for body, learn in zip(bodies, learned)], pa.int64()),
                ], names=["node", "owner", "depth", "token_ids", "size", "loss_start", "loss_size"])

    tokens = checkpoint(nodes.mapInArrow(
        encode, "node binary, owner long, depth int, token_ids array<int>, size long, loss_start long, loss_size long"))
    placed, _ = running_total(tokens, ["owner", "depth"], "size", "start")

    spans = checkpoint(
        parts.select("conv_id", "rank", "depth", "node").join(placed.select("node", "owner", "start", "size"), "node")
        .groupBy("conv_id", "rank").agg(F.sort_array(F.collect_list(F.struct("depth", "start", "size", "owner"))).alias("spans")))
    attention = spans.mapInPandas(_attention, "start long, position long, attends array<struct<start: long, size: long>>")
    segments = placed.join(attention, "start").select("token_ids", "start", "size", "position", "loss_start", "loss_size", "attends")
    return ChatForest(segments, spans.select(
        "conv_id", F.transform("spans", lambda s: F.struct(s.start.alias("start"), s.size.alias("size"))).alias("spans")))


def read_back(forest: ChatForest, vocabulary: str | None = None) -> DataFrame:
    """Conversations as the tokens hold them: ``conv_id``, ``formatted_chars`` and ``turns``, an array of
    role, text and learned (the text under the loss mask, null where the mask is empty)."""
    definition = _broadcast_vocabulary(forest.segments, vocabulary)

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for frame in frames:
            masked = [ids[a:a + n] if n else None for ids, a, n in zip(frame["token_ids"], frame["loss_start"], frame["loss_size"])]
            yield pd.DataFrame({
                "start": frame["start"], "whole": [tokenizer.decode(ids, skip_special_tokens=False) for ids in frame["token_ids"]],
                "masked": [None if ids is None else tokenizer.decode(ids, skip_special_tokens=False) for ids in masked]})

    texts = forest.segments.select("token_ids", "start", "loss_start", "loss_size").mapInPandas(decode, "start long, whole string, masked string")
    inner = F.substring("whole", F.lit(len(START) + 1), F.length("whole") - len(START) - len(END))
    role = F.substring_index("inner", "\n", 1)
    parsed = texts.withColumn("inner", inner).select("start", F.struct(
        "start", F.length("whole").alias("size"), _unescape(F.replace(role, F.lit(_LINE), F.lit("\n"))).alias("role"),
        _unescape(F.substring("inner", F.length(role) + 2, F.length("inner"))).alias("text"), _unescape(F.col("masked")).alias("learned")).alias("turn"))
    visits = forest.conversations.select("conv_id", F.explode("spans").alias("span")).select("conv_id", F.col("span.start").alias("start"))
    # Depth first, an ancestor always stands before its descendants.
    turns = visits.join(parsed, "start").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return turns.select("conv_id", F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t.size).alias("formatted_chars"), "turns")
