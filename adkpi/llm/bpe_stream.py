"""Byte-pair encoding as a streaming transducer with bounded lookahead, and the way back.

The merge list alone bounds how far text to the right can change a token: a
merge is only pre-empted by an earlier merge that takes its right part, whose
own right part may again be taken by a still earlier one, and so on along
falling ranks.  :func:`lookahead` computes that bound.  A token that ends this
far before the end of what has been read is therefore final and can be emitted,
so a piece of any length is encoded in constant memory.

Vocabulary files are those of the ``tokenizers`` library with a BPE model whose
tokens carry word ends, lower-casing and white space dropped.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from adkpi.llm.wordhash import text_slices

#: Symbols read beyond the lookahead before tokens are emitted.
READ_AHEAD = 64
#: Characters of encoded pieces that a process remembers; all are forgotten when more come.
REMEMBERED = 2_000_000
_BEYOND_LATIN = regex.compile("[^\\u0000-\\u024f\\u2010-\\u2027]")
#: Token ids that the decoder turns to text at a time.
DECODED_AT_ONCE = 4096


def lookahead(merges: list[tuple[str, str]], length) -> int:
    """Symbols to the right of a token that can still change it, for merges in rank order."""
    taken = defaultdict(int)  # furthest reach of the merges so far that take a token as left part
    formed = defaultdict(int)  # furthest reach of what could have kept a token from forming
    for left, right in merges:
        inside = max(formed[right], taken[right])
        formed[left + right] = inside
        taken[left] = max(taken[left], length(right) + inside)
    return max([0, *taken.values(), *formed.values()])


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """Encoder and decoder of one vocabulary file, given as its JSON text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = lookahead(merges, lambda token: len(token.removesuffix(self.end)))
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.special = {s: np.int32(i).tobytes() for s, i in special.items()}
        split = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.byte_character = byte_characters()
        names = {i: t for t, i in self.ids.items()} | {i: t for t, i in special.items()}
        self.token_bytes = {i: t.encode() for i, t in names.items()}
        self.known, self.remembered = dict(self.special), 0
        self.library = Tokenizer.from_str(definition)
        self.byte_of = str.maketrans({c: chr(b) for b, c in self.byte_character.items()})

    def split(self, text: str) -> list[str]:
        """Words, single digits and runs of signs of a text without special tokens, in lower case.

        Beyond Latin letters, which characters are letters depends on the edition
        of Unicode, so there the library's own rules decide.
        """
        if text.isascii() or not _BEYOND_LATIN.search(text):
            return self.pieces.findall(unicodedata.normalize("NFC", text).lower())
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [p.translate(self.byte_of).encode("latin-1").decode() for p, _ in found]

    def _merge(self, symbols: list[str]) -> list[str]:
        """Merge adjacent symbols: the earliest pair of the merge list first, and of equal pairs the leftmost."""
        rank, never = self.rank.get, len(self.rank)
        symbols = list(symbols)
        order = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while order and (best := min(order)) < never:
            i = order.index(best)
            symbols[i: i + 2] = [symbols[i] + symbols[i + 1]]
            del order[i]
            if i:
                order[i - 1] = rank((symbols[i - 1], symbols[i]), never)
            if i < len(order):
                order[i] = rank((symbols[i], symbols[i + 1]), never)
        return symbols

    def transduce(self, symbols: Iterable[str]) -> Iterator[str]:
        """Tokens of one piece, each emitted once no further symbol can change it."""
        symbols, size = iter(symbols), 2 * (self.lookahead + READ_AHEAD)
        window: list[str] = []
        while more := list(islice(symbols, size - len(window))):
            window += more
            if len(window) == size:
                done = 0
                for token in self._merge(window):
                    done += len(token.removesuffix(self.end))
                    if done > size - self.lookahead:
                        done -= len(token.removesuffix(self.end))
                        break
                    yield token
                del window[:done]
        yield from self._merge(window)

    def _symbols(self, piece: str) -> list[str]:
        characters = piece.translate(self.byte_character) if piece.isascii() else piece.encode().decode("latin-1").translate(self.byte_character)
        return [*characters[:-1], characters[-1] + self.end]

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one piece of any length."""
        ids = array("i", map(self.ids.__getitem__, self.transduce(self._symbols(piece)))).tobytes()
        if self.remembered > REMEMBERED:
            self.known, self.remembered = dict(self.special), 0
        self.known[piece], self.remembered = ids, self.remembered + len(piece)
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; strings of special tokens count as those tokens."""
        out = []
        for text in texts:
            pieces = []
            for part in self.specials.split(text) if self.specials else [text]:
                pieces += [part] if part in self.special else self.split(part)
            out.append(np.frombuffer(b"".join([self.known.get(p) or self.encode_piece(p) for p in pieces]), dtype=np.int32))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by one space, as for vocabulary files without a decoder section."""
        ids = list(ids)
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        text = []
        for i in range(0, len(ids), DECODED_AT_ONCE):
            block = b" ".join(map(self.token_bytes.__getitem__, ids[i: i + DECODED_AT_ONCE]))
            text.append(machine.decode(b" " + block if i else block))
        return "".join(text) + machine.decode(b"", final=True)


@lru_cache(maxsize=2)
def _loaded(definition: str) -> WordBpe:
    return WordBpe(definition)


def default_vocabulary() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of every text, and the text that they decode to.

    Returns one row per input row: ``row`` (its other columns as a struct),
    ``token_ids`` (array of int) and ``decoded``.  A null or empty text has no
    tokens and an empty decoded text.  An empty table gives an empty result.
    ``vocabulary`` is a file on the driver, which sends its fixed content to the
    executors.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(definition.value)
        for batch in batches:
            for piece in text_slices(batch, "text"):
                ids = bpe.encode([t or "" for t in piece.column("text").to_pylist()])
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.record_batch([
                    piece.column("row"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids))),
                    pa.array([bpe.decode(i.tolist()) for i in ids], pa.string())], names=["row", "token_ids", "decoded"])

    others = [docs[c] for c in docs.columns if c != text] or [F.lit(None).alias("none")]
    rows = docs.select(F.struct(*others).alias("row"), docs[text].cast("string").alias("text"))
    schema = rows.select("row").schema.add("token_ids", ArrayType(IntegerType())).add("decoded", "string")
    return rows.mapInArrow(run, schema)
