"""Byte-level BPE without merging: encoding by token matches, decoding by a table.

An Aho-Corasick automaton finds, for every place of a word, the tokens that start
there. The encoder takes the longest that may stand after the token before it,
and goes back when a place leads nowhere. Two tokens may stand side by side if no
merge across their border comes before those that build them; every pair is looked
up in a table that fills as texts ask for it. The result is what merging the whole
word would give.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, schema_of, with_columns
from quotaflow.llm.packing import WORD_PATTERN

MOST_WORDS = 400_000
MOST_PAIRS = 500_000


def vocabulary(tokenizer_file: str) -> tuple[list[bytes], dict[str, int], dict[tuple[int, int], int]]:
    """The bytes of every token by id, the ids of the special tokens, and the merges:
    two ids and the one that they become. Ids follow the order of the merges. The
    file writes visible Latin-1 characters as themselves and the other bytes, in
    order, as the characters from 256 on."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    ids = content["model"]["vocab"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"])
    merges = {(ids[a], ids[b]): ids[a + b] for a, b in pairs}
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in ids.items() if piece not in special}
    pieces |= {i: text.encode() for text, i in special.items()}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)], special, merges


class PairTable(dict):
    """Whether one token may stand before another, worked out when first asked."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        self.merges, self.parts = merges, {token: pair for pair, token in merges.items()}
        self.never = 1 + max(self.parts, default=0)
        self.border = cache(self.border)

    def border(self, token: int, side: int) -> list[tuple[int, int]]:
        """What lies at one side of a token (0 left, 1 right) while it is built,
        each with the token that takes it up."""
        found, until = [(token, self.never)], token
        while until in self.parts:
            found.append((self.parts[until][side], until))
            until = found[-1][0]
        return found

    def __missing__(self, pair: tuple[int, int]) -> bool:
        """Of equal merges the left one comes first."""
        if len(self) > MOST_PAIRS:
            self.clear()
        left, right = self.border(pair[0], 1), self.border(pair[1], 0)
        self[pair] = fits = not any(
            (merge := self.merges.get((a, b), self.never)) < until_a and merge <= until_b and merge < self.never
            for a, until_a in left for b, until_b in right)
        return fits


class BacktrackingEncoder(dict):
    """Token ids of words; those seen before are remembered."""

    def __init__(self, tokenizer_file: str, special_tokens: bool = True):
        import ahocorasick
        import regex

        self.pieces, special, merges = vocabulary(tokenizer_file)
        self.special = special if special_tokens else {}
        self.length = [len(p) for p in self.pieces]
        self.ids = {p: i for i, p in enumerate(self.pieces) if p and i not in special.values()}
        # The longest token that a token starts with, or -1.
        self.shorter = [next((self.ids[p[:k]] for k in range(len(p) - 1, 0, -1) if p[:k] in self.ids), -1) for p in self.pieces]
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece.decode("latin-1"), i)
        self.matches.make_automaton()
        self.fits = PairTable(merges)
        self.words = regex.compile(WORD_PATTERN).findall
        self.cuts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def tokens(self, word: bytes) -> list[int]:
        """Tokens of one word, of at least one byte."""
        length, shorter, fits, end = self.length, self.shorter, self.fits, len(word)
        longest = [0] * end
        for last, token in self.matches.iter(word.decode("latin-1")):
            longest[last + 1 - length[token]] = token  # longer ones end later
        dead, found, before, at, token = set(), [], -1, 0, longest[0]
        while True:
            if token < 0:  # nothing leads on from here: take a shorter token before
                dead.add(at)
                token = found.pop()
                before = found[-1] if found else -1
                at -= length[token]
            elif (to := at + length[token]) not in dead and (before < 0 or fits[before, token]):
                found.append(token)
                if to == end:
                    return found
                before, at, token = token, to, longest[to]
                continue
            token = shorter[token]

    def __missing__(self, word: str) -> bytes:
        text = word.encode()
        whole = self.ids.get(text)
        ids = array("I", self.tokens(text) if whole is None else (whole,)).tobytes()
        if len(self) > MOST_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit numbers."""
        if self.cuts and self.cuts.search(text):
            return b"".join(array("I", (self.special[part],)).tobytes() if part in self.special else b"".join(map(self.__getitem__, self.words(part)))
                            for part in self.cuts.split(text))
        return b"".join(map(self.__getitem__, self.words(text)))


class OffsetDecoder:
    """All tokens in one run of bytes, and where each starts."""

    def __init__(self, tokenizer_file: str):
        pieces, *_ = vocabulary(tokenizer_file)
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.starts = np.array([0, *accumulate(map(len, pieces))])

    def decode(self, ids: np.ndarray) -> bytes:
        starts, lengths = self.starts[ids], self.starts[ids + 1] - self.starts[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)].tobytes()


def encode(docs: DataFrame, tokenizer_file: str, special_tokens: bool = True) -> DataFrame:
    """Add ``ids`` (little-endian unsigned 32-bit) to ``docs(text)``. With
    ``special_tokens``, their strings in a text become their ids. Null is the
    empty text, which has no token. A column ``ids`` is replaced."""
    docs = docs.drop("ids")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BacktrackingEncoder(tokenizer_file, special_tokens)
        for whole in batches:
            for i in range(0, len(whole), 1000):
                batch = whole.slice(i, 1000)
                yield with_columns(batch, ids=pa.array([encoder.encode(t or "") for t in batch.column("text").to_pylist()], pa.binary()))

    return docs.mapInArrow(encoded, schema_of(docs, "ids binary"))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``; bytes that are no UTF-8 become U+FFFD.
    A column ``decoded`` is replaced."""
    encoded = encoded.drop("decoded")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = OffsetDecoder(tokenizer_file)
        for batch in batches:
            found = [decoder.decode(np.frombuffer(ids or b"", "<u4").astype(np.int64)).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield with_columns(batch, decoded=pa.array(found, pa.string()))

    return encoded.mapInArrow(texts, schema_of(encoded, "decoded string"))


def document_round_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of every document's token ids, and of the text they give."""
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ids = encode(documents(spark, tables).select("doc_id", "text"), file).drop("text")
    return decode(ids, file).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                                    F.sha2("decoded", 256).alias("decoded_sha256"))
