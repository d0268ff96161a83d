"""Packing documents into training sequences of fixed length.

Documents become token ids and end with one separator id. Those longer than a
sequence are cut from the end into full pieces, so that only the first piece is
shorter. Pieces are dealt at random into groups of bounded size, and every
group is packed on its own: longest piece first, each into the fullest
sequence that still has room. A segment tree over the free room of the open
sequences finds that sequence in a logarithmic number of steps.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, saved, schema_of, with_columns

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
PIECES_PER_GROUP = 200_000
MOST_REMEMBERED = 600_000

# How byte-level BPE cuts a text before merging: contractions, words, numbers
# and other marks, each with the space before it, then white space.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space beside a space, or at either end of the text.
ODD_SPACE = re.compile(r"\s |^\s| \s| $")


class WordEncoder(dict):
    """Token ids of texts by a byte-level BPE tokenizer file.

    Such a tokenizer never merges across a space between two words, so a text's
    ids are those of its words, each with the space before it. Ids of words seen
    before are remembered, up to ``MOST_REMEMBERED`` words at a time. The file's
    vocabulary lists its merges in order, which is all that tiktoken needs to
    merge the same way in less time.
    """

    def __init__(self, tokenizer_file: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        tokenizer = Tokenizer.from_file(tokenizer_file)
        special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        letters = sorted(ByteLevel.alphabet())  # how the file writes the 256 bytes
        plain = [b for b in range(256) if chr(b) in letters]
        byte = {chr(b): b for b in plain} | dict(zip((c for c in letters if ord(c) > 255), (b for b in range(256) if b not in plain), strict=True))
        ranks = {bytes(byte[c] for c in piece): i for piece, i in tokenizer.get_vocab(with_added_tokens=False).items() if piece not in special}
        self.encoding = Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")

    @staticmethod
    def units(text: str) -> list[str]:
        """The text cut before every space that stands between two words; white
        space of any other kind stays inside a unit."""
        parts = text.split(" ")
        if not ODD_SPACE.search(text):
            return [parts[0], *[" " + p for p in parts[1:]]]
        units, open_ended = [parts[0]], not parts[0] or parts[0][-1].isspace()
        for part in parts[1:]:
            joined = open_ended or not part or part[0].isspace()
            if joined:
                units[-1] += " " + part
            else:
                units.append(" " + part)
            open_ended = not part or part[-1].isspace()
        return units

    def __missing__(self, unit: str) -> bytes:
        """Ids of a unit as little-endian unsigned 32-bit numbers. A mark after a
        letter is a word of its own."""
        if unit[-1:] in ".," and unit[-2:-1].isalpha():
            ids = self[unit[:-1]] + self[unit[-1]]
        elif self.special.search(unit):
            ids = array("I", self.encoding.encode(unit, allowed_special="all")).tobytes()
        else:
            ids = array("I", self.encoding.encode_ordinary(unit)).tobytes()
        if len(self) > MOST_REMEMBERED:
            self.clear()
        self[unit] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.units(text)))


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). Null and empty texts give the separator."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_file), np.asarray([separator], "<u4").tobytes()
        for whole in batches:
            for i in range(0, len(whole), 500):
                batch, rows = whole.slice(i, 500), []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    ids = encoder.encode(text or "") + end
                    n = len(ids) // 4
                    cuts = [0, *range(n % length or length, n, length), n]
                    rows += [(row, k, s, e - s, ids[4 * s:4 * e]) for k, (s, e) in enumerate(pairwise(cuts))]
                row, k, start, size, ids = zip(*rows, strict=True)
                yield with_columns(
                    batch.select(["doc_id"]).take(pa.array(row)), piece=pa.array(k, pa.int32()), start=pa.array(start, pa.int64()),
                    length=pa.array(size, pa.int64()), ids=pa.array(ids, pa.binary()))

    return docs.select("doc_id", "text").mapInArrow(
        pieces, schema_of(docs.select("doc_id"), "piece int", "start long", "length long", "ids binary"))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``lengths`` must fall or stay
    equal. The leaves of the tree are the possible amounts of free room; a node
    counts the open sequences below it."""
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        node = size + leaves
        if not tree[node]:  # up, until the subtree to the right has an open sequence
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node += node > 1
        if node > 1:
            while node < leaves:  # down to the smallest room in it
                node = 2 * node if tree[2 * node] else 2 * node + 1
            room = node - leaves
            number = by_room[room].pop()
            while node:
                tree[node] -= 1
                node >>= 1
        else:
            number, room, opened = opened, capacity, opened + 1
        numbers[i], offsets[i] = number, capacity - room
        if room > size:
            by_room[room - size].append(number)
            node = room - size + leaves
            while node:
                tree[node] += 1
                node >>= 1
    return numbers, offsets


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """Give every piece (a row with ``doc_id``, ``piece`` and ``length``; further
    columns stay) its ``sequence_id`` and ``offset``. Offsets of a sequence
    leave no gap. Repeated rows are packed as often as they come."""
    groups = max(1, math.ceil(pieces.count() / per_group))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        group = pa.Table.from_batches(batches) if (batches := [b for b in batches if len(b)]) else None
        if group is None:
            return
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        number, offset = best_fit_decreasing(group["length"].to_numpy(), length)
        number += TaskContext.get().partitionId() << 40
        yield from group.append_column("sequence_id", pa.array(number)).append_column("offset", pa.array(offset)).to_batches(50_000)

    return pieces.repartition(groups, F.xxhash64("doc_id", "piece")).mapInArrow(packed, schema_of(pieces, "sequence_id long", "offset long"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = token_pieces(documents(spark, tables), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return pack(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"))
