"""Token counts of texts without tokenizing them: a finite-state transducer
compiled from a BPE vocabulary.

Reading a text from the left, the last token of the part read so far follows
from a few earlier "last tokens": token t ends the part exactly if the part
before t ends with a token that t can stand next to. A state keeps these last
tokens for every ending that can still grow into a vocabulary piece, and every
transition carries the change in the number of tokens. States are made when a
text first needs them.

No piece crosses from a word to the next space, so a space brings the
transducer back to its start: the map of a chunk between spaces sends every
state to the start and adds a fixed count. Chunk maps therefore compose by
adding, and a chunk that was read before is not read again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, schema_of, with_columns

TOKEN_LIMIT = 4096
MOST_STATES = 300_000
MOST_CHUNKS = 1_000_000
GAP = "▁"  # how the vocabulary writes a space


class CountingTransducer:
    """Counts the tokens of words under a sentencepiece BPE model with byte
    fallback, no text normalisation and a space put before the text."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = m = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))]
        self.priority = {m.id_to_piece(i): -m.get_score(i) for i in ids}
        self.growing = {p[:k] for p in self.priority for k in range(1, len(p))}
        self.crossed = {p[k:k + 2] for p in self.priority for k in range(len(p) - 1)}
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.gaps: dict[int, int] = {}
        self.forget()

    def forget(self) -> None:
        """Start again with the first state: an ending, the last token before it
        and the tokens up to there, counted from the present position."""
        first = (("", "", 0),)
        self.states: dict[tuple, dict] = {first: {"": first}}
        self.start = self.states[first]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging its best pair again and again."""
        parts = list(text)
        while pairs := [(self.priority[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.priority]:
            i = min(pairs)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fits(self, before: str, token: str) -> bool:
        """Can ``token`` follow ``before`` ('' at the start) without merging?"""
        self.neighbours[before, token] = fits = self.merged(before + token) == [x for x in (before, token) if x]
        return fits

    def transition(self, state: dict, char: str) -> tuple[dict, int]:
        """Make the transition: the next state and the tokens it adds."""
        endings, priority, neighbours = state[""], self.priority, self.neighbours
        for end, last, up_to in endings:
            token = end + char
            if not end or token in priority:
                fits = neighbours.get((last, token))
                if self.fits(last, token) if fits is None else fits:
                    break
        added = up_to + (1 if token in self.priority else len(token.encode()))
        key = (*((end + char, last, n - added) for end, last, n in endings if end + char in self.growing), ("", token, 0))
        if key not in self.states:
            self.states[key] = {"": key}
        state[char] = found = self.states[key], added
        return found

    def word(self, word: str) -> int:
        """Tokens of a word with one space before it."""
        if len(self.states) > MOST_STATES:
            self.forget()
            self.neighbours.clear()
        state, count = self.start, 0
        for char in GAP + word:
            state, added = state.get(char) or self.transition(state, char)
            count += added
        return count

    def gap(self, spaces: int) -> int:
        """Tokens of a run of spaces alone."""
        if spaces and spaces not in self.gaps:
            self.gaps[spaces] = len(self.model.encode(" " * (spaces - 1))) if spaces > 1 else 1
        return self.gaps.get(spaces, 0)

    def after_gap(self, spaces: int, word: str) -> int:
        """Tokens of a word after several spaces. Pieces of spaces merge last, so
        the last space joins the others only if the word leaves it alone."""
        state, ends = self.start, []
        for char in GAP + word:
            state, _ = state.get(char) or self.transition(state, char)
            ends.append(len(state[""][-1][1]))
        at = len(ends)
        while at > ends[at - 1]:
            at -= ends[at - 1]
        alone = at == 1
        return self.gap(spaces - 1 + alone) + self.word(word) - alone


class ChunkCounts(dict):
    """Counts of chunks, each read by the transducer when first asked for. A last
    punctuation mark that no piece joins to the letter before it adds its own."""

    def __init__(self, transducer: CountingTransducer):
        self.transducer = transducer
        self.ends = {c: 1 for c in ".,:;!?" if c in transducer.priority}

    def __missing__(self, word: str) -> int:
        if len(self) > MOST_CHUNKS:
            self.clear()
        if word[-1:] in self.ends and word[-2:] not in self.transducer.crossed and len(word) > 1:
            count = self[word[:-1]] + self.ends[word[-1]]
        else:
            count = self.transducer.word(word)
        self[word] = count
        return count

    def text(self, text: str | None) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        chunks = text.replace(GAP, " ").split(" ")
        if "" not in chunks:
            return sum(map(self.__getitem__, chunks))
        count, spaces = 0, 0
        for chunk in chunks:
            spaces += 1
            if chunk:
                count += self[chunk] if spaces == 1 else self.transducer.after_gap(spaces, chunk)
                spaces = 0
        return count + self.transducer.gap(spaces)


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` (``text``; all columns stay but the text) with ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit``. Null counts as the empty text,
    which has no token. Columns that had these names before are replaced."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = ChunkCounts(CountingTransducer(model_file))
        for batch in batches:
            tokens = pa.array([counts.text(t) for t in batch.column("text").to_pylist()], pa.int64())
            yield with_columns(batch.drop_columns(["text"]), n_tokens=tokens)

    sized = docs.drop("n_tokens", "over_limit").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(counted, schema_of(sized.drop("text"), "n_tokens long")).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the limit."""
    docs = documents(spark, tables).select("doc_id", "text")
    return count_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
