"""Which tokens of one vocabulary stand for which of another, over a corpus.

Both tokenizers read the same bytes. Wherever a token of each ends at the same
byte, a group ends; all tokens of a group are linked. Most groups hold one token
of each side with the same bytes: these are counted in vectors as long as the
vocabulary, by a table from every id of A to the id of B with its bytes. Only
other pairs are shuffled to be counted.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.byte_bpe import vocabulary
from quotaflow.llm.common import documents, saved, schema_of, with_columns

SLICE_BYTES = 2_000_000  # of text that is aligned at once
FREQUENT_PAIRS = 200_000  # pairs whose counts every task gets
PAIR = 1 << 20  # a pair is one number: A's id times this, and B's
RATES = ("n_best", "count_sum")


class Aligner:
    """Aligns the tokens of a byte-level BPE file (A) and a sentencepiece model (B)."""

    def __init__(self, a_file: str, b_file: str):
        from quotaflow.llm.packing import WordEncoder
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = WordEncoder(a_file).encoding, SentencePieceProcessor(model_file=b_file)
        a_bytes, b = vocabulary(a_file)[0], self.b
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
        self.a_length, self.b_length = np.array([*map(len, a_bytes)]), np.array([*map(len, self.b_bytes)])
        same = {p: i for i, p in enumerate(self.b_bytes) if not (b.is_control(i) or b.is_unknown(i) or b.is_byte(i))}
        self.twin = np.array([same.get(p, -1) for p in a_bytes])
        self.written = [f"{i}{end}" for i in range(max(len(a_bytes), len(self.b_bytes))) for end in ",|;"]

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, or none if B's tokens don't spell the text."""
        if text:
            spaced, b = " " + text, self.b.encode(text, num_threads=1)
            if b"".join(map(self.b_bytes.__getitem__, b)) == spaced.encode():
                return self.a.encode_to_numpy(spaced, disallowed_special=()).astype(np.int64), np.array(b, np.int64)
        return (np.empty(0, np.int64),) * 2

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns that ``aligned_tokens`` adds."""
        sides = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(s[k]) for s in sides]) for k in (0, 1))
        a, b = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
        # Texts lie end to end, so the end of each is an end of both.
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        at_a, at_b = np.zeros((2, (a_end[-1] if len(a) else 0) + 1), bool)
        at_a[a_end], at_b[b_end] = True, True
        a_last, b_last = at_b[a_end], at_a[b_end]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        a_size, b_size = np.bincount(a_group), np.bincount(b_group)
        a_first, b_first = np.cumsum(a_size) - a_size, np.cumsum(b_size) - b_size
        text_of = np.repeat(np.arange(len(texts)), n_a)[a_last]  # by group
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + b_first[a_group]] = 3 * a + a_last
        order[np.arange(len(b)) + (a_first + a_size)[b_group]] = 3 * b + 2 * b_last
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(map(self.written.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip([0, *stops[:-1]], stops, strict=True)]

        alone = (a_size == 1) & (b_size == 1)
        ones, others = a[a_first[alone]], b[b_first[alone]]
        same = self.twin[ones] == others
        # Ids that a group repeats are taken once, with their number.
        a_ids, a_times = np.unique(a_group[~alone[a_group]] * PAIR + a[~alone[a_group]], return_counts=True)
        b_ids, b_times = np.unique(b_group[~alone[b_group]] * PAIR + b[~alone[b_group]], return_counts=True)
        b_from, b_to = (np.searchsorted(b_ids // PAIR, a_ids // PAIR, side) for side in ("left", "right"))
        left = np.repeat(np.arange(len(a_ids)), b_to - b_from)
        right = np.arange(len(left)) - np.repeat(np.cumsum(b_to - b_from) - b_to, b_to - b_from)
        text = np.concatenate([text_of[alone][~same], text_of[a_ids[left] // PAIR]])
        from_a, to_b = np.concatenate([ones[~same], a_ids[left] % PAIR]), np.concatenate([others[~same], b_ids[right] % PAIR])
        times = np.concatenate([np.ones((~same).sum(), np.int64), a_times[left] * b_times[right]])
        twins = self.twin[from_a] == to_b
        in_order = [
            *per_text(np.concatenate([text_of[alone][same], text[twins]]), np.concatenate([ones[same], from_a[twins]]),
                      np.concatenate([np.ones(same.sum(), np.int64), times[twins]]), len(texts)),
            *per_text(text[~twins], (from_a * PAIR + to_b)[~twins], times[~twins], len(texts))]
        count = np.bincount(text_of, minlength=len(texts)), np.bincount(text_of, a_size * b_size, len(texts)).astype(np.int64)
        numbers = dict(zip(("n_a", "n_b", "n_groups", "n_links"), (n_a, n_b, *count), strict=True))
        return {k: pa.array(v, pa.int64()) for k, v in numbers.items()} | {"groups": pa.array(groups, pa.string())} | dict(
            zip(("same", "same_times", "pairs", "pair_times"), in_order, strict=True))


def per_text(text: np.ndarray, value: np.ndarray, times: np.ndarray, texts: int) -> tuple[pa.Array, pa.Array]:
    """The different values of each text, and how often each comes."""
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (value[1:] != value[:-1]))[:len(text)])
    offsets = pa.array(np.searchsorted(text[first], np.arange(texts + 1)), pa.int32())
    total = np.add.reduceat(times[order], first) if len(first) else times
    return pa.ListArray.from_arrays(offsets, pa.array(value[first])), pa.ListArray.from_arrays(offsets, pa.array(total))


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Replace ``text`` by the alignment: ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``groups`` as a text, 'a1,a2|b1;a3|b2' for two groups; ``same``, the A ids linked
    with the B id of the same bytes, and ``pairs``, all other linked pairs as one
    number each, with how often each comes. B puts a space before a text, so A
    reads it with one too. Null and empty texts, and those that B does not spell
    byte by byte, have no tokens. Columns that had these names are replaced."""
    added = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
             "same": "array<long>", "same_times": "array<long>", "pairs": "array<long>", "pair_times": "array<long>"}
    docs = docs.drop(*added)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(a_file, b_file)
        for batch in batches:
            texts, start, size = batch.column("text").to_pylist(), 0, 0
            for i, text in enumerate(texts, 1):
                size += len(text or "")
                if size > SLICE_BYTES or i == len(texts):
                    yield with_columns(batch.slice(start, i - start).drop_columns(["text"]), **aligner.align(texts[start:i]))
                    start, size = i, 0

    return docs.mapInArrow(aligned, schema_of(docs.drop("text"), *(f"{name} {kind}" for name, kind in added.items())))


def flat(batch: pa.RecordBatch, values: str, times: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, value and times of all elements of two list columns."""
    lengths = batch.column(values).value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(batch)), lengths), batch.column(values).flatten().to_numpy(), batch.column(times).flatten().to_numpy()


def same_counts(aligned: DataFrame, ids: int) -> np.ndarray:
    """In how many texts each A id is linked with the B id of the same bytes."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ids, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("same").flatten().to_numpy(), minlength=ids)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": seen, "texts": total[seen]})

    counts = np.zeros(ids, np.int64)
    rows = aligned.select("same").mapInArrow(counted, "id long, texts long").groupBy("id").agg(F.sum("texts").alias("texts")).toPandas()
    counts[rows["id"].to_numpy(np.int64)] = rows["texts"].to_numpy(np.int64)
    return counts


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many texts each of the other ``pair``s is linked."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, texts = np.unique(batch.column("pairs").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pair, "texts": texts})

    return aligned.select("pairs").mapInArrow(counted, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))


def rated(aligned: DataFrame, ids: int, frequent: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to stored ``aligned`` tokens how well the corpus supports their links: a
    pair counts as many as there are texts that link it. ``count_sum`` adds up the
    counts of a text's links, ``n_best`` is the number of links whose count is the
    highest of their A id. Every task gets the counts of A's ``ids`` and of the
    ``frequent`` commonest pairs; rarer pairs, of which no single one can be hot,
    meet theirs in a join."""
    same, pairs = same_counts(aligned, ids), saved(pair_counts(aligned), "token-pairs")
    best = same.copy()
    rows = pairs.groupBy((F.col("pair") / PAIR).cast("long").alias("id")).agg(F.max("texts").alias("texts")).toPandas()
    np.maximum.at(best, rows["id"].to_numpy(np.int64), rows["texts"].to_numpy(np.int64))
    top = pairs.orderBy(F.desc("texts"), "pair").limit(frequent).toPandas().sort_values("pair")
    known, known_texts = np.append(top["pair"].to_numpy(np.int64), -1), np.append(top["texts"].to_numpy(np.int64), 0)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, a, times = flat(batch, "same", "same_times")
            n_best = np.bincount(row, times * (same[a] == best[a]), len(batch))
            count_sum = np.bincount(row, times * same[a], len(batch))
            row, pair, times = flat(batch, "pairs", "pair_times")
            at = np.searchsorted(known[:-1], pair)
            found = known[at] == pair
            texts = known_texts[at] * found
            n_best += np.bincount(row, times * found * (texts == best[pair // PAIR]), len(batch))
            count_sum += np.bincount(row, times * texts, len(batch))
            offsets = pa.array(np.searchsorted(row[~found], np.arange(len(batch) + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(offsets, pa.array(x[~found])) for x in (pair, times)]
            yield with_columns(batch.drop_columns(["same", "same_times", "pairs", "pair_times"]), n_best=pa.array(n_best.astype(np.int64)),
                               count_sum=pa.array(count_sum.astype(np.int64)), __rare=rare[0], __times=rare[1])

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair, texts = batch.column("pair").to_numpy(), batch.column("texts").to_numpy()
            yield with_columns(batch, is_best=pa.array(texts == best[pair // PAIR]))

    numbered = aligned.drop(*RATES).withColumn("__row", F.monotonically_increasing_id())
    plain = numbered.drop("same", "same_times", "pairs", "pair_times")
    found = saved(numbered.mapInArrow(looked_up, schema_of(plain, "n_best long", "count_sum long", "__rare array<long>", "__times array<long>")), "rated-tokens")
    rare = found.select("__row", F.explode(F.arrays_zip("__rare", "__times")).alias("link")).select("__row", F.col("link.__rare").alias("pair"), F.col("link.__times").alias("times"))
    more = rare.join(pairs.mapInArrow(marked, "pair long, texts long, is_best boolean"), "pair").groupBy("__row").agg(
        F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("__best"), F.sum(F.col("times") * F.col("texts")).alias("__sum"))
    return found.join(more, "__row", "left").select(
        *[c for c in plain.columns if c != "__row"], (F.col("n_best") + F.coalesce("__best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("__sum", F.lit(0))).alias("count_sum"))


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens, groups and links of every document under two vocabularies, and how
    well the corpus supports the links."""
    folder = os.environ["TOKENIZER_DIR"]
    a_file, b_file = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    aligned = aligned_tokens(documents(spark, tables).select("doc_id", "text"), a_file, b_file)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    stored = saved(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return rated(stored, len(vocabulary(a_file)[0]))
