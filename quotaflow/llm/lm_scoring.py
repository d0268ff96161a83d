"""Scoring texts by prediction by partial matching, trained on the corpus.

Texts are read as bytes: their words in lower case with single spaces between
them, and an end. Each byte is predicted from the longest context of up to
``ORDER`` earlier bytes, across the borders of words, that training texts know.
A context that lacks the byte passes it on to the next shorter one at the price
of an escape, and the bytes it does know are left out there. Half a count of
every byte that a context knows is set aside for the escape.

The trie of contexts is a table of ``gram`` numbers with their counts, as large as
the corpus makes it. A gram holds a byte (lowest) and the bytes before it, the
nearest one highest: so a sorted table has every context of every length in one
piece. It is dealt out by the nearest ``SHARED`` + 1 bytes, and each task works
out the contexts from that length on. Only the counts for ``SHARED`` bytes of
context are collected: there can be no more than 256 ** (SHARED + 1) of them.

Grams and words that make up at least one in ``FREQUENT_GRAMS`` and ``FREQUENT``
of the training texts are broadcast, and there can be no more than that many. All
others meet their costs in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, saved, schema_of, with_columns

ORDER = 5
SHARED = 2
FREQUENT = 1 << 19
FREQUENT_GRAMS = 1 << 22
CHUNK = 1 << 19  # bytes of text looked at together
TEXTS = 500  # texts taken apart together, however many Spark hands over at once
WORDS_HELD = 1 << 18  # different words and grams that a task counts before it passes them on
GRAMS_HELD = 1 << 20
END = b"\n"  # does not occur between words; also fills the contexts before a text
TEXT_END = b""  # the token after the last word


def tokens(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, then the end of the text. Bytes methods know
    just the ASCII letters and the six ASCII white-space characters."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), TEXT_END]


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``TEXTS`` at a time. What a task takes apart
    is many times as large as its texts, so this bounds its memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every token of ``docs(text, held_out)`` in the training
    texts: ``word`` (binary) and ``count`` (0 if only held-out texts have it)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def added() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

        for batch in few_texts(batches):
            for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist(), strict=True):
                counts.update(dict.fromkeys(tokens(text), 0) if held_out else tokens(text))
            if len(counts) > WORDS_HELD:
                yield added()
                counts.clear()
        yield added()

    return docs.select("text", "held_out").mapInArrow(counted, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def grams(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The grams of all bytes of ``texts``, and the place of the text that each
    belongs to, at most ``CHUNK`` at a time."""
    return token_grams([tokens(text) for text in texts])


def token_grams(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``grams`` of texts that are split into their tokens."""
    blocks = [END * ORDER + b" ".join(words[:-1]) + END for words in texts]
    ends = np.cumsum([len(block) for block in blocks])
    starts = np.r_[0, ends[:-1]]
    joined = b"".join(blocks)
    data = np.frombuffer(joined, np.uint8)
    onwards = np.ndarray(len(data), "<i8", joined + bytes(8), strides=(1,))  # at each place the eight bytes from there on
    for at in range(ORDER, len(data), CHUNK):
        to = min(at + CHUNK, len(data))
        found = (onwards[at - ORDER:to - ORDER] & (1 << 8 * ORDER) - 1) << 8 | data[at:to]
        first, last = np.searchsorted(ends, [at, to - 1], side="right")
        inside = starts[first:last + 1]
        owners = np.repeat(np.arange(first, last + 1), np.diff(np.clip(np.r_[inside, to], at, to)))
        filling = (inside[:, None] + np.arange(ORDER)).ravel() - at
        real = np.ones(to - at, bool)
        real[filling[(filling >= 0) & (filling < to - at)]] = False
        yield found[real], owners[real]


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sums of their counts."""
    order = np.argsort(keys, kind="stable")  # fast where sorted pieces follow each other
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def counted_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every ``gram`` of batches with ``text`` and ``held_out``, with its ``count`` in
    the training texts; a gram may come again in a later batch."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def added() -> tuple[np.ndarray, np.ndarray]:
        nothing = np.empty(0, np.int64)
        return added_up(*(np.concatenate(c) for c in zip((nothing, nothing), *parts, strict=True)))

    for batch in few_texts(batches):
        learnt = ~np.array(batch.column("held_out").to_pylist(), bool)
        for found, owners in grams(batch.column("text").to_pylist()):
            parts.append(np.unique(found[learnt[owners]], return_counts=True))
            if not learnt.all():
                unseen = np.unique(found[~learnt[owners]])
                parts.append((unseen, np.zeros(len(unseen), np.int64)))
            if sum(len(keys) for keys, _ in parts) > GRAMS_HELD * 3 // 2:  # seldom, as it sorts them all
                parts = [added()]
                if len(parts[0][0]) > GRAMS_HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts[0]], ["gram", "count"])
                    parts = []
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in added()], ["gram", "count"])


def gram_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every ``gram`` of ``docs(text, held_out)`` in the training
    texts; ``count`` is 0 for grams that only held-out texts have."""
    return docs.select("text", "held_out").mapInArrow(counted_grams, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


class Level(NamedTuple):
    """All contexts of one length, and the symbols they know."""

    symbols: np.ndarray  # context and symbol, in order
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    known: np.ndarray  # different symbols of each context
    below: np.ndarray  # what the next shorter context counts for those symbols


def shortened(keys: np.ndarray, length: int, to: int) -> np.ndarray:
    """Leave only the nearest ``to`` of ``length`` context bytes."""
    return keys >> 8 * (length - to + 1) << 8 | keys & 255


def looked_up(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.searchsorted(table, keys)
    place[place == len(table)] = 0
    return place, table[place] == keys


def context_levels(keys: np.ndarray, counts: np.ndarray, length: int, shortest: int, shorter: list[Level]) -> list[Level]:
    """Add to ``shorter`` the contexts of ``shortest`` to ``length`` bytes, from
    grams with ``length`` bytes of context that training texts have."""
    levels = [*shorter]
    for k in range(shortest, length + 1):
        symbols, times = added_up(shortened(keys, length, k), counts)
        contexts, starts, known = np.unique(symbols >> 8, return_index=True, return_counts=True)
        below = np.zeros(len(contexts), np.int64)
        if len(symbols):
            if k:
                place, _ = looked_up(shortened(symbols, k, k - 1), levels[-1].symbols)
                below = np.add.reduceat(levels[-1].counts[place], starts)
            levels.append(Level(symbols, times, contexts, np.add.reduceat(times, starts), known, below))
        else:
            levels.append(Level(symbols, times, contexts, below, known, below))
    return levels


def symbol_costs(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of the last byte of each gram after the others."""
    cost, done = np.zeros(len(keys)), np.zeros(len(keys), bool)
    gone, gone_symbols = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    for k in range(ORDER, -1, -1):
        level, asked = levels[k], shortened(keys, ORDER, k)
        if not len(level.contexts):
            continue
        place, there = looked_up(asked >> 8, level.contexts)
        symbol, seen = looked_up(asked, level.symbols)
        fresh = level.known[place] - gone_symbols
        here = ~done & there & (fresh > 0)
        share = np.where(seen, level.counts[symbol] - 0.5, fresh / 2)[here] / (level.totals[place] - gone)[here]
        cost[here] += np.log10(share)
        done |= here & seen
        gone, gone_symbols = np.where(there, level.below[place], 0), np.where(there, level.known[place], 0)
    return cost - np.where(done, 0.0, np.log10(np.maximum(256 - gone_symbols, 1)))


def gram_costs(counts: DataFrame) -> DataFrame:
    """``counts(gram, count)`` with ``cost``, the log10 probability of the gram's
    byte after its context."""
    learnt = counts.where("count > 0")
    near = F.shiftright("gram", 8 * (ORDER - SHARED + 1)) * 256 + F.col("gram") % 256
    table = learnt.groupBy(near.alias("gram")).agg(F.sum("count").alias("count")).toArrow()
    shared = counts.sparkSession.sparkContext.broadcast(
        context_levels(*(table[c].to_numpy() for c in ("gram", "count")), SHARED, 0, []))
    border = 8 * (ORDER - SHARED)

    def priced(keys: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        levels = context_levels(keys[times > 0], times[times > 0], ORDER, SHARED + 1, shared.value)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, times, symbol_costs(keys, levels))], ["gram", "count", "cost"])

    def costed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole contexts at a time: the rows of the last one wait for more."""
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, times = (batch.column(c).to_numpy() for c in ("gram", "count"))
            if not len(keys):
                continue
            whole = np.searchsorted(keys >> border, keys[-1] >> border)
            if waiting and (whole or waiting[-1][0][-1] >> border != keys[0] >> border):
                waiting.append((keys[:whole], times[:whole]))
                yield priced(*(np.concatenate(c) for c in zip(*waiting, strict=True)))
                waiting = []
            elif whole:
                yield priced(keys[:whole], times[:whole])
            waiting.append((keys[whole:], times[whole:]))
        if waiting:
            yield priced(*(np.concatenate(c) for c in zip(*waiting, strict=True)))

    return counts.repartition(F.shiftright("gram", border)).sortWithinPartitions("gram").mapInArrow(
        costed, "gram long, count long, cost double")


def gram_sums(texts: list[list[bytes]], usual: np.ndarray, costs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each of at most ``TEXTS`` texts, as tokens, the sum of ``costs`` over its ``usual`` grams (in
    order); and all other grams: the place of their text, the gram and how often
    that text has it. Each different gram is looked up once, and in order: places in
    a large table that follow each other are found much faster."""
    score, others, bits = np.zeros(len(texts)), [np.empty(0, np.int64)], len(texts).bit_length()
    for found, owners in token_grams(texts):
        both = np.sort(found << bits | owners)  # one number for gram and text sorts much faster than two
        found, owners = both >> bits, both & (1 << bits) - 1
        starts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][:len(found)])
        times = np.diff(np.r_[starts, len(found)])
        place, there = looked_up(found[starts], usual)
        if len(usual):
            score += np.bincount(owners, np.repeat(np.where(there, costs[place], 0.0), times), len(texts))
        others.append(both[~np.repeat(there, times)])
    keys, times = np.unique(np.concatenate(others), return_counts=True)
    return score, keys & (1 << bits) - 1, keys >> bits, times


def gram_names(found: np.ndarray) -> pa.Array:
    """Grams as they stand among words: a space and eight bytes, the highest first."""
    names = np.full((len(found), 9), ord(" "), np.uint8)
    names[:, 1:] = found.astype(">i8").view(np.uint8).reshape(-1, 8)
    ends = np.arange(0, names.size + 1, 9, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(found), [None, pa.py_buffer(ends), pa.py_buffer(names)])


def score_texts(docs: DataFrame, held_out: Column, frequent: int = FREQUENT, frequent_grams: int = FREQUENT_GRAMS) -> DataFrame:
    """Score every text of ``docs(doc_id, text)``, learning from the rows for
    which ``held_out`` is not true.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``: the log10 probability of the text under add-one word counts and
    under the model. Null counts as the empty text, which has the end only. Rows
    that repeat are scored one by one. Without training rows each byte is as
    likely as any other.
    """
    texts = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = saved(word_counts(texts), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    base = F.log10((F.col("count") + 1) / F.lit(float(total + different + 1)))
    word_scores = counts.select("word", "count", base.alias("base"))
    least = max(1.0, total / frequent)
    common = word_scores.where(F.col("count") >= least).select("word", "base").toArrow()
    places = {word: at for at, word in enumerate(common["word"].to_pylist())}

    costs = saved(gram_costs(saved(gram_counts(texts), "gram-counts")), "gram-costs")
    least_gram = max(1.0, (costs.agg(F.sum("count")).first()[0] or 0) / frequent_grams)
    usual = costs.where(F.col("count") >= least_gram).select("gram", "cost").orderBy("gram").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (places, common["base"].to_numpy(), usual["gram"].to_numpy(), usual["cost"].to_numpy()))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text the sums over its frequent words and grams, and the others with
        their numbers. Before them stands a key of the text's own. It begins with a
        line break and grams with a space, so neither is a word."""
        frequent_words, bases, usual_grams, usual_costs = shared.value
        for batch in few_texts(batches):
            texts, n = batch.column("text").to_pylist(), batch.num_rows
            every = [tokens(text) for text in texts]
            sizes = np.array([len(words) for words in every])
            flat, of_text = list(chain.from_iterable(every)), np.repeat(np.arange(n), sizes)
            places = np.fromiter(map(frequent_words.get, flat, repeat(-1)), np.int64, len(flat))
            known = places >= 0
            other_words = Counter(zip(of_text[~known].tolist(), compress(flat, ~known), strict=True))
            score, owners, others, times = gram_sums(every, usual_grams, usual_costs)
            names = pa.concat_arrays([
                pa.array([f"\n{key}".encode() for key in batch.column("text_key").to_pylist()], pa.binary()),
                pa.array([word for _, word in other_words], pa.binary()), gram_names(others)])
            owners = np.concatenate([np.arange(n), np.array([owner for owner, _ in other_words], np.int64), owners])
            times = np.concatenate([np.zeros(n, np.int64), np.array([*other_words.values()], np.int64), times])
            order = np.argsort(owners, kind="stable")
            ends = pa.array(np.r_[0, np.cumsum(np.bincount(owners, minlength=n))], pa.int32())
            yield with_columns(
                batch.drop_columns(["text"]), n_tokens=pa.array(sizes, pa.int64()), seen=pa.array(np.bincount(of_text[known], minlength=n), pa.int64()),
                base=pa.array(np.bincount(of_text[known], bases[places[known]], n), pa.float64()), score=pa.array(score),
                words=pa.ListArray.from_arrays(ends, names.take(pa.array(order))), times=pa.ListArray.from_arrays(ends, pa.array(times[order])))

    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    rows = keyed.mapInArrow(summed, schema_of(
        keyed.drop("text"), "n_tokens long", "seen long", "base double", "score double", "words array<binary>", "times array<long>"))
    first = F.col("at") == 0
    words = rows.select("*", F.posexplode("words").alias("at", "word")).select(
        "doc_id", "held_out", "text_key", "word", F.get("times", F.col("at")).alias("n"), first.cast("long").alias("row"),
        *[F.when(first, F.col(c)).otherwise(0).alias(c) for c in ("n_tokens", "seen", "base", "score")]).alias("p")
    gram_name = F.concat(F.lit(bytearray(b" ")), F.unhex(F.lpad(F.hex("gram"), 16, "0")))
    others = word_scores.where(F.col("count") < least).select("word", "count", "base", F.lit(0.0).alias("score")).unionByName(
        costs.where(F.col("count") < least_gram).select(gram_name.alias("word"), F.lit(0).cast("long").alias("count"), F.lit(0.0).alias("base"), F.col("cost").alias("score"))
    ).alias("s")
    zero = F.lit(0.0)
    sums = (
        words.join(others, F.col("p.word") == F.col("s.word"), "left")
        .groupBy("doc_id", "held_out", "text_key")
        .agg(
            F.sum("row").alias("rows"), F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("seen") + F.when(F.col("s.count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
            *[F.sum(F.col(f"p.{c}") + F.col("n") * F.coalesce(f"s.{c}", zero)).alias(c) for c in ("base", "score")])
    )
    return sums.select(
        "doc_id", "held_out", *[F.expr(f"{c} div rows").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("score") / F.col("rows")).alias("score"), F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("__row")).drop("__row")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of every document; one in seven is held out of training."""
    return score_texts(documents(spark, tables), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
