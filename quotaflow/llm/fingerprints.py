"""Weighted SimHash fingerprints, and a search for close ones.

Every word votes with its hash, bit by bit, and weighs as much as it has letters
beyond the third: short words are the same in all texts of a language. The hash
of the whole text has one vote too, which decides for texts without longer words.

The search keeps one copy of the fingerprints per choice of blocks that have to
agree. Two fingerprints that differ in at most ``radius`` bits leave at least
``BLOCKS - radius`` blocks untouched, so they share a key in one of these tables
at least.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.common import word_list

BITS = 64
LIGHT_LETTERS = 3
BLOCKS = 6
RADIUS = 3


def fingerprints(texts: DataFrame) -> DataFrame:
    """``texts(text)`` with further columns that name a row; returns those with
    ``fingerprint`` instead of the text. Null counts as the empty text, equal
    texts have equal fingerprints, and repeated rows come back as often.

    Two votes are counted in one number, 32 bits each: a text's weights add up
    to less than its length. Sums are taken per task before anything is shuffled,
    so a long text costs no more there than a short one.
    """
    keys = [c for c in texts.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    letters, own = F.length("__word"), F.col("__word") == ""
    # The text is hashed in a step of its own: beside explode() it would be hashed once per word.
    hashed = texts.select(*keys, F.xxhash64(text).alias("__text"), F.concat(F.array(F.lit("")), word_list(text)).alias("__words"))
    votes = hashed.select(*keys, "__text", F.explode("__words").alias("__word")).where(
        own | (letters > LIGHT_LETTERS)).select(
        *keys, "__text", F.when(own, F.col("__text")).otherwise(F.xxhash64("__word")).alias("__hash"), own.cast("long").alias("__row"),
        F.when(own, 1).otherwise(letters - LIGHT_LETTERS).cast("long").alias("__weight"))
    half = BITS // 2
    pairs = F.lit(1 | 1 << half)
    sums = votes.groupBy(*keys, "__text").agg(
        F.sum("__row").alias("__rows"), F.sum("__weight").alias("__total"),
        *[F.sum(F.shiftrightunsigned("__hash", k).bitwiseAND(pairs) * F.col("__weight")).alias(f"__{k}") for k in range(half)])
    low = F.lit((1 << half) - 1)

    def bit(k: int) -> Column:
        both = F.col(f"__{k % half}")
        votes_for = both.bitwiseAND(low) if k < half else F.shiftrightunsigned(both, half)
        return F.when(2 * votes_for > F.col("__total"), F.lit(1 << k if k < BITS - 1 else -(1 << k)).cast("long")).otherwise(F.lit(0).cast("long"))

    made = bit(0)
    for k in range(1, BITS):
        made = made.bitwiseOR(bit(k))
    return sums.select(*keys, made.alias("fingerprint"), F.explode(F.sequence(F.lit(1), "__rows")).alias("__copy")).drop("__copy")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_masks(radius: int, blocks: int) -> list[Column]:
    """For each choice of blocks that may stay untouched, their bits."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    return [F.lit(m - (1 << BITS) if m >> (BITS - 1) else m).cast("long") for m in masks]


def close_fingerprints(queries: DataFrame, points: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """All pairs of a ``queries(fingerprint)`` and a ``points(fingerprint)`` that
    differ in at most ``radius`` bits: ``query``, ``found``, ``distance`` and
    ``copies``, the rows of ``points`` that have the found one. Each different
    fingerprint counts once, so many equal texts cost no more than one; nulls are
    never found.

    A pair may meet in several tables; only the first of them returns it."""
    masks = block_masks(radius, blocks)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(n).alias("table"), F.col(name).bitwiseAND(m).alias("bits")) for n, m in enumerate(masks)])
        return rows.select("*", F.explode(keys).alias("key")).select("*", "key.*").drop("key")

    asked = queries.select(F.col("fingerprint").alias("query")).distinct()
    known = points.where(F.col("fingerprint").isNotNull()).groupBy(F.col("fingerprint").alias("found")).agg(F.count("*").alias("copies"))
    differing = F.col("query").bitwiseXOR(F.col("found"))
    first = F.coalesce(*[F.when(differing.bitwiseAND(m) == 0, n) for n, m in enumerate(masks)])
    return tables(asked, "query").join(tables(known, "found"), ["table", "bits"]).where(
        (F.bit_count(differing) <= radius) & (first == F.col("table"))).select("query", "found", F.bit_count(differing).alias("distance"), "copies")


def count_close(rows: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """For the ``rows(doc_id, fingerprint)`` that ``asked`` picks: ``doc_id`` and
    ``n_close``, how many other rows differ from them in at most ``radius`` bits."""
    queries = rows.where(asked)
    counts = close_fingerprints(queries, rows, radius).groupBy(F.col("query").alias("fingerprint")).agg((F.sum("copies") - 1).alias("n_close"))
    return queries.select("doc_id", "fingerprint").join(counts, "fingerprint").select("doc_id", "n_close")
