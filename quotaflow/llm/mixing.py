"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source the keys order the
documents, and running totals of their sizes along that order say where the
source's budget ends: documents before the cut are taken once more than those
after it, and the document at the cut gives just the words still missing. A
budget above the source's size repeats the whole source first (epochs).

The running totals are built in two levels. Key ranges are summed first, which
needs one row per source and range; only the range that the cut falls into is
sorted by key. So a source that holds most of the corpus is never sorted in
one task, and the documents themselves are not shuffled at all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow.llm.common import SPACES, WORD, documents, saved

SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
ROWS_PER_RANGE = 50_000
SEED = 7


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from ``sizes(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total of all sizes. A target stops at ``max_repeats`` times its source's
    size and the excess is shared again by weight. With the sources ordered by
    the share per weight at which they fill up, the final share is the largest
    of "what is left after the fuller sources, per weight left".
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn(
        "weight", F.element_at(cycle, ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy(F.lit(0))
    fuller = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(fuller), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    return (
        weighed.withColumn("share", left / weight_left)
        .withColumn("target", F.least("most", F.max("share").over(everything) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def source_cuts(sized: DataFrame, targets: DataFrame, rows: int) -> DataFrame:
    """Where each source's budget ends, one row per source.

    ``sized(source, key, size)`` holds the documents. Returns ``source``,
    ``source_size``, ``target``, ``epochs`` (whole passes over the source),
    ``cut_key`` (documents with a smaller key are taken once more) and
    ``cut_words`` (extra words taken from a document whose key is the cut; rows
    that share the key, such as repeated rows, share those words evenly).
    """
    bits = max(1, math.ceil(math.log2(max(rows, 1) / ROWS_PER_RANGE + 1)))
    ranged = sized.withColumn("range", F.shiftright("key", 64 - bits))
    budget = targets.withColumn("budget", F.round("target").cast("long")).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.expr("budget div source_size")).otherwise(F.lit(0).cast("long"))
    ).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size"))

    def last_start(totals: DataFrame, position: str) -> DataFrame:
        """Of each source, the position in which the rest of the budget ends."""
        before = Window.partitionBy("source").orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
        return totals.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0).cast("long"))).where(
            (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))

    totals = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    b = budget.alias("b")
    at_range = last_start(
        totals.alias("t").join(b, F.col("t.source").eqNullSafe(F.col("b.source"))).select("t.*", "b.rest"), "range"
    ).select("source", "range", (F.col("rest") - F.col("before")).alias("rest"))
    r = saved(at_range, "mix-ranges").alias("r")
    keys = (
        ranged.alias("d")
        .join(r, F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.range") == F.col("r.range")))
        .groupBy("d.source", "key")
        .agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("rest").alias("rest"))
    )
    cut = last_start(keys, "key").select(
        "source", F.col("key").alias("cut_key"), F.expr("(rest - before) div rows").alias("cut_words")).alias("c")
    return b.join(cut, F.col("b.source").eqNullSafe(F.col("c.source")), "left").select(
        "b.source", "source_size", "target", "epochs", "cut_key", F.coalesce("cut_words", F.lit(0).cast("long")).alias("cut_words"))


def mix(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``, ``source`` and any others) with
    its part in the mixture.

    Returns the struct ``row``, the row as it was, and the struct ``mix``: ``size`` (words of the text; null and blank texts
    have 0), ``source_size``, ``target``, ``epochs`` (times the whole text is
    taken), ``extra`` (words taken from its start besides) and ``taken``, the
    words in all. A source's taken words equal its rounded target, less what
    does not divide among rows that repeat one key. An empty table gives an
    empty result. The choice depends on ``doc_id`` and ``seed`` only.
    """
    keyed = docs.select(
        F.struct(*docs.columns).alias("row"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    sized = saved(keyed.select("row.source", "key", "size"), "mix-sizes")
    targets = saved(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "mix-targets")
    cuts = saved(source_cuts(sized, targets, sized.count()), "mix-cuts")
    cut = cuts.select(F.struct(*[c for c in cuts.columns]).alias("cut"))
    before = F.col("key") < F.col("cut.cut_key")
    at = F.col("key") == F.col("cut.cut_key")
    epochs = F.col("cut.epochs") + F.when(before, 1).otherwise(0)
    extra = F.when(at, F.least("size", "cut.cut_words")).otherwise(F.lit(0).cast("long"))
    return (
        keyed.join(cut, F.col("row.source").eqNullSafe(F.col("cut.source")))
        .select("row", F.struct(
            F.col("size").alias("size"), F.col("cut.source_size").alias("source_size"), F.col("cut.target").alias("target"),
            epochs.alias("epochs"), extra.alias("extra"), (epochs * F.col("size") + extra).alias("taken")).alias("mix"))
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: every row as often as it is taken, with the columns
    of ``docs``. The one document cut per source keeps its first words only."""
    mixed = mix(docs, **options).withColumn("text", F.col("row.text"))
    whole = F.array_repeat(F.col("text"), F.col("mix.epochs").cast("int"))
    parts = F.col("mix.extra") + 1 + F.col("text").rlike(f"^{SPACES}").cast("long")
    after = F.element_at(F.split("text", SPACES, parts.cast("int")), -1)
    start = F.when(F.col("mix.extra") < F.col("mix.size"), F.substr("text", F.lit(1), F.length("text") - F.length(after))).otherwise(F.col("text"))
    texts = F.when(F.col("mix.extra") > 0, F.concat(whole, F.array(start))).otherwise(whole)
    return mixed.select("row", F.explode(texts).alias("text")).select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a weighted mixture of all sources takes."""
    return mix(documents(spark, tables)).select("row.doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.epochs", "mix.extra")
