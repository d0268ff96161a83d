"""Quality rules: repetition and length, then how far a document's characters
and common words are from those of its language.

Each document gets two histograms: character classes, and the share of common
words of several languages. The reference of a language is the median of each
share over its ordinary documents, and the spread of their own Jensen-Shannon
distances to it (0: alike, 1: nothing in common) says how far is too far for a
document that is long enough for its shares to mean something.

Ordinary are the documents that pass the first rules and, counted outwards from
the half nearest to a first reference, lie in one cluster with it. So junk of one
kind, if it is less than half of a language, does not become its standard.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import SPACES, documents, saved, word_list

WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
LEAST_WORDS_TO_COMPARE = 50
MOST_DISTANCE = 0.3  # the limit of a language without documents
PRIOR_DOCUMENTS = 5  # that limit weighs as much as so many documents
CHANCE_DISTANCE = 0.12  # 50 words of the language itself lie about so far off
ORDINARY_SPREADS, MOST_SPREADS = 3.5, 5.0  # standard deviations above the mean distance
STEPS = 1000  # of the histogram of distances

# Frequent short words by language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "was"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "las", "un", "con"),
}
# Character classes after small letters and white space. They are removed from the
# text one after the other; what is left is the last class.
OTHER_CLASSES = (r"\p{L}+", "[0-9]+", r"[.,;:!?'\"()-]+", r"[#*$%&|<>]+")


def with_windows(texts: DataFrame) -> DataFrame:
    """Add ``windows``: one hash for every five ``words`` in a row, put together
    from those of two and of four."""
    def after(name: str, k: int) -> Column:
        return F.slice(name, k + 1, F.greatest(F.lit(0), F.size(name) - k))

    def joined(name: str, other: Column, lost: int) -> Column:
        both = F.zip_with(name, other, lambda a, b: F.xxhash64(a, b))
        return F.slice(both, 1, F.greatest(F.lit(0), F.size(name) - lost))

    return (
        texts.withColumn("__one", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("__two", joined("__one", after("__one", 1), 1))
        .withColumn("__four", joined("__two", after("__two", 2), 2))
        .withColumn("windows", joined("__four", after("__one", 4), 1))
        .drop("__one", "__two", "__four")
    )


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that the list holds twice or more.

    Only where some are equal the windows are sorted, so that equal ones become
    neighbours; each of those then adds the words up to the next one, at most a
    window's length.
    """
    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def covered(placed: Column) -> Column:
        twice = F.filter(placed, lambda w, i: same(w, F.get(placed, i - 1)) | same(w, F.get(placed, i + 1)))
        return with_value(F.sort_array(F.transform(twice, lambda w: w["i"])), lambda at: F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda n, x: n + x))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, with_value(placed, covered)).otherwise(0).cast("long")


def with_value(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return with_value(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def shares(counts: list[Column], total: Column) -> Column:
    return F.array(*[F.when(total > 0, c / total).otherwise(0.0) for c in counts])


def with_histograms(texts: DataFrame) -> DataFrame:
    """Add ``classes``, the shares of the character classes of ``text``;
    ``common``, each language's share of common words in its ``words``; and the
    counts ``spaces`` and ``symbols`` of two of the classes.

    Most of a text is small letters and spaces, which go first and together; the
    words tell how many of them were spaces.
    """
    def among(name: str, words: Iterable[str]) -> Column:
        return F.filter(name, lambda w: w.isin(*words))

    every = sorted({w for words in COMMON_WORDS.values() for w in words})
    df = texts.withColumn("__rest", F.regexp_replace("text", "[a-z ]+", "")).withColumn(
        "spaces", F.length("text") - F.length(F.array_join("words", ""))).withColumn("__found", among("words", every))
    df = df.withColumn("__rest0", F.regexp_replace("__rest", SPACES, ""))
    steps = range(len(OTHER_CLASSES))
    for k in steps:  # one column after the other, so that each is worked out once
        df = df.withColumn(f"__rest{k + 1}", F.regexp_replace(f"__rest{k}", OTHER_CLASSES[k], "")).withColumn(
            f"__n{k}", F.length(f"__rest{k}") - F.length(f"__rest{k + 1}"))
    small = F.length("text") - F.col("spaces") - F.length("__rest0")
    counts = [F.size(among("__found", words)) for words in COMMON_WORDS.values()]
    return df.withColumns({
        "classes": shares([small, F.col("spaces"), *[F.col(f"__n{k}") for k in steps], F.length(f"__rest{len(OTHER_CLASSES)}")], F.length("text")),
        "common": shares(counts, F.col("n_words")), "symbols": F.col(f"__n{len(OTHER_CLASSES) - 1}"),
    }).drop("__found", "__rest", f"__rest{len(OTHER_CLASSES)}", *[f"__{name}{k}" for name in ("rest", "n") for k in steps])


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms, each brought to the sum 1."""
    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, v: a + v)

    def scaled(x: Column) -> Column:
        return with_value(total(x), lambda t: F.transform(x, lambda v: F.when(t > 0, v / t).otherwise(1.0 / F.size(x))))

    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    bits = total(F.zip_with(scaled(p), scaled(q), lambda a, b: (half(a, b) + half(b, a)) / 2))
    return F.sqrt(F.greatest(bits, F.lit(0.0)))


def rest_added(common: Column) -> Column:
    """Common-word shares with the share of all other words."""
    return F.concat(common, F.array(F.greatest(F.lit(0.0), 1 - F.aggregate(common, F.lit(0.0), lambda a, v: a + v))))


def with_distance(counted: DataFrame, ordinary: Column) -> DataFrame:
    """Add ``distance``: how far each document's histograms are from the medians
    of the ``ordinary`` documents of its language."""
    parts = {"classes": len(OTHER_CLASSES) + 3, "common": len(COMMON_WORDS)}
    usual = saved(counted.where(ordinary).groupBy(F.col("lang").alias("usual_lang")).agg(*[
        F.array(*[F.percentile_approx(F.col(name)[i], 0.5) for i in range(n)]).alias(f"usual_{name}") for name, n in parts.items()]), "references")
    distance = F.greatest(
        divergence(F.col("classes"), F.col("usual_classes")),
        divergence(rest_added(F.col("common")), rest_added(F.col("usual_common"))))
    return counted.join(F.broadcast(usual), F.col("lang").eqNullSafe(F.col("usual_lang")), "left").withColumn(
        "distance", F.when(F.col("comparable"), distance)).drop("usual_lang", "usual_classes", "usual_common")


def cluster_end(steps: Column) -> Column:
    """The step up to which distances belong together, from a histogram of
    ``step`` and ``n`` in rising order: starting with the nearer half, the end moves
    out to the mean and some standard deviations of what it holds, until it stays."""
    def sums(end: Column) -> Column:
        zero = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("x"), F.lit(0.0).alias("xx"))
        return F.aggregate(F.filter(steps, lambda s: s["step"] <= end), zero, lambda a, s: F.struct(
            (a["n"] + s["n"]).alias("n"), (a["x"] + s["n"] * s["step"]).alias("x"), (a["xx"] + s["n"] * s["step"] * s["step"]).alias("xx")))

    def further(end: Column, _: Column) -> Column:
        def reach(a: Column) -> Column:
            mean = a["x"] / a["n"]
            return mean + ORDINARY_SPREADS * F.sqrt(F.greatest(a["xx"] / a["n"] - mean * mean, F.lit(0.0)))
        return F.greatest(end, with_value(sums(end), reach))

    total = F.aggregate(steps, F.lit(0.0), lambda a, s: a + s["n"])
    start = F.struct(F.lit(0.0).alias("n"), F.lit(0.0).alias("end"))
    half = with_value(total, lambda t: F.aggregate(steps, start, lambda a, s: F.struct(
        (a["n"] + s["n"]).alias("n"), F.when(2 * a["n"] < t, s["step"].cast("double")).otherwise(a["end"]).alias("end")), lambda a: a["end"]))
    return F.aggregate(F.sequence(F.lit(1), F.lit(50)), half, further)


def judge(docs: DataFrame, most_distance: float = MOST_DISTANCE, least_words: int = LEAST_WORDS_TO_COMPARE) -> DataFrame:
    """Judge every row of ``docs(doc_id, text, lang)``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer
    than 10 words, or over 20 % of them in repeated windows), ``distance`` to
    the language's reference and ``kept``. Null and blank texts have no words
    and fail. Documents without language share a reference of their own, and
    those too short to compare are judged by the first rules alone.
    The fewer documents a language has, the nearer its limit is to ``most_distance``.
    """
    text = F.coalesce("text", F.lit(""))
    worded = docs.select("doc_id", "lang", text.alias("text")).withColumn("words", word_list(F.col("text"))).withColumn(
        "n_words", F.size("words").cast("long"))
    counted = with_histograms(with_windows(worded)).select(
        "doc_id", "lang", "n_words", "classes", "common",
        (F.length("text") - F.col("spaces")).cast("long").alias("word_chars"), F.col("symbols").cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    counted = saved(counted.withColumn("base_failed", failed).withColumn("comparable", F.col("n_words") >= least_words), "quality")
    sound = F.col("comparable") & ~F.col("base_failed")

    def by_language(df: DataFrame, limits: DataFrame) -> DataFrame:
        return df.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("limit_lang")), "left").drop("limit_lang")

    step = F.floor(F.col("distance") * STEPS).cast("int")
    first = with_distance(counted, sound)
    steps = first.where(sound).groupBy(F.col("lang").alias("limit_lang"), step.alias("step")).agg(F.count("*").alias("n"))
    ends = steps.groupBy("limit_lang").agg(F.sort_array(F.collect_list(F.struct("step", "n"))).alias("steps"))
    ends = saved(ends.select("limit_lang", cluster_end(F.col("steps")).alias("end")), "clusters")
    ordinary = by_language(first.withColumn("step", step), ends).withColumn("ordinary", sound & (F.col("step") <= F.col("end")))
    judged = with_distance(ordinary.drop("distance", "step", "end"), F.col("ordinary"))
    spread = F.greatest(F.lit(CHANCE_DISTANCE), F.avg("distance") + MOST_SPREADS * F.stddev_pop("distance"))
    limits = judged.where("ordinary").groupBy(F.col("lang").alias("limit_lang")).agg(
        ((F.count("*") * spread + PRIOR_DOCUMENTS * most_distance) / (F.count("*") + PRIOR_DOCUMENTS)).alias("limit"))
    return by_language(judged, saved(limits, "limits")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= F.col("limit"), F.lit(True))).alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return judge(documents(spark, tables))
