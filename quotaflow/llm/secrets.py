"""Finding secrets in texts: known forms, and strings too random to be language.

Known forms are assignments to a password-like name, access key ids and long
hexadecimal strings. Every other token of 12 or more characters is tested for
randomness under the encoding it seems to use: a chi-squared statistic on how
evenly it uses the alphabet, the number of runs of letters and digits, and how
often vowels and consonants take turns. Each test says how far the token is from
written language; together they give a bound on its p-value. A false-discovery
rate then sets the largest p-value that counts, apart for each class of length,
over all tokens of the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {"assign": ASSIGNMENT, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}", "random": "[A-Za-z0-9+/_=-]{12,}"}
LEAST_VALUE = 12
FALSE_DISCOVERIES = 0.001
LENGTH_CLASSES = (15, 19, 24, 32, 48, 64)  # upper ends; the last class is open
LEAST_SURPRISE = 4.6  # one token in a hundred; binds only at rates above 0.01
STEPS_PER_UNIT = 4  # of the histogram of -ln p
MOST_STEPS = 400
MASK = "[secret]"

# Written language: chance that two letters are equal, that a letter follows a
# digit or a capital a small letter or the other way round, and that a vowel
# follows a consonant or the other way round.
SAME_LETTER, CLASS_CHANGE, TURN = 0.065, 0.08, 0.6


def found(text: Column, kind: str) -> Column:
    """Matches of a kind from left to right: ``start`` and ``end`` in characters,
    ``kind`` by its number and the matched ``value``."""
    pattern = PATTERNS[kind]
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), lambda p: F.length(p))
    # One array, so that the text is searched once and not for every match; what
    # follows the last match comes without a value.
    matches = F.zip_with(values, between, lambda v, n: F.struct(v.alias("value"), n.alias("before")))
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,value:string>>")

    def placed(state: Column, match: Column) -> Column:
        start = state["at"] + match["before"]
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), match["value"].alias("value"))
        secret = F.regexp_extract(match["value"], pattern, 2) if kind == "assign" else match["value"]
        enough = F.length(secret) >= (LEAST_VALUE if kind == "assign" else 0)
        return F.struct(end.alias("at"), F.when(enough, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), placed, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def surprise(token: Column) -> Column:
    """-ln of a bound on the p-value of a token under "this is written language"."""
    n = F.length(token).cast("double")
    size = (
        F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0).when(token.rlike("^([a-z]+|[A-Z]+)$"), 26.0).when(token.rlike("^[A-Z2-7=]+$"), 32.0)
        .when(token.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), 36.0).otherwise(64.0))
    used = F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0), lambda a, c: a + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    chi = size / n * used - n
    usual_chi = (n - 1) * (size * SAME_LETTER - 1) + size - 1
    evenness = (usual_chi - chi) / (size * F.sqrt(F.lit(2 * SAME_LETTER)))

    def excess(pattern: str, chance: float) -> Column:
        return (F.regexp_count(token, F.lit(pattern)) - (n - 1) * chance) / F.sqrt((n - 1) * chance * (1 - chance))

    runs = excess(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])", CLASS_CHANGE)
    turns = -excess(r"(?i)(?<=[aeiouy])(?=[b-df-hj-np-tv-xz])|(?<=[b-df-hj-np-tv-xz])(?=[aeiouy])", TURN)
    # Letters of one case have no runs to count; the other two tests judge them.
    one_case = token.rlike("^([A-Z]?[a-z]+|[A-Z]+)$")
    joint = F.when(one_case, (evenness + turns) / 2 ** 0.5).otherwise((evenness + runs + turns) / 3 ** 0.5)
    return F.pow(F.greatest(joint, F.lit(0.0)), F.lit(2.0)) / 2


def length_class(n: Column) -> Column:
    return reduce(lambda a, edge: a + (n > edge).cast("int"), LENGTH_CLASSES, F.lit(0))


def candidates(text: Column) -> Column:
    """Long tokens that hold a letter, with their ``surprise``. Digits alone are
    numbers, of which written language says nothing."""
    lettered = F.filter(found(text, "random"), lambda s: s["value"].rlike("[A-Za-z]"))
    return F.transform(lettered, lambda s: s.withField("surprise", surprise(s["value"])))


def limits(texts: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[float]:
    """Per class of length, the least surprise at which the expected share of
    chance findings stays below ``rate``. The p-values of all tokens are ranked
    through a histogram of at most ``MOST_STEPS`` steps per class."""
    step = F.least(F.lit(MOST_STEPS), F.floor(F.col("s.surprise") * STEPS_PER_UNIT).cast("int"))
    counts = texts.select(F.explode(candidates(F.col("text"))).alias("s")).groupBy(
        length_class(F.length("s.value")).alias("class"), step.alias("step")).count().collect()
    least = []
    for number in range(len(LENGTH_CLASSES) + 1):
        own = sorted(((r["step"], r["count"]) for r in counts if r["class"] == number), reverse=True)
        total, so_far, limit = sum(c for _, c in own), 0, float("inf")
        for at, count in own:
            so_far += count
            if at / STEPS_PER_UNIT >= LEAST_SURPRISE and total * 2.718281828459045 ** (-at / STEPS_PER_UNIT) <= rate * so_far:
                limit = at / STEPS_PER_UNIT
        least.append(limit)
    return least


def with_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Add ``secrets`` to every row of ``docs(text)``: an array of ``start`` and
    ``end`` (characters, end exclusive), ``kind`` (its place in ``KINDS``) and
    ``value``, ordered by start and kind. Random strings that a known form
    already covers are left out. Null and empty texts have none."""
    text = F.coalesce("text", F.lit(""))
    least = F.array(*[F.lit(x) for x in limits(docs.select(text.alias("text")), rate)])
    known = F.concat(*[found(text, k) for k in KINDS[:3]])
    df = docs.withColumn("__known", known)
    random = F.filter(candidates(text), lambda s: (
        (s["surprise"] >= F.get(least, length_class(F.length(s["value"]))))
        & ~F.exists("__known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))))
    plain = F.transform(random, lambda s: s.dropFields("surprise"))
    return df.withColumn("secrets", F.array_sort(F.concat("__known", plain), lambda a, b: (
        F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])))).drop("__known")


def masked(docs: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping ones together."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        fresh = F.array(F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"]), F.lit(MASK))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["parts"], fresh)).otherwise(state["parts"]).alias("parts"))

    whole = F.aggregate("secrets", start, cut, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    found_in = with_secrets(docs.select("text", F.struct(*docs.columns).alias("row")), rate)
    text = F.when(F.size("secrets") > 0, whole).otherwise(F.col("text"))
    return found_in.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def joined(spans: Column) -> Column:
    """kind:start:end of every span, with commas between."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(kind: str) -> Column:
    """How many of the secrets are of a kind."""
    number = KINDS.index(kind)
    return F.size(F.filter("secrets", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")


def secret_digest(found_in: DataFrame) -> DataFrame:
    """Per row of ``found_in(doc_id, secrets)`` the number of secrets of every
    kind, their places, and a digest of the places of the known forms."""
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found_in.select("doc_id", *[count_of(k) for k in KINDS[:3]], F.sha2(joined(known), 256).alias("base_sha256"),
                           joined(F.col("secrets")).alias("spans"), count_of("random"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Numbers and places of the secrets in every document."""
    return secret_digest(with_secrets(documents(spark, tables).select("doc_id", "text")))
