"""Toxicity scores from a support vector machine on a subsequence string kernel.

Two words are alike if they share letters in the same order, less so the wider
the gaps between them; an insult with a letter put in or left out stays close to
itself. Nyström landmarks turn the kernel into a linear machine. Since the
kernel is a product of gapped letter triples, the trained machine folds into one
weight per triple, and a word costs the same however many landmarks there were.

Labels belong to whole documents. The words to learn from are those that stand at
so many different places in the sentences of toxic documents, and at so few in
clean ones, that chance does not explain it. However rare against others, all of
them are learnt; words of one or two letters hold no triple and say nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.common import documents, saved, schema_of, with_columns

TRAINING_DOCUMENTS = 10_000
LANDMARKS = 320  # half of them insults
CLEAN_WORDS = 12_000
MATRIX_WORDS = 100  # words whose triples are held as a full matrix at once
DECAY = 0.6
WIDEST = 6  # letters from the first to the last of a triple
LETTERS = 28  # a to z, any other letter, and none
WINDOW = 8  # longer words are read in overlapping windows
STEM = 5
MOST_REMEMBERED = 700_000
SHORTEST = 5  # shorter words are as unlike others as if they had so many letters
GAPS = [(a, b) for a in range(1, WIDEST - 1) for b in range(1, WIDEST - a)]
NOT_LETTERS = re.compile(r"[\W\d_]+")
SENTENCE_END = re.compile(r"[.!?\n]+")
SPACED_LETTERS = re.compile(r"(?<!\S)[^\W\d_](?:\s[^\W\d_]){3,}(?!\S)")


def pieces(word: str) -> list[str]:
    """The letters of a word in small letters, in windows if it is long."""
    letters = NOT_LETTERS.sub("", word).lower()
    return [letters[i:i + WINDOW] for i in range(0, max(1, len(letters) - WINDOW // 2), WINDOW // 2)] if len(letters) > WINDOW else [letters]


def triples(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: triple codes by word and place, which are real, and
    their weight, scaled so that a word's triples have the square sum 1."""
    width = max(map(len, words), default=0) + WIDEST
    raw = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le"), "<u4").reshape(len(words), width)
    codes = np.where(raw == 0, 0, np.where((raw >= 97) & (raw <= 122), raw - 96, LETTERS - 1)).astype(np.int32)
    for a, b in GAPS:
        end = width - a - b
        first, second, third = codes[:, :end], codes[:, a:a + end], codes[:, a + b:]
        yield (first * LETTERS + second) * LETTERS + third, third > 0, DECAY ** (a + b + 1)


def scale(words: list[str]) -> np.ndarray:
    """One over the root of the square sum of a word's triple weights, by length."""
    sums = np.array([sum(max(0, n - a - b) * DECAY ** (2 * (a + b + 1)) for a, b in GAPS) for n in range(WINDOW + 1)])
    return 1 / np.sqrt(np.maximum(sums, sums[SHORTEST]))[[len(w) for w in words]]


def linear(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Product of every word's triples with one weight per triple."""
    total = np.zeros(len(words))
    for codes, real, weight in triples(words):
        total += weight * (weights[codes] * real).sum(axis=1)
    return total * scale(words)


def triple_matrix(words: list[str]) -> np.ndarray:
    matrix = np.zeros((len(words), LETTERS ** 3), np.float32)
    rows = np.arange(len(words))[:, None]
    for codes, real, weight in triples(words):
        np.add.at(matrix, (np.broadcast_to(rows, codes.shape)[real], codes[real]), weight)
    matrix *= scale(words).astype(np.float32)[:, None]
    return matrix


def train(insults: list[str], clean: list[str]) -> tuple[np.ndarray, float]:
    """Weights per triple and a constant; words score above 0 if toxic. The
    landmarks are the insults and the clean words most like them. Every insult
    is also learnt with one letter put in at each inner place."""
    changed = [(w[:i] + "x" + w[i:])[:WINDOW] for w in insults for i in range(1, len(w))]
    some = insults[:LANDMARKS // 2]
    marks = triple_matrix(some)
    like = np.max([linear(clean, row) for row in marks], axis=0)
    marks = np.concatenate([marks, triple_matrix([clean[i] for i in np.argsort(-like)[:LANDMARKS - len(some)]])])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    root = vectors / np.sqrt(np.maximum(values, 1e-4))
    folded = marks.T @ root.astype(np.float32)  # from triples to Nyström coordinates
    del marks
    words = [*insults, *changed, *clean]
    x = np.concatenate([triple_matrix(words[i:i + MATRIX_WORDS]) @ folded for i in range(0, len(words), MATRIX_WORDS)]).astype(float)
    x = np.hstack([x, np.ones((len(x), 1))])
    positive = len(insults) + len(changed)
    y = np.where(np.arange(len(x)) < positive, 1.0, -1.0)
    cost = np.where(y > 0, 0.5 / positive, 0.5 / max(1, len(clean))) * 1e6
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(np.eye(len(w)) + a.T @ x[inside], a.T @ y[inside])
        done, w = np.allclose(new, w, atol=1e-6), new
        if done:
            break
    return (folded @ w[:-1]).astype(np.float32), float(w[-1])


class WordScorer(dict):
    """Margins of words; those seen before are remembered."""

    def __init__(self, weights: np.ndarray, constant: float):
        self.weights, self.constant = weights, constant

    def margins(self, texts: list[str | None]) -> list[float]:
        """The largest margin of each text's words; letters spaced out count as a word too."""
        split = [[*t.split(), *(m.group() for m in SPACED_LETTERS.finditer(t))] if t else [] for t in texts]
        if len(self) > MOST_REMEMBERED:
            self.clear()
        new = [w for w in set(chain.from_iterable(split)).difference(self)]
        for i in range(0, len(new), 20_000):
            some = new[i:i + 20_000]
            parts = [pieces(w) for w in some]
            found = linear([p for ps in parts for p in ps], self.weights) + self.constant
            starts = np.cumsum([0, *[len(p) for p in parts[:-1]]])
            self.update(zip(some, np.maximum.reduceat(found, starts).tolist(), strict=True))
        return [max(map(self.__getitem__, words), default=-1.0) for words in split]


def word_contexts(docs: DataFrame) -> DataFrame:
    """``word`` (long ones in the windows that are scored), its ``stem``, and at how
    many different places it stands in the sentences of toxic and of clean
    ``docs(text, toxic)``. A place is the word before, and a document counts with
    its first place of a word: neither a text that repeats a word nor copies of it
    with small changes count much more than once."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic_of: dict[tuple[str, str], bool] = {}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                places: dict[str, str] = {}
                for sentence in SENTENCE_END.split(text or ""):
                    words = [NOT_LETTERS.sub("", w).lower() for w in sentence.split()]
                    for before, word in zip(["", *words], words):
                        places.setdefault(word, before)
                for pair in places.items():
                    toxic_of[pair] = toxic and toxic_of.get(pair, True)
            rows = [(part, before, t) for (w, before), t in toxic_of.items() for part in pieces(w) if len(part) > 2]
            yield pd.DataFrame(rows, columns=["word", "before", "toxic"])

    pairs = docs.select("text", "toxic").mapInPandas(listed, "word string, before string, toxic boolean").groupBy("word", "before").agg(F.min("toxic").alias("toxic"))
    return pairs.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).withColumn("stem", F.substring("word", 1, STEM))


def fit(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Train on ``labelled(text, toxic)``. Without any word that marks toxic
    texts, every text scores as clean."""
    words = saved(word_contexts(labelled), "word-contexts")
    stems = saved(words.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "stems")
    marking = F.col("clean") * 20 <= F.col("toxic")
    toxic, clean, different = stems.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not toxic or not clean:
        return np.zeros(LETTERS ** 3, np.float32), -1.0
    # So many places, all in toxic texts, come by chance for less than 1 stem in 100 corpora.
    least = max(3, math.ceil(math.log(0.01 / different) / math.log(toxic / (toxic + clean))))
    marks = [r["stem"] for r in stems.where(marking & (F.col("toxic") >= least)).orderBy(F.desc("toxic"), "stem").collect()]
    if not marks:
        return np.zeros(LETTERS ** 3, np.float32), -1.0
    insults = [r["word"] for r in words.where(F.col("stem").isin(marks) & (F.col("toxic") > 0)).orderBy(F.desc("toxic"), "word").collect()]
    near = triple_matrix(marks[:LANDMARKS // 2])

    def likeness(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"word": batch["word"], "like": np.max([linear(batch["word"].tolist(), mark) for mark in near], axis=0)})

    others = words.where((F.col("clean") > 0) & ~F.col("stem").isin(marks)).select("word").mapInPandas(likeness, "word string, like double")
    half = CLEAN_WORDS // 2
    some = {r["word"] for order in (F.desc("like"), F.xxhash64("word")) for r in others.orderBy(order, "word").limit(half).collect()}
    return train(insults, sorted(some - set(insults)))


def calibrated(labelled: DataFrame, weights: np.ndarray, constant: float) -> tuple[np.ndarray, float]:
    """Move the constant so that the largest margins of whole texts, of which
    clean ones have many words to err on, fall best on either side of 0."""
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordScorer(weights, constant)
        for batch in batches:
            yield pd.DataFrame({"margin": words.margins(batch["text"].tolist()), "toxic": batch["toxic"]})

    rows = labelled.mapInPandas(measured, "margin double, toxic boolean").toPandas().sort_values("margin")
    if not weights.any() or rows["toxic"].nunique() < 2:
        return weights, constant
    toxic, margin = rows["toxic"].to_numpy(bool), rows["margin"].to_numpy()
    errors = np.cumsum(toxic) - np.cumsum(~toxic)  # with the cut after each row, less those of a cut before all
    cut = int(np.argmin(np.where(np.diff(margin, append=margin[-1] + 1) > 0, errors, len(rows))))
    above = margin[min(cut + 1, len(margin) - 1)]
    return weights, constant - (margin[cut] + above) / 2


def score(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs(doc_id,
    text)``, learning from ``labels(doc_id, toxic)`` except where ``held_out`` is
    true, and from ``most`` rows at most, chosen by the hash of their id. Null and
    empty texts score as clean; rows without a label or id teach
    nothing. Columns that had these names before are replaced."""
    docs = docs.drop("score", "predicted")
    taught = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    if held_out is not None:
        taught = taught.where(~held_out)
    chosen = taught.select(F.col("doc_id").alias("__id"), "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id")).select("text", (F.col("toxic") > 0).alias("toxic"))
    labelled = saved(labelled, "labelled")
    weights, constant = calibrated(labelled, *fit(labelled))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScorer(weights, constant)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            margins = np.array([m for i in range(0, len(texts), 500) for m in words.margins(texts[i:i + 500])])
            found = 1 / (1 + np.exp(-4 * np.clip(margins, -9, 9)))
            yield with_columns(batch, score=pa.array(found), predicted=pa.array((found >= 0.5).astype("int32")))

    return docs.mapInArrow(scored, schema_of(docs, "score double", "predicted int"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; one label in five is held out."""
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score(documents(spark, tables).select("doc_id", "text"), labels, held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
