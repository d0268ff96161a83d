"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, secrets are
masked, the sources are mixed to their target weights, and the texts are packed.
Every stage is written before the next one reads it, so a lost executor never
costs more than a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import mixing, near_dedup, packing, secrets, toxicity
from quotaflow.llm.common import documents, saved


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not score as toxic, after learning from the labels."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    return toxicity.score(docs, labels).where("predicted = 0").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.masked(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and their places in the
    training sequences. Only lengths are packed; the ids, far larger, meet their
    places again by a key of each row, since mixed documents repeat."""
    pieces = packing.token_pieces(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    return packing.pack(pieces.drop("ids")).join(pieces.select("row", "ids"), "row").drop("row")


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_copies),
    ("secrets", without_secrets),
    ("source mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
