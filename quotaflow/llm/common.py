"""Helpers that the text operators share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.session import checkpoint_dir

# Words are separated by the six ASCII white-space characters only.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table under a folder of tables."""
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def word_list(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table into the shared checkpoint folder and read it
    back: later steps scan the files instead of repeating the work, and a lost
    executor costs a re-read only."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_columns(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """An Arrow batch with columns added; the others pass unchanged, nulls and all."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])


def schema_of(df: DataFrame, *added: str) -> str:
    """The columns of ``df`` and further ones, as a schema text."""
    return ", ".join([*(f"`{name}` {kind}" for name, kind in df.dtypes), *added])
