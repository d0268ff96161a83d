"""Typed reads of the input and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.sources.delimited import fields, read_records


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of that table."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_json_records(spark: SparkSession, path: str, name: str, multiline: bool = False) -> DataFrame:
    """Read a landed JSON export of a table with its declared schema (codes
    such as '01' stay text). JSON Lines by default; ``multiline`` for files
    holding one JSON array, which Spark reads one file per task."""
    return spark.read.schema(schemas.TABLES[name]).option("multiLine", multiline).json(path)


def read_sheet_export(spark: SparkSession, path: str, skip_rows: int, name: str, sep: str = ",") -> DataFrame:
    """Read delimited sheet exports whose header row follows ``skip_rows``
    banner rows, with the declared types of ``name``; an empty field is null, and
    so is one that doesn't fit its type. Quoted fields may hold separators and line
    breaks, and a large file is read in parallel. ``src_ord`` follows file and row."""
    kept = [f for f in schemas.TABLES[name].fields if f.name != "src_ord"]
    rows = read_records(spark, path).where(F.col("record_no") > skip_rows + 1).withColumn("values", fields(F.col("record"), sep))
    # File order, then row order, as one orderable number per row. The rank
    # runs over the list of files (one row each), not over the rows.
    ranks = rows.select("file").distinct().withColumn("_f", F.dense_rank().over(Window.orderBy("file")))
    values = [F.nullif(F.get("values", F.lit(i)), F.lit("")).try_cast(f.dataType).alias(f.name) for i, f in enumerate(kept)]
    return rows.join(F.broadcast(ranks), "file").select((F.col("_f").cast("bigint") * F.lit(1 << 32) + F.col("record_no")).alias("src_ord"), *values)
