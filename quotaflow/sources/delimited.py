"""Delimited text whose quoted fields may hold separators and line breaks.

A file that lies in one value is cut into records by one pattern. A file too
large for that is read as lines in parallel: a line break ends a record only if
the quotes before it are even, and the quotes of all earlier blocks of the file
are counted first, one number per block.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "﻿"


def _field(sep: str) -> str:
    """A field: quoted, with doubled quotes for quotes inside, or plain."""
    plain = rf"(?:[^{re.escape(sep)}\r\n]++|\r(?!\n))*+"
    return rf'(?:"(?:[^"]++|"")*+"{plain}|(?!"){plain})'


def without_mark(body: Column) -> Column:
    return F.when(F.startswith(body, F.lit(BYTE_ORDER_MARK)), F.substring(body, 2, F.length(body))).otherwise(body)


def records(body: Column, sep: str = ";") -> Column:
    """The records of a text, without empty lines and their line ends (LF or
    CRLF); null if the text leaves a quote open."""
    field = _field(sep)
    found = F.regexp_extract_all(body, F.lit(rf"({field}(?:{re.escape(sep)}{field})*+)(?:\r?\n|\z)"), F.lit(0))
    read = F.aggregate(found, F.lit(0), lambda n, r: n + F.length(r))
    lines = F.transform(found, lambda r: F.regexp_replace(r, r"\r?\n\z", ""))
    return F.when(read == F.length(body), F.array_remove(lines, ""))


def fields(record: Column, sep: str = ";") -> Column:
    """The fields of a record as written, without the quotes around them."""
    found = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(rf"{re.escape(sep)}((?s:{_field(sep)}))"), F.lit(1))
    opened = F.lit('"')
    return F.transform(found, lambda v: F.when(
        F.startswith(v, opened), F.regexp_replace(F.substring(v, 2, F.length(v)), '"("?)', "$1")).otherwise(v))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``record_no`` (from 1, empty lines left out) and ``record`` of all
    text files under ``path``. Files are split into blocks like any other text."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    lines = lines.withColumn("quotes", F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit(""))))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)

    def before(counts: DataFrame, total: str) -> DataFrame:
        """What the earlier blocks of the file hold; one row per block."""
        return counts.select("file", "block", F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias("before"))

    within = Window.partitionBy("file", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    quotes = before(lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")), "quotes")
    opens = (F.col("before") + F.coalesce(F.sum("quotes").over(within), F.lit(0))) % 2 == 0
    text = F.regexp_replace("line", r"\r\z", "")
    marked = lines.join(quotes, ["file", "block"]).withColumn("starts", (opens & ((text != "") | (F.col("quotes") > 0))).cast("int"))
    marked = marked.withColumn("blank", opens & (text == "")).where(~F.col("blank")).drop("before", "blank")
    starts = before(marked.groupBy("file", "block").agg(F.sum("starts").alias("starts")), "starts")
    number = F.col("before") + F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0))
    numbered = marked.join(starts, ["file", "block"]).withColumn("record_no", number)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    whole = numbered.groupBy("file", "record_no").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("record"))
    clean = F.regexp_replace("record", r"\r\z", "")
    return whole.select("file", "record_no", F.when(F.col("record_no") == 1, without_mark(clean)).otherwise(clean).alias("record"))
