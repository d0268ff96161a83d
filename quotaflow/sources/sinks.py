"""Writes: versioned tables, the run log, the CRM snapshot and report packs.

Parquet has no in-place update and a path cannot be overwritten while it is
read, so every rewrite of a stored table goes to a new version folder
``<table>/v=<version>``; readers take the newest complete version. Versions
are named so that they sort in write order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import schemas
from quotaflow.session import new_run_id


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%f") + "-" + new_run_id()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def list_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Complete versions of a table (those with a success marker), oldest first."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(name[2:])
    return sorted(out)


def version_path(table_root: str, version: str) -> str:
    return f"{table_root.rstrip('/')}/v={version}"


def write_version(
    df: DataFrame,
    table_root: str,
    version: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> str:
    """Write ``df`` as a new version of the table; returns its path."""
    version = version or new_version()
    path = version_path(table_root, version)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_latest(spark: SparkSession, table_root: str, schema=None, before: str | None = None) -> DataFrame | None:
    """The newest complete version of a table (older than ``before``, if given),
    or None when there is none."""
    versions = [v for v in list_versions(spark, table_root) if before is None or v < before]
    if not versions:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(version_path(table_root, versions[-1]))


# A table whose files take more room than this isn't shuffled by month to write a ledger.
IN_PLACE_BYTES = 64 << 20


def is_large(spark: SparkSession, path: str) -> bool:
    """Whether a ledger made from the table at ``path`` is better written in place."""
    fs, where = _fs(spark, path)
    return fs.getContentSummary(where).getLength() > IN_PLACE_BYTES


def write_ledger_version(df: DataFrame, table_root: str, version: str | None = None, in_place: bool = False) -> str:
    """A ledger version, partitioned by year and month so that dashboard and
    quarter queries prune to the months they read. Adaptive execution splits a
    busy month over as many writers as its size asks for. ``in_place``, every task
    writes its own file per month: more files, but a large ledger isn't shuffled."""
    clustered = df if in_place else df.hint("rebalance", F.col("year"), F.col("month"))
    return write_version(clustered, table_root, version, partition_by=("year", "month"))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A written ledger version with the stored column order."""
    cols = [f.name for f in schemas.LEDGER.fields]
    return spark.read.schema(schemas.LEDGER).parquet(path).select(*cols)


def run_log_entry(spark: SparkSession, kind: str, status: str, message_col) -> DataFrame:
    """One run-log row stamped with the current UTC time."""
    return spark.range(1).select(
        F.current_timestamp().alias("ts"),
        F.lit(kind).alias("kind"),
        F.lit(status).alias("status"),
        message_col.alias("message"),
    )


def append_run_log(entry: DataFrame, log_root: str) -> None:
    """Append entries to the run log (an append-only Parquet folder)."""
    entry.coalesce(1).write.mode("append").parquet(log_root)


def write_crm_snapshot(crm: DataFrame, path: str) -> None:
    """Save the newest CRM export; a run without fresh CRM input reads it back
    with ``read_crm_snapshot``, every space and line break as it was."""
    crm.select(*[f.name for f in schemas.CRM_INVOICES.fields]).write.mode("overwrite").parquet(path)


def read_crm_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The saved CRM export."""
    return spark.read.schema(schemas.CRM_INVOICES).parquet(path)
