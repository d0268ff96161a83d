"""Stored tables that several jobs may change at once.

A table is a list of parts, each written once and never changed. A commit names
the parts that make up the next version; it succeeds only if the version that the
change was worked out from is still the newest, so no writer undoes another's
work. A change writes the parts that it touches, and the others stay as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotaflow.session import new_run_id

ATTEMPTS = 10


class Conflict(RuntimeError):
    """Another writer committed first."""


@dataclass(frozen=True)
class Version:
    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)  # folder of each part


class StoredTable:
    """``columns`` of the table under ``root``; ``part`` tells each row's part."""

    def __init__(self, spark: SparkSession, root: str, columns: StructType, part: str = "'all'"):
        self.spark, self.root, self.columns, self.part = spark, root.rstrip("/"), columns, part
        self.jvm = spark.sparkContext._jvm
        self.path = self.jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def newest(self) -> Version:
        """The last committed version; number 0, without parts, before the first."""
        folder = self.path(f"{self.root}/commits")
        names = [s.getPath().getName() for s in self.files.listStatus(folder)] if self.files.exists(folder) else []
        numbers = sorted(int(n[:-5]) for n in names if n.endswith(".json"))
        if not numbers:
            return Version()
        text = self.spark.read.text(f"{self.root}/commits/{numbers[-1]:012d}.json", wholetext=True).first()[0]
        return Version(numbers[-1], json.loads(text))

    def read(self, version: Version, parts: set[str] | None = None) -> DataFrame:
        """The rows of a version, or of some of its parts."""
        folders = [f for name, f in version.parts.items() if parts is None or name in parts]
        return self.spark.read.schema(self.columns).parquet(*folders) if folders else self.spark.createDataFrame([], self.columns)

    def write_parts(self, rows: DataFrame) -> dict[str, str]:
        """Write rows as new parts, which no version holds yet."""
        folder = f"{self.root}/parts/{new_run_id()}"
        cut = rows.select(*self.columns.names, F.expr(self.part).alias("part")).hint("rebalance", F.col("part"))
        cut.write.partitionBy("part").parquet(folder)
        names = [s.getPath().getName() for s in self.files.listStatus(self.path(folder)) if s.isDirectory()]
        return {name.split("=", 1)[1]: f"{folder}/{name}" for name in names}

    def commit(self, base: Version, parts: dict[str, str]) -> Version:
        """Make ``parts`` the next version after ``base``. The list is written aside
        and renamed, which fails if a file of that number exists."""
        version = Version(base.number + 1, parts)
        aside, target = self.path(f"{self.root}/aside/{new_run_id()}"), self.path(f"{self.root}/commits/{version.number:012d}.json")
        out = self.files.create(aside)
        out.write(bytearray(json.dumps(parts).encode()))
        out.close()
        self.files.mkdirs(target.getParent())
        context = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.files.getUri(), self.files.getConf())
        options = self.spark.sparkContext._gateway.new_array(self.jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(self.files.makeQualified(aside), self.files.makeQualified(target), options)
        except Exception as error:
            if self.files.exists(target):
                raise Conflict(f"{self.root} has moved on from version {base.number}") from error
            raise
        return version

    def change(self, work: Callable[[DataFrame], DataFrame]) -> Version:
        """Replace the table by what ``work`` makes of its newest version; if another
        writer was faster, work again on theirs."""
        for attempt in range(ATTEMPTS):
            base = self.newest()
            parts = self.write_parts(work(self.read(base)))
            try:
                return self.commit(base, parts)
            except Conflict:
                if attempt == ATTEMPTS - 1:
                    raise
        raise AssertionError("unreachable")
