"""Versioned tables in a shared folder: readers never see a partial write.

Plain Parquet has no transactions, and overwriting a path that the same job reads deletes
its input. Each write therefore lands in a fresh folder ``<root>/<table>/<token>``; only after
Spark has committed it does a small file ``<root>/versions/<table>/<number>`` list the folders
that make up the new version: ``replace`` lists the new folder alone, ``append`` the previous
folders plus the new one. Readers take the highest number, so they see the old table or the new
one, never a mix. A table written in buckets has one folder per bucket, and a version may replace
some of them and keep the others as they are.

Writers commit optimistically. A store remembers which version of a table it read last, and a
write creates the file of the next number; when that exists already, another writer was first
and ``ConcurrentWriteError`` is raised, so no update is lost. Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

MODES = ("replace", "append")
BUCKET = "bucket"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed the same version of a table first."""


@dataclass
class Version:
    """A committed version of a table: its number and the folders that hold its rows."""

    version: int
    paths: list[str]


class TableStore:
    """Versioned Parquet tables under ``root`` (a folder on the cluster's shared file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._seen: dict[str, int] = {}

    def _path(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "versions", *parts))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def current(self, table: str) -> Version | None:
        """The newest committed version of ``table``, or None."""
        folder, fs = self._path(table)
        if not fs.exists(folder):
            return None
        numbers = [int(f.getPath().getName()) for f in fs.listStatus(folder) if f.getPath().getName().isdigit()]
        return self._version(table, max(numbers)) if numbers else None

    def _version(self, table: str, number: int) -> Version:
        path, fs = self._path(table, str(number))
        stream = fs.open(path)
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return Version(number, json.loads(text))

    def _commit(self, table: str, version: Version) -> None:
        """Put the version's file in place, complete or not at all, unless its number is taken."""
        draft, fs = self._path(table, f"draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(version.paths).encode()))
        out.close()
        final, _ = self._path(table, str(version.version))
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        no_options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(draft, final, no_options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                raise ConcurrentWriteError(f"another writer committed version {version.version} of {table!r}") from error
            raise

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def paths(self, table: str) -> list[str]:
        row = self.current(table)
        return list(row.paths) if row else []

    def read(self, table: str, schema: T.StructType | None = None, buckets: Collection[int] | None = None) -> DataFrame:
        """The table's current version, under ``schema`` when given; with ``buckets`` only those."""
        current = self.current(table)
        if current is None:
            raise KeyError(f"table {table!r} has no committed version under {self.root}")
        self._seen[table] = current.version
        paths = current.paths if buckets is None else [p for p in current.paths if _bucket_of(p) in buckets]
        return _read_many(self.spark, paths, schema)

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = "replace",
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
    ) -> list[str]:
        """Commit ``df`` as the next version of ``table``; returns the version's folders.

        With ``partition_by`` the folder is partitioned by those columns, and rows are
        range-partitioned on ``sort_within`` (which should start with them) and sorted within
        each task. A large partition value is then spread over many tasks, and each file holds
        a narrow, sorted range of the clustering columns, so readers can skip files by their
        statistics.
        """
        if mode not in MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")
        previous, folder = self._previous(table), self._new_folder(table)
        out = df
        if partition_by:
            out = out.repartitionByRange(*(sort_within or partition_by))
        if sort_within:
            out = out.sortWithinPartitions(*sort_within)
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)

        return self._next(table, previous, [*(previous.paths if mode == "append" else []), folder])

    def write_buckets(self, table: str, df: DataFrame, bucket: Column, replaced: Collection[int] | None = None) -> list[str]:
        """Commit a version whose ``replaced`` buckets (all, by default) hold the rows of ``df``.

        ``bucket`` numbers the bucket of a row. The other buckets keep their files, so the cost
        follows the buckets replaced, not the table. Adaptive execution splits a large bucket
        over several tasks and files.
        """
        previous, folder = self._previous(table), self._new_folder(table)
        df.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        names = [f.getPath().getName() for f in path.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(path)]
        written = [os.path.join(folder, n) for n in sorted(names) if _bucket_of(n) is not None]
        kept = [] if replaced is None else [p for p in previous.paths if _bucket_of(p) not in replaced]
        return self._next(table, previous, kept + written)

    def _previous(self, table: str) -> Version:
        """The version that the next one of ``table`` builds on: the one read last, if any."""
        if table in self._seen:
            return self._version(table, self._seen[table])
        return self.current(table) or Version(0, [])

    def _new_folder(self, table: str) -> str:
        token = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"
        return os.path.join(self.root, table, token)

    def _next(self, table: str, previous: Version, paths: list[str]) -> list[str]:
        version = Version(previous.version + 1, paths)
        self._commit(table, version)
        self._seen[table] = version.version
        return paths


def _bucket_of(path: str) -> int | None:
    name, _, number = os.path.basename(path).partition("=")
    return int(number) if name == BUCKET else None


def _read_many(spark: SparkSession, paths: list[str], schema: T.StructType | None) -> DataFrame:
    if not paths and schema is not None:
        return spark.createDataFrame([], schema)
    if paths and all(_bucket_of(p) is not None for p in paths):
        return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*paths)
    frames = []
    for p in paths:
        reader = spark.read.option("basePath", p)
        if schema is not None:
            reader = reader.schema(schema)
        frames.append(reader.parquet(p))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
