"""Small helpers for Arrow-batched tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundlens.session import run_dir


def text_chunks(texts: list[str | None], max_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive runs of texts of about ``max_chars`` characters, with the index of the first.

    Null texts come out empty. A longer text makes a run of its own, so a task's working set
    follows its longest text, not the size of its Arrow batch.
    """
    first, run, size = 0, [], 0
    for i, t in enumerate(texts):
        t = t or ""
        if run and size + len(t) > max_chars:
            yield first, run
            first, run, size = i, [], 0
        run.append(t)
        size += len(t)
    if run:
        yield first, run


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Tuples as record batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def shared_run_uri(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the session's shared folder, as a URI that tasks and Spark both open."""
    folder = run_dir(spark, prefix)
    return folder if "://" in folder else "file://" + os.path.abspath(folder)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` cut from its history by checkpoint(), in the shared folder also where none is set yet."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_run_uri(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def open_folder(uri: str):
    """The file system of ``uri`` and the path within it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)
