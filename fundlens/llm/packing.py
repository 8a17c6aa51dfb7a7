"""Packing documents into fixed-length training sequences: bounded-space online best fit.

Each task reads its documents once and keeps a fixed number of open windows. Whole windows
are cut off a long document first; what is left goes to the open window that it fills best.
When none has room, the fullest window is given out and a new one opened. At the end, the
windows still open are merged with those of neighbouring tasks. A task holds only its open
windows and the ids of a chunk of texts, whatever the size of its input.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import record_batches, shared_run_uri, text_chunks
from fundlens.llm.tokens import ID, piece_encoder

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("merge_group", pa.int64()),
])
_SQL = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, merge_group long"

#: Tasks whose last open windows are merged together.
MERGED_TASKS = 64


class OpenWindows:
    """Windows that still have room, at most ``most`` of them (None: any number)."""

    def __init__(self, size: int, most: int | None):
        self.size, self.most = size, most
        self.order: list[tuple[int, int]] = []  # (room left, number), ascending
        self.held: dict[int, list[tuple]] = {}
        self.opened = 0

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Put a piece into its best window; returns the pieces of a window that this closes."""
        closed = None
        at = bisect_left(self.order, (length, -1))
        if at < len(self.order):
            room, number = self.order.pop(at)
        else:
            if self.most is not None and len(self.order) >= self.most:
                closed = self.held.pop(self.order.pop(0)[1])
            room, number = self.size, self.opened
            self.opened += 1
            self.held[number] = []
        self.held[number].append(piece)
        if room > length:
            insort(self.order, (room - length, number))
            return closed
        # A new window has room for more unless the piece is a whole window, and those never come here.
        return self.held.pop(number)


def _laid(pieces: list[tuple], sequence: int, group: int | None) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, total in pieces:
        n = len(ids) // ID.itemsize
        yield doc, start, n, ids, total, sequence, offset, group
        offset += n


def _packed(batches: Iterator[pa.RecordBatch], path: str, size: int, most: int, end_id: int) -> Iterator[tuple]:
    encode, task = piece_encoder(path).encode, TaskContext.get().partitionId()
    windows, sequence, end, width = OpenWindows(size, most), task << 32, end_id.to_bytes(4, "little"), size * ID.itemsize
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for first, texts in text_chunks(batch.column(1).to_pylist()):
            for doc, ids in zip(keys[first:], map(encode, texts), strict=False):
                ids += end
                total = len(ids) // ID.itemsize
                for at in range(0, len(ids), width):
                    piece = (doc, at // ID.itemsize, ids[at : at + width], total)
                    closed = [piece] if len(piece[2]) == width else windows.place(piece, len(piece[2]) // ID.itemsize)
                    if closed:
                        yield from _laid(closed, sequence, None)
                        sequence += 1
    for pieces in windows.held.values():
        yield from _laid(pieces, sequence, task // MERGED_TASKS)
        sequence += 1


def _merged(table: pa.Table, size: int) -> pa.Table:
    """The last open windows of a group of tasks, packed anew: best fit, longest pieces first."""
    rows = sorted(table.to_pylist(), key=lambda r: (-r["length"], r["sequence_id"], r["offset"]))
    windows, done = OpenWindows(size, None), []
    for r in rows:
        if closed := windows.place((r["doc_id"], r["start"], r["ids"], r["doc_tokens"]), r["length"]):
            done.append(closed)
    first = (1 << 62) + (rows[0]["merge_group"] << 32)
    laid = [x for i, pieces in enumerate([*done, *windows.held.values()]) for x in _laid(pieces, first + i, None)]
    return pa.Table.from_batches(record_batches(laid, PIECES), PIECES)


def pack(docs: DataFrame, tokenizer_path: str, window: int = 1024, open_windows: int = 64, end_id: int = 0) -> DataFrame:
    """Documents as pieces of token sequences of at most ``window`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    piece: doc_id, start (the document's ids before it), length, ids (little-endian unsigned
    32-bit integers), doc_tokens (with ``end_id``, which closes each document), sequence_id and
    offset (the piece's place in its sequence, without gaps). Every id lies in one piece.

    A null or empty text is its end id alone; repeated rows are packed each; a null doc_id
    stays null; an empty table gives no rows. Equal fits go to the window opened first. The
    pieces are written once to a new folder under the session's shared folder, so a lost
    executor costs only its own tasks; sequence ids are unique but not consecutive.
    """
    spark, folder = docs.sparkSession, shared_run_uri(docs.sparkSession, "packed-sequences")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return record_batches(_packed(batches, tokenizer_path, window, open_windows, end_id), PIECES)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, _SQL).write.parquet(folder)
    pieces = spark.read.schema(_SQL).parquet(folder)
    last = pieces.filter("merge_group is not null").groupBy("merge_group").applyInArrow(lambda t: _merged(t, window), _SQL)
    return pieces.filter("merge_group is null").unionByName(last).drop("merge_group")
