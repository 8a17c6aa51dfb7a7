"""A store of token ids in binary shard files, read by key through a minimal perfect hash index.

Shards hold nothing but a short header and the ids of whole documents, in ascending order of
doc_id over all shards. The index maps each document's key to its place: keys are dealt by
hash into buckets, and each bucket has a minimal perfect hash function of its own, which gives
every key one slot of a dense table. A slot stores a fingerprint of its key, so keys that the
store lacks are found out, and the shard, offset and length of the ids. A lookup therefore
costs a few hash probes and one range read, whatever the size of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundlens.llm.arrow import open_folder, record_batches, shared_run_uri, text_chunks
from fundlens.llm.tokens import ID, piece_encoder

#: A shard starts with this mark and one byte for the width of an id.
MAGIC = b"TOKENIDS"
#: Keys in a bucket of the index, on average.
BUCKET_KEYS = 50_000
#: Room for each key on a level of the hash function; more room means fewer levels.
GAMMA = 2.0

SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("tokens", "<i8"), ("start", "<i8")])

_ENTRY = pa.schema([
    ("doc_id", pa.int64()), ("copy", pa.int64()), ("shard", pa.int32()), ("file", pa.string()),
    ("offset", pa.int64()), ("tokens", pa.int64()), ("shard_start", pa.int64()),
])
_ENTRY_SQL = "doc_id long, copy long, shard int, file string, offset long, tokens long, shard_start long"
_FOUND = pa.schema([
    ("doc_id", pa.int64()), ("copy", pa.int64()), ("shard", pa.int32()), ("offset", pa.int64()),
    ("tokens", pa.int64()), ("start", pa.int64()),
])
_FOUND_SQL = "doc_id long, copy long, shard int, offset long, tokens long, start long"
_READ = pa.schema([("doc_id", pa.int64()), ("copy", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def _mixed(a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
    """A fresh 64-bit hash of each key for each level."""
    x = a + b * np.uint64(2 * level + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # splitmix64's constants
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash function over pairs of 64-bit hashes.

    On each level, keys that are alone at their bit keep it; the others go on to the next,
    smaller level. A key's slot is the number of bits set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels  # of booleans
        self.ranks = [np.cumsum(x) - 1 for x in levels]
        self.first = np.cumsum([0, *(int(x.sum()) for x in levels)])

    @classmethod
    def build(cls, a: np.ndarray, b: np.ndarray) -> PerfectHash:
        levels = []
        while len(a):
            at = _mixed(a, b, len(levels)) % np.uint64(int(len(a) * GAMMA) + 1)
            alone = np.bincount(at.astype(np.int64), minlength=int(len(a) * GAMMA) + 1) == 1
            levels.append(alone)
            left = ~alone[at]
            a, b = a[left], b[left]
            if len(levels) > 200:
                raise ValueError("two keys of the store have equal hashes")
        return cls(levels)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for some keys that the function was not built on."""
        out, todo = np.full(len(a), -1, np.int64), np.arange(len(a))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = _mixed(a[todo], b[todo], level) % np.uint64(len(bits))
            hit = bits[at]
            out[todo[hit]] = self.first[level] + ranks[at[hit]]
            todo = todo[~hit]
        return out

    def to_bytes(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def from_bytes(cls, parts: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(x[8:], np.uint8), count=int.from_bytes(x[:8], "little")).astype(bool) for x in parts])


def _written(batches: Iterator[pa.RecordBatch], folder: str, path: str, end_id: int) -> Iterator[tuple]:
    """Writes a task's documents as one shard; a task run again writes a file of another name."""
    encoder, shard = piece_encoder(path), TaskContext.get().partitionId()
    width = np.dtype("<u2") if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else ID
    system, root = open_folder(folder)
    name, out, offset, before, last, copy = f"shard-{shard:05d}-{uuid.uuid4().hex}.bin", None, len(MAGIC) + 1, 0, None, 0
    for batch in batches:
        keys = batch.column(0).to_pylist()
        for first, texts in text_chunks(batch.column(1).to_pylist()):
            if out is None:
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}")
                out.write(MAGIC + bytes([width.itemsize]))
            for doc, ids in zip(keys[first:], map(encoder.encode, texts), strict=False):
                ids = np.append(np.frombuffer(ids, ID), ID.type(end_id)).astype(width)
                copy = copy + 1 if before and doc == last else 0
                out.write(ids.tobytes())
                yield doc, copy, shard, name, offset, len(ids), before
                offset, before, last = offset + ids.nbytes, before + len(ids), doc
    if out is not None:
        out.close()


def _hashes() -> list[Column]:
    """Two independent hashes of a document's key, null ids included."""
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    return [F.xxhash64(key, "copy").alias("a"), F.xxhash64("copy", key, F.lit(1)).alias("b")]


def _indexed(table: pa.Table) -> pa.Table:
    a, b = (table.column(c).to_numpy().view(np.uint64) for c in "ab")
    function = PerfectHash.build(a, b)
    slots = np.zeros(len(a), SLOT)
    at = function.slots(a, b)
    slots["fingerprint"][at] = _mixed(b, a, 1000).astype(np.uint32)
    for c in ("shard", "offset", "tokens", "start"):
        slots[c][at] = table.column(c).to_numpy()
    return pa.table({"bucket": table.column("bucket")[:1], "levels": pa.array([function.to_bytes()], pa.list_(pa.binary())), "slots": pa.array([slots.tobytes()], pa.binary())})


def _located(keys: pa.Table, index: pa.Table) -> pa.Table:
    if not keys.num_rows or not index.num_rows:
        return _FOUND.empty_table()
    a, b = (keys.column(c).to_numpy().view(np.uint64) for c in "ab")
    function = PerfectHash.from_bytes(index.column("levels")[0].as_py())
    slots, at = np.frombuffer(index.column("slots")[0].as_py(), SLOT), function.slots(a, b)
    known = (at >= 0) & (slots["fingerprint"][at] == _mixed(b, a, 1000).astype(np.uint32))
    found = slots[at[known]]
    rows = keys.select(["doc_id", "copy"]).filter(pa.array(known))
    return pa.Table.from_arrays([*(c.combine_chunks() for c in rows.columns), *(pa.array(found[c]) for c in ("shard", "offset", "tokens", "start"))], schema=_FOUND)


@dataclass
class TokenStore:
    """Shard files under ``folder`` and their index."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(cls, docs: DataFrame, tokenizer_path: str, end_id: int = 2, folder: str | None = None) -> TokenStore:
        """Encodes whole texts, each closed by ``end_id``, into a new store.

        ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty
        text is its end id alone. Null ids come first in the order. Rows that repeat an id
        are kept as copies 0, 1, ... of that key; they share a shard, so ids should be close
        to unique. An empty table makes an empty store.
        """
        spark = docs.sparkSession
        store = cls(spark, folder or shared_run_uri(spark, "token-store"))
        shard_folder = f"{store.folder}/shards"

        def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return record_batches(_written(batches, shard_folder, tokenizer_path, end_id), _ENTRY)

        rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        rows.mapInArrow(written, _ENTRY_SQL).write.parquet(f"{store.folder}/entries")
        entries = spark.read.schema(_ENTRY_SQL).parquet(f"{store.folder}/entries")
        # One row per shard, that is per task: small enough to sum in order and to send to all tasks.
        shards = entries.groupBy("shard", "file").agg(F.sum("tokens").alias("n"))
        before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
        shards.select("shard", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")).coalesce(1).write.parquet(f"{store.folder}/directory")
        buckets = entries.count() // BUCKET_KEYS + 1
        placed = entries.join(F.broadcast(store._shards()), "shard").select(
            "doc_id", "copy", "shard", "offset", "tokens", (F.col("base") + F.col("shard_start")).alias("start"), *_hashes())
        placed.withColumn("bucket", F.pmod("a", F.lit(buckets))).groupBy("bucket").applyInArrow(
            _indexed, "bucket long, levels array<binary>, slots binary").write.parquet(f"{store.folder}/index-{buckets}")
        spark.range(1).select(F.lit(buckets).cast("long").alias("buckets")).coalesce(1).write.parquet(f"{store.folder}/buckets")
        return store

    def _shards(self) -> DataFrame:
        return self.spark.read.schema("shard int, file string, base long").parquet(f"{self.folder}/directory")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Where the store holds the given keys (``doc_id`` and, optionally, ``copy``).

        Keys that it lacks give no row. Returns doc_id, copy, shard, offset (in bytes), tokens
        and start (ids of all documents before it).
        """
        buckets = self.spark.read.parquet(f"{self.folder}/buckets").first().buckets
        copy = F.col("copy").cast("long") if "copy" in keys.columns else F.lit(0).cast("long")
        wanted = keys.select(F.col("doc_id").cast("long"), copy.alias("copy")).select("doc_id", "copy", *_hashes())
        index = self.spark.read.schema("bucket long, levels array<binary>, slots binary").parquet(f"{self.folder}/index-{buckets}")
        return wanted.withColumn("bucket", F.pmod("a", F.lit(buckets))).groupBy("bucket").cogroup(index.groupBy("bucket")).applyInArrow(_located, _FOUND_SQL)

    def read(self, keys: DataFrame) -> DataFrame:
        """The ids of the given keys: doc_id, copy, start and ids (little-endian, 32 bits each)."""
        shards, folder = self._shards().select("shard", "file"), f"{self.folder}/shards"

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            system, root = open_folder(folder)
            name, source, width = None, None, None
            for batch in batches:
                for r in batch.to_pylist():
                    if r["file"] != name:
                        if source:
                            source.close()
                        name, source = r["file"], system.open_input_file(f"{root}/{r['file']}")
                        head = source.read(len(MAGIC) + 1)
                        if head[:-1] != MAGIC:
                            raise ValueError(f"{name} is not a shard of token ids")
                        width = np.dtype(f"<u{head[-1]}")
                    raw = source.read_at(r["tokens"] * width.itemsize, r["offset"])
                    yield r["doc_id"], r["copy"], r["start"], np.frombuffer(raw, width).astype(ID).tobytes()

        found = self.lookup(keys).join(F.broadcast(shards), "shard")
        return found.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset").mapInArrow(
            lambda batches: record_batches(ranges(batches), _READ), "doc_id long, copy long, start long, ids binary")
