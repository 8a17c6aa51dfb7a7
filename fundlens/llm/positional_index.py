"""Finding benchmark passages in training documents with a positional inverted index.

The index lists, for every word of the corpus, all places where it stands. A phrase occurs where
the lists of its words, each shifted back by the word's place in the phrase, share a number. The
search starts from the phrase's rarest word, so common words are only looked up at the few places
that are left. Allowing each word to stand a few places off finds reworded copies in the same way.

The index is kept in shards of some documents each. A shard holds the lists of its own documents,
so it is searched by one task without help from others, and all shards are searched alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.arrow import shared_run_uri, text_chunks
from fundlens.llm.vocabulary import Vocabulary, shard_numbers

#: Words of lower-cased UTF-8: digits, letters and everything beyond ASCII.
_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Words of a passage that count as a copy, and how far each may be moved in a similar passage.
WINDOW, MOVED = 10, 2
#: Words of benchmark items that are searched for at a time; bounds what is sent to the tasks.
BLOCK_WORDS = 1_000_000
#: Characters of text that a shard of the index covers.
SHARD_CHARS = 4_000_000
#: Shards that a task reads from a file at a time, however many the file holds.
SHARDS_READ = 2
#: Places that a task follows up at a time.
_AT_ONCE = 500_000

_INDEX = pa.schema([
    ("shard", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_words", pa.list_(pa.int64())),
    ("words", pa.list_(pa.binary())), ("ends", pa.binary()), ("places", pa.binary()),
])
_INDEX_SQL = "shard long, doc_id array<long>, n_words array<long>, words array<binary>, ends binary, places binary"
_FOUND_SQL = "shard long, row int, hits array<struct<first:long,end:long>>, items array<string>, similar array<string>"


def _words(text: str) -> bytes:
    """A text with its letters A-Z in lower case, ready for ``_WORDS``."""
    return text.encode().lower()


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = shard_numbers()
    for batch in batches:
        for first, texts in text_chunks(batch.column(1).to_pylist(), SHARD_CHARS):
            vocabulary = Vocabulary()
            words = [vocabulary.numbers(_WORDS, _words(t)) for t in texts]
            joined = np.concatenate(words)
            ends = np.cumsum(np.bincount(joined, minlength=len(vocabulary)), dtype=np.int64)
            places = np.argsort(joined, kind="stable").astype(np.int32 if len(joined) < 2**31 else np.int64)
            ids = batch.column(0)[first : first + len(texts)].to_pylist()
            row = (next(numbers), ids, list(map(len, words)), list(vocabulary), ends.tobytes(), places.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _INDEX, strict=True)], schema=_INDEX)


@dataclass
class Phrases:
    """Windows of benchmark items: each a run of word numbers, with the items that hold it."""

    width: int
    vocabulary: Vocabulary = field(default_factory=Vocabulary)
    holders: dict[tuple[int, ...], set[str | None]] = field(default_factory=lambda: defaultdict(set))
    n_words: int = 0

    def add(self, item: str | None, text: str) -> None:
        words = self.vocabulary.numbers(_WORDS, _words(text)).tolist()
        for start in range(max(1, len(words) - self.width + 1) if words else 0):
            self.holders[tuple(words[start : start + self.width])].add(item)
        self.n_words += len(words)

    def table(self) -> np.ndarray:
        """One row of word numbers per window; -1 fills short ones up."""
        rows = [[*w, *[-1] * (self.width - len(w))] for w in self.holders]
        return np.array(rows, np.int64).reshape(-1, self.width)


def _blocks(items: DataFrame, width: int) -> Iterator[Phrases]:
    """The windows of all items, in blocks of about ``BLOCK_WORDS`` words; at least one block."""
    block = Phrases(width)
    for item, text in items.toLocalIterator(prefetchPartitions=True):
        if block.n_words > BLOCK_WORDS:
            yield block
            block = Phrases(width)
        block.add(item, text or "")
    yield block


class _Shard:
    """The lists of one shard, as arrays."""

    def __init__(self, row: dict):
        n_words, places = row["n_words"].values.to_numpy(), row["places"].as_py()
        self.first = np.append(0, np.cumsum(n_words))  # of each document, and the end
        self.size = int(self.first[-1])
        self.places = np.frombuffer(places, np.int32 if len(places) == 4 * self.size else np.int64).astype(np.int64)
        self.starts = np.append(0, np.frombuffer(row["ends"].as_py(), np.int64))
        self.words = row["words"].values
        # Every (word, place) as one ascending number, so that any list can be searched in.
        self.keys = np.repeat(np.arange(len(self.words)) * self.size, np.diff(self.starts)) + self.places

    def holds(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word stands anywhere from ``low`` to ``high``."""
        at = np.searchsorted(self.keys, word * self.size + low)
        return (low <= high) & (self.keys[np.minimum(at, len(self.keys) - 1)] <= word * self.size + high) & (at < len(self.keys))

    def occurrences(self, vocabulary: pa.Array, windows: np.ndarray, moved: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Where windows stand, with each word at most ``moved`` places off: window, first place, document, whether exact."""
        known = pc.index_in(vocabulary, value_set=self.words).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        words = np.where(windows < 0, -1, np.append(known, -1)[windows])
        here = np.flatnonzero(((words >= 0) | (windows < 0)).all(axis=1))
        words = words[here]
        often = np.where(words < 0, np.iinfo(np.int64).max, np.diff(np.append(self.starts, 0))[words])
        rarest_first = np.argsort(often, axis=1, kind="stable")
        n_places = often[np.arange(len(here)), rarest_first[:, 0]]
        group = np.cumsum(n_places) // _AT_ONCE
        for g in np.unique(group):
            yield from self._followed(here, words, rarest_first, n_places, np.flatnonzero(group == g), moved)

    def _followed(self, here, words, rarest_first, n_places, chosen, moved):
        """Follows up every place of the rarest word of the ``chosen`` windows."""
        w = np.repeat(chosen, n_places[chosen])
        nth = np.arange(len(w)) - np.repeat(np.cumsum(n_places[chosen]) - n_places[chosen], n_places[chosen])
        offset = rarest_first[w, 0]
        place = self.places[self.starts[words[w, offset]] + nth]
        doc = np.searchsorted(self.first, place, "right") - 1
        start = place - offset

        def stands(k: np.ndarray, off: int) -> np.ndarray:
            word, due = words[w, k], start + k
            low, high = np.maximum(due - off, self.first[doc]), np.minimum(due + off, self.first[doc + 1] - 1)
            return (word < 0) | self.holds(word, low, high)

        # Two words that are each moved a little can be twice as far off from one another. What is
        # left after that wider search is tried from every place where the passage could start.
        tried = [(2 * moved, [0]), (moved, range(-moved, moved + 1))] if moved else [(0, [0])]
        for off, shifts in tried:
            w, doc, start = np.repeat(w, len(shifts)), np.repeat(doc, len(shifts)), np.add.outer(start, shifts).ravel()
            for nth_rarest in range(words.shape[1]):
                left = stands(rarest_first[w, nth_rarest], off)
                w, start, doc = w[left], start[left], doc[left]
        exact = np.ones(len(w), bool)
        for k in range(words.shape[1]):
            exact &= stands(np.full(len(w), k), 0)
        yield here[w], start, doc, exact


def _search(phrases: Phrases, moved: int):
    """A task's search for the phrases: the documents of each shard that hold any."""
    vocabulary, windows = pa.array(list(phrases.vocabulary), pa.binary()), phrases.table()
    lengths, holders = (windows >= 0).sum(axis=1), list(phrases.holders.values())

    def of_shard(shard: _Shard) -> Iterator[tuple]:
        found = list(shard.occurrences(vocabulary, windows, moved)) if shard.size and len(windows) else []
        if not found:
            return
        window, start, doc, exact = map(np.concatenate, zip(*found, strict=True))
        edges = np.bincount(start[exact], minlength=shard.size + 1) - np.bincount((start + lengths[window])[exact], minlength=shard.size + 1)
        hit = np.cumsum(edges) > 0
        begins = hit & ~np.append(False, hit[:-1])
        begins[shard.first] |= hit[shard.first]
        ends = np.append(begins[1:] | ~hit[1:], True) & hit
        runs = np.stack([np.flatnonzero(begins), np.flatnonzero(ends) + 1], axis=1)
        run_doc = np.searchsorted(shard.first, runs[:, 0], "right") - 1
        pairs = np.unique(np.stack([doc, window, exact], axis=1), axis=0)
        for d in np.unique(doc):
            mine = pairs[slice(*np.searchsorted(pairs[:, 0], [d, d + 1]))]
            items, similar = ({x for _, w, e in mine if e >= least for x in holders[w] if x is not None} for least in (1, 0))
            hits = runs[slice(*np.searchsorted(run_doc, [d, d + 1]))] - shard.first[d]
            yield int(d), [{"first": a, "end": b} for a, b in hits.tolist()], sorted(items), sorted(similar - items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("shard", pa.int64()), ("row", pa.int32()), ("hits", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
            ("items", pa.list_(pa.string())), ("similar", pa.list_(pa.string())),
        ])
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                found = list(of_shard(_Shard(row)))
                if found:
                    columns = [[row["shard"].as_py()] * len(found), *map(list, zip(*found, strict=True))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return run


class PositionalIndex:
    """The index of a table of documents, in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.shards = spark.read.schema(_INDEX_SQL).parquet(folder)

    @classmethod
    def write(cls, docs: DataFrame) -> PositionalIndex:
        """Indexes every word of ``docs`` (doc_id, text; other columns are ignored)."""
        spark, folder = docs.sparkSession, shared_run_uri(docs.sparkSession, "positional-index")
        shards = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_indexed, _INDEX_SQL)
        # A row group is held whole, on writing and on reading, and a shard takes megabytes.
        shards.write.option("parquet.block.row.count.limit", SHARDS_READ).parquet(folder)
        return cls(spark, folder)

    def passages(self, items: DataFrame, window: int = WINDOW, moved: int = MOVED) -> DataFrame:
        """Every indexed document, with the words and items of ``items`` (item_id, text) that it repeats.

        A passage is any ``window`` words of an item in a row, or a whole item of fewer. Returns
        doc_id, n_words, n_hit (words inside passages), items (ids, as sorted text, of items with
        a passage in the document) and similar (ids of others with a passage that could start at some
        place from which each of its words stands within ``moved`` places of where it should).

        Upper and lower case A-Z are alike; all signs of ASCII but letters and digits part words.
        Null and empty texts have no words and no passages. Items that repeat an id count as one,
        and items without an id mark words but aren't listed. Repeated documents come out each, and
        an empty table gives no rows.
        """
        spark, folder = self.shards.sparkSession, shared_run_uri(self.shards.sparkSession, "passages")
        # A session of its own sends the tasks one shard at a time; the caller's settings stay as they are.
        one_by_one = spark.newSession()
        one_by_one.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
        shards = one_by_one.read.schema(_INDEX_SQL).parquet(self.folder)
        for phrases in _blocks(items.select(F.col("item_id").cast("string"), "text"), window):
            shards.mapInArrow(_search(phrases, moved), _FOUND_SQL).write.mode("append").parquet(folder)
        found = spark.read.schema(_FOUND_SQL).parquet(folder)
        docs = self.shards.select("shard", F.posexplode(F.arrays_zip("doc_id", "n_words")).alias("row", "doc"))
        rows = docs.select("shard", "row", "doc.*").unionByName(found, allowMissingColumns=True).groupBy("shard", "row").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
            *[F.array_sort(F.flatten(F.collect_list(c))).alias(c) for c in ("hits", "items", "similar")],
        )
        covered = F.aggregate(
            "hits",
            F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
            lambda x, hit: F.struct(
                (x["n"] + F.greatest(hit["end"] - F.greatest(hit["first"], x["end"]), F.lit(0))).alias("n"), F.greatest(x["end"], hit["end"]).alias("end")
            ),
        )
        items_found = F.array_distinct("items")
        return rows.select("doc_id", "n_words", covered["n"].alias("n_hit"), items_found.alias("items"), F.array_except("similar", "items").alias("similar"))
