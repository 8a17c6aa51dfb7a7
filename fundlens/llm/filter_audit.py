"""How quality filters act on each other: what each removes, in every order that they can run in.

The words of all documents form a sparse document-term matrix. It is kept in shards of compressed
sparse rows, and its columns are numbered by one dictionary for the whole corpus: a row's sum is
the document's length in words, its number of entries the count of distinct words. With three
more checks on the texts, every document is known by the set of filters that it fails, and the
documents are few kinds: the report on all orders is worked out from their counts alone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import permutations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.arrow import shared_run_uri, text_chunks
from fundlens.llm.vocabulary import Vocabulary, shard_numbers

#: The filters, by the letters that orders are written in.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 3 % of the characters are capitals A-Z",
    "D": "holds one of #$%&*|",
    "E": "the same text as a document with a smaller id",
}
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 200, 50, 3
_SYMBOLS = "#$%&*|"
_WORDS = re.compile("[^ \t-\r]+")

#: Characters of text whose words a shard of the matrix numbers together.
SHARD_CHARS = 8_000_000
#: Words, counted once for each shard that uses them, that one part of the dictionary numbers.
PART_WORDS = 250_000

_SHARDS = pa.schema([
    ("shard", pa.int64()), ("words", pa.list_(pa.string())), ("doc_id", pa.list_(pa.int64())), ("part", pa.list_(pa.string())),
    ("digest", pa.list_(pa.binary())), ("capitals", pa.list_(pa.bool_())), ("symbols", pa.list_(pa.bool_())),
    ("row_ends", pa.binary()), ("columns", pa.binary()), ("counts", pa.binary()),
])
_SHARDS_SQL = (
    "shard long, words array<string>, doc_id array<long>, part array<string>, digest array<binary>, capitals array<boolean>, "
    "symbols array<boolean>, row_ends binary, columns binary, counts binary"
)


def _rows(vocabulary: Vocabulary, texts: list[str]) -> tuple[bytes, bytes, bytes]:
    """Compressed sparse rows of some texts: the end of each row, and the entries' columns and counts."""
    entries = [np.unique(vocabulary.numbers(_WORDS, t), return_counts=True) for t in texts]
    ends = np.cumsum([len(c) for c, _ in entries], dtype=np.int64)
    columns, counts = (np.concatenate([np.array([], np.int64), *x]) for x in zip(*entries, strict=True))
    smallest = np.min_scalar_type(counts.max(initial=1))  # nearly always one byte
    return ends.tobytes(), columns.astype(np.int32).tobytes(), counts.astype(smallest).tobytes()


def _checks(text: str) -> tuple[bytes, bool, bool]:
    """A text's digest, and whether it has too many capitals and any symbol."""
    data = text.encode()
    letters = np.frombuffer(data, np.uint8)
    capitals = int(np.count_nonzero((letters >= ord("A")) & (letters <= ord("Z"))))
    return hashlib.sha256(data).digest(), 100 * capitals > MAX_CAPITALS * len(text), any(s in text for s in _SYMBOLS)


def _local_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = shard_numbers()
    for batch in batches:
        ids, parts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, texts in text_chunks(batch.column(2).to_pylist(), SHARD_CHARS):
            last, vocabulary = first + len(texts), Vocabulary()
            matrix = _rows(vocabulary, texts)
            digests, capitals, symbols = zip(*map(_checks, texts), strict=True)
            row = (next(numbers), list(vocabulary), ids[first:last], parts[first:last], digests, capitals, symbols, *matrix)
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _SHARDS, strict=True)], schema=_SHARDS)


def term_matrix(docs: DataFrame) -> DataFrame:
    """The document-term matrix of ``docs`` (doc_id, part, text), in shards written to the shared folder.

    Each row is a shard: its documents (doc_id, part, digest, capitals, symbols) and its part of
    the matrix (row_ends, columns, counts: packed integers), with columns of its own. ``terms`` gives
    the number that the word of each column has in all shards; ``sparse_rows`` puts them together.

    A task numbers the words of its shard by itself, so a word is sent once for each shard that uses
    it. The dictionary is never in one place: words are dealt by hash to parts of about
    ``PART_WORDS``, each part numbers its own, and the words that a shard has for one part travel
    together.
    """
    spark, folder = docs.sparkSession, shared_run_uri(docs.sparkSession, "term-matrix")
    docs.mapInArrow(_local_shards, _SHARDS_SQL).write.parquet(folder)
    shards = spark.read.schema(_SHARDS_SQL).parquet(folder)
    n_words = shards.agg(F.sum(F.size("words"))).first()[0] or 0
    parts = 1 + n_words // PART_WORDS
    dealt = shards.select("shard", "words").mapInArrow(partial(_dealt, parts), "piece int, shard long, columns binary, words string")
    numbered = dealt.groupBy("piece").applyInArrow(_numbered, "shard long, piece int, columns binary, numbers binary")
    terms = numbered.groupBy("shard").agg(F.collect_list(F.struct("piece", "columns", "numbers")).alias("terms"))
    return shards.drop("words").join(terms, "shard", "left")


def _dealt(parts: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's words by the part of the dictionary that numbers them, joined by spaces."""
    for batch in batches:
        for shard, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            part = np.fromiter((crc32(w.encode()) % parts for w in words), np.int64, len(words))
            order = np.argsort(part, kind="stable").astype(np.int32)
            used, starts = np.unique(part[order], return_index=True)
            columns = np.split(order, starts[1:]) if len(used) else []
            yield pa.RecordBatch.from_pydict({
                "piece": pa.array(used, pa.int32()), "shard": pa.array([shard] * len(used), pa.int64()),
                "columns": pa.array([c.tobytes() for c in columns], pa.binary()), "words": pa.array([" ".join([words[i] for i in c]) for c in columns], pa.string()),
            })


def _numbered(piece: pa.Table) -> pa.Table:
    """Numbers the words of one part of the dictionary, in the order of the shards, so that a repeated run gives the same."""
    piece, vocabulary = piece.sort_by("shard"), Vocabulary()
    numbers = [vocabulary.numbers(_WORDS, w.as_py()).tobytes() for w in piece.column("words")]
    return piece.select(["shard", "piece", "columns"]).append_column("numbers", pa.array(numbers, pa.binary()))


def sparse_rows(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's compressed sparse rows: where each row starts (and the last ends), term numbers and counts."""
    ends, columns = np.frombuffer(shard["row_ends"].as_py(), np.int64), np.frombuffer(shard["columns"].as_py(), np.int32)
    counts = shard["counts"].as_py()
    counts = np.frombuffer(counts, f"u{len(counts) // max(1, len(columns))}" if counts else np.uint8)
    pieces = [(x["piece"], np.frombuffer(x["columns"], np.int32), np.frombuffer(x["numbers"], np.int32)) for x in shard["terms"].as_py() or []]
    terms = np.zeros(sum(len(used) for _, used, _ in pieces), np.int64)
    for piece, used, numbers in pieces:
        terms[used] = (piece << 32) + numbers.astype(np.int64)
    return np.append(0, ends), terms[columns], counts


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each shard, with the filters that each fails by its own text."""
    for batch in batches:
        for shard in ({name: batch.column(name)[i] for name in batch.schema.names} for i in range(batch.num_rows)):
            starts, _, counts = sparse_rows(shard)
            n_distinct = np.diff(starts)
            n_words = np.diff(np.append(0, np.cumsum(counts, dtype=np.int64))[starts])
            flags = {"a": n_words < MIN_WORDS, "b": 100 * n_distinct < MIN_DISTINCT * n_words, "c": shard["capitals"].values, "d": shard["symbols"].values}
            yield pa.RecordBatch.from_pydict({**{c: shard[c].values for c in ("doc_id", "part", "digest")}, **flags})


def _with_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """``texts`` with ``good`` and ``toxic``; false where a document has no label."""
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    joined = texts.join(known, texts["doc_id"] == known["labelled"], "left").drop("labelled")
    return joined.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})


def document_kinds(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many documents (``n``) share part, labels (good, toxic) and the letters of the filters they fail (``fails``).

    Copies of a text are counted before they meet, so a text that fills a third of the table is a
    few rows by the time that its first document is looked for.
    """
    parts = docs.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    texts = term_matrix(parts).mapInArrow(_documents, "doc_id long, part string, digest binary, a boolean, b boolean, c boolean, d boolean")
    failed = [F.when(F.col(letter), F.lit(letter.upper())) for letter in "abcd"]
    texts = _with_labels(texts.withColumn("fails", F.array_compact(F.array(*failed))), labels)

    kind = ["digest", "part", "good", "toxic", "fails"]
    numbered = F.col("doc_id").isNotNull()
    kinds = texts.groupBy("doc_id", *kind).agg(F.count("*").alias("n")).groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(numbered, 0).otherwise(F.col("n"))).alias("n_without_id"),
        F.min(F.when(numbered, F.struct("doc_id", "n"))).alias("first"),
    )
    holds_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("n_without_id") + F.when(holds_first, F.col("first.n")).otherwise(0)
    kinds = kinds.withColumn("originals", originals)
    as_copies = F.struct(F.concat("fails", F.array(F.lit("E"))).alias("fails"), (F.col("n") - F.col("originals")).alias("n"))
    both = F.array(F.struct("fails", F.col("originals").alias("n")), as_copies)
    split = kinds.select("part", "good", "toxic", F.inline(both))
    return split.groupBy("part", "good", "toxic", "fails").agg(F.sum("n").alias("n"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each part of the corpus, in every order of the five filters.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` needs ``doc_id``, ``quality`` and
    ``toxic``; other columns are ignored. One row per part (language), filter_order and step: kept
    (documents left after the step), removed (by it), redundant (failing its filter but gone
    before), unique_fails (failing no other filter), good_lost and toxic_lost (removed documents
    labelled so) and shapley (what its filter removes, added up over all orders).

    A null text counts as empty and a null language as ''. Documents without an id are never
    copies of others, nor others of them, and rows that repeat the smallest id of a text aren't
    either. Of several labels for one id, any that says good or toxic counts. Without documents
    there are no rows.
    """
    kinds = document_kinds(docs, labels).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")]
    )
    orders = F.array(*[F.lit("".join(o)) for o in permutations(FILTERS)])
    steps = kinds.select("*", F.explode(orders).alias("filter_order")).select("*", F.posexplode(F.split("filter_order", "")).alias("before", "filter"))

    failing = F.array_contains("fails", F.col("filter"))
    gone = F.arrays_overlap("fails", F.slice(F.split("filter_order", ""), F.lit(1), F.col("before")))

    def count(condition: Column, what: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(what)).otherwise(0)).cast("long")

    report = steps.groupBy("part", "filter_order", (F.col("before") + 1).alias("step"), "filter").agg(
        count(~failing & ~gone).alias("kept"),
        count(failing & ~gone).alias("removed"),
        count(failing & gone).alias("redundant"),
        count(failing & (F.size("fails") == 1)).alias("unique_fails"),
        count(failing & ~gone, "good").alias("good_lost"),
        count(failing & ~gone, "toxic").alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
