"""Quality rules on repetition inside a document, by suffix array.

The suffix array of a text's words puts equal passages side by side. Intervals of neighbours
that share a prefix are the maximal repeated passages; the union of their places is the
repeated part of the text. A document is rejected when that part or its longest passage is too
large. Many texts are sorted at once with numpy; passages never match across documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import text_chunks

_WORDS = re.compile("[^ \t-\r]+")
_SYMBOLS = "#*$%&|<>"

#: Words that a repeated passage needs to count.
PASSAGE = 8
#: A document fails with fewer words than this.
MIN_WORDS = 20
#: A document fails when more of its words, in hundredths, lie in repeated passages.
MAX_REPEATED = 30
#: A document fails when one passage of more than this share of its words, in hundredths, comes again.
#: Of 3,302 documents labelled as good that pass the other rules, three have such a passage.
MAX_LONGEST = 12

_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def suffix_array(first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions in the order of their suffixes, by prefix doubling.

    ``first`` has a number for each word (different ones in different documents), ``ends`` the
    end of each position's document. Also returns, for 1, 2, 4, ... words, each position's rank
    by so many words: equal ranks mean equal words. Only suffixes not yet told apart are sorted
    again, so the rounds follow the longest repeated passage.
    """
    n = len(first)
    order, ranks, rank, length = np.arange(n), [], np.zeros(n, np.int64), 0
    slots, key = np.arange(n), first
    while len(slots):
        positions = order[slots]
        if length:
            then = positions + length
            inside = then < ends[positions]
            key = rank[positions] * (n + 1) + np.where(inside, rank[np.where(inside, then, 0)] + 1, 0)
        by = np.argsort(key, kind="stable")
        key, positions = key[by], positions[by]
        order[slots] = positions
        new = np.append(True, key[1:] != key[:-1])
        rank = rank.copy()
        rank[positions] = slots[np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))]
        ranks.append(rank.astype(np.int32) if n < 2**31 else rank)
        slots = slots[~(new & np.append(new[1:], True))]
        length = max(1, 2 * length)
    return order, ranks


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the suffix array that begin alike: both positions and the words they share."""
    alike = ranks[0][order[:-1]] == ranks[0][order[1:]] if len(order) else np.zeros(0, bool)
    a, b = order[:-1][alike], order[1:][alike]
    shared = np.zeros(len(a), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = np.maximum(x, y) < len(order)
        same = inside & (ranks[level][np.where(inside, x, 0)] == ranks[level][np.where(inside, y, 0)])
        shared[same] += 1 << level
    return a, b, shared


def repeated_words(words: list[list[str]], passage: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """For each text: words in repeated passages of at least ``passage`` words, and the longest passage."""
    counts = np.fromiter(map(len, words), np.int64, len(words))
    total, text = int(counts.sum()), np.repeat(np.arange(len(words)), counts)
    hashes = np.fromiter(map(hash, chain.from_iterable(words)), np.int64, total)
    own = hashes + text * np.int64(0x5851F42D4C957F2D)  # so that no word is the same in two texts
    a, b, shared = common_prefixes(*suffix_array(own, np.repeat(np.cumsum(counts), counts)))
    long = shared >= passage
    starts, lengths = np.concatenate([a[long], b[long]]), np.tile(shared[long], 2)
    edges = np.bincount(starts, minlength=total + 1) - np.bincount(starts + lengths, minlength=total + 1)
    covered = np.bincount(text[np.cumsum(edges)[:total] > 0], minlength=len(words))
    longest = np.zeros(len(words), np.int64)
    np.maximum.at(longest, text[a[long]], shared[long])
    return covered, longest


def _measured(texts: list[str]) -> dict[str, np.ndarray]:
    words = [_WORDS.findall(t) for t in texts]
    lines = [[x for x in t.split("\n") if x.strip(" \t\n\v\f\r")] for t in texts]
    covered, longest = repeated_words(words)
    whole = [
        [len(w) for w in words], [sum(map(len, w)) for w in words], [sum(map(t.count, _SYMBOLS)) for t in texts],
        [len(x) - len(set(x)) for x in lines], covered, longest,
    ]
    return {name: np.array(x, np.int64) for name, x in zip(_COLUMNS, whole, strict=True)}


def _verdicts(m: dict[str, np.ndarray], max_repeated: int, max_longest: int) -> tuple[np.ndarray, np.ndarray]:
    failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])
    repetitive = (100 * m["n_repeat_words"] > max_repeated * m["n_words"]) | (100 * m["longest_repeat"] > max_longest * m["n_words"])
    return failed, ~failed & ~repetitive


def repetition_report(docs: DataFrame, max_repeated: int = MAX_REPEATED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n_words,
    word_chars, n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    passages of ``PASSAGE`` words or more that occur twice, overlaps included), longest_repeat,
    base_failed (too short, or over ``MAX_REPEATED`` percent repeated) and kept.

    Null, empty and blank texts have no words and fail. Rows are judged one by one, so
    repeated rows and null ids come out as they are, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                m = _measured(texts)
                failed, kept = _verdicts(m, max_repeated, max_longest)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)[first : first + len(texts)], **m, "base_failed": failed, "kept": kept})

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in _COLUMNS) + ", base_failed boolean, kept boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def without_repetitive(docs: DataFrame, max_repeated: int = MAX_REPEATED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """``docs`` without the documents that the rules reject; rows and columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [_verdicts(_measured(t), max_repeated, max_longest)[1] for _, t in text_chunks(batch.column("row").field("text").to_pylist())]
            yield batch.filter(pa.array(np.concatenate(kept) if kept else []))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.mapInArrow(run, rows.schema).select("row.*")
