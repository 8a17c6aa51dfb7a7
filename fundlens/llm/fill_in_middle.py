"""Fill-in-the-middle training texts: documents cut in three and put in another order.

A model learns to fill gaps from texts whose middle part comes last, behind marks that say what
each part is. Texts are cut only between tokens (a word with the white space before it). One match
of the regex library captures every token of a text at once: its capture ends count the tokens and
hold all places where a cut may fall.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.arrow import record_batches, text_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Out of a hundred documents, how many are cut, and how many of those start with their suffix.
CUT, SUFFIX_FIRST = 50, 80

_TOKEN = r"[ \t-\r]*+[^ \t-\r]++|[ \t-\r]++"
_ALL_TOKENS = regex.compile(f"({_TOKEN})*+")
#: The library keeps every capture in memory up to a limit of over two million; longer texts take several matches.
_AT_ONCE = 1_000_000
_MANY_TOKENS = regex.compile(f"({_TOKEN}){{1,{_AT_ONCE}}}+")

_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def token_ends(text: str) -> list[int]:
    """Where each token of the text ends."""
    if len(text) <= _AT_ONCE:
        return _ALL_TOKENS.fullmatch(text).ends(1)
    ends = [0]
    while ends[-1] < len(text):
        ends += _MANY_TOKENS.match(text, ends[-1]).ends(1)
    return ends[1:]


def _draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, draws: list[int], cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, int | None, int | None, str]:
    """One text's number of tokens, form, characters of prefix and middle, and output."""
    ends = token_ends(text)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= cut:
        return len(ends), "plain", None, None, text
    cuts = [0, *ends]
    a, b = sorted(cuts[d % len(cuts)] for d in draws[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < suffix_first:
        return len(ends), "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, cut: int = CUT, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Every document as a training text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, n (tokens),
    form (``plain``, ``psm``: prefix, suffix, middle, or ``spm``: suffix, prefix, middle),
    prefix_chars and middle_chars (NULL if plain) and output. Which documents are cut, and where,
    follows from the seed and the id, so every run gives the same texts.

    Null and empty texts give an empty plain output; a text that holds one of the marks stays
    plain, since it could not be put back. Rows are treated one by one: repeated rows come out
    alike, rows without an id share one draw, and an empty table gives no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, texts in text_chunks(batch.column(1).to_pylist()):
                rows = ((i, *rearranged(t, _draws(i, seed), cut, suffix_first)) for i, t in zip(ids[first:], texts, strict=False))
                yield from record_batches(rows, _SCHEMA)

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from.

    Cut texts hold none of the marks, so the first of each kind is the one that was put there.
    """

    def parts(first: str, second: str, order: str) -> Column:
        return F.regexp_replace(output, f"(?s)^{first}(.*?){second}(.*?){MIDDLE}(.*)$", order)

    return F.when(form == "psm", parts(PREFIX, SUFFIX, "$1$3$2")).when(form == "spm", parts(SUFFIX, PREFIX, "$2$3$1")).otherwise(output)
