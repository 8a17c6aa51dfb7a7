"""Small document tables for the corpus operators."""

from __future__ import annotations

DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Odd rows, made up for the tests: nulls, empty and blank texts, repeats, unusual spaces and scripts.
ODD_TEXTS = [
    None, "", " ", "\n\n  \n", "word", "a  b \n c\n\n d", "don't  we'll it's; ' s", "½²x ²a, Ⅷ b", "日本語 の，テ",
    "Ünïcode naïve café. ÉCOLE!", "a\x1cb\x85c\xa0d", "a <|endoftext|>  b", "x" * 5000, "the cat sat on the mat. " * 300,
    "the cat sat on the mat. " * 300, "1.2.3.4 and 5", "tail ",
]


def docs_df(spark, texts, first=0):
    """A documents table of the given texts, with ids counted from ``first``."""
    rows = [(first + i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
