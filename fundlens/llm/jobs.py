"""The corpus jobs over a folder of tables: one function ``(spark, folder)`` for each.

``folder`` holds ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html) and
``labels`` (doc_id, quality, toxic) as ``<name>.parquet``. Tokenizer files are taken from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import domain_scores, fill_in_middle, filter_audit, licenses, merge_automaton, packing, personal_data, repetition, simhash, syncmers
from fundlens.llm.positional_index import PositionalIndex
from fundlens.llm.token_store import TokenStore
from fundlens.llm.tokens import tokenizer_file
from fundlens.llm.web_archive import WebArchive

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places by kind, and the spans of all finds."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    return syncmers.fingerprints(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to a web archive and read back through its index."""
    pages = _table(spark, folder, "pages")
    return WebArchive.write(pages).read(pages).drop("payload")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition measures, and whether it passes the quality rules."""
    return repetition.repetition_report(_table(spark, folder, "documents"))


def quality_domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by how much it reads like those labelled as good."""
    good = _table(spark, folder, "labels").filter("quality = 1")
    return domain_scores.domain_scores(_table(spark, folder, "documents"), good)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences whose notices stand in each document."""
    return licenses.license_notices(_table(spark, folder, "documents"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids by the merge automaton, and its decoded text, as digests."""
    found = merge_automaton.encoded(_table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items that it repeats passages of, and how much of it they fill."""
    found = PositionalIndex.write(_table(spark, folder, "documents")).passages(_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("similar").cast("long").alias("n_similar"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit.filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and the text restored from it, as digests."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    back = fill_in_middle.restored(made["output"], made["form"])
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, one row per piece."""
    pieces = packing.pack(_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids, written to a token store and read back by key."""
    docs = _table(spark, folder, "documents")
    store = TokenStore.write(docs, tokenizer_file(BYTE_TOKENIZER))
    rows = docs.groupBy("doc_id").count()
    keys = rows.select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))
    return store.read(keys).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
