"""Benchmark passages against a scan of every window of every text."""

import random
import re

import pyarrow.parquet as pq
import pytest
from corpus_rows import ODD_TEXTS, docs_df

from fundlens.llm import positional_index
from fundlens.llm.positional_index import PositionalIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(texts, items, moved=0, width=10):
    """For each text: words, words hit, items found, and items found with words up to ``moved`` places off."""
    windows = [(i, w[s : s + width]) for i, t in items if (w := words_of(t)) for s in range(max(1, len(w) - width + 1))]
    out = []
    for words in map(words_of, texts):
        hit, found, similar = set(), set(), set()
        places = {}
        for at, word in enumerate(words):
            places.setdefault(word, []).append(at)
        for item, window in windows:
            if not all(w in places for w in window):
                continue
            for start in {p + off for p in places[window[0]] for off in range(-moved, moved + 1)}:
                if start >= 0 and words[start : start + len(window)] == window:
                    hit |= set(range(start, start + len(window)))
                    found.add(item)
                if all(any(abs(start + k - p) <= moved for p in places[w]) for k, w in enumerate(window)):
                    similar.add(item)
        out.append((len(words), len(hit), sorted(found - {None}), sorted(similar - found - {None})))
    return out


def compare(spark, texts, items, moved=2):
    bench = spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "1 as n_words")
    docs = docs_df(spark, texts).withColumnRenamed("lang", "items").withColumnRenamed("source", "shard")
    got = PositionalIndex.write(docs.repartition(3)).passages(bench, moved=moved)
    assert got.columns == ["doc_id", "n_words", "n_hit", "items", "similar"]
    rows = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.similar) for r in got.collect()}
    assert [rows[i] for i in range(len(texts))] == scan(texts, items, moved) and len(rows) == len(texts)
    return rows


@pytest.mark.parametrize("block_words", [positional_index.BLOCK_WORDS, 200])
def test_sample_documents(spark, data_dir, monkeypatch, block_words):
    monkeypatch.setattr(positional_index, "BLOCK_WORDS", block_words)
    texts = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").orderBy("doc_id").limit(300).collect()]
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet").collect()]
    pasted = [f"Before. {items[0][1].upper()} {items[1][1]}", " ".join(items[2][1].split()[3:12]), " ".join(items[3][1].split()[3:13])]
    rows = compare(spark, texts + pasted, items)
    assert any(r[1] for r in rows.values()) and rows[len(texts) + 1][1] == 0 and rows[len(texts) + 2][1] == 10


def test_random_words(spark):
    """Few different words, so that phrases overlap, repeat and nearly occur."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(150)]
    items = [(str(i), " ".join(rng.choices("abcd", k=rng.choice([1, 3, 5, 9, 10, 11, 14])))) for i in range(40)]
    compare(spark, texts, items, moved=1)
    compare(spark, texts, items, moved=0)


def test_odd_rows(spark):
    items = [("1", "the cat sat on the mat the cat sat on the mat"), ("1", "word"), (None, "tail"), ("2", None), ("3", " - "), ("4", "École"), ("5", "a.B,c|d")]
    rows = compare(spark, ODD_TEXTS + ["A b C d", "word é"], items)
    assert rows[4][2] == ["1"] and rows[16][1:3] == (1, [])
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in PositionalIndex.write(docs_df(spark, ODD_TEXTS)).passages(none).collect()} == {0}
    assert PositionalIndex.write(docs_df(spark, ["a"]).limit(0)).passages(none).collect() == []


def test_few_shards_are_held_at_a_time(spark):
    """A file of many shards is written and read in row groups of few."""
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, "1")  # each batch makes a shard
    try:
        index = PositionalIndex.write(docs_df(spark, ["one text"] * 40).coalesce(1))
    finally:
        spark.conf.set(batch_rows, before)
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in index.shards.inputFiles()]
    groups = [m.row_group(g).num_rows for m in files for g in range(m.num_row_groups)]
    assert sum(groups) == 40 and max(groups) <= positional_index.SHARDS_READ
