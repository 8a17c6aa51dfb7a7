"""Packing and the token store against the tokenizer's own ids."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, docs_df
from tokenizers import Tokenizer

from fundlens.llm.packing import pack
from fundlens.llm.token_store import PerfectHash, TokenStore
from fundlens.llm.tokens import tokenizer_file

PATH = tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    return ODD_TEXTS + real


def ids_of(texts, end):
    t = Tokenizer.from_file(PATH)
    return [[*e.ids, end] for e in t.encode_batch([x or "" for x in texts], add_special_tokens=False)]


def test_pieces_hold_every_id_once(spark, docs):
    expected = ids_of(docs, 0)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs_df(spark, docs).repartition(5), PATH).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 and r.doc_tokens == len(expected[r.doc_id])
    for i, ids in enumerate(expected):
        at = 0
        for start, part in sorted(pieces[i]):
            assert start == at and part == ids[start : start + len(part)]
            at += len(part)
        assert at == len(ids)
    for laid in sequences.values():
        at = 0
        for offset, n in sorted(laid):
            assert offset == at
            at += n
        assert at <= 1024
    assert 1 - sum(map(len, expected)) / (1024 * len(sequences)) < 0.03


def test_store_returns_ids_by_key(spark, docs):
    expected = ids_of(docs, 2)
    store = TokenStore.write(docs_df(spark, docs).repartition(4), PATH)
    got = {r.doc_id: r for r in store.read(spark.range(len(docs) + 50).withColumnRenamed("id", "doc_id")).collect()}
    assert sorted(got) == list(range(len(docs)))
    start = 0
    for i, ids in enumerate(expected):
        assert got[i].start == start and zlib.crc32(got[i].ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_and_null_keys(spark):
    rows = [(None, "no id"), (7, "one"), (7, "one"), (7, "two words"), (1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "'x' as shard")
    store = TokenStore.write(docs, PATH)
    keys = spark.createDataFrame([(None, 0), (7, 0), (7, 1), (7, 2), (7, 3), (1, 0), (2, 0)], "doc_id long, copy long")
    assert sorted((r.doc_id or 0, r.copy) for r in store.read(keys).collect()) == [(0, 0), (1, 0), (7, 0), (7, 1), (7, 2)]
    assert sum(r.length for r in pack(docs, PATH).collect()) == sum(len(i) for i in ids_of([t for _, t in rows], 0))


def test_empty_table(spark):
    docs = docs_df(spark, [])
    assert pack(docs, PATH).count() == 0
    store = TokenStore.write(docs, PATH)
    assert store.read(spark.range(3).withColumnRenamed("id", "doc_id")).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 30_000)).astype(np.uint64)
    function = PerfectHash.from_bytes(PerfectHash.build(a, b).to_bytes())
    assert np.array_equal(np.sort(function.slots(a, b)), np.arange(len(a)))
