"""Syncmer fingerprints and the web archive."""

import hashlib

import numpy as np
from corpus_rows import ODD_TEXTS, docs_df

from fundlens.llm import syncmers
from fundlens.llm.web_archive import WebArchive


def test_each_document_meets_the_next(spark, data_dir):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    got = {r.doc_id: r for r in syncmers.fingerprints(docs_df(spark, texts).repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        t, following = t or "", texts[i - 1] or ""
        third = len(t) // 3
        edited = t[: len(t) - third] + following[:third]
        assert got[i].n_chars == len(t) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == syncmers.written(syncmers.anchors(t)) and got[i].edited_fingerprint == syncmers.written(syncmers.anchors(edited))
        assert got[i].near_next == syncmers.likeness(syncmers.anchors(t), syncmers.anchors(following))
        assert got[i].near_edited == syncmers.likeness(syncmers.anchors(t), syncmers.anchors(edited))
    plain = [got[i].near_edited for i, t in enumerate(texts) if len(t or "") > 1000 and len(set(t.split())) > len(t) / 12]
    assert len(plain) > 20 and 0.6 < np.median(plain) < 0.75 and min(plain) > 0.4


def test_anchors_depend_on_their_own_characters_alone():
    rng = np.random.default_rng(4)
    text = "".join(rng.choice(list("abcdefgh "), 3000))
    whole, moved = syncmers.anchors(text), syncmers.anchors("Another start. " + text)
    assert np.array_equal(moved[-len(whole) :], whole)
    assert syncmers.likeness(whole, whole) == 1 and syncmers.likeness(whole, whole[:0]) == 0
    assert len(whole) >= len(text) // (syncmers.K - syncmers.S + 1) - 1


def test_odd_ids(spark):
    rows = [(None, "a"), (3, "b" * 40), (3, "b" * 40), (3, "c" * 40), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as guest", "2 as `range`")
    assert syncmers.fingerprints(docs).count() == 5
    assert syncmers.fingerprints(docs_df(spark, [])).count() == 0
    assert syncmers.fingerprints(docs_df(spark, ["only one document here, with some words"])).first().near_next == 1


def test_archive_gives_back_every_page(spark, data_dir):
    page = "<html>" + "long enough to share " * 9
    odd = [(1, "http://a.example/x", page), (2, "http://a.example/x", page), (3, None, None), (3, None, None), (None, "http://b.example\n/y z", page), (5, "no url", "short"), (6, "//C.Example:80?q", "short")]
    pages = spark.createDataFrame(odd, "page_id long, url string, html string").selectExpr("*", "'x' as digest", "1 as first")
    got = WebArchive.write(pages).read(pages).collect()
    rows = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in got)
    n = len(page)
    assert rows == [(0, n, "revisit", 1), (1, n, "response", None), (2, n, "revisit", 1), (3, 0, "response", None), (3, 0, "response", None), (5, 5, "response", None), (6, 5, "response", None)]

    real = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    archive = WebArchive.write(real)
    html = {r.page_id: (r.html or "").encode() for r in real.collect()}
    first = {}
    for i in sorted(html):
        first.setdefault(html[i], i)
    got = archive.read(real).collect()
    assert sorted(r.page_id for r in got) == sorted(html)
    for r in got:
        shared = len(html[r.page_id]) >= 100 and first[html[r.page_id]] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha256(html[r.page_id]).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first[html[r.page_id]]) if shared else ("response", None))
        assert r.payload == (None if shared else html[r.page_id])
    unknown = spark.createDataFrame([(10**9, "http://nowhere.example/")], "page_id long, url string")
    assert archive.read(unknown).count() == 0
    assert WebArchive.write(pages.limit(0)).read(pages).count() == 0
