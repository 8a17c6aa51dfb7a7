"""The filter audit against a run of every order, one document at a time."""

import re
from collections import Counter
from itertools import permutations

import pytest
from corpus_rows import ODD_TEXTS, docs_df

from fundlens.llm import filter_audit as filter_audit_module
from fundlens.llm.filter_audit import filter_audit, sparse_rows, term_matrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def audit_by_hand(docs, labels):
    """docs: (doc_id, text, lang); labels: {doc_id: (quality, toxic)}; counts by (part, order, step)."""
    firsts, fails = {}, []
    for i, text, _ in docs:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))
    for i, text, _ in docs:
        text = text or ""
        words = WORD.findall(text)
        fails.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": i is not None and i > firsts[text],
        })
    out, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in docs}:
        rows = [(f, labels.get(i, (0, 0))) for (i, _, lang), f in zip(docs, fails) if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, x in enumerate(order, 1):
                removed = [r for r in left if r[0][x]]
                left = [r for r in left if not r[0][x]]
                failing = [r for r in rows if r[0][x]]
                shapley[part, x] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), len(failing) - len(removed), sum(sum(f.values()) == 1 for f, _ in failing),
                    sum(q == 1 for _, (q, _) in removed), sum(t == 1 for _, (_, t) in removed), x,
                ]
    return {k: (*v[:-1], shapley[k[0], v[-1]]) for k, v in out.items()}


def _compare(docs, labels):
    rows = [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    known = {r.doc_id: (r.quality, r.toxic) for r in labels.collect() if r.doc_id is not None}
    got = filter_audit(docs, labels)
    assert got.columns == ["part", "filter_order", "step", *COLUMNS]
    got = got.collect()
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS) for r in got} == audit_by_hand(rows, known)
    assert len(got) == 600 * len({x or "" for _, _, x in rows})


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_sample_documents(spark, data_dir, sample):
    _compare(spark.read.parquet(f"{data_dir}/{sample}/documents.parquet"), spark.read.parquet(f"{data_dir}/{sample}/labels.parquet"))


def test_odd_rows(spark):
    """Rows made up for the test: missing ids and languages, repeated rows, copies across languages."""
    long = " ".join(f"w{i}" for i in range(250))
    more = [(7, long, None), (7, long, None), (9, long, "fr"), (None, long, "fr"), (None, None, None), (12, long.upper(), "x" * 99), (13, long + " $", "en")]
    docs = docs_df(spark, ODD_TEXTS).select("doc_id", "text", "lang").unionByName(spark.createDataFrame(more, "doc_id long, text string, lang string"))
    labels = spark.createDataFrame([(7, 1, None), (9, 1, 1), (12, None, 1), (99, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    _compare(docs.selectExpr("*", "1 as part", "2 as fails", "3 as good"), labels)
    assert filter_audit(docs.limit(0), labels).collect() == []


def test_words_have_one_number_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit_module, "PART_WORDS", 2)
    texts = ["a b b", "b c c c b", "", "a c c c"]
    docs = docs_df(spark, texts).selectExpr("doc_id", "lang as part", "text").repartition(4, "doc_id")
    shards = term_matrix(docs).toArrow()
    seen = {}
    for i in range(shards.num_rows):
        shard = {c: shards.column(c)[i] for c in shards.column_names}
        starts, terms, counts = sparse_rows(shard)
        for row, doc in enumerate(shard["doc_id"].as_py()):
            entries = slice(starts[row], starts[row + 1])
            seen[doc] = dict(zip(terms[entries].tolist(), counts[entries].tolist(), strict=True))
    (b,) = [t for t, n in seen[0].items() if n == 2]
    (c,) = [t for t, n in seen[1].items() if n == 3]
    (a,) = set(seen[0]) - {b}
    assert seen == {0: {a: 1, b: 2}, 1: {b: 2, c: 3}, 2: {}, 3: {a: 1, c: 3}}
