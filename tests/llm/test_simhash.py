"""SimHash groups against a brute-force comparison of all pairs."""

import numpy as np
from corpus_rows import ODD_TEXTS, docs_df

from fundlens.llm import simhash
from fundlens.llm.components import smallest_members


def groups_by_hand(prints, reach=3):
    p = np.array(prints, np.uint64)
    near = np.bitwise_count(p[:, None] ^ p[None, :]) <= reach
    group = list(range(len(p)))
    changed = True
    while changed:
        new = [min(group[j] for j in np.flatnonzero(near[i])) for i in range(len(p))]
        changed, group = new != group, new
    return group


def plain_fingerprint(text):
    import re

    import xxhash

    words = re.findall("[^ \t\n\x0b\x0c\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, seed=42) for p in parts]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    texts = ODD_TEXTS + [r.text for r in rows.orderBy("doc_id").collect()]
    prints = [plain_fingerprint(t or "") for t in texts]
    expected = groups_by_hand(prints)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs_df(spark, texts).repartition(6)).collect()}
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == expected
    kept = simhash.one_of_each(docs_df(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(expected))
    assert all(r.text == texts[r.doc_id] for r in kept)


def test_tree_brings_near_fingerprints_together(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 100)
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 3000).astype(np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 3000)).astype(np.uint64), axis=0)
    dense = np.uint64(5) ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, prints ^ flips, dense]))
    tree = simhash.VantageTree(prints, len(prints), 3, leaf=100)
    assert tree.leaves > 8
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long")
    got = {r.node: r.group for r in smallest_members(simhash.fingerprint_links(table, 3)).collect()}
    by_hand = groups_by_hand(prints)
    names = [got.get(int(x), int(x)) for x in prints.view(np.int64)]
    assert len(set(zip(by_hand, names, strict=True))) == len(set(by_hand)) == len(set(names))


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(500, 700), (600, 700)]))
    got = {r.node: r.group for r in smallest_members(links).collect()}
    assert got == {**dict.fromkeys(range(201), 0), 500: 500, 600: 500, 700: 500}


def test_odd_rows(spark):
    assert simhash.near_duplicates(docs_df(spark, [])).count() == 0
    assert simhash.one_of_each(docs_df(spark, [])).count() == 0
    rows = [(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "quite another text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as print", "1 as row", "2 as `odd.name`")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(docs).collect()) == [(0, 0), (0, 4), (0, 4), (4, 4), (4, 4)]
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4]
