"""Fill-in-the-middle texts against a plain walk over the tokens."""

import hashlib
import re

from corpus_rows import ODD_TEXTS, docs_df

from fundlens.llm import fill_in_middle as fim

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, text):
    """(tokens, form, prefix, middle, output) from the tokens as a list."""
    text = text or ""
    tokens = TOKEN.findall(text)
    h = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if text == "" or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    p, m, s = ("".join(x) for x in (tokens[:a], tokens[a:b], tokens[b:]))
    if h4 % 100 < 80:
        return len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_every_text_is_cut_and_restored(spark, data_dir):
    sample = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    marks = ["a <P> b c", "<S", "S> <", "<M>", "x<P", "$1 \\1 <<S S>> M> <", "\n a\r\n\n"]
    texts = (ODD_TEXTS + marks) * 6 + sample
    docs = docs_df(spark, texts).withColumnRenamed("lang", "form").withColumnRenamed("source", "output")
    out = fim.fill_in_middle(docs)
    rows = out.withColumn("back", fim.restored(out["output"], out["form"])).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == by_hand(r.doc_id, texts[r.doc_id])
        assert r.back == (texts[r.doc_id] or "")


def test_parameters_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c")], "doc_id long, text string")
    all_cut = fim.fill_in_middle(docs, seed=1, cut=100, suffix_first=0).collect()
    assert {r.form for r in all_cut} == {"psm"} and len({r.output for r in all_cut if r.doc_id is None}) == 1
    assert {r.form for r in fim.fill_in_middle(docs, cut=0).collect()} == {"plain"}
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_texts_beyond_one_match():
    text = "ab c\n" * 900_000 + " "
    assert fim.token_ends(text) == [m.end() for m in TOKEN.finditer(text)]
