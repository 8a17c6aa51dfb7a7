"""Operators that treat documents one by one, against plain versions."""

import re
import time
from collections import Counter

import numpy as np
import pytest
from corpus_rows import ODD_TEXTS, docs_df
from tokenizers import Tokenizer

from fundlens.llm import licenses, personal_data, repetition
from fundlens.llm import domain_scores as scoring
from fundlens.llm.domain_scores import domain_scores
from fundlens.llm.merge_automaton import encoded
from fundlens.llm.tokens import tokenizer_file

WORD = re.compile("[^ \t\n\x0b\x0c\r]+")


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    return ODD_TEXTS + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit(spark)


def test_ids_and_decoded_text_equal_the_library(spark, texts):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in encoded(docs_df(spark, texts), path).collect()}
    for i, t in enumerate(texts):
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].decoded == library.decode(ids, skip_special_tokens=False)


def repetition_by_hand(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    longest = 0
    for n in range(8, len(words)):
        if max(Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1)).values()) < 2:
            break
        longest = n
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), longest


def test_repetition_measures(spark, texts):
    short = [t for t in texts if len(t or "") < 6000] + ["a b c d e f g h i " * 5, "x " * 40, "a\nb\n\na\n \n \nb"]
    for r in repetition.repetition_report(docs_df(spark, short)).collect():
        hand = repetition_by_hand(short[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat) == hand
        assert r.base_failed == (hand[0] < 20 or 100 * hand[4] > 30 * hand[0])
        assert r.kept == (not r.base_failed and 100 * hand[5] <= 12 * hand[0])
    # One passage of 14 % of the words comes twice: too little for the rule on the whole, too much for one passage.
    twice = docs_df(spark, [" ".join(str(i if i < 86 else i - 50) for i in range(100))])
    assert [(r.base_failed, r.kept, r.longest_repeat) for r in repetition.repetition_report(twice).collect()] == [(False, False, 14)]
    docs = docs_df(spark, short).withColumnRenamed("lang", "kept")
    report = {r.doc_id for r in repetition.repetition_report(docs).filter("kept").collect()}
    left = repetition.without_repetitive(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == report


def patterns_by_hand(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 12 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def test_usual_forms_of_personal_data(texts):
    rng = np.random.default_rng(2)
    noise = ["".join(rng.choice(list("a@.1250 +-("), 60)) for _ in range(3000)]
    for t in [t for t in texts if t and len(t) < 4000] + noise:
        assert personal_data.pattern_spans(t) == patterns_by_hand(t)


def test_unusual_forms_of_personal_data(spark, model):
    held = [(model.score(x) >= model.thresholds[x[0]], y) for y, x in personal_data.training_rows(20_000, seed=100)]
    found = sum(a for a, _ in held)
    right = sum(a and y == 1 for a, y in held)
    assert right / found > 0.95 and right / sum(y for _, y in held) > 0.8
    # Made-up people and numbers.
    text = "Please phone (758) 555-1449 or mail ann [at] example [dot] com, a@b.org. Built 2024-10-05 12:30, order 123456789012."
    docs = spark.createDataFrame([(1, text), (None, None), (2, "")], "doc_id long, text string").selectExpr("*", "1 as spans")
    rows = {r.doc_id: r for r in personal_data.personal_data(docs, model).collect()}
    assert rows[1].base == f"email:{text.index('a@b')}:{text.index('a@b') + 7}" and rows[None].spans == rows[2].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs, model).collect()}
    assert clean[1] == "Please phone <PHONE> or mail <EMAIL>, <EMAIL>. Built 2024-10-05 12:30, order 123456789012." and clean[None] is None


@pytest.mark.parametrize(
    ("text", "found"),
    [
        # Made-up numbers side by side, in sentences that the training rows don't use.
        ("Paid with 7536784127813050 4845168114407329 last week.", ["7536784127813050", "4845168114407329"]),
        ("My card is 4111 1111 1111 1111 12/26, thank you.", ["4111 1111 1111 1111"]),
        ("He left +1 (826) 555-4081 190.137.223.204 in the log.", ["+1 (826) 555-4081", "190.137.223.204"]),
        ("Cards: 5555555555554444 378282246310005 6011111111111117.", ["5555555555554444", "378282246310005", "6011111111111117"]),
        ("Lap times 12.5 13.1 12.9 14.0, on 2024-10-05 12:30:11 and 2024-10-06.", []),
    ],
)
def test_numbers_in_a_row(model, text, found):
    base, spans = personal_data.all_spans(text, model)
    assert [text[a:b] for a, _, b in spans] == found and set(base) <= set(spans)


def test_long_logs_take_time_in_proportion(model):
    """A made-up log: twice the lines may take at most about twice the time."""
    lines = [f"2024-10-05 12:{i % 60:02}:11 10.0.{i % 256}.{i // 256} GET /page{i}" for i in range(16_000)]
    took = []
    for n in (4_000, 16_000):
        start = time.process_time()
        assert len(personal_data.all_spans("\n".join(lines[:n]), model)[1]) == n
        took.append(time.process_time() - start)
    assert took[1] < 8 * took[0]


def test_scores_tell_held_out_documents_apart(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    good = labels.filter("quality = 1 and doc_id % 2 = 0").selectExpr("doc_id", "'x' as text")
    held = domain_scores(docs, good).join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("n_tokens > 0").collect()
    one, zero = ([r.score for r in held if r.quality == q] for q in (1, 0))
    assert np.mean([[a < b for a in one] for b in zero]) > 0.8
    odd = domain_scores(docs_df(spark, ["a b", None, " ", "a b"]), spark.createDataFrame([(0,), (0,), (None,)], "doc_id long")).collect()
    assert [r.n_tokens for r in sorted(odd, key=lambda r: r.doc_id)] == [2, 0, 0, 2] and odd[1].score is None


def losses_by_hand(texts, target):
    """Target and background loss of each text, from counts of the words and pairs in all other texts of each model."""
    words = [(t or "").lower().split() for t in texts]
    grams = [Counter([*w, *zip(w, w[1:], strict=False)]) for w in words]
    vocabulary = len({x for w in words for x in w})

    def loss(i, members):
        others = [j for j in members if j != i]
        n, size = sum((grams[j] for j in others), Counter()), sum(len(words[j]) for j in others)
        share = size / sum(len(w) for j, w in enumerate(words) if j != i)
        weight, alone = 5 * share, [(n[w] + share) / (size + share * vocabulary) for w in words[i]]
        after = [(n[u, w] + weight * p) / (n[u] + weight) for u, w, p in zip(words[i], words[i][1:], alone[1:], strict=False)]
        return -np.log([alone[0], *after]).mean()

    background = [i for i in range(len(texts)) if i not in target]
    return [(loss(i, target), loss(i, background)) if w else (None, None) for i, w in enumerate(words)]


@pytest.mark.parametrize("fan", [scoring.FAN, 3])
def test_losses_follow_the_counts_of_real_words_and_pairs(spark, monkeypatch, fan):
    monkeypatch.setattr(scoring, "CHUNK", 2000)  # so that n-grams meet from many chunks
    monkeypatch.setattr(scoring, "FAN", fan)  # and over one level or several
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in rng.zipf(1.3, 60) % 5000) for _ in range(60)] + ["A b\tc", "", None, "b"]
    target = [i for i in range(len(texts)) if i % 3 == 0]
    got = domain_scores(docs_df(spark, texts), spark.createDataFrame([(i,) for i in target], "doc_id long"), smoothing=5).collect()
    expected = losses_by_hand(texts, target)
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    for r in got:
        assert (r.target_loss, r.background_loss) == (pytest.approx(expected[r.doc_id]) if r.n_tokens else (None, None))


def test_messages_grow_with_the_corpus():
    for chunks in (1, 2, 63, 64, 65, 4000, 300_000):
        levels = scoring.Levels(chunks, 64)
        assert levels.fan <= 64 and chunks <= levels.fan**levels.count and 64 ** (levels.count - 1) < max(chunks, 2)


def test_license_notices(spark):
    filler = "some words that say nothing of note at all, again and again "
    mit = licenses.NOTICES["MIT"][2]
    texts = [
        filler * 20 + "Licensed under the Apache License, Version 2.0." + filler, "Released under the MIT License.", filler * 9 + mit.upper() + " " + filler,
        mit.replace("any person", "each one"), " ".join(mit.split()[:12]), "This work is licensed", None, "",
    ]
    got = {r.doc_id: [x.license for x in r.licenses] for r in licenses.license_notices(docs_df(spark, texts)).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["MIT"], 2: ["MIT"], 3: ["MIT"] if containment(mit, texts[3]) >= 0.8 else [], 4: [], 5: [], 6: [], 7: []}


def test_each_known_license_is_found_and_no_other(spark):
    cases = [(name, f"Some words before. {notice}. And some after it.") for name, notices in licenses.NOTICES.items() for notice in notices]
    cases += [("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
              ("GPL-3.0", "licensed under the GNU General Public License, version 3"), ("LGPL-2.1", "the GNU Lesser General Public License v2.1")]
    rows = {r.doc_id: [x.license for x in r.licenses] for r in licenses.license_notices(docs_df(spark, [t for _, t in cases])).collect()}
    assert [(t, rows[i]) for i, (n, t) in enumerate(cases) if rows[i] != [n]] == []


def test_short_texts_are_found_whatever_their_neighbours(spark):
    notice = "Released under the MIT License"
    texts = [x for n in range(12) for x in (" ".join("abcdefghijklmnopq"[: 4 + n]), notice, "one two three four five")]
    rows = licenses.license_notices(docs_df(spark, texts).coalesce(1)).collect()
    assert {r.doc_id for r in rows if r.licenses} == {i for i, t in enumerate(texts) if t == notice}


def containment(template, text):
    grams = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (re.findall(r"\w+", t.lower()) for t in (template, text))]
    return len(grams[0] & grams[1]) / len(grams[0])


def test_empty_tables(spark, model):
    docs = docs_df(spark, [])
    path = tokenizer_file("word_bpe_49k.json")
    for out in (encoded(docs, path), repetition.repetition_report(docs), repetition.without_repetitive(docs), personal_data.personal_data(docs, model),
                personal_data.redacted(docs, model), licenses.license_notices(docs), domain_scores(docs, docs)):
        assert out.count() == 0


