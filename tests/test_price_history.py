"""Price versions and the resumed backfill against plain-Python walks over the landed replies."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from fundlens.functions import canonical_ticker
from fundlens.operators import cleaning, months, versions
from fundlens.sources import responses as R
from fundlens.sources.tables import read_named
from helpers import at, responses_df
from pyspark.sql import functions as F

VALUES = versions.VALUES


def _bar(day, close):
    return [day, "1,000", "5,000", "1", "2", "1", str(close), "0", "7"]


def test_versions_of_corrected_rows(spark):
    # Made-up replies: a correction, its return, a tie in fetch time and a reply without the date.
    def reply(fetched, *bars, landed=None, month="2024-01-01", ticker="A"):
        return (ticker, month, at(fetched), True, {"data": list(bars)}, at(landed or fetched))

    replies = responses_df(spark, [
        reply("2024-01-05", _bar("113/01/02", 10)),
        reply("2024-01-06", _bar("113/01/02", 10), _bar("113/01/03", 5)),
        reply("2024-01-07", _bar("113/01/02", 11), ticker=" a "),
        reply("2024-01-08", _bar("113/01/03", 5)),
        reply("2024-01-09", _bar("113/01/02", 12), _bar("113/01/02", 10), month="2024-02-01"),
        reply("2024-01-10", _bar("113/01/02", 13), landed="2024-01-12"),
        reply("2024-01-10", _bar("113/01/02", 10), landed="2024-01-11"),
        ("A", "2024-01-01", at("2024-01-13"), True, json.dumps({"data": [_bar("113/01/02", 99)]})[:-1], at("2024-01-13")),
    ])
    got = sorted((r.trade_date.day, r.version, r.known_from.day, r.known_to and r.known_to.day, float(r.close))
                 for r in versions.price_versions(replies.unionByName(replies)).collect())
    assert got == [(2, 1, 5, 7, 10.0), (2, 2, 7, 9, 11.0), (2, 3, 9, 10, 10.0), (2, 4, 10, None, 13.0), (3, 1, 6, None, 5.0)]


@pytest.mark.parametrize("most_sent", [versions.MOST_SENT, 0])
def test_replies_of_one_moment_are_ordered_by_body(spark, monkeypatch, most_sent):
    # Made-up replies that share fetch and landing time: the greater body counts, whatever its values.
    monkeypatch.setattr(versions, "MOST_SENT", most_sent)
    day = at("2024-01-05")
    bodies = [{"data": [_bar("113/01/02", close)]} for close in (30, 4, 200)]
    replies = [("A", "2024-01-01", day, True, b, day) for b in bodies] + [("B", "2024-01-01", day, True, bodies[0], day)] * 2
    got = {(r.ticker, r.version, float(r.close)) for r in versions.price_versions(responses_df(spark, replies)).collect()}
    assert got == {("A", 1, 4.0), ("B", 1, 30.0)}


def test_rows_move_once_and_bodies_never(spark, capsys):
    replies = responses_df(spark, [("A", "2024-01-01", at("2024-01-05"), True, {"data": [_bar("113/01/02", 10)]}, at("2024-01-05"))])
    found = versions.price_versions(replies)
    capsys.readouterr()
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "body#" not in plan.split("Exchange ")[0]


def test_versions_of_sample(spark, data_dir):
    replies = read_named(spark, f"{data_dir}/odd", "price_responses")
    with_body = R.landed_rows(R.distinct_replies(replies), 9, ["ticker", "fetched_at", "body"])
    rows = cleaning.type_price_rows(with_body, ["ticker", "fetched_at", "body", "landed_at", "pos"]).collect()
    seen = defaultdict(dict)
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.landed_at, r.body.encode(), r.pos)):
        seen[r.ticker, r.trade_date][r.fetched_at] = tuple(r[v] for v in VALUES)
    want = set()
    for key, states in seen.items():
        changes = [(t, v) for i, (t, v) in enumerate(states.items()) if i == 0 or v != list(states.values())[i - 1]]
        ends = [t for t, _ in changes[1:]] + [None]
        want |= {(*key, i + 1, t, end, *v) for i, ((t, v), end) in enumerate(zip(changes, ends))}
    got = versions.price_versions(replies).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want


def test_resumed_backfill(spark):
    funds = spark.createDataFrame([(" a",)], "ticker string")
    empty = {"stat": "no data"}
    replies = [
        ("A", "2024-01-01", at("2024-01-31"), True, empty, at("2024-02-02")),
        ("A", "2024-02-01", at("2024-03-01", 0), True, empty, at("2024-03-01")),
        ("a ", "2024-03-01", at("2024-04-02"), False, None, at("2024-04-02")),
        ("A", "2024-03-01", at("2024-04-03"), True, "<html>", at("2024-04-03")),
        ("B", "2024-04-01", at("2024-06-03"), True, empty, at("2024-06-03")),
    ]
    span = {"start": dt.date(2024, 1, 1), "as_of": dt.date(2024, 4, 9)}
    df = responses_df(spark, replies + replies[:1])
    got = [tuple(r) for r in months.resume_backfill_plan(funds, df, **span).orderBy("month").collect()]
    assert got == [
        ("A", dt.date(2024, 1, 1), "20240101", "partial", 1),
        ("A", dt.date(2024, 3, 1), "20240301", "failed", 2),
        ("A", dt.date(2024, 4, 1), "20240401", "never", 0),
    ]
    fetched = [("A", f"2024-0{m}-01", at("2024-05-01"), True, empty, at("2024-05-01")) for m in (1, 3, 4)]
    assert months.resume_backfill_plan(funds, responses_df(spark, replies + fetched), **span).isEmpty()


def test_resumed_backfill_of_sample(spark, data_dir):
    funds = read_named(spark, f"{data_dir}/odd", "funds")
    replies = read_named(spark, f"{data_dir}/odd", "price_responses")
    judged = replies.distinct().select(canonical_ticker(F.col("ticker")), "month", "fetched_at", R.is_usable(F.col("ok"), F.col("body")))
    tries = defaultdict(list)
    for ticker, month, fetched, usable in judged.collect():
        tries[ticker, month].append((fetched.date(), usable))
    want = set()
    for ticker, month, request in months.backfill_plan(funds).collect():
        over = (month + dt.timedelta(days=31)).replace(day=1)
        fetched = [day for day, usable in tries[ticker, month] if usable]
        if not any(day >= over for day in fetched):
            n = len(tries[ticker, month])
            want.add((ticker, month, request, "partial" if fetched else "failed" if n else "never", n))
    assert {tuple(r) for r in months.resume_backfill_plan(funds, replies).collect()} == want
