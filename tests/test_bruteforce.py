"""Spark jobs against plain-Python statements of the same rules, on the sample tables."""

import os
from collections import Counter
from decimal import Decimal

import pytest

import bruteforce as B
from fundlens.operators import cleaning, episodes, months
from fundlens.operators import metrics as M
from fundlens.sources import responses as R
from fundlens.sources.tables import read_named
from helpers import approx

SAMPLES = ["sf0.001", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _naive(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo is not None else v


def _py_rows(df):
    return [{k: _naive(v) for k, v in r.items()} for r in _rows(df)]


@pytest.fixture(scope="module", params=SAMPLES)
def tables(request, spark, data_dir):
    folder = os.path.join(data_dir, request.param)
    names = ("prices", "dividends", "price_responses", "dividend_responses")
    dfs = {t: read_named(spark, folder, t) for t in names}
    return dfs, {t: _py_rows(dfs[t]) for t in names}


def test_clean_prices(tables):
    dfs, py = tables
    cols = cleaning.PRICE_COLUMNS + ["fetched_at", "pos"]
    got = Counter(tuple(r[c] for c in cols) for r in _py_rows(cleaning.clean_prices(dfs["price_responses"])))
    want = Counter(tuple(r[c] for c in cols) for r in B.clean_prices(py["price_responses"]))
    assert got == want


def test_scan_and_cell_parsers(tables, spark):
    dfs, py = tables
    scan = _py_rows(R.price_response_scan(dfs["price_responses"]))
    want_scan = Counter()
    for r in B.distinct(py["price_responses"]):
        obj = B.usable(r)
        if obj is not None:
            for pos, cells in B.data_rows(obj, 9):
                want_scan[(B.canonical(r["ticker"]), r["month"], r["fetched_at"], pos, tuple(cells))] += 1
    assert Counter((r["ticker"], r["month"], r["fetched_at"], r["pos"], tuple(r["cells"])) for r in scan) == want_scan
    dates = {r["raw"]: (r["price_date"], r["dividend_date"]) for r in _rows(cleaning.normalize_date_columns(
        R.price_response_scan(dfs["price_responses"]), R.dividend_response_scan(dfs["dividend_responses"])))}
    for raw, (p, d) in dates.items():
        assert (p, d) == (B.parse_date(raw, "price"), B.parse_date(raw, "dividend")), raw
    numbers = _rows(cleaning.normalize_number_columns(R.price_response_scan(dfs["price_responses"])))
    for r in numbers:
        assert r["value"] == B.parse_number(r["raw"], 18, 4), r["raw"]
        assert r["count"] == B.parse_count(r["raw"]), r["raw"]


def test_month_status_cutoff_and_report(tables):
    dfs, py = tables
    status = B.month_status(py["price_responses"])
    latest = {(r["ticker"], r["month"]): r for r in _py_rows(months.latest_response_per_month(dfs["price_responses"]))}
    assert set(latest) == {k for k, v in status.items() if v[0] is not None}
    for k, r in latest.items():
        w, _, failed, n_rows = status[k]
        assert (r["fetched_at"], r["body"], r["n_failed"], r["n_rows"]) == (w["fetched_at"], w["body"], failed, n_rows)
    report = {(r["ticker"], r["month"]): (r["accepted"], r["failed"]) for r in _rows(months.ingest_report(dfs["price_responses"]))}
    assert report == {k: (v[1], v[2]) for k, v in status.items()}
    kept = {(r["ticker"], r["month"]): r["valid_rows"] for r in _rows(months.empty_month_cutoff(dfs["price_responses"]))}
    assert kept == B.cutoff(status)


def test_stale_prices(tables):
    dfs, py = tables
    newest = {}
    for (ticker, month), v in B.month_status(py["price_responses"]).items():
        if v[0] is not None and v[1] > 0:
            newest[ticker] = max(newest.get(ticker, month), month)
    last = {}
    for r in py["prices"]:
        t = B.canonical(r["ticker"])
        last[t] = max(last.get(t, r["trade_date"]), r["trade_date"])
    want = {}
    for t, m in newest.items():
        if t not in last:
            want[t] = (None, m, None)
        elif (m.year * 12 + m.month) - (last[t].year * 12 + last[t].month) > 0:
            want[t] = (last[t], m, (m.year * 12 + m.month) - (last[t].year * 12 + last[t].month))
    got = {r["ticker"]: (r["last_trade_date"], r["newest_landed_month"], r["months_behind"])
           for r in _rows(months.stale_prices(dfs["price_responses"], dfs["prices"]))}
    assert got == want


def test_latest_rows(tables):
    dfs, py = tables
    want = B.series_metrics(py["prices"], py["dividends"])
    last = {ticker: day for ticker, day in sorted(want)}
    got = {r.ticker: r for r in M.latest_snapshot(M.daily_metrics(dfs["prices"], dfs["dividends"])).collect()}
    assert {t: r.trade_date for t, r in got.items()} == last
    for t, day in last.items():
        assert all(approx(got[t][c], want[t, day][c], 1e-6) for c in ("total_return", "tri_total_return", "mdd", "vol_252"))


@pytest.mark.parametrize("adjust", [False, True])
def test_metrics(tables, adjust):
    dfs, py = tables
    want = B.series_metrics(py["prices"], py["dividends"], adjust_dividends=adjust)
    got = {(r["ticker"], r["trade_date"]): r for r in _rows(M.daily_metrics(dfs["prices"], dfs["dividends"], adjust_dividends=adjust))}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            g = got[k][c]
            if v is None or g is None:
                assert v is None and g is None, (k, c, g, v)
            else:
                assert abs(float(g) - v) <= 1e-6 * max(1.0, abs(v)), (k, c, g, v)


def test_drawdown_episodes(tables):
    dfs, py = tables
    want = B.drawdown_episodes(B.series_metrics(py["prices"], py["dividends"]))
    m = M.daily_metrics(dfs["prices"], dfs["dividends"])
    got = {(r["ticker"], r["peak_date"]): r for r in _rows(episodes.drawdown_episodes(m))}
    assert set(got) == set(want)
    for k, w in want.items():
        for c, v in w.items():
            g = got[k][c]
            if isinstance(v, float):
                assert abs(float(g) - v) <= 1e-6 * max(1.0, abs(v)), (k, c, g, v)
            else:
                assert g == v, (k, c, g, v)
