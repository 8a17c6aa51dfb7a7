"""Comparisons, holding periods, unusual days and missed sessions against plain-Python walks."""

import datetime as dt
import math
import os
import statistics
from collections import defaultdict

import numpy as np
import pytest
from fundlens.operators import anomalies, backtests, comparisons, reports
from fundlens.operators import metrics as M
from fundlens.sources.tables import read_named
from helpers import approx, d, dividends_df, prices_df, weekdays


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, spark, data_dir):
    """The metric series of a sample, and the same as {ticker: {date: row}}."""
    folder = os.path.join(data_dir, request.param)
    prices, dividends = (read_named(spark, folder, t) for t in ("prices", "dividends"))
    metrics = M.daily_metrics(prices, dividends).cache()
    series = defaultdict(dict)
    for r in metrics.orderBy("ticker", "trade_date").collect():
        series[r.ticker][r.trade_date] = r
    yield metrics, series, prices, dividends
    metrics.unpersist()


def same(got, want, tol=1e-9):
    """Equal keys, and equal values but for rounding."""
    assert got.keys() == want.keys()
    for k, w in want.items():
        for g, v in zip(got[k], w, strict=True):
            assert approx(g, v, tol) if isinstance(v, float) else g == v, (k, got[k], w)


def test_unusual_returns(sample):
    metrics, series, _, _ = sample
    want = {}
    for ticker, days in series.items():
        rows = list(days.values())
        for i in range(60, len(rows)):
            r, recent = rows[i].daily_return_tri, [x.daily_return_tri for x in rows[i - 60 : i] if x.daily_return_tri is not None]
            if r is None or not recent:
                continue
            typical = statistics.median(recent)
            spread = statistics.median(abs(x - typical) for x in recent)
            if abs(r - typical) > 6 * spread + 1e-9:
                want[ticker, rows[i].trade_date] = (r, typical, spread)
    got = {(r.ticker, r.trade_date): tuple(r)[2:] for r in anomalies.unusual_returns(metrics).collect()}
    assert want
    same(got, want)


def test_holding_periods(sample):
    metrics, series, _, _ = sample
    want = {}
    for ticker, days in series.items():
        for years in (1, 3, 5):
            gains = []
            for day, row in days.items():
                leap = day.month == 2 and day.day == 29
                due = day.replace(year=day.year + years, day=28 if leap and (day.year + years) % 4 else day.day)
                sale = next((r for x, r in days.items() if x >= due), None)
                if sale:
                    gains.append((1 + sale.tri_total_return) / (1 + row.tri_total_return) - 1)
            if gains:
                want[ticker, years] = (len(gains), min(gains), float(statistics.median(gains)), max(gains), sum(g < -1e-9 for g in gains) / len(gains))
    got = {(r.ticker, r.years): tuple(r)[2:] for r in backtests.holding_periods(metrics).collect()}
    assert want
    same(got, want)


def test_benchmark_comparison(sample):
    metrics, series, _, _ = sample
    market, want = series["0070"], {}
    for ticker, days in series.items():
        common = [x for x in days if x in market]
        if len(common) < 3:
            continue
        v, w = ([1 + s[x].tri_total_return for x in common] for s in (days, market))
        r, b = (np.array(s[1:]) / np.array(s[:-1]) - 1 for s in (v, w))
        years = (common[-1] - common[0]).days / 365
        up, down = b > 1e-9, b < -1e-9
        want[ticker] = (
            len(r), float(np.cov(r, b, ddof=0)[0, 1] / b.var()), float(np.corrcoef(r, b)[0, 1]) if r.std() else None, float((r - b).std() * math.sqrt(252)),
            (v[-1] / v[0]) ** (1 / years) - (w[-1] / w[0]) ** (1 / years), float(r[up].sum() / b[up].sum()), float(r[down].sum() / b[down].sum()),
        )
    got = {r.ticker: tuple(r)[1:] for r in comparisons.benchmark_comparison(reports.filter_tickers_dates(metrics)).collect()}
    assert approx(got["0070"][1], 1) and approx(got["0070"][3], 0)
    same(got, want, 1e-8)


def _similar(series, min_days, top=5):
    out = {}
    for a, days in series.items():
        found = []
        for b, others in series.items():
            both = [x for x in days if x in others and days[x].daily_return_tri is not None and others[x].daily_return_tri is not None]
            x, y = ([s[day].daily_return_tri for day in both] for s in (days, others))
            if a != b and len(both) >= max(min_days, 1) and len(set(x)) > 1 and len(set(y)) > 1:
                c = float(np.corrcoef(x, y)[0, 1])
                found.append((-round(c, 9), b, c, len(both)))
        out |= {(a, i): (b, c, n) for i, (_, b, c, n) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("block_funds", [comparisons.BLOCK_FUNDS, 4])
def test_similar_funds(sample, monkeypatch, block_funds):
    monkeypatch.setattr(comparisons, "BLOCK_FUNDS", block_funds)
    metrics, series, _, _ = sample
    got = {(r.ticker, r["rank"]): (r.similar_ticker, r.correlation, r.n_days) for r in comparisons.similar_funds(metrics, min_days=100).collect()}
    assert got
    same(got, _similar(series, 100))


def test_doubles_are_most_similar(spark):
    """A fund made up as the double of another, one that never moves, and one that moves only where no other trades."""
    days = weekdays("2024-01-01", 40)
    walk = [100 + (i * 7) % 11 for i in range(40)]
    rows = [(t, day, k * c) for t, k in (("A", 1), ("B", 2)) for day, c in zip(days, walk)]
    rows += [("C", day, 100 + (i * 5) % 13) for i, day in enumerate(days)] + [("F", day, 50) for day in days]
    rows += [("G", day, 50 + max(0, i - 25)) for i, day in enumerate(days[:26] + weekdays("2025-01-01", 9))]
    got = comparisons.similar_funds(M.daily_metrics(prices_df(spark, rows), dividends_df(spark, [])), min_days=20).collect()
    assert {r.ticker: r.similar_ticker for r in got if r["rank"] == 1} == {"A": "B", "B": "A", "C": "A"}
    assert all(approx(r.correlation, 1) for r in got if {r.ticker, r.similar_ticker} == {"A", "B"}) and len(got) == 6


def test_missed_sessions(sample):
    _, _, prices, _ = sample
    traded = defaultdict(set)
    for r in prices.filter("close is not null").collect():
        traded[r.ticker].add(r.trade_date)
    dates = sorted(set().union(*traded.values()))
    active = {x: sum(min(t) <= x <= max(t) for t in traded.values()) for x in dates}
    market = [x for x in dates if 2 * sum(x in t for t in traded.values()) >= active[x]]
    want = {}
    for ticker, mine in traded.items():
        run = []
        for x in [*(m for m in market if m > min(mine)), None]:
            if x is not None and x not in mine:
                run.append(x)
            elif run:
                want[ticker, run[0]] = (run[-1], len(run), min((t for t in mine if t > run[-1]), default=None))
                run = []
    got = {(r.ticker, r.first_missed): (r.last_missed, r.n_days, r.resumed_on) for r in anomalies.missed_sessions(prices).collect()}
    assert want and got == want


def test_trading_while_the_market_rests(spark):
    """Made-up dates: B starts and trades on days of its own, which neither break nor end its runs."""
    days = weekdays("2024-01-01", 8)
    rows = [(t, x, 1) for t in "ACDE" for x in days if (t, x) != ("A", days[7])]
    rows += [("B", x, 1) for x in ("2023-12-31", days[2], "2024-01-06", days[6])]
    got = {(r.ticker, str(r.first_missed)): (str(r.last_missed), r.n_days, str(r.resumed_on)) for r in anomalies.missed_sessions(prices_df(spark, rows)).collect()}
    assert got == {
        ("A", days[7]): (days[7], 1, "None"), ("B", days[0]): (days[1], 2, days[2]),
        ("B", days[3]): (days[5], 3, days[6]), ("B", days[7]): (days[7], 1, "None"),
    }


def test_dividend_rhythm(sample, spark):
    _, _, _, dividends = sample
    as_of, paid = dt.date(2026, 9, 30), defaultdict(list)
    for r in dividends.orderBy("ex_date").collect():
        if r.cash_dividend and r.cash_dividend > 0 and r.ex_date <= as_of:
            paid[r.ticker].append(r.ex_date)
    want = {}
    for ticker, days in paid.items():
        gaps = [(b - a).days for a, b in zip(days, days[1:])][-4:]
        months = min((1, 2, 3, 4, 6, 12), key=lambda m: abs(m * 30.4375 - statistics.median(gaps))) if gaps else None
        want[ticker] = (len(days), days[-1], months)
    got = {r.ticker: r for r in reports.dividend_rhythm(dividends).collect()}
    assert {t: (r.n_payments, r.last_ex_date, r.interval_months) for t, r in got.items()} == want
    made_up = dividends_df(spark, [("A", x, 1) for x in ("2025-11-30", "2026-02-27", "2026-05-31")] + [("B", "2026-01-01", 1), ("C", "2026-09-01", 1), ("C", "2026-08-01", 2), ("D", "2026-01-01", 0)])
    rows = {r.ticker: tuple(r)[3:] for r in reports.dividend_rhythm(made_up).collect()}
    assert rows == {"A": (3, d("2026-08-31"), 30), "B": (None, None, None), "C": (1, d("2026-10-01"), 0)}
