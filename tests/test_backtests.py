"""Backtests, indicators and dividend gaps against plain-Python walks day by day."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from fundlens import jobs
from fundlens.operators import backtests, episodes, indicators, reports
from fundlens.operators import metrics as M
from fundlens.sources.tables import read_named
from helpers import approx, d, dividends_df, prices_df, weekdays

FUNDS = "ticker string, name string, category string"


def _random_market(spark, seed=3):
    """Three funds with gaps, a late start and an early end."""
    rng, rows = random.Random(seed), []
    days = weekdays("2024-01-10", 90)
    for ticker, span in {"A": days, "B": days[15:], "C": days[:50]}.items():
        close = 100.0
        for day in span:
            close *= 1 + rng.uniform(-0.03, 0.03)
            if rng.random() > 0.15:
                rows.append((ticker, day, round(close, 3)))
    return prices_df(spark, rows), dividends_df(spark, [("A", days[20], 1.5), ("B", days[40], 2), ("A", "2024-03-02", 1)])


def _worths(prices, dividends):
    worths = defaultdict(dict)
    for r in M.metric_columns(prices, dividends, "tri_total_return").collect():
        worths[r.ticker][r.trade_date] = 1 + r.tri_total_return
    return worths


def _portfolio(worths):
    """Each holding valued by itself on every day: (day, funds held, value, drawdown)."""
    holdings, value, peak, month, out = {}, 1.0, 0.0, None, []
    last = {}
    for day in sorted({x for w in worths.values() for x in w}):
        for t in holdings:
            if day in worths[t]:
                holdings[t] *= worths[t][day] / last[t]
        last.update({t: w[day] for t, w in worths.items() if day in w})
        value = sum(holdings.values()) if holdings else 1.0
        if (day.year, day.month) != month:
            month = (day.year, day.month)
            traded = [t for t, w in worths.items() if day in w]
            holdings = {t: value / len(traded) for t in traded}
        peak = max(peak, value)
        out.append((day, len(holdings), value, value / peak - 1))
    return out


def test_category_portfolio(spark):
    prices, dividends = _random_market(spark)
    # Made-up fund list: odd spellings count, a fund without a category doesn't.
    funds = spark.createDataFrame([(" a", "x", "Bond "), ("B", "y", "bond"), ("C", "z", "bond"), ("D", "w", None)], FUNDS)
    selected = reports.filter_tickers_dates(M.daily_metrics(prices, dividends))
    got = sorted(tuple(r) for r in backtests.category_portfolios(selected, funds).collect())
    want = _portfolio(_worths(prices, dividends))
    assert [g[:3] for g in got] == [("bond", day, n) for day, n, _, _ in want]
    assert all(approx(g[3], w[2]) and approx(g[4], w[3]) for g, w in zip(got, want))


def test_portfolio_of_one_fund_has_its_return(spark):
    prices, dividends = _random_market(spark)
    funds = spark.createDataFrame([("A", "x", "solo")], FUNDS)
    selected = reports.filter_tickers_dates(M.daily_metrics(prices, dividends), date_from=dt.date(2024, 2, 1))
    worths = {day: w for day, w in _worths(prices, dividends)["A"].items() if day >= dt.date(2024, 2, 1)}
    got = {r.trade_date: r.value for r in backtests.category_portfolios(selected, funds).collect()}
    assert got.keys() == worths.keys()
    assert all(approx(got[day], worths[day] / worths[min(worths)]) for day in got)


def test_savings_plan(spark):
    prices, dividends = _random_market(spark)
    lone = prices_df(spark, [("L", "2024-02-05", 10)])
    selected = M.daily_metrics(prices.unionByName(lone), dividends)
    got = {r.ticker: r for r in backtests.savings_plans(selected, amount=100).collect()}
    for ticker, worths in _worths(prices, dividends).items():
        firsts = {(x.year, x.month): x for x in sorted(worths, reverse=True)}.values()
        last, row = max(worths), got[ticker]
        final = sum(100 * worths[last] / worths[x] for x in firsts)
        assert (row.last_date, row.n_payments, row.invested) == (last, len(firsts), 100 * len(firsts))
        assert approx(row.final_value, final) and approx(row.gain, final / row.invested - 1)
        grown = sum(100 * (1 + row.annual_return) ** ((last - x).days / 365) for x in firsts)
        assert approx(grown, final, 1e-6)
    assert got["L"].annual_return is None and approx(got["L"].gain, 0)
    other = {r.ticker: r for r in backtests.savings_plans(selected).collect()}
    assert all(approx(other[t].annual_return, got[t].annual_return) and approx(other[t].gain, got[t].gain) for t in got)


def _ema(values, n):
    out = [values[0]]
    for v in values[1:]:
        out.append(out[-1] + 2 / (n + 1) * (v - out[-1]))
    return out


def test_technical_indicators(spark):
    prices, dividends = _random_market(spark)
    flat = prices_df(spark, [("F", day, 50) for day in weekdays("2024-01-01", 20)])
    adjusted = M.adjusted_close(prices.unionByName(flat), dividends)
    series, got = defaultdict(list), defaultdict(list)
    for r in sorted(adjusted.collect(), key=lambda r: r.trade_date):
        series[r.ticker].append(r.adjusted_close)
    for r in sorted(indicators.technical_indicators(adjusted).collect(), key=lambda r: r.trade_date):
        got[r.ticker].append(r)
    for ticker, p in series.items():
        assert len(got[ticker]) == len(p)
        macd = [a - b for a, b in zip(_ema(p, 12), _ema(p, 26))]
        signal = _ema(macd, 9)
        gain = loss = 0.0
        for i, r in enumerate(got[ticker]):
            move = p[i] - p[i - 1] if i else 0.0
            up, down = max(move, 0), max(-move, 0)
            if i <= 14:
                gain, loss = gain + up / 14, loss + down / 14
            else:
                gain, loss = (13 * gain + up) / 14, (13 * loss + down) / 14
            assert approx(r.sma_20, sum(p[i - 19 : i + 1]) / 20 if i >= 19 else None)
            assert approx(r.sma_60, sum(p[i - 59 : i + 1]) / 60 if i >= 59 else None)
            assert approx(r.macd, macd[i]) and approx(r.macd_signal, signal[i])
            assert approx(r.rsi_14, 100 * gain / (gain + loss) if i >= 14 and gain + loss else None)


def test_dividend_gap_recovery(spark):
    days = weekdays("2024-01-01", 6)
    prices = prices_df(spark, [("A", day, c) for day, c in zip(days, [100, 98, 99, 100, 97, 98])])
    paid = [("A", days[0], 1), ("A", days[1], 2), ("A", days[4], 3), ("A", "2024-02-01", 1), ("A", days[2], 0), ("X", days[1], 1)]
    dividends = dividends_df(spark, paid)
    got = {(r[0], r[1]): tuple(r[3:]) for r in episodes.dividend_gap_recovery(M.adjusted_close(prices, dividends), dividends).collect()}
    assert got == {
        ("A", d(days[0])): (None, None, None),
        ("A", d(days[1])): (100.0, d(days[3]), 3),
        ("A", d(days[4])): (100.0, None, None),
        ("A", d("2024-02-01")): (98.0, None, None),
        ("X", d(days[1])): (None, None, None),
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_portfolios_and_gaps(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    keys = [(r.category, r.trade_date) for r in jobs.category_portfolio_backtest(spark, folder).collect()]
    assert keys and len(keys) == len(set(keys))
    paid = read_named(spark, folder, "dividends").filter("cash_dividend > 0").count()
    assert jobs.dividend_gap_recovery(spark, folder).count() == paid
