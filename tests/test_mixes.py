"""The calmest mixes: their figures computed anew, and the bound that no other mix can pass."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from fundlens import params
from fundlens.operators import metrics as M
from fundlens.operators import mixes
from fundlens.sources.store import TableStore
from fundlens.sources.tables import read_named
from helpers import dividends_df, prices_df, weekdays

FUNDS = "ticker string, name string, category string"


def candidate_returns(metrics, funds, date_from=params.DATE_FROM, date_to=params.DATE_TO):
    """{category: {ticker: returns on each of its days but the first}}, walked day by day."""
    worths, kinds, out = defaultdict(dict), defaultdict(set), {}
    for r in metrics.collect():
        worths[r.ticker][r.trade_date] = 1 + r.tri_total_return
    for r in funds.collect():
        if r.category is not None:
            kinds[r.category.strip().lower()].add(r.ticker.strip().upper())
    for category, tickers in kinds.items():
        members = {t: w for t, w in worths.items() if t.strip().upper() in tickers}
        days = sorted({x for w in members.values() for x in w if date_from <= x <= date_to})
        months = {(x.year, x.month) for x in days}
        found = {}
        for t, w in members.items():
            if months <= {(x.year, x.month) for x in w if date_from <= x <= date_to}:
                last = [next((w[x] for x in sorted(w, reverse=True) if x <= day), None) for day in days]
                found[t] = np.array([b / a - 1 if a else 0.0 for a, b in zip(last, last[1:])])
        if len(days) >= 3 and found:
            out[category] = found
    return out


def check(rows, want):
    got = defaultdict(dict)
    for r in rows:
        assert r.ticker not in got[r.category]
        got[r.category][r.ticker] = r
    assert {c: set(f) for c, f in got.items()} == {c: set(f) for c, f in want.items()}
    for category, returns in want.items():
        funds = sorted(returns)
        table = np.array([returns[t] for t in funds])
        weights = np.array([got[category][t].weight for t in funds])
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-9)
        mix = weights @ table
        assert all(got[category][t].volatility == pytest.approx(mix.std() * 252**0.5, rel=1e-9, abs=1e-12) for t in funds)
        # Any mix's deviation times this one's is at least their covariance, a mean of these.
        least = np.mean((table - table.mean(axis=1, keepdims=True)) * (mix - mix.mean()), axis=1).min()
        assert (mix.std() - max(0, least) / max(mix.std(), 1e-300)) * 252**0.5 <= max(1e-4 * mix.std() * 252**0.5, 1e-6)


@pytest.mark.parametrize(("folder", "group"), [("sf0.001", mixes.GROUP), ("sf0.001", 1), ("odd", 2)])
def test_no_mix_of_the_sample_is_calmer(spark, data_dir, scratch, folder, group):
    prices, dividends, funds = (read_named(spark, f"{data_dir}/{folder}", t) for t in ("prices", "dividends", "funds"))
    metrics = M.metric_columns(prices, dividends, "tri_total_return").cache()
    want = candidate_returns(metrics, funds)
    assert want
    check(mixes.lowest_risk_mixes(metrics, funds, TableStore(spark, scratch), group).collect(), want)


def test_made_up_funds(spark, scratch):
    """A late start, a pause, doubles, a fund that never moves, a lone fund, and a first row before the period."""
    days = weekdays("2024-01-29", 30)
    rng = np.random.default_rng(5)
    rows = [("A", "2024-01-02", 90)]
    for t in "ABCDE":
        closes = 100 * np.cumprod(1 + rng.normal(0, 0.01, 30))
        rows += [(t, day, round(c, 3)) for i, (day, c) in enumerate(zip(days, closes)) if not (t == "A" and i == 0) and not (t == "B" and i < 2) and not (t == "C" and 9 < i < 14)]
    rows += [("F", day, 2 * c) for t, day, c in rows if t == "D"] + [("G", day, 50) for day in days] + [("H", day, 50) for day in days[10:]]
    rows += [("I", days[0], 10), ("I", days[1], 11)]
    kinds = dict.fromkeys("ABCDF", "Stock ") | {"E": "lone", "G": "cash", "H": "cash", "I": "short"}
    funds = spark.createDataFrame([(t.lower(), t, k) for t, k in kinds.items()] + [("J", "J", None)], FUNDS)
    metrics = M.metric_columns(prices_df(spark, rows), dividends_df(spark, [("B", days[20], 1)]), "tri_total_return").cache()
    want = candidate_returns(metrics, funds, dt.date(2024, 1, 10))
    assert {c: set(f) for c, f in want.items()} == {"stock": set("ABCDF"), "lone": {"E"}, "cash": {"G"}}
    got = mixes.lowest_risk_mixes(metrics, funds, TableStore(spark, scratch), 2, date_from=dt.date(2024, 1, 10)).collect()
    check(got, want)
    assert {r.ticker: r.weight for r in got if r.category != "stock"} == {"E": 1, "G": 1}


def test_weights_of_many_columns():
    """More columns than rows, and columns that are mixes of others."""
    rng = np.random.default_rng(1)
    for rows, columns in ((300, 150), (60, 200), (5, 40), (2, 3)):
        table = rng.normal(0, 0.01, (rows, columns)) * rng.uniform(0.1, 3, columns) + rng.normal(0, 0.01, (rows, 1))
        table = np.hstack([table, (table[:, :1] + table[:, 1:2]) / 2, table[:, :2]])
        weights = mixes.calmest_weights(table)
        mix = table @ weights
        least = ((table - table.mean(axis=0)).T @ (mix - mix.mean()) / rows).min()
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert mix.std() - max(0, least) / max(mix.std(), 1e-300) <= 1e-5 * mix.std() + 1e-8
