import datetime as dt

import pytest

from fundlens import schemas
from fundlens.operators import reports as Rp
from helpers import approx, d, dividends_df


def metrics_rows(spark, rows):
    """rows: (ticker, date, tri_total_return, adjusted_close, daily_return, dividend_yield_12m)."""
    data = []
    for t, day, tri, p, r, y in rows:
        data.append((t, d(day), float(p), float(r) if r is not None else None, None, None, tri, None, None,
                     None, None, None, y))
    fields = ", ".join(
        f"{c} {'string' if c == 'ticker' else 'date' if c == 'trade_date' else 'decimal(16,6)' if c == 'dividend_12m' else 'double'}"
        for c in schemas.METRIC_COLUMNS
    )
    return spark.createDataFrame(data, fields)


@pytest.fixture
def cards(spark):
    return metrics_rows(spark, [
        ("A", "2021-01-01", 0.0, 100, 0.0, None),
        ("A", "2022-01-01", 0.2, 120, 0.2, 0.01),
        ("A", "2023-01-01", 0.1, 110, -0.0833333333, 0.03),
    ])


@pytest.mark.parametrize("start,r1,r2,r5,r6", [
    ("2021-01-01", 0.2, 0.09544512, 0.1, 0.04880885),
    ("2022-01-01", 0.2, 0.2, -0.08333333, -0.08333333),
    ("2023-01-01", 0.1, 0.0, 0.0, 0.0),
])
def test_cards_against_period_definitions(cards, start, r1, r2, r5, r6):
    sel = Rp.filter_tickers_dates(cards, date_from=d(start))
    m = {r.ticker: r for r in Rp.period_measures(sel).collect()}["A"]
    assert approx(m.card_total_return, r1) and approx(m.card_cagr, r2)
    assert approx(m.total_return, r5) and approx(m.cagr, r6)
    assert Rp.card_total_return(sel).collect()[0].value == pytest.approx(r1)


def test_period_risk_measures(cards):
    m = Rp.period_measures(cards).collect()[0]
    assert m.n_returns == 2
    assert approx(m.volatility, 0.1416666667 * (252 ** 0.5), 1e-6)
    assert approx(m.max_drawdown, 110 / 120 - 1)
    assert m.n_days == 2 and approx(m.dividend_yield, 0.02)
    assert approx(m.sharpe, m.cagr / m.volatility)
    one = Rp.period_measures(Rp.filter_tickers_dates(cards, date_from=d("2023-01-01"))).collect()[0]
    assert one.n_returns == 0 and one.volatility is None and one.sharpe is None and one.max_drawdown == 0.0


def test_curves(spark):
    m = metrics_rows(spark, [
        ("A", "2024-01-02", 0.1, 100, 0.0, None),
        ("A", "2024-01-31", 0.05, 100, 0.0, None),
        ("A", "2024-02-01", None, 100, 0.0, None),
        ("A", "2024-02-29", None, 100, 0.0, None),
    ])
    monthly = {r.month: r.value for r in Rp.monthly_return_curve(m).collect()}
    assert monthly == {dt.date(2024, 1, 1): 0.1, dt.date(2024, 2, 1): None}
    ends = {r.month: (r.last_date, r.value) for r in Rp.month_end_return_curve(m).collect()}
    assert ends[dt.date(2024, 1, 1)] == (dt.date(2024, 1, 31), 0.05)
    assert ends[dt.date(2024, 2, 1)] == (dt.date(2024, 2, 29), None)


def test_ticker_filter_is_canonical(cards):
    assert Rp.filter_tickers_dates(cards, tickers=[" a "]).count() == 3
    assert Rp.filter_tickers_dates(cards, tickers=["B"]).count() == 0


def funds_df(spark, rows):
    return spark.createDataFrame(
        [(t, f"Fund {t}", c, size, idx, None, "Issuer") for t, c, size, idx in rows], schemas.FUNDS
    )


def test_dividend_calendar_collapses_copies_and_spaces_payments(spark):
    dv = dividends_df(spark, [("A", "2024-01-15", 0.5), ("A", "2024-01-15", 0.5), ("A", "2024-07-15", 0.6),
                              ("B", "2024-03-01", None)])
    rows = {(r.ticker, r.ex_date.isoformat()): r for r in Rp.dividend_calendar(dv).collect()}
    assert set(rows) == {("A", "2024-01-15"), ("A", "2024-07-15"), ("B", "2024-03-01")}
    assert rows[("A", "2024-01-15")].days_since_previous is None
    assert rows[("A", "2024-07-15")].days_since_previous == 182
    assert rows[("A", "2024-07-15")].days_to_payment == 0 and rows[("B", "2024-03-01")].cash_dividend is None
