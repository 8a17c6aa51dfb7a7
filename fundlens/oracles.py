"""Independent DuckDB statements of what jobs return, used to cross-check the Spark jobs.

``TABLE_SQL`` reads the tables as views named after them (``prices``, ``dividends``, ``funds``).
``REPORT_SQL`` states the reports over a further view ``m``, the daily metric series. Only jobs
whose result SQL can state plainly have an entry.
"""

from __future__ import annotations

from importlib.resources import files

from fundlens import params


def _read(name: str) -> str:
    return (files("fundlens.operators") / f"{name}.sql").read_text()


PERIOD_MEASURES_SQL = _read("period_measures")

_SELECTED = (
    f"SELECT * FROM m WHERE trade_date BETWEEN DATE '{params.DATE_FROM.isoformat()}' "
    f"AND DATE '{params.DATE_TO.isoformat()}'"
)
_CATEGORY = "lower(trim(category))"
_FUND_TICKER = "upper(trim(ticker))"
_REPORTING = (
    "ticker, trade_date, adjusted_close, daily_return, tri_total_return, vol_252, sharpe_252d, drawdown, mdd, "
    "dividend_12m, dividend_yield_12m"
)


def over_series(select: str, views: str = "") -> str:
    """``select`` over ``m``, the full daily metric series, and any further ``views`` on it."""
    return f"WITH {views}\n{select}" if views else select


def over_selection(select: str) -> str:
    """``select`` over ``selected`` (the default period) and ``pm`` (its period measures)."""
    return (
        f"WITH selected AS ({_SELECTED}), pm AS ({PERIOD_MEASURES_SQL}\n)\n{select}"
    )


def _fund_labels() -> str:
    return f"SELECT {_FUND_TICKER} AS fund_ticker, name, {_CATEGORY} AS category FROM funds"


REPORT_SQL: dict[str, str] = {
    "metrics_projection": over_series(f"SELECT {_REPORTING} FROM m"),
    "filter_tickers_dates": over_selection("SELECT ticker, trade_date, tri_total_return, drawdown FROM selected"),
    "attach_category": over_series(
        f"SELECT m.ticker, m.trade_date, f.name, f.category FROM m LEFT JOIN ({_fund_labels()}) f "
        "ON f.fund_ticker = m.ticker"
    ),
    "card_total_return": over_selection("SELECT ticker, card_total_return AS value FROM pm"),
    "card_cagr": over_selection("SELECT ticker, days, card_cagr AS value FROM pm"),
    "monthly_return_curve": over_selection(
        "SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, max(tri_total_return) AS value "
        "FROM selected GROUP BY ALL"
    ),
    "month_end_return_curve": over_selection(
        "SELECT s.ticker, CAST(date_trunc('month', s.trade_date) AS DATE) AS month, s.trade_date AS last_date, "
        "s.tri_total_return AS value FROM selected s JOIN (SELECT ticker, max(trade_date) AS d FROM selected "
        "GROUP BY ticker, date_trunc('month', trade_date)) e ON e.ticker = s.ticker AND e.d = s.trade_date"
    ),
    "period_total_return": over_selection("SELECT ticker, first_date, last_date, total_return AS value FROM pm"),
    "period_cagr": over_selection("SELECT ticker, days, cagr AS value FROM pm"),
    "period_max_drawdown": over_selection("SELECT ticker, max_drawdown AS value FROM pm"),
    "period_volatility": over_selection("SELECT ticker, n_returns, volatility AS value FROM pm"),
    "period_sharpe": over_selection("SELECT ticker, sharpe AS value FROM pm"),
    "average_dividend_yield": over_selection("SELECT ticker, n_days, dividend_yield AS value FROM pm"),
    "category_comparison": over_selection(
        "SELECT f.category, count(*) AS n_funds, avg(total_return) AS total_return, avg(cagr) AS cagr, "
        "avg(max_drawdown) AS max_drawdown, avg(volatility) AS volatility, avg(sharpe) AS sharpe, "
        f"avg(dividend_yield) AS dividend_yield FROM pm JOIN ({_fund_labels()}) f ON f.fund_ticker = pm.ticker "
        "WHERE f.category IS NOT NULL GROUP BY f.category"
    ),
    "fund_period_scorecard": over_selection(
        "SELECT pm.ticker, f.name, f.category, card_total_return, total_return, cagr, max_drawdown, volatility, "
        f"sharpe, dividend_yield FROM pm LEFT JOIN ({_fund_labels()}) f ON f.fund_ticker = pm.ticker"
    ),
    "drawdown_episodes": over_series(
        "SELECT e.ticker, e.peak_date, p.adjusted_close AS peak_close, t.trough_date, "
        "q.adjusted_close AS trough_close, e.depth, n.peak_date AS recovery_date, "
        "CAST(t.trough_date - e.peak_date AS INTEGER) AS days_to_trough, "
        "CAST(n.peak_date - e.peak_date AS INTEGER) AS days_to_recovery, e.underwater_rows "
        "FROM episodes e "
        "JOIN (SELECT s.ticker, s.episode, min(s.trade_date) AS trough_date FROM numbered s "
        "JOIN episodes x ON s.ticker = x.ticker AND s.episode = x.episode AND s.drawdown = x.depth "
        "GROUP BY s.ticker, s.episode) t ON t.ticker = e.ticker AND t.episode = e.episode "
        "JOIN numbered p ON p.ticker = e.ticker AND p.trade_date = e.peak_date "
        "JOIN numbered q ON q.ticker = e.ticker AND q.trade_date = t.trough_date "
        "LEFT JOIN episodes n ON n.ticker = e.ticker AND n.episode = e.episode + 1 "
        "WHERE e.episode > 0 AND e.depth < 0",
        "numbered AS (SELECT ticker, trade_date, adjusted_close, drawdown, "
        "sum(CASE WHEN drawdown = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY trade_date "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM m), "
        "episodes AS (SELECT ticker, episode, min(trade_date) AS peak_date, min(drawdown) AS depth, "
        "count(*) FILTER (WHERE drawdown < 0) AS underwater_rows FROM numbered GROUP BY ticker, episode)",
    ),
}

TABLE_SQL: dict[str, str] = {
    "dividend_calendar": (
        "SELECT ticker, ex_date, record_date, payable_date, cash_dividend, "
        "CAST(payable_date - ex_date AS INTEGER) AS days_to_payment, "
        "CAST(ex_date - lag(ex_date) OVER (PARTITION BY ticker ORDER BY ex_date) AS INTEGER) AS days_since_previous "
        "FROM (SELECT DISTINCT ticker, ex_date, record_date, payable_date, cash_dividend FROM dividends)"
    ),
    "daily_dividend_total": (
        "SELECT ticker, ex_date, sum(cash_dividend) AS cash, count(*) AS n_rows FROM dividends GROUP BY ticker, ex_date"
    ),
    "seed_adjusted_close": (
        "SELECT ticker, trade_date, close, coalesce(adjusted_close, CAST(close AS DECIMAL(16, 6))) AS adjusted_close "
        "FROM prices"
    ),
    "distinct_tickers": "SELECT DISTINCT ticker FROM prices",
    "last_trade_date": "SELECT ticker, max(trade_date) AS last_date, count(*) AS n_rows FROM prices GROUP BY ticker",
    "table_scan": (
        "SELECT 'prices' AS source, ticker, trade_date AS event_date, created_at, updated_at FROM prices "
        "UNION ALL SELECT 'dividends', ticker, ex_date, created_at, updated_at FROM dividends"
    ),
    "select_universe": (
        "WITH f AS (SELECT lower(trim(category)) AS category, ticker, fund_size, trim(tracked_index) AS tracked_index "
        "FROM funds WHERE fund_size IS NOT NULL AND category IS NOT NULL), "
        "k AS (SELECT *, CASE WHEN tracked_index IS NULL THEN 1 ELSE row_number() OVER (PARTITION BY category, "
        "tracked_index ORDER BY fund_size DESC, ticker) END AS r FROM f), "
        "ranked AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY fund_size DESC, ticker) "
        "AS INTEGER) AS rank, ticker, fund_size, tracked_index FROM k WHERE r = 1) "
        "SELECT * FROM ranked WHERE rank <= 5"
    ),
    "backfill_plan": (
        "WITH t AS (SELECT DISTINCT upper(trim(ticker)) AS ticker FROM funds), "
        "m AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2019-01-01', DATE '2027-01-02', INTERVAL 1 MONTH)) "
        "SELECT ticker, month, strftime(month, '%Y%m%d') AS request_date FROM t CROSS JOIN m"
    ),
}
