-- Per-ticker period measures over `selected` (daily metrics already filtered to the period),
-- stated with plain aggregates and a self-join for the first and last selected rows.
WITH bounds AS (
    SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM selected GROUP BY ticker
),
ends AS (
    SELECT b.*, f.tri_total_return AS tri_first, l.tri_total_return AS tri_last,
           date_diff('day', b.first_date, b.last_date) AS days
    FROM bounds b
    JOIN selected f ON f.ticker = b.ticker AND f.trade_date = b.first_date
    JOIN selected l ON l.ticker = b.ticker AND l.trade_date = b.last_date
),
peaks AS (
    SELECT s.ticker,
           s.adjusted_close / max(s.adjusted_close) OVER (PARTITION BY s.ticker ORDER BY s.trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS dd,
           max(s.adjusted_close) OVER (PARTITION BY s.ticker ORDER BY s.trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM selected s
),
risk AS (
    SELECT s.ticker,
           count(s.daily_return) FILTER (WHERE s.trade_date > b.first_date) AS n_returns,
           stddev_pop(s.daily_return) FILTER (WHERE s.trade_date > b.first_date) AS sd,
           max(s.tri_total_return) AS card_total_return,
           count(s.dividend_yield_12m) AS n_days,
           avg(s.dividend_yield_12m) AS dividend_yield
    FROM selected s JOIN bounds b USING (ticker)
    GROUP BY s.ticker
),
dd AS (
    SELECT ticker, min(CASE WHEN peak <> 0 THEN dd END) AS max_drawdown FROM peaks GROUP BY ticker
),
measures AS (
    SELECT e.ticker, e.first_date, e.last_date, CAST(e.days AS INTEGER) AS days,
           r.card_total_return,
           CASE WHEN r.card_total_return IS NULL THEN NULL WHEN e.days = 0 THEN 0.0
                ELSE pow(1 + r.card_total_return, 365.0 / e.days) - 1 END AS card_cagr,
           CASE WHEN 1 + e.tri_first = 0 THEN NULL ELSE (1 + e.tri_last) / (1 + e.tri_first) - 1 END AS total_return,
           d.max_drawdown, r.n_returns, r.sd * sqrt(252) AS volatility, r.n_days, r.dividend_yield
    FROM ends e JOIN risk r USING (ticker) JOIN dd d USING (ticker)
),
growth AS (
    SELECT *, CASE WHEN total_return IS NULL THEN NULL WHEN days = 0 THEN 0.0
                   ELSE pow(1 + total_return, 365.0 / days) - 1 END AS cagr
    FROM measures
)
SELECT *, CASE WHEN volatility <> 0 THEN cagr / volatility END AS sharpe FROM growth
