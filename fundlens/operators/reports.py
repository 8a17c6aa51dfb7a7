"""Reports over a selected period: dashboard cards, curves and period measures.

Metrics are always computed over each ticker's whole history first and only then filtered
(``filter_tickers_dates``), so since-inception values such as ``total_return`` and ``mdd`` on a
selected row equal their unfiltered values. The daily metrics arrive hash-partitioned by
ticker, so the per-ticker aggregates and windows below add no shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params
from fundlens.functions import canonical_ticker
from fundlens.operators.universe import fund_labels

_ROOT = math.sqrt(params.TRADING_DAYS)

# Months between payments that funds use, the days of a month, and the newest gaps that are looked at.
PAYOUT_MONTHS = (1, 2, 3, 4, 6, 12)
DAYS_PER_MONTH = 30.4375
RECENT_GAPS = 4


def filter_tickers_dates(
    metrics: DataFrame,
    tickers: Iterable[str] | None = None,
    date_from: dt.date = params.DATE_FROM,
    date_to: dt.date = params.DATE_TO,
) -> DataFrame:
    """Rows of the chosen tickers (compared canonically) within ``[date_from, date_to]``."""
    out = metrics.filter(F.col("trade_date").between(F.lit(date_from), F.lit(date_to)))
    if tickers is not None:
        wanted = sorted({t.strip().upper() for t in tickers})
        out = out.filter(canonical_ticker(F.col("ticker")).isin(wanted))
    return out


def _annualise(total: Column, days: Column) -> Column:
    """``(1 + total) ^ (365 / days) - 1``; 0 when days is 0; NULL when total is NULL."""
    return F.when(total.isNull(), F.lit(None).cast("double")).when(days == 0, F.lit(0.0)).otherwise(
        F.pow(F.lit(1.0) + total, F.lit(float(params.DAYS_PER_YEAR)) / days) - F.lit(1.0)
    )


def period_measures(selected: DataFrame) -> DataFrame:
    """Every per-ticker period measure of the selected rows, in one aggregation.

    Columns: ticker, first_date, last_date, days, card_total_return, card_cagr, total_return,
    cagr, max_drawdown, n_returns, volatility, sharpe, n_days, dividend_yield.
    """
    w = Window.partitionBy("ticker").orderBy("trade_date")
    running_peak = F.max("adjusted_close").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_date = F.min("trade_date").over(Window.partitionBy("ticker"))
    rows = selected.select(
        "ticker",
        "trade_date",
        "tri_total_return",
        "dividend_yield_12m",
        F.when(running_peak != 0, F.col("adjusted_close") / running_peak - 1.0).alias("period_drawdown"),
        F.when(F.col("trade_date") > first_date, F.col("daily_return")).alias("period_return"),
    )
    agg = rows.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max("tri_total_return").alias("card_total_return"),
        F.min_by("tri_total_return", "trade_date").alias("tri_first"),
        F.max_by("tri_total_return", "trade_date").alias("tri_last"),
        F.min("period_drawdown").alias("max_drawdown"),
        F.count("period_return").alias("n_returns"),
        F.stddev_pop("period_return").alias("sd"),
        F.count("dividend_yield_12m").alias("n_days"),
        F.avg("dividend_yield_12m").alias("dividend_yield"),
    )
    days = F.datediff("last_date", "first_date")
    total = F.try_divide(F.lit(1.0) + F.col("tri_last"), F.lit(1.0) + F.col("tri_first")) - F.lit(1.0)
    out = agg.select(
        "ticker",
        "first_date",
        "last_date",
        days.alias("days"),
        "card_total_return",
        _annualise(F.col("card_total_return"), days).alias("card_cagr"),
        total.alias("total_return"),
        _annualise(total, days).alias("cagr"),
        "max_drawdown",
        "n_returns",
        (F.col("sd") * _ROOT).alias("volatility"),
        "n_days",
        "dividend_yield",
    )
    sharpe = F.when(F.col("volatility") != 0, F.try_divide(F.col("cagr"), F.col("volatility")))
    return out.withColumn("sharpe", sharpe)


def card_total_return(selected: DataFrame) -> DataFrame:
    return selected.groupBy("ticker").agg(F.max("tri_total_return").alias("value"))


def card_cagr(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", "days", F.col("card_cagr").alias("value"))


def monthly_return_curve(selected: DataFrame) -> DataFrame:
    """Highest since-inception total return of each ticker in each calendar month."""
    return selected.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.max("tri_total_return").alias("value")
    )


def month_end_return_curve(selected: DataFrame) -> DataFrame:
    """Total return index on each month's last selected trading day."""
    return selected.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.max("trade_date").alias("last_date"),
        F.max_by("tri_total_return", "trade_date").alias("value"),
    )


def period_total_return(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", "first_date", "last_date", F.col("total_return").alias("value"))


def period_cagr(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", "days", F.col("cagr").alias("value"))


def period_max_drawdown(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", F.col("max_drawdown").alias("value"))


def period_volatility(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", "n_returns", F.col("volatility").alias("value"))


def period_sharpe(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", F.col("sharpe").alias("value"))


def average_dividend_yield(selected: DataFrame) -> DataFrame:
    return period_measures(selected).select("ticker", "n_days", F.col("dividend_yield").alias("value"))


def fund_period_scorecard(selected: DataFrame, funds: DataFrame) -> DataFrame:
    """One row per selected ticker with its name, category and every period measure."""
    measures = period_measures(selected)
    labelled = measures.join(fund_labels(funds), measures["ticker"] == F.col("fund_ticker"), "left")
    return labelled.select(
        "ticker", "name", "category", "card_total_return", "total_return", "cagr", "max_drawdown",
        "volatility", "sharpe", "dividend_yield",
    )


def category_comparison(selected: DataFrame, funds: DataFrame) -> DataFrame:
    """Categories side by side: the equal-weight mean of each period measure over their funds."""
    measures = period_measures(selected)
    labelled = measures.join(fund_labels(funds), measures["ticker"] == F.col("fund_ticker"), "inner")
    labelled = labelled.filter(F.col("category").isNotNull())
    return labelled.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_funds"),
        F.avg("total_return").alias("total_return"),
        F.avg("cagr").alias("cagr"),
        F.avg("max_drawdown").alias("max_drawdown"),
        F.avg("volatility").alias("volatility"),
        F.avg("sharpe").alias("sharpe"),
        F.avg("dividend_yield").alias("dividend_yield"),
    )


def dividend_calendar(dividends: DataFrame) -> DataFrame:
    """Each ticker's payment history: one row per stored dividend key, in ex-date order.

    ``days_to_payment`` counts calendar days from the ex-date to the payable date;
    ``days_since_previous`` counts them from the ticker's previous ex-date (NULL for its first
    payment). Stored copies of a key collapse to one row (map-side, before the shuffle); the
    window runs per ticker over one row per payment.
    """
    events = dividends.select("ticker", "ex_date", "record_date", "payable_date", "cash_dividend").distinct()
    by_ex = Window.partitionBy("ticker").orderBy("ex_date")
    return events.select(
        "ticker",
        "ex_date",
        "record_date",
        "payable_date",
        "cash_dividend",
        F.datediff("payable_date", "ex_date").alias("days_to_payment"),
        F.datediff("ex_date", F.lag("ex_date").over(by_ex)).alias("days_since_previous"),
    )


def dividend_rhythm(dividends: DataFrame, as_of: dt.date = params.DIVIDENDS_AS_OF) -> DataFrame:
    """How often each ticker pays, when its next ex-date is due and how many days that is overdue.

    The median of the latest four gaps between ex-dates gives the interval: the number of months
    among ``PAYOUT_MONTHS`` that comes nearest to it, so a few shifted dates don't matter. A ticker
    with a single payment has no interval yet. Payments of nothing don't count.
    """
    paid = dividends.filter((F.col("cash_dividend") > 0) & (F.col("ex_date") <= F.lit(as_of))).select("ticker", "ex_date")
    by_date, newest_first = (Window.partitionBy("ticker").orderBy(F.col("ex_date").asc() if up else F.col("ex_date").desc()) for up in (True, False))
    gap = F.datediff("ex_date", F.lag("ex_date").over(by_date))
    paid = paid.select("ticker", "ex_date", gap.alias("gap"), F.row_number().over(newest_first).alias("age"))
    tickers = paid.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_payments"), F.max("ex_date").alias("last_ex_date"), F.median(F.when(F.col("age") <= RECENT_GAPS, F.col("gap"))).alias("gap")
    )
    distances = [F.struct(F.abs(F.col("gap") - F.lit(m * DAYS_PER_MONTH)).alias("off"), F.lit(m).alias("months")) for m in PAYOUT_MONTHS]
    tickers = tickers.withColumn("interval_months", F.when(F.col("gap").isNotNull(), F.array_min(F.array(*distances))["months"]))
    tickers = tickers.withColumn("next_ex_date", F.add_months("last_ex_date", F.col("interval_months")))
    overdue = F.when(F.col("next_ex_date").isNotNull(), F.greatest(F.datediff(F.lit(as_of), "next_ex_date"), F.lit(0)))
    return tickers.select("ticker", "n_payments", "last_ex_date", "interval_months", "next_ex_date", overdue.alias("days_overdue"))
