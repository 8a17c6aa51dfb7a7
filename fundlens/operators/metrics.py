"""Split adjustment and the daily return, risk and yield series of every ticker.

The series of a ticker is its stored price rows with a non-null close, in date order. All
metrics come from one plan:

1. Prices and dividends are stacked and hash-partitioned by ticker once.
2. They are grouped per ticker and calendar day, which reuses that partitioning: a day has
   its close (if any), whether a dividend row exists and the day's total cash.
3. Every window is ``PARTITION BY ticker ORDER BY day``, where ``day`` is the day number, so
   the plan sorts once. The trailing dividend sum uses RANGE frames over day numbers, so
   dividends on days without a price still count.
4. Days without a series row are dropped, and the row-based windows (lag, running sums,
   252-row statistics) run on the series alone. Long frames are put together from running
   totals or short frames, since Spark goes through a sliding frame anew for every row.

A ticker holds at most one row per calendar day, so the largest window partition is bounded
by the length of its history, not by the size of the market.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params, schemas


def _w():
    return Window.partitionBy("ticker").orderBy("day")


def _cum():
    return _w().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before():
    return _w().rowsBetween(Window.unboundedPreceding, -1)


def _trailing():
    return _w().rangeBetween(-params.TRAILING_DIVIDEND_DAYS, 0)


def _trailing_total(exact: str) -> Column:
    """The sum over ``_trailing`` of a decimal column; NULL when nothing in it has a value.

    It is the difference of two running totals, so a day costs the same however many days the
    frame holds. Decimals add up exactly; sums of doubles would keep the rounding of older days.
    """
    upto = _w().rangeBetween(Window.unboundedPreceding, Window.currentRow)
    older = _w().rangeBetween(Window.unboundedPreceding, -params.TRAILING_DIVIDEND_DAYS - 1)

    def before(total: Column) -> Column:
        return F.coalesce(F.when(F.col("day").isNotNull(), total.over(older)), F.lit(0))

    some = F.count(exact).over(upto) > before(F.count(exact))
    return F.when(some, F.sum(exact).over(upto) - before(F.sum(exact)))


def _with_rolling_stats(series: DataFrame) -> DataFrame:
    """Add cnt252, mu252 and sd252: rows, mean and deviation of ``daily_return`` over the rolling rows.

    Each row summarises its last ``ROLLING_PART`` rows only. The summaries that lie whole parts
    back make up the rolling rows without overlap, and are put together by their means, so that
    no large return leaves a rounding error behind once it is out of the window.
    """
    part = _w().rowsBetween(-(params.ROLLING_PART - 1), Window.currentRow)
    r = "daily_return"
    summary = F.struct(
        F.count(r).over(part).alias("n"), F.sum(r).over(part).alias("total"), F.var_pop(r).over(part).alias("var")
    )
    series = series.withColumn("part0", summary).withColumn(
        "cnt252", F.least(F.row_number().over(_w()), F.lit(params.ROLLING_ROWS)).cast("bigint")
    )
    back = range(params.ROLLING_PART, params.ROLLING_ROWS, params.ROLLING_PART)
    series = series.withColumns({f"part{k}": F.lag("part0", k).over(_w()) for k in back})
    parts = [F.col(f"part{k}") for k in (0, *back)]

    def added(value: Callable[[Column], Column]) -> Column:
        return reduce(add, [F.coalesce(value(p), F.lit(0)) for p in parts])

    series = series.withColumn("n252", added(lambda p: p["n"]))
    series = series.withColumn("mu252", F.try_divide(added(lambda p: p["total"]), F.col("n252")))

    def squares(p: Column) -> Column:
        off = F.try_divide(p["total"], p["n"]) - F.col("mu252")
        return p["n"] * (p["var"] + off * off)

    return series.withColumn("sd252", F.sqrt(F.try_divide(added(squares), F.col("n252"))))


def _whole():
    return Window.partitionBy("ticker")


def daily_dividend_total(dividends: DataFrame) -> DataFrame:
    """Cash per ticker and ex-date (NULL when every row's cash is NULL) and the row count."""
    return dividends.groupBy("ticker", "ex_date").agg(
        F.sum("cash_dividend").alias("cash"), F.count(F.lit(1)).alias("n_rows")
    )


def _days(prices: DataFrame, dividends: DataFrame, with_stored: bool = False) -> DataFrame:
    """One row per ticker and calendar day that has a price row or a dividend row.

    With ``with_stored`` the whole price row comes along as the struct ``stored``.
    """
    stored = F.struct(*prices.columns)
    stored_type = prices.select(stored.alias("s")).schema["s"].dataType
    p = prices.select(
        *([stored.alias("stored")] if with_stored else []),
        "ticker",
        F.col("trade_date").alias("date"),
        F.col("close"),
        F.lit(True).alias("is_price"),
        F.lit(None).cast(schemas.CASH_DECIMAL).alias("cash"),
        F.lit(False).alias("is_dividend"),
    )
    d = dividends.select(
        *([F.lit(None).cast(stored_type).alias("stored")] if with_stored else []),
        "ticker",
        F.col("ex_date").alias("date"),
        F.lit(None).cast(schemas.PRICE_DECIMAL).alias("close"),
        F.lit(False).alias("is_price"),
        F.col("cash_dividend").alias("cash"),
        F.lit(True).alias("is_dividend"),
    )
    stacked = p.unionByName(d).repartition("ticker")
    return stacked.groupBy("ticker", "date").agg(
        F.max("close").alias("close"),
        F.bool_or(F.col("is_price") & F.col("close").isNotNull()).alias("in_series"),
        F.bool_or("is_dividend").alias("is_div"),
        F.sum("cash").alias("cash"),
        *([F.first("stored", ignorenulls=True).alias("stored")] if with_stored else []),
    ).withColumn("day", F.unix_date("date"))


def _ratio_return(num: Column, prev: Column) -> Column:
    """``num / prev - 1``: 0 without a previous row, NULL when the previous value is 0."""
    return F.when(prev.isNull(), F.lit(0.0)).otherwise(F.try_divide(num, prev) - F.lit(1.0))


def _log_growth(r: Column) -> Column:
    """``ln(1 + r)``; a NULL return or one at or below -1 contributes nothing."""
    return F.when(r > -1.0, F.log(F.lit(1.0) + r))


def split_days(
    prices: DataFrame, dividends: DataFrame, threshold: float = params.SPLIT_THRESHOLD, with_stored: bool = False
) -> DataFrame:
    """Every day of ``_days`` with its close ratio, split mark and running split factor."""
    days = _days(prices, dividends, with_stored)
    close = F.col("close").cast("double")
    # Previous series close, skipping days that only carry a dividend.
    prev_close = F.last(F.when(F.col("in_series"), close), ignorenulls=True).over(_before())
    ratio = F.when(
        F.col("in_series"),
        F.when(prev_close.isNull() | (prev_close == 0), F.lit(1.0)).otherwise(close / prev_close),
    )
    days = days.withColumn("prev_close", prev_close).withColumn("ratio", ratio)
    is_split = (
        F.col("in_series")
        & ~F.col("is_div")
        & (F.abs(F.col("ratio") - 1.0) >= threshold)
        & F.col("ratio").between(params.SPLIT_RATIO_MIN, params.SPLIT_RATIO_MAX)
    )
    days = days.withColumn("is_split", F.coalesce(is_split, F.lit(False)))
    step = F.when(F.col("is_split"), F.col("prev_close") / close).otherwise(F.lit(1.0))
    # Running product of the split steps; a dividend-only day carries the factor of the
    # latest series day on or before it.
    return days.withColumn("factor", F.product(step).over(_cum()))


def rescaled_close() -> Column:
    """The adjusted close of a day of ``split_days``."""
    return F.round(F.col("close").cast("double") * F.col("factor"), 6)


def series_frame(
    prices: DataFrame,
    dividends: DataFrame,
    threshold: float = params.SPLIT_THRESHOLD,
    adjust_dividends: bool = False,
) -> DataFrame:
    """All intermediate and final metric columns, one row per series row.

    Columns beyond ``schemas.METRIC_COLUMNS``: close, is_div, ratio, is_split, factor,
    cash_div_today, cnt252, mu252, sd252. Unused window expressions are pruned by Catalyst,
    so a query that selects a few columns computes only those.
    """
    days = split_days(prices, dividends, threshold)
    if adjust_dividends:
        cash = F.col("cash").cast("double") * F.col("factor")
    else:
        cash = F.col("cash")
    days = days.withColumn("cash_adj", cash)
    trailing = F.sum("cash_adj").over(_trailing()) if adjust_dividends else _trailing_total("cash_adj")
    days = days.withColumn("dividend_12m_raw", trailing)

    s = days.filter(F.col("in_series"))
    s = s.withColumn("adjusted_close", rescaled_close()).withColumn(
        "cash_div_today",
        F.coalesce(F.col("cash"), F.lit(0).cast(schemas.CASH_DECIMAL)).cast("decimal(22,4)"),
    )
    d_today = F.coalesce(F.col("cash_adj").cast("double"), F.lit(0.0))
    prev_p = F.lag("adjusted_close").over(_w())
    s = s.withColumn("prev_p", prev_p)
    s = s.withColumn("daily_return", _ratio_return(F.col("adjusted_close"), F.col("prev_p")))
    s = s.withColumn(
        "daily_return_tri", _ratio_return(F.col("adjusted_close") + d_today, F.col("prev_p"))
    )
    s = s.withColumn("total_return", F.exp(F.sum(_log_growth(F.col("daily_return"))).over(_cum())) - 1.0)
    s = s.withColumn(
        "tri_total_return", F.exp(F.sum(_log_growth(F.col("daily_return_tri"))).over(_cum())) - 1.0
    )
    peak = F.max("adjusted_close").over(_cum())
    s = s.withColumn("drawdown", F.when(peak != 0, F.col("adjusted_close") / peak - 1.0))
    s = s.withColumn("mdd", F.min("drawdown").over(_whole()))
    s = _with_rolling_stats(s)
    full = F.col("cnt252") == params.ROLLING_ROWS
    root = math.sqrt(params.TRADING_DAYS)
    s = s.withColumn("vol_252", F.when(full, F.col("sd252") * root))
    s = s.withColumn(
        "sharpe_252d",
        F.when(full & (F.col("sd252") != 0), F.col("mu252") / F.col("sd252") * root),
    )
    if adjust_dividends:
        d12 = F.col("dividend_12m_raw").cast("double")
    else:
        d12 = F.col("dividend_12m_raw").try_cast(schemas.ADJUSTED_DECIMAL)
    s = s.withColumn("dividend_12m", d12)
    s = s.withColumn(
        "dividend_yield_12m", F.try_divide(F.col("dividend_12m").cast("double"), F.col("adjusted_close"))
    )
    return s.withColumnRenamed("date", "trade_date")


def daily_metrics(
    prices: DataFrame,
    dividends: DataFrame,
    threshold: float = params.SPLIT_THRESHOLD,
    adjust_dividends: bool = False,
) -> DataFrame:
    """The full daily metric history of every ticker (``schemas.METRIC_COLUMNS``).

    With ``adjust_dividends`` each dividend's cash is multiplied by the split factor in force
    on its ex-date, so that a payment keeps its worth after a split.
    """
    frame = series_frame(prices, dividends, threshold, adjust_dividends)
    return frame.select(*schemas.METRIC_COLUMNS)


def flag_ex_dividend(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    return series_frame(prices, dividends).select("ticker", "trade_date", "is_div")


def detect_splits(prices: DataFrame, dividends: DataFrame, threshold: float = params.SPLIT_THRESHOLD) -> DataFrame:
    return series_frame(prices, dividends, threshold).select("ticker", "trade_date", "ratio", "is_split")


def adjusted_close(prices: DataFrame, dividends: DataFrame, threshold: float = params.SPLIT_THRESHOLD) -> DataFrame:
    return series_frame(prices, dividends, threshold).select("ticker", "trade_date", "factor", "adjusted_close")


def attach_daily_dividend(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    return series_frame(prices, dividends).select("ticker", "trade_date", "cash_div_today")


def trailing_dividend_12m(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    return series_frame(prices, dividends).select("ticker", "trade_date", "dividend_12m")


def rolling_return_stats(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    return series_frame(prices, dividends).select(
        "ticker", "trade_date", F.col("cnt252").cast("bigint"), "mu252", "sd252"
    )


def metric_columns(prices: DataFrame, dividends: DataFrame, *cols: str) -> DataFrame:
    """ticker, trade_date and the named metric columns."""
    return series_frame(prices, dividends).select("ticker", "trade_date", *cols)


def latest_snapshot(metrics: DataFrame) -> DataFrame:
    """Each ticker's metrics row on its own latest date (tickers are not aligned)."""
    cols = [c for c in metrics.columns if c != "ticker"]
    latest = metrics.groupBy("ticker").agg(F.max_by(F.struct(*cols), "trade_date").alias("r"))
    return latest.select("ticker", *[F.col(f"r.{c}").alias(c) for c in cols])
