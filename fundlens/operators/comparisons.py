"""Funds against each other: against a market fund, and each against all others."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params

#: Moves of the market fund under this size are neither a rise nor a fall.
NO_MOVE = 1e-9
#: Funds whose returns are compared in one task with as many others.
BLOCK_FUNDS = 400


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def benchmark_comparison(selected: DataFrame, benchmark: str = params.BENCHMARK) -> DataFrame:
    """Every fund against ``benchmark``, over the selected days on which both have a row.

    ``beta``, ``correlation`` and ``tracking_error`` (annualised) come from the returns between
    those common days, dividends reinvested; ``excess_return`` is the fund's yearly growth minus the
    benchmark's; ``up_capture`` and ``down_capture`` are the fund's summed returns per summed return
    of the benchmark, on days when that rose or fell. Funds with fewer than 3 common days are left
    out, and a ratio is NULL where it would divide by 0. The benchmark is one series, so the join
    on its days adds no rows.
    """
    worth = (F.lit(1.0) + F.col("tri_total_return")).alias("worth")
    market = selected.filter(F.col("ticker") == benchmark).select("trade_date", worth.alias("market"))
    common = selected.select("ticker", "trade_date", worth).join(market, "trade_date")
    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    returns = common.select("*", *[(F.col(c) / F.lag(c).over(by_date) - 1).alias(r) for c, r in (("worth", "r"), ("market", "b"))])

    def capture(moved: Column) -> Column:
        return _ratio(F.sum(F.when(moved, F.col("r"))), F.sum(F.when(moved, F.col("b"))))

    def growth(c: str) -> Column:
        years = F.datediff(F.max("trade_date"), F.min("trade_date")) / F.lit(float(params.DAYS_PER_YEAR))
        return F.pow(F.max_by(c, "trade_date") / F.min_by(c, "trade_date"), 1 / years)

    spread = F.stddev_pop("r") * F.stddev_pop("b")
    funds = returns.groupBy("ticker").agg(
        F.count("r").alias("n_returns"),
        _ratio(F.covar_pop("r", "b"), F.var_pop("b")).alias("beta"),
        _ratio(F.covar_pop("r", "b"), spread).alias("correlation"),
        (F.stddev_pop(F.col("r") - F.col("b")) * math.sqrt(params.TRADING_DAYS)).alias("tracking_error"),
        F.when(F.count("r") > 0, growth("worth") - growth("market")).alias("excess_return"),
        capture(F.col("b") > NO_MOVE).alias("up_capture"),
        capture(F.col("b") < -NO_MOVE).alias("down_capture"),
    )
    return funds.filter("n_returns >= 2")


def _correlations(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of every row of ``x`` with every row of ``y`` over the columns that both have, and their number.

    NaN where a row never changes on those columns.
    """
    has_x, has_y = ~np.isnan(x), ~np.isnan(y)
    # Around their own means the sums of squares are small, and so are the rounding errors.
    x, y = (np.where(has, v - np.nanmean(v, axis=1, keepdims=True), 0.0) for v, has in ((x, has_x), (y, has_y)))
    on_x, on_y = has_x.astype(float), has_y.astype(float)
    n, sum_x, sum_y = on_x @ on_y.T, x @ on_y.T, on_x @ y.T
    square_x, square_y = (x * x) @ on_y.T, on_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        var_x, var_y = square_x - sum_x**2 / n, square_y - sum_y**2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(var_x * var_y)
    # What is left of a variance may be rounding alone: look at those pairs themselves.
    for i, j in zip(*np.nonzero((n > 0) & ((var_x <= 1e-9 * square_x) | (var_y <= 1e-9 * square_y))), strict=True):
        both = has_x[i] & has_y[j]
        a, b = x[i, both], y[j, both]
        found[i, j] = np.nan if np.ptp(a) == 0 or np.ptp(b) == 0 else np.corrcoef(a, b)[0, 1]
    return np.clip(found, -1, 1), n.astype(np.int64)


def _best(tickers: np.ndarray, others: np.ndarray, found: np.ndarray, n: np.ndarray, min_days: int, top: int) -> Iterator[tuple]:
    """For each row of correlations, its ``top`` highest; equal ones by the smaller ticker."""
    rounded = np.where((n >= min_days) & ~np.isnan(found), np.round(found, 9), -np.inf)
    for i, ticker in enumerate(tickers):
        rounded[i, others == ticker] = -np.inf
        for j in np.lexsort((others, -rounded[i]))[:top]:
            if rounded[i, j] > -np.inf:
                yield ticker, others[j], found[i, j], n[i, j]


def similar_funds(metrics: DataFrame, min_days: int = 252, top: int = 5) -> DataFrame:
    """Each fund's ``top`` others with the most similar daily returns, dividends included.

    Similarity is Pearson's correlation over the days on which both have a return; pairs with
    fewer than ``min_days`` of them, or where one return never changes, don't count. Correlations
    that are equal to nine places are ranked by the smaller ticker.

    Every pair is compared, since a double may hide in any category. Funds are dealt into blocks,
    and each pair of blocks is one task of matrix products, which hands on only the best of each
    fund; so a task's memory follows the length of a history, not the number of funds.
    """
    blocks = 1 + metrics.select("ticker").distinct().count() // BLOCK_FUNDS
    series = metrics.filter(F.col("daily_return_tri").isNotNull()).groupBy("ticker").agg(
        F.collect_list(F.unix_date("trade_date")).alias("days"), F.collect_list("daily_return_tri").alias("returns")
    )
    block = F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int")
    dealt = series.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other")

    def compared(key: tuple[pa.Scalar, ...], funds: pa.Table) -> pa.Table:
        tickers, side = np.array(funds.column("ticker").to_pylist(), object), funds.column("block").to_numpy()
        days = [np.array(d) for d in funds.column("days").to_pylist()]
        first = min(map(min, days))
        table = np.full((len(days), max(map(max, days)) - first + 1), np.nan)
        for row, d, r in zip(table, days, funds.column("returns").to_pylist(), strict=True):
            row[d - first] = r
        table = table[:, ~np.isnan(table).all(axis=0)]
        low, high = (k.as_py() for k in key)
        a, b = side == low, side == high
        found, n = _correlations(table[a], table[b])
        best = [*_best(tickers[a], tickers[b], found, n, min_days, top)]
        if low < high:
            best += _best(tickers[b], tickers[a], found.T, n.T, min_days, top)
        columns = zip(*best, strict=True) if best else [[]] * 4
        return pa.table(dict(zip(("ticker", "similar_ticker", "correlation", "n_days"), map(list, columns), strict=True)), schema=_SIMILAR)

    pairs = dealt.groupBy("low", "high").applyInArrow(compared, "ticker string, similar_ticker string, correlation double, n_days long")
    ranked = Window.partitionBy("ticker").orderBy(F.round("correlation", 9).desc(), "similar_ticker")
    return pairs.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top).select("ticker", "rank", "similar_ticker", "correlation", "n_days")


_SIMILAR = pa.schema([("ticker", pa.string()), ("similar_ticker", pa.string()), ("correlation", pa.float64()), ("n_days", pa.int64())])
