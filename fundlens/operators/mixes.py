"""The mix of funds that would have fluctuated least, for each category.

A category may hold more funds than one task can weigh against each other, but the best mix needs
few of them. So a small group of funds is weighed exactly, in one task per category. Then all
funds are held against the mix found: one whose returns move with the mix less than the mix moves by
itself would make it calmer. The best of those join the group, until none is left; funds in the group stay, so this ends.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params
from fundlens.functions import canonical_ticker
from fundlens.operators.reports import filter_tickers_dates
from fundlens.operators.universe import fund_labels
from fundlens.sources.store import TableStore

#: Funds that join a category's group at a time.
GROUP = 200
#: How far a mix may stay above the lowest deviation: as a share of its own, and in daily returns.
SHARE_LEFT, DAILY_LEFT = 1e-5, 1e-8

_MIX = "category string, ticker string, weight double, deviation double, mean double"


def calmest_weights(returns: np.ndarray) -> np.ndarray:
    """Weights (none negative, summing to 1) of the columns whose weighted sum deviates least from its mean.

    Solved as a least-squares problem without negative weights: the deviation of the sum, and
    the distance of the weights' total from 1, together. Scaling its answer to a total of 1 gives
    the weights. Columns join one at a time, and leave when their weight would turn negative; the
    unscaled total grows with each step, so no set of columns comes twice.
    """
    centred = returns - returns.mean(axis=0)
    spread = centred.T @ centred
    least = spread.diagonal().min()
    if least <= DAILY_LEFT**2 * len(returns):  # a fund that hardly moves is a mix of its own
        return np.eye(len(spread))[spread.diagonal().argmin()]
    system, weights = spread / least + 1, np.zeros(len(spread))

    def solved(held: np.ndarray) -> np.ndarray:
        out = np.zeros(len(system))
        out[held] = np.linalg.lstsq(system[np.ix_(held, held)], np.ones(held.sum()), rcond=None)[0]
        return out

    while True:
        held = weights > 0
        pull = np.where(held, -np.inf, 1 - system @ weights)
        if pull.max() <= 1e-9:
            return weights / weights.sum()
        held[pull.argmax()] = True
        now, wanted = weights, solved(held)
        while (falling := np.flatnonzero(held & (wanted <= 0))).size:
            steps = now[falling] / (now[falling] - wanted[falling])
            now = now + steps.min() * (wanted - now)
            held[falling[steps == steps.min()]] = False
            now[~held] = 0
            wanted = solved(held)
        if wanted.sum() <= weights.sum():  # what is left to gain is rounding
            return weights / weights.sum()
        weights = wanted


def _mixed(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The calmest mix of a category's group, from its rows (ticker, trade_date, move, n_returns)."""
    tickers, fund = np.unique(np.array(rows["ticker"].to_pylist(), object), return_inverse=True)
    moved = rows["trade_date"].is_valid().to_numpy()
    days, day = np.unique(rows["trade_date"].drop_null().cast(pa.int32()).to_numpy(), return_inverse=True)
    # On other days none of these funds has a return; the days count all the same.
    returns = np.zeros((rows["n_returns"][0].as_py(), len(tickers)))
    returns[day, fund[moved]] = rows["move"].to_numpy()[moved]
    weights, n = calmest_weights(returns), len(tickers)
    mix = returns @ weights
    return pa.table({
        "category": pa.array([key[0].as_py()] * n, pa.string()), "ticker": pa.array(tickers, pa.string()),
        "weight": weights, "deviation": np.full(n, mix.std()), "mean": np.full(n, mix.mean()),
    })


def _returns(metrics: DataFrame, funds: DataFrame, **dates: dt.date) -> DataFrame:
    """Each candidate's returns: category, ticker, trade_date, move and the category's n_returns.

    Days without a row, on which a fund doesn't move, are left out. A row on the category's first
    day has no return; it stays, without its date, so that every candidate has a row.
    """
    worth = F.lit(1.0) + F.col("tri_total_return")
    before = F.lag(worth).over(Window.partitionBy("ticker").orderBy("trade_date"))
    moves = metrics.select("ticker", "trade_date", F.coalesce(worth / before - 1, F.lit(0.0)).alias("move"))
    labels = fund_labels(funds).filter("category is not null").select("fund_ticker", "category").distinct()
    rows = filter_tickers_dates(moves, **dates).join(labels, canonical_ticker(F.col("ticker")) == F.col("fund_ticker"))
    days = rows.groupBy("category", "trade_date").agg(F.lit(1)).groupBy("category").agg(
        F.min("trade_date").alias("first_day"),
        (F.count("*") - 1).alias("n_returns"),
        F.count_distinct(F.trunc("trade_date", "month")).alias("months"),
    )
    steady = rows.groupBy("category", "ticker").agg(F.count_distinct(F.trunc("trade_date", "month")).alias("months"))
    candidates = steady.join(days.filter("n_returns >= 2"), ["category", "months"]).drop("months")
    has_return = F.col("trade_date") > F.col("first_day")
    return rows.join(candidates, ["category", "ticker"]).select(
        "category", "ticker", F.when(has_return, F.col("trade_date")).alias("trade_date"),
        F.when(has_return, F.col("move")).otherwise(0.0).alias("move"), "n_returns",
    )


def lowest_risk_mixes(metrics: DataFrame, funds: DataFrame, store: TableStore, group: int = GROUP, **dates: dt.date) -> DataFrame:
    """For each category, the weights of its funds whose mix has the lowest volatility, dividends reinvested.

    ``metrics`` is the whole history (ticker, trade_date, tri_total_return); ``dates`` may set
    ``date_from`` and ``date_to``. A mix is rebalanced daily, and a fund without a row on a day
    doesn't move on it. Candidates are the funds that trade in every month in which their category
    does. Returns category, ticker, weight (also 0) and the mix's annualised volatility. Categories with fewer
    than three days, or without a candidate, have no rows.

    The returns and each round's mixes are kept in ``store``.
    """
    store.write("returns", _returns(metrics, funds, **dates))
    returns, fund = store.read("returns"), ["category", "ticker"]
    # At first no fund is held, and the calmest ones are weighed.
    calmest = returns.groupBy(*fund).agg((F.sum(F.col("move") ** 2) / F.first("n_returns") - (F.sum("move") / F.first("n_returns")) ** 2).alias("with_mix"))
    # Spark keeps only the first ``group`` of each task before a category's funds meet.
    place = F.row_number().over(Window.partitionBy("category").orderBy("with_mix", "ticker"))
    joining = calmest.withColumn("place", place).filter(F.col("place") <= group).select(*fund)
    while True:
        store.write("mixes", returns.join(joining, fund).groupBy("category").applyInArrow(_mixed, _MIX))
        mixes = store.read("mixes")
        held = returns.join(mixes.filter("weight > 0"), fund).groupBy("category", "trade_date").agg(F.sum(F.col("weight") * F.col("move")).alias("mix_move"))
        mix = mixes.groupBy("category").agg(F.first("deviation").alias("deviation"), F.first("mean").alias("mean"))
        together = returns.join(held, ["category", "trade_date"], "left").groupBy(*fund).agg(
            (F.sum(F.col("move") * F.coalesce("mix_move", F.lit(0.0))) / F.first("n_returns")).alias("product"), (F.sum("move") / F.first("n_returns")).alias("own_mean"))
        # No mix deviates less than the least of these covariances, divided by this mix's deviation.
        enough = F.col("deviation") * (F.col("deviation") - F.greatest(F.col("deviation") * SHARE_LEFT, F.lit(DAILY_LEFT)))
        calming = together.join(mix, "category").withColumn("with_mix", F.col("product") - F.col("own_mean") * F.col("mean"))
        calming = calming.filter(F.col("with_mix") < enough).join(mixes, fund, "left_anti")
        store.write("joining", calming.withColumn("place", place).filter(F.col("place") <= group).select(*fund))
        if store.read("joining").isEmpty():
            break
        joining = store.read("joining").unionByName(mixes.select(*fund))
    weights = returns.select(*fund).distinct().join(mixes.select(*fund, "weight"), fund, "left")
    volatility = (F.col("deviation") * math.sqrt(params.TRADING_DAYS)).alias("volatility")
    return weights.join(mix, "category").select(*fund, F.coalesce("weight", F.lit(0.0)).alias("weight"), volatility)
