"""Drawdown episodes: each fall of a ticker's adjusted close from a peak, to its recovery.

An episode starts on a day the adjusted close stands at its running peak (``drawdown`` is 0)
and runs until the next such day. It is a drawdown episode when the close falls below the
peak in between; a run of new highs gives episodes without a fall, which are left out. The
episode's trough is its earliest day with the lowest drawdown, and its recovery is the first
day of the next episode, the day the close is back at (or above) the old peak; a ticker that
is still below its peak has no recovery date.

Every step is keyed by ticker (the running count that numbers the episodes, the grouping per
episode, the look-ahead to the next episode), so the plan reuses the hash partitioning by
ticker of the metric series and adds no exchange. A ticker's series has one row per day, so
each window is bounded by the length of one history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPISODE_COLUMNS = [
    "ticker", "peak_date", "peak_close", "trough_date", "trough_close", "depth",
    "recovery_date", "days_to_trough", "days_to_recovery", "underwater_rows",
]


def drawdown_episodes(metrics: DataFrame) -> DataFrame:
    """One row per drawdown episode of every ticker, from the daily metric series.

    Needs ``ticker``, ``trade_date``, ``adjusted_close`` and ``drawdown``. ``depth`` is the
    episode's lowest drawdown (below 0); ``days_to_trough`` and ``days_to_recovery`` count
    calendar days from the peak; ``underwater_rows`` counts the series rows below the peak.
    Days whose drawdown is NULL (a peak of 0) never start an episode and are skipped by its
    measures.
    """
    by_day = Window.partitionBy("ticker").orderBy("trade_date")
    at_peak = F.coalesce(F.col("drawdown") == 0, F.lit(False)).cast("int")
    numbered = metrics.select("ticker", "trade_date", "adjusted_close", "drawdown").withColumn(
        "episode", F.sum(at_peak).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    trough_order = F.when(F.col("drawdown").isNotNull(), F.struct("drawdown", "trade_date"))
    per_episode = numbered.groupBy("ticker", "episode").agg(
        F.min("trade_date").alias("peak_date"),
        F.min_by("adjusted_close", "trade_date").alias("peak_close"),
        F.min_by(F.struct("trade_date", "adjusted_close"), trough_order).alias("trough"),
        F.min("drawdown").alias("depth"),
        F.count(F.when(F.col("drawdown") < 0, F.lit(1))).alias("underwater_rows"),
    )
    by_episode = Window.partitionBy("ticker").orderBy("episode")
    with_recovery = per_episode.withColumn("recovery_date", F.lead("peak_date").over(by_episode))
    falls = with_recovery.filter((F.col("episode") > 0) & (F.col("depth") < 0))
    return falls.select(
        "ticker",
        "peak_date",
        "peak_close",
        F.col("trough.trade_date").alias("trough_date"),
        F.col("trough.adjusted_close").alias("trough_close"),
        "depth",
        "recovery_date",
        F.datediff("trough.trade_date", "peak_date").alias("days_to_trough"),
        F.datediff("recovery_date", "peak_date").alias("days_to_recovery"),
        "underwater_rows",
    )


def dividend_gap_recovery(adjusted: DataFrame, dividends: DataFrame) -> DataFrame:
    """How long the adjusted close took to regain its level from before each cash dividend.

    ``price_before`` is the last adjusted close before the ex-date, ``recovered_on`` the first
    day from the ex-date on that reaches it again, and ``trading_days`` counts the series rows up to
    that day, so 1 means the first day traded without the dividend. All three are NULL without an
    earlier price, the last two also while the gap is open. A ticker's series has one row per
    day, so it travels as one array instead of as a pair of rows per dividend and day.
    """
    series = adjusted.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("trade_date", "adjusted_close"))).alias("days"))
    paid = dividends.filter(F.col("cash_dividend") > 0).select("ticker", "ex_date", "cash_dividend")
    gaps = paid.join(series, "ticker", "left").select(
        "ticker",
        "ex_date",
        "cash_dividend",
        F.try_element_at(F.filter("days", lambda d: d["trade_date"] < F.col("ex_date")), F.lit(-1))["adjusted_close"].alias("price_before"),
        F.filter("days", lambda d: d["trade_date"] >= F.col("ex_date")).alias("later"),
    )
    reached = F.transform("later", lambda d: F.coalesce(d["adjusted_close"] >= F.col("price_before"), F.lit(False)))
    gaps = gaps.withColumn("trading_days", F.nullif(F.array_position(reached, True), F.lit(0)))
    recovered_on = F.get("later", (F.col("trading_days") - 1).cast("int"))["trade_date"]
    return gaps.select("ticker", "ex_date", "cash_dividend", "price_before", recovered_on.alias("recovered_on"), "trading_days")
