"""What looks wrong in the stored prices: returns out of line, and market days without a price."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a return is compared with, and how many times their spread it may lie off.
RECENT_ROWS, UNUSUAL = 60, 6.0
#: Smallest distance that counts, so that rounding errors never do.
ROUNDING = 1e-9
_AFTER_ALL = dt.date(9999, 12, 31)


def _median(values: Column) -> Column:
    """The middle value of an array, or the mean of the two middle ones; NULL without values."""
    ordered, n = F.sort_array(values), F.size(values)
    low, high = ((n - F.lit(1)) / 2).cast("int"), (n / 2).cast("int")
    return (F.get(ordered, low) + F.get(ordered, high)) / 2


def unusual_returns(metrics: DataFrame, limit: float = UNUSUAL) -> DataFrame:
    """Days whose return with dividends lies far from those of the 60 rows before.

    ``typical`` is the median of those returns and ``spread`` the median of their distances from
    it; neither is moved by a few wild days. A day is unusual when it lies more than ``limit``
    spreads from typical, so after 60 days without any move every move is. Unusual days stay in
    the windows of later days. The first 60 rows of a ticker are never judged.
    """
    before = Window.partitionBy("ticker").orderBy("trade_date").rowsBetween(-RECENT_ROWS, -1)
    rows = metrics.select(
        "ticker", "trade_date", "daily_return_tri", F.count(F.lit(1)).over(before).alias("n_before"), F.collect_list("daily_return_tri").over(before).alias("recent")
    )
    rows = rows.filter((F.col("n_before") == RECENT_ROWS) & F.col("daily_return_tri").isNotNull()).withColumn("typical", _median(F.col("recent")))
    spread = _median(F.transform("recent", lambda r: F.abs(r - F.col("typical"))))
    rows = rows.select("ticker", "trade_date", "daily_return_tri", "typical", spread.alias("spread"))
    return rows.filter(F.abs(F.col("daily_return_tri") - F.col("typical")) > F.lit(float(limit)) * F.col("spread") + F.lit(ROUNDING))


def market_calendar(traded: DataFrame) -> DataFrame:
    """Every date in ``traded`` (ticker, trade_date): is_market and number, the market days up to it.

    On a market day at least half of the tickers traded that are active: between their first and
    their last traded date. One more market day after all others closes the calendar. The running
    sums are over one row per date, however many tickers there are.
    """
    lives = traded.groupBy("ticker").agg(F.min("trade_date").alias("first"), F.max("trade_date").alias("last"))
    changes = [
        traded.groupBy("trade_date").agg(F.count("*").alias("n_traded")),
        lives.groupBy(F.col("first").alias("trade_date")).agg(F.count("*").alias("n_first")),
        lives.groupBy(F.col("last").alias("trade_date")).agg(F.count("*").alias("n_last")),
    ]
    dates = changes[0].unionByName(changes[1], True).unionByName(changes[2], True)
    dates = dates.groupBy("trade_date").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_traded", "n_first", "n_last")])
    in_order = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n_active = F.sum("n_first").over(in_order) - F.sum("n_last").over(in_order) + F.col("n_last")
    dates = dates.select("trade_date", (2 * F.col("n_traded") >= n_active).alias("is_market"))
    end = dates.limit(1).select(F.lit(_AFTER_ALL).alias("trade_date"), F.lit(True).alias("is_market"))
    return dates.unionByName(end).withColumn("number", F.sum(F.col("is_market").cast("int")).over(in_order))


def missed_sessions(prices: DataFrame) -> DataFrame:
    """Each ticker's runs of market days without a stored price, after its first traded date.

    A row with a close is a traded date. Runs reach over weekends and holidays, and also over
    dates on which the ticker traded while the market did not. ``resumed_on`` is the first traded
    date after the run, NULL when there is none yet.
    """
    traded = prices.filter(F.col("close").isNotNull()).select("ticker", "trade_date").distinct()
    calendar = market_calendar(traded)
    rows = traded.unionByName(traded.select("ticker", F.lit(_AFTER_ALL).alias("trade_date")).distinct()).join(calendar, "trade_date")

    by_date = Window.partitionBy("ticker").orderBy("trade_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    # A run lies between two marks: market days that the ticker traded on, or its first date.
    rows = rows.withColumn("is_mark", F.col("is_market") | (F.row_number().over(by_date) == 1))
    rows = rows.select(
        "ticker", "trade_date", "number",
        F.count(F.when(F.col("is_mark"), 1)).over(before).alias("stretch"),
        F.last(F.when(F.col("is_mark"), F.col("number")), ignorenulls=True).over(before).alias("from"),
    )
    rows = rows.withColumn("to", F.max("number").over(Window.partitionBy("ticker", "stretch")))
    runs = rows.filter(F.col("to") - F.col("from") > 1).groupBy("ticker", "from", "to").agg(
        F.min(F.when(F.col("number") >= F.col("to") - 1, F.col("trade_date"))).alias("resumed_on")
    )
    days = calendar.filter("is_market")
    first = days.select((F.col("number") - 1).alias("from"), F.col("trade_date").alias("first_missed"))
    last = days.select((F.col("number") + 1).alias("to"), F.col("trade_date").alias("last_missed"))
    return runs.join(first, "from").join(last, "to").select(
        "ticker", "first_missed", "last_missed", (F.col("to") - F.col("from") - 1).cast("long").alias("n_days"),
        F.when(F.col("resumed_on") < F.lit(_AFTER_ALL), F.col("resumed_on")).alias("resumed_on"),
    )
