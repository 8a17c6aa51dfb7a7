"""Backtests with dividends reinvested: category portfolios and monthly savings plans.

Both read the total return index of the selected days: a fund's *worth* is
``1 + tri_total_return``, always positive, so only ratios of two days matter.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params
from fundlens.functions import canonical_ticker
from fundlens.operators.universe import fund_labels

# Halvings of the bracket around a plan's yearly rate; more than a double can resolve.
HALVINGS = 64


def _worth() -> Column:
    return F.lit(1.0) + F.col("tri_total_return")


def category_portfolios(selected: DataFrame, funds: DataFrame) -> DataFrame:
    """Value of one equally weighted portfolio per category, on every day its funds trade.

    The value starts at 1. At the end of a category's first day in each month it is split
    equally among the funds that trade on that day; in between each holding follows its fund,
    and a fund without a row keeps its last worth. Funds without a category are left out.

    A holding only changes value on days its fund trades, so each row contributes the gain
    since the fund's previous row, and the gains are summed per category and day (combined
    map-side). No fund is filled up to every day, and what is left to order per category is
    one row per calendar day, however many funds it has.
    """
    labels = fund_labels(funds).filter(F.col("category").isNotNull()).select("fund_ticker", "category").distinct()
    rows = selected.join(labels, canonical_ticker(selected["ticker"]) == labels["fund_ticker"]).select(
        "category", "ticker", "trade_date", F.trunc("trade_date", "month").alias("month"), _worth().alias("worth")
    )
    splits = rows.groupBy("category", "month").agg(F.min("trade_date").alias("split_on"))
    splits = splits.withColumn("split_before", F.lag("split_on").over(Window.partitionBy("category").orderBy("month")))

    by_fund = Window.partitionBy("category", "ticker").orderBy("trade_date")
    is_split = F.col("trade_date") == F.col("split_on")
    bought = F.last(F.when(is_split, F.struct("trade_date", "worth")), ignorenulls=True)
    held = rows.join(splits, ["category", "month"]).select(
        "category",
        "trade_date",
        "worth",
        is_split.alias("is_split"),
        F.when(is_split, F.col("split_before")).otherwise(F.col("split_on")).alias("held_from"),
        bought.over(by_fund.rowsBetween(Window.unboundedPreceding, -1)).alias("bought"),
        F.lag("worth").over(by_fund).alias("previous"),
    )
    gain = F.when(
        F.col("bought.trade_date") == F.col("held_from"), (F.col("worth") - F.col("previous")) / F.col("bought.worth")
    )
    days = held.groupBy("category", "trade_date").agg(
        F.bool_or("is_split").alias("is_split"),
        F.count(F.lit(1)).alias("n_traded"),
        F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain"),
    )

    by_day = Window.partitionBy("category").orderBy("trade_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought_funds = F.last(F.when(F.col("is_split"), F.col("n_traded")), ignorenulls=True)
    days = days.select(
        "*",
        F.count(F.when(F.col("is_split"), 1)).over(before).alias("period"),
        bought_funds.over(before).alias("n_held"),
        bought_funds.over(so_far).alias("n_funds"),
    )
    in_period = Window.partitionBy("category", "period").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    growth = F.coalesce(F.lit(1.0) + F.sum("gain").over(in_period) / F.col("n_held"), F.lit(1.0))
    days = days.withColumn("growth", growth)
    at_start = F.coalesce(F.product(F.when(F.col("is_split"), F.col("growth"))).over(before), F.lit(1.0))
    days = days.withColumn("value", at_start * F.col("growth"))
    drawdown = F.col("value") / F.max("value").over(so_far) - F.lit(1.0)
    return days.select("category", "trade_date", "n_funds", "value", drawdown.alias("drawdown"))


def holding_periods(metrics: DataFrame, years: Iterable[int] = (1, 3, 5)) -> DataFrame:
    """What holding a fund for some years returned, over every day that it could be bought on.

    A purchase is sold on the fund's first row on or after the same calendar day ``years`` later
    (28 February for the 29th); without one it doesn't count. Returns are not annualised, and a
    loss is a return below minus a billionth, so that rounding makes none.

    Purchases wait among the fund's own rows, newest first, at the day they are due: the last row
    seen before one is its sale. So each fund is walked once, and nothing is joined.
    """
    rows = metrics.select("ticker", "trade_date", _worth().alias("worth"))
    due = rows.select("*", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("years")).select(
        "ticker", F.add_months("trade_date", F.col("years") * 12).alias("trade_date"), "years", F.col("worth").alias("bought_at")
    )
    newest_first = Window.partitionBy("ticker").orderBy(F.col("trade_date").desc(), F.col("years").isNotNull())
    seen = F.last("worth", ignorenulls=True).over(newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = rows.unionByName(due, allowMissingColumns=True).withColumn("sold_at", seen).filter("years is not null and sold_at is not null")
    held = held.select("ticker", "years", (F.col("sold_at") / F.col("bought_at") - 1).alias("gain"))
    return held.groupBy("ticker", "years").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.min("gain").alias("worst"),
        F.median("gain").alias("median"),
        F.max("gain").alias("best"),
        F.avg((F.col("gain") < -1e-9).cast("double")).alias("loss_share"),
    )


def _sum(terms: Column, value) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda total, term: total + value(term))


def _yearly_rate(terms: Column) -> Column:
    """The rate at which payments of 1, each ``years`` ago, grow to the sum of their ``growth``.

    The worth at one rate rises with the rate, and the answer lies between the lowest and the
    highest rate of a single payment, so halving that bracket always finds it. It works on
    ``ln(1 + rate)``. NULL without terms.
    """
    single = F.transform(terms, lambda t: F.log(t["growth"]) / t["years"])
    bracket = F.struct(F.array_min(single).alias("low"), F.array_max(single).alias("high"))

    def halve(b: Column, _: Column) -> Column:
        middle = (b["low"] + b["high"]) / 2
        too_low = _sum(terms, lambda t: F.exp(t["years"] * middle)) < _sum(terms, lambda t: t["growth"])
        return F.when(too_low, F.struct(middle.alias("low"), b["high"].alias("high"))).otherwise(
            F.struct(b["low"].alias("low"), middle.alias("high"))
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), bracket, halve, lambda b: F.expm1((b["low"] + b["high"]) / 2))


def savings_plans(selected: DataFrame, amount: float = 10_000.0) -> DataFrame:
    """What a monthly plan in each fund has paid in and is worth on the fund's last selected day.

    ``amount`` goes in on the first selected day of every month that has one. ``annual_return``
    is the money-weighted yearly rate; it is NULL when the only payment falls on the last day.
    The payments of a fund are one per month, so they fit in an array.
    """
    day = F.struct("trade_date", _worth().alias("worth"))
    months = selected.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by(day, "trade_date").alias("paid"), F.max_by(day, "trade_date").alias("last")
    )
    plans = months.groupBy("ticker").agg(F.max("last").alias("last"), F.sort_array(F.collect_list("paid")).alias("paid"))
    terms = F.transform(
        "paid",
        lambda p: F.struct(
            (F.datediff(F.col("last.trade_date"), p["trade_date"]) / F.lit(float(params.DAYS_PER_YEAR))).alias("years"),
            (F.col("last.worth") / p["worth"]).alias("growth"),
        ),
    )
    plans = plans.select("ticker", F.col("last.trade_date").alias("last_date"), terms.alias("terms"))
    grown = _sum(F.col("terms"), lambda t: t["growth"])
    return plans.select(
        "ticker",
        "last_date",
        F.size("terms").cast("bigint").alias("n_payments"),
        (F.size("terms") * F.lit(float(amount))).alias("invested"),
        (grown * F.lit(float(amount))).alias("final_value"),
        (grown / F.size("terms") - F.lit(1.0)).alias("gain"),
        _yearly_rate(F.filter("terms", lambda t: t["years"] > 0)).alias("annual_return"),
    )
