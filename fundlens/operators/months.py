"""Month-level bookkeeping of a price backfill: the work list, the stop rule and the run log.

Each ticker's months are judged by their newest usable response (``month_responses``). These
frames hold one row per ticker and month, so their windows are small whatever the number of
responses behind them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params
from fundlens.functions import canonical_ticker
from fundlens.operators.cleaning import is_valid_price_row
from fundlens.sources import responses as R


def backfill_plan(
    funds: DataFrame,
    start: dt.date = params.BACKFILL_START,
    end: dt.date = params.BACKFILL_END,
    as_of: dt.date = params.AS_OF,
) -> DataFrame:
    """Every (ticker, month) request a price backfill makes.

    Months run from the first month start on or after ``start`` to the smaller of ``end``
    and the first day of ``as_of``'s month; there are none when that range is empty.
    ``request_date`` is the month as ``yyyymm01`` text.
    """
    start_c = F.lit(start).cast("date")
    first = F.when(F.dayofmonth(start_c) == 1, start_c).otherwise(F.add_months(F.trunc(start_c, "month"), 1))
    cap = F.least(F.lit(end).cast("date"), F.trunc(F.lit(as_of).cast("date"), "month"))
    months = F.when(first <= cap, F.sequence(first, cap, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    tickers = funds.select(canonical_ticker(F.col("ticker")).alias("ticker")).distinct()
    plan = tickers.select("ticker", F.explode(months).alias("month"))
    return plan.select("ticker", "month", F.date_format("month", "yyyyMMdd").alias("request_date"))


def resume_backfill_plan(
    funds: DataFrame,
    price_responses: DataFrame,
    start: dt.date = params.BACKFILL_START,
    end: dt.date = params.BACKFILL_END,
    as_of: dt.date = params.AS_OF,
) -> DataFrame:
    """The requests of ``backfill_plan`` that are still to be made, with the reason.

    A month is done once a usable reply was fetched after its end (UTC). ``reason`` is
    ``never`` (no reply), ``failed`` (no usable reply) or ``partial`` (usable replies, all from
    before the month was over); ``attempts`` counts the replies, exact copies once. Bodies are
    judged where they are read, and only their digests are shuffled.
    """
    replies = R.with_canonical_ticker(price_responses).select(
        "ticker", "raw_ticker", "month", "fetched_at", "landed_at", "ok", F.sha2("body", 256).alias("digest"),
        R.is_usable(F.col("ok"), F.col("body")).alias("usable"),
    )
    seen = replies.distinct().groupBy("ticker", "month").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_usable")
    )
    month_end = F.unix_date(F.add_months("month", 1)).cast("bigint") * 86_400
    done = F.coalesce(F.unix_seconds("last_usable") >= month_end, F.lit(False))
    open_months = backfill_plan(funds, start, end, as_of).join(seen, ["ticker", "month"], "left").filter(~done)
    reason = (
        F.when(F.col("attempts").isNull(), F.lit("never")).when(F.col("last_usable").isNull(), F.lit("failed")).otherwise(F.lit("partial"))
    )
    return open_months.select(
        "ticker", "month", "request_date", reason.alias("reason"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")
    )


def month_status(price_responses: DataFrame) -> DataFrame:
    """Per ticker and month: newest usable response, its row counts and the failures."""
    return R.month_responses(price_responses, is_valid_price_row)


def latest_response_per_month(price_responses: DataFrame) -> DataFrame:
    """The newest usable response of every ticker and month that has one."""
    status = month_status(price_responses).filter(F.col("body").isNotNull())
    return status.select(
        "ticker", "month", "fetched_at", "body", F.col("n_rows").cast("int"), "n_failed"
    )


def ingest_report(price_responses: DataFrame) -> DataFrame:
    """Run log of an ingestion: accepted rows and failed requests per ticker and month.

    ``accepted`` is NULL for a month with only failed requests; ``ticker_accepted`` repeats
    the ticker's total on each of its rows.
    """
    return run_log(month_status(price_responses))


def run_log(status: DataFrame) -> DataFrame:
    """``ingest_report`` from an already computed ``month_status``."""
    accepted = F.when(F.col("body").isNotNull(), F.col("valid_rows")).cast("bigint")
    out = status.select("ticker", "month", accepted.alias("accepted"), F.col("n_failed").alias("failed"))
    total = F.sum("accepted").over(Window.partitionBy("ticker"))
    return out.withColumn("ticker_accepted", F.coalesce(total, F.lit(0)).cast("bigint"))


def apply_empty_month_cutoff(status: DataFrame) -> DataFrame:
    """Keep each ticker's months before its stop (see ``judged_months``)."""
    return judged_months(status).filter(~F.col("stopped")).drop("stopped")


def judged_months(status: DataFrame) -> DataFrame:
    """Each month with a usable reply, and whether the backfill had ``stopped`` by then.

    Months with only failed requests are left out and neither extend nor reset a run of empty
    months. Before the first month with valid rows nothing counts; after it, the second empty
    month of a run is the stop, for that month and all later ones.
    """
    judged = status.filter(F.col("body").isNotNull())
    w = Window.partitionBy("ticker").orderBy("month")
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    judged = judged.withColumn("idx", F.row_number().over(w))
    judged = judged.withColumn(
        "last_valid", F.max(F.when(F.col("valid_rows") > 0, F.col("idx"))).over(cum)
    )
    is_stop = (F.col("valid_rows") == 0) & (F.col("idx") - F.col("last_valid") == params.EMPTY_MONTHS_STOP)
    stopped = F.max(F.coalesce(is_stop, F.lit(False))).over(cum)
    return judged.withColumn("stopped", stopped).drop("idx", "last_valid")


def empty_month_cutoff(price_responses: DataFrame) -> DataFrame:
    kept = apply_empty_month_cutoff(month_status(price_responses))
    return kept.select("ticker", "month", "valid_rows")


def stale_prices(price_responses: DataFrame, prices: DataFrame) -> DataFrame:
    """Tickers whose stored prices stop before their newest landed month with accepted rows.

    A ticker's newest landed month is its latest month whose newest usable response has at
    least one row that cleaning accepts. ``months_behind`` counts calendar months from the
    month of the last stored trade date to that month; it is NULL for a ticker with no stored
    prices at all. Tickers that are up to date are left out. The replies are judged once, and
    both sides are reduced to one row per ticker before the join. ``stopped`` tells whether the empty-month rule drops the
    newest landed month: ingestion then leaves it out on purpose, and no rerun will fill it.
    """
    landed = judged_months(month_status(price_responses)).filter(F.col("valid_rows") > 0).groupBy("ticker").agg(
        F.max("month").alias("newest_landed_month"), F.max(F.when(~F.col("stopped"), F.col("month"))).alias("newest_kept_month")
    )
    stored = (
        prices.select(canonical_ticker(F.col("ticker")).alias("ticker"), "trade_date")
        .groupBy("ticker")
        .agg(F.max("trade_date").alias("last_trade_date"))
    )
    joined = landed.join(stored, "ticker", "left")

    def month_number(c):
        return F.year(c) * 12 + F.month(c)

    behind = month_number(F.col("newest_landed_month")) - month_number(F.col("last_trade_date"))
    return joined.select(
        "ticker", "last_trade_date", "newest_landed_month", behind.cast("int").alias("months_behind"),
        (~F.col("newest_landed_month").eqNullSafe(F.col("newest_kept_month"))).alias("stopped"),
    ).filter(F.col("last_trade_date").isNull() | (F.col("months_behind") > 0))
