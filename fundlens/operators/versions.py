"""The history of corrections: every version of each price row, and what restating it did to returns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens import params, schemas
from fundlens.operators import cleaning
from fundlens.operators import metrics as M
from fundlens.sources import responses as R

VALUES = cleaning.PRICE_COLUMNS[2:]
#: Replies that are equal in these are told apart by their bodies.
SAME_TIME = ["ticker", "fetched_at", "landed_at"]
#: Groups of such replies that are sent to every task; where there are more, all replies are ranked.
MOST_SENT = 100_000


def _changes(states: DataFrame, *key: str) -> DataFrame:
    """The rows that differ from the row before them within ``key``; the first one always does."""
    before = F.lag("state").over(Window.partitionBy(*key).orderBy("fetched_at"))
    return states.withColumn("before", before).filter(~F.col("before").eqNullSafe(F.col("state"))).drop("before")


def _with_body_rank(replies: DataFrame) -> DataFrame:
    """Replies with ``body_rank``, the order of those that share a fetch and landing time by their bodies.

    Different replies of one moment are rare. They are counted first, by hashes of their bodies, so
    that only their bodies are sorted.
    """
    hashes = [F.xxhash64("body"), F.xxhash64(F.lit(1), "body")]
    differ = (F.min(hashes[0]) != F.max(hashes[0])) | (F.min(hashes[1]) != F.max(hashes[1]))
    tied = replies.groupBy(*[F.col(c).alias(f"tied_{c}") for c in SAME_TIME]).agg(differ.alias("differ")).filter("differ").drop("differ")
    n_tied = tied.limit(MOST_SENT + 1).count()
    rank = F.rank().over(Window.partitionBy(*SAME_TIME).orderBy("body"))
    if n_tied > MOST_SENT:
        return replies.withColumn("body_rank", rank)
    if not n_tied:
        return replies.withColumn("body_rank", F.lit(1))
    same = [F.col(c).eqNullSafe(F.col(f"tied_{c}")) for c in SAME_TIME]
    alone, together = (replies.join(F.broadcast(tied), same, how) for how in ("left_anti", "left_semi"))
    return alone.withColumn("body_rank", F.lit(1)).unionByName(together.withColumn("body_rank", rank))


def price_versions(price_responses: DataFrame) -> DataFrame:
    """Every version of each (ticker, trade_date), as the replies showed it over time.

    A version holds from the fetch that first showed its values (``known_from``) until the next
    version's (``known_to``, NULL for the newest). Where replies share a fetch time, the last to
    land counts, then the greater body, then the last position. Replies without the date change
    nothing, and a return to earlier values is a new version.

    Every row moves once, to the others of its key, and that after its reply was taken apart: the
    bodies stay where they are read.
    """
    replies = _with_body_rank(R.with_canonical_ticker(price_responses.filter("ok")))
    origin = ["ticker", "fetched_at", "body_rank"]
    rows = R.landed_rows(replies, params.PRICE_ROW_CELLS, origin)
    rows = cleaning.type_price_rows(rows, [*origin, "landed_at", "pos"])
    states = (
        rows.repartition(*schemas.PRICE_KEY)
        .groupBy(*schemas.PRICE_KEY, "fetched_at")
        .agg(F.max_by(F.struct(*VALUES), F.struct("landed_at", "body_rank", "pos")).alias("state"))
    )
    changes = _changes(states, *schemas.PRICE_KEY)
    by_time = Window.partitionBy(*schemas.PRICE_KEY).orderBy("fetched_at")
    return changes.select(
        *schemas.PRICE_KEY,
        F.row_number().over(by_time).alias("version"),
        F.col("fetched_at").alias("known_from"),
        F.lead("fetched_at").over(by_time).alias("known_to"),
        "state.*",
    )


def restated_returns(
    versions: DataFrame, dividends_then: DataFrame, dividends_now: DataFrame, known_at: dt.datetime = params.KNOWN_AT
) -> DataFrame:
    """How far later corrections changed the total return that each ticker showed at ``known_at``.

    ``versions`` is the result of ``price_versions``; ``dividends_then`` and ``dividends_now`` are the
    payments known at that moment and now. One row per ticker with a price at that moment:
    trade_date (its last day then), the total return on that day as it was (tri_then) and as it is
    now (tri_now), and changed_days, the days up to it whose close was corrected or added since.
    """
    known = F.col("known_from") <= F.lit(known_at)
    then = versions.filter(known & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(known_at))))
    now = versions.filter(F.col("known_to").isNull())

    def returns(prices: DataFrame, dividends: DataFrame, name: str) -> DataFrame:
        return M.metric_columns(prices, dividends, "tri_total_return").withColumnRenamed("tri_total_return", name)

    last = returns(then, dividends_then, "tri_then").groupBy("ticker").agg(
        F.max("trade_date").alias("last_day"), F.max_by("tri_then", "trade_date").alias("tri_then")
    )
    close_then, close_now = (df.select(*schemas.PRICE_KEY, F.col("close").alias(name)) for df, name in ((then, "close_then"), (now, "close_now")))
    changed = close_now.join(close_then, schemas.PRICE_KEY, "left").filter(~F.col("close_now").eqNullSafe(F.col("close_then")))
    days = returns(now, dividends_now, "tri_now").join(changed.select(*schemas.PRICE_KEY, F.lit(1).alias("changed")), schemas.PRICE_KEY, "left")
    return last.join(days, "ticker").filter("trade_date <= last_day").groupBy("ticker", F.col("last_day").alias("trade_date"), "tri_then").agg(
        F.max(F.when(F.col("trade_date") == F.col("last_day"), F.col("tri_now"))).alias("tri_now"), F.count("changed").alias("changed_days")
    )
