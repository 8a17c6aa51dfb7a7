"""Outages of the price feed, reported while they last.

A ticker and month is out from its first failed reply until the next usable one. Replies land late
and out of order, so no report is ever final: the stream keeps one small mark per reply (when it
was fetched, and whether it was usable) and works the outages of the tickers that a batch touches
out again. That corrects or withdraws earlier reports, and makes a batch that is replayed after a
stop harmless.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens import params, schemas
from fundlens.sources import responses as R
from fundlens.sources.store import TableStore
from fundlens.streaming.refresh import bucket_of, check_buckets, response_stream, run_stream

MARKS = "ticker string, month date, fetched_at timestamp, usable boolean, reply string"
OUTAGES = "ticker string, month date, failed_since timestamp, n_failed long, recovered_at timestamp"


def reply_marks(price_responses: DataFrame) -> DataFrame:
    """One mark per distinct landed row: canonical ticker, month, fetched_at, usable, and a digest of the row."""
    digest = F.sha2(F.to_json(F.struct(*schemas.RESPONSES.names)), 256)
    marked = price_responses.withColumn("reply", digest).select("reply", "ticker", "month", "fetched_at", R.is_usable(F.col("ok"), F.col("body")).alias("usable"))
    return R.with_canonical_ticker(marked).select("ticker", "month", "fetched_at", "usable", "reply").distinct()


def outages(marks: DataFrame) -> DataFrame:
    """Every outage of every ticker and month, however short.

    It starts with a failed reply that is the first or follows a usable one, and ends with the next
    usable reply (``recovered_at``, NULL while it lasts). Of replies fetched at one time, failed ones
    come first.
    """
    key = ["ticker", "month"]
    in_order = Window.partitionBy(*key).orderBy("fetched_at", "usable", "reply")
    # Usable replies before a failed one number its outage; the next usable reply closes it.
    n_usable = F.count(F.when(F.col("usable"), 1)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return marks.withColumn("outage", n_usable).groupBy(*key, "outage").agg(
        F.min(F.when(~F.col("usable"), F.col("fetched_at"))).alias("failed_since"),
        F.count(F.when(~F.col("usable"), 1)).alias("n_failed"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("recovered_at"),
    ).filter("n_failed > 0").drop("outage")


class OutageReport:
    """Keeps the outages of one store up to date, batch by batch."""

    def __init__(self, store: TableStore, buckets: int = params.TICKER_BUCKETS):
        self.store, self.bucket = store, bucket_of(buckets)
        check_buckets(store, buckets)
        for table, schema in (("reply_marks", MARKS), ("outages", OUTAGES)):
            if not store.exists(table):
                store.write_buckets(table, store.spark.createDataFrame([], schema), self.bucket)

    def _read(self, table: str, schema: str, buckets: list[int] | None = None) -> DataFrame:
        return self.store.read(table, self.store.spark.createDataFrame([], schema).schema, buckets)

    def apply(self, batch: DataFrame) -> None:
        """Add the marks of a batch of landed replies and judge its tickers' buckets again."""
        new = reply_marks(batch).persist()
        touched = [r[0] for r in new.select(self.bucket).distinct().collect()]
        if touched:
            known = self._read("reply_marks", MARKS, touched)
            self.store.write_buckets("reply_marks", known.unionByName(new).distinct(), self.bucket, touched)
            self.store.write_buckets("outages", outages(self._read("reply_marks", MARKS, touched)), self.bucket, touched)
        new.unpersist()

    def late(self, hours: float = params.LATE_HOURS) -> DataFrame:
        """The outages longer than ``hours``; one without an end lasts until the newest fetch of all."""
        newest = self._read("reply_marks", MARKS).agg(F.max("fetched_at")).first()[0]
        lasted = F.coalesce("recovered_at", F.lit(newest).cast("timestamp")) - F.col("failed_since")
        return self._read("outages", OUTAGES).filter(lasted > F.lit(dt.timedelta(hours=hours)))


def late_replies(
    spark: SparkSession, folder: str, state_root: str, files: str = "*.parquet", hours: float = params.LATE_HOURS, buckets: int = params.TICKER_BUCKETS
) -> DataFrame:
    """Read the price replies that have landed in ``folder`` since the last run; returns the long outages.

    Another process can read ``OutageReport(store).late()`` at any time while this one runs.
    """
    report = OutageReport(TableStore(spark, state_root), buckets)
    run_stream(response_stream(spark, folder, files, "price").drop("feed"), report, os.path.join(state_root, "checkpoint"))
    return report.late(hours)
