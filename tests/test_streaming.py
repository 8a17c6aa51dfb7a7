import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import bruteforce as B
from fundlens.sources.store import TableStore
from fundlens.sources.tables import read_named
from fundlens.streaming import outages
from helpers import at, responses_df


def _land(df, folder, parts, start=0):
    """Write ``df`` as ``parts`` single files in landing order, as a landing area fills up."""
    os.makedirs(folder, exist_ok=True)
    staging = folder + "_staging"
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy("landed_at", "fetched_at", "body")))
    for b in range(1, parts + 1):
        out = os.path.join(staging, f"part{start + b:03d}")
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(out)
        (written,) = glob.glob(os.path.join(out, "*.parquet"))
        shutil.copy(written, os.path.join(folder, f"part{start + b:03d}.parquet"))


def _rounded(df):
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def _outages_by_hand(replies, hours):
    """Every reply in order of fetching, one distinct row at a time."""
    rows = {(r.ticker.strip().upper(), r.month, r.fetched_at, B.usable(r.asDict()) is not None, r.ok, r.body, r.landed_at, r.ticker) for r in replies.collect()}
    newest, by_month, out = max(r[2] for r in rows), {}, {}
    for r in rows:
        by_month.setdefault(r[:2], []).append(r[2:4])
    for key, marks in by_month.items():
        since = n = None
        for at_, usable in [*sorted(marks), (None, True)]:
            if not usable:
                since, n = since or at_, (n or 0) + 1
            elif since:
                if (at_ or newest) - since > dt.timedelta(hours=hours):
                    out[(*key, since)] = (n, at_)
                since = n = None
    return out


def _late(df):
    return {(r.ticker, r.month, r.failed_since): (r.n_failed, r.recovered_at) for r in df.collect()}


def test_late_replies_after_restart(spark, data_dir, scratch):
    replies = read_named(spark, f"{data_dir}/sf0.001", "price_responses")
    land, state = os.path.join(scratch, "land"), os.path.join(scratch, "state")
    cut = replies.agg(F.expr("percentile_approx(landed_at, 0.6)")).first()[0]
    early = replies.filter(F.col("landed_at") <= F.lit(cut))
    _land(early, land, 1)
    assert _late(outages.late_replies(spark, land, state, hours=1, buckets=4)) == _outages_by_hand(early, 1)
    _land(replies.filter(F.col("landed_at") > F.lit(cut)), land, 2, start=5)
    got = _late(outages.late_replies(spark, land, state, hours=1, buckets=4))
    assert got == _outages_by_hand(replies, 1) and got


def test_late_landing_corrects_a_report(spark, scratch):
    """Made-up replies: the request failed at noon, and a reply fetched at one o'clock lands days later."""
    report = outages.OutageReport(TableStore(spark, scratch), buckets=2)
    noon, one, evening = at("2024-02-01", 12), at("2024-02-01", 13), at("2024-02-01", 20)
    report.apply(responses_df(spark, [("A", "2024-01-01", noon, False, None, noon), ("B", "2024-01-01", evening, True, {}, evening)]))
    assert [(r.ticker, r.n_failed, r.recovered_at) for r in report.late().collect()] == [("A", 1, None)]
    late = responses_df(spark, [(" a", "2024-01-01", one, True, {"stat": "no data"}, at("2024-02-04"))])
    for _ in range(2):  # a replayed batch changes nothing
        report.apply(late)
        assert report.late().collect() == [] and report.late(hours=0.5).count() == 1
