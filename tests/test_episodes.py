"""Drawdown episodes on hand-worked series: ties, recoveries at the old peak, zero peaks."""

import datetime as dt
import os

from fundlens import jobs
from fundlens.operators import episodes
from fundlens.operators import metrics as M
from helpers import approx, d, dividends_df, prices_df


def _episodes(spark, rows):
    m = M.daily_metrics(prices_df(spark, rows), dividends_df(spark, []))
    out = episodes.drawdown_episodes(m)
    assert out.columns == episodes.EPISODE_COLUMNS
    return sorted((r.asDict() for r in out.collect()), key=lambda r: (r["ticker"], r["peak_date"]))


def test_episodes_of_hand_worked_series(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-03", "2024-01-04", "2024-01-05", "2024-01-08",
            "2024-01-09", "2024-01-10", "2024-01-11"]
    a = [100, 90, 95, None, 90, 100, 101, 102, 99]
    rows = [("A", day, c) for day, c in zip(days, a)]
    rows += [("Z", day, c) for day, c in zip(days[:4], [100, 0, 50, 55])]
    rows += [("N", day, c) for day, c in zip(days[:4], [0, 0, 10, 9])]
    got = _episodes(spark, rows)
    by = {(r["ticker"], r["peak_date"]): r for r in got}
    assert set(by) == {("A", d("2024-01-01")), ("A", d("2024-01-10")), ("Z", d("2024-01-01")), ("N", d("2024-01-03"))}

    first = by[("A", d("2024-01-01"))]
    # Two days share the lowest close; the earlier one is the trough. The row without a close is
    # not part of the series, and the return to exactly the old peak is the recovery.
    assert first["trough_date"] == d("2024-01-02") and approx(first["trough_close"], 90)
    assert approx(first["depth"], -0.1) and approx(first["peak_close"], 100)
    assert first["recovery_date"] == d("2024-01-08")
    assert (first["days_to_trough"], first["days_to_recovery"], first["underwater_rows"]) == (1, 7, 3)

    last = by[("A", d("2024-01-10"))]
    assert approx(last["depth"], 99 / 102 - 1) and last["recovery_date"] is None
    assert last["days_to_recovery"] is None and last["underwater_rows"] == 1

    z = by[("Z", d("2024-01-01"))]
    assert approx(z["depth"], -1.0) and z["trough_date"] == d("2024-01-02") and z["recovery_date"] is None
    assert z["underwater_rows"] == 3

    # Leading zero closes have a peak of 0 and no drawdown; the first episode starts at 10.
    n = by[("N", d("2024-01-03"))]
    assert approx(n["depth"], -0.1) and n["trough_date"] == d("2024-01-04")


def test_rising_series_has_no_episode(spark):
    start = dt.date(2024, 3, 1)
    rows = [("R", (start + dt.timedelta(days=i)).isoformat(), 10 + i) for i in range(6)]
    assert _episodes(spark, rows) == []


def test_episode_laws_on_sample(spark, data_dir):
    rows = jobs.drawdown_episodes(spark, os.path.join(data_dir, "odd")).collect()
    assert rows
    for r in rows:
        assert r.depth < 0 and r.peak_date <= r.trough_date
        assert r.recovery_date is None or r.recovery_date > r.trough_date
        assert r.underwater_rows >= 1
