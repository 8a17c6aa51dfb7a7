"""Builders of small typed tables for hand-worked cases."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from fundlens import schemas

TS = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def prices_df(spark, rows):
    """rows: (ticker, date text, close) with close a number or None."""
    data = []
    for t, day, close in rows:
        c = None if close is None else Decimal(str(close)).quantize(Decimal("0.001"))
        data.append((t, d(day), None, None, None, None, None, c, None, None, TS, TS))
    return spark.createDataFrame(data, schemas.PRICES)


def dividends_df(spark, rows):
    """rows: (ticker, ex_date text, cash)."""
    data = []
    for t, day, cash in rows:
        c = None if cash is None else Decimal(str(cash)).quantize(Decimal("0.0001"))
        data.append((t, "name", d(day), d(day), d(day), c, TS, TS))
    return spark.createDataFrame(data, schemas.DIVIDENDS)


def weekdays(start: str, n: int) -> list[str]:
    out, day = [], d(start)
    while len(out) < n:
        if day.weekday() < 5:
            out.append(day.isoformat())
        day += dt.timedelta(days=1)
    return out


def responses_df(spark, rows):
    """rows: (ticker, month text or None, fetched_at datetime, ok, body text or object, landed_at)."""
    data = []
    for t, month, fetched, ok, body, landed in rows:
        text = body if (body is None or isinstance(body, str)) else json.dumps(body, ensure_ascii=False)
        data.append((t, d(month) if month else None, fetched, ok, text, landed))
    return spark.createDataFrame(data, schemas.RESPONSES)


def at(day: str, hour: int = 12) -> dt.datetime:
    return dt.datetime.combine(d(day), dt.time(hour), tzinfo=dt.timezone.utc)


def by_date(df, *cols):
    return {r["trade_date"].isoformat(): tuple(r[c] for c in cols) for r in df.collect()}


def approx(a, b, tol=1e-8):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= tol
