"""Each job with an oracle statement returns the same rows as DuckDB on the sample tables."""

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from fundlens import jobs
from fundlens.operators.metrics import daily_metrics
from fundlens.oracles import REPORT_SQL, TABLE_SQL
from fundlens.sources.tables import read_named

TABLES = ["prices", "dividends", "funds", "price_responses", "dividend_responses"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


STATEMENTS = {**TABLE_SQL, **REPORT_SQL}


@pytest.fixture(scope="module")
def con(spark, folder):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    prices, dividends = (read_named(spark, folder, t) for t in ("prices", "dividends"))
    c.register("m", daily_metrics(prices, dividends).toArrow())
    return c


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_oracle(spark, con, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = sorted(([_norm(v) for v in r] for r in df.collect()), key=_key)
    rel = con.sql(STATEMENTS[name])
    assert rel.columns == cols
    want = sorted(([_norm(v) for v in r] for r in rel.fetchall()), key=_key)
    assert len(got) == len(want)
    width = 2 if len(cols) > 2 and not any(isinstance(r[1], float) for r in want) else 1
    keyed_want = {_key(r[:width]): r for r in want}
    if len(keyed_want) != len(want):
        keyed_want = None
    for i, g in enumerate(got):
        w = keyed_want[_key(g[:width])] if keyed_want is not None else want[i]
        for c, x, y in zip(cols, g, w):
            assert _same(x, y), (name, c, g[:2], x, y)
