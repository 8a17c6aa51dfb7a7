import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens.functions import canonical_ticker, parse_count, parse_decimal, parse_dividend_date, parse_price_date
from fundlens.operators import cleaning, months
from fundlens.params import PRICE_ROW_CELLS
from fundlens.sources import responses as R
from fundlens.sources.tables import read_named


def _one(spark, values, *exprs):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return {r["raw"]: tuple(r[i + 1] for i in range(len(exprs))) for r in df.select("raw", *exprs).collect()}


def test_dates_under_both_rules(spark):
    same = ["109/08/03", "2020/8/3", "2020-08-03", "１０９／０８／０３", "109/08/03*", "109年08月03日"]
    bad = ["112/02/30", "1090803", "", "  ", "109/08", "109/08/03/01", "abc"]
    out = _one(spark, same + bad + ["70/01/05"], parse_price_date(F.col("raw")), parse_dividend_date(F.col("raw")))
    for v in same:
        assert out[v] == (dt.date(2020, 8, 3), dt.date(2020, 8, 3)), v
    for v in bad:
        assert out[v] == (None, None), v
    assert out["70/01/05"] == (dt.date(1981, 1, 5), None)


def test_a_date_is_cleaned_once(spark, capsys):
    cells = spark.createDataFrame([("113/01/02",)], "raw string")
    capsys.readouterr()
    cells.select(parse_price_date(F.col("raw")).alias("day")).explain()
    assert capsys.readouterr().out.count("regexp_replace(") == 1


def test_dividend_year_bounds(spark):
    out = _one(spark, ["1989/12/31", "1990/01/01", "2100/12/31", "2101/01/01", "78/12/31", "79/01/01"],
               parse_dividend_date(F.col("raw")))
    assert out["1989/12/31"] == (None,)
    assert out["1990/01/01"] == (dt.date(1990, 1, 1),)
    assert out["2100/12/31"] == (dt.date(2100, 12, 31),)
    assert out["2101/01/01"] == (None,)
    assert out["78/12/31"] == (None,)
    assert out["79/01/01"] == (dt.date(1990, 1, 1),)


def test_numbers(spark):
    vals = ["1,234.50", "+0.35", " 99.50 ", "--", "X0.00", "", "NaN", "inf", "-12.7", "abc", "1.23456"]
    out = _one(spark, vals, parse_decimal(F.col("raw"), 18, 4), parse_count(F.col("raw")),
               parse_decimal(F.col("raw"), 12, 3))
    assert out["1,234.50"][:2] == (Decimal("1234.5000"), 1234)
    assert out["+0.35"][:2] == (Decimal("0.3500"), 0)
    assert out[" 99.50 "][:2] == (Decimal("99.5000"), 99)
    assert out["-12.7"][:2] == (Decimal("-12.7000"), -12)
    assert out["1.23456"][2] == Decimal("1.235")
    for v in ["--", "X0.00", "", "NaN", "inf", "abc"]:
        assert out[v] == (None, None, None), v


def test_canonical_ticker_is_idempotent(spark):
    vals = [" 0050 ", "0000004b", "　0070　", "00 50", "0050"]
    df = spark.createDataFrame([(v,) for v in vals], "raw string")
    rows = df.select("raw", canonical_ticker(F.col("raw")).alias("c"),
                     canonical_ticker(canonical_ticker(F.col("raw"))).alias("cc")).collect()
    got = {r.raw: r.c for r in rows}
    assert got[" 0050 "] == "0050"
    assert got["0000004b"] == "0000004B"
    assert got["　0070　"] == "0070"
    assert got["00 50"] == "00 50"
    assert all(r.c == r.cc for r in rows)


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_each_landed_body_is_parsed_once(spark, data_dir):
    resp = read_named(spark, os.path.join(data_dir, "sf0.001"), "price_responses")
    rows = R.landed_rows(resp, PRICE_ROW_CELLS, ["ticker", "fetched_at"])
    plan = _optimized(rows)
    assert plan.count("from_json(") == 1, plan
    assert plan.count("ArrayType(StringType") == 1, plan
    # The month status reads the replies once and parses them once before its aggregate;
    # only the winners' bodies are parsed again.
    status = _optimized(months.month_status(resp))
    assert status.count("Relation [") == 1, status
    assert status.count("from_json(") == 2, status
    assert _optimized(cleaning.clean_prices(resp)).count("from_json(") == 1
