"""Declared schemas of every stored and landed table. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_DECIMAL = T.DecimalType(12, 3)
CASH_DECIMAL = T.DecimalType(12, 4)
ADJUSTED_DECIMAL = T.DecimalType(16, 6)
RATIO_DECIMAL = T.DecimalType(16, 8)

RESPONSES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("month", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("body", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

PRICES = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("trade_date", T.DateType(), False),
    T.StructField("volume", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("open", PRICE_DECIMAL),
    T.StructField("high", PRICE_DECIMAL),
    T.StructField("low", PRICE_DECIMAL),
    T.StructField("close", PRICE_DECIMAL),
    T.StructField("adjusted_close", ADJUSTED_DECIMAL),
    T.StructField("trades", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

# The nine columns a price response supplies; adjusted_close and the audit columns are ours.
PRICE_VALUE_COLUMNS = ["volume", "amount", "open", "high", "low", "close", "trades"]
PRICE_KEY = ["ticker", "trade_date"]

DIVIDENDS = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("short_name", T.StringType()),
    T.StructField("ex_date", T.DateType(), False),
    T.StructField("record_date", T.DateType()),
    T.StructField("payable_date", T.DateType()),
    T.StructField("cash_dividend", CASH_DECIMAL),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

DIVIDEND_VALUE_COLUMNS = ["short_name", "record_date", "payable_date", "cash_dividend"]
DIVIDEND_KEY = ["ticker", "ex_date"]

FUNDS = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("fund_size", T.LongType()),
    T.StructField("tracked_index", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("issuer", T.StringType()),
])

# Daily metric columns, in the order the metric jobs return them.
METRIC_COLUMNS = [
    "ticker", "trade_date", "adjusted_close", "daily_return", "daily_return_tri",
    "total_return", "tri_total_return", "vol_252", "sharpe_252d", "drawdown", "mdd",
    "dividend_12m", "dividend_yield_12m",
]

# The eleven reporting columns published to dashboards.
REPORTING_COLUMNS = [
    "ticker", "trade_date", "adjusted_close", "daily_return", "tri_total_return", "vol_252",
    "sharpe_252d", "drawdown", "mdd", "dividend_12m", "dividend_yield_12m",
]

# Stored metrics: adjusted_close and dividend_12m at 6 places, the rest at 8.
METRICS_DAILY = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("trade_date", T.DateType(), False),
    ]
    + [
        T.StructField(c, ADJUSTED_DECIMAL if c in ("adjusted_close", "dividend_12m") else RATIO_DECIMAL)
        for c in METRIC_COLUMNS[2:]
    ]
    + [
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
