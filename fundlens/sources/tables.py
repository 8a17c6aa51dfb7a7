"""Stored keyed tables read under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas

_SCHEMAS = {
    "prices": schemas.PRICES,
    "dividends": schemas.DIVIDENDS,
    "funds": schemas.FUNDS,
    "price_responses": schemas.RESPONSES,
    "dividend_responses": schemas.RESPONSES,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table under the declared schema of ``name``; never infer one.

    Declaring the schema keeps tickers as strings with their leading zeros and money at its
    decimal scale, and lets the scan prune columns and push filters down.
    """
    return spark.read.schema(_SCHEMAS[name]).parquet(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name), name)


def table_scan(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Both stored keyed tables in one frame: source, ticker, event_date and audit columns."""
    p = prices.select(
        F.lit("prices").alias("source"), "ticker", F.col("trade_date").alias("event_date"),
        "created_at", "updated_at",
    )
    d = dividends.select(
        F.lit("dividends").alias("source"), "ticker", F.col("ex_date").alias("event_date"),
        "created_at", "updated_at",
    )
    return p.unionByName(d)
