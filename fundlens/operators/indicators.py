"""Chart indicators of the adjusted close: moving averages, MACD and relative strength."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

SHORT_MEAN, LONG_MEAN = 20, 60
FAST, SLOW, SIGNAL = 12, 26, 9
STRENGTH = 14

INDICATOR_SCHEMA = (
    "ticker string, trade_date date, sma_20 double, sma_60 double, macd double, macd_signal double, rsi_14 double"
)


def _ema(values: pd.Series, n: int) -> pd.Series:
    return values.ewm(span=n, adjust=False).mean()


def _smoothed(moves: pd.Series) -> pd.Series:
    """The mean of the first ``STRENGTH`` moves, then an average that each move shifts a little."""
    later = moves.iloc[STRENGTH:].copy()
    if len(later):
        later.iloc[0] = moves.iloc[1 : STRENGTH + 1].mean()
    return later.ewm(alpha=1 / STRENGTH, adjust=False).mean().reindex(moves.index)


def _of_one_ticker(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("trade_date", ignore_index=True)
    price = rows["adjusted_close"]
    move = price.diff()
    gain, loss = _smoothed(move.clip(lower=0)), _smoothed((-move).clip(lower=0))
    both = gain + loss
    macd = _ema(price, FAST) - _ema(price, SLOW)
    return pd.DataFrame(
        {
            "ticker": rows["ticker"],
            "trade_date": rows["trade_date"],
            "sma_20": price.rolling(SHORT_MEAN).mean(),
            "sma_60": price.rolling(LONG_MEAN).mean(),
            "macd": macd,
            "macd_signal": _ema(macd, SIGNAL),
            "rsi_14": 100 * gain / both.where(both > 0),
        }
    )


def technical_indicators(adjusted: DataFrame) -> DataFrame:
    """One row of indicators per row of ``adjusted`` (ticker, trade_date, adjusted_close).

    Exponential averages depend on their own previous value, which no SQL window can state
    for a series of any length, so each ticker's series runs through pandas. A series has one
    row per trading day, and it arrives partitioned by ticker, so this adds no shuffle. The
    means are NULL until they have all their rows; ``rsi_14`` is NULL for the first 14 rows and
    while the price has never moved.
    """
    series = adjusted.select("ticker", "trade_date", "adjusted_close")
    return series.groupBy("ticker").applyInPandas(_of_one_ticker, INDICATOR_SCHEMA)
