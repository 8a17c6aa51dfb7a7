"""Typing positional response cells into price rows and dividend events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens import params
from fundlens.functions import (
    parse_count,
    parse_decimal,
    parse_price_date,
    strip_number,
)
from fundlens.functions.dates import date_from_parts, date_parts
from fundlens.sources import responses as R

# Positions of the cells of a daily price row: date, shares, value, open, high, low, close,
# change, trades. The change cell is not stored.
PRICE_CELL = {"trade_date": 0, "volume": 1, "amount": 2, "open": 3, "high": 4, "low": 5, "close": 6, "trades": 8}
PRICE_COLUMNS = ["ticker", "trade_date", "volume", "amount", "open", "high", "low", "close", "trades"]

# A cash amount written in a later cell of the wider dividend layout: a decimal with a point.
_LATER_CASH = r"^-?[0-9]+[.][0-9]+$"
_LATER_CASH_MAX_LEN = 12


def cell(cells: Column, i: int) -> Column:
    return F.get(cells, i)


def price_fields(cells: Column, trade_date: Column | None = None) -> dict[str, Column]:
    """Typed price columns of one row of cells (no filtering)."""
    return {
        "trade_date": parse_price_date(cell(cells, PRICE_CELL["trade_date"])) if trade_date is None else trade_date,
        "volume": parse_count(cell(cells, PRICE_CELL["volume"])),
        "amount": parse_count(cell(cells, PRICE_CELL["amount"])),
        "open": parse_decimal(cell(cells, PRICE_CELL["open"]), 12, 3),
        "high": parse_decimal(cell(cells, PRICE_CELL["high"]), 12, 3),
        "low": parse_decimal(cell(cells, PRICE_CELL["low"]), 12, 3),
        "close": parse_decimal(cell(cells, PRICE_CELL["close"]), 12, 3),
        "trades": parse_count(cell(cells, PRICE_CELL["trades"]), "int"),
    }


def is_valid_price_row(cells: Column) -> Column:
    """A row is kept when it has nine cells and both its date and its close parse."""
    f = price_fields(cells)
    return (
        F.coalesce(F.size(cells) >= params.PRICE_ROW_CELLS, F.lit(False))
        & f["trade_date"].isNotNull()
        & f["close"].isNotNull()
    )


def typed_then_filtered(df: DataFrame, keep: list[str], typed: list[Column], condition: Column) -> DataFrame:
    """Project ``keep`` plus the ``typed`` columns, then keep the rows meeting ``condition``.

    The typed values come out of a one-row generator: Catalyst pushes a filter through
    projections by inlining their expressions, which would parse every cell twice (once to
    test, once to keep); a predicate on generated columns stays after the generator.
    """
    generated = df.select(*keep, F.inline(F.array(F.struct(*typed))))
    return generated.filter(condition)


def type_price_rows(rows: DataFrame, keep: list[str]) -> DataFrame:
    """Typed price rows from ``cells``; rows without a date or a close are rejected."""
    keep = [k for k in keep if k != "cells"]
    staged = rows.select(*keep, "cells", date_parts(cell(F.col("cells"), PRICE_CELL["trade_date"])).alias("_parts"))
    f = price_fields(F.col("cells"), trade_date=date_from_parts(F.col("_parts"), "price"))
    return typed_then_filtered(
        staged,
        keep,
        [f[c].alias(c) for c in PRICE_COLUMNS[1:]],
        F.col("trade_date").isNotNull() & F.col("close").isNotNull(),
    )


def price_rows_with_copies(price_responses: DataFrame) -> DataFrame:
    """Cleaned price rows of every usable response, copies of a landed reply included.

    Columns: the price columns, ``fetched_at``, ``landed_at`` and ``pos``. A job that keeps
    one row per key anyway (such as an upsert) can take these rows as they are, since copies
    of a reply give equal rows, and save the shuffle that drops the copies.
    """
    rows = R.landed_rows(price_responses, params.PRICE_ROW_CELLS, ["ticker", "fetched_at"])
    return type_price_rows(rows, ["ticker", "fetched_at", "landed_at", "pos", "cells"])


def clean_prices(price_responses: DataFrame) -> DataFrame:
    """Every cleaned price row of every usable response, with its origin (fetched_at, pos).

    A date fetched in several responses appears once per response; nothing is deduplicated
    beyond exact copies of a landed response.
    """
    typed = price_rows_with_copies(R.distinct_replies(price_responses))
    return typed.select(*PRICE_COLUMNS, "fetched_at", "pos", "landed_at")


def union_price_batches(price_responses: DataFrame) -> DataFrame:
    """Cleaned rows of all responses stacked into one batch, repeats kept, origin attached."""
    return clean_prices(price_responses).drop("landed_at")


def normalize_date_columns(price_rows: DataFrame, dividend_rows: DataFrame) -> DataFrame:
    """Each distinct raw date text of the price and dividend cells, under both year rules."""
    raw = price_rows.select(cell(F.col("cells"), 0).alias("raw")).unionByName(
        dividend_rows.select(F.explode(F.slice("cells", 3, 3)).alias("raw"))
    )
    distinct = raw.filter(F.col("raw").isNotNull()).distinct()
    staged = distinct.select("raw", date_parts(F.col("raw")).alias("parts"))
    return staged.select(
        "raw",
        date_from_parts(F.col("parts"), "price").alias("price_date"),
        date_from_parts(F.col("parts"), "dividend").alias("dividend_date"),
    )


def normalize_number_columns(price_rows: DataFrame) -> DataFrame:
    """Each distinct raw numeric cell (cells 1 to 8) as an exact decimal and a truncated count."""
    raw = price_rows.select(F.explode(F.slice("cells", 2, 8)).alias("raw"))
    distinct = raw.filter(F.col("raw").isNotNull()).distinct()
    return distinct.select(
        "raw",
        parse_decimal(F.col("raw"), 18, 4).alias("value"),
        parse_count(F.col("raw")).alias("count"),
    )


def recover_cash(cells: Column) -> Column:
    """Cash of a dividend row: cell 5 when numeric, else the first later decimal-looking cell.

    A number in cell 5 that the stored type can't hold gives NULL, not a later cell.
    """
    fifth = strip_number(cell(cells, 5))
    later = F.filter(
        F.slice(cells, 7, F.greatest(F.size(cells), F.lit(1))),
        lambda c: strip_number(c).rlike(_LATER_CASH) & (F.length(strip_number(c)) <= _LATER_CASH_MAX_LEN),
    )
    return F.when(fifth.try_cast("decimal(38,10)").isNotNull(), fifth.try_cast("decimal(12,4)")).otherwise(
        strip_number(F.get(later, 0)).try_cast("decimal(12,4)")
    )


def dividend_rows(dividend_responses: DataFrame) -> DataFrame:
    """Exploded dividend rows of usable responses, each landed reply counted once."""
    told_apart = R.distinct_replies(dividend_responses).withColumn("reply", F.struct("ticker", F.sha2("body", 256).alias("digest")))
    return R.landed_rows(told_apart, params.DIVIDEND_ROW_CELLS, ["ticker", "fetched_at", "reply"])


def recover_dividend_cash(dividend_responses: DataFrame) -> DataFrame:
    rows = dividend_rows(dividend_responses)
    return rows.select("ticker", "fetched_at", "pos", recover_cash(F.col("cells")).alias("cash"))


def clean_dividends(dividend_responses: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Dividend events: rows with an ex-date and cash; missing record/payable dates default to ex."""
    rows = dividend_rows(dividend_responses)
    c = F.col("cells")
    staged = rows.select(
        "ticker", "fetched_at", "landed_at", "reply", "pos", "cells",
        *[date_parts(cell(c, i)).alias(f"_parts{i}") for i in (2, 3, 4)],
    )
    typed = typed_then_filtered(
        staged,
        ["ticker", "fetched_at", "landed_at", "reply", "pos"],
        [
            cell(c, 1).alias("short_name"),
            date_from_parts(F.col("_parts2"), "dividend").alias("ex_date"),
            date_from_parts(F.col("_parts3"), "dividend").alias("record_date"),
            date_from_parts(F.col("_parts4"), "dividend").alias("payable_date"),
            recover_cash(c).alias("cash_dividend"),
        ],
        F.col("ex_date").isNotNull() & F.col("cash_dividend").isNotNull(),
    )
    out = typed.select(
        "ticker",
        "fetched_at",
        "pos",
        "short_name",
        "ex_date",
        F.coalesce("record_date", "ex_date").alias("record_date"),
        F.coalesce("payable_date", "ex_date").alias("payable_date"),
        "cash_dividend",
        "landed_at",
        "reply",
    )
    return out if keep_landed else out.drop("landed_at", "reply")


def merge_same_day_dividends(dividend_responses: DataFrame, keep_landed: bool = False) -> DataFrame:
    """Within one response, add up events that share an ex-date; name and dates of the first row.

    Identical rows inside a reply are separate real payments and are added; a reply that
    landed twice is one response and is merged once. Nothing is merged across responses:
    where one request landed in several different replies, the last to land is taken. A sum that
    the stored type can't hold is NULL.
    """
    events = clean_dividends(dividend_responses, keep_landed=True)
    replies = events.groupBy("ticker", "fetched_at", "ex_date", "landed_at", "reply").agg(
        F.sum("cash_dividend").try_cast("decimal(12,4)").alias("cash_dividend"),
        F.min_by(F.struct("short_name", "record_date", "payable_date"), "pos").alias("first"),
    )
    last = F.max(F.struct("landed_at", "reply", "cash_dividend", "first")).alias("last")
    merged = replies.groupBy("ticker", "fetched_at", "ex_date").agg(last).select("ticker", "fetched_at", "ex_date", "last.*")
    out = merged.select(
        "ticker", "fetched_at", "ex_date", "first.short_name", "first.record_date", "first.payable_date",
        "cash_dividend", "landed_at",
    )
    return out if keep_landed else out.drop("landed_at")


def latest_bar(price_responses: DataFrame, as_of=params.AS_OF) -> DataFrame:
    """Each ticker's last listed bar from its newest non-empty response for the month of as_of.

    Responses without data or with an empty data array are skipped, so an older response of
    the month may serve. The last element by position is typed as a price row; a ticker whose
    last element does not pass the cleaning contributes no row.
    """
    month = F.trunc(F.lit(as_of).cast("date"), "month")
    replies = R.with_canonical_ticker(price_responses).filter((F.col("month") == month) & F.col("ok"))
    filled = replies.select("ticker", "fetched_at", "landed_at", "body", R.data_elements(F.col("body")).alias("data")).filter(F.size("data") > 0)
    cells = R.element_cells(F.element_at("data", -1))
    last = filled.groupBy("ticker").agg(F.max_by(cells, F.struct("fetched_at", "landed_at", "body")).alias("cells"))
    last = last.filter(F.coalesce(F.size("cells") >= params.PRICE_ROW_CELLS, F.lit(False)))
    return type_price_rows(last, ["ticker"]).select(*PRICE_COLUMNS)
