"""Landed exchange responses: usability, deduplication and explosion into positional rows.

A landed response row is ``(ticker, month, fetched_at, ok, body, landed_at)``. A response is
*usable* when ``ok`` is true and ``body`` is one JSON object and nothing else; everything else
is a failed request. Bodies are parsed once with ``from_json``, which has no size limit of its
own, and the ``data`` member is read as an array of variants so that one malformed element
never drops its neighbours.

A response is one distinct landed row. Exact copies (about 1% land twice) count once. Where
one request landed with different bodies or times, the later ``landed_at`` and then the
greater body win, the same tie rule used to pick the newest response of a month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens import params, schemas
from fundlens.functions import canonical_ticker, strip_spaces

_BODY = "array<struct<data: array<variant>, end: boolean>>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_body(body: Column) -> Column:
    """The body as a struct with its ``data``, or NULL when it is not a JSON object.

    The parser stops after the first complete value, so text behind the object would go
    unseen. The body is therefore read as the first of two elements of an array: only when
    the second, an end mark, is found in its place was the body one object by itself.
    """
    wrapped = F.from_json(F.concat(F.lit("["), body, F.lit(',{"end":true}]')), _BODY, _STRICT)
    whole = F.filter(F.array(wrapped), lambda w: (F.size(w) == 2) & F.get(w, F.lit(0)).isNotNull() & F.get(w, F.lit(1))["end"])
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def is_usable(ok: Column, body: Column) -> Column:
    """True when the request succeeded and the body is a JSON object."""
    return F.coalesce(ok, F.lit(False)) & parsed_body(body).isNotNull()


def failure_reason(ok: Column, body: Column) -> Column:
    """Why a response is not usable: not_ok, no_body or undecodable; NULL when usable."""
    return (
        F.when(~F.coalesce(ok, F.lit(False)), F.lit("not_ok"))
        .when(body.isNull() | (strip_spaces(body) == ""), F.lit("no_body"))
        .when(~is_usable(ok, body), F.lit("undecodable"))
    )


def data_elements(body: Column) -> Column:
    """The body's ``data`` member as ``array<variant>``; NULL when missing, null or not an array."""
    return variant_data(parsed_body(body))


def variant_data(parsed: Column) -> Column:
    """``data`` of an already parsed body."""
    return parsed["data"]


def element_cells(element: Column) -> Column:
    """An element of ``data`` as ``array<string>``, or NULL when it is not an array."""
    return F.try_variant_get(element, "$", "array<string>")


def data_rows(parsed: Column, min_cells: int) -> Column:
    """Cells of every element of ``data`` (of a parsed body) with at least ``min_cells`` cells."""
    rows = F.transform(variant_data(parsed), element_cells)
    return F.filter(rows, lambda c: F.coalesce(F.size(c) >= min_cells, F.lit(False)))


def with_canonical_ticker(responses: DataFrame) -> DataFrame:
    return responses.withColumn("raw_ticker", F.col("ticker")).withColumn(
        "ticker", canonical_ticker(F.col("ticker"))
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """One row per usable request (canonical ticker, month, fetched_at) with its body.

    Exact copies collapse; the aggregate runs map-side first, so copies of a hot ticker are
    merged before the shuffle.
    """
    r = with_canonical_ticker(responses).filter(is_usable(F.col("ok"), F.col("body")))
    return (
        r.groupBy("ticker", "month", "fetched_at")
        .agg(F.max(F.struct("landed_at", "body")).alias("w"))
        .select("ticker", "month", "fetched_at", "w.landed_at", "w.body")
    )


def explode_rows(usable: DataFrame, min_cells: int, keep: list[str]) -> DataFrame:
    """One row per element of ``data`` that is an array of at least ``min_cells`` cells.

    ``pos`` is the zero-based position of the element in ``data``; JSON nulls inside an
    element stay NULL cells. Strings, nulls and shorter arrays give no rows.
    """
    cells = F.transform(data_elements(F.col("body")), element_cells)
    exploded = usable.select(*keep, F.posexplode(cells).alias("pos", "cells"))
    return exploded.filter(F.coalesce(F.size("cells") >= min_cells, F.lit(False)))


def distinct_replies(responses: DataFrame) -> DataFrame:
    """The landed rows with exact copies dropped: replies that differ in any column stay.

    Copies meet by the hash of the whole row, which also spreads the replies of one hot ticker.
    Few replies land twice, so looking for copies before the exchange would only make each
    reading task hold all bodies of its part of a file. Bodies are parsed after it, in parallel
    over shuffle partitions whatever the layout of the input files, and the exploded rows
    need no deduplication of their own. Replies that differ only in the spelling of the
    ticker are different rows here.
    """
    return responses.repartition(*responses.columns).distinct()


def landed_rows(responses: DataFrame, min_cells: int, keep: list[str]) -> DataFrame:
    """Rows of every usable landed reply, each body parsed once.

    Columns: ``keep`` (from the reply, ticker canonical), ``landed_at``, ``pos`` and
    ``cells``. Copies of a reply give copies of its rows; pass the replies through
    ``distinct_replies`` first where each reply must count once.
    """
    r = with_canonical_ticker(responses).select(
        *keep,
        "landed_at",
        F.when(F.coalesce(F.col("ok"), F.lit(False)), parsed_body(F.col("body"))).alias("parsed"),
    )
    # Unusable bodies give a NULL array, which posexplode turns into no rows, so no filter on
    # the parsed body is needed (one would be pushed below the parse and parse each body
    # twice). The cells are built inside the generator so that the size filter reads the
    # generator's output instead of converting every element a second time.
    exploded = r.select(
        *keep, "landed_at",
        F.posexplode(F.transform(variant_data(F.col("parsed")), element_cells)).alias("pos", "cells"),
    )
    return exploded.select(*keep, "landed_at", F.col("pos").cast("int").alias("pos"), "cells").filter(
        F.coalesce(F.size("cells") >= min_cells, F.lit(False))
    )


def price_response_scan(price_responses: DataFrame) -> DataFrame:
    """Landed monthly price responses as positional rows of display strings."""
    rows = landed_rows(distinct_replies(price_responses), params.PRICE_ROW_CELLS, ["ticker", "month", "fetched_at"])
    return rows.select("ticker", "month", "fetched_at", "pos", "cells")


def dividend_response_scan(dividend_responses: DataFrame) -> DataFrame:
    """Landed dividend responses as positional rows of at least six cells.

    Cell 0 (the code in the reply) is ignored; the ticker is the one that was requested.
    """
    rows = landed_rows(distinct_replies(dividend_responses), params.DIVIDEND_ROW_CELLS, ["ticker", "fetched_at"])
    return rows.select("ticker", "fetched_at", "pos", "cells")


def month_responses(price_responses: DataFrame, valid_row: Callable[[Column], Column]) -> DataFrame:
    """Per canonical ticker and month: the newest usable response and the failure count.

    The newest usable response has the greatest ``fetched_at``, ties going to the later
    ``landed_at`` and then to the greater body; failed requests never win, even when newer.
    Columns: ticker, month, fetched_at, landed_at, body (NULL when the month only failed),
    n_rows (elements with at least nine cells), valid_rows (elements that ``valid_row``
    accepts) and n_failed (distinct failed requests at any time).

    One aggregate over one scan does both: each row is judged usable once (its body parsed
    once), the winner is a ``max`` over the usable rows and the failures a distinct count
    over the failed rows. Spark runs the distinct count in two phases, the first grouped by
    ticker, month and failed row; usable rows carry no failed row, so they are combined
    map-side down to one candidate per task before any shuffle, and only the winners'
    bodies are parsed again, once each, to count their rows.
    """
    r = with_canonical_ticker(price_responses)
    raw = F.struct(F.col("raw_ticker"), *[F.col(c) for c in schemas.RESPONSES.names if c != "ticker"])
    staged = r.select("ticker", "month", "fetched_at", "landed_at", "body", raw.alias("raw"),
                      is_usable(F.col("ok"), F.col("body")).alias("usable"))
    months = staged.groupBy("ticker", "month").agg(
        F.max(F.when(F.col("usable"), F.struct("fetched_at", "landed_at", "body"))).alias("w"),
        F.count_distinct(F.when(~F.col("usable"), F.col("raw"))).alias("n_failed"),
    )
    staged = months.select(
        "ticker", "month", "w", "n_failed", data_rows(parsed_body(F.col("w.body")), params.PRICE_ROW_CELLS).alias("rows")
    )
    has = F.col("w").isNotNull()
    return staged.select(
        "ticker",
        "month",
        F.col("w.fetched_at").alias("fetched_at"),
        F.col("w.landed_at").alias("landed_at"),
        F.col("w.body").alias("body"),
        F.when(has, F.coalesce(F.size("rows"), F.lit(0))).alias("n_rows"),
        F.when(has, F.coalesce(F.size(F.filter("rows", valid_row)), F.lit(0))).cast("bigint").alias("valid_rows"),
        F.coalesce(F.col("n_failed"), F.lit(0)).cast("bigint").alias("n_failed"),
    )


def quarantine_responses(price_responses: DataFrame, dividend_responses: DataFrame, keep_origin: bool = False) -> DataFrame:
    """Distinct landed rows of either feed that are failed requests or undecodable bodies.

    With ``keep_origin`` also ``landed_at`` and ``digest``, a hash of the whole landed row, so that
    rows which differ only in their body or landing time can be told apart.
    """

    def one(df: DataFrame, feed: str) -> DataFrame:
        bad = df.filter(~is_usable(F.col("ok"), F.col("body"))).dropDuplicates()
        return bad.select(
            F.lit(feed).alias("feed"),
            "ticker",
            F.col("month") if feed == "price" else F.lit(None).cast(T.DateType()).alias("month"),
            "fetched_at",
            failure_reason(F.col("ok"), F.col("body")).alias("reason"),
            *([F.col("landed_at"), F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("digest")] if keep_origin else []),
        )

    return one(price_responses, "price").unionByName(one(dividend_responses, "dividend"))


def normalize_tickers(*ticker_columns: DataFrame) -> DataFrame:
    """Every raw ticker spelling with its canonical form and how many input rows carry it."""
    stacked = None
    for df in ticker_columns:
        t = df.select(F.col("ticker").alias("raw"))
        stacked = t if stacked is None else stacked.unionByName(t)
    counted = stacked.filter(F.col("raw").isNotNull()).groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("raw", canonical_ticker(F.col("raw")).alias("canonical"), "rows")
