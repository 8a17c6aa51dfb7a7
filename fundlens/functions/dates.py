"""Exchange date cells to dates.

Responses write dates in Republic of China (ROC) years (``113/01/02``) and sometimes in
Gregorian years, with full-width characters, CJK year/month/day markers or trailing noise.
One parser handles all of them; only the year rule differs between price and dividend cells.

Parsing runs in two steps so that the text is cleaned and split once per cell:
``date_parts`` turns the text into integers (part count, year, month, day) and
``date_from_parts`` applies a year rule and builds the date. Run them as two projections of a
DataFrame where you can; ``parse_exchange_date`` binds them inside one Column expression, for use
where no projection is possible, such as in a lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens import params

# Full-width digits, slash, hyphen and full stop fold to ASCII; the CJK year and month markers
# become '/', and the day marker has no counterpart, so translate() deletes it.
_FOLD_FROM = "０１２３４５６７８９／－．年月日"
_FOLD_TO = "0123456789/-.//"
RULES = ("price", "dividend")


def _cleaned_and_split(col: Column) -> Column:
    text = F.regexp_replace(F.translate(col, _FOLD_FROM, _FOLD_TO), r"[^0-9/\-]", "")
    return F.split(text, r"[/\-]")


def _as_integers(parts: Column) -> Column:
    return F.struct(
        F.size(parts).alias("n"),
        F.get(parts, 0).try_cast("int").alias("y"),
        F.get(parts, 1).try_cast("int").alias("m"),
        F.get(parts, 2).try_cast("int").alias("d"),
    )


def date_parts(col: Column) -> Column:
    """``struct<n, y, m, d>``: the cleaned text split on '/' or '-', as integers.

    Every character other than a digit, '/' or '-' is dropped after folding, which also
    removes outer white space and noise such as a trailing '*'.
    """
    return _as_integers(_cleaned_and_split(col))


def _make_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date, or NULL for an impossible one (such as 30 February).

    Built arithmetically, so that invalid input never raises under ANSI mode and no text is
    formatted and re-parsed per row.
    """
    ym_ok = year.between(1, 9999) & month.between(1, 12)
    first = F.when(ym_ok, F.make_date(year, month, F.lit(1)))
    day_ok = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(day_ok, F.date_add(first, day - F.lit(1)))


def date_from_parts(parts: Column, rule: str) -> Column:
    """Apply the ``"price"`` or ``"dividend"`` year rule to ``date_parts`` output.

    Price rule: a year up to 300 is a ROC year. Dividend rule: a year below 1911 is a ROC year,
    and the Gregorian result must lie in 1990..2100. Anything but exactly three parts is NULL.
    """
    year, month, day = parts["y"], parts["m"], parts["d"]
    three = parts["n"] == 3
    if rule == "price":
        full_year = F.when(year <= params.PRICE_ROC_MAX_YEAR, year + params.ROC_YEAR_OFFSET).otherwise(year)
        ok = three
    elif rule == "dividend":
        full_year = F.when(year < params.ROC_YEAR_OFFSET, year + params.ROC_YEAR_OFFSET).otherwise(year)
        ok = three & full_year.between(params.DIVIDEND_YEAR_MIN, params.DIVIDEND_YEAR_MAX)
    else:
        raise ValueError(f"unknown date rule {rule!r}; expected one of {RULES}")
    return F.when(ok, _make_date(full_year, month, day))


def parse_exchange_date(col: Column, rule: str) -> Column:
    """Parse a date cell under a year rule; NULL if invalid. One Column expression.

    Each step is bound by a lambda: Spark shares no repeated expressions inside a lambda, so the
    text would else be cleaned and split once for every part that is read.
    """
    parts = F.transform(F.array(_cleaned_and_split(col)), _as_integers)
    return F.get(F.transform(parts, lambda p: date_from_parts(p, rule)), 0)


def parse_price_date(col: Column) -> Column:
    return parse_exchange_date(col, "price")


def parse_dividend_date(col: Column) -> Column:
    return parse_exchange_date(col, "dividend")
