"""Column expressions used by the jobs: ticker, date and number parsing.

Every function takes and returns a ``Column`` built from Spark's own functions, so the
parsing stays inside the JVM and inside whole-stage code generation.
"""

from fundlens.functions.dates import parse_dividend_date, parse_exchange_date, parse_price_date
from fundlens.functions.numbers import parse_count, parse_decimal, strip_number
from fundlens.functions.text import canonical_ticker, strip_spaces

__all__ = [
    "canonical_ticker",
    "parse_count",
    "parse_decimal",
    "parse_dividend_date",
    "parse_exchange_date",
    "parse_price_date",
    "strip_number",
    "strip_spaces",
]
