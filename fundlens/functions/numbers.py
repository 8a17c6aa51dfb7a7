"""Display numbers (``1,234.50``, ``+0.35``, ``--``) to exact decimals and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.functions.text import strip_spaces


def strip_number(col: Column) -> Column:
    """Remove thousands separators, then outer white space."""
    return strip_spaces(F.replace(col, F.lit(","), F.lit("")))


def parse_decimal(col: Column, precision: int, scale: int) -> Column:
    """Exact decimal, rounded half up to ``scale``; NULL for non-numbers and overflow.

    A finite number with an optional sign, fraction and exponent parses; '--', 'X0.00',
    'NaN', 'inf', empty text and words do not.
    """
    return strip_number(col).try_cast(f"decimal({precision},{scale})")


def parse_count(col: Column, data_type: str = "bigint") -> Column:
    """Whole count: the value as decimal(18,4), truncated toward zero (-12.7 gives -12)."""
    return parse_decimal(col, 18, 4).try_cast("bigint").try_cast(data_type)
