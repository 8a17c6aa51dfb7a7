"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space, including Unicode spaces such as the ideographic space and NBSP.
_OUTER_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def strip_spaces(col: Column) -> Column:
    """Remove outer white space of any kind (Spark's ``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(col, _OUTER_SPACE, "")


def canonical_ticker(col: Column) -> Column:
    """Canonical ticker: outer white space removed and upper-cased; leading zeros kept."""
    return F.upper(strip_spaces(col))
