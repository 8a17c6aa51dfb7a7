"""Default parameters shared by the jobs."""

from __future__ import annotations

import datetime as dt

# Day-over-day move of the raw close, as a fraction, from which a day counts as a split.
SPLIT_THRESHOLD = 0.25
# A close ratio outside this band is taken for a real price move, never a split.
SPLIT_RATIO_MIN = 0.1
SPLIT_RATIO_MAX = 5.0
# Rows in the rolling risk window, the rows of a part of it (whole parts make up the window), and
# trading days per year for annualising.
ROLLING_ROWS = 252
ROLLING_PART = 28
TRADING_DAYS = 252
# Calendar days looked back by the trailing dividend sum (both ends included).
TRAILING_DIVIDEND_DAYS = 365
# Days per year for compound annual growth.
DAYS_PER_YEAR = 365

# Exchange responses carry Republic of China years (Gregorian year minus 1911).
ROC_YEAR_OFFSET = 1911
# Price cells: a year up to this value is a Republic of China year.
PRICE_ROC_MAX_YEAR = 300
# Dividend cells: a year below ROC_YEAR_OFFSET is a ROC year; the result must lie in this range.
DIVIDEND_YEAR_MIN = 1990
DIVIDEND_YEAR_MAX = 2100

# Minimum cells of a usable price row and of a usable dividend row.
PRICE_ROW_CELLS = 9
DIVIDEND_ROW_CELLS = 6

# After a ticker's first month with data, this many empty months in a row end its history.
EMPTY_MONTHS_STOP = 2

# Hours without a usable reply from which a failed request counts as late.
LATE_HOURS = 6.0

# Ticker buckets of each table that the incremental refresh keeps.
TICKER_BUCKETS = 64

# Defaults of the report selection and of the run clock.
DATE_FROM = dt.date(2019, 1, 1)
DATE_TO = dt.date(2027, 1, 8)
AS_OF = dt.date(2027, 1, 8)
KNOWN_AT = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
BENCHMARK = "0070"
DIVIDENDS_AS_OF = dt.date(2026, 9, 30)
BACKFILL_START = dt.date(2019, 1, 1)
BACKFILL_END = dt.date(2100, 12, 31)
RUN_TS = dt.datetime(2027, 1, 9, 0, 0, 0, tzinfo=dt.timezone.utc)
