"""fundlens: daily price, dividend and risk analytics for listed funds, written for Spark.

The library turns landed exchange responses into keyed price and dividend tables, corrects
prices for share splits, and computes each fund's return, risk and yield series together
with period reports, upserts and an incremental refresh. Every job is a function from
DataFrames to DataFrames; only the functions in ``plans`` and ``streaming`` write tables.
"""

__version__ = "0.1.0"
