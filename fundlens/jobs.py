"""Named jobs over a folder of tables: one function ``(spark, folder) -> DataFrame`` per job.

``folder`` holds the landed and stored tables as ``<name>.parquet`` (``price_responses``,
``dividend_responses``, ``prices``, ``dividends``, ``funds``). Jobs that commit tables write
into a fresh run folder under the session's shared folder (``spark.checkpoint.dir``) and
return what they wrote, read back. All parameters take their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import params, schemas
from fundlens.operators import anomalies, backtests, cleaning, comparisons, episodes, indicators, mixes, months, reports, universe, versions
from fundlens.operators import metrics as M
from fundlens.plans import ingest, nightly, publish
from fundlens.session import run_dir
from fundlens.sources import responses as R
from fundlens.sources.store import TableStore
from fundlens.sources.tables import read_named, table_scan as _table_scan
from fundlens.streaming import outages, refresh


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_named(spark, folder, name)


def _pd(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "prices"), _t(spark, folder, "dividends")


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, run_dir(spark))


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_metrics(*_pd(spark, folder))


def _selected(spark: SparkSession, folder: str) -> DataFrame:
    return reports.filter_tickers_dates(_metrics(spark, folder))


# Split adjustment and the metric series.

def flag_ex_dividend(spark, folder):
    return M.flag_ex_dividend(*_pd(spark, folder))


def detect_splits(spark, folder):
    return M.detect_splits(*_pd(spark, folder))


def adjusted_close(spark, folder):
    return M.adjusted_close(*_pd(spark, folder))


def write_back_adjusted_close(spark, folder):
    prices, dividends = _pd(spark, folder)
    stored = nightly.run_write_back(_store(spark), prices, dividends)
    return stored.select("ticker", "trade_date", "adjusted_close", "updated_at")


def daily_dividend_total(spark, folder):
    return M.daily_dividend_total(_t(spark, folder, "dividends"))


def attach_daily_dividend(spark, folder):
    return M.attach_daily_dividend(*_pd(spark, folder))


def trailing_dividend_12m(spark, folder):
    return M.trailing_dividend_12m(*_pd(spark, folder))


def daily_price_return(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "daily_return")


def daily_total_return(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "daily_return_tri")


def cumulative_price_return(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "total_return")


def cumulative_total_return(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "tri_total_return")


def drawdown(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "drawdown")


def max_drawdown(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "mdd")


def rolling_return_stats(spark, folder):
    return M.rolling_return_stats(*_pd(spark, folder))


def rolling_volatility(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "vol_252")


def rolling_sharpe(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "sharpe_252d")


def trailing_dividend_yield(spark, folder):
    return M.metric_columns(*_pd(spark, folder), "dividend_yield_12m")


def daily_metrics(spark, folder):
    """The metric history, after writing the adjusted close back and materializing the metrics."""
    store, (prices, dividends) = _store(spark), _pd(spark, folder)
    return nightly.run_metrics(store, nightly.run_write_back(store, prices, dividends), dividends)


def daily_metrics_adjusted_dividends(spark, folder):
    return M.daily_metrics(*_pd(spark, folder), adjust_dividends=True)


def seed_adjusted_close(spark, folder):
    prices = _t(spark, folder, "prices")
    return prices.select("ticker", "trade_date", "close", F.coalesce("adjusted_close", F.col("close").cast(schemas.ADJUSTED_DECIMAL)).alias("adjusted_close"))


def latest_snapshot(spark, folder):
    return M.latest_snapshot(_metrics(spark, folder))


def latest_total_return(spark, folder):
    return M.latest_snapshot(M.metric_columns(*_pd(spark, folder), "total_return", "tri_total_return"))


def drawdown_episodes(spark, folder):
    return episodes.drawdown_episodes(_metrics(spark, folder))


def dividend_calendar(spark, folder):
    return reports.dividend_calendar(_t(spark, folder, "dividends"))


def dividend_gap_recovery(spark, folder):
    return episodes.dividend_gap_recovery(M.adjusted_close(*_pd(spark, folder)), _t(spark, folder, "dividends"))


def technical_indicators(spark, folder):
    return indicators.technical_indicators(M.adjusted_close(*_pd(spark, folder)))


def holding_period_outcomes(spark, folder):
    return backtests.holding_periods(M.metric_columns(*_pd(spark, folder), "tri_total_return"))


def similar_funds(spark, folder):
    return comparisons.similar_funds(M.metric_columns(*_pd(spark, folder), "daily_return_tri"))


def lowest_risk_mix(spark, folder):
    return mixes.lowest_risk_mixes(M.metric_columns(*_pd(spark, folder), "tri_total_return"), _t(spark, folder, "funds"), _store(spark))


def unusual_returns(spark, folder):
    return anomalies.unusual_returns(M.metric_columns(*_pd(spark, folder), "daily_return_tri"))


def missed_sessions(spark, folder):
    return anomalies.missed_sessions(_t(spark, folder, "prices"))


def dividend_rhythm(spark, folder):
    return reports.dividend_rhythm(_t(spark, folder, "dividends"))


# Reports over the selected period.

def _selected_once(spark: SparkSession, folder: str) -> DataFrame:
    """The selected days with their total return index, written down for jobs that read them more than once."""
    store = _store(spark)
    store.write("selected", _selected(spark, folder).select("ticker", "trade_date", "tri_total_return"))
    return store.read("selected")


def category_portfolio_backtest(spark, folder):
    return backtests.category_portfolios(_selected_once(spark, folder), _t(spark, folder, "funds"))


def benchmark_comparison(spark, folder):
    return comparisons.benchmark_comparison(_selected_once(spark, folder))


def savings_plan_backtest(spark, folder):
    return backtests.savings_plans(_selected(spark, folder))


def metrics_projection(spark, folder):
    return _metrics(spark, folder).select(*schemas.REPORTING_COLUMNS)


def filter_tickers_dates(spark, folder):
    return _selected(spark, folder).select("ticker", "trade_date", "tri_total_return", "drawdown")


def attach_category(spark, folder):
    out = universe.attach_category(_metrics(spark, folder), _t(spark, folder, "funds"))
    return out.select("ticker", "trade_date", "name", "category")


def card_total_return(spark, folder):
    return reports.card_total_return(_selected(spark, folder))


def card_cagr(spark, folder):
    return reports.card_cagr(_selected(spark, folder))


def monthly_return_curve(spark, folder):
    return reports.monthly_return_curve(_selected(spark, folder))


def month_end_return_curve(spark, folder):
    return reports.month_end_return_curve(_selected(spark, folder))


def period_total_return(spark, folder):
    return reports.period_total_return(_selected(spark, folder))


def period_cagr(spark, folder):
    return reports.period_cagr(_selected(spark, folder))


def period_max_drawdown(spark, folder):
    return reports.period_max_drawdown(_selected(spark, folder))


def period_volatility(spark, folder):
    return reports.period_volatility(_selected(spark, folder))


def period_sharpe(spark, folder):
    return reports.period_sharpe(_selected(spark, folder))


def average_dividend_yield(spark, folder):
    return reports.average_dividend_yield(_selected(spark, folder))


def category_comparison(spark, folder):
    return reports.category_comparison(_selected(spark, folder), _t(spark, folder, "funds"))


def fund_period_scorecard(spark, folder):
    return reports.fund_period_scorecard(_selected(spark, folder), _t(spark, folder, "funds"))


def select_universe(spark, folder):
    return universe.select_universe(_t(spark, folder, "funds"))


# Scans, cleaning and ingestion bookkeeping.

def table_scan(spark, folder):
    return _table_scan(*_pd(spark, folder))


def distinct_tickers(spark, folder):
    return _t(spark, folder, "prices").select("ticker").distinct()


def last_trade_date(spark, folder):
    prices = _t(spark, folder, "prices")
    return prices.groupBy("ticker").agg(F.max("trade_date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))


def backfill_plan(spark, folder):
    return months.backfill_plan(_t(spark, folder, "funds"))


def resume_backfill_plan(spark, folder):
    return months.resume_backfill_plan(_t(spark, folder, "funds"), _t(spark, folder, "price_responses"))


def price_response_scan(spark, folder):
    return R.price_response_scan(_t(spark, folder, "price_responses"))


def dividend_response_scan(spark, folder):
    return R.dividend_response_scan(_t(spark, folder, "dividend_responses"))


def normalize_date_columns(spark, folder):
    return cleaning.normalize_date_columns(
        R.price_response_scan(_t(spark, folder, "price_responses")),
        R.dividend_response_scan(_t(spark, folder, "dividend_responses")),
    )


def normalize_number_columns(spark, folder):
    return cleaning.normalize_number_columns(R.price_response_scan(_t(spark, folder, "price_responses")))


def normalize_tickers(spark, folder):
    return R.normalize_tickers(
        _t(spark, folder, "price_responses"), _t(spark, folder, "dividend_responses"), _t(spark, folder, "funds")
    )


def clean_prices(spark, folder):
    return cleaning.clean_prices(_t(spark, folder, "price_responses")).drop("landed_at")


def union_price_batches(spark, folder):
    return cleaning.union_price_batches(_t(spark, folder, "price_responses"))


def recover_dividend_cash(spark, folder):
    return cleaning.recover_dividend_cash(_t(spark, folder, "dividend_responses"))


def clean_dividends(spark, folder):
    return cleaning.clean_dividends(_t(spark, folder, "dividend_responses"))


def merge_same_day_dividends(spark, folder):
    return cleaning.merge_same_day_dividends(_t(spark, folder, "dividend_responses"))


def latest_response_per_month(spark, folder):
    return months.latest_response_per_month(_t(spark, folder, "price_responses"))


def quarantine_responses(spark, folder):
    store = _store(spark)
    bad = R.quarantine_responses(_t(spark, folder, "price_responses"), _t(spark, folder, "dividend_responses"))
    store.write("quarantine", bad)
    return store.read("quarantine")


def ingest_report(spark, folder):
    return months.ingest_report(_t(spark, folder, "price_responses"))


def stale_prices(spark, folder):
    return months.stale_prices(_t(spark, folder, "price_responses"), _t(spark, folder, "prices"))


def empty_month_cutoff(spark, folder):
    return months.empty_month_cutoff(_t(spark, folder, "price_responses"))


def latest_bar(spark, folder):
    return cleaning.latest_bar(_t(spark, folder, "price_responses"))


# Upserts and jobs that commit tables.

def keyed_upsert(spark, folder):
    store = _store(spark)
    merged = ingest.keyed_upsert(_t(spark, folder, "price_responses"), _t(spark, folder, "prices"))
    store.write("prices", merged.select(*schemas.PRICES.names))
    return store.read("prices", schemas.PRICES)


def upsert_audit_columns(spark, folder):
    merged = ingest.keyed_upsert(_t(spark, folder, "price_responses"), _t(spark, folder, "prices"))
    return merged.select("ticker", "trade_date", "action", "created_at", "updated_at")


def ingest_price_history(spark, folder):
    return ingest.run_price_ingestion(_store(spark), _t(spark, folder, "price_responses"), _t(spark, folder, "prices"))


def ingest_dividend_history(spark, folder):
    return ingest.run_dividend_ingestion(
        _store(spark), _t(spark, folder, "dividend_responses"), _t(spark, folder, "dividends")
    ).select(*schemas.DIVIDENDS.names)


def ingest_history(spark, folder):
    prices, dividends = ingest.run_ingest_history(
        _store(spark),
        _t(spark, folder, "price_responses"),
        _t(spark, folder, "dividend_responses"),
        *_pd(spark, folder),
    )
    return ingest.stored_keys(prices, dividends)


def price_history_versions(spark, folder):
    store = _store(spark)
    store.write("price_versions", versions.price_versions(_t(spark, folder, "price_responses")))
    return store.read("price_versions")


def restated_returns(spark, folder):
    """Compares the state at the default moment with now, from the landed replies of both feeds alone."""
    paid = _t(spark, folder, "dividend_responses")
    none_stored = spark.createDataFrame([], schemas.DIVIDENDS)
    then, now = (ingest.ingest_dividend_history(r, none_stored) for r in (paid.filter(F.col("fetched_at") <= F.lit(params.KNOWN_AT)), paid))
    return versions.restated_returns(price_history_versions(spark, folder), then, now)


def refresh_latest_bars(spark, folder):
    store = _store(spark)
    merged = ingest.refresh_latest_bars(_t(spark, folder, "price_responses"), _t(spark, folder, "prices"))
    store.write("prices", merged.select(*schemas.PRICES.names))
    return store.read("prices", schemas.PRICES)


def materialize_metrics(spark, folder):
    return nightly.run_materialize(_store(spark), _metrics(spark, folder))


def nightly_etl(spark, folder):
    return nightly.run_nightly_etl(
        _store(spark),
        _t(spark, folder, "price_responses"),
        _t(spark, folder, "dividend_responses"),
        *_pd(spark, folder),
    )


def partitioned_load(spark, folder):
    return publish.partitioned_load(_store(spark), "raw_prices", _t(spark, folder, "prices"), "trade_date")


def publish_views(spark, folder):
    store = _store(spark)
    prices, dividends = _pd(spark, folder)
    store.write("prices", prices)
    store.write("dividends", dividends)
    nightly.run_materialize(store, M.daily_metrics(prices, dividends))
    return publish.publish_views(spark, store)


def publish_snapshot_table(spark, folder):
    return publish.publish_snapshot_table(spark, _store(spark), _metrics(spark, folder))


def publish_analytics(spark, folder):
    return publish.run_publish_analytics(spark, _store(spark), *_pd(spark, folder))


def incremental_refresh(spark, folder):
    return refresh.incremental_refresh_from_folder(spark, folder, run_dir(spark))


def incremental_dividend_refresh(spark, folder):
    return refresh.incremental_dividend_refresh_from_folder(spark, folder, run_dir(spark))


def late_replies(spark, folder):
    return outages.late_replies(spark, folder, run_dir(spark), files="price_responses.parquet")
