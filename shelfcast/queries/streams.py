"""Streaming jobs backfilled from the stored tables. Each query returns its output table's final state."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DAY_KEY
from shelfcast.queries.export import FORECASTS_SQL
from shelfcast.queries.features import (
    FLAGGED_PRICES_SQL,
    HISTORY_COLUMNS_SQL,
    with_daily_terms_sql,
)
from shelfcast.queries.updates import (
    LATEST_REPORTS_SQL,
    UPDATED_PANEL_SQL,
    new_live_tables,
)
from shelfcast.session import new_scratch_path
from shelfcast.sources.retail import read_source, sales_timeline
from shelfcast.streaming import prices, sales
from shelfcast.streaming.feeds import replay_as_stream


def stream_latest_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the latest sales per series and day, handling late, duplicate and corrected reports."""
    reports, job_dir = _prepare_backfill(spark, sf_dir, "sales_reports")
    latest_sales = sales.latest_sales(reports, job_dir).catch_up()
    return latest_sales.select(*DAY_KEY, "report_id", "store_id", "sales", "n_reports")


def stream_item_daily_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each item's mean daily sales across stores, retracting values superseded by corrections."""
    reports, job_dir = _prepare_backfill(spark, sf_dir, "sales_reports")
    series = read_source(spark, sf_dir, "unit_sales")
    return sales.item_daily_mean(
        reports, series, sales_timeline(series).end_day, job_dir
    ).catch_up()


def stream_feature_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh each series' latest rolling and lag features as incoming reports update its history."""
    reports, job_dir = _prepare_backfill(spark, sf_dir, "sales_reports")
    return sales.scoring_features(
        reports, new_live_tables(spark, sf_dir).panel, job_dir
    ).catch_up()


def stream_forecast_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each saved forecast run's daily RMSE per store as actual sales are reported."""
    reports, job_dir = _prepare_backfill(spark, sf_dir, "sales_reports")
    forecasts = read_source(spark, sf_dir, "past_forecasts")
    return sales.forecast_error(reports, forecasts, job_dir).catch_up()


def stream_price_promotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the current price statistics and promotion flags per store and item as prices arrive."""
    return prices.current_promotions(
        *_prepare_backfill(spark, sf_dir, "sell_prices")
    ).catch_up()


def _prepare_backfill(
    spark: SparkSession, sf_dir: str, table_name: str
) -> tuple[DataFrame, str]:
    """Return a stream that replays a source table, and a new scratch directory for the consuming job."""
    job_dir = new_scratch_path(spark, "stream")
    return (
        replay_as_stream(read_source(spark, sf_dir, table_name), f"{job_dir}/feed"),
        job_dir,
    )


REPORTED_ITEM_MEANS_SQL = f"""
SELECT item_id, d, count(sales) AS n_series, coalesce(sum(sales), 0)::BIGINT AS units,
    avg(sales) AS mean_sales
FROM ({LATEST_REPORTS_SQL}) JOIN unit_sales USING (id)
WHERE d BETWEEN 1 AND 1969
GROUP BY ALL
"""

LATEST_FEATURES_SQL = f"""
SELECT id, d, {HISTORY_COLUMNS_SQL}
FROM ({with_daily_terms_sql(UPDATED_PANEL_SQL)})
QUALIFY d = max(d) FILTER (sales IS NOT NULL) OVER (PARTITION BY id)
"""

REPORTED_FORECAST_ERROR_SQL = f"""
SELECT forecaster, origin_d, run.store_id, d, count(*) AS n_pairs,
    sum(latest.sales)::BIGINT AS actual_units, sqrt(avg((run.sales - latest.sales) ^ 2)) AS rmse
FROM ({FORECASTS_SQL}) run JOIN ({LATEST_REPORTS_SQL}) latest USING (id, d)
WHERE run.sales IS NOT NULL AND latest.sales IS NOT NULL
GROUP BY ALL
"""

CURRENT_PROMOTIONS_SQL = f"""
FROM ({FLAGGED_PRICES_SQL}) QUALIFY wm_yr_wk = max(wm_yr_wk) OVER (PARTITION BY store_id, item_id)
"""
