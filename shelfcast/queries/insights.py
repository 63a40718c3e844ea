"""Reporting queries for demand, assortment, promotions and expected revenue."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import insights
from shelfcast.operators.forecasts import ensemble_mean, get_latest_runs
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.prices import weekly_promotions
from shelfcast.queries.export import ENSEMBLE_MEAN_SQL, LATEST_ORIGIN_SQL
from shelfcast.queries.features import FLAGGED_PRICES_SQL
from shelfcast.queries.grid import CALENDAR_SQL, PANEL_SQL
from shelfcast.sources.retail import RetailData, read_source


def demand_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of zero-sales days, mean sales and upper percentiles by store and department."""
    return insights.demand_profile(build_released_panel(RetailData.read(spark, sf_dir)))


def selling_assortment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate weekly units and distinct items sold to distinguish assortment growth from demand growth."""
    return insights.selling_assortment(
        build_released_panel(RetailData.read(spark, sf_dir))
    )


def promotion_lift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sales lift in flagged weeks for each promotion flag."""
    data = RetailData.read(spark, sf_dir)
    return insights.promotion_lift(
        build_released_panel(data, weekly=weekly_promotions(data.prices))
    )


def forecast_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute expected weekly units and revenue from the latest ensemble forecast."""
    runs, _ = get_latest_runs(read_source(spark, sf_dir, "past_forecasts"))
    return insights.forecast_revenue(
        ensemble_mean(runs), RetailData.read(spark, sf_dir)
    )


def event_price_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize price changes by department for each event's week and the three preceding weeks."""
    return insights.event_price_moves(RetailData.read(spark, sf_dir))


EVENT_PRICE_MOVES_SQL = """
WITH days AS (SELECT *, dense_rank() OVER (ORDER BY wm_yr_wk) AS week_no FROM retail_calendar),
occasions AS (SELECT DISTINCT unnest([event_name_1, event_name_2]) AS event_name, week_no FROM days),
run_ups AS (SELECT *, unnest([0, 1, 2, 3]) AS weeks_before FROM occasions WHERE event_name IS NOT NULL),
prices AS (
    SELECT DISTINCT id, dept_id, week_no, sell_price
    FROM sell_prices JOIN unit_sales USING (store_id, item_id) JOIN days USING (wm_yr_wk)
    WHERE sell_price IS NOT NULL)
SELECT event_name, later.dept_id, weeks_before, count(*) AS n_moves,
    count(*) FILTER (later.sell_price > earlier.sell_price) AS n_rises,
    count(*) FILTER (later.sell_price < earlier.sell_price) AS n_dips,
    avg(later.sell_price / earlier.sell_price) AS mean_ratio
FROM run_ups
JOIN prices later ON later.week_no = run_ups.week_no - weeks_before
JOIN prices earlier ON earlier.id = later.id AND earlier.week_no = later.week_no - 1
GROUP BY ALL
"""

SELLING_ASSORTMENT_SQL = f"""
SELECT state_id, dept_id, wm_yr_wk, sum(sales)::BIGINT AS units, count(DISTINCT item_id) AS n_items
FROM ({PANEL_SQL}) WHERE sales > 0
GROUP BY ALL
"""

PROMOTION_LIFT_SQL = f"""
WITH days AS (
    FROM ({PANEL_SQL}) JOIN ({FLAGGED_PRICES_SQL}) USING (store_id, item_id, wm_yr_wk)
    WHERE sales IS NOT NULL AND sell_price IS NOT NULL),
compared AS (
    SELECT *, avg(sales) FILTER (NOT flagged) OVER (PARTITION BY flag, id) AS usual
    FROM days UNPIVOT (flagged FOR flag IN (on_promotion, ten_prc_promo, prev_wk_promo)))
SELECT flag, store_id, dept_id, count(DISTINCT id) AS n_series, count(*) AS flagged_days,
    sum(sales)::BIGINT AS units, sum(usual) AS expected_units, units / nullif(expected_units, 0) AS lift
FROM compared WHERE flagged AND usual IS NOT NULL
GROUP BY flag, store_id, dept_id
"""

FORECAST_REVENUE_SQL = f"""
SELECT store_id, dept_id, wm_yr_wk, count(*) AS n_cells, count(*) - count(sell_price) AS unpriced_cells,
    sum(sales) AS units, coalesce(sum(sales * sell_price), 0) AS revenue
FROM ({ENSEMBLE_MEAN_SQL})
JOIN unit_sales USING (id)
JOIN ({CALENDAR_SQL}) USING (d)
LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)
WHERE sales IS NOT NULL AND {LATEST_ORIGIN_SQL}
GROUP BY ALL
"""
