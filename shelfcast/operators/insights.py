"""Summary reports on demand, promotions and forecasts for planners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    EVENT_NAME_COLUMNS,
    STORE_ITEM_KEY,
    PRICE_KEY,
    PROMOTION_FLAGS,
)
from shelfcast.functions.flags import is_zero
from shelfcast.operators.prices import deduplicate_prices
from shelfcast.sources.retail import RetailData

STORE_DEPT = ("store_id", "dept_id")
PERCENTILES = (50, 90, 99)


def demand_profile(panel: DataFrame, by: Sequence[str] = STORE_DEPT) -> DataFrame:
    """Profile the sparsity and upper tail of daily sales. Percentiles have a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "sales", [percentile / 100 for percentile in PERCENTILES], 10_000
    )
    return (
        panel.dropna(subset="sales")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(is_zero(F.col("sales"))).alias("zero_share"),
            F.avg("sales").alias("mean_sales"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def selling_assortment(
    panel: DataFrame, by: Sequence[str] = ("state_id", "dept_id")
) -> DataFrame:
    """Count the units and distinct items sold per group and week.

    The distinct count is exact: Spark shuffles by item first, so a large group is distributed across all tasks.
    """
    return (
        panel.filter("sales > 0")
        .groupBy(*by, "wm_yr_wk")
        .agg(
            F.expr("sum(bigint(sales)) AS units"),
            F.count_distinct("item_id").alias("n_items"),
        )
    )


def promotion_lift(
    flagged_panel: DataFrame, by: Sequence[str] = STORE_DEPT
) -> DataFrame:
    """Compute lift per flag: units sold on flagged days relative to the same series' mean on other days."""
    flag_aggregates = [
        F.expr(f"""struct(
            '{flag}' AS flag,
            count_if({flag}) AS days,
            sum(IF({flag}, bigint(sales), 0)) AS units,
            avg(IF({flag}, NULL, sales)) AS usual_sales)""") for flag in PROMOTION_FLAGS
    ]
    return (
        flagged_panel.dropna(subset=["sales", "sell_price"])
        .groupBy("id", *by)
        .agg(F.array(*flag_aggregates).alias("tallies"))
        .select(*by, F.inline("tallies"))
        .filter("days > 0 AND usual_sales IS NOT NULL")
        .groupBy("flag", *by)
        .agg(
            F.count("*").alias("n_series"),
            F.sum("days").alias("flagged_days"),
            F.sum("units").alias("units"),
            F.expr("sum(days * usual_sales)").alias("expected_units"),
        )
        .withColumn("lift", F.try_divide("units", "expected_units"))
    )


def forecast_revenue(forecast: DataFrame, data: RetailData) -> DataFrame:
    """Aggregate forecast units and revenue at shelf prices by store, department and week."""
    weekly_forecast = (
        forecast.dropna(subset="sales")
        .join(F.broadcast(data.calendar.select("d", "wm_yr_wk")), "d")
        .groupBy("id", "wm_yr_wk")
        .agg(F.count("*").alias("cells"), F.sum("sales").alias("sales"))
    )
    return (
        weekly_forecast.join(data.series.hint("merge"), "id")
        .join(deduplicate_prices(data.prices), PRICE_KEY, "left")
        .groupBy(*STORE_DEPT, "wm_yr_wk")
        .agg(
            F.sum("cells").alias("n_cells"),
            F.expr("sum(IF(sell_price IS NULL, cells, 0))").alias("unpriced_cells"),
            F.sum("sales").alias("units"),
            F.expr("sum(sales * nvl(sell_price, 0))").alias("revenue"),
        )
    )


def event_price_moves(data: RetailData, max_weeks_before: int = 3) -> DataFrame:
    """Summarize week-over-week price changes leading up to each event, by department.

    A change requires prices in two consecutive calendar weeks. Changes are pre-aggregated by department
    and week before the join to the events table, whose size is bounded by the calendar.
    """
    calendar = data.calendar.withColumn(
        "week_no", F.dense_rank().over(Window.orderBy("wm_yr_wk"))
    )
    weeks = calendar.select("wm_yr_wk", "week_no").distinct()
    event_lead_weeks = (
        calendar.select(
            F.explode(F.array_compact(F.array(*EVENT_NAME_COLUMNS))).alias(
                "event_name"
            ),
            "week_no",
        )
        .distinct()
        .withColumn(
            "weeks_before", F.explode(F.sequence(F.lit(0), F.lit(max_weeks_before)))
        )
        .withColumn("week_no", F.expr("week_no - weeks_before"))
    )
    previous_row = F.lag(F.struct("week_no", "sell_price")).over(
        Window.partitionBy(*STORE_ITEM_KEY).orderBy("week_no")
    )
    weekly_changes = (
        deduplicate_prices(data.prices.dropna())
        .join(F.broadcast(weeks), "wm_yr_wk")
        .withColumn("earlier", previous_row)
        .filter("earlier.week_no = week_no - 1")
        .join(data.series.hint("merge"), STORE_ITEM_KEY)
        .groupBy("dept_id", "week_no")
        .agg(
            F.count("*").alias("n_moves"),
            F.expr("count_if(sell_price > earlier.sell_price) AS n_rises"),
            F.expr("count_if(sell_price < earlier.sell_price) AS n_dips"),
            F.expr("sum(sell_price / earlier.sell_price) AS ratios"),
        )
    )
    count_exprs = [F.sum(name).alias(name) for name in ("n_moves", "n_rises", "n_dips")]
    return (
        weekly_changes.join(F.broadcast(event_lead_weeks), "week_no")
        .groupBy("event_name", "dept_id", "weeks_before")
        .agg(*count_exprs, (F.sum("ratios") / F.sum("n_moves")).alias("mean_ratio"))
    )
