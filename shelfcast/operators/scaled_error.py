"""Revenue-weighted root mean squared scaled error (WRMSSE) at every hierarchy level."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import HIERARCHY_COLUMNS, RUN_KEY
from shelfcast.operators.forecasts import deduplicate_forecasts
from shelfcast.operators.panel import (
    join_on_store_item,
    pack_days,
    pack_weeks,
    explode_series_days,
)
from shelfcast.operators.prices import deduplicate_prices
from shelfcast.session import broadcast_if_small, checkpoint, shuffle_partitions
from shelfcast.sources.retail import RetailData

LEVELS = {
    "total": (),
    "state": ("state_id",),
    "store": ("store_id",),
    "cat": ("cat_id",),
    "dept": ("dept_id",),
    "item": ("item_id",),
    "state_cat": ("state_id", "cat_id"),
    "state_dept": ("state_id", "dept_id"),
    "state_item": ("state_id", "item_id"),
    "store_cat": ("store_id", "cat_id"),
    "store_dept": ("store_id", "dept_id"),
    "store_item": ("store_id", "item_id"),
}
GROUP_KEY = ["product", "place", "level_name"]
LOCATION_COLUMNS = ("state_id", "store_id")


def weighted_scaled_error(forecasts: DataFrame, data: RetailData) -> DataFrame:
    """Compute the revenue-weighted mean of the group scaled errors for each run and level.

    A group's scaled error is its RMSE over the horizon divided by the in-sample RMSE of a naive
    one-day-ahead forecast. Missing sales, forecasts and prices are treated as 0, so only days with
    nonzero sales need rows. Groups with constant sales have no scale and are excluded.
    """
    horizon = data.timeline.horizon
    runs = checkpoint(forecasts.select(*RUN_KEY).distinct())
    n_runs = runs.count()
    origins = runs.select(F.collect_set("origin_d")).scalar()
    weekly_prices = pack_weeks(deduplicate_prices(data.prices), data.calendar)
    series = checkpoint(
        join_on_store_item(
            pack_days(data.sales, 1, data.timeline.last_day), weekly_prices
        )
    )
    n_partitions = shuffle_partitions(series.sparkSession, data.n_series)
    sales_by_item = _days_with_sales(series.repartition(n_partitions, "item_id"), data)
    sales_by_store_dept = _days_with_sales(
        series.repartitionByRange(n_partitions, "store_id", "dept_id", "id"), data
    )

    scales = [
        _compute_scales_and_weights(history.withColumn("origins", origins), horizon)
        for history in _sum_by_level(
            sales_by_item, sales_by_store_dept, ["d"], ["sales", "revenue"]
        )
    ]
    groups = reduce(DataFrame.unionByName, scales).join(
        broadcast_if_small(runs, n_runs), "origin_d"
    )

    in_horizon = F.expr(f"d - origin_d BETWEEN 1 AND {horizon}")
    run_days = runs.withColumn(
        "d", F.expr(f"explode(sequence(origin_d + 1, origin_d + {horizon}))")
    )
    key_columns = [*HIERARCHY_COLUMNS, *RUN_KEY, "d"]
    predicted = deduplicate_forecasts(forecasts.filter(in_horizon)).join(
        data.series.hint("merge"), "id"
    )
    actual = sales_by_item.join(broadcast_if_small(run_days, n_runs * horizon), "d")
    residuals = predicted.selectExpr(*key_columns, "sales AS miss").union(
        actual.selectExpr(*key_columns, "-sales")
    )
    residuals_by_item = residuals.repartition(n_partitions, "item_id")
    errors = (
        reduce(
            DataFrame.unionByName,
            _sum_by_level(residuals_by_item, residuals, [*RUN_KEY, "d"], ["miss"]),
        )
        .groupBy(*GROUP_KEY, *RUN_KEY)
        .agg(F.expr(f"sum(miss * miss) / {horizon}").alias("mean_square"))
    )
    return (
        groups.join(errors, [*GROUP_KEY, *RUN_KEY], "left")
        .groupBy(*RUN_KEY, "level_name")
        .agg(
            F.count("*").alias("n_groups"),
            F.expr(
                "try_divide(sum(weight * sqrt(nvl(mean_square, 0) / scale)), sum(weight)) AS score"
            ),
        )
    )


def _days_with_sales(series: DataFrame, data: RetailData) -> DataFrame:
    daily_df = explode_series_days(series, data.calendar.select("d", "wm_yr_wk"))
    return daily_df.filter("sales != 0").selectExpr(
        *HIERARCHY_COLUMNS, "d", "sales", "sales * nvl(sell_price, 0) AS revenue"
    )


def _sum_by_level(
    df_by_item: DataFrame, df: DataFrame, keys: list[str], measures: list[str]
) -> list[DataFrame]:
    """Sum ``measures`` per group, returning one DataFrame for the item levels and one for the coarser levels.

    Both inputs contain the same rows. The item levels have about as many groups as there are rows, but need
    no shuffle because ``df_by_item`` is partitioned by item. The coarser levels share one pre-aggregation of ``df``.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    non_item_columns = [name for name in HIERARCHY_COLUMNS if name != "item_id"]
    subtotals = df.groupBy(*non_item_columns, *keys).agg(*sums)
    item_levels = {
        name: columns for name, columns in LEVELS.items() if "item_id" in columns
    }
    coarse_levels = {
        name: columns for name, columns in LEVELS.items() if name not in item_levels
    }
    keep_columns = [*keys, *measures]
    item_rows = _explode_levels(
        df_by_item, item_levels, [*keep_columns, "item_id"]
    ).withColumn("product", F.col("item_id"))
    return [
        rows.groupBy(*GROUP_KEY, *keys).agg(*sums)
        for rows in (item_rows, _explode_levels(subtotals, coarse_levels, keep_columns))
    ]


def _explode_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], keep_columns: list[str]
) -> DataFrame:
    """Explode each row into one row per level, with that level's product and location keys."""
    level_exprs = []
    for name, columns in levels.items():
        product = next(
            (column for column in columns if column not in LOCATION_COLUMNS), "''"
        )
        location = next(
            (column for column in columns if column in LOCATION_COLUMNS), "''"
        )
        level_exprs.append(f"{product}, {location}, '{name}'")
    return df.selectExpr(
        *keep_columns,
        f"stack({len(level_exprs)}, {', '.join(level_exprs)}) AS ({', '.join(GROUP_KEY)})",
    )


def _compute_scales_and_weights(history: DataFrame, weight_days: int) -> DataFrame:
    """Compute the mean squared daily change since the first sale, and recent revenue, per group and origin.

    Days without sales have no rows, so each row accounts for the change from the previous day and,
    if the next day has no row, for the subsequent drop to 0.
    """
    window = Window.partitionBy(*GROUP_KEY).orderBy("d")
    day, sales = F.col("d"), F.col("sales")
    has_previous_day = (F.lag(day).over(window) == day - 1).cast("int")
    changes = history.withColumns(
        {
            "into": sales - F.lag(sales).over(window) * has_previous_day,
            "after": F.when(F.lead(day).over(window) == day + 1, 0).otherwise(sales),
        }
    )
    sum_of_squares = "sum(nvl(`into` * `into`, 0) + IF(d < origin_d, after * after, 0))"
    return (
        changes.withColumn("origin_d", F.explode("origins"))
        .filter("d <= origin_d")
        .groupBy(*GROUP_KEY, "origin_d")
        .agg(
            F.expr(f"try_divide({sum_of_squares}, origin_d - min(d))").alias("scale"),
            F.expr(f"sum(IF(d > origin_d - {weight_days}, revenue, 0))").alias(
                "weight"
            ),
        )
        .filter("scale > 0")
    )
