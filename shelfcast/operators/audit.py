"""Data quality checks for inputs that a build would silently drop or leave null."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY
from shelfcast.operators.panel import (
    join_on_store_item,
    released_series,
    explode_series_days,
)
from shelfcast.operators.prices import deduplicate_prices
from shelfcast.session import repartition_by_keys
from shelfcast.sources.retail import RetailData


def audit_inputs(data: RetailData, template: DataFrame) -> DataFrame:
    """Return one row per store, item and detected ``finding``, with its ``amount``."""
    findings = [
        check_results.unpivot(STORE_ITEM_KEY, None, "finding", "amount")
        for check_results in (
            _find_mismatched_keys(data, template),
            _count_lost_days(data),
        )
    ]
    return reduce(DataFrame.unionByName, findings).filter("amount > 0")


def _find_mismatched_keys(data: RetailData, template: DataFrame) -> DataFrame:
    price_counts = data.prices.groupBy(*STORE_ITEM_KEY).agg(
        F.count("*").alias("n_rows"), F.count_distinct("wm_yr_wk").alias("n_weeks")
    )
    series = data.series.join(
        template.select("id", F.lit(True).alias("listed")), "id", "left"
    )
    return join_on_store_item(series, price_counts, "full").selectExpr(
        *STORE_ITEM_KEY,
        "bigint(n_rows IS NULL) AS no_price",
        "IF(id IS NULL, n_weeks, 0) AS no_series",
        "n_rows - n_weeks AS repeated_prices",
        "bigint(id IS NOT NULL AND listed IS NULL) AS not_in_template",
    )


def _count_lost_days(data: RetailData) -> DataFrame:
    series = released_series(data, weekly=deduplicate_prices(data.prices))
    return (
        explode_series_days(
            repartition_by_keys(series, "id", n_series=data.n_series),
            data.calendar.select("d", "wm_yr_wk"),
        )
        .withColumns(
            {
                "released": F.expr("wm_yr_wk >= release_week"),
                "observed": F.col("d") <= data.timeline.last_day,
            }
        )
        .groupBy("id", *STORE_ITEM_KEY)
        .agg(
            F.expr("sum(IF(released, 0, bigint(sales)))").alias("sold_before_release"),
            F.expr("count_if(released AND observed AND sales IS NULL)").alias(
                "null_sales"
            ),
            F.expr("count_if(released AND sell_price IS NULL)").alias("unpriced_days"),
        )
        .drop("id")
    )
