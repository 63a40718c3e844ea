"""Running price statistics and promotion flags, at the weekly grain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY, PRICE_KEY, PROMOTION_FLAGS
from shelfcast.functions.flags import is_below_band, is_below_ratio


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Keep the highest price per store, item and week. Partial aggregation combines duplicates before the shuffle."""
    return prices.groupBy(*PRICE_KEY).agg(F.max("sell_price").alias("sell_price"))


def price_statistics(prices: DataFrame) -> DataFrame:
    """Add running price statistics per store and item, up to and including each week.

    Null prices are ignored by the statistics but count as a previous price. Prices are deduplicated
    first, so each window has one row per week.
    """
    store_item_window = Window.partitionBy(*STORE_ITEM_KEY).orderBy("wm_yr_wk")
    cumulative_window = store_item_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deduplicate_prices(prices).withColumns(
        {
            "price_max": F.max("sell_price").over(cumulative_window),
            "price_min": F.min("sell_price").over(cumulative_window),
            "price_std": F.stddev_samp("sell_price").over(cumulative_window),
            "price_mean": F.avg("sell_price").over(cumulative_window),
            "prev_sell_price": F.lag("sell_price").over(store_item_window),
        }
    )


def with_promotion_flags(statistics: DataFrame) -> DataFrame:
    """Flag prices two standard deviations below the mean, 10% below the mean, or 10% below the previous price."""
    price = F.col("sell_price")
    mean = F.col("price_mean")
    return statistics.withColumns(
        {
            "on_promotion": is_below_band(price, mean, F.col("price_std")),
            "ten_prc_promo": is_below_ratio(price, mean),
            "prev_wk_promo": is_below_ratio(price, F.col("prev_sell_price")),
        }
    )


def weekly_promotions(prices: DataFrame) -> DataFrame:
    """Return the price and promotion flags for each store, item and week."""
    flagged_df = with_promotion_flags(price_statistics(prices))
    return flagged_df.select(*PRICE_KEY, "sell_price", *PROMOTION_FLAGS)


def build_promotion_table(
    statistics: DataFrame, series: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Build weekly flags per series. ``id`` is null for unknown store-item pairs and weeks not in the calendar."""
    calendar_weeks = calendar.select(
        "wm_yr_wk", F.lit(True).alias("in_calendar")
    ).distinct()
    return (
        with_promotion_flags(statistics)
        .join(
            series.select("id", *STORE_ITEM_KEY).hint("merge"), STORE_ITEM_KEY, "left"
        )
        .join(F.broadcast(calendar_weeks), "wm_yr_wk", "left")
        .select(
            F.when(F.col("in_calendar"), F.col("id")).alias("id"),
            "wm_yr_wk",
            *PROMOTION_FLAGS
        )
    )
