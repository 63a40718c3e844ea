"""Mean sales by hierarchy level, such as an item across its stores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY
from shelfcast.operators.rolling import Rolling, names, with_rolling

LEVEL_WINDOWS = (7, 30, 60)
ITEM_FEATURES = [
    Rolling(f"item_rm_{days}", "fraction_mean", days) for days in LEVEL_WINDOWS
]


def level_daily_mean(
    panel: DataFrame, level: Sequence[str] = ("item_id",)
) -> DataFrame:
    """Compute mean sales and the number of series with non-null sales per group and day."""
    return panel.groupBy(*level, "d").agg(
        F.count("sales").alias("n_series"), F.avg("sales").alias("mean_sales")
    )


def item_rolling_means(panel: DataFrame) -> DataFrame:
    """Compute rolling means of each item's daily mean, keeping only days where every window is complete."""
    rolling_df = with_rolling(
        level_daily_mean(panel), ITEM_FEATURES, ["item_id"], "mean_sales"
    )
    return rolling_df.select("item_id", "d", *names(ITEM_FEATURES)).dropna()


def item_level_features(panel: DataFrame) -> DataFrame:
    """Join each item's rolling means to its series' rows. An item has at most one series per store."""
    joined_df = panel.select(*DAY_KEY, "item_id").join(
        item_rolling_means(panel).hint("merge"), ["item_id", "d"]
    )
    return joined_df.select(*DAY_KEY, *names(ITEM_FEATURES))


def level_rolling_means(
    panel: DataFrame,
    levels: Sequence[str] = ("store_id", "dept_id", "cat_id"),
    windows: Sequence[int] = LEVEL_WINDOWS,
) -> DataFrame:
    """Compute daily and rolling mean sales for every value of the given hierarchy columns in a single pass."""
    group_keys = ["level_name", "level_id"]
    unpivoted_df = panel.unpivot(["d", "sales"], list(levels), *group_keys)
    features = [Rolling(f"rm_{days}", "fraction_mean", days) for days in windows]
    return with_rolling(
        level_daily_mean(unpivoted_df, group_keys), features, group_keys, "mean_sales"
    )
