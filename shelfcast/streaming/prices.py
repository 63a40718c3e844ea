"""Current prices and promotions from a stream of weekly prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY
from shelfcast.operators.prices import price_statistics, with_promotion_flags
from shelfcast.session import checkpoint
from shelfcast.sources.table import Table, hash_partitioning
from shelfcast.streaming.feeds import StreamJob


def current_promotions(prices: DataFrame, root: str, n_buckets: int = 32) -> StreamJob:
    """Maintain the latest week's price statistics and promotion flags for each store and item.

    The streaming state is a set of weekly prices per key, with one entry per week. The set handles
    duplicate and out-of-order records, and each micro-batch emits only the keys it contains. Changed
    keys rewrite their buckets in the result table, so scale ``n_buckets`` with the size of the chain.
    """
    result_table = Table(
        prices.sparkSession,
        f"{root}/result",
        hash_partitioning(n_buckets, *STORE_ITEM_KEY),
    )
    price_histories = prices.groupBy(*STORE_ITEM_KEY).agg(
        F.collect_set(F.struct("wm_yr_wk", "sell_price")).alias("weeks")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        flagged_df = with_promotion_flags(
            price_statistics(batch_df.select(*STORE_ITEM_KEY, F.inline("weeks")))
        )
        next_week = F.lead("wm_yr_wk").over(
            Window.partitionBy(*STORE_ITEM_KEY).orderBy("wm_yr_wk")
        )
        latest_df = flagged_df.withColumn("next_week", next_week).filter(
            "next_week IS NULL"
        )
        changes_df = checkpoint(result_table.lacking(latest_df.drop("next_week")))
        result_table.replace_keys(changes_df.select(*STORE_ITEM_KEY), changes_df)

    return StreamJob(price_histories, upsert_batch, result_table, root)
