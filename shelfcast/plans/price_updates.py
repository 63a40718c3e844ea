"""Incrementally propagate price corrections to the stored statistics, label codes and grid."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from shelfcast.columns import STORE_ITEM_KEY, PRICE_KEY
from shelfcast.operators import grid
from shelfcast.operators.prices import price_statistics
from shelfcast.plans import ingest
from shelfcast.session import checkpoint, new_scratch_path
from shelfcast.sources.deliveries import LINE_KEY
from shelfcast.sources.retail import RetailData
from shelfcast.sources.table import Table, hash_partitioning


class IncrementalGrid:
    """Prices, price statistics, label codes and the base grid under ``root``, updated from price files.

    Tables are hash partitioned into ``n_buckets`` buckets by store and item or by series, and an update
    rewrites only the affected buckets. Aim for about a thousand series per bucket.
    """

    def __init__(self, data: RetailData, root: str, n_buckets: int = 16):
        self.spark = data.sales.sparkSession
        self.data = data
        self.prices = Table(
            self.spark, f"{root}/prices", hash_partitioning(n_buckets, *STORE_ITEM_KEY)
        )
        self.statistics = Table(
            self.spark,
            f"{root}/price_statistics",
            hash_partitioning(n_buckets, *STORE_ITEM_KEY),
        )
        self.codes = Table(self.spark, f"{root}/label_codes")
        self.grid = Table(
            self.spark,
            f"{root}/base_grid",
            replace(hash_partitioning(n_buckets, "id"), rebalance=False),
        )
        self._grid_rows = partial(grid.build_base_grid, n_buckets=n_buckets)
        self.quarantine = Table(
            self.spark,
            f"{root}/price_quarantine",
            hash_partitioning(n_buckets, "file_name"),
        )

    def create(self) -> None:
        """Initialize any missing tables from the source prices."""
        self.prices.write_if_absent(
            lambda: ingest.with_lineage_columns(self.data.prices)
        )
        self.statistics.write_if_absent(lambda: price_statistics(self.data.prices))
        self.codes.write_if_absent(lambda: grid.build_label_codes(self.data))
        self.grid.write_if_absent(
            lambda: self._grid_rows(
                self.data, self.statistics.read(), self.codes.read()
            )
        )

    def apply(self, delivery: DataFrame | str) -> None:
        """Apply price files and quarantine invalid lines. Updates are idempotent and order-independent.

        Prices are written last. After an interruption the tables remain readable, and reapplying the same
        files detects the same changes and completes the update.
        """
        updates, rejected = ingest.ingest_prices(
            self.spark, delivery, new_scratch_path(self.spark, "delivery")
        )
        self.quarantine.add_new(rejected)
        update_keys = updates.select(*STORE_ITEM_KEY)
        before = self.prices.read(self.prices.partitions_of(update_keys)).join(
            update_keys, STORE_ITEM_KEY, "left_semi"
        )
        after = checkpoint(
            ingest.resolve_latest_prices(before, updates).select(*before.columns)
        )
        changes = checkpoint(after.subtract(before))
        if changes.isEmpty():
            return
        repriced_keys = checkpoint(
            changes.drop(*LINE_KEY)
            .subtract(before.drop(*LINE_KEY))
            .select(*STORE_ITEM_KEY)
            .distinct()
        )
        if not repriced_keys.isEmpty():
            self.statistics.replace_keys(
                repriced_keys,
                price_statistics(
                    after.join(repriced_keys, STORE_ITEM_KEY, "left_semi")
                ),
            )
            self._update_grid(repriced_keys)
        self.prices.replace_keys(changes.select(*PRICE_KEY), changes)

    def _update_grid(self, repriced_keys: DataFrame) -> None:
        """Rebuild the repriced series, or the full grid if a new label or earlier first week changes the encoding."""
        statistics = self.statistics.read()
        before = replace(self.data, prices=self.prices.read())
        after = replace(self.data, prices=statistics.select(*PRICE_KEY, "sell_price"))
        codes = checkpoint(grid.build_label_codes(after))
        if codes.subtract(self.codes.read()).isEmpty() and grid.get_first_release_week(
            before
        ) == grid.get_first_release_week(after):
            series_ids = self.data.series.join(
                repriced_keys, STORE_ITEM_KEY, "left_semi"
            ).select("id")
            affected_statistics = self.statistics.read(
                self.statistics.partitions_of(repriced_keys)
            )
            self.grid.replace_keys(
                series_ids,
                self._grid_rows(after, affected_statistics, codes, only=repriced_keys),
            )
        else:
            self.grid.write(self._grid_rows(after, statistics, codes))
            self.codes.write(codes)
