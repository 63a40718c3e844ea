"""Build and persist the forecasters' feature tables from the raw inputs."""

import threading
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import DAY_KEY, HIERARCHY_COLUMNS
from shelfcast.operators import (
    encodings,
    grid,
    history,
    labels,
    levels,
    narrowing,
    prices,
)
from shelfcast.operators.selection import filter_day_range
from shelfcast.operators.training_tables import join_feature_tables
from shelfcast.session import (
    new_scratch_path,
    configure_for_series_joins,
    run_concurrently,
    series_buckets,
)
from shelfcast.sources.fingerprints import require_same_inputs
from shelfcast.sources.retail import RetailData
from shelfcast.sources.table import STORE_PARTITIONING, Table

FEATURE_TABLES = (
    "price_statistics",
    "base_grid",
    "history_features",
    "target_encodings",
    "item_level_features",
    "promotion_flags",
)
SALES_FEATURES = ("history_features", "target_encodings")


class FeatureStore:
    """Feature tables for one set of inputs, persisted under ``root``.

    Each table is built lazily on first access, after its dependencies. Completed tables are
    reused, so rerunning an interrupted job resumes it. Changed input files are rejected and
    require a new root.

    With ``narrow``, numeric columns are downcast to the smallest types that fit. The tables are first
    built at full precision in the shared scratch directory, so none is derived from rounded values.

    With ``by_series``, a new grid is bucketed by id like the sales features instead of partitioned by
    store. This lets jobs join the full tables without shuffling their daily rows.
    """

    def __init__(
        self, data: RetailData, root: str, narrow: bool = False, by_series: bool = False
    ):
        if narrow and by_series:
            raise ValueError(
                "a narrow grid is copied store by store, so it can't lie by series"
            )
        require_same_inputs(
            root,
            unit_sales=data.sales,
            sell_prices=data.prices,
            retail_calendar=data.calendar,
        )
        self.spark = data.sales.sparkSession
        configure_for_series_joins(self.spark)
        self.data = data
        self.root = root
        self.by_series = by_series
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "price_statistics": lambda: prices.price_statistics(data.prices),
            "label_codes": lambda: grid.build_label_codes(data),
            "base_grid": lambda: self._new_grid(self._n_buckets() if by_series else 0),
            "history_features": lambda: history.build_feature_table(
                self._panel_by("id"), data.timeline.last_day
            ),
            "target_encodings": lambda: encodings.compute_target_encodings(
                self._panel(), n_series=data.n_series
            ),
            "item_level_features": lambda: levels.item_level_features(
                self._panel_by("item_id")
            ),
            "promotion_flags": lambda: prices.build_promotion_table(
                self.get("price_statistics"), data.series, data.calendar
            ),
            "direct_rows": lambda: self._observed(self._new_grid(self._n_buckets())),
        }
        if narrow:
            full_precision_store = FeatureStore(
                data, new_scratch_path(self.spark, "features")
            )
            self._builders |= {
                name: partial(full_precision_store._narrowed, name)
                for name in FEATURE_TABLES
            }
            self._builders["direct_rows"] = lambda: self._dealt(
                self._observed(self.get("base_grid")), "id"
            )
        self._locks = {name: threading.Lock() for name in self._builders}

    def table(self, name: str) -> Table:
        root = f"{self.root}/{name}"
        is_grid = name == "base_grid"
        if name in (*SALES_FEATURES, "direct_rows") or (is_grid and self.by_series):
            return Table(self.spark, root, id_buckets=self._n_buckets())
        return Table(self.spark, root, STORE_PARTITIONING if is_grid else None)

    def build(self, names: Sequence[str] = FEATURE_TABLES) -> dict[str, bool]:
        """Build any missing tables and return whether each one had to be built."""
        missing = [name for name in names if not self.table(name).exists()]
        self.get_all(missing)
        return {name: name in missing for name in names}

    def get(self, name: str) -> DataFrame:
        table = self.table(name)
        with self._locks[name]:
            table.write_if_absent(self._builders[name])
        return table.read()

    def get_all(self, names: Sequence[str]) -> list[DataFrame]:
        """Return the named tables, building any missing ones concurrently."""
        return list(run_concurrently(self.spark, self.get, names).values())

    def grid_with_labels(self, columns: list[str]) -> DataFrame:
        """Return the grid with ``columns`` decoded to string labels, which are stable across rebuilds."""
        return labels.decode(self.get("base_grid"), self.get("label_codes"), columns)

    def assembled_history(self) -> DataFrame:
        """Join the grid's observed days to their sales features, for training the direct models.

        Build ``direct_rows`` first if the result will be read repeatedly. It stores those grid rows
        bucketed like the features, so each read joins the tables without a shuffle.
        """
        observed = self._observed(self.get("base_grid"))
        bucketed_table = self.table("direct_rows")
        df = (
            bucketed_table.read().select(*observed.columns)
            if bucketed_table.exists()
            else observed
        )
        return join_feature_tables(df, *self.get_all(SALES_FEATURES))

    def _new_grid(self, n_buckets: int = 0) -> DataFrame:
        return grid.build_base_grid(
            self.data,
            *self.get_all(["price_statistics", "label_codes"]),
            n_buckets=n_buckets,
        )

    def _observed(self, df: DataFrame) -> DataFrame:
        return filter_day_range(df, 1, self.data.timeline.last_day)

    def _n_buckets(self) -> int:
        return series_buckets(self.spark, self.data.n_series)

    def _narrowed(self, name: str) -> DataFrame:
        self.get(name)
        return narrowing.downcast_numeric_columns(self.table(name).read_apart())

    def _panel(self) -> DataFrame:
        return self.get("base_grid").select(*DAY_KEY, *HIERARCHY_COLUMNS, "sales")

    def _panel_by(self, key: str) -> DataFrame:
        """Partition the panel by ``key``. Series stay contiguous in the shuffle, so rows compress to a few bytes."""
        panel = self._panel()
        is_bucketed = (
            key == "id"
            and self.table("base_grid").stored_buckets() == self._n_buckets()
        )
        return panel if is_bucketed else self._dealt(panel, key)

    def _dealt(self, df: DataFrame, key: str) -> DataFrame:
        return df.repartition(self._n_buckets(), key)


def build_features(
    spark: SparkSession,
    inputs: str,
    output: str,
    names: Sequence[str] = FEATURE_TABLES,
    file_format: str = "parquet",
    narrow: bool = False,
) -> dict[str, bool]:
    """Build missing feature tables under ``output`` from the sources in ``inputs``, and report which were built."""
    return FeatureStore(
        RetailData.read(spark, inputs, file_format), output, narrow
    ).build(names)
