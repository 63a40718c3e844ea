"""Versioned Parquet tables with atomic commits.

Each write goes to a new ``version=<n>`` directory and is committed once its manifest exists. The
manifest lists the directories that make up the table, so an update writes only the partitions it
changes and references older versions for the rest. No data is overwritten or deleted: readers
get snapshot isolation, and uncommitted writes are never visible.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.session import broadcast_if_small, checkpoint, new_scratch_path
from shelfcast.sources.files import Folder

MANIFEST = "_manifest.json"
# Version hint file, used to find the latest version without listing all older ones.
RECENT = "_recent"
COMPRESSION = "zstd"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec based on a table column or an integer SQL ``expression`` over the columns.

    Partition values become directory names, so their cardinality must stay low as the table grows.
    Rows are shuffled into well-sized files per partition unless ``rebalance`` is disabled.
    """

    column: str
    expression: str | None = None
    rebalance: bool = True

    def assign(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.column, F.expr(self.expression))
            if self.expression
            else df
        )


def hash_partitioning(n_buckets: int, *keys: str) -> Partitioning:
    """Partition by a hash of ``keys``, so that updating a few keys rewrites only their buckets."""
    return Partitioning("bucket", f"pmod(hash({', '.join(keys)}), {n_buckets})")


@dataclass(frozen=True)
class PeriodPartitioning(Partitioning):
    """Partition daily rows into (period, series bucket) cells, so that an update rewrites only its own cell."""

    column: str = "cell"
    rebalance: bool = False
    period_days: int = 128
    n_buckets: int = 1

    def __post_init__(self):
        cell_expr = f"bigint(d) DIV {self.period_days} * {self.n_buckets} + pmod(hash(id), {self.n_buckets})"
        object.__setattr__(self, "expression", cell_expr)

    def reaching_back(self, cells: Iterable[int], lookback_days: int) -> list[int]:
        """Return ``cells`` plus the cells covering the preceding ``lookback_days`` for the same series."""
        period_offsets = range(-lookback_days // self.period_days, 1)
        return sorted(
            {
                cell + offset * self.n_buckets
                for cell in cells
                for offset in period_offsets
            }
        )

    def first_cell(self, day: int) -> int:
        """Return the first cell of the period containing ``day``. Higher cells cover that period or later ones."""
        return day // self.period_days * self.n_buckets


# Daily tables are large enough for every task to write well-sized files without an extra shuffle.
STORE_PARTITIONING = Partitioning("store_id", rebalance=False)
PERIOD_PARTITIONING = PeriodPartitioning()


class Table:
    """A versioned Parquet table under ``root``. Concurrent writers are not supported.

    An unpartitioned table can use Spark bucketing on ``id``, with ``id_buckets`` buckets. It is then
    read as hash-partitioned by id, so joins on the series id do not shuffle it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partitioning: Partitioning | None = None,
        id_buckets: int | None = None,
    ):
        if partitioning and id_buckets:
            raise ValueError("a table has either partitions or id_buckets")
        self.id_buckets = id_buckets
        self.spark = spark
        self.folder = Folder(spark, root)
        self.partitioning = partitioning

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest() is not None

    def stored_buckets(self) -> int | None:
        """Return the number of id buckets in the current version, or None if it is not bucketed."""
        return self._current().get("id_buckets")

    def paths(self) -> list[str]:
        """Return the current version's data directories. Unreferenced older directories may be expired."""
        return [
            f"{self.folder.path}/{name}" for name in self._current()["folders"].values()
        ]

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given partitions."""
        manifest = self._current()
        schema = StructType.fromJson(manifest["schema"])
        folders = manifest["folders"]
        selected = folders if partitions is None else self._folder_names(partitions)
        paths = [
            f"{self.folder.path}/{folders[name]}"
            for name in selected
            if name in folders
        ]
        if manifest.get("id_buckets"):
            return self._read_buckets(*paths, schema, manifest["id_buckets"])
        reader = self.spark.read.options(basePath=self.folder.path)
        return reader.load(paths, "parquet", schema).select(*schema.names)

    def read_apart(self) -> DataFrame:
        """Read all rows with each task scanning a single partition, so that a same-layout copy needs no sort."""
        partition_dfs = (
            [self.read([value]) for value in self.partitions()]
            if self.partitioning
            else []
        )
        return reduce(DataFrame.union, partition_dfs) if partition_dfs else self.read()

    def write(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the new snapshot."""
        self._commit(df, kept={})
        return self.read()

    def write_if_absent(self, build_fn: Callable[[], DataFrame]) -> bool:
        """Write the result of ``build_fn`` if no committed version exists. Return whether it was written."""
        if self.exists():
            return False
        self._commit(build_fn(), kept={})
        return True

    def partitions(self) -> list[int]:
        """Return the values of all non-empty partitions."""
        return sorted(int(name.split("=")[1]) for name in self._current()["folders"])

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values for the rows in ``df``."""
        values_df = (
            self.partitioning.assign(df).select(self.partitioning.column).distinct()
        )
        return sorted(value for (value,) in values_df.collect())

    def replace(self, partitions: Iterable[int], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``. Every row must belong to one of them."""
        replaced = self._folder_names(partitions)
        if not self.write_if_absent(lambda: df) and replaced:
            manifest = self._current()
            retained_folders = {
                name: path
                for name, path in manifest["folders"].items()
                if name not in replaced
            }
            self._commit(
                df.select(*StructType.fromJson(manifest["schema"]).names),
                retained_folders,
            )

    def merge(
        self, changes_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> list[int]:
        """Rewrite the partitions affected by ``changes_df`` as ``merge_fn(existing rows)`` and return their values.

        A missing table is treated as empty, with the schema of ``changes_df``. ``changes_df`` is
        evaluated more than once, so checkpoint it if it is expensive to compute.
        """
        partitions = self.partitions_of(changes_df)
        self.replace(
            partitions,
            merge_fn(self.read(partitions) if self.exists() else changes_df.limit(0)),
        )
        return partitions

    def replace_keys(self, keys: DataFrame, updates_df: DataFrame) -> None:
        """Replace the rows matching ``keys`` with ``updates_df``. Keys with no replacement rows are deleted.

        The columns of ``keys`` must determine the partition.
        """
        if not self.write_if_absent(lambda: updates_df):
            partitions = self.partitions_of(keys)
            keys = keys.distinct()
            retained_df = self.read(partitions).join(
                broadcast_if_small(keys, keys.count()), keys.columns, "left_anti"
            )
            self.replace(partitions, retained_df.unionByName(updates_df))

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows of ``df`` that are not in the table, scanning only their partitions."""
        if not self.exists():
            return df.distinct()
        existing = self.read(self.partitions_of(df)).hint("merge")
        return df.join(
            existing,
            [df[name].eqNullSafe(existing[name]) for name in df.columns],
            "left_anti",
        ).distinct()

    def add_new(self, df: DataFrame) -> None:
        """Insert the rows that are not already in the table. Skip the write if there are none."""
        new_df = checkpoint(self.lacking(df))
        if not self.write_if_absent(lambda: new_df):
            self.merge(new_df, new_df.unionByName)

    def _commit(self, df: DataFrame, kept: dict[str, str]) -> None:
        if "version" in df.columns:
            raise ValueError(
                "a column named version would be hidden by the folders of that name"
            )
        version = self._last_version() + 1
        version_dir = f"version={version}"
        path = f"{self.folder.path}/{version_dir}"
        if self.partitioning is None:
            self._write_whole(df, path)
            written_folders = {"all": version_dir}
        else:
            column = self.partitioning.column
            output_df = self.partitioning.assign(df)
            if self.partitioning.rebalance:
                output_df = output_df.hint("rebalance", column)
            output_df.write.parquet(path, partitionBy=column, compression=COMPRESSION)
            partition_dirs = [
                name
                for name in self.folder.list(version_dir)
                if name.startswith(f"{column}=")
            ]
            written_folders = {name: f"{version_dir}/{name}" for name in partition_dirs}
        manifest = {
            "schema": df.schema.jsonValue(),
            "folders": kept | written_folders,
            "layout": self._layout(),
        }
        self.folder.write_text(
            f"{version_dir}/{MANIFEST}",
            json.dumps(manifest | {"id_buckets": self.id_buckets}),
        )
        if version > 1:
            self.folder.write_text(RECENT, str(version))

    def _write_whole(self, df: DataFrame, path: str) -> None:
        writer = df.write.format("parquet").options(path=path, compression=COMPRESSION)
        if self.id_buckets:
            with self._catalog_name() as name:
                writer.bucketBy(self.id_buckets, "id").saveAsTable(name)
        else:
            writer.save()

    def _read_buckets(self, path: str, schema: StructType, n_buckets: int) -> DataFrame:
        with self._catalog_name() as name:
            layout = f"USING parquet CLUSTERED BY (id) INTO {n_buckets} BUCKETS"
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) {layout} LOCATION {{at}}",
                at=path,
            )
            return self.spark.table(name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark supports bucketing only for catalog tables.

        The table is external, so dropping it on exit leaves its files in place.
        """
        name = f"shelfcast_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _folder_names(self, partitions: Iterable[int]) -> list[str]:
        stored_layout = (self._manifest() or {}).get("layout", self._layout())
        if stored_layout != self._layout():
            raise ValueError(
                f"{self.folder.path} is partitioned by {stored_layout}, not by {self._layout()}"
            )
        return [f"{self.partitioning.column}={value}" for value in partitions]

    def _layout(self) -> str | None:
        return self.partitioning and (
            self.partitioning.expression or self.partitioning.column
        )

    def _last_version(self) -> int:
        """Return the highest version number, including uncommitted writes."""
        version = int(self.folder.read_text(RECENT)) if self.folder.has(RECENT) else 0
        while self.folder.has(f"version={version + 1}"):
            version += 1
        return version

    def _manifest(self) -> dict | None:
        for version in range(self._last_version(), 0, -1):
            manifest_path = f"version={version}/{MANIFEST}"
            if self.folder.has(manifest_path):
                return json.loads(self.folder.read_text(manifest_path))
        return None

    def _current(self) -> dict:
        manifest = self._manifest()
        if manifest is None:
            raise FileNotFoundError(f"no finished table at {self.folder.path}")
        return manifest


def save_table(
    df: DataFrame,
    name: str,
    partitioning: Partitioning | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write ``df`` as a table at ``output``, or at a new shared scratch path, and return the new snapshot."""
    return Table(
        df.sparkSession, output or new_scratch_path(df.sparkSession, name), partitioning
    ).write(df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which stores wide daily rows far more compactly than a checkpoint."""
    return save_table(df, "copy")
