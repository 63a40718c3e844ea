"""Target encodings: the running mean of sales within a group, ordered by day and then id.

A plain window would put a whole category in one partition. Instead, the series are split into tiles:
id ranges whose size is independent of group size. An aggregation computes each tile's starting totals
(exclusive prefix sums) per group and day, and the tile then accumulates its own series in id order.
Series and groups are shuffled as one row each, and the means are computed in the task that writes them.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY, STORE_ITEM_KEY
from shelfcast.functions.packed import serialize_compressed, deserialize_compressed
from shelfcast.session import DAYS_PER_SERIES, series_buckets

Grouping = tuple[str, ...]

# The hierarchy columns by which sales are averaged.
GROUPINGS = (
    ("cat_id",),
    ("item_id",),
    ("dept_id",),
    ("store_id",),
    ("store_id", "cat_id"),
    ("store_id", "item_id"),
    ("store_id", "dept_id"),
)
ROWS_PER_TILE = 500_000
GROUPS_PER_BATCH = 256
GROUP_TOTAL_COLUMNS = ("units", "counted")
SERIES_TOTAL_COLUMNS = ("own_units", "own_counted")
TOTALS_SCHEMA = (
    "tile int, opens long, group_no long, label string, n_days long, tallies binary"
)
PREFIX_TOTALS_SCHEMA = "tile int, opens long, group_no long, tallies binary"


def encoding_name(grouping: Grouping) -> str:
    return "_".join([*grouping, "enc"])


ENCODINGS = [encoding_name(grouping) for grouping in GROUPINGS]


def compute_target_encodings(
    panel: DataFrame,
    groupings: Sequence[Grouping] = GROUPINGS,
    prior_totals: DataFrame | None = None,
    rows_per_tile: int = ROWS_PER_TILE,
    n_series: int | None = None,
    period_days: int | None = None,
) -> DataFrame:
    """Compute one ``_enc`` column per grouping: the running mean of non-null sales, including the current row.

    To include history from before ``panel``, pass ``prior_totals``: the ``units`` sold and days
    ``counted`` up to that point, per series and with its hierarchy columns. Passing ``n_series``
    avoids a scan to count the series; an overestimate is fine.

    The output is partitioned by id. With ``period_days``, each task instead gets that many days of many series,
    so writing a table partitioned by period produces about one file per task rather than one per task and period.
    """
    keys = _key_columns(groupings)
    df = panel.selectExpr(
        *DAY_KEY,
        *keys,
        "nvl(sales, 0) AS units",
        "double(sales IS NOT NULL) AS counted",
    )
    if prior_totals is not None:
        df = df.unionByName(
            prior_totals.selectExpr("id", "0 AS d", *keys, *GROUP_TOTAL_COLUMNS)
        )
    n_series = max(
        df.select("id").distinct().count() if n_series is None else n_series, 1
    )
    n_partitions = series_buckets(panel.sparkSession, n_series)

    # A store-item group is a single series, so its size is bounded by the calendar and it needs no tiling.
    single_series_groupings = [
        grouping for grouping in groupings if set(STORE_ITEM_KEY) <= set(grouping)
    ]
    multi_series_groupings = sorted(set(groupings) - set(single_series_groupings))
    running_window = (
        Window.partitionBy("id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    )
    df = df.withColumns(
        {
            total_col: F.sum(name).over(running_window)
            for total_col, name in zip(SERIES_TOTAL_COLUMNS, GROUP_TOTAL_COLUMNS)
        }
    )
    if multi_series_groupings:
        daily_arrays = [
            F.collect_list(name).alias(name)
            for name in ("d", *GROUP_TOTAL_COLUMNS, *SERIES_TOTAL_COLUMNS)
        ]
        series = df.filter("d >= 0").groupBy("id", *keys).agg(*daily_arrays)
        series = _with_tiles(series, max(rows_per_tile // DAYS_PER_SERIES, 1))
        tiles = _with_groups(
            series.repartition(n_partitions, "tile"), multi_series_groupings
        ).groupBy("tile")
        prefix_totals = _compute_prefix_totals(
            tiles.applyInArrow(_compute_group_totals, TOTALS_SCHEMA), n_partitions
        ).groupBy("tile")
        running_totals = tiles.cogroup(prefix_totals).applyInArrow(
            lambda tile, tile_prefix_totals: _compute_running_totals(
                tile, tile_prefix_totals, period_days
            ),
            "id string, period long, tallies binary",
        )
        df = _compute_daily_means(
            _dealt(running_totals, n_partitions, period_days),
            list(map(encoding_name, multi_series_groupings)),
        )
    df = df.select(
        "*",
        *[
            F.try_divide(*SERIES_TOTAL_COLUMNS).alias(encoding_name(grouping))
            for grouping in single_series_groupings
        ],
    )
    return df.filter("d > 0").select(*DAY_KEY, *map(encoding_name, groupings))


def _key_columns(groupings: Sequence[Grouping]) -> list[str]:
    return sorted({name for grouping in groupings for name in grouping})


def _with_tiles(series: DataFrame, series_per_tile: int) -> DataFrame:
    """Assign each series a ``tile`` by id range. Boundaries are sampled by hash, so they are stable across passes."""
    boundaries = series.filter(F.pmod(F.xxhash64("id"), F.lit(series_per_tile)) == 0)

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at("bounds", index + step) <= F.col("id"), index + step
        ).otherwise(index)

    return (
        series.withColumn(
            "bounds", boundaries.select(F.sort_array(F.collect_set("id"))).scalar()
        )
        .withColumn(
            "tile",
            F.aggregate(
                F.lit([1 << bit for bit in range(30, -1, -1)]),
                F.lit(0),
                binary_search_step,
            ),
        )
        .drop("bounds")
    )


def _with_groups(series: DataFrame, groupings: Sequence[Grouping]) -> DataFrame:
    """Add a ``groups`` array holding each series' group label and tile-local group number for every grouping."""
    groups = [
        F.struct(
            F.dense_rank()
            .over(Window.partitionBy("tile").orderBy(*grouping))
            .alias("group_no"),
            F.to_json(F.struct(*grouping)).alias("label"),
        )
        for grouping in groupings
    ]
    return series.select(
        "tile",
        "id",
        "d",
        *GROUP_TOTAL_COLUMNS,
        *SERIES_TOTAL_COLUMNS,
        F.array(*groups).alias("groups"),
    )


def _compute_prefix_totals(totals: DataFrame, n_partitions: int) -> DataFrame:
    """Compute prefix totals per tile, group and day, summing all earlier days and that day's earlier tiles.

    The ``opens`` column holds the index of the row's grouping.
    """
    group_key = ["opens", "label"]
    totals = totals.repartition(n_partitions, *group_key)
    totals = totals.withColumn(
        "n_days", F.max("n_days").over(Window.partitionBy(*group_key))
    )
    prefix_totals = totals.sortWithinPartitions(*group_key, "tile").mapInArrow(
        _accumulate_tile_totals, PREFIX_TOTALS_SCHEMA
    )
    return prefix_totals.repartition(n_partitions, "tile")


def _dealt(
    running_totals: DataFrame, n_partitions: int, period_days: int | None
) -> DataFrame:
    if period_days is None:
        return running_totals.repartition(n_partitions, "id")
    buckets_per_period = math.ceil(n_partitions * period_days / DAYS_PER_SERIES)
    return running_totals.repartition(
        n_partitions, "period", F.pmod(F.hash("id"), F.lit(buckets_per_period))
    )


def _compute_daily_means(series: DataFrame, encoding_cols: list[str]) -> DataFrame:
    fields = ", ".join(
        f"{name} double" for name in (*SERIES_TOTAL_COLUMNS, *encoding_cols)
    )
    daily_structs_udf = F.arrow_udf(
        lambda packed_totals: _to_daily_structs(packed_totals, encoding_cols),
        f"array<struct<d int, {fields}>>",
    )
    return series.select("id", F.inline_outer(daily_structs_udf("tallies")))


def _iter_tile_series(
    tile: pa.Table,
) -> Iterator[tuple[str, list[dict], np.ndarray, np.ndarray]]:
    """Yield ``(id, groups, running totals, daily totals)`` for each series, in id order.

    The first row of the running totals holds the day numbers.
    """
    tile = tile.sort_by([("id", "ascending")], null_placement="at_start")
    n_days = max(days.values.to_numpy().max() for days in tile["d"]) + 1
    for index, series in enumerate(tile.select(["id", "groups"]).to_pylist()):
        days, units, counts, *series_totals = (
            tile[name][index].values.to_numpy()
            for name in ("d", *GROUP_TOTAL_COLUMNS, *SERIES_TOTAL_COLUMNS)
        )
        daily_totals = np.stack(
            [np.bincount(days, values, n_days) for values in (units, counts)]
        )
        yield series["id"], series["groups"], np.stack([days, *series_totals])[
            :, days.argsort(stable=True)
        ], daily_totals


def _compute_group_totals(tile: pa.Table) -> pa.Table:
    totals = {}
    for _, groups, _, daily_totals in _iter_tile_series(tile):
        for grouping_index, group in enumerate(groups):
            key = (grouping_index, group["group_no"], group["label"])
            totals[key] = totals.get(key, 0) + daily_totals
    rows = [
        (*key, total.shape[1], serialize_compressed(total))
        for key, total in totals.items()
    ]
    columns = [pa.repeat(tile["tile"][0], len(rows)), *map(pa.array, zip(*rows))]
    return pa.table(
        columns, ["tile", "opens", "group_no", "label", "n_days", "tallies"]
    )


def _accumulate_tile_totals(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def unpack_daily_totals(row: dict) -> np.ndarray:
        totals = deserialize_compressed(row["tallies"])
        return np.pad(totals, [(0, 0), (0, row["n_days"] - totals.shape[1])])

    def iter_prefix_totals() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, itemgetter("opens", "label")):
            tile_rows = list(group)
            group_totals = sum(map(unpack_daily_totals, tile_rows))
            prefix_totals = np.cumulative_sum(
                group_totals[:, :-1], axis=1, include_initial=True
            )
            for row in tile_rows:
                yield np.int32(row["tile"]), row["opens"], row[
                    "group_no"
                ], _pack_running(prefix_totals)
                prefix_totals += unpack_daily_totals(row)

    for chunk in batched(iter_prefix_totals(), GROUPS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), ["tile", "opens", "group_no", "tallies"]
        )


def _compute_running_totals(
    tile: pa.Table, prefix_totals: pa.Table, period_days: int | None
) -> pa.Table:
    """Return one row per series (or series and period), packing its days and its series and group running totals."""
    totals_by_group = {
        (row["opens"], row["group_no"]): _unpack_running(row["tallies"])
        for row in prefix_totals.to_pylist()
    }
    ids, periods, packed_totals = [], [], []
    for series_id, groups, series_totals, daily_totals in _iter_tile_series(tile):
        accumulators = [
            totals_by_group[grouping_index, group["group_no"]]
            for grouping_index, group in enumerate(groups)
        ]
        for acc in accumulators:
            acc += daily_totals
        days = series_totals[0].astype("i8")
        totals = np.concatenate(
            [series_totals, *(acc.take(days, axis=1) for acc in accumulators)]
        )
        period_ids, period_starts = np.unique(
            days // period_days if period_days else [0], return_index=True
        )
        ids += [series_id] * len(period_ids)
        periods += period_ids.tolist()
        packed_totals += map(_pack_running, np.split(totals, period_starts[1:], axis=1))
    return pa.table(
        {
            "id": pa.array(ids, tile["id"].type),
            "period": periods,
            "tallies": packed_totals,
        }
    )


def _to_daily_structs(packed_totals: pa.Array, encoding_cols: list[str]) -> pa.Array:
    running_totals = [_unpack_running(packed.as_py()) for packed in packed_totals]
    offsets = np.cumsum([0, *(totals.shape[1] for totals in running_totals)])
    days, *sums = np.concatenate(running_totals, axis=1)
    means = [
        pa.array(units / np.maximum(counts, 1), mask=counts == 0)
        for units, counts in batched(sums[2:], 2)
    ]
    rows = pa.StructArray.from_arrays(
        [days.astype("i4"), *sums[:2], *means],
        ["d", *SERIES_TOTAL_COLUMNS, *encoding_cols],
    )
    return pa.ListArray.from_arrays(offsets.astype("i4"), rows)


def _pack_running(totals: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress running totals. Whole-number deltas are mostly zero bytes."""
    deltas = np.ascontiguousarray(np.diff(totals, prepend=0))
    return serialize_compressed(
        deltas.view("u1").reshape(len(deltas), -1, 8).transpose(0, 2, 1).copy()
    )


def _unpack_running(packed: bytes) -> np.ndarray:
    return (
        deserialize_compressed(packed)
        .transpose(0, 2, 1)
        .copy()
        .view("f8")[..., 0]
        .cumsum(axis=1)
    )
