"""Build the base grid: the released panel plus all features known in advance of each day."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAY_KEY,
    EVENT_COLUMNS,
    HIERARCHY_COLUMNS,
    STORE_ITEM_KEY,
    PRICE_COLUMNS,
)
from shelfcast.functions.days import extract_date_parts
from shelfcast.operators.labels import distinct_labels, encode, assign_label_codes
from shelfcast.operators.panel import (
    join_on_store_item,
    release_weeks,
    explode_released_days,
    released_series,
)
from shelfcast.operators.prices import price_statistics
from shelfcast.session import checkpoint, shuffle_partitions, repartition_by_keys
from shelfcast.sources.retail import RetailData

# Grid columns that identify or label a row. All the others are model inputs.
NON_INPUT_COLUMNS = [*DAY_KEY, *HIERARCHY_COLUMNS, "sales", "wm_yr_wk", "date"]


def input_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the model input columns of a grid or feature table."""
    return [
        name
        for name in df.columns
        if name not in NON_INPUT_COLUMNS and name not in exclude
    ]


def subtract_min(df: DataFrame, column: str) -> DataFrame:
    """Subtract the column's global minimum from each value."""
    return df.withColumn(column, F.col(column) - df.select(F.min(column)).scalar())


def with_date_features(calendar: DataFrame) -> DataFrame:
    """Add the six ``tm_`` columns; ``tm_y`` is the offset from the earliest year."""
    return subtract_min(calendar.withColumns(extract_date_parts("date")), "tm_y")


def select_panel_series(data: RetailData) -> DataFrame:
    """Return the series released by the end of the horizon, without their sales."""
    last_week = data.calendar.select(F.max("wm_yr_wk")).scalar()
    return _join_release_weeks(data).filter(F.col("release_week") <= last_week)


def build_label_codes(data: RetailData) -> DataFrame:
    """Build label codes for the panel's hierarchy and event values without building the panel."""
    series = checkpoint(select_panel_series(data))
    panel_days = data.calendar.filter(F.col("wm_yr_wk") >= _min_release_week(series))
    return assign_label_codes(
        distinct_labels(series, HIERARCHY_COLUMNS).unionByName(
            distinct_labels(panel_days, EVENT_COLUMNS)
        )
    )


def get_first_release_week(data: RetailData) -> int | None:
    """Return the earliest release week, the baseline for the grid's week and year offsets."""
    return _min_release_week(_join_release_weeks(data))


def build_base_grid(
    data: RetailData,
    statistics: DataFrame,
    codes: DataFrame,
    only: DataFrame | None = None,
    n_buckets: int = 0,
) -> DataFrame:
    """Build the grid with a label-encoded hierarchy, partitioned so that each task writes to few stores.

    ``only`` filters the grid to the given store-item pairs. The packed series are checkpointed because
    sampling for range partitioning would otherwise compute them twice. With ``n_buckets``, each task
    writes to one of that many id buckets instead.
    """
    filtered_data = (
        data
        if only is None
        else replace(data, sales=data.sales.join(only, STORE_ITEM_KEY, "left_semi"))
    )
    series = checkpoint(
        encode(
            released_series(filtered_data, weekly=statistics), codes, HIERARCHY_COLUMNS
        )
    )
    if n_buckets:
        return _grid_rows(
            repartition_by_keys(
                series, "id", n_series=filtered_data.n_series, n_buckets=n_buckets
            ),
            data,
        )
    n_partitions = shuffle_partitions(series.sparkSession, filtered_data.n_series)
    return _grid_rows(series.repartitionByRange(n_partitions, "store_id", "id"), data)


def build_unencoded_grid(
    data: RetailData, first_day: int = 1, reused: bool = False
) -> DataFrame:
    """The grid from ``first_day`` on, with its hierarchy left as text and partitioned by id.

    Set ``reused`` when it is read several times, so that its series are packed only once.
    """
    series = released_series(data, first_day, price_statistics(data.prices))
    if reused:
        series = checkpoint(series)
    return _grid_rows(repartition_by_keys(series, "id", n_series=data.n_series), data)


def _grid_rows(series: DataFrame, data: RetailData) -> DataFrame:
    first_release_week = get_first_release_week(data)
    panel_days = data.calendar.filter(F.col("wm_yr_wk") >= first_release_week)
    calendar = _encode_events(with_date_features(panel_days))
    return explode_released_days(series, calendar).select(
        *NON_INPUT_COLUMNS,
        (F.col("release_week") - first_release_week).alias("release"),
        *PRICE_COLUMNS,
        *input_columns(calendar),
    )


def _join_release_weeks(data: RetailData) -> DataFrame:
    return join_on_store_item(data.series, release_weeks(data.prices), "inner")


def _min_release_week(series: DataFrame) -> int | None:
    return series.agg(F.min("release_week")).first()[0]


def _encode_events(calendar: DataFrame) -> DataFrame:
    """Encode events by their index in the calendar's small sorted label arrays, matching ``build_label_codes``."""
    sorted_labels = [
        F.sort_array(F.collect_set(name)).alias(name) for name in EVENT_COLUMNS
    ]
    labels = calendar.select(F.struct(*sorted_labels)).scalar()
    code_exprs = {
        name: F.expr(
            f"int(coalesce(array_position(labels.{name}, {name}) - 1, size(labels.{name})))"
        )
        for name in EVENT_COLUMNS
    }
    return calendar.withColumn("labels", labels).withColumns(code_exprs).drop("labels")
