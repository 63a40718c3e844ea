"""Reshape wide sales into the long daily panel.

Each series stays packed in one row, with its days in an array and its weeks in a map, for as long as
possible. Joins and the shuffle by ``id`` then move a few bytes per day instead of a row with six
string keys, and the daily rows are exploded in the same task that runs their window functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import STORE_ITEM_KEY, PRICE_KEY, SERIES_COLUMNS
from shelfcast.session import checkpoint, repartition_by_keys
from shelfcast.sources.retail import RetailData
from shelfcast.sources.schemas import day_columns
from shelfcast.timeline import Timeline


def pack_days(sales: DataFrame, first_day: int, last_day: int) -> DataFrame:
    """Pack a range of day columns into the ``units`` array, starting at ``first_day``.

    Only those columns are read. Days without a column, such as horizon days, are null.
    """
    columns_by_day = day_columns(sales.columns)
    first_day = max(first_day, 1)
    elements_sql = ", ".join(
        columns_by_day.get(day, "NULL") for day in range(first_day, last_day + 1)
    )
    return sales.selectExpr(
        *SERIES_COLUMNS,
        f"{first_day} AS first_day",
        f"CAST(array({elements_sql}) AS ARRAY<INT>) AS units",
    )


def unpack_days(series: DataFrame) -> DataFrame:
    """Explode packed series into one row per series and day, with ``d`` and ``sales``."""
    # posexplode_outer keeps Spark from rebuilding the whole array just to check its length.
    exploded_df = series.selectExpr("*", "posexplode_outer(units) AS (position, cell)")
    return (
        exploded_df.filter("position IS NOT NULL")
        .selectExpr("*", "first_day + position AS d", "CAST(cell AS DOUBLE) AS sales")
        .drop("first_day", "units", "position", "cell")
    )


def to_long(
    sales: DataFrame, first_day: int = 1, last_day: int | None = None
) -> DataFrame:
    """Unpivot to one row per series and observed day in the range, including null sales."""
    last_observed_day = max(day_columns(sales.columns))
    last_day = (
        last_observed_day if last_day is None else min(last_day, last_observed_day)
    )
    return unpack_days(
        repartition_by_keys(
            pack_days(sales, first_day, last_day), "id", n_series=sales.count()
        )
    )


def future_rows(series: DataFrame, timeline: Timeline) -> DataFrame:
    """Generate one row per series and horizon day, with null sales."""
    horizon_days = F.sequence(F.lit(timeline.last_day + 1), F.lit(timeline.end_day))
    return series.select(
        "*",
        F.explode(horizon_days).alias("d"),
        F.lit(None).cast("double").alias("sales"),
    )


def extend_horizon(history: DataFrame, timeline: Timeline) -> DataFrame:
    """Append horizon rows to long-format sales."""
    return history.unionByName(
        future_rows(history.drop("d", "sales").distinct(), timeline)
    )


def release_weeks(prices: DataFrame) -> DataFrame:
    """Return the first week in which each store lists each item, even if the price is null."""
    return prices.groupBy(*STORE_ITEM_KEY).agg(F.min("wm_yr_wk").alias("release_week"))


def join_on_store_item(
    series: DataFrame, store_item_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the series to a table with one row per store and item.

    Spark estimates the size of an array or map as if it held one element, and would broadcast packed
    tables of many gigabytes. The merge hint prevents that.
    """
    return series.join(store_item_df.hint("merge"), STORE_ITEM_KEY, how)


def pack_weeks(weekly: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate to one row per store and item, with a ``weeks`` map from week code to the non-key columns.

    ``weekly`` must have one row per store, item and week. Only weeks in the calendar are kept, which
    bounds the map's size.
    """
    value_struct = F.struct(*[name for name in weekly.columns if name not in PRICE_KEY])
    return (
        weekly.join(F.broadcast(calendar.select("wm_yr_wk")), "wm_yr_wk", "left_semi")
        .groupBy(*STORE_ITEM_KEY)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("wm_yr_wk", value_struct))
            ).alias("weeks")
        )
    )


def released_series(
    data: RetailData, first_day: int = 1, weekly: DataFrame | None = None
) -> DataFrame:
    """Return the packed series that have price rows, each with its ``release_week``."""
    series = pack_days(data.sales, first_day, data.timeline.end_day)
    series = join_on_store_item(series, release_weeks(data.prices), "inner")
    if weekly is None:
        return series
    return join_on_store_item(
        series, pack_weeks(weekly, data.calendar.filter(F.col("d") >= first_day))
    )


def explode_series_days(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Explode series into daily rows with their calendar columns and any packed weekly values."""
    if "weeks" in series.columns:
        series = _explode_series_weeks(series, calendar)
    return unpack_days(series).join(F.broadcast(calendar), "d")


def explode_released_days(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Apply ``explode_series_days`` from each series' release onward, skipping map lookups for earlier weeks."""
    if "weeks" in series.columns:
        series = _explode_series_weeks(
            series, calendar, wanted="span.wm_yr_wk >= release_week"
        )
    return drop_prerelease(explode_series_days(series, calendar))


def _explode_series_weeks(
    series: DataFrame, calendar: DataFrame, wanted: str = "true"
) -> DataFrame:
    """Explode packed series into one row per week that matches the SQL predicate ``wanted``.

    This takes one map lookup per week and avoids copying the map to every daily row.
    """
    week_spans = calendar.groupBy("wm_yr_wk").agg(
        F.min("d").alias("from_day"), F.max("d").alias("to_day")
    )
    start_sql = "greatest(span.from_day, first_day)"
    n_days_sql = f"least(span.to_day + 1, first_day + size(units)) - {start_sql}"
    # Inside a lambda, slice would copy the series' whole array for every week.
    units_sql = f"transform(array_repeat({start_sql} - first_day, {n_days_sql}), (offset, day_no) -> units[offset + day_no])"
    weeks_sql = f"""transform(filter(spans, span -> span.to_day >= first_day AND {wanted}), span -> struct(
        {start_sql}, {units_sql}, weeks[span.wm_yr_wk]))"""
    passthrough_columns = series.drop("first_day", "units", "weeks").columns
    return (
        series.withColumn(
            "spans",
            week_spans.select(F.sort_array(F.collect_list(F.struct("*")))).scalar(),
        )
        .selectExpr(
            *passthrough_columns,
            f"inline_outer({weeks_sql}) AS (first_day, units, week)",
        )
        .select(*passthrough_columns, "first_day", "units", "week.*")
    )


def drop_prerelease(daily_df: DataFrame) -> DataFrame:
    """Drop the days before a series was first listed, since zero sales on those days don't reflect demand."""
    return daily_df.filter(F.col("wm_yr_wk") >= F.col("release_week"))


def build_released_panel(
    data: RetailData,
    first_day: int = 1,
    weekly: DataFrame | None = None,
    reused: bool = False,
    n_buckets: int = 1,
) -> DataFrame:
    """Each priced series on each day from its release to the horizon's end, partitioned by id.

    ``first_day`` skips earlier days without reading them. ``weekly`` adds the columns of a table
    keyed by store, item and week; they are null in weeks that it lacks. Set ``reused`` when the
    panel is read several times, so that the wide table is scanned only once. A task holds series
    of just one of ``n_buckets`` buckets.
    """
    series = released_series(data, first_day, weekly)
    if reused:
        series = checkpoint(series)
    series = repartition_by_keys(
        series, "id", n_series=data.n_series, n_buckets=n_buckets
    )
    daily_df = explode_released_days(series, data.calendar.select("d", "wm_yr_wk"))
    leading_columns = [*SERIES_COLUMNS, "d", "wm_yr_wk", "release_week", "sales"]
    return daily_df.select(
        *leading_columns,
        *[name for name in daily_df.columns if name not in leading_columns],
    )


def apply_updates(
    target_df: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]
) -> DataFrame:
    """Overwrite ``columns`` in the rows that match ``updates`` on ``keys``, even when the new value is null.

    ``updates`` must have at most one row per key. No rows are inserted or deleted.
    """
    joined_df = target_df.join(
        updates.select(*keys, F.struct(*columns).alias("fresh")), keys, "left"
    )
    update_exprs = {
        name: F.expr(f"IF(fresh IS NULL, {name}, fresh.{name})") for name in columns
    }
    return joined_df.withColumns(update_exprs).select(*target_df.columns)
