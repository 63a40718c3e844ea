"""Queries for the individual steps from input files to the grid, used to inspect a build stage by stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    DAY_KEY,
    HIERARCHY_COLUMNS,
    STORE_ITEM_KEY,
    PRICE_COLUMNS,
    SERIES_COLUMNS,
)
from shelfcast.functions import days
from shelfcast.operators import grid, labels, narrowing, panel, selection
from shelfcast.operators.prices import price_statistics
from shelfcast.operators.training_tables import (
    RECURSIVE_HISTORY_DAYS,
    SEGMENT_KEY,
    explode_segmentations,
)
from shelfcast.queries.grid import (
    BASE_GRID_SQL,
    CALENDAR_SQL,
    LONG_SALES_SQL,
    PANEL_SQL,
    RELEASE_WEEK_SQL,
)
from shelfcast.queries.ingest import as_csv
from shelfcast.sources.retail import RetailData, read_source
from shelfcast.sources.table import PERIOD_PARTITIONING, save_table


def scan_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the wide sales CSV and unpivot the day columns listed in its header."""
    return panel.to_long(_read_from_csv(spark, sf_dir, "unit_sales"))


def scan_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read weekly prices from CSV."""
    return _read_from_csv(spark, sf_dir, "sell_prices")


def scan_template(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the export template from CSV."""
    return _read_from_csv(spark, sf_dir, "forecast_template")


def unpivot_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the wide sales table to one row per series and day, without filtering."""
    return panel.to_long(read_source(spark, sf_dir, "unit_sales"))


def future_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate one row per series and forecast horizon day."""
    data = RetailData.read(spark, sf_dir)
    return panel.future_rows(data.series, data.timeline)


def extend_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the forecast horizon days to the long-format sales."""
    data = RetailData.read(spark, sf_dir)
    return panel.extend_horizon(panel.to_long(data.sales), data.timeline)


def release_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first week with a price for each store and item."""
    return panel.release_weeks(read_source(spark, sf_dir, "sell_prices"))


def join_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each series' release week; null if the series has no prices."""
    data = RetailData.read(spark, sf_dir)
    return panel.join_on_store_item(
        data.series, panel.release_weeks(data.prices)
    ).select("id", "release_week")


def filter_released(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' first day, day count and total units after dropping pre-release rows."""
    return (
        _panel(spark, sf_dir)
        .groupBy("id")
        .agg(
            F.min("d").alias("first_day"),
            F.count("*").alias("n_days"),
            F.sum("sales").alias("units"),
        )
    )


def project_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the three panel columns from which all sales features are derived."""
    return _panel(spark, sf_dir).select(*DAY_KEY, "sales")


def stage_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the panel partitioned by period and read it back as a downstream job would."""
    return save_table(_panel(spark, sf_dir), "panel", PERIOD_PARTITIONING)


def filter_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the panel to the recent history used to train the recursive models, plus the horizon."""
    data = RetailData.read(spark, sf_dir)
    return panel.build_released_panel(
        data, data.timeline.last_day - RECURSIVE_HISTORY_DAYS + 1
    )


def filter_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter the panel to the store with the most series, which is the largest training segment."""
    data = RetailData.read(spark, sf_dir)
    series_counts = data.series.groupBy("store_id").count()
    largest_store_id = series_counts.select(
        F.min_by("store_id", F.struct(-F.col("count"), "store_id"))
    ).scalar()
    return selection.segment(
        panel.build_released_panel(data), store_id=largest_store_id
    )


def distinct_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct store, store-department and store-category segments for the direct models."""
    series = grid.select_panel_series(RetailData.read(spark, sf_dir))
    return selection.segments(explode_segmentations(series), SEGMENT_KEY)


def distinct_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct weeks in which each series is available for sale."""
    return selection.segments(
        _panel(spark, sf_dir), ["id", *STORE_ITEM_KEY, "wm_yr_wk"]
    )


def join_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each panel row with its calendar date, week, events and flags."""
    data = RetailData.read(spark, sf_dir)
    panel_with_calendar = (
        panel.build_released_panel(data)
        .select(*DAY_KEY)
        .join(F.broadcast(data.calendar), "d")
    )
    return panel_with_calendar.select("id", *data.calendar.columns)


def join_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each panel row with its weekly price and price statistics."""
    data = RetailData.read(spark, sf_dir)
    panel_with_prices = panel.build_released_panel(
        data, weekly=price_statistics(data.prices)
    )
    return panel_with_prices.select(*DAY_KEY, *PRICE_COLUMNS)


def rebase_to_min(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each series' release week code as an offset from the minimum code."""
    series = grid.select_panel_series(RetailData.read(spark, sf_dir))
    return grid.subtract_min(
        series.selectExpr("id", "release_week AS release"), "release"
    )


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode the hierarchy columns of each series in the panel."""
    data = RetailData.read(spark, sf_dir)
    label_codes = save_table(grid.build_label_codes(data), "label_codes")
    return labels.encode(
        grid.select_panel_series(data), label_codes, HIERARCHY_COLUMNS
    ).select(*SERIES_COLUMNS)


def day_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each report's day to its column name in the wide sales table."""
    reports = read_source(spark, sf_dir, "sales_reports")
    return reports.select(
        "report_id", "id", days.format_day_label("d").alias("day_label")
    )


def calendar_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the day of month, ISO week, month, year and weekday of each panel row."""
    grid_df = grid.build_unencoded_grid(RetailData.read(spark, sf_dir))
    return grid_df.select(*DAY_KEY, "tm_d", "tm_w", "tm_m", "tm_y", "tm_dw")


def weekend_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag panel rows that fall on a Saturday or Sunday."""
    return join_calendar(spark, sf_dir).select(
        *DAY_KEY, days.is_weekend("date").alias("tm_w_end")
    )


def column_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the panel's row count and the minimum and maximum of each numeric column."""
    return narrowing.column_ranges(_panel(spark, sf_dir)).drop("column_type")


def _panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    return panel.build_released_panel(RetailData.read(spark, sf_dir))


def _read_from_csv(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    return read_source(spark, as_csv(spark, sf_dir, table_name), table_name, "csv")


PRICES_SQL = "FROM sell_prices"
TEMPLATE_SQL = "FROM forecast_template"

FUTURE_ROWS_SQL = f"""
SELECT {", ".join(SERIES_COLUMNS)}, unnest(range(1942, 1970))::INT AS d, NULL::DOUBLE AS sales
FROM unit_sales
"""
EXTENDED_SALES_SQL = f"{LONG_SALES_SQL} UNION ALL {FUTURE_ROWS_SQL}"

SERIES_RELEASE_SQL = f"""
SELECT id, release_week FROM unit_sales LEFT JOIN ({RELEASE_WEEK_SQL}) USING (store_id, item_id)
"""
RELEASED_DAYS_SQL = f"""
SELECT id, min(d) AS first_day, count(*) AS n_days, sum(sales) AS units FROM ({PANEL_SQL}) GROUP BY id
"""
PANEL_SALES_SQL = f"SELECT id, d, sales FROM ({PANEL_SQL})"
RECENT_PANEL_SQL = f"FROM ({PANEL_SQL}) WHERE d >= 1700"
LARGEST_STORE_SQL = f"""
FROM ({PANEL_SQL})
WHERE store_id = (SELECT store_id FROM unit_sales GROUP BY ALL ORDER BY count(*) DESC, store_id LIMIT 1)
"""
SEGMENTS_SQL = f"""
SELECT DISTINCT unnest(['stores', 'depts', 'cats']) AS segmentation, store_id,
    unnest(['all', dept_id, cat_id]) AS group_id
FROM ({PANEL_SQL})
"""
SERIES_WEEKS_SQL = f"SELECT DISTINCT id, store_id, item_id, wm_yr_wk FROM ({PANEL_SQL})"
DATED_PANEL_SQL = (
    f"SELECT id, calendar.* FROM ({PANEL_SQL}) JOIN ({CALENDAR_SQL}) calendar USING (d)"
)
PRICED_PANEL_SQL = f"SELECT id, d, {', '.join(PRICE_COLUMNS)} FROM ({BASE_GRID_SQL})"
REBASED_RELEASE_SQL = f"SELECT DISTINCT id, release FROM ({BASE_GRID_SQL})"
ENCODED_SERIES_SQL = (
    f"SELECT DISTINCT {', '.join(SERIES_COLUMNS)} FROM ({BASE_GRID_SQL})"
)
REPORT_DAY_LABELS_SQL = (
    "SELECT report_id, id, 'd_' || d AS day_label FROM sales_reports"
)
CALENDAR_PARTS_SQL = (
    f"SELECT id, d, tm_d, tm_w, tm_m, tm_y, tm_dw FROM ({BASE_GRID_SQL})"
)
WEEKEND_FLAG_SQL = f"SELECT id, d, tm_w_end FROM ({BASE_GRID_SQL})"
PANEL_RANGES_SQL = f"""
SELECT column_name, count(*) AS n_rows, min(value) AS min_value, max(value) AS max_value
FROM ({PANEL_SQL}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (d, wm_yr_wk, release_week, sales))
GROUP BY column_name
"""
