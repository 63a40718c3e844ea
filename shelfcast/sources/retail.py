"""The source tables of a retail chain."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PRICE_KEY, SERIES_COLUMNS
from shelfcast.session import configure_for_wide_rows
from shelfcast.sources import csv_files
from shelfcast.sources.calendar import validate_calendar
from shelfcast.sources.schemas import (
    PRICES_SCHEMA,
    SALES_KEY_SCHEMA,
    SOURCE_TABLES,
    day_columns,
    require_schema,
)
from shelfcast.timeline import HORIZON, Timeline

CSV_READERS = {
    "unit_sales": csv_files.read_sales,
    "sell_prices": csv_files.read_prices,
    "retail_calendar": csv_files.read_calendar,
    "forecast_template": csv_files.read_template,
}


def read_source(
    spark: SparkSession, input_dir: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``<input_dir>/<table_name>.parquet`` or ``.csv`` (a file or directory) and validate its schema."""
    path = f"{input_dir}/{table_name}.{file_format}"
    df = (
        CSV_READERS[table_name](spark, path)
        if file_format == "csv"
        else spark.read.parquet(path)
    )
    return require_schema(df, SOURCE_TABLES[table_name], table_name)


def sales_timeline(sales: DataFrame, horizon: int = HORIZON) -> Timeline:
    """Build a timeline whose history ends at the latest day column of the wide sales table."""
    days = day_columns(sales.columns)
    if not days:
        raise ValueError("sales: there is no d_<n> column")
    return Timeline(last_day=max(days), horizon=horizon)


@dataclass(frozen=True)
class RetailData:
    """Wide-format sales, weekly prices and a calendar that covers the horizon, validated together."""

    sales: DataFrame
    prices: DataFrame
    calendar: DataFrame
    timeline: Timeline

    @classmethod
    def checked(
        cls,
        sales: DataFrame,
        prices: DataFrame,
        calendar: DataFrame,
        horizon: int = HORIZON,
    ) -> "RetailData":
        """Create an instance after validating the three table schemas and the calendar's days."""
        configure_for_wide_rows(sales.sparkSession)
        day_schema = dict.fromkeys(day_columns(sales.columns).values(), "int")
        require_schema(sales, SALES_KEY_SCHEMA | day_schema, "sales")
        require_schema(prices, PRICES_SCHEMA, "prices")
        timeline = sales_timeline(sales, horizon)
        price = F.nanvl("sell_price", F.lit(None)).alias("sell_price")
        return cls(
            sales,
            prices.select(*PRICE_KEY, price),
            validate_calendar(calendar, timeline.end_day),
            timeline,
        )

    @classmethod
    def read(
        cls, spark: SparkSession, input_dir: str, file_format: str = "parquet"
    ) -> "RetailData":
        """Read and validate the sales, price and calendar tables in ``input_dir``."""
        table_names = ("unit_sales", "sell_prices", "retail_calendar")
        return cls.checked(
            *(read_source(spark, input_dir, name, file_format) for name in table_names)
        )

    @property
    def series(self) -> DataFrame:
        """The series ids and hierarchy columns, read without the day columns."""
        return self.sales.select(*SERIES_COLUMNS)

    @cached_property
    def n_series(self) -> int:
        return self.sales.count()
