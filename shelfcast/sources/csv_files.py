"""Read and write well-formed CSV. Column names come from the header; types are declared, never inferred.

A malformed line fails the read. For files that are expected to contain invalid lines, use
``shelfcast.sources.deliveries`` instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.days import parse_date
from shelfcast.sources.schemas import (
    CALENDAR_SCHEMA,
    CALENDAR_UNUSED_SCHEMA,
    PRICES_SCHEMA,
    SALES_KEY_SCHEMA,
    Schema,
    as_ddl,
)

# Escape quotes by doubling them and preserve whitespace, so that keys survive a round trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read wide-format daily sales: the series columns followed by integer day columns."""
    return _read(spark, path, SALES_KEY_SCHEMA, other_type="int")


def read_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read weekly prices, converting empty or ``NaN`` prices to null."""
    prices = _read(spark, path, PRICES_SCHEMA, other_type="string")
    return prices.withColumn("sell_price", F.nanvl("sell_price", F.lit(None)))


def read_calendar(spark: SparkSession, path: str, flag_type: str = "int") -> DataFrame:
    """Read the calendar, passing undeclared columns through as ``flag_type``."""
    declared_schema = {**CALENDAR_SCHEMA, **CALENDAR_UNUSED_SCHEMA, "date": "string"}
    return _read(spark, path, declared_schema, flag_type).withColumn(
        "date", parse_date("date")
    )


def read_template(spark: SparkSession, path: str) -> DataFrame:
    """Read the template that defines the ids and column names required in an export."""
    return _read(spark, path, {"id": "string"}, other_type="double")


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers to a new directory, with nulls as empty fields."""
    require_no_line_breaks(df).write.options(**CSV_OPTIONS).csv(path)


def require_no_line_breaks(df: DataFrame) -> DataFrame:
    """Fail on strings containing a line break, which line-based readers would parse as two rows."""

    def validate_column(name: str) -> Column:
        error_message = F.concat(
            F.lit(f"{name} has a line break and cannot be written as CSV: "), df[name]
        )
        return F.when(df[name].rlike("[\r\n]"), F.raise_error(error_message)).otherwise(
            df[name]
        )

    return df.withColumns(
        {
            name: validate_column(name)
            for name, sql_type in df.dtypes
            if sql_type == "string"
        }
    )


def _read(
    spark: SparkSession, path: str, declared_schema: Schema, other_type: str
) -> DataFrame:
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = as_ddl({name: declared_schema.get(name, other_type) for name in header})
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="false")
    return reader.csv(path, schema=schema)
