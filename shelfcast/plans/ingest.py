"""Ingest delivered files, writing valid rows to typed tables and invalid lines to quarantine.

Each job accepts a DataFrame of lines or the path to a directory of CSV files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import PRICE_KEY
from shelfcast.operators.prices import deduplicate_prices
from shelfcast.session import checkpoint
from shelfcast.sources import deliveries
from shelfcast.sources.deliveries import LINE_KEY
from shelfcast.sources.table import Partitioning, Table

# Deliveries cover recent weeks, which share a partition. The modulo caps the partition count despite bad week codes.
WEEK_YEAR_PARTITIONING = Partitioning("year_slot", "pmod(wm_yr_wk DIV 100, 16)")


class IngestResult(NamedTuple):
    """The persisted valid rows and quarantined lines of a delivery."""

    rows: DataFrame
    quarantine: DataFrame


def ingest_sales(
    spark: SparkSession, delivery: DataFrame | str, output: str
) -> IngestResult:
    """Validate wide-format sales files and write them in long format."""
    validated = checkpoint(
        deliveries.validate_sales_lines(_resolve_lines(spark, delivery))
    )
    return IngestResult(
        Table(spark, f"{output}/sales").write(
            deliveries.accepted_sales_rows(validated)
        ),
        Table(spark, f"{output}/sales_quarantine").write(
            deliveries.rejected_sales_lines(validated)
        ),
    )


def ingest_prices(
    spark: SparkSession, delivery: DataFrame | str, output: str
) -> IngestResult:
    """Validate price files and write them as typed rows, without deduplicating keys."""
    validated = deliveries.validate_price_lines(_resolve_lines(spark, delivery))
    rejected = validated.filter("status != 'ok'").select(
        *LINE_KEY, "status", "line_text"
    )
    return IngestResult(
        Table(spark, f"{output}/prices").write(
            validated.filter("status = 'ok'").drop("line_text")
        ),
        Table(spark, f"{output}/price_quarantine").write(rejected),
    )


def with_lineage_columns(prices: DataFrame) -> DataFrame:
    """Deduplicate weekly prices and add null lineage columns for the source file and line number."""
    return deduplicate_prices(prices).selectExpr(
        "*", "string(NULL) AS file_name", "int(NULL) AS line_no"
    )


def resolve_latest_prices(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest price per key, ordered by file name and line number, even if that price is null."""
    combined = existing.unionByName(updates.select(*PRICE_KEY, "sell_price", *LINE_KEY))
    latest_record = F.max(F.struct(*LINE_KEY, "sell_price")).alias("last")
    return combined.groupBy(*PRICE_KEY).agg(latest_record).select(*PRICE_KEY, "last.*")


def create_price_table(prices: DataFrame, root: str) -> Table:
    """Write the weekly price table that ``merge_prices`` upserts into."""
    table = Table(prices.sparkSession, root, WEEK_YEAR_PARTITIONING)
    table.write(with_lineage_columns(prices))
    return table


def merge_prices(table: Table, updates: DataFrame) -> None:
    """Upsert ingested price rows.

    Stored rows record their source file and line, so merges are idempotent and order-independent.
    """
    update_rows = updates.select(*PRICE_KEY, "sell_price", *LINE_KEY)
    table.merge(
        update_rows, lambda existing: resolve_latest_prices(existing, update_rows)
    )


def price_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each price after a merge, with the ``action`` applied to its key."""
    previous = before.select(*PRICE_KEY, F.struct("sell_price").alias("earlier"))
    action = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("file_name").isNull(), "kept")
        .when(F.col("sell_price").eqNullSafe(F.col("earlier.sell_price")), "confirmed")
        .otherwise("updated")
    )
    return after.join(previous, PRICE_KEY, "left").select(
        *PRICE_KEY, "sell_price", action.alias("action")
    )


def _resolve_lines(spark: SparkSession, delivery: DataFrame | str) -> DataFrame:
    return (
        deliveries.read_lines(spark, delivery)
        if isinstance(delivery, str)
        else delivery
    )
