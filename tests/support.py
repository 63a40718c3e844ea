"""Helpers for locating test data, querying source tables with DuckDB and comparing results."""

import os
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.schemas import SOURCE_TABLES, as_ddl

# Marker declaring which query results a test depends on; see the ``results`` fixture.
runs = pytest.mark.runs.with_args


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with each source table registered as a view."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        df.toArrow() if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-9
    )


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def create_reports_df(
    spark: SparkSession, *reports: tuple[int, str, int, int | None, int]
) -> DataFrame:
    """Create a sales reports DataFrame from (report ID, series ID, day, sales, hour issued) tuples."""
    rows = [
        (report_id, series_id, "NR_1", day, sales, datetime(2020, 1, 1, hour))
        for report_id, series_id, day, sales, hour in reports
    ]
    return spark.createDataFrame(rows, as_ddl(SOURCE_TABLES["sales_reports"]))


def get_file_mtimes(*folders: str | Path) -> dict[Path, int]:
    """Map every file under the given folders to its modification time in nanoseconds."""
    paths = [
        path for folder in folders for path in Path(folder).rglob("*") if path.is_file()
    ]
    return {path: path.stat().st_mtime_ns for path in paths}


def rmse(forecast: pd.Series, actual: pd.Series) -> float:
    return float(((forecast - actual) ** 2).mean(skipna=False) ** 0.5)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pandas()
