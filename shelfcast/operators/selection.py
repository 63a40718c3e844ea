"""Filter DataFrames by day range, segment or series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_day_range(
    df: DataFrame, first_day: int, last_day: int | None = None
) -> DataFrame:
    """Return rows from ``first_day`` through ``last_day`` inclusive. The upper bound is optional."""
    day = F.col("d")
    return df.filter(
        day >= first_day if last_day is None else day.between(first_day, last_day)
    )


def segment(df: DataFrame, **filters: str | int | Column) -> DataFrame:
    """Filter to one segment, such as ``store_id="NR_1", dept_id="PANTRY_2"``."""
    for name, value in filters.items():
        df = df.filter(F.col(name) == value)
    return df


def segments(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the ``by`` columns."""
    return df.select(*by).distinct()


def filter_by_series(df: DataFrame, series: DataFrame) -> DataFrame:
    """Return the rows whose ``id`` appears in ``series``."""
    return df.join(series.select("id"), "id", "left_semi")
