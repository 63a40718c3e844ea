"""Downcast numeric columns to the smallest types that fit their values."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_LIMITS = {
    "TINYINT": np.iinfo(np.int8),
    "SMALLINT": np.iinfo(np.int16),
    "INT": np.iinfo(np.int32),
    "BIGINT": np.iinfo(np.int64),
}
FLOAT_LIMITS = {"FLOAT": np.finfo(np.float32), "DOUBLE": np.finfo(np.float64)}
RANGE_AGGREGATES = {"min_value": "double(min({0}))", "max_value": "double(max({0}))"}


def column_ranges(df: DataFrame) -> DataFrame:
    """Compute the row count and each numeric column's type and range in a single pass."""
    return _aggregate_per_column(df, **RANGE_AGGREGATES)


def with_narrow_type(ranges: DataFrame) -> DataFrame:
    """Add ``narrow_type``: the smallest type in the same family whose limits strictly contain the column's range.

    Floating-point columns never become integers, and a column with no non-null values keeps its type.
    """
    candidate_types = [
        F.when(
            F.col("column_type").isin(*type_family)
            & (F.col("min_value") > float(limits.min))
            & (F.col("max_value") < float(limits.max)),
            sql_type,
        )
        for type_family in (INTEGER_LIMITS, FLOAT_LIMITS)
        for sql_type, limits in type_family.items()
    ]
    return ranges.withColumn("narrow_type", F.coalesce(*candidate_types, "column_type"))


def cast_columns(df: DataFrame, types: DataFrame) -> DataFrame:
    """Cast each column to its ``narrow_type``; ``types`` has one row per column."""
    target_types = types.select("column_name", "narrow_type").collect()
    return df.withColumns(
        {name: F.col(name).cast(sql_type) for name, sql_type in target_types}
    )


def downcast_numeric_columns(df: DataFrame) -> DataFrame:
    """Downcast each numeric column to its narrowest type. ``df`` is read twice, so materialize it first."""
    return cast_columns(df, with_narrow_type(column_ranges(df)))


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each numeric column's type, null count, range and mean absolute value in a single pass."""
    return _aggregate_per_column(
        df,
        n_nulls="count_if({0} IS NULL)",
        **RANGE_AGGREGATES,
        mean_abs="avg(abs(double({0})))",
    )


def _aggregate_per_column(df: DataFrame, **aggregates: str) -> DataFrame:
    sql_template = ", ".join(f"{sql} AS {alias}" for alias, sql in aggregates.items())
    column_stats = [
        F.expr(f"""struct(
            '{name}' AS column_name,
            '{sql_type.upper()}' AS column_type,
            count(*) AS n_rows,
            {sql_template.format(f"`{name}`")})""")
        for name, sql_type in df.dtypes
        if sql_type.upper() in INTEGER_LIMITS | FLOAT_LIMITS
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
