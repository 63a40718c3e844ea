"""Apply user-defined functions per series, for logic that window functions cannot express."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

SeriesFunction = Callable[[pd.Series], Sequence[float]]


def transform_series(
    panel: DataFrame,
    func: SeriesFunction,
    output_column: str,
    value_column: str = "sales",
) -> DataFrame:
    """Add ``output_column`` by applying ``func`` to each series' values, indexed and sorted by day.

    Nulls are passed to ``func`` as NaN, and NaN results become null. It must return one number per
    day. Each group is a single series, so its size is bounded by the length of the calendar.
    """

    def transform_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("d")
        result = np.asarray(func(pdf.set_index("d")[value_column]), dtype=float)
        if result.shape != (len(pdf),):
            raise ValueError(
                f"the function changed the length of series {pdf['id'].iloc[0]} "
                f"from {len(pdf)} to {result.size}"
            )
        return pdf.assign(**{output_column: result})

    schema = StructType([*panel.schema, StructField(output_column, DoubleType())])
    return panel.groupBy("id").applyInPandas(transform_group, schema)


def exponential_smoothing(alpha: float = 0.1) -> SeriesFunction:
    """Return an exponential smoother with factor ``alpha``. Missing values leave the level unchanged."""
    return lambda values: values.ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
