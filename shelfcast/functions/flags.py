"""Null-safe predicates that evaluate to false when an operand is null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prevents floating-point error in a running mean from flagging a price equal to its threshold.
PRICE_TOLERANCE = 1e-9


def all_not_null(columns: Iterable[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def is_zero(value: Column) -> Column:
    """Return 1 if the value is 0, else 0. Null returns 0, because a missing count is not zero sales."""
    return value.eqNullSafe(0).cast("int")


def is_below_ratio(
    price: Column, reference_price: Column, ratio: float = 0.9
) -> Column:
    """Return whether the price is below ``ratio`` times the reference price."""
    return _is_below(price, ratio * reference_price)


def is_below_band(
    price: Column, mean: Column, stddev: Column, width: float = 2.0
) -> Column:
    """Return whether the price is more than ``width`` standard deviations below the mean."""
    return _is_below(price, mean - width * stddev)


def _is_below(price: Column, threshold: Column) -> Column:
    return F.coalesce(threshold - price > PRICE_TOLERANCE, F.lit(False))
