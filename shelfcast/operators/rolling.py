"""Rolling statistics and lags over daily series that have no gaps.

Spark re-aggregates a sliding frame for every row, so a 180-day window would cost 180 steps per
row. Instead, sums, counts and standard deviations use differences of running totals, which are exact
for integers. Maxima use sliding frames only over short sub-windows (tiles), which are then combined
into longer windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.flags import all_not_null, is_zero

TILED_STATISTICS = ("fraction_mean", "max")
STATISTICS = ("lag", "mean", "std", "zeros", "diff_mean", *TILED_STATISTICS)
PARTIAL_WINDOW_STATISTICS = ("zeros", "diff_mean")


@dataclass(frozen=True)
class Rolling:
    """Definition of the feature column ``name``: a statistic over ``days`` days, lagged by ``shift`` days.

    ``zeros`` counts days with a value of 0, ``diff_mean`` is the mean day-over-day change,
    ``std`` the sample standard deviation, and ``lag`` the value of a single day. ``fraction_mean`` is
    the mean of non-integer values, which would lose precision in a large running total.

    The result is null unless all days are valid, or at least ``min_days`` of them if that is set. A
    day is valid if its value is non-null; ``diff_mean`` also requires the previous day's value, while
    ``zeros`` accepts nulls.
    """

    name: str
    statistic: str
    days: int = 1
    shift: int = 0
    min_days: int | None = None

    def __post_init__(self):
        if self.statistic not in STATISTICS:
            raise ValueError(f"{self.name}: the statistic must be one of {STATISTICS}")
        if self.days < 1 or self.shift < 0:
            raise ValueError(
                f"{self.name}: a window has at least one day and never looks ahead"
            )
        if (
            self.min_days is not None
            and self.statistic not in PARTIAL_WINDOW_STATISTICS
        ):
            raise ValueError(
                f"{self.name}: only {PARTIAL_WINDOW_STATISTICS} accept partial windows"
            )

    @property
    def reach(self) -> int:
        """The feature's lookback, in days before the current row."""
        return self.shift + self.days - (0 if self.statistic == "diff_mean" else 1)

    def implies(self, other: "Rolling") -> bool:
        """Return whether ``other`` is non-null wherever this feature is non-null."""
        requires_all_values = self.statistic != "zeros" and self.min_days is None
        return (
            requires_all_values
            and self.shift <= other.shift
            and self.reach >= other.reach
        )


def names(features: Sequence[Rolling]) -> list[str]:
    return [feature.name for feature in features]


def reach(features: Sequence[Rolling]) -> int:
    return max(feature.reach for feature in features)


def delayed(features: Sequence[Rolling], days: int) -> list[Rolling]:
    """Return the same features lagged by an additional ``days`` days."""
    return [replace(feature, shift=feature.shift + days) for feature in features]


def all_features_present(features: Sequence[Rolling]) -> Column:
    """Build a predicate that all features are non-null, skipping checks implied by another feature."""
    features_to_check: list[Rolling] = []
    for feature in sorted(features, key=lambda feature: feature.shift - feature.reach):
        if not any(
            wider_feature.implies(feature) for wider_feature in features_to_check
        ):
            features_to_check.append(feature)
    return all_not_null(names(features_to_check))


def with_rolling(
    panel: DataFrame,
    features: Sequence[Rolling],
    keys: Sequence[str] = ("id",),
    value_column: str = "sales",
) -> DataFrame:
    """Add rolling features of ``value_column`` per series. All features share one partitioning and sort."""
    builder = _WindowSqlBuilder(keys, features)
    feature_exprs = [
        f"{builder.formula(feature)} AS {feature.name}" for feature in features
    ]
    passthrough_columns = [
        name for name in panel.columns if name not in names(features)
    ]
    return (
        panel.withColumns(
            {"_value": F.col(value_column), "_is_zero": is_zero(F.col(value_column))}
        )
        .selectExpr(
            "*",
            f"_value - lag(_value) OVER ({builder.series}) AS _change",
            *builder.slides.values(),
        )
        .selectExpr("*", *builder.aggregates.values())
        .selectExpr("*", *builder.lags.values())
        .selectExpr(*passthrough_columns, *feature_exprs)
    )


class _WindowSqlBuilder:
    """Builds each feature's SQL and registers its intermediate window columns so each is computed once."""

    def __init__(self, keys: Sequence[str], features: Sequence[Rolling]):
        self.series = f"PARTITION BY {', '.join(keys)} ORDER BY d"
        self.tile_sizes = {
            feature.days
            for feature in features
            if feature.statistic in TILED_STATISTICS
        }
        self.slides: dict[str, str] = {}
        self.lags: dict[str, str] = {}
        last_null_day = f"max(IF(_value IS NULL, d, NULL)) {self._frame()}"
        # Number of consecutive non-null days ending at the current row.
        streak = f"d - coalesce({last_null_day}, min(d) {self._frame()} - 1) AS _streak"
        self.aggregates = {"_streak": streak}

    def formula(self, feature: Rolling) -> str:
        days, shift = feature.days, feature.shift
        if feature.min_days is not None:
            return self._partial(feature)
        match feature.statistic:
            case "lag":
                return self._earlier("_value", shift)
            case "zeros":
                # The lag to the window's first day is null if the series starts after that day.
                zeros_before = self._aggregate(
                    "_zeros_before", f"sum(_is_zero) {self._frame()} - _is_zero"
                )
                cumulative_zeros = self._earlier(
                    self._running("zeros", "_is_zero"), shift
                )
                return f"int({cumulative_zeros} - {self._earlier(zeros_before, feature.reach)})"
            case "mean":
                result = f"{self._total('sum', 'nvl(_value, 0)', feature)} / {days}"
            case "diff_mean":
                first = self._earlier("_value", shift + days)
                last = self._earlier("_value", shift)
                result = f"({last} - {first}) / {days}"
            case "fraction_mean":
                means = self._tiles("avg", feature)
                result = f"({' + '.join(means)}) / {len(means)}"
            case "std":
                result = self._deviation(feature)
            case "max":
                maxima = self._tiles("max", feature)
                result = (
                    f"greatest({', '.join(maxima)})" if len(maxima) > 1 else maxima[0]
                )
        return f"IF({self._earlier('_streak', shift)} > {feature.reach - shift}, {result}, NULL)"

    def _partial(self, feature: Rolling) -> str:
        if feature.statistic == "zeros":
            n_valid_days = self._total("rows", "1", feature)
            result = f"int({self._total('zeros', '_is_zero', feature)})"
        else:
            n_valid_days = self._total("changes", "int(_change IS NOT NULL)", feature)
            result = f"{self._total('change_sum', 'nvl(_change, 0)', feature)} / {n_valid_days}"
        return f"IF({n_valid_days} >= {max(feature.min_days, 1)}, {result}, NULL)"

    def _deviation(self, feature: Rolling) -> str:
        """Build the sample standard deviation from running totals of each count's high and low 16 bits.

        A running sum of full squares would lose precision after one very large count, affecting every later
        window in the series. Products of the halves stay exact, and a constant window gives exactly 0.
        """
        days = feature.days
        halves = {
            "high": "double(floor(nvl(_value, 0) / 65536))",
            "low": "pmod(nvl(_value, 0), 65536)",
        }
        totals = {
            name: self._total(name, half, feature) for name, half in halves.items()
        }

        def scaled_cov(left: str, right: str) -> str:
            product_sum = self._total(
                f"{left}_by_{right}", f"{halves[left]} * {halves[right]}", feature
            )
            return f"({days} * {product_sum} - {totals[left]} * {totals[right]})"

        numerator = f"{2**32} * {scaled_cov('high', 'high')} + {2**17} * {scaled_cov('high', 'low')} + {scaled_cov('low', 'low')}"
        return f"sqrt(try_divide(greatest({numerator}, 0), {days * (days - 1)}))"

    def _tiles(self, agg_func: str, feature: Rolling) -> list[str]:
        """Return one aggregate column per tile, using the smallest requested window that evenly divides this one."""
        tile_size = min(size for size in self.tile_sizes if feature.days % size == 0)
        tile_column = self._aggregate(
            f"_{agg_func}_of_{tile_size}", self._tile(agg_func, tile_size)
        )
        offsets = range(feature.shift, feature.shift + feature.days, tile_size)
        return [self._earlier(tile_column, offset) for offset in offsets]

    def _tile(self, agg_func: str, size: int) -> str:
        """Build the SQL that aggregates one tile.

        Overlap doesn't affect a maximum, so only the smallest tile uses a sliding frame and larger
        tiles combine its lagged values.
        """
        if agg_func != "max":
            return f"{agg_func}(_value) {self._frame(size)}"
        min_size = min(self.tile_sizes)
        self.slides["_sliding_max"] = (
            f"max(_value) {self._frame(min_size)} AS _sliding_max"
        )
        offsets = sorted({*range(0, size - min_size, min_size), size - min_size})
        maxima = [
            (
                f"lag(_sliding_max, {offset}) OVER ({self.series})"
                if offset
                else "_sliding_max"
            )
            for offset in offsets
        ]
        return f"greatest({', '.join(maxima)})" if len(maxima) > 1 else maxima[0]

    def _total(self, name: str, expr: str, feature: Rolling) -> str:
        running_total = self._running(name, expr)
        total_before_window = self._earlier(
            running_total, feature.shift + feature.days, default="0"
        )
        return f"({self._earlier(running_total, feature.shift, default='0')} - {total_before_window})"

    def _running(self, name: str, expr: str) -> str:
        return self._aggregate(f"_{name}", f"sum({expr}) {self._frame()}")

    def _frame(self, days: int | None = None) -> str:
        return f"OVER ({self.series} ROWS {'UNBOUNDED' if days is None else days - 1} PRECEDING)"

    def _aggregate(self, name: str, sql: str) -> str:
        self.aggregates[name] = f"{sql} AS {name}"
        return name

    def _earlier(self, column: str, days: int, default: str = "NULL") -> str:
        if days == 0:
            return column
        name = f"{column}_back_{days}"
        self.lags[name] = (
            f"lag({column}, {days}, {default}) OVER ({self.series}) AS {name}"
        )
        return name
