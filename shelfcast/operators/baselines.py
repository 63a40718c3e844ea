"""Moving-average baseline forecasts for benchmarking the trained models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.rolling import Rolling, with_rolling
from shelfcast.timeline import Timeline

BASELINE_DAYS = 30


def delayed_mean_forecast(
    panel: DataFrame, timeline: Timeline, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return the horizon rows with sales set to the rolling mean over ``days`` days, lagged by one horizon."""
    lagged_mean = Rolling("sales", "mean", days, shift=timeline.horizon)
    return with_rolling(panel, [lagged_mean]).filter(F.col("d") > timeline.last_day)


def recursive_mean_forecast(
    panel: DataFrame, timeline: Timeline, days: int = BASELINE_DAYS
) -> DataFrame:
    """Forecast each day as the mean of the preceding ``days`` days, including earlier forecasts.

    Missing days are skipped. The recursion is a fold over one short array per series, so
    the whole horizon is computed in a single pass.
    """

    def append_forecast(history: Column, _day: Column) -> Column:
        non_null_values = F.array_compact(F.slice(history, -days, days))
        total = F.aggregate(non_null_values, F.lit(0.0), lambda acc, value: acc + value)
        return F.array_append(history, F.try_divide(total, F.size(non_null_values)))

    day = F.col("d")
    observed = F.sort_array(
        F.collect_list(F.when(day <= timeline.last_day, F.struct(day, "sales")))
    )
    padded_history = F.concat(
        F.array_repeat(F.lit(None).cast("double"), days), observed["sales"]
    )
    horizon = F.sequence(F.lit(timeline.last_day + 1), F.lit(timeline.end_day))
    forecasts = F.slice(
        F.aggregate(horizon, "history", append_forecast),
        -timeline.horizon,
        timeline.horizon,
    )
    return (
        panel.filter(day > timeline.last_day - days)
        .groupBy("id")
        .agg(padded_history.alias("history"), F.min(day).alias("first_day"))
        .select(
            "id",
            "first_day",
            F.inline(F.arrays_zip(horizon, forecasts)).alias("d", "sales"),
        )
        .filter(day >= F.col("first_day"))
        .drop("first_day")
    )
