"""Evaluate stored forecast runs against actual sales."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY, RUN_KEY
from shelfcast.functions.days import forecast_step
from shelfcast.functions.metrics import mae, rmse
from shelfcast.operators.forecasts import (
    MEMBERS,
    deduplicate_forecasts,
    ensemble_mean,
    pivot_members,
)
from shelfcast.operators.panel import to_long
from shelfcast.operators.training_tables import DIRECT_BLOCK_DAYS
from shelfcast.session import checkpoint


def get_actual_sales(sales: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Return non-null sales as ``actual``, reading only the day range covered by ``forecasts``."""
    first_day, last_day = forecasts.selectExpr(
        "nvl(min(d), 1)", "nvl(max(d), 0)"
    ).first()
    actuals = to_long(sales, first_day, last_day).withColumnRenamed("sales", "actual")
    # Hint a sort-merge join: Spark estimates the size as one day per series and could wrongly broadcast it.
    return actuals.dropna(subset="actual").hint("merge")


def forecast_accuracy(
    forecasts: DataFrame,
    sales: DataFrame,
    group_cols: Sequence[str] = ("store_id", "dept_id"),
) -> DataFrame:
    """Compute totals and RMSE for each run and the ``ensemble`` mean, skipping missing forecasts and actuals."""
    forecasts = checkpoint(deduplicate_forecasts(forecasts))
    ensemble = (
        ensemble_mean(forecasts)
        .withColumn("forecaster", F.lit("ensemble"))
        .drop("n_members")
    )
    return (
        forecasts.unionByName(ensemble)
        .dropna(subset="sales")
        .join(get_actual_sales(sales, forecasts), DAY_KEY)
        .groupBy(*RUN_KEY, *group_cols)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(F.col("actual").cast("long")).alias("actual_units"),
            F.sum("sales").alias("forecast_units"),
            rmse("sales", "actual").alias("rmse"),
        )
    )


def accuracy_by_step(
    forecasts: DataFrame,
    sales: DataFrame,
    forecasters: Sequence[str] = (*MEMBERS, "recursive"),
) -> DataFrame:
    """Compute RMSE and MAE by category and forecast step, using only rows covered by every forecaster."""
    joined = (
        pivot_members(forecasts, forecasters)
        .dropna()
        .join(get_actual_sales(sales, forecasts), DAY_KEY)
    )
    return (
        joined.withColumn(
            "step", forecast_step(F.expr("d - origin_d"), DIRECT_BLOCK_DAYS)
        )
        .unpivot(["cat_id", "step", "actual"], list(forecasters), "forecaster", "sales")
        .groupBy("forecaster", "cat_id", "step")
        .agg(
            F.count("*").alias("n_cells"),
            rmse("sales", "actual").alias("rmse"),
            mae("sales", "actual").alias("mae"),
        )
    )


def fit_ensemble_weights(
    forecasts: DataFrame,
    sales: DataFrame,
    members: tuple[str, str, str] = MEMBERS,
    group_cols: Sequence[str] = ("store_id",),
) -> DataFrame:
    """Fit least-squares weights for three ensemble members, constrained to be non-negative and sum to 1.

    Let ``u`` and ``v`` be the first two members minus the third, and ``r`` the actual sales minus
    the third. The error is then ``a*u + b*v - r``. The MSE depends on only six moments, and its
    minimum lies either inside the weight simplex or on one of its three edges.
    """
    first, second, third = members
    joined = (
        pivot_members(forecasts, members)
        .dropna()
        .join(get_actual_sales(sales, forecasts), DAY_KEY)
    )
    moment_names = ("uu", "uv", "vv", "ur", "vr", "rr")
    moments = (
        joined.selectExpr(
            *group_cols,
            f"`{first}` - `{third}` AS u",
            f"`{second}` - `{third}` AS v",
            f"actual - `{third}` AS r",
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_cells"),
            *[F.expr(f"avg({x} * {y}) AS {x}{y}") for x, y in moment_names],
        )
    )
    candidate_weights = moments.withColumns(
        {
            "a_alone": _clipped_ratio("ur", "uu"),
            "b_alone": _clipped_ratio("vr", "vv"),
            "a_versus_b": _clipped_ratio("ur - vr - uv + vv", "uu - 2 * uv + vv"),
            "a_inside": _clipped_ratio("ur * vv - vr * uv", "uu * vv - uv * uv"),
            "b_inside": _clipped_ratio("vr * uu - ur * uv", "uu * vv - uv * uv"),
        }
    )
    equal_blend = _evaluate_blend("1 / 3", "1 / 3")
    best_blend = F.least(
        equal_blend,
        _evaluate_blend("a_alone", "0D"),
        _evaluate_blend("0D", "b_alone"),
        _evaluate_blend("a_versus_b", "1 - a_versus_b"),
        _evaluate_blend("a_inside", "least(b_inside, 1 - a_inside)"),
    )
    return candidate_weights.withColumns(
        {"best": best_blend, "equal": equal_blend}
    ).selectExpr(
        *group_cols,
        "n_cells",
        f"best.a AS `w_{first}`",
        f"best.b AS `w_{second}`",
        f"1 - best.a - best.b AS `w_{third}`",
        "best.rmse AS fitted_rmse",
        "equal.rmse AS equal_rmse",
    )


def _clipped_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio clipped to [0, 1]. Where it is undefined, any weight in that range is acceptable."""
    return F.expr(f"greatest(0D, least(1D, try_divide({numerator}, {denominator})))")


def _evaluate_blend(a: str, b: str) -> Column:
    mse_expr = f"rr + ({a}) * (({a}) * uu + 2 * ({b}) * uv - 2 * ur) + ({b}) * (({b}) * vv - 2 * vr)"
    return F.expr(f"struct(sqrt(greatest({mse_expr}, 0)) AS rmse, {a} AS a, {b} AS b)")
