"""Per-segment log-linear Tweedie regression, a cheap challenger model for the boosted trees."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.learning.settings import TWEEDIE_POWER
from shelfcast.session import broadcast_if_small, checkpoint

# Maps each term's SQL expression over the training columns to its initial coefficient.
TERMS = {
    "1": 0.0,
    "ln(0.1 + rm_7)": 0.25,
    "ln(0.1 + rm_60)": 0.75,
    "tm_w_end": 0.0,
    "ln(sell_price / price_mean)": 0.0,
}
MAX_ITERATIONS = 200
# Newton's method converges quadratically, so a final step this small leaves an error of about 1e-10.
CONVERGENCE_TOLERANCE = 1e-5


def fit_regression(
    df: DataFrame,
    by: Sequence[str],
    terms: Mapping[str, float] = TERMS,
    power: float = TWEEDIE_POWER,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit per-segment ``coefficients`` minimizing Tweedie loss plus ``penalty / 2`` times their squared L2 norm.

    Each Newton iteration is one aggregation over all segments. The loss's curvature changes at most
    exponentially with the score, so no line search is needed. With ``reach`` bounding a step's change
    to any score, the full step is safe if ``reach < 1`` and is otherwise damped to ``ln(1 + reach)``.
    """
    indices = range(len(terms))
    design_df = checkpoint(
        df.selectExpr(
            *by, "sales", *[f"double({term}) AS x{i}" for i, term in enumerate(terms)]
        )
    )
    model_df = checkpoint(
        design_df.select(*by)
        .distinct()
        .withColumn("coefficients", F.lit(list(terms.values())))
    )
    n_segments = model_df.count()

    score_sql = " + ".join(f"coefficients[{i}] * x{i}" for i in indices)
    ridge = np.eye(len(terms)) * penalty
    agg_exprs = {
        "coefficients": [f"max(coefficients[{i}])" for i in indices],
        "gradient": [
            f"sum(slope * x{i}) + {penalty} * max(coefficients[{i}])" for i in indices
        ],
        "hessian": [
            f"sum(curvature * x{min(i, j)} * x{max(i, j)}) + {ridge[i, j]}"
            for i in indices
            for j in indices
        ],
        "extent": [f"max(abs(x{i}))" for i in indices],
    }
    solve_udf = F.pandas_udf(_solve, "array<double>")
    for _ in range(MAX_ITERATIONS):
        model_df = checkpoint(
            design_df.join(broadcast_if_small(model_df, n_segments), list(by))
            .selectExpr(
                "*",
                f"sales * exp({1 - power}D * ({score_sql})) AS observed",
                f"exp({2 - power}D * ({score_sql})) AS expected",
                "expected - observed AS slope",
                f"{power - 1}D * observed + {2 - power}D * expected AS curvature",
            )
            .groupBy(*by)
            .agg(
                *[
                    F.expr(f"array({', '.join(exprs)}) AS {name}")
                    for name, exprs in agg_exprs.items()
                ]
            )
            .withColumn("step", solve_udf("hessian", "gradient"))
            .withColumn(
                "reach",
                F.expr(" + ".join(f"abs(step[{i}]) * extent[{i}]" for i in indices)),
            )
            .selectExpr(
                *by,
                "reach",
                "zip_with(coefficients, step, (c, s) -> c - s * IF(reach < 1, 1, log1p(reach) / reach))"
                " AS coefficients",
            )
        )
        if model_df.where(F.col("reach") > CONVERGENCE_TOLERANCE).isEmpty():
            return model_df.select(*by, "coefficients")
    raise RuntimeError(
        f"the regression did not converge in {MAX_ITERATIONS} iterations"
    )


def predict_regression(
    df: DataFrame,
    model_df: DataFrame,
    by: Sequence[str],
    terms: Mapping[str, float] = TERMS,
) -> DataFrame:
    """Add a ``forecast`` column. Rows whose segment has no coefficients are dropped."""
    score_sql = " + ".join(
        f"coefficients[{i}] * ({term})" for i, term in enumerate(terms)
    )
    return (
        df.join(model_df, list(by))
        .withColumn("forecast", F.exp(F.expr(score_sql)))
        .drop("coefficients")
    )


def _solve(hessians: pd.Series, gradients: pd.Series) -> pd.Series:
    vectors = np.stack(gradients)[:, :, np.newaxis]
    matrices = np.stack(hessians).reshape(len(vectors), vectors.shape[1], -1)
    return pd.Series(list(np.linalg.solve(matrices, vectors)[:, :, 0]))
