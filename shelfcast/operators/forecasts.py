"""Deduplicate, union, ensemble and reshape long-format forecasts for export."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY, RUN_KEY, SEGMENTATIONS

MEMBERS = tuple(SEGMENTATIONS)
FILL_VALUE = 1.0


def deduplicate_forecasts(
    forecasts: DataFrame, by: Sequence[str] = tuple(RUN_KEY)
) -> DataFrame:
    """Deduplicate to one row per ``by``, series and day. Conflicting values fail the job."""
    keys = [*by, *DAY_KEY]
    is_consistent = F.expr(
        "count(sales) = 0 OR (count(sales) = count(*) AND min(sales) = max(sales))"
    )
    conflict_error = F.raise_error(
        F.concat_ws(" ", F.lit("two different forecasts for"), *keys)
    )
    return forecasts.groupBy(*keys).agg(
        F.when(is_consistent, F.max("sales")).otherwise(conflict_error).alias("sales")
    )


def get_latest_runs(forecasts: DataFrame) -> tuple[DataFrame, int]:
    """Return the forecasts with the latest origin, along with that origin day."""
    origin = forecasts.agg(F.max("origin_d")).first()[0] or 0
    return forecasts.filter(F.col("origin_d") == origin), origin


def stack_forecasts(forecasts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the forecasts into one long table, with a ``forecaster`` column identifying each."""
    labeled_dfs = [
        df.select(F.lit(name).alias("forecaster"), *DAY_KEY, "sales")
        for name, df in forecasts.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def to_forecast_runs(forecasts: Mapping[str, DataFrame], origin: int) -> DataFrame:
    """Union forecasts made at ``origin``, keyed by forecaster, into the ``past_forecasts`` schema."""
    runs = [
        df.select(
            "id",
            "store_id",
            F.lit(name).alias("forecaster"),
            F.lit(origin).alias("origin_d"),
            "d",
            "sales",
        )
        for name, df in forecasts.items()
    ]
    return reduce(DataFrame.unionByName, runs)


def pivot_members(
    forecasts: DataFrame,
    members: Sequence[str] = MEMBERS,
    by: Sequence[str] = ("origin_d",),
) -> DataFrame:
    """Pivot ensemble members into columns, with one row per ``by``, series and day that any member covers."""
    member_forecasts = forecasts.filter(F.col("forecaster").isin(*members))
    member_columns = [
        F.max(F.when(F.col("forecaster") == member, F.col("sales"))).alias(member)
        for member in members
    ]
    return (
        deduplicate_forecasts(member_forecasts, ["forecaster", *by])
        .groupBy(*by, *DAY_KEY)
        .agg(*member_columns)
    )


def ensemble_mean(
    forecasts: DataFrame,
    members: Sequence[str] = MEMBERS,
    by: Sequence[str] = ("origin_d",),
) -> DataFrame:
    """Compute the equal-weight mean of the members, or null where any member's forecast is missing."""
    member_columns = [F.col(member) for member in members]
    return pivot_members(forecasts, members, by).select(
        *by,
        *DAY_KEY,
        sum(column.isNotNull().cast("int") for column in member_columns).alias(
            "n_members"
        ),
        (sum(member_columns) / len(members)).alias("sales"),
    )


def to_wide(
    forecast: DataFrame, origin: int, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per ``by`` and series, mapping the days after ``origin`` to ``columns``."""
    day_exprs = [
        F.expr(f"max(IF(d = {day}, sales, NULL)) AS `{name}`")
        for day, name in enumerate(columns, start=origin + 1)
    ]
    return deduplicate_forecasts(forecast, by).groupBy(*by, "id").agg(*day_exprs)


def get_template_day_columns(template: DataFrame) -> list[str]:
    """Return the names of the template's forecast columns, in day order."""
    return [name for name in template.columns if name != "id"]


def conform_to_template(wide_df: DataFrame, template: DataFrame) -> DataFrame:
    """Align a wide forecast to exactly the template's ids and columns."""
    return template.select("id").join(wide_df, "id", "left").select(*template.columns)


def build_export_table(
    forecast: DataFrame,
    template: DataFrame,
    origin: int,
    fill_value: float = FILL_VALUE,
) -> DataFrame:
    """Pivot a long forecast to match the template, filling missing values with ``fill_value``."""
    return conform_to_template(
        to_wide(forecast, origin, get_template_day_columns(template)), template
    ).fillna(fill_value)


def export_by_forecaster(
    forecasts: DataFrame,
    template: DataFrame,
    origin: int,
    fill_value: float = FILL_VALUE,
) -> DataFrame:
    """Compute the ``build_export_table`` output for every forecaster in a single pass."""
    forecasters = forecasts.select(F.collect_set("forecaster")).scalar()
    expected_keys = template.withColumn("forecasters", forecasters).select(
        F.explode("forecasters").alias("forecaster"), "id"
    )
    wide_df = to_wide(
        forecasts, origin, get_template_day_columns(template), by=["forecaster"]
    )
    filled_df = expected_keys.join(wide_df, ["forecaster", "id"], "left").fillna(
        fill_value
    )
    return filled_df.select("forecaster", *template.columns)


def template_coverage(forecasts: DataFrame, template: DataFrame) -> DataFrame:
    """Count each run's complete, partial and absent template ids, plus cells filled and ids dropped on export."""
    n_days = len(get_template_day_columns(template))
    is_covered = F.expr(f"sales IS NOT NULL AND d - origin_d BETWEEN 1 AND {n_days}")
    run_coverage = (
        deduplicate_forecasts(forecasts)
        .groupBy(*RUN_KEY, "id")
        .agg(F.count_if(is_covered).alias("covered"))
        .join(template.select("id", F.lit(True).alias("listed")), "id", "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.expr(f"count_if(listed AND covered = {n_days})").alias("complete_ids"),
            F.expr(f"count_if(listed AND covered BETWEEN 1 AND {n_days - 1})").alias(
                "partial_ids"
            ),
            F.expr("sum(IF(listed, covered, 0))").alias("covered_cells"),
            F.expr("count_if(listed IS NULL)").alias("dropped_ids"),
        )
    )
    return run_coverage.withColumn(
        "n_ids", template.select(F.count("*")).scalar()
    ).selectExpr(
        *RUN_KEY,
        "complete_ids",
        "partial_ids",
        "n_ids - complete_ids - partial_ids AS absent_ids",
        f"n_ids * {n_days} - covered_cells AS filled_cells",
        "dropped_ids",
    )
