"""Ensemble stored forecasts and export them in the template format."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import forecasts
from shelfcast.plans import exports
from shelfcast.session import new_scratch_path
from shelfcast.sources.retail import read_source
from shelfcast.sources.table import save_table


def ensemble_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist the mean of the three direct forecasts, which is null wherever any of them is missing."""
    return save_table(
        forecasts.ensemble_mean(read_source(spark, sf_dir, "past_forecasts")),
        "ensemble",
    )


def forecast_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export each forecaster's latest run as CSV in the template format, filling missing values with 1."""
    output = output or new_scratch_path(spark, "exports")
    return exports.export_each(*_read_forecasts_and_template(spark, sf_dir), output)


def ensemble_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Average the latest direct forecasts and export the result as CSV in the template format."""
    output = output or new_scratch_path(spark, "export")
    return exports.export_blend(*_read_forecasts_and_template(spark, sf_dir), output)


def forecast_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each stored run's template coverage and the number of missing values an export would fill."""
    return forecasts.template_coverage(*_read_forecasts_and_template(spark, sf_dir))


def _read_forecasts_and_template(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_source(spark, sf_dir, "past_forecasts"), read_source(
        spark, sf_dir, "forecast_template"
    )


FORECASTS_SQL = "SELECT DISTINCT * FROM past_forecasts"
LATEST_ORIGIN_SQL = "origin_d = (SELECT max(origin_d) FROM past_forecasts)"

ENSEMBLE_MEAN_SQL = f"""
SELECT origin_d, id, d, count(sales)::INT AS n_members,
    CASE WHEN count(sales) = 3 THEN sum(sales) / 3 END AS sales
FROM ({FORECASTS_SQL}) WHERE forecaster IN ('stores', 'depts', 'cats')
GROUP BY ALL
"""

_FILLED_DAYS_SQL = ", ".join(
    f"coalesce(max(sales) FILTER (d = origin_d + {day}), 1) AS f{day}"
    for day in range(1, 29)
)

FORECAST_EXPORT_SQL = f"""
WITH newest AS (FROM past_forecasts WHERE {LATEST_ORIGIN_SQL}),
wanted AS (
    SELECT unnest((SELECT list(DISTINCT forecaster) FROM newest)) AS forecaster, id FROM forecast_template)
SELECT forecaster, id, {_FILLED_DAYS_SQL}
FROM wanted LEFT JOIN newest USING (forecaster, id)
GROUP BY ALL
"""

ENSEMBLE_EXPORT_SQL = f"""
SELECT id, {_FILLED_DAYS_SQL}
FROM forecast_template LEFT JOIN (FROM ({ENSEMBLE_MEAN_SQL}) WHERE {LATEST_ORIGIN_SQL}) USING (id)
GROUP BY id
"""

FORECAST_COVERAGE_SQL = f"""
WITH per_id AS (
    SELECT forecaster, origin_d, id, id IN (SELECT id FROM forecast_template) AS listed,
        count(sales) FILTER (d - origin_d BETWEEN 1 AND 28) AS covered
    FROM ({FORECASTS_SQL}) GROUP BY forecaster, origin_d, id)
SELECT forecaster, origin_d,
    count(*) FILTER (listed AND covered = 28) AS complete_ids,
    count(*) FILTER (listed AND covered BETWEEN 1 AND 27) AS partial_ids,
    (SELECT count(*) FROM forecast_template) - count(*) FILTER (listed AND covered > 0) AS absent_ids,
    (SELECT count(*) * 28 FROM forecast_template) - sum(covered * listed::INT)::BIGINT AS filled_cells,
    count(*) FILTER (NOT listed) AS dropped_ids
FROM per_id GROUP BY forecaster, origin_d
"""
