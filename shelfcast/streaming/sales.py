"""Tables maintained incrementally from the stream of sales reports.

Reports can arrive arbitrarily late, so a watermark cannot evict state. The jobs instead store state in
tables partitioned by week and by ``n_buckets`` hash buckets; scale that number with the size of the chain.
Each micro-batch is deduplicated against the stored reports, and only the groups affected by new reports
are recomputed. This retracts corrected counts exactly and makes replaying a batch a no-op.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import DAY_KEY, RUN_KEY
from shelfcast.operators.forecasts import deduplicate_forecasts
from shelfcast.operators.history import HISTORY_FEATURES, get_latest_features
from shelfcast.operators.reports import REPORT_ORDER, latest_reports
from shelfcast.operators.rolling import Rolling, reach
from shelfcast.operators.selection import filter_day_range
from shelfcast.plans.updates import merge_reports, read_series, settle
from shelfcast.session import checkpoint
from shelfcast.sources.table import Partitioning, Table, hash_partitioning
from shelfcast.streaming.feeds import N_BUCKETS, StreamJob

COUNT_COLUMNS = [*DAY_KEY, *REPORT_ORDER, "sales"]
# Take the week modulo 32, so that out-of-range day numbers cannot create extra partitions.
WEEK_SLOT = "pmod(d DIV 7, 32)"


def latest_sales(
    reports: DataFrame, root: str, n_buckets: int = N_BUCKETS
) -> StreamJob:
    """Maintain the latest sales count and the number of reports for each series and day."""

    def compute_latest_sales(df: DataFrame) -> DataFrame:
        return latest_reports(df, F.count("*").alias("n_reports"))

    return _build_daily_summary_job(
        reports.select(*COUNT_COLUMNS, "store_id"),
        "id",
        compute_latest_sales,
        root,
        n_buckets,
    )


def item_daily_mean(
    reports: DataFrame,
    series: DataFrame,
    end_day: int,
    root: str,
    n_buckets: int = N_BUCKETS,
) -> StreamJob:
    """Maintain total reported units and mean sales per item and day, for known series and days."""

    def compute_daily_means(df: DataFrame) -> DataFrame:
        return (
            _get_latest_counts(df, "item_id")
            .groupBy("item_id", "d")
            .agg(
                F.count("sales").alias("n_series"),
                F.expr("nvl(sum(sales), 0) AS units"),
            )
            .withColumn("mean_sales", F.try_divide("units", "n_series"))
        )

    counts = filter_day_range(reports, 1, end_day).select(*COUNT_COLUMNS)
    item_counts = counts.join(series.select("id", "item_id").hint("merge"), "id")
    return _build_daily_summary_job(
        item_counts, "item_id", compute_daily_means, root, n_buckets
    )


def forecast_error(
    reports: DataFrame, forecasts: DataFrame, root: str, n_buckets: int = N_BUCKETS
) -> StreamJob:
    """Maintain each stored forecast run's RMSE against reported sales, per store and day.

    Squared errors are pre-aggregated per series bucket, then combined into the result. A report therefore
    recomputes only its own bucket and week, regardless of store size. At startup, the forecasts are copied
    into the same partitioning with one row per series and week, which is cheaper to shuffle.
    """
    spark = reports.sparkSession
    partitioning = _week_hash_partitioning("id", n_buckets)
    forecast_table, report_table = (
        Table(spark, f"{root}/{name}", partitioning)
        for name in ("forecasts", "received")
    )
    sums_table = Table(spark, f"{root}/sums", Partitioning(partitioning.column))
    result_table = Table(spark, f"{root}/result", Partitioning("week", WEEK_SLOT))
    group_keys = [*RUN_KEY, "store_id", "d"]
    week = F.expr("d - d % 7").alias("d")
    valid_forecasts = deduplicate_forecasts(forecasts, [*RUN_KEY, "store_id"]).dropna(
        subset="sales"
    )
    forecast_table.write(
        valid_forecasts.groupBy("id", week).agg(
            F.collect_list(F.struct(*group_keys, "sales")).alias("days")
        )
    )

    def refresh_errors(
        all_reports: DataFrame, _new_reports: DataFrame, partitions: list[int]
    ) -> None:
        sales_by_day = F.map_from_entries(F.collect_list(F.struct("d", "sales"))).alias(
            "counts"
        )
        actuals_df = (
            _get_latest_counts(all_reports)
            .dropna()
            .groupBy("id", week)
            .agg(sales_by_day)
        )
        joined_df = (
            partitioning.assign(
                forecast_table.read(partitions).join(actuals_df.hint("merge"), DAY_KEY)
            )
            .select(partitioning.column, "counts", F.inline("days"))
            .withColumn("actual", F.expr("counts[d]"))
            .dropna(subset="actual")
        )
        squared_error_sum = F.sum((F.col("sales") - F.col("actual")) ** 2).alias(
            "squares"
        )
        aggregates = (
            F.count("*").alias("n_pairs"),
            F.sum("actual").alias("actual_units"),
            squared_error_sum,
        )
        sums_table.replace(
            partitions,
            joined_df.groupBy(partitioning.column, *group_keys).agg(*aggregates),
        )

        weeks = {partition // n_buckets for partition in partitions}
        sums_df = sums_table.read(
            partition
            for partition in sums_table.partitions()
            if partition // n_buckets in weeks
        )
        errors_df = sums_df.groupBy(*group_keys).agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.sum("actual_units").alias("actual_units"),
            F.sqrt(F.sum("squares") / F.sum("n_pairs")).alias("rmse"),
        )
        result_table.replace(weeks, errors_df)

    return _build_incremental_job(
        reports.select(*COUNT_COLUMNS), refresh_errors, report_table, result_table, root
    )


def scoring_features(
    reports: DataFrame,
    panel: Table,
    root: str,
    features: Sequence[Rolling] = HISTORY_FEATURES,
) -> StreamJob:
    """Merge reports into the panel table and maintain each series' latest features, bucketed like the panel."""
    result_table = Table(
        reports.sparkSession,
        f"{root}/result",
        hash_partitioning(panel.partitioning.n_buckets, "id"),
    )
    pending_table = Table(reports.sparkSession, f"{root}/pending_changes")
    result_table.write_if_absent(lambda: get_latest_features(panel.read(), features))

    def refresh_features(changes_df: DataFrame) -> None:
        changed_ids = changes_df.select("id").distinct()
        max_day = changes_df.agg(F.max("d")).first()[0]
        result_table.replace_keys(
            changed_ids,
            _get_latest_features_near_day(panel, changed_ids, max_day, features),
        )

    def process_batch(batch_df: DataFrame) -> None:
        merge_reports(panel, batch_df, pending=pending_table)
        settle(pending_table, refresh_features)

    return StreamJob(reports, process_batch, result_table, root)


def _get_latest_features_near_day(
    panel: Table, series: DataFrame, day: int, features: Sequence[Rolling]
) -> DataFrame:
    """Return the latest features per series, scanning full history only for those last reported long before ``day``."""
    cutoff_day = day - reach(features)
    recent_history = read_series(panel, series, cutoff_day - reach(features))
    recent_features = checkpoint(
        filter_day_range(get_latest_features(recent_history, features), cutoff_day)
    )
    inactive_series = series.join(recent_features.hint("merge"), "id", "left_anti")
    if inactive_series.isEmpty():
        return recent_features
    return recent_features.unionByName(
        get_latest_features(read_series(panel, inactive_series), features)
    )


def _week_hash_partitioning(key: str, n_buckets: int) -> Partitioning:
    return Partitioning(
        "slot", f"{WEEK_SLOT} * {n_buckets} + pmod(hash({key}), {n_buckets})"
    )


def _get_latest_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys, *DAY_KEY).agg(
        F.max_by("sales", F.struct(*REPORT_ORDER)).alias("sales")
    )


def _build_daily_summary_job(
    reports: DataFrame,
    key: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    root: str,
    n_buckets: int,
) -> StreamJob:
    """Build a job that recomputes the aggregate for each ``key`` and day that receives a new report."""
    report_table = Table(
        reports.sparkSession,
        f"{root}/received",
        _week_hash_partitioning(key, n_buckets),
    )
    result_table = Table(
        reports.sparkSession, f"{root}/result", _week_hash_partitioning(key, n_buckets)
    )
    group_keys = [key, "d"]

    def refresh_summary(
        all_reports: DataFrame, new_reports: DataFrame, partitions: list[int]
    ) -> None:
        affected_keys = new_reports.select(*group_keys).distinct()
        summary_df = aggregate_fn(
            all_reports.join(affected_keys, group_keys, "left_semi")
        )
        if result_table.exists():
            summary_df = (
                result_table.read(partitions)
                .join(affected_keys, group_keys, "left_anti")
                .unionByName(summary_df)
            )
        result_table.replace(partitions, summary_df)

    return _build_incremental_job(
        reports, refresh_summary, report_table, result_table, root
    )


def _build_incremental_job(
    reports: DataFrame,
    refresh_fn: Callable[[DataFrame, DataFrame, list[int]], None],
    report_table: Table,
    result_table: Table,
    root: str,
) -> StreamJob:
    """Build a job that stores deduplicated reports and refreshes the affected results.

    ``refresh_fn`` receives all reports in the affected partitions, the new reports, and the partition values.
    The result is committed before the reports, so a batch that fails between the two is reprocessed on retry.
    """

    def process_batch(batch_df: DataFrame) -> None:
        new_reports = checkpoint(report_table.lacking(batch_df))
        partitions = report_table.partitions_of(new_reports)
        if result_table.exists() and not partitions:
            return
        all_reports = (
            report_table.read(partitions).unionByName(new_reports)
            if report_table.exists()
            else new_reports
        )
        refresh_fn(all_reports, new_reports, partitions)
        report_table.replace(partitions, all_reports)

    return StreamJob(reports, process_batch, result_table, root)
