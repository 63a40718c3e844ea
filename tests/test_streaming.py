"""Tests for the streaming jobs. Each job is restarted between input files and forced to replay a batch."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.operators.history import rolling_features
from shelfcast.sources.schemas import PRICES_SCHEMA, SOURCE_TABLES, as_ddl
from shelfcast.sources.table import Table
from shelfcast.streaming import prices, sales
from shelfcast.streaming.feeds import read_parquet_stream
from tests.support import get_file_mtimes, create_reports_df, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the stream source, runs the job and returns its result.

    With ``crash``, the job first fails right after its update, before Spark commits the batch,
    so the batch is replayed on restart.
    """

    def append_and_run(make_job, df, crash=False):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/feed", df.schema, files_per_batch=1
        )
        if crash:
            job = make_job(stream_df, str(tmp_path))

            def update_then_fail(batch):
                job.update(batch)
                raise RuntimeError("stopped on purpose")

            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                replace(job, update=update_then_fail).catch_up()
        return make_job(stream_df, str(tmp_path)).catch_up()

    return append_and_run


def test_latest_sales_ignores_duplicate_and_stale_reports(spark, deliver):
    first_batch = create_reports_df(spark, (5, "a", 1, 10, 9), (6, "a", -3, 1, 9))
    second_batch = create_reports_df(
        spark, (5, "a", 1, 10, 9), (7, "a", 1, 99, 8), (8, "a", -3, None, 9)
    )
    columns = ("d", "report_id", "sales", "n_reports")
    assert collect_sorted_rows(deliver(sales.latest_sales, first_batch), *columns) == [
        (-3, 6, 1, 1),
        (1, 5, 10, 1),
    ]
    latest = deliver(sales.latest_sales, second_batch, crash=True)
    assert collect_sorted_rows(latest, *columns) == [(-3, 8, None, 2), (1, 5, 10, 2)]


def test_report_rewrites_only_its_bucket_and_duplicate_batch_is_noop(
    spark, tmp_path, deliver
):
    deliver(
        sales.latest_sales,
        create_reports_df(spark, *((i, f"s{i}", 1, 5, 8) for i in range(40))),
    )
    correction = create_reports_df(spark, (99, "s3", 1, 6, 9))
    deliver(sales.latest_sales, correction)
    table_paths = (tmp_path / "received", tmp_path / "result")
    for table_path in table_paths:
        versions = sorted(
            path.split("/")[-2] for path in Table(spark, str(table_path)).paths()
        )
        assert versions == ["version=1"] * 3 + ["version=2"]
    mtimes_before = get_file_mtimes(*table_paths)
    assert (
        deliver(sales.latest_sales, correction).count() == 40
        and get_file_mtimes(*table_paths) == mtimes_before
    )


def test_item_means_retract_superseded_sales(spark, deliver):
    series = spark.createDataFrame(
        [("a", "tea"), ("b", "tea")], "id string, item_id string"
    )

    def make_job(reports, root):
        return sales.item_daily_mean(reports, series, 100, root)

    first_batch = create_reports_df(
        spark,
        (1, "a", 1, 10, 8),
        (2, "b", 1, 2, 8),
        (3, "a", 2, 7, 8),
        (4, "a", 3, 1, 8),
    )
    second_batch = create_reports_df(
        spark,
        (5, "a", 1, -4, 9),
        (6, "a", 2, None, 9),
        (7, "x", 1, 5, 9),
        (8, "a", 101, 5, 9),
    )
    assert collect_sorted_rows(deliver(make_job, first_batch), "d", "mean_sales") == [
        (1, 6.0),
        (2, 7.0),
        (3, 1.0),
    ]
    assert collect_sorted_rows(deliver(make_job, second_batch, crash=True)) == [
        ("tea", 1, 2, -2, -1.0),
        ("tea", 2, 0, 0, None),
        ("tea", 3, 1, 1, 1.0),
    ]


def test_retracting_sales_removes_forecast_error_row(spark, deliver):
    runs = [("a", "S", "stores", 0, day, 4.0) for day in (1, 1, 2)]
    forecasts = spark.createDataFrame(runs, as_ddl(SOURCE_TABLES["past_forecasts"]))

    def make_job(reports, root):
        return sales.forecast_error(reports, forecasts, root)

    errors = deliver(
        make_job, create_reports_df(spark, (1, "a", 1, 1, 8), (2, "a", 2, 6, 8))
    )
    assert collect_sorted_rows(errors, "d", "n_pairs", "rmse") == [
        (1, 1, 3.0),
        (2, 1, 2.0),
    ]
    errors = deliver(
        make_job, create_reports_df(spark, (3, "a", 2, None, 9)), crash=True
    )
    assert collect_sorted_rows(errors, "d", "n_pairs", "rmse") == [(1, 1, 3.0)]


def test_store_error_correction_rewrites_only_affected_bucket(spark, tmp_path, deliver):
    runs = [(f"s{i}", "S", "stores", 0, 1, 4.0) for i in range(40)]
    forecasts = spark.createDataFrame(runs, as_ddl(SOURCE_TABLES["past_forecasts"]))

    def make_job(reports, root):
        return sales.forecast_error(reports, forecasts, root)

    assert deliver(
        make_job, create_reports_df(spark, (50, "unknown", 9, 5, 8))
    ).isEmpty()
    errors = deliver(
        make_job, create_reports_df(spark, *((i, f"s{i}", 1, 5, 8) for i in range(40)))
    )
    assert collect_sorted_rows(errors, "n_pairs", "actual_units", "rmse") == [
        (40, 200, 1.0)
    ]
    errors = deliver(make_job, create_reports_df(spark, (99, "s3", 1, 15, 9)))
    assert collect_sorted_rows(errors, "n_pairs", "actual_units", "rmse") == [
        (40, 210, 2.0)
    ]
    versions = sorted(
        path.split("/")[-2] for path in Table(spark, f"{tmp_path}/sums").paths()
    )
    assert versions == ["version=2"] * 3 + ["version=3"]


def test_promotions_handle_out_of_order_weeks(spark, deliver):
    def create_prices_df(*rows):
        return spark.createDataFrame(
            [("S", *row) for row in rows], as_ddl(PRICES_SCHEMA)
        )

    columns = ("item_id", "wm_yr_wk", "price_mean", "prev_sell_price", "prev_wk_promo")
    current = deliver(
        prices.current_promotions, create_prices_df(("A", 9, 2.0), ("B", 1, None))
    )
    assert collect_sorted_rows(current, *columns) == [
        ("A", 9, 2.0, None, False),
        ("B", 1, None, None, False),
    ]
    current = deliver(
        prices.current_promotions,
        create_prices_df(("A", 9, 2.0), ("A", 4, 6.0)),
        crash=True,
    )
    assert collect_sorted_rows(current, *columns) == [
        ("A", 9, 4.0, 6.0, True),
        ("B", 1, None, None, False),
    ]
