from dataclasses import replace

import pytest
from shelfcast.operators.encodings import compute_target_encodings
from shelfcast.operators.grid import build_base_grid, build_label_codes
from shelfcast.operators.history import build_feature_table, lags, rolling_features
from shelfcast.operators.panel import build_released_panel
from shelfcast.operators.prices import price_statistics
from shelfcast.plans.price_updates import IncrementalGrid
from shelfcast.session import checkpoint
from shelfcast.sources.table import PERIOD_PARTITIONING, Table
from tests.small_chain import (
    MISSING_VALUES_SERIES,
    LAST_DAY,
    HORIZON_LAUNCH_SERIES,
    UNKNOWN_SERIES,
)
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_reports_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def observed(data):
    return checkpoint(build_released_panel(data))


@pytest.fixture(scope="module")
def reports(spark):
    return create_reports_df(
        spark,
        (1, "RICE_NR_1", 400, 50, 9),
        (2, "RICE_NR_1", 400, 60, 8),
        (3, "RICE_NR_1", 421, 1, 8),
        (4, "RICE_NR_1", 421, -2, 8),
        (4, "RICE_NR_1", 421, -2, 8),
        (5, "MILK_NR_2", 380, None, 8),
        (6, MISSING_VALUES_SERIES, LAST_DAY, 3, 8),
        (7, UNKNOWN_SERIES, 400, 1, 8),
        (8, HORIZON_LAUNCH_SERIES, 400, 1, 8),
        (9, "RICE_NR_1", 99_999, 1, 8),
    )


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name, df):
        table = Table(spark, f"{tmp_path}/{name}", PERIOD_PARTITIONING)
        table.write(df)
        return table

    return write_table


def get_rewritten_partitions(table):
    return sorted(
        int(path.rsplit("=", 1)[1])
        for path in table.paths()
        if "version=1/" not in path
    )


def test_incremental_price_updates_match_full_rebuild(spark, data, tmp_path):
    def create_price_file_df(file_name, *lines):
        rows = [
            (file_name, *line)
            for line in enumerate(["store_id,item_id,wm_yr_wk,sell_price", *lines], 1)
        ]
        return spark.createDataFrame(
            rows, "file_name string, line_no int, line_text string"
        )

    def assert_matches_full_rebuild():
        updated_data = replace(
            data, prices=incremental.prices.read().select(*data.prices.columns)
        )
        assert_same_rows(
            incremental.grid.read(),
            build_base_grid(
                updated_data,
                price_statistics(updated_data.prices),
                build_label_codes(updated_data),
            ),
        )

    incremental = IncrementalGrid(data, str(tmp_path), n_buckets=4)
    incremental.create()
    correction_df = create_price_file_df("b.csv", "NR_1,RICE,11610,9.5", "not a price")
    incremental.apply(correction_df)
    assert (
        len(get_rewritten_partitions(incremental.grid))
        == len(get_rewritten_partitions(incremental.statistics))
        == 1
    )
    assert_matches_full_rebuild()
    mtimes_before = get_file_mtimes(tmp_path)
    incremental.apply(correction_df)
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and incremental.quarantine.read().count() == 1
    )

    incremental.apply(
        create_price_file_df("a.csv", "NR_1,RICE,11610,0.5", "NR_2,SALT,11540,1.0")
    )
    assert_matches_full_rebuild()
    rice_df = incremental.grid.read().filter("id = 'RICE_NR_1' AND wm_yr_wk = 11610")
    assert set(collect_sorted_rows(rice_df, "sell_price", "release")) == {(9.5, 12)}
