from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from shelfcast.sources.files import Folder
from shelfcast.sources.table import Partitioning, Table
from tests.support import get_file_mtimes, collect_sorted_rows

TEN_DAY_PARTITIONING = Partitioning("tens", "d DIV 10")
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "d int, value string")


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), TEN_DAY_PARTITIONING)
    table.write(rows((1, "a"), (12, "b"), (13, "c"), (25, "d")))
    return table


def test_write_if_absent_skips_committed_table(table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    assert not table.write_if_absent(lambda: pytest.fail("built again"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_uncommitted_write_is_never_read(spark, tmp_path, rows):
    rows((1, "left over")).write.parquet(f"{tmp_path}/version=1")
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.write_if_absent(lambda: rows((2, "whole")))
    assert collect_sorted_rows(table.read()) == [(2, "whole")]


def test_failed_update_preserves_existing_rows(table, rows):
    rows_before = collect_sorted_rows(table.read())
    failing_df = rows((12, "x")).withColumn(
        "value", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace([1], failing_df)
    assert collect_sorted_rows(table.read()) == rows_before
    table.replace([1], rows((12, "x")))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (12, "x"), (25, "d")]


def test_replace_keys_rewrites_only_affected_partitions(table, rows):
    snapshot = table.read()
    keys = rows((12, None), (25, None), (-40, None)).select("d")
    table.replace_keys(keys, rows((12, "changed"), (-40, "new")))
    assert collect_sorted_rows(table.read()) == [
        (-40, "new"),
        (1, "a"),
        (12, "changed"),
        (13, "c"),
    ]
    assert sorted("/".join(Path(path).parts[-2:]) for path in table.paths()) == [
        "version=1/tens=0",
        "version=2/tens=-4",
        "version=2/tens=1",
    ]
    assert len(collect_sorted_rows(snapshot)) == 4 and (12, "b") in collect_sorted_rows(
        snapshot
    )


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, rows):
    stored = Table(spark, str(tmp_path), TEN_DAY_PARTITIONING).write(rows())
    assert stored.dtypes == [("d", "int"), ("value", "string")] and stored.isEmpty()


def test_read_does_not_list_old_versions(table, rows, monkeypatch):
    for value in "xyz":
        table.replace([0], rows((1, value)))
    monkeypatch.setattr(Folder, "list", lambda *_: pytest.fail("listed"))
    assert collect_sorted_rows(table.read([0])) == [(1, "z")]


def test_update_rejects_mismatched_partitioning(spark, table, tmp_path, rows):
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, str(tmp_path), Partitioning("tens", "d DIV 20")).replace(
            [0], rows((1, "x"))
        )
