import pytest
from pyspark.sql import functions as F

from shelfcast.plans import ingest
from shelfcast.sources import csv_files, deliveries
from shelfcast.sources.retail import CSV_READERS, RetailData, read_source
from shelfcast.sources.schemas import LINES_SCHEMA, PRICES_SCHEMA, as_ddl
from tests.small_chain import END_DAY, LAST_DAY
from tests.support import assert_same_rows, collect_sorted_rows

SALES_HEADER = "id,item_id,dept_id,cat_id,store_id,state_id"
PRICE_HEADER = "store_id,item_id,wm_yr_wk,sell_price"


def create_lines_df(spark, **files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return spark.createDataFrame(rows, as_ddl(LINES_SCHEMA))


@pytest.fixture(scope="module")
def raw_calendar(spark, chain):
    return read_source(spark, chain.folder, "retail_calendar")


def test_history_ends_on_last_day_column(data):
    assert (data.timeline.last_day, data.timeline.end_day) == (LAST_DAY, END_DAY)


def test_schema_validation_reports_mistyped_and_missing_columns(data, raw_calendar):
    with pytest.raises(ValueError, match="d_7 should be int but is string"):
        RetailData.checked(
            data.sales.withColumn("d_7", F.lit("x")), data.prices, raw_calendar
        )
    with pytest.raises(ValueError, match="sell_price should be double but is missing"):
        RetailData.checked(data.sales, data.prices.drop("sell_price"), raw_calendar)


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.filter("d != 'd_9'"), "missing"),
        (lambda df: df.filter("d != 'd_1'"), "missing"),
        (lambda df: df.union(df.filter("d = 'd_9'")), "repeated"),
        (lambda df: df.replace("d_9", "day 9"), "not labelled"),
        (lambda df: df.filter(f"d != 'd_{END_DAY}'"), "horizon"),
    ],
)
def test_invalid_calendars_are_rejected(data, raw_calendar, damage, message):
    with pytest.raises(ValueError, match=message):
        RetailData.checked(data.sales, data.prices, damage(raw_calendar))


@pytest.mark.parametrize("table", CSV_READERS)
def test_csv_round_trip_preserves_tables(spark, chain, tmp_path, table):
    original = read_source(spark, chain.folder, table)
    csv_files.write_csv(original.repartition(2), f"{tmp_path}/{table}.csv")
    assert_same_rows(read_source(spark, str(tmp_path), table, "csv"), original)


def test_missing_prices_read_as_null(spark, tmp_path):
    (tmp_path / "prices.csv").write_text(
        f"{PRICE_HEADER}\nS,A,1,NaN\nS,A,2,\nS,A,3,1.5\n"
    )
    prices = csv_files.read_prices(spark, str(tmp_path))
    assert collect_sorted_rows(prices, "wm_yr_wk", "sell_price") == [
        (1, None),
        (2, None),
        (3, 1.5),
    ]


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    long_file = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "week 1+2 é.csv").write_text("\n".join(long_file) + "\n")
    (tmp_path / "short.csv").write_bytes(b"first\r\nsecond")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = collect_sorted_rows(deliveries.read_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert lines[:2] == [("short.csv", 1, "first"), ("short.csv", 2, "second")]
    assert lines[2:] == [
        ("week 1+2 é.csv", line_no, text) for line_no, text in enumerate(long_file, 1)
    ]


def test_each_sales_line_is_loaded_or_quarantined(spark, tmp_path):
    header = f"{SALES_HEADER},d_10,d_2"
    # The malformed lines are synthetic test data.
    lines_df = create_lines_df(
        spark,
        a=[
            header,
            "x, i,d,c,s,t,007,",
            "",
            "x,i,d,c,s,t,1,2,3",
            "x,i,,c,,t,oops,2",
            header,
            "x,🙂,d,c,s,t,1,1234567890",
            "x,i,d,c,s,t,٣,-1",
            "x,i,d,c,s,t,1,2\n",
        ],
        b=[f"{SALES_HEADER},d_5", "y,i,d,c,s,t,999999999"],
        no_days=[SALES_HEADER, "z,i,d,c,s,t", "z,i,d,c,s,"],
    )
    valid_df, quarantine_df = ingest.ingest_sales(spark, lines_df, str(tmp_path))
    assert collect_sorted_rows(valid_df, "id", "item_id", "d", "sales") == [
        ("x", " i", 2, None),
        ("x", " i", 10, 7.0),
        ("y", "i", 5, 999999999.0),
    ]
    assert collect_sorted_rows(quarantine_df.drop("line_text")) == [
        ("a", 3, "field_count", 1, None),
        ("a", 4, "field_count", 9, None),
        ("a", 5, "empty_key", 8, "dept_id"),
        ("a", 6, "bad_cell", 8, "d_10"),
        ("a", 7, "bad_cell", 8, "d_2"),
        ("a", 8, "bad_cell", 8, "d_10"),
        ("a", 9, "bad_cell", 8, "d_2"),
        ("no_days", 3, "empty_key", 6, "state_id"),
    ]


def test_sales_header_applies_to_every_chunk_of_large_file(spark):
    n_lines = 2 * deliveries.LINES_PER_CHUNK + 5
    lines_df = create_lines_df(
        spark, big=[f"{SALES_HEADER},d_3"] + ["x,i,d,c,s,t,2"] * n_lines
    )
    valid_df = deliveries.accepted_sales_rows(deliveries.validate_sales_lines(lines_df))
    assert collect_sorted_rows(valid_df.groupBy("d", "sales").count()) == [
        (3, 2.0, n_lines)
    ]


def test_price_validation_assigns_first_matching_status(spark):
    # The malformed lines are synthetic test data.
    expected = {
        " S,A, 012 , 1.50 ": ("ok", " S", 12, 1.5),
        "S,A,1,NaN": ("ok", "S", 1, None),
        "S,A,1,  ": ("ok", "S", 1, None),
        "S,A,1,0.01": ("ok", "S", 1, 0.01),
        "": ("field_count", None, None, None),
        "S,A,1,1,5": ("field_count", None, None, None),
        ",A,x,y": ("empty_key", None, None, None),
        PRICE_HEADER: ("bad_week", None, None, None),
        "S,A,1234567890,1": ("bad_week", None, None, None),
        "S,A,\t1,1": ("bad_week", None, None, None),
    }
    for price in ("0.00", "-1", "nan", "1e3", ".5", "5.", "1\n"):
        expected[f"S,A,1,{price}"] = ("bad_price", None, None, None)
    validated_df = deliveries.validate_price_lines(
        create_lines_df(spark, f=[PRICE_HEADER, *expected])
    )
    actual = collect_sorted_rows(
        validated_df, "line_text", "status", "store_id", "wm_yr_wk", "sell_price"
    )
    assert {row[0]: row[1:] for row in actual} == expected


def test_price_merge_is_order_independent_and_idempotent(spark, tmp_path):
    existing_rows = [
        ("S", "A", week, 2.0) for week in (11801, 11801, 11802, 11803, 11901)
    ]
    table = ingest.create_price_table(
        spark.createDataFrame(existing_rows, as_ddl(PRICES_SCHEMA)), f"{tmp_path}/t"
    )
    snapshot = table.read()
    lines_df = create_lines_df(
        spark,
        f1=[PRICE_HEADER, "S,A,11801,9", "S,A,11802,2.0", "S,B,11801,4"],
        f2=[PRICE_HEADER, "S,A,11801,3", "S,A,11801,", "S,A,11803,free"],
    )
    updates_df = ingest.ingest_prices(spark, lines_df, str(tmp_path)).rows
    for file_name in ("f2", "f1", "f2"):
        ingest.merge_prices(table, updates_df.filter(F.col("file_name") == file_name))
    assert collect_sorted_rows(
        ingest.price_changes(snapshot, table.read()).drop("store_id")
    ) == [
        ("A", 11801, None, "updated"),
        ("A", 11802, 2.0, "confirmed"),
        ("A", 11803, 2.0, "kept"),
        ("A", 11901, 2.0, "kept"),
        ("B", 11801, 4.0, "inserted"),
    ]
