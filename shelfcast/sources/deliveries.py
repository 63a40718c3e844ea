"""Parse and validate delivered CSV files that may contain invalid lines.

Deliveries are loaded as a table of lines (``file_name``, ``line_no``, ``line_text``), so that
each invalid line can be quarantined with its location and rejection reason. Fields are never quoted.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_COLUMNS
from shelfcast.functions.days import parse_day_label
from shelfcast.session import repartition_by_keys

LINE_KEY = ["file_name", "line_no"]
LINES_PER_CHUNK = 1024

N_KEYS = len(SERIES_COLUMNS)
INVALID_COUNT_PATTERN = "[^0-9,]|[0-9]{10}"
WEEK_CODE_PATTERN = r"^[0-9]{1,9}\z"
POSITIVE_PRICE_PATTERN = r"^(?=[0.]*[1-9])[0-9]+(\.[0-9]+)?\z"
NULL_PRICE_VALUES = ["", "NaN"]


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lines of each file in a directory, with 1-based line numbers.

    Large files stay split: lines are numbered within each split and offset by the line count of earlier splits.
    """
    lines = spark.read.text(input_dir).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets = (
        lines.groupBy("file_name", "split")
        .count()
        .withColumn(
            "lines_before", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    split_window = Window.partitionBy("file_name", "split").orderBy("position")
    line_no = (F.col("lines_before") + F.row_number().over(split_window)).cast("int")
    # File metadata is percent-encoded. Escape literal plus signs so that they aren't decoded as spaces.
    file_name = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    return lines.join(offsets, ["file_name", "split"]).select(
        file_name.alias("file_name"), line_no.alias("line_no"), "line_text"
    )


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Validate each line of wide-format sales files against its file's header.

    ``reason`` is null for a valid line, otherwise the first failed check among ``field_count``,
    ``empty_key`` and ``bad_cell``. ``bad_column`` names the leftmost invalid field.
    """
    key_text = F.substring_index("line_text", ",", N_KEYS)
    cell_text = F.substr("line_text", F.length(key_text) + 1)
    error_pos = F.regexp_instr(cell_text, F.lit(INVALID_COUNT_PATTERN))
    lines_with_checks = _with_headers(lines).withColumns(
        {
            "n_fields": F.regexp_count("line_text", F.lit(",")) + 1,
            "empty_key_no": F.array_position(F.split(key_text, ","), "").cast("int"),
            "bad_cell_no": F.regexp_count(F.left(cell_text, error_pos), F.lit(",")),
        }
    )
    empty_key_no = F.col("empty_key_no")
    bad_cell_no = F.col("bad_cell_no")
    reason = F.col("reason")
    validated_lines = lines_with_checks.withColumn(
        "reason",
        F.when(F.col("n_fields") != F.size("header"), "field_count")
        .when(empty_key_no > 0, "empty_key")
        .when(bad_cell_no > 0, "bad_cell"),
    )
    field_no = F.when(reason == "empty_key", empty_key_no).when(
        reason == "bad_cell", N_KEYS + bad_cell_no
    )
    bad_column = F.element_at("header", field_no).alias("bad_column")
    return validated_lines.select(
        *LINE_KEY, "reason", "n_fields", bad_column, "line_text", "days"
    )


def rejected_sales_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_sales_lines``, with their full text."""
    return validated_lines.filter(F.col("reason").isNotNull()).drop("days")


def accepted_sales_rows(validated_lines: DataFrame) -> DataFrame:
    """Unpivot valid lines into one typed row per line and day column. Empty cells become null sales."""
    accepted_lines = validated_lines.filter(F.col("reason").isNull()).withColumn(
        "fields", F.split("line_text", ",")
    )
    key_cols = [F.col("fields")[i].alias(name) for i, name in enumerate(SERIES_COLUMNS)]
    cells = F.slice("fields", N_KEYS + 1, F.size("days"))
    return (
        accepted_lines.select(
            *LINE_KEY,
            *key_cols,
            F.inline(F.arrays_zip("days", cells)).alias("d", "cell"),
        )
        .withColumn("sales", F.nullif("cell", F.lit("")).cast("int").cast("double"))
        .drop("cell")
    )


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Assign each price line a validation ``status``, and parse typed columns where it is ``ok``.

    Otherwise the status is the first failed check among ``field_count``, ``empty_key``, ``bad_week``
    and ``bad_price``. Keys are kept verbatim; spaces around the week and the price are trimmed.
    """
    fields = F.col("fields")
    store, item, week, price = (F.get(fields, i) for i in range(4))
    week, price = F.trim(week), F.trim(price)
    has_price = ~price.isin(NULL_PRICE_VALUES)
    status = (
        F.when(F.size(fields) != 4, "field_count")
        .when((store == "") | (item == ""), "empty_key")
        .when(~week.rlike(WEEK_CODE_PATTERN), "bad_week")
        .when(has_price & ~price.rlike(POSITIVE_PRICE_PATTERN), "bad_price")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return (
        lines.filter(F.col("line_no") > 1)
        .withColumn("fields", F.split("line_text", ","))
        .withColumn("status", status)
        .select(
            *LINE_KEY,
            "status",
            F.when(is_valid, store).alias("store_id"),
            F.when(is_valid, item).alias("item_id"),
            F.when(is_valid, week.try_cast("int")).alias("wm_yr_wk"),
            F.when(is_valid & has_price, price.try_cast("double")).alias("sell_price"),
            "line_text",
        )
    )


def _with_headers(lines: DataFrame) -> DataFrame:
    """Join each file's header to its data lines.

    The header is replicated per chunk of lines, so that one large file is distributed across many tasks.
    """
    chunked_lines = lines.withColumn("chunk", F.expr(f"line_no DIV {LINES_PER_CHUNK}"))
    headers = (
        chunked_lines.groupBy("file_name")
        .agg(
            F.split(
                F.max(F.when(F.col("line_no") == 1, F.col("line_text"))), ","
            ).alias("header"),
            F.max("chunk").alias("last_chunk"),
        )
        .withColumn(
            "days",
            F.transform(
                F.slice("header", N_KEYS + 1, F.size("header")), parse_day_label
            ),
        )
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), "last_chunk")))
    )
    data_lines = repartition_by_keys(
        chunked_lines.filter(F.col("line_no") > 1), "file_name", "chunk"
    )
    return data_lines.join(headers.hint("merge"), ["file_name", "chunk"])
