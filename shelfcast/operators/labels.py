"""Label encoding for string columns: dense integer codes from 0, in code point order, nulls last."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import broadcast_if_small, checkpoint, shuffle_partitions


def distinct_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """Return the distinct ``column_name`` and ``label`` pairs, including null labels."""
    return df.select(*columns).unpivot([], columns, "column_name", "label").distinct()


def assign_label_codes(labels: DataFrame, n_partitions: int | None = None) -> DataFrame:
    """Assign each distinct label a ``code`` within its column.

    The cardinality of a column such as the item grows with the data, so labels are range-partitioned
    to avoid sorting a whole column in one task. Each partition numbers its rows and adds the row count
    of the preceding partitions. The checkpoint fixes the range boundaries, which Spark picks by sampling.
    """
    label_order = F.col("label").asc_nulls_last()
    n_partitions = n_partitions or shuffle_partitions(labels.sparkSession)
    partitioned_df = labels.repartitionByRange(n_partitions, "column_name", label_order)
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("range_no", F.spark_partition_id())
    )
    cumulative_window = Window.partitionBy("column_name").orderBy("range_no")
    offsets = (
        checkpointed_df.groupBy("column_name", "range_no")
        .count()
        .withColumn(
            "first_code", F.sum("count").over(cumulative_window) - F.col("count")
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("column_name", "range_no").orderBy(label_order)
    )
    return checkpointed_df.join(
        F.broadcast(offsets), ["column_name", "range_no"]
    ).select(
        "column_name",
        (F.col("first_code") + row_number - 1).cast("int").alias("code"),
        "label",
    )


def encode(df: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace labels with their codes. Labels missing from ``codes`` become null."""
    return _map_columns(df, codes, columns, source="label", target="code")


def decode(df: DataFrame, codes: DataFrame, columns: list[str]) -> DataFrame:
    """Replace codes with their labels."""
    return _map_columns(df, codes, columns, source="code", target="label")


def _map_columns(
    df: DataFrame, codes: DataFrame, columns: list[str], source: str, target: str
) -> DataFrame:
    """Map values from ``source`` to ``target``, broadcasting low-cardinality lookups to avoid skewed shuffles."""
    label_counts = dict(codes.groupBy("column_name").count().collect())
    for name in columns:
        mapping = codes.filter(F.col("column_name") == name).selectExpr(
            f"{source} AS mapped_from", f"{target} AS mapped_to"
        )
        mapping = broadcast_if_small(mapping, label_counts.get(name, 0))
        df = (
            df.join(mapping, F.col(name).eqNullSafe(F.col("mapped_from")), "left")
            .withColumn(name, F.col("mapped_to"))
            .drop("mapped_from", "mapped_to")
        )
    return df
