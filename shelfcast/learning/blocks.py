"""Partition segments into blocks to bound per-task memory regardless of store size."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.session import broadcast_if_small, checkpoint, shuffle_partitions

BLOCK_KEY = ["segment_no", "block"]
BLOCKS_PER_TASK = 16
BYTES_PER_BATCH = 1 << 22
ROWS_PER_BATCH = 128

PackedMap = Callable[[Iterator[dict]], Iterator[dict]]


@dataclass(frozen=True)
class Blocking:
    """Partitioning scheme that splits each segment (a distinct ``by`` key) into blocks based on its size.

    Each series is assigned to one block by hashing its id, so blocks don't depend on row order.
    Short iterative passes over the blocks use ``n_partitions`` tasks; long passes use ``n_long_tasks``.
    """

    by: list[str]
    segments: DataFrame
    most_blocks: int
    n_partitions: int
    n_long_tasks: int

    @classmethod
    def measure(
        cls, df: DataFrame, by: Sequence[str], rows_per_block: int
    ) -> "Blocking":
        segments_df = checkpoint(
            df.groupBy(*by)
            .agg(F.count("*").alias("n_rows"))
            .withColumn("n_blocks", F.ceil(F.col("n_rows") / rows_per_block))
            .withColumn("segment_no", F.monotonically_increasing_id())
        )
        n_segments, n_rows, n_blocks, max_blocks = segments_df.selectExpr(
            "count(*)",
            "nvl(sum(n_rows), 0)",
            "nvl(sum(n_blocks), 1)",
            "nvl(max(n_blocks), 1)",
        ).first()
        n_partitions = max(
            min(n_blocks, shuffle_partitions(df.sparkSession)),
            math.ceil(n_rows / (rows_per_block * BLOCKS_PER_TASK)),
        )
        n_long_tasks = max(n_partitions, min(n_blocks, 2 * n_rows // rows_per_block))
        segments_df = broadcast_if_small(segments_df.drop("n_rows"), n_segments)
        return cls(list(by), segments_df, max_blocks, n_partitions, n_long_tasks)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``segment_no`` and ``block`` columns."""
        block = F.pmod(F.xxhash64("id"), "n_blocks")
        return (
            df.join(self.segments, self.by).withColumn("block", block).drop("n_blocks")
        )

    def replicate(self, per_segment_df: DataFrame) -> DataFrame:
        """Replicate each row to every block of its segment. Requires an ``n_blocks`` column."""
        replicated_df = per_segment_df.withColumn(
            "block", F.expr("explode(sequence(0L, n_blocks - 1))")
        )
        return self.partition(replicated_df)

    def partition(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_partitions, *BLOCK_KEY)

    def gather(
        self,
        per_block_df: DataFrame,
        key_cols: Sequence[str],
        combine: PackedMap,
        schema: str,
        fan_in: int,
    ) -> DataFrame:
        """Tree-reduce each key to at most ``fan_in`` rows in a single partition, sorted by block.

        At each intermediate level, ``combine`` merges consecutive rows with the same ``key_cols`` and
        ``sum_no`` into one. The largest segment determines the number of shuffles.
        """
        n_partitions = min(
            self.n_partitions, shuffle_partitions(per_block_df.sparkSession)
        )
        blocks_per_group = fan_in
        while True:
            grouped_df = (
                per_block_df.withColumn(
                    "sum_no", F.expr(f"block DIV {blocks_per_group}")
                )
                .repartition(n_partitions, *key_cols, "sum_no")
                .sortWithinPartitions(*key_cols, "block")
            )
            if blocks_per_group >= self.most_blocks:
                return grouped_df
            per_block_df = map_packed(grouped_df, combine, schema)
            blocks_per_group = blocks_per_group * fan_in


def input_array(columns: Iterable[str]) -> Column:
    """Assemble the columns into an ``inputs`` array, which transfers to a task far faster than separate columns."""
    return F.expr(
        f"array({', '.join(f'double(`{name}`)' for name in columns)}) AS inputs"
    )


def input_matrix(block: pa.Table, n_features: int) -> np.ndarray:
    """Convert a block's ``inputs`` to a matrix with one row per feature. Nulls become NaN."""
    return pc.list_flatten(block["inputs"]).to_numpy().reshape(len(block), n_features).T


def map_packed(df: DataFrame, func: PackedMap, schema: str) -> DataFrame:
    """Stream each partition through a generator function. Rows hold whole blocks or histograms."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, bytes)
            )
            if buffered_bytes >= BYTES_PER_BATCH or len(buffer) == ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
