"""File stream sources and a micro-batch job runner."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfcast.session import checkpoint
from shelfcast.sources.table import Table

ROWS_PER_FILE = 2_000_000
# Default number of hash buckets in a job's tables. Override it per job to suit the data volume.
N_BUCKETS = 4


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files arriving under ``path`` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_as_stream(df: DataFrame, staging_path: str, n_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream of micro-batches, to backfill a streaming job's tables."""
    files_per_batch = math.ceil(max(df.count(), 1) / (n_batches * ROWS_PER_FILE))
    df.repartition(n_batches * files_per_batch).write.parquet(staging_path)
    return read_parquet_stream(
        df.sparkSession, staging_path, df.schema, files_per_batch
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that calls ``update`` on each micro-batch of ``stream`` to maintain ``result``.

    The checkpoint is stored under ``root``. On restart, Spark replays the uncommitted batch, so
    ``update`` must be idempotent.
    """

    stream: DataFrame
    update: Callable[[DataFrame], None]
    result: Table
    root: str

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="10 minutes"``."""
        # An update reads its batch several times, so checkpoint it to avoid rerunning stateful operators.
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.root}/progress")
            .foreachBatch(lambda batch_df, _batch_id: self.update(checkpoint(batch_df)))
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return a snapshot of the result table."""
        self.start(availableNow=True).awaitTermination()
        return self.result.read()
