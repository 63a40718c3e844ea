"""Spark session configuration and the shared checkpoint directory for intermediate results."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_BROADCAST_ROWS = 100_000
# With five years of daily data, each task sorts about two million rows.
SERIES_PER_TASK = 1000
DAYS_PER_SERIES = 2000
# Lower than SERIES_PER_TASK, so that a task can sort the daily rows with all features in memory.
SERIES_PER_BUCKET = 250

Result = TypeVar("Result")

_CONF_LOCK = threading.Lock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder with the project's settings; the cluster supplies the rest.

    Prices may arrive arbitrarily late, so their streaming state never expires and is stored on disk.
    """
    return (
        SparkSession.builder.appName("shelfcast")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "128")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE_PROVIDER
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def configure_for_wide_rows(spark: SparkSession) -> None:
    """Limit generated methods to a size the JVM will JIT-compile, unless already configured.

    With fifty or more columns, a stage's method exceeds 8,000 bytes, so it is interpreted and runs
    about ten times slower. Also allow a few concurrent file writers per task, to avoid sorting wide
    rows by output partition before writing them. Neither setting affects results.
    """
    if spark.conf.get(HUGE_METHOD_LIMIT_CONF, None) is None:
        spark.conf.set(HUGE_METHOD_LIMIT_CONF, "8000")
    if spark.conf.get(MAX_FILE_WRITERS_CONF, None) is None:
        spark.conf.set(MAX_FILE_WRITERS_CONF, "4")


def configure_for_series_joins(spark: SparkSession) -> None:
    """Let rows that are partitioned by series be joined by series and day in place, unless told otherwise."""
    if spark.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF, None) is None:
        spark.conf.set(REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions default to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory, so that it survives executor loss and shuffle cleanup."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(df.sparkSession))
    return _with_shuffle_cleanup(df).checkpoint()


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return a copy whose shuffle files are deleted after an action instead of at a later garbage collection.

    A DataFrame retains the setting it was created with. Avoid it for DataFrames that are evaluated repeatedly.
    """
    conf = df.sparkSession.conf
    with _CONF_LOCK:
        previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            return df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def shuffle_partitions(spark: SparkSession, n_series: int = 0) -> int:
    """Return the session's shuffle partition count, increased if it is too low for ``n_series`` series."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_series / SERIES_PER_TASK),
    )


def series_buckets(spark: SparkSession, n_series: int) -> int:
    """Return the number of id hash buckets used to build and join wide daily tables."""
    return max(shuffle_partitions(spark), math.ceil(n_series / SERIES_PER_BUCKET))


def repartition_by_keys(
    df: DataFrame, *keys: str, n_series: int = 0, n_buckets: int = 1
) -> DataFrame:
    """Hash-partition rows before a step that expands them or costs far more than their size suggests.

    The explicit count stops adaptive query execution from coalescing the partitions. It is a multiple
    of ``n_buckets``, so that each task's rows fall in a single hash bucket of the same keys.
    """
    return df.repartition(
        math.ceil(shuffle_partitions(df.sparkSession, n_series) / n_buckets)
        * n_buckets,
        *keys,
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow table if its row count is small, otherwise a sort-merge join.

    Without a hint, Spark would broadcast millions of daily rows because their files are small.
    """
    return df.hint("broadcast" if n_rows <= MAX_BROADCAST_ROWS else "merge")


def run_concurrently(
    spark: SparkSession, job: Callable[[str], Result], names: Sequence[str]
) -> dict[str, Result]:
    """Run independent jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
