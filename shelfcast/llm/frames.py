"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import new_scratch_path, shuffle_partitions

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maximum size of a broadcast Bloom filter in 64-bit words: enough for tens of millions of keys.
MAX_FILTER_WORDS = 1 << 21
N_SALTS = 64


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless already configured. Results are unaffected.

    Several copies of a batch are held off-heap at once, where Spark doesn't account for them.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "6m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_skewed_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-key aggregates in a way that lets Spark split skewed partitions.

    Adaptive query execution splits skewed joins only if both sides come directly from a shuffle.
    Coalescing discards the aggregate's output partitioning, forcing a new shuffle of its one row per key.
    Neither side is broadcast, because Spark's size estimates ignore the rows added by an explode.
    """
    return df.join(
        aggregates.coalesce(shuffle_partitions(df.sparkSession)).hint("merge"),
        keys,
        how,
    )


def with_group_sums(
    df: DataFrame, key: str, salt_by: str, **terms: Column
) -> DataFrame:
    """Add the per-``key`` sum of each of ``terms`` to every row, keeping hot keys spread across tasks.

    Rows are salted by the hash of ``salt_by``, and only the per-salt partial sums are combined by key.
    """
    salted = df.withColumn("salt", F.pmod(F.hash(salt_by), F.lit(N_SALTS)))
    partial_sums = salted.groupBy(key, "salt").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    group_sums = partial_sums.withColumns(
        {name: F.sum(name).over(Window.partitionBy(key)) for name in terms}
    )
    return join_skewed_aggregates(salted, group_sums, [key, "salt"]).drop("salt")


def split_by_likely_match(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys`` and definite non-matches.

    This avoids shuffling wide, unmatched rows in a later join. The Bloom filter's size is capped, so
    exceeding its capacity only raises the false positive rate. ``keys`` is read twice.
    """
    n_words = min(keys.count() // 4 + 1, MAX_FILTER_WORDS)
    word_idx = F.expr(f"pmod(xxhash64({key}) >> 18, {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(xxhash64({key}) >> {shift} & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = keys.groupBy(word_idx.alias("bloom_word")).agg(
        F.bit_or(bitmask).alias("bloom_bits")
    )
    may_match = (word_idx == F.col("bloom_word")) & (
        bitmask.bitwiseAND(F.col("bloom_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom), may_match, "left_semi"), df.join(
        F.broadcast(bloom), may_match, "left_anti"
    )


def assign_pair_tiles(
    df: DataFrame,
    key: str,
    is_replica: Column,
    primary_blocks: Column,
    replica_blocks: Column,
) -> DataFrame:
    """Partition each group's pairwise comparisons into two-block tiles, so no task holds a whole group.

    Rows are hash-partitioned into blocks by ``key``. Each primary block is paired with itself and with
    every other block in exactly one tile; replica blocks are only paired with primary blocks. If there
    are no replica blocks, replicas share the primary blocks. Adds the row's ``block`` and the tile's
    ``low_block`` and ``high_block``.
    """
    key_hash = F.xxhash64(key)
    block = F.when(
        is_replica & (replica_blocks > 0),
        primary_blocks + F.pmod(key_hash, replica_blocks),
    )
    df = df.withColumn("block", block.otherwise(F.pmod(key_hash, primary_blocks)))
    n_tiles = F.when(
        F.col("block") < primary_blocks, primary_blocks + replica_blocks
    ).otherwise(primary_blocks)
    df = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    return df.withColumns(tile_cols).drop("partner")
