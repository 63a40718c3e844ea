import random
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import frames
from shelfcast.llm.components import connected_components, find_local_roots
from tests.llm.support import find_connected_components


def test_labels_chains_stars_and_cycles_with_min_node_id(spark):
    chain = random.Random(1).sample(range(100), 40)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 500),
        (-3, 600),
        (600, -3),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_roots_match_reference_implementation():
    left, right = np.random.default_rng(2).integers(0, 300, (2, 220))
    assert dict(
        enumerate(find_local_roots(300, left, right))
    ) == find_connected_components(range(300), zip(left, right))


def test_tiles_pair_each_primary_row_with_every_other_row(spark):
    tiles_df = frames.assign_pair_tiles(
        spark.range(60),
        "id",
        F.col("id") >= 25,
        F.lit(3).cast("long"),
        F.lit(4).cast("long"),
    )
    ids_per_tile = [
        row[2]
        for row in tiles_df.groupBy("low_block", "high_block")
        .agg(F.collect_list("id"))
        .collect()
    ]
    covered_pairs = {
        pair for ids in ids_per_tile for pair in combinations(sorted(ids), 2)
    }
    assert covered_pairs >= {
        pair for pair in combinations(range(60), 2) if pair[0] < 25
    }
    assert len(ids_per_tile) == 6 + 3 * 4 and max(map(len, ids_per_tile)) < 30


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 10)
    assert 500 <= frames.split_by_likely_match(df, keys_df, "id")[0].count() < 700
    monkeypatch.setattr(frames, "MAX_FILTER_WORDS", 8)
    assert keys_df.subtract(
        frames.split_by_likely_match(df, keys_df, "id")[0]
    ).isEmpty()


def test_group_sums_distribute_skewed_key_across_partitions(spark):
    df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") < 2990, -1).otherwise(F.col("id"))
    )
    coalesce_conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_conf_key, "false")
    try:
        sums_df = frames.with_group_sums(df, "key", "id", n=F.lit(1), total=F.col("id"))
        sums_df = sums_df.withColumn("task", F.spark_partition_id()).toPandas()
    finally:
        spark.conf.unset(coalesce_conf_key)
    ids_by_key = sums_df.groupby("key")["id"]
    assert sorted(sums_df["id"]) == list(range(3000))
    assert sums_df["n"].equals(ids_by_key.transform("size")) and sums_df[
        "total"
    ].equals(ids_by_key.transform("sum"))
    assert sums_df["task"].value_counts().max() < 1800


def test_skewed_aggregate_join_does_not_broadcast_exploded_rows(spark, capsys):
    exploded_df = spark.range(10).selectExpr("explode(sequence(1, 1000000)) AS node")
    frames.join_skewed_aggregates(
        exploded_df, exploded_df.groupBy("node").count(), "node"
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
