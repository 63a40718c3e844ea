"""Verify that tables that scale with the corpus are never broadcast."""

from shelfcast.llm import minhash_dedup


def test_near_duplicates_broadcasts_only_bloom_filter(spark, checkpointed_plans):
    get_plans = checkpointed_plans(minhash_dedup)
    docs_df = spark.range(6).selectExpr(
        "id AS doc_id", "concat('a b c d e f g h i j k l ', id) AS text"
    )
    minhash_dedup.near_duplicates(
        docs_df, minhash_dedup.ChosenPathSettings(shingle_words=2)
    ).explain()
    broadcast_joins = [
        line for line in get_plans().splitlines() if "BroadcastHashJoin" in line
    ]
    assert broadcast_joins and all("bloom_word" in line for line in broadcast_joins)
