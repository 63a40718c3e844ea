import random
from itertools import combinations

import pytest

from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.minhash_dedup import (
    ChosenPathSettings,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.support import (
    create_documents_df,
    generate_words,
    find_connected_components,
)
from tests.support import get_data_folder, collect_sorted_rows


def brute_force_dedup(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width, 0) + 1)
        } - {()}
    edges = [
        (a, b)
        for a, b in combinations([doc_id for doc_id in shingles if shingles[doc_id]], 2)
        if 180 * len(shingles[a] & shingles[b])
        >= 80 * (len(shingles[a]) + len(shingles[b]))
    ]
    roots = find_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def replace_random_words(words: list[str], seed: int, n_edits: int) -> str:
    edit_positions = random.Random(seed).sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{seed}x{pos}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    )


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_clusters_match_brute_force_on_sample_data(spark):
    folder = get_data_folder("sf0.001")
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    assert collect_sorted_rows(
        queries.find_duplicate_documents(spark, folder)
    ) == brute_force_dedup(texts, width=2)


def test_clusters_match_brute_force_with_edge_cases_and_oversized_nodes(spark):
    base_words = generate_words(1, 120)
    long_doc_words = generate_words(2, 30_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "ÄB c",
        "äb c",
        " ".join(long_doc_words),
        replace_random_words(long_doc_words, 0, 900),
    ]
    texts += [
        make_numbered_text(0, 41),
        make_numbered_text(0, 51),
        make_numbered_text(100, 140),
        make_numbered_text(100, 151),
    ]
    texts += [
        make_numbered_text(1000 + 8 * step, 1100 + 8 * step) for step in range(12)
    ]
    texts += [replace_random_words(base_words, seed, seed % 11) for seed in range(90)]
    texts += [
        " ".join(base_words[:80] + generate_words(seed, 25)) for seed in range(10, 60)
    ]
    random.Random(3).shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    actual_df = near_duplicates(
        create_documents_df(spark, rows),
        ChosenPathSettings(shingle_words=2, leaf_slots=16, max_depth=10),
    )
    assert collect_sorted_rows(actual_df) == brute_force_dedup(
        dict(enumerate(texts)), width=2
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    rows = [
        (2 * i + side, make_numbered_text(100 * i, 100 * i + 44 + 10 * side))
        for i in range(400)
        for side in (0, 1)
    ]
    duplicates = (
        near_duplicates(create_documents_df(spark, rows)).filter("NOT kept").collect()
    )
    assert len(duplicates) >= 396 and all(
        row.component_id == row.doc_id - 1 for row in duplicates
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    base_words = generate_words(4, 200)
    rows = [
        (7, replace_random_words(base_words, 1, 1)),
        (3, replace_random_words(base_words, 2, 1)),
        (3, replace_random_words(base_words, 2, 1)),
        (8, None),
        (9, None),
    ]
    docs_df = create_documents_df(
        spark, [*rows, (None, "no id"), (4, "one version"), (4, "another version")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (4,),
        (8,),
        (9,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(create_documents_df(spark, [])).collect() == []


def test_higher_recall_requires_more_trees_and_invalid_recall_is_rejected():
    assert (
        ChosenPathSettings(recall=0.9).n_trees
        < ChosenPathSettings(recall=0.999).n_trees
    )
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSettings(recall=1.0)
