import math
from itertools import combinations

import numpy as np

from shelfcast.llm import embedding_dedup, queries
from shelfcast.llm.embedding_dedup import (
    find_candidate_cells,
    find_embedding_duplicates,
)
from shelfcast.llm.frames import read_table
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import get_data_folder, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    normalized = {
        vec_id: (label, len(vector), np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][:2] == normalized[b][:2]
        and normalized[a][2] @ normalized[b][2] >= threshold
    ]
    degrees = np.bincount(
        np.array(edges, int).ravel(), minlength=max(row[0] for row in rows) + 1
    )
    roots = find_connected_components([row[0] for row in rows], edges)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    )


def test_duplicates_across_cells_and_tiles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "COSINES_AT_ONCE", 300)
    rng = np.random.default_rng(5)
    vectors = [
        (vector, i % 2) for i, vector in enumerate(rng.normal(size=(500, 5)).tolist())
    ]
    vectors += [(vector, 1) for vector in (1 + rng.normal(size=(150, 5)) / 8).tolist()]
    vectors += [
        ([1.0, 2.0, 3.0, 4.0, 5.0], label) for label in [0] * 40 + [None, None, 7]
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1e300, 0.0],
        [1e-300, 0.0],
    ]
    rows = [
        (vec_id, *row)
        for vec_id, row in enumerate(
            vectors + [(vector, 1) for vector in edge_cases * 2]
        )
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[3], (None, [1.0, 0.0], 1)], SCHEMA)
    )
    assert collect_sorted_rows(
        find_embedding_duplicates(df, n_pivots=14, block_rows=40)
    ) == brute_force_dedup(rows)


def test_sample_dataset_duplicates_match_brute_force(spark):
    folder = get_data_folder("sf0.001")
    expected = brute_force_dedup(read_table(spark, folder, "embeddings").collect())
    assert (
        collect_sorted_rows(queries.find_duplicate_embeddings(spark, folder))
        == expected
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    df = spark.createDataFrame(
        [(0, [3.0, 4.0], 1), (1, [1.0, 0.0], 1), (2, [2.99, -4.0], 1)], SCHEMA
    )
    assert collect_sorted_rows(
        find_embedding_duplicates(df, threshold=0.6), "vec_id", "n_links"
    ) == [(0, 1), (1, 1), (2, 0)]


def test_replicates_only_points_near_cell_boundary():
    points = np.array([[1.0, 0.0], [0.0, 1.0], [0.8, 0.6], [0.6, 0.8]])
    assert [
        cells.tolist() for cells in find_candidate_cells(points, np.eye(2), radius=0.3)
    ] == [[0], [1], [0], [1, 0]]


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
