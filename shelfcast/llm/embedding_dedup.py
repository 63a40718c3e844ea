"""Find near-duplicate embeddings with an exact metric range join.

On the unit sphere, a cosine threshold is equivalent to a Euclidean radius. Pivots partition each label's
vectors into Voronoi cells, each vector is replicated to other cells that the triangle inequality cannot
prune, and the cells are joined independently. Large cells are split into tiles. Each tile returns
neighbour counts and a spanning forest instead of all its matching pairs.

Pruning depends on the data: tight clusters need almost no replication, whereas uniformly distributed
high-dimensional vectors approach a blocked all-pairs comparison within each label.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, find_local_roots
from shelfcast.llm.frames import assign_pair_tiles, join_skewed_aggregates, materialize
from shelfcast.session import repartition_by_keys

TILE_KEY = ["space", "cell", "low_block", "high_block"]
MAX_PIVOTS = 2048
COSINES_AT_ONCE = 1 << 20

# Distances are square roots of rounded cosines, so boundary checks need this tolerance.
DISTANCE_SLACK = 1e-6


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.93,
    n_pivots: int | None = None,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``vec_id`` in ``vectors``.

    Two rows match if they share a ``label`` and the cosine similarity of their ``embedding``, in double
    precision, is at least ``threshold``. ``component_id`` is the minimum id in the connected component,
    and ``kept`` flags that row. ``n_pivots`` and ``block_rows`` control cell and tile sizes and don't
    affect the result.

    Rows never match if the label is null, or if the vector is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different lengths never match each other. Rows that share an id are
    deduplicated to the greatest by label and vector. Null ids are dropped, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    prepared = materialize(_prepare_vectors(vectors), "vectors")
    by_embedding = prepared.filter("space IS NOT NULL").groupBy("space", "embedding")
    deduped = materialize(
        by_embedding.agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "originals",
    )

    cells = _assign_cells(
        _sample_pivots(deduped, n_pivots), radius=math.sqrt(2 - 2 * threshold)
    )
    tiles = _tiles(materialize(deduped.withColumn("cells", cells), "cells"), block_rows)
    matches = (
        repartition_by_keys(tiles, *TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _join_tile(tile, threshold), "id long, n_links long, root long"
        )
    )
    matches = materialize(matches, "links")

    degrees = matches.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(matches.select("id", "root"))
    deduped = deduped.join(degrees, "id", "left").join(components, "id", "left")
    component_id = F.coalesce("component_id", "id", "vec_id")
    return prepared.join(deduped, ["space", "embedding"], "left").select(
        "vec_id",
        (F.zeroifnull("n_links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and add the blocking key ``space`` (dimension and label), null for invalid rows."""
    by_id = vectors.filter("vec_id IS NOT NULL").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    by_id = by_id.agg(F.max(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", "row.*"
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    space = F.concat(
        F.size("embedding").cast("string"), F.lit(":"), F.col("label").cast("string")
    )
    return by_id.select("vec_id", F.when(is_valid, space).alias("space"), "embedding")


def _sample_pivots(vectors: DataFrame, n_pivots: int | None) -> dict[str, np.ndarray]:
    """Randomly sample unit-length pivots and group them by space, so larger spaces get more cells.

    More cells mean fewer comparisons but more replication, so the default pivot count grows only with
    the square root of the row count.
    """
    sample_size = min(n_pivots or math.isqrt(vectors.count()) // 8 + 1, MAX_PIVOTS)
    sample = (
        vectors.orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        .select("space", "embedding")
    )
    by_space = {}
    for space, embedding in sample.collect():
        by_space.setdefault(space, []).append(embedding)
    return {
        space: _normalize_rows(pa.array(embeddings))
        for space, embeddings in by_space.items()
    }


def _assign_cells(pivots: dict[str, np.ndarray], radius: float) -> Column:
    """Return each vector's primary cell, then its replica cells. A space without pivots is a single cell."""
    find_cells = partial(find_candidate_cells, radius=radius)

    @F.arrow_udf("array<int>")
    def assign_batch(spaces: pa.Array, embeddings: pa.Array) -> pa.Array:
        assignments = [[0]] * len(spaces)
        spaces = spaces.dictionary_encode()
        for code, space in enumerate(spaces.dictionary.to_pylist()):
            if space in pivots:
                rows = np.flatnonzero(spaces.indices.to_numpy() == code)
                for row, cell_ids in zip(
                    rows,
                    find_cells(_normalize_rows(embeddings.take(rows)), pivots[space]),
                ):
                    assignments[row] = cell_ids
        return pa.array(assignments, pa.list_(pa.int32()))

    return assign_batch("space", "embedding")


def find_candidate_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Return each unit vector's nearest pivot index, followed by the cells it must be replicated to.

    By the triangle inequality, every point in another cell is at least ``(dists - min_dist) / 2`` away,
    where these are the distances to that cell's pivot and to the nearest pivot. In Euclidean space,
    scaling by ``(dists + min_dist) / pivot_dists`` tightens the bound to the distance to the hyperplane
    bisecting the pivots. Replication between any two cells is one-way, so each pair is compared once.
    """
    pivot_dists = _pairwise_distances(pivots, pivots)
    cell_ids = np.arange(len(pivots), dtype=np.int32)
    candidates = []
    for start in range(0, len(points), 256):
        dists = _pairwise_distances(points[start : start + 256], pivots)
        primary, min_dist = dists.argmin(axis=1, keepdims=True), dists.min(
            axis=1, keepdims=True
        )
        scale = np.maximum(
            (dists + min_dist) / np.maximum(pivot_dists[primary[:, 0]], 1e-3), 1
        )
        in_range = (dists - min_dist) / 2 * scale <= radius + DISTANCE_SLACK
        can_replicate = np.where(
            (primary + cell_ids) % 2 == 0, primary < cell_ids, primary > cell_ids
        )
        candidates += [
            np.append(cell_ids[idx], cell_ids[mask])
            for idx, mask in zip(primary, in_range & can_replicate)
        ]
    return candidates


def _tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    members = vectors.select("*", F.posexplode("cells").alias("visit", "cell"))
    members = members.withColumn("is_guest", F.col("visit") > 0).drop("cells", "visit")
    block_counts = members.groupBy("space", "cell").agg(
        F.ceil(F.count_if(~F.col("is_guest")) / block_rows).alias("home_blocks"),
        F.ceil(F.count_if("is_guest") / block_rows).alias("guest_blocks"),
    )
    members = join_skewed_aggregates(
        members, block_counts.filter("home_blocks > 0"), ["space", "cell"]
    )
    tiles = assign_pair_tiles(
        members, "id", F.col("is_guest"), F.col("home_blocks"), F.col("guest_blocks")
    )
    return tiles.drop("is_guest", "home_blocks", "guest_blocks")


def _join_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each matched row's neighbour count and component root within this tile."""
    tile = tile.sort_by("id")
    ids, copies, block = (tile[name].to_numpy() for name in ("id", "copies", "block"))
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    low_idx = np.flatnonzero(block == low_block)
    high_idx = np.flatnonzero(block == high_block)

    points = _scale_rows(tile["embedding"].combine_chunks())
    sq_norms = np.einsum("ij,ij->i", points, points)
    n_links = np.zeros(len(ids))
    roots = np.arange(len(ids))
    high_points = points[high_idx].T
    for batch in np.array_split(
        low_idx, len(low_idx) * len(high_idx) // COSINES_AT_ONCE + 1
    ):
        is_match = (
            points[batch]
            @ high_points
            / np.sqrt(np.outer(sq_norms[batch], sq_norms[high_idx]))
            >= threshold
        )
        left, right = np.nonzero(
            is_match & (batch[:, None] < high_idx)
            if low_block == high_block
            else is_match
        )
        left, right = batch[left], high_idx[right]
        n_links += np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = find_local_roots(len(ids), roots[left], roots[right])[roots]
    return pa.table(
        {"id": ids, "n_links": n_links.astype(np.int64), "root": ids[roots]}
    ).filter(n_links > 0)


def _scale_rows(embeddings: pa.Array) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow or underflow when squaring."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(embeddings: pa.Array) -> np.ndarray:
    scaled = _scale_rows(embeddings)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ other_points.T, 0))
