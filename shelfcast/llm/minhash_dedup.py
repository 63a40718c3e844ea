"""Near-duplicate document detection using a chosen-path set similarity join.

Following Christiani, Pagh and Sivertsen (2018), each node of a random tree samples MinHash positions and
splits its documents by their values at those positions. Similar documents tend to share a node, small
nodes are compared exhaustively, and enough independent trees are built to reach a target recall.

Only connected components are needed, so documents known to be connected are not compared again. Identical
sets are deduplicated up front, and each document is first compared with the hub (most central member) of
its nodes. Near duplicates that match their hub then take linear work, however many there are.

The joins use explicit strategy hints. Both sides grow with the corpus, and Spark would otherwise estimate
their size from the compressed files and collect them on the driver for a broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter
from statistics import multimode

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, find_local_roots
from shelfcast.llm.frames import (
    assign_pair_tiles,
    join_skewed_aggregates,
    split_by_likely_match,
    materialize,
    with_group_sums,
)
from shelfcast.llm.shingles import (
    N_MINHASHES,
    MinHasher,
    find_candidate_pairs,
    agreement_distribution,
    iter_shingle_sets,
    find_similar_pairs,
)
from shelfcast.session import checkpoint

SHINGLES_PER_SLOT = 1024
# Build rows are replicated for each probe block. Beyond this size ratio, larger probe blocks save little.
PROBES_PER_BUILD_ROW = 32


@dataclass(frozen=True)
class ChosenPathSettings:
    """Settings for the chosen-path join.

    ``recall`` is the minimum probability of finding a pair exactly at ``threshold``; it is higher for more
    similar pairs and pairs in small nodes. Node sizes are computed every ``levels_per_pass`` levels. A node
    is oversized above ``leaf_slots``, where a document takes one slot plus one per 1,024 shingles.
    Nodes that are still oversized at ``max_depth`` are compared in tiles, so no setting drops a pair.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    leaf_slots: int = 512
    levels_per_pass: int = 5
    max_depth: int = 15
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        if (
            min(
                self.shingle_words,
                self.leaf_slots,
                self.levels_per_pass,
                self.max_depth,
            )
            < 1
        ):
            raise ValueError("sizes and depths must be positive")
        if self.max_depth % self.levels_per_pass:
            raise ValueError("max_depth must be a multiple of levels_per_pass")

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching MinHashes for a pair to be verified. Uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(agreement_distribution(self.threshold)),
                (1 - self.recall) / 100,
            )
        )

    @property
    def n_trees(self) -> int:
        """Minimum tree count for a pair at the threshold to share a ``max_depth`` node with the target recall."""
        agreement = np.arange(N_MINHASHES + 1) / N_MINHASHES
        extra_child_prob, min_children = math.modf(1 / self.threshold)
        miss_prob = np.zeros_like(agreement)
        for _ in range(self.max_depth):
            child_miss_prob = 1 - agreement * (1 - miss_prob)
            miss_prob = child_miss_prob**min_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        miss_prob[: self.least_agreement] = 1
        agreement_pmf = agreement_distribution(self.threshold)
        tree_count = 1
        while agreement_pmf @ miss_prob**tree_count > 1 - self.recall:
            tree_count += 1
        return tree_count


def near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each ``doc_id`` in ``docs``.

    Documents are linked if the Jaccard similarity of their full shingle sets (as 64-bit hashes) meets the
    threshold. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A null or wordless ``text`` has no shingles and no links. For duplicate ids, the row with the highest
    text hash is used. Rows with a null id are excluded, and other columns are ignored.
    """
    docs = docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    docs = docs.withColumn("version", F.xxhash64("text"))
    sketches = materialize(_compute_sketches(docs, settings), "sketches")
    unique_sketches = materialize(_deduplicate_sketches(sketches), "originals")

    members = materialize(
        _drop_singleton_nodes(
            _descend(_assign_root_nodes(unique_sketches, settings), settings)
        ),
        "nodes",
    )
    hub_edges = _verify_candidates(_build_hub_groups(members, settings), docs, settings)
    leaves = _find_leaf_members(members, hub_edges, unique_sketches, settings)
    leaf_edges = _verify_candidates(
        _find_candidate_groups(leaves, unique_sketches, settings), docs, settings
    )

    components = connected_components(hub_edges.union(leaf_edges)).withColumnRenamed(
        "id", "doc_id"
    )
    fingerprint_components = unique_sketches.join(
        components.hint("merge"), "doc_id", "left"
    ).select("fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return sketches.join(
        fingerprint_components.hint("merge"), "fingerprint", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: ChosenPathSettings = ChosenPathSettings()
) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, with all its columns. Rows with a null id are kept.

    Only rows whose id may be dropped or duplicated are shuffled.
    """
    dropped_ids = checkpoint(
        near_duplicates(docs, settings).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    candidates, unaffected = split_by_likely_match(
        rows, checkpoint(dropped_ids.union(duplicate_ids)), "doc_id"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text").desc())
    )
    deduplicated = candidates.withColumn("place", row_number).filter("place = 1")
    deduplicated = deduplicated.join(dropped_ids.hint("merge"), "doc_id", "left_anti")
    return (
        unaffected.select("row.*")
        .union(deduplicated.select("row.*"))
        .union(docs.filter("doc_id IS NULL"))
    )


def _compute_sketches(docs: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(settings.seed)
        for batch in batches:
            sketches = [
                (
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles.tobytes()),
                    hasher.signature(shingles),
                )
                for shingles in iter_shingle_sets(batch["text"], settings.shingle_words)
            ]
            column_names = [
                "doc_id",
                "version",
                "n_shingles",
                "fingerprint",
                "signature",
            ]
            yield pa.record_batch(
                [batch["doc_id"], batch["version"], *map(pa.array, zip(*sketches))],
                column_names,
            )

    schema = "doc_id long, version long, n_shingles long, fingerprint binary, signature binary"
    selected_sketch = F.max_by(
        F.struct("n_shingles", "fingerprint", "signature"), "version"
    ).alias("sketch")
    return (
        docs.mapInArrow(sketch_batches, schema)
        .groupBy("doc_id")
        .agg(selected_sketch)
        .select("doc_id", "sketch.*")
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Keep the document with the smallest id for each distinct, non-empty shingle set."""
    first_doc = F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first")
    unique_sketches = (
        sketches.filter("n_shingles > 0").groupBy("fingerprint").agg(first_doc)
    )
    slots = (1 + F.col("first.n_shingles") / SHINGLES_PER_SLOT).cast("int")
    return unique_sketches.select(
        "fingerprint", "first.doc_id", "first.signature", slots.alias("slots")
    )


def _assign_root_nodes(
    unique_sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    roots = F.array(
        *[
            F.xxhash64(F.lit(settings.seed), F.lit(tree))
            for tree in range(settings.n_trees)
        ]
    )
    return unique_sketches.select(
        F.explode(roots).alias("node"), "doc_id", "slots", "signature"
    )


def _descend(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Move each member down ``levels_per_pass`` levels. Node ids are path hashes, so no shuffle is needed.

    A node samples ``1 / threshold`` MinHash positions on average, so a pair at the threshold is
    expected to share one child.
    """
    uniform_draw = F.pmod("node", F.lit(1 << 20)) / (1 << 20)
    n_samples = (uniform_draw + 1 / settings.threshold).cast("int")
    position = F.pmod(F.xxhash64("node", "pick"), F.lit(N_MINHASHES)).cast("int")
    child = F.xxhash64("node", "pick", F.substring("signature", 2 * position + 1, 2))
    for _ in range(settings.levels_per_pass):
        members = members.withColumn("pick", F.explode(F.sequence(F.lit(1), n_samples)))
        members = members.withColumn("node", child)
    return members.drop("pick", "signature")


def _drop_singleton_nodes(members: DataFrame) -> DataFrame:
    """Drop nodes with a single member and add the node ``size`` to the remaining rows."""
    sizes = members.groupBy("node").agg(F.count("*").alias("size"))
    return join_skewed_aggregates(members, sizes.filter("size > 1"), "node")


def _build_hub_groups(members: DataFrame, settings: ChosenPathSettings) -> DataFrame:
    """Group each hub (``anchor``) with the documents that often share its nodes, as probe rows (``is_guest``).

    A node's hub is the member whose nodes have the largest total size: the most representative near duplicate.
    """
    centrality = members.groupBy("doc_id").agg(F.sum("size").alias("company"))
    by_node = members.join(centrality.hint("merge"), "doc_id").groupBy("node")
    hub_key = F.struct(
        "company", F.col("doc_id").alias("anchor"), F.col("slots").alias("hub_slots")
    )
    pairs = join_skewed_aggregates(
        members, by_node.agg(F.max(hub_key).alias("hub")), "node"
    ).filter("doc_id != hub.anchor")
    frequent_pairs = (
        pairs.groupBy("doc_id", "slots", "hub")
        .count()
        .filter(F.col("count") >= settings.n_trees / 3)
    )
    hub_assignments = frequent_pairs.groupBy("doc_id", "slots").agg(
        F.max("hub").alias("hub")
    )
    stack_expr = "stack(2, doc_id, slots, true, hub.anchor, hub.hub_slots, false) AS (doc_id, slots, is_guest)"
    return hub_assignments.selectExpr("hub.anchor", stack_expr)


def _find_leaf_members(
    members: DataFrame,
    edges: DataFrame,
    unique_sketches: DataFrame,
    settings: ChosenPathSettings,
) -> DataFrame:
    """Split oversized nodes further and return the members of the leaves to compare exhaustively.

    Members with the same ``root`` are already connected. A node's largest such set is its core. Only non-core
    members need comparing, so only they count towards the size limit, and nodes without any are skipped.
    """
    members = members.join(edges.hint("merge"), "doc_id", "left")
    members = members.select(
        "node", "doc_id", "slots", F.coalesce("root", "doc_id").alias("root")
    )
    leaves = []
    for depth in range(
        settings.levels_per_pass, settings.max_depth + 1, settings.levels_per_pass
    ):
        component_sizes = members.groupBy("node", "root").agg(
            F.sum("slots").alias("slots")
        )
        nodes = component_sizes.groupBy("node").agg(
            F.max(F.struct("slots", "root")).alias("core"),
            (F.sum("slots") - F.max("slots")).alias("others"),
        )
        pending = checkpoint(
            join_skewed_aggregates(members, nodes.filter("others > 0"), "node")
        )
        should_split = (F.col("others") > settings.leaf_slots) & F.lit(
            depth < settings.max_depth
        )
        leaves.append(pending.filter(~should_split))
        oversized = pending.filter(should_split).drop("core", "others")
        if oversized.isEmpty():
            break
        members = _descend(_with_signatures(oversized, unique_sketches), settings)
    return reduce(DataFrame.unionByName, leaves)


def _with_signatures(members: DataFrame, unique_sketches: DataFrame) -> DataFrame:
    return members.join(
        unique_sketches.select("doc_id", "signature").hint("merge"), "doc_id"
    )


def _find_candidate_groups(
    leaves: DataFrame, unique_sketches: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Compare all signatures within each leaf and group the candidate duplicates.

    A group's ``anchor`` is its most frequent root, so that all leaves that find the group use the same key.
    """
    members = _with_signatures(leaves, unique_sketches)
    members = members.withColumn("is_guest", F.col("root") == F.col("core.root"))
    tiles = _tiles(members, "node", F.col("others"), F.col("core.slots"), settings)
    tiles = tiles.select("tile", "doc_id", "root", "slots", "signature").repartition(
        "tile"
    )
    screen_batches = partial(_screen_tiles, least_agreement=settings.least_agreement)
    schema = "anchor long, doc_id long, slots long, is_guest boolean"
    return tiles.sortWithinPartitions("tile").mapInArrow(screen_batches, schema)


def _tiles(
    members: DataFrame,
    key: str,
    build_slots: Column,
    probe_slots: Column,
    settings: ChosenPathSettings,
) -> DataFrame:
    """Assign the members of each ``key`` to tiles of bounded size. Pairs of probe rows need not share a tile."""
    build_blocks = F.ceil(build_slots / settings.leaf_slots)
    probe_blocks = F.ceil(
        probe_slots
        / F.least(PROBES_PER_BUILD_ROW * build_slots, F.lit(settings.leaf_slots))
    )
    probe_blocks = F.when(probe_blocks > 1, probe_blocks).otherwise(0)
    tiles = assign_pair_tiles(
        members, "doc_id", F.col("is_guest"), build_blocks, probe_blocks
    )
    return tiles.withColumn("tile", F.xxhash64(key, "low_block", "high_block"))


def _screen_tiles(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    def iter_candidates() -> Iterator[tuple[int, int, int, bool]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, tile in groupby(rows, itemgetter(0)):
            _, doc_ids, roots, slots, signatures = zip(*tile)
            left, right = find_candidate_pairs(signatures, least_agreement)
            roots_differ = np.take(roots, left) != np.take(roots, right)
            group_ids = find_local_roots(
                len(doc_ids), left[roots_differ], right[roots_differ]
            )
            for group_id in np.flatnonzero(np.bincount(group_ids) > 1):
                members = np.flatnonzero(group_ids == group_id)
                anchor = min(multimode(roots[member] for member in members))
                yield from (
                    (anchor, doc_ids[i], slots[i], roots[i] == anchor) for i in members
                )

    return _to_record_batches(
        iter_candidates(), ["anchor", "doc_id", "slots", "is_guest"]
    )


def _verify_candidates(
    groups: DataFrame, docs: DataFrame, settings: ChosenPathSettings
) -> DataFrame:
    """Compare full shingle sets within each anchor's group and link each document to a connected ``root``.

    The anchor is used as the root where possible. Each text is shuffled once per tile rather than once per
    pair or tree, and a tile emits fewer edges than it has members.
    """
    groups = checkpoint(groups.distinct())
    probe_slots = F.col("slots") * F.col("is_guest").cast("int")
    sized_groups = with_group_sums(
        groups,
        "anchor",
        "doc_id",
        home=F.col("slots") - probe_slots,
        guests=probe_slots,
    )
    tiles = _tiles(sized_groups, "anchor", F.col("home"), F.col("guests"), settings)
    candidate_docs, _ = split_by_likely_match(docs, groups, "doc_id")
    texts = candidate_docs.join(
        tiles.select("tile", "anchor", "doc_id").hint("merge"), "doc_id"
    )
    texts = texts.repartition("tile").sortWithinPartitions(
        "tile", F.expr("doc_id != anchor"), "doc_id", "version"
    )
    return checkpoint(
        texts.mapInArrow(
            partial(_verify_tiles, settings=settings), "doc_id long, root long"
        )
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], settings: ChosenPathSettings
) -> Iterator[pa.RecordBatch]:
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)

    def iter_rows() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            shingle_sets = iter_shingle_sets(batch["text"], settings.shingle_words)
            yield from zip(
                batch["tile"].to_pylist(), batch["doc_id"].to_pylist(), shingle_sets
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(), itemgetter(0)):
            doc_ids, shingle_sets = zip(
                *{doc_id: shingles for _, doc_id, shingles in tile}.items()
            )
            roots = find_local_roots(
                len(shingle_sets), *find_similar_pairs(shingle_sets, threshold)
            )
            yield from (
                (doc_ids[i], doc_ids[root]) for i, root in enumerate(roots) if i != root
            )

    return _to_record_batches(iter_edges(), ["doc_id", "root"])


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 10_000):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), column_names)
