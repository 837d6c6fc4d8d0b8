"""Near-duplicate detection using SimHash and an exact search over vantage-point trees.

Each tree node splits fingerprints by their Hamming distance to its vantage point. By the triangle
inequality, that distance differs by at most ``r`` for two fingerprints within ``r`` bits of each other.
The two branches therefore overlap by ``r``, so no cross-branch comparisons are needed. The upper
levels of a tree partition the fingerprints into shards; each shard builds the lower levels locally.

Over all 64 bits, an overlap of four is so wide that a single tree would compare nearly all pairs.
Instead, the bits and the distance budget are split across several trees. With three trees, a pair within
four bits is within one bit in the first subspace, within one in the second, or identical in the third.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetwear.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from fleetwear.llm.frames import join_results, row_key
from fleetwear.llm.text import chain_hash, make_text_udf, split_words
from fleetwear.session import checkpoint, get_shuffle_partitions

BITS = 64
HASH_SEED = 42

_LEAF_POINTS = 256
_VANTAGE_TRIES = 4
_PAIRS_PER_BATCH = 2**20
# Approximate fraction of a node's fingerprints in each branch, including the overlap.
_BRANCH_SHARE = 0.6


@dataclass(frozen=True)
class _Subspace:
    """The bit mask over which a tree computes Hamming distance, and the tree's search radius."""

    mask: int
    radius: int

    def distance(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask)).astype(
            np.int8
        )

    def branches(
        self, distance: np.ndarray, median: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the inner and outer branches. Any pair within the radius shares a branch."""
        boundary = median - (self.radius + 1) // 2
        return distance <= boundary + self.radius, distance > boundary


def simhash_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    trees: int = 3,
    shard_points: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint``, ``component_id``, ``kept`` and ``key`` for each row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Each component is
    identified by its smallest id, and that document is kept. ``trees`` and ``shard_points`` (the
    approximate maximum number of fingerprints per task) affect performance but not the result.
    Fingerprints are deduplicated before the search.

    Null or blank texts get fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows get the same result. A row with a null id is assigned to its component but never kept;
    its ``component_id`` is null if no row with an id shares its fingerprint. Only ``doc_id`` and
    ``text`` are read. Empty input returns an empty DataFrame.
    """
    simhash_udf = make_text_udf(
        lambda texts: {
            "bits": compute_fingerprints(texts, shingle_words).view(np.int64)
        },
        "bits long",
    )
    fingerprints = checkpoint(
        docs.select(
            row_key("doc_id", "text").alias("key"),
            simhash_udf("text").bits.alias("fingerprint"),
        )
    )
    points = checkpoint(
        fingerprints.filter("NOT key.unnamed")
        .groupBy("fingerprint")
        .agg(F.min("key.id").alias("node"))
    )
    components = connected_components(
        find_near_duplicate_edges(points, max_distance, trees, shard_points)
    )
    component_lookup = points.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    is_kept = F.coalesce(F.col("key.id") == F.col("component_id"), F.lit(False))
    return fingerprints.join(component_lookup, "fingerprint", "left").select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        "component_id",
        is_kept.alias("kept"),
        "key",
    )


def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`simhash_groups` component, preserving all columns."""
    kept_keys = (
        simhash_groups(docs, **settings)
        .filter("kept")
        .groupBy("component_id")
        .agg(F.min("key").alias("key"))
    )
    return join_results(
        docs, row_key("doc_id", "text"), kept_keys, lambda _: {}, how="inner", once=True
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms one shingle.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    fingerprints = np.zeros(len(texts), np.uint64)
    if not len(words):
        return fingerprints
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", words.type)
    )
    content = joined[0].as_buffer().to_pybytes()
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy() + 1)])

    positions = np.arange(len(words))
    text_end = np.cumsum(np.bincount(text_indices))[text_indices]
    shingle_starts = np.flatnonzero(
        (positions + shingle_words <= text_end)
        | (np.diff(text_indices, prepend=-1) > 0)
    )
    shingle_ends = np.minimum(shingle_starts + shingle_words, text_end[shingle_starts])
    shingles = map(
        content.__getitem__,
        map(slice, offsets[shingle_starts].data, (offsets[shingle_ends] - 1).data),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(shingle_starts),
    )

    text_starts = np.flatnonzero(np.diff(text_indices[shingle_starts], prepend=-1))
    nonempty_rows = text_indices[shingle_starts[text_starts]]
    counts = np.diff(text_starts, append=len(shingle_starts))
    for bit in np.arange(BITS, dtype=np.uint64):
        votes = np.add.reduceat((hashes >> bit) & np.uint64(1), text_starts)
        fingerprints[nonempty_rows[2 * votes > counts]] |= np.uint64(1) << bit
    return fingerprints


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, trees: int, shard_points: int
) -> DataFrame:
    """Return edges that transitively connect all nodes whose distinct fingerprints are within ``max_distance``."""
    subspaces = _build_subspaces(max_distance, trees)
    levels_for_memory = math.log(
        max(2 * points.count() / shard_points, 1), 1 / _BRANCH_SHARE
    )
    levels_for_parallelism = math.log2(get_shuffle_partitions(points.sparkSession))
    levels = min(
        math.ceil(max(levels_for_memory, levels_for_parallelism)),
        BITS // len(subspaces),
    )

    def assign_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, subspace in enumerate(subspaces):
                rows, leaves = _route_to_nodes(
                    batch["fingerprint"].to_numpy().view(np.uint64), subspace, levels
                )
                yield batch.take(rows).append_column(
                    "shard", pa.array(leaves.astype(np.int64) * len(subspaces) + tree)
                )

    def search_shard(shard: pa.Table) -> pa.Table:
        subspace = subspaces[shard["shard"][0].as_py() % len(subspaces)]
        clusters = _cluster_shard(
            shard["fingerprint"].to_numpy().view(np.uint64), subspace, max_distance
        )
        return clusters.stars(shard["node"].to_numpy())

    projected_df = points.select("fingerprint", F.col("node").cast("long"))
    sharded_df = projected_df.mapInArrow(
        assign_shards, "fingerprint long, node long, shard long"
    )
    return (
        _assign_tiles(sharded_df, shard_points)
        .groupBy("shard", "tile")
        .applyInArrow(search_shard, EDGE_SCHEMA)
    )


def _build_subspaces(max_distance: int, trees: int) -> list[_Subspace]:
    """Split the bits across trees so that any pair within ``max_distance`` is within at least one tree's radius."""
    trees = min(trees, max_distance + 1)
    return [
        _Subspace(
            sum(1 << bit for bit in range(tree, BITS, trees)),
            len(range(tree, max_distance + 1, trees)) - 1,
        )
        for tree in range(trees)
    ]


def _route_to_nodes(
    points: np.ndarray, subspace: _Subspace, levels: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of point indices and the tree nodes they reach at depth ``levels``.

    A node's vantage point is a hash of its id, and the median distance to such a point is half the
    number of bits. All tasks therefore agree on the upper tree without building or storing it.
    """
    rows = np.arange(len(points))
    nodes = np.ones(len(points), np.uint64)
    for _ in range(levels):
        inner, outer = subspace.branches(
            subspace.distance(points[rows], chain_hash(nodes, nodes)),
            subspace.mask.bit_count() // 2,
        )
        rows = np.concatenate([rows[inner], rows[outer]])
        nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
    return rows, nodes


def _assign_tiles(sharded_df: DataFrame, shard_points: int) -> DataFrame:
    """Split shards skewed by dense clusters into hash buckets, and assign a ``tile`` to each pair of buckets."""
    oversized_shards = (
        sharded_df.groupBy("shard").count().filter(F.col("count") > shard_points)
    )
    bucket_counts = checkpoint(
        oversized_shards.select(
            "shard", F.ceil(2 * F.col("count") / shard_points).alias("lots")
        )
    )
    return (
        sharded_df.join(bucket_counts, "shard", "left")
        .withColumn("lot", F.pmod(F.xxhash64("fingerprint"), "lots"))
        .withColumn(
            "other", F.explode_outer(F.expr("array_remove(sequence(0, lots - 1), lot)"))
        )
        .selectExpr(
            "shard",
            "least(lot, other) * lots + greatest(lot, other) AS tile",
            "fingerprint",
            "node",
        )
    )


def _cluster_shard(
    points: np.ndarray, subspace: _Subspace, max_distance: int
) -> UnionFind:
    """Build a shard's tree and union the fingerprints in each leaf that are within ``max_distance`` over all bits."""
    clusters = UnionFind(len(points))
    stack = [np.arange(len(points))]
    rng = np.random.default_rng(HASH_SEED)
    while stack:
        members = stack.pop()
        node_points = points[members]
        if branches := _split_node(
            node_points, (subspace, _Subspace(2**BITS - 1, max_distance)), rng
        ):
            stack += [members[branch] for branch in branches]
            continue
        batch_size = max(_PAIRS_PER_BATCH // len(node_points), 1)
        for start in range(0, len(node_points), batch_size):
            is_match = (
                np.bitwise_count(
                    node_points[start : start + batch_size, None] ^ node_points[start:]
                )
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
            upper_triangle = left < right
            clusters.link(
                members[start + left[upper_triangle]],
                members[start + right[upper_triangle]],
            )
    return clusters


def _split_node(
    points: np.ndarray, subspaces: Iterable[_Subspace], rng: np.random.Generator
) -> tuple[np.ndarray, ...] | None:
    """Split a node at the median distance to a sampled vantage point and return the branch masks.

    Return ``None`` if the node fits in a leaf or no sampled split sufficiently reduces the candidate pairs.
    """
    if len(points) <= _LEAF_POINTS:
        return None
    for subspace in subspaces:
        for vantage in points[rng.integers(len(points), size=_VANTAGE_TRIES)]:
            distance = subspace.distance(points, vantage)
            branches = subspace.branches(distance, int(np.median(distance)))
            if sum(branch.mean() ** 2 for branch in branches) < 0.95:
                return branches
    return None
