"""Find near-duplicate embeddings with random-projection LSH and a multi-pass sorted-neighbourhood search.

Each pass hashes every vector to the sign bits of its random projections, sorts each label's vectors by
hash code, and compares each vector with a sliding window of its successors. Similar vectors share a long
code prefix in some pass. Verified pairs from all passes are merged into connected components. The passes
shuffle only codes and short sketches; a full vector is joined in only if its window contains a candidate
match. Passes run in small batches, so executor disk usage need not grow with the number of passes.

The code prefix splits the sort order into ranges of a few windows, each sorted by one task. Only ranges
skewed by a dense cluster are ranked across tasks and split into overlapping blocks.

A window cannot hold all neighbours of a vector in a large cluster, so links are then counted exactly within
each component. Core vectors, which lie within half the threshold angle of the centroid, are all linked to
each other and need no comparison. Only pairs involving a non-core vector are compared, in bounded-size tiles.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwear.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from fleetwear.llm.frames import checkpoint_and_release
from fleetwear.operators.ordered import running_count, scan_groups
from fleetwear.schema import SEED
from fleetwear.session import get_broadcast_threshold, checkpoint

_CODE_BITS = 48
_SKETCH_BITS = 256
# Standard deviations by which the Hamming distance of a linked pair's sketches may exceed its expected value.
_SKETCH_TOLERANCE = 6
_WINDOWS_PER_BLOCK = 8
_ROWS_PER_BATCH = 64
_ROUNDING_MARGIN = 1e-9
_RANGE_KEYS = ["sweep", "family", "stretch"]
_BYTES_PER_RANGE = 64


def embedding_groups(
    vectors: DataFrame,
    *,
    threshold: float = 0.93,
    window: int = 512,
    recall: float = 0.999,
    passes_at_once: int = 8,
    tile_rows: int = 1024,
    seed: int = SEED,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` per row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity is at
    least ``threshold``. Enough passes are run to find an isolated pair exactly at the threshold with
    probability ``recall``, assuming the other vectors are uniformly distributed. Each component is identified
    by its smallest id, which is the one kept. Identical vectors, including duplicate rows, are searched once
    and linked to each other. ``passes_at_once`` and ``tile_rows`` bound shuffle disk usage and task memory
    without affecting the result.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a null or
    non-finite element. Rows with a null id are not kept. Different vectors with the same id share a component.
    Hash code ties are broken by id. Other columns are not read. Empty input yields an empty result.
    """
    blocking_key = F.struct("label", F.size("embedding").alias("length"))
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), blocking_key, "embedding").alias(f"half_{half}")
            for half in range(2)
        )
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("label") & (F.size("embedding") > 0)
    valid_vectors = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("node"),
        digest.alias("digest"),
        blocking_key.alias("family"),
        F.col("embedding").alias("vector"),
    )
    max_label_rows = (
        vectors.filter(F.isnotnull("label"))
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    num_passes = required_passes(max_label_rows, window, threshold, recall)
    signatures = _with_signatures(valid_vectors, num_passes, seed)
    signature_aggs = (F.first(name).alias(name) for name in ("sketch", "codes"))
    points = checkpoint(
        signatures.groupBy("digest", "family").agg(
            F.min("node").alias("node"), F.count("*").alias("copies"), *signature_aggs
        )
    )
    codes = points.select(
        "node", "family", "sketch", F.posexplode("codes").alias("sweep", "code")
    )
    pass_batches = (
        codes.filter(f"sweep div {passes_at_once} = {i}")
        for i in range(math.ceil(num_passes / passes_at_once))
    )
    candidate_batches = (
        _filter_candidates(
            _assign_blocks(batch, max_label_rows, window), window, threshold
        )
        for batch in pass_batches
    )
    candidate_ranks = reduce(
        DataFrame.unionByName, map(checkpoint_and_release, candidate_batches)
    )
    candidate_points = points.drop("sketch", "codes").join(
        candidate_ranks, "node", "left_semi"
    )
    candidates = checkpoint(
        candidate_points.join(
            valid_vectors.drop("family").dropDuplicates(["node", "digest"]),
            ["node", "digest"],
        )
    )
    components = connected_components(
        _verify_candidates(candidate_ranks, candidates, window, threshold)
    )
    neighbour_counts = _count_neighbours(candidates, components, threshold, tile_rows)
    # Checkpointing gives this side its own shuffle, which lets Spark split a join skewed by a very common vector.
    matches = checkpoint(
        points.select("digest", "node", "copies")
        .join(neighbour_counts, "digest", "left")
        .filter("copies > 1 OR partners >= 0")
    )
    row_digests = vectors.select("vec_id", F.when(is_valid, digest).alias("digest"))
    result_df = row_digests.join(matches, "digest", "left").select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("partners", F.lit(0))
        ).alias("n_links"),
        F.coalesce("component_id", "node", "vec_id").alias("component_id"),
    )
    return result_df.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def required_passes(num_rows: int, window: int, threshold: float, recall: float) -> int:
    """Return the number of passes needed to reach ``recall``.

    A pair collides if its common code prefix is long enough that at most ``window`` rows share it.
    """
    prefix_bits = math.log2(max(num_rows / window, 1))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** math.ceil(prefix_bits)
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def _assign_blocks(codes: DataFrame, max_label_rows: int, window: int) -> DataFrame:
    """Add each code's prefix range (``stretch``) and ``block`` within it, for up to ``max_label_rows`` per label."""
    block_size = _WINDOWS_PER_BLOCK * window
    prefix_bits = math.ceil(math.log2(max(max_label_rows / block_size, 1)))
    codes = codes.withColumn("stretch", F.shiftright("code", _CODE_BITS - prefix_bits))
    skewed_ranges = checkpoint(
        codes.groupBy(*_RANGE_KEYS)
        .count()
        .filter(F.col("count") > 2 * block_size)
        .drop("count")
    )
    if not (num_skewed := skewed_ranges.count()):
        return codes.withColumn("block", F.lit(0))
    if num_skewed * _BYTES_PER_RANGE <= get_broadcast_threshold(codes.sparkSession):
        skewed_ranges = F.broadcast(skewed_ranges)
    skewed_df, non_skewed_df = (
        codes.join(skewed_ranges, _RANGE_KEYS, how)
        for how in ("left_semi", "left_anti")
    )
    ranked_df = scan_groups(
        skewed_df, _RANGE_KEYS, ["code", "node"], {"rank": running_count()}
    )
    # Blocks overlap: the first window of each block is also appended to the previous block.
    block_ids = F.explode(
        F.expr(
            f"sequence(greatest(rank - {window}, 0) div {block_size}, rank div {block_size})"
        )
    )
    return (
        ranked_df.withColumn("block", block_ids)
        .drop("rank")
        .unionByName(non_skewed_df.withColumn("block", F.lit(0)))
    )


def _filter_candidates(blocks: DataFrame, window: int, threshold: float) -> DataFrame:
    """Return the points with a similar sketch in their window, each with its ``rank`` within its block."""
    expected_distance = _SKETCH_BITS * math.acos(threshold) / math.pi
    max_distance = expected_distance + _SKETCH_TOLERANCE * math.sqrt(
        expected_distance + 1
    )

    def is_within_hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        bit_counts = (np.bitwise_count(a[:, None] ^ b) for a, b in zip(left.T, right.T))
        return sum(bit_counts, np.uint16(0)) <= max_distance

    def filter_block(block: pa.Table) -> pa.Table:
        block, is_candidate = block.sort_by(
            [("code", "ascending"), ("node", "ascending")]
        ), np.zeros(len(block), bool)
        sketches = np.frombuffer(
            b"".join(block["sketch"].to_numpy()), np.uint64
        ).reshape(len(block), -1)
        block = block.drop_columns(["sketch", "code"]).append_column(
            "rank", [np.arange(len(block))]
        )
        for left_idx, right_idx in _pairs_in_windows(
            block, np.asfortranarray(sketches), window, is_within_hamming_distance
        ):
            is_candidate[left_idx] = is_candidate[right_idx] = True
        return block.filter(is_candidate)

    schema = StructType([*blocks.drop("sketch", "code").schema]).add("rank", "long")
    return blocks.groupBy(*_RANGE_KEYS, "block").applyInArrow(filter_block, schema)


def _verify_candidates(
    candidate_ranks: DataFrame, points: DataFrame, window: int, threshold: float
) -> DataFrame:
    """Return edges connecting the pairs that share a window and meet the cosine similarity threshold."""

    def verify_block(block: pa.Table) -> pa.Table:
        block, clusters = block.sort_by("rank"), UnionFind(len(block))
        matrix = _to_scaled_matrix(block["vector"])
        for pairs in _pairs_in_windows(
            block,
            matrix,
            window,
            lambda left, right: _cosine_similarities(left, right) >= threshold,
        ):
            clusters.link(*pairs)
        return clusters.stars(block["node"].to_numpy())

    with_vectors = candidate_ranks.join(
        points.select("node", "family", "vector"), ["node", "family"]
    )
    return with_vectors.groupBy(*_RANGE_KEYS, "block").applyInArrow(
        verify_block, EDGE_SCHEMA
    )


def _pairs_in_windows(
    block: pa.Table,
    rows: np.ndarray,
    window: int,
    is_similar: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of similar rows in a sorted block whose ranks differ by at most ``window``."""
    ranks = block["rank"].to_numpy()
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        match_mask = is_similar(
            rows[start : start + _ROWS_PER_BATCH],
            rows[start : start + _ROWS_PER_BATCH + window],
        )
        left_idx, right_idx = np.add(
            start, np.divmod(np.flatnonzero(match_mask), match_mask.shape[1])
        )
        in_window = (left_idx < right_idx) & (
            ranks[right_idx] - ranks[left_idx] <= window
        )
        yield left_idx[in_window], right_idx[in_window]


def _with_signatures(df: DataFrame, num_passes: int, seed: int) -> DataFrame:
    """Replace ``vector`` with a ``sketch`` and per-pass hash ``codes``, dropping zero and non-finite vectors."""

    def compute_sign_bits(
        matrix: np.ndarray, projection_id: int, num_bits: int
    ) -> np.ndarray:
        return (
            matrix
            @ np.random.default_rng([seed, projection_id]).standard_normal(
                (matrix.shape[1], num_bits)
            )
            > 0
        )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for length in np.unique(lengths):
                sub_batch = batch.filter(lengths == length)
                matrix = _to_scaled_matrix(sub_batch["vector"])
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                sub_batch, matrix = (
                    sub_batch.drop_columns("vector").filter(is_valid),
                    matrix[is_valid],
                )
                sketches = map(
                    bytes,
                    np.packbits(compute_sign_bits(matrix, 0, _SKETCH_BITS), axis=1),
                )
                codes = [
                    compute_sign_bits(matrix, pass_idx + 1, _CODE_BITS)
                    @ (1 << np.arange(_CODE_BITS))
                    for pass_idx in range(num_passes)
                ]
                sub_batch = sub_batch.append_column(
                    "sketch", pa.array(sketches, pa.binary())
                )
                yield sub_batch.append_column(
                    "codes",
                    pa.array(list(np.column_stack(codes)), pa.list_(pa.int64())),
                )

    signature_schema = StructType.fromDDL("sketch binary, codes array<long>")
    return df.mapInArrow(
        encode_partition, StructType([*df.drop("vector").schema, *signature_schema])
    )


def _count_neighbours(
    points: DataFrame, components: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each linked point's ``digest``, ``component_id`` and neighbour count (``partners``).

    The count covers linked rows with a different vector, so it excludes the point's exact duplicates.
    """
    roots = components.select(
        F.col("component_id").alias("node"), "component_id"
    ).distinct()
    members = checkpoint(points.join(components.unionByName(roots), "node"))
    # One id may have vectors with different labels or dimensions. They share a component but are never compared.
    group_keys = ["component_id", "family"]
    mean_vector = vector_to_array(Summarizer.mean(array_to_vector("vector")))
    centroids = checkpoint(
        members.groupBy(*group_keys).agg(mean_vector.alias("centre"))
    )
    cosine = F.try_divide(
        _dot("vector", "centre"),
        F.sqrt(_dot("vector", "vector")) * F.sqrt(_dot("centre", "centre")),
    )
    is_core = cosine.between(
        math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN, 1 + _ROUNDING_MARGIN
    )
    members = checkpoint(
        members.join(centroids, group_keys)
        .withColumn("core", is_core.eqNullSafe(True))
        .drop("centre")
    )
    group_stats = members.groupBy(*group_keys).agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("core_rows"),
        F.ceil(F.count_if(F.col("core")) / tile_rows).alias("core_lots"),
        F.ceil(F.count_if(~F.col("core")) / tile_rows).alias("rim_lots"),
    )
    members = members.join(checkpoint(group_stats), group_keys)
    core_counts = members.filter("core").selectExpr(
        "digest", "component_id", "core_rows - copies AS partners"
    )

    # Non-core buckets (rim_lots) are numbered first and paired with every bucket; core-core pairs are skipped.
    tiles = (
        members.filter("rim_lots > 0")
        .withColumn(
            "lot",
            F.expr(
                "if(core, rim_lots + pmod(digest.half_0, core_lots), pmod(digest.half_0, rim_lots))"
            ),
        )
        .withColumn(
            "other",
            F.explode(F.expr("sequence(0, if(core, 0, core_lots) + rim_lots - 1)")),
        )
        .select("digest", *group_keys, "copies", "vector", "lot", "other")
        .groupBy(*group_keys, F.least("lot", "other"), F.greatest("lot", "other"))
    )

    def count_tile_neighbours(tile: pa.Table) -> pa.Table:
        matrix = _to_scaled_matrix(tile["vector"])
        adjacency = (_cosine_similarities(matrix, matrix) >= threshold) & (
            tile["other"].to_numpy()[:, None] == tile["lot"].to_numpy()
        )
        np.fill_diagonal(adjacency, False)
        return tile.select(["digest", "component_id"]).append_column(
            "partners", [adjacency @ tile["copies"].to_numpy()]
        )

    counts_by_digest = core_counts.unionByName(
        tiles.applyInArrow(count_tile_neighbours, core_counts.schema)
    ).groupBy("digest")
    return counts_by_digest.agg(
        F.min("component_id").alias("component_id"), F.sum("partners").alias("partners")
    )


def _dot(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a.cast("double") * b),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors into a float64 matrix, scaling each by a power of two so squares cannot overflow."""
    matrix = (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
