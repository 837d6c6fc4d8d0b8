"""Test embedding groups against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from fleetwear.llm.frames import checkpoint_and_release
from fleetwear.llm.projections import embedding_groups, required_passes
from fleetwear.llm.tables import SCHEMAS
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset, smallest_reachable, with_conflicting_columns
from tests.support import configured


def create_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["embeddings"])
    )


def rotate_vector(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def reference_groups(matrix: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = (
        matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1)[:, None]
    )
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    components = smallest_reachable(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum() - 1, min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]


@pytest.mark.parametrize("window", [6, 16])
def test_finds_all_edges_in_groups_much_larger_than_window(spark, window):
    rng = np.random.default_rng(1)
    base_vectors = list(rng.normal(size=(200, 24)))
    tight_cluster = [rotate_vector(rng, base_vectors[0], 0.995) for _ in range(120)]
    loose_cluster = [
        rotate_vector(rng, base_vectors[1], rng.uniform(0.95, 0.999))
        for _ in range(120)
    ]
    chain = [base_vectors[2]]
    for _ in range(6):
        chain.append(rotate_vector(rng, chain[-1], 0.96))
    matrix = rng.permutation(
        np.float32(
            base_vectors
            + tight_cluster
            + loose_cluster
            + chain
            + tight_cluster[:5] * 8
            + loose_cluster[:3] * 2
        )
    )
    labels = (np.arange(len(matrix)) % 9 == 0).astype(int)
    rows = zip(range(len(matrix)), matrix.tolist(), labels.tolist())
    actual_df = embedding_groups(
        create_embeddings_df(spark, rows), window=window, tile_rows=30
    )
    assert to_multiset(actual_df) == to_multiset(reference_groups(matrix, labels))


def test_oversized_cluster_forms_one_group_without_broadcast_joins(spark, as_if_large):
    rng = np.random.default_rng(3)
    base_vectors = list(rng.normal(size=(300, 24)))
    matrix = rng.permutation(
        np.float32(
            base_vectors
            + [rotate_vector(rng, base_vectors[0], 0.9999) for _ in range(400)]
        )
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = to_multiset(
            embedding_groups(create_embeddings_df(spark, rows), window=8, recall=0.9)
        )
    assert actual == to_multiset(reference_groups(matrix, np.zeros(len(matrix))))


def test_matches_pairs_just_above_threshold_and_none_below(spark, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(600, 48))
    neighbors = [
        rotate_vector(rng, vector, 0.9301 if vec_id % 2 else 0.9299)
        for vec_id, vector in enumerate(base_vectors)
    ]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(
            np.float32([*base_vectors, *neighbors]).tolist()
        )
    ]
    matched = (
        embedding_groups(create_embeddings_df(spark, rows), window=40, recall=0.98)
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.vec_id % 2 and row.component_id == row.vec_id % 600 for row in matched
    )
    assert len(matched) >= 0.95 * 600


def test_groups_are_independent_of_pass_batch_size(spark):
    rng = np.random.default_rng(4)
    base_vectors = rng.normal(size=(200, 24))
    matrix = np.float32(
        [*base_vectors, *(rotate_vector(rng, vector, 0.94) for vector in base_vectors)]
    )
    embeddings_df = create_embeddings_df(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())]
    )
    assert required_passes(len(matrix), 8, 0.93, 0.8) == 3
    single_batch, multi_batch = (
        to_multiset(
            embedding_groups(embeddings_df, window=8, recall=0.8, passes_at_once=size)
        )
        for size in (3, 2)
    )
    assert single_batch == multi_batch and 0.8 * len(matrix) <= sum(
        row[1] for row in single_batch
    ) < len(matrix)


def test_checkpoint_and_release_cleans_up_shuffle(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffle_id = spark.sparkContext._jsc.sc().newShuffleId() + 1
    df = spark.range(100).repartition(3, "id")
    df.checkpoint()
    assert tracker.containsShuffle(shuffle_id)
    checkpointed_df = checkpoint_and_release(df)
    assert not tracker.containsShuffle(shuffle_id) and to_multiset(
        checkpointed_df
    ) == to_multiset(spark.range(100))


def test_invalid_vectors_are_unmatched_and_duplicates_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1e-40, -0.0], 1),
        (31, [3e38, 0.0], 1),
        (31, [3e38, 0.0], 1),
    ]
    expected = [
        *singletons,
        (None, 0, None, False),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
    ]
    assert to_multiset(
        embedding_groups(create_embeddings_df(spark, rows))
    ) == to_multiset(expected)


def test_shared_id_merges_groups_without_edges_across_dimensions_or_labels(spark):
    shared_id_rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0, 0.0], 1), (1, [1.0, 0.0], 2)]
    neighbor_rows = [(2, [1.0, 0.1], 1), (3, [1.0, 0.1, 0.0], 1), (4, [1.0, 0.1], 2)]
    expected = [
        (vec_id, 1, 1, vec_id == 1) for vec_id, _, _ in shared_id_rows + neighbor_rows
    ]
    assert to_multiset(
        embedding_groups(create_embeddings_df(spark, shared_id_rows + neighbor_rows))
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [10**4, 10**9])
def test_required_passes_maintain_recall_as_row_count_grows(rows):
    collision_prob = (1 - math.acos(0.93) / math.pi) ** math.log2(rows / 512)
    assert 1 - (1 - collision_prob) ** required_passes(rows, 512, 0.93, 0.99) >= 0.99


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(create_embeddings_df(spark, [])).collect() == []
