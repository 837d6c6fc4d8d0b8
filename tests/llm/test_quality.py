"""Test text statistics against a pure-Python reference, and evaluate the boosted trees on held-out rows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwear.llm.frames import sample_labelled_docs
from fleetwear.llm.monotone_trees import BoostingParams, fit_trees
from fleetwear.llm.quality import (
    COUNT_COLUMNS,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.corpus import (
    to_multiset,
    documents,
    create_labels_df,
    edge_case_rows,
    generate_text,
    words,
)
from tests.support import physical_plan


def plain_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a a ", "é#", "\n", "\r", "| "]), max_size=40
        ).map("".join)
    )
)
def test_counts_respect_document_boundaries(texts):
    actual = text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(actual[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(0)
    features = rng.uniform(-3, 3, (3000, 3))
    logits = (
        direction * features[:, 0] / 2
        + 2 * np.sin(3 * features[:, 0])
        + features[:, 0] * features[:, 1]
    )
    labels = (logits + rng.logistic(size=3000) > 0).astype(int)
    sweeps = np.repeat(rng.uniform(-3, 3, (50, 1, 3)), 200, axis=1)
    sweeps[:, :, 0] = np.linspace(-4, 4, 200)

    def compute_score_deltas(constraint: int) -> np.ndarray:
        trees = fit_trees(
            features, labels, [constraint, 0, 0], BoostingParams(rounds=25, depth=4)
        )
        return direction * np.diff(
            trees.probability(sweeps.reshape(-1, 3)).reshape(50, 200)
        )

    assert compute_score_deltas(0).min() < -0.05
    assert (
        compute_score_deltas(direction).min() >= -1e-12
        and compute_score_deltas(direction).max() > 0.01
    )


def test_flat_array_scoring_matches_tree_traversal():
    features = np.random.default_rng(1).integers(0, 9, (400, 2)).astype(float)
    labels = ((features[:, 0] > 5) | (features[:, 1] == 3)).astype(int)
    trees = fit_trees(features, labels, [0, 0], BoostingParams(rounds=20))

    def get_leaf_value(row: np.ndarray, node: int) -> float:
        while trees.left[node] != node:
            node = trees.left[node] + (row[trees.feature[node]] > trees.threshold[node])
        return trees.value[node]

    margins = np.array(
        [
            trees.bias + sum(get_leaf_value(row, root) for root in trees.roots)
            for row in features
        ]
    )
    assert trees.probability(features) == pytest.approx(1 / (1 + np.exp(-margins)))
    assert ((margins > 0) == labels).all()


def test_rejects_corrupted_held_out_text_that_passes_base_rules(spark):
    rng = random.Random(1)
    # Synthetic test data, deliberately corrupted.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
    ]
    texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(400)]
    rows = [
        (doc_id, text if doc_id % 4 else rng.choice(corruptions)(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = documents(spark, rows + edge_case_rows())
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (10_000, 0),
        (None, 1),
        (201, None),
    ]
    scored_df = score_quality(
        docs,
        fit_quality_model(docs, create_labels_df(spark, labels), max_training_rows=150),
    )
    held_out = scored_df.filter("doc_id BETWEEN 200 AND 399").select(
        "doc_id", "base_failed", "kept"
    )
    assert to_multiset(held_out) == to_multiset(
        (doc_id, False, doc_id % 4 > 0) for doc_id in range(200, 400)
    )
    plan = physical_plan(scored_df.filter("kept"))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_edge_case_rows_fall_back_to_base_rules_without_labels(spark):
    vocab = [f"w{i}" for i in range(200)]
    boundary_cases = [
        vocab[:19],
        vocab[:20],
        vocab[:85] + vocab[:15],
        vocab[:84] + vocab[:15],
    ]
    rows = (
        edge_case_rows()
        + list(enumerate(map(" ".join, boundary_cases)))
        + [(9, generate_text(random.Random(2), 500_000))]
    )
    docs = documents(spark, rows)
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_labels_df(spark, []))
    )
    expected = [
        (doc_id, *plain_counts(text), doc_id in (1, 2, 9), "theirs")
        for doc_id, text in rows
    ]
    assert to_multiset(
        scored_df.select("doc_id", *COUNT_COLUMNS, "kept", "_fields")
    ) == to_multiset(expected)


def test_training_sample_is_bounded_and_skips_conflicting_and_unmatched_labels(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(300)])
    labels_df = create_labels_df(
        spark, [(doc_id, 1) for doc_id in range(-500, 300)] + [(7, 0), (8, 1)]
    )
    assert sorted(
        row.doc_id for row in sample_labelled_docs(docs, labels_df, 1000).collect()
    ) == [*range(7), *range(8, 300)]
    sample = to_multiset(sample_labelled_docs(docs, labels_df, 50))
    assert len(sample) == 50 and sample == to_multiset(
        sample_labelled_docs(docs.repartition(5), labels_df.repartition(2), 50)
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_quality(
            docs, fit_quality_model(docs, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
