"""Tests for the maximal segment scan (against brute force) and the toxicity model (on synthetic held-out texts)."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwear.llm.toxicity import fit_toxicity_model, maximal_segments, score_toxicity
from tests.llm.corpus import documents, create_labels_df, edge_case_rows, generate_text

INSULTS = ["zork", "Grue!", "blorple", "xyzzy,"]


def reference_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[tuple[int, int, int]]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a : b + 1]), a - b, -a)
        for a in range(start, stop)
        for b in range(a, stop)
    ]
    total, neg_span, neg_first = max(candidates, default=(0, 0, 0))
    if total <= 0:
        return []
    first, last = -neg_first, -neg_first - neg_span
    return [
        *reference_maximal_segments(scores, start, first),
        (first, last, total),
        *reference_maximal_segments(scores, last + 1, stop),
    ]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_matches_reference(scores):
    assert maximal_segments(np.array(scores, float)) == reference_maximal_segments(
        scores, 0, len(scores)
    )


def test_maximal_segments_runs_in_linear_time_on_declining_prefix_sums():
    assert len(maximal_segments(np.tile([1.0, -2.0], 200_000))) == 200_000


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng, generated_rows = random.Random(1), []
    for doc_id in range(600):
        words = generate_text(rng, rng.randint(20, 400)).split(" ")
        for _ in range(0 if doc_id % 6 else 3):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        generated_rows.append((doc_id, " ".join(words)))
    return generated_rows


@pytest.fixture(scope="module")
def model(spark, rows):
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)] + [
        (10_000, 0),
        (10_001, None),
        (None, 1),
    ]
    return fit_toxicity_model(
        documents(spark, rows + edge_case_rows()), create_labels_df(spark, labels)
    )


def test_classifies_held_out_texts(spark, rows, model):
    scored = score_toxicity(documents(spark, rows[400:]), model).collect()
    assert [row.score >= 0.5 for row in scored] == [
        row.doc_id % 6 == 0 for row in scored
    ]
    assert np.mean([bool(row.passages) for row in scored if row.doc_id % 6]) < 0.05


def test_locates_all_toxic_passages_in_long_text(spark, model):
    filler = "é😀 " + "an " * 100_000
    passages = ["zork an an GRUE blorple", "xyzzy an zork. Blorples"]
    text = f"{filler}{passages[0]} {filler}{passages[1]}"
    long_doc, short_doc = score_toxicity(
        documents(spark, [(1, text), (2, passages[0])]), model
    ).collect()
    assert [
        text[passage.start : passage.end] for passage in long_doc.passages
    ] == passages and long_doc.score > 0.5
    assert long_doc.passages[0].p_value > short_doc.passages[0].p_value


def test_toxic_near_duplicates_do_not_make_benign_words_toxic(spark, rows):
    benign_text = " ".join(f"{i}rare" for i in range(200))
    near_duplicates = [(1000 + i, f"{benign_text} zork copy{i}") for i in range(40)]
    labels = [
        (doc_id, int(doc_id >= 1000 or doc_id % 6 == 0))
        for doc_id, _ in rows + near_duplicates
    ]
    fitted_model = fit_toxicity_model(
        documents(spark, rows + near_duplicates), create_labels_df(spark, labels)
    )
    assert (
        score_toxicity(documents(spark, [(1, benign_text)]), fitted_model).first().score
        < 0.5
    )


def test_learns_stem_from_few_texts_with_many_inflections(spark, rows):
    rng = random.Random(2)

    def generate_inflected_text(variant: int) -> str:
        return " ".join(
            f"{generate_text(rng, 15)} frobnic{variant}{suffix}" for suffix in "aeiou"
        )

    toxic_rows = [(1000 + i, generate_inflected_text(i)) for i in range(4)]
    # A few benign texts also contain a single occurrence of the stem.
    benign_rows = [(2000 + i, f"{generate_text(rng, 200)} frobnic") for i in range(3)]
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
    labels += [(doc_id, int(doc_id < 2000)) for doc_id, _ in toxic_rows + benign_rows]
    fitted_model = fit_toxicity_model(
        documents(spark, rows + toxic_rows + benign_rows),
        create_labels_df(spark, labels),
    )
    held_out_df = documents(
        spark,
        [(1, generate_inflected_text(9)), (2, f"{generate_text(rng, 200)} frobnic")],
    )
    assert [
        row.score >= 0.5 for row in score_toxicity(held_out_df, fitted_model).collect()
    ] == [True, False]


def test_heavily_duplicated_row_is_counted_once(spark, rows):
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
    )
    baseline, with_duplicates = (
        fit_toxicity_model(documents(spark, rows + rows[:1] * copies), labels_df)
        for copies in (0, 300)
    )
    assert np.array_equal(baseline.lexicon.votes, with_duplicates.lexicon.votes)
    assert (with_duplicates.intercept, with_duplicates.slope) == pytest.approx(
        (baseline.intercept, baseline.slope)
    )


def test_edge_case_rows_get_minimum_score(spark, model):
    scored = score_toxicity(documents(spark, edge_case_rows()), model).collect()
    assert (
        len(scored) == len(edge_case_rows()) and len({row.score for row in scored}) == 1
    )
    assert all(
        0 <= row.score < 0.5 and row.passages == [] and row["_scan"] == "theirs"
        for row in scored
    )


@pytest.mark.parametrize("size", [0, 30])
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows, size):
    docs = documents(spark, rows[:size])
    fitted_model = fit_toxicity_model(
        docs, create_labels_df(spark, [(doc_id, 0) for doc_id in range(20)])
    )
    assert [
        row.score < 0.5 for row in score_toxicity(docs, fitted_model).collect()
    ] == [True] * size
