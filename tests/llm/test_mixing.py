"""Test source targets against iterative capped allocation, and check the schedule's invariants."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from fleetwear.llm.mixing import plan_mix
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import to_multiset, documents, edge_case_rows, words
from tests.support import LARGE_INPUT_CONFIG, configured, physical_plan

WEIGHTS = (5, 2, 1)
BLOCK = 32


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights, capped = (
        dict(zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(WEIGHTS))),
        {},
    )
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name, weight in uncapped.items()
            if words_per_weight * weight > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                name: words_per_weight * weight for name, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    frequencies = {
        "Zeta": 1,
        "hot": 50,
        "b": 8,
        "é": 9,
        "😀": 12,
        "￿": 5,
        "": 3,
        None: 6,
    }
    sources = rng.choices(list(frequencies), frequencies.values(), k=500)
    generated_rows = [
        (doc_id, "w " * rng.randint(0, 80), source)
        for doc_id, source in enumerate(sources)
    ]
    return (
        generated_rows
        + [(*row, "odd") for row in edge_case_rows()]
        + [(900, None, "wordless")]
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(documents(spark, rows), WEIGHTS, block_words=BLOCK)


def test_source_usage_matches_capped_target(mix, rows):
    sizes = Counter()
    sampled_words = Counter()
    usage = mix.usage().collect()
    for _, text, source in set(rows):
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    assert sum(target == 3 * sizes[name] > 0 for name, target in targets.items()) >= 2
    assert to_multiset((row.doc_id, row.size) for row in usage) == to_multiset(
        (n, len(words(text))) for n, text, _ in set(rows)
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_schedule_interleaves_sources_evenly_in_fixed_size_blocks(mix):
    schedule = mix.schedule.drop("key").toPandas().fillna({"source": "null"})
    slots = schedule.groupby(["slot", "source"]).words.sum().reset_index()
    assert slots.slot.tolist() == list(range(len(slots)))
    for name, group in slots.groupby("source"):
        assert (group.words[:-1] == BLOCK).all()
        deviation = (slots.source == name).cumsum() - (slots.slot + 1) * len(
            group
        ) / len(slots)
        assert np.abs(deviation).max() < 4
        assert (
            schedule[schedule.source == name]
            .sort_values(["slot", "epoch"])
            .epoch.is_monotonic_increasing
        )
    for _, group in schedule.sort_values("slot").groupby(["doc_id", "epoch"]):
        assert (
            group.first_word.tolist() == (group.words.cumsum() - group.words).tolist()
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, rows):
    schedule = to_multiset(mix.schedule)
    with configured(spark, LARGE_INPUT_CONFIG | {"spark.sql.shuffle.partitions": "7"}):
        assert (
            to_multiset(
                plan_mix(
                    documents(spark, rows[::-1], 5), WEIGHTS, block_words=BLOCK
                ).schedule
            )
            == schedule
        )
    assert (
        to_multiset(
            plan_mix(
                documents(spark, rows), WEIGHTS, block_words=BLOCK, seed=1
            ).schedule
        )
        != schedule
    )


def test_whole_document_counts_match_rounded_usage(spark, mix, rows):
    docs = documents(spark, rows)
    mixed = mix.whole_documents(docs)
    expected_counts = {
        (row.doc_id,): int(row.taken / row.size + 0.5)
        for row in mix.usage().where("size > 0").collect()
    }
    assert mixed.columns == docs.columns and to_multiset(
        mixed.select("doc_id")
    ) == Counter(expected_counts)
    assert not any(
        node in physical_plan(mixed)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark,
        [
            (doc_id, "w " * 100, source)
            for doc_id, source in enumerate(["a", "b", "c", None])
        ],
    )
    weights = create_local_dataframe(
        spark, [("a", 0.9), ("b", 0.0), (None, 0.1)], "source string, weight double"
    )
    usage_df = plan_mix(docs, weights).usage().select("source", "taken")
    assert dict(usage_df.collect()) == {"a": 300, "b": 0, "c": 0, None: 100}


@pytest.mark.parametrize("empty", [[], [(1, None, "a")]])
def test_input_without_words_returns_empty_schedule(spark, empty):
    mix_plan = plan_mix(documents(spark, empty), WEIGHTS)
    assert mix_plan.schedule.collect() == []
    assert to_multiset(mix_plan.usage()) == to_multiset(
        (1, 0, 0, 0.0, 0, "a") for _ in empty
    )
