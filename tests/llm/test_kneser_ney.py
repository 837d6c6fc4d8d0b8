"""Test the hashed Kneser-Ney model against a dictionary-based implementation of the textbook formulas."""

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from fleetwear.llm import hash_tables, kneser_ney
from fleetwear.llm.files import local_path
from fleetwear.llm.kneser_ney import fit_language_model, score_texts
from tests.llm.corpus import documents, lower_words, edge_case_rows, generate_text

START, END, UNKNOWN = 0, 1, 2


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        self.tokens = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.total = defaultdict(int)
        self.spared = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.spared[ngram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            if (
                min(
                    discounts := [
                        1 - 2 * y * n[2] / n[1],
                        2 - 3 * y * n[3] / n[2],
                        3 - 4 * y * n[4] / n[3],
                    ]
                )
                > 0
            ):
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + lower_words(text) + [END]
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def chance(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        lower_order_prob = self.chance(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if ngram[:-1] not in self.total:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.spared[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def figures(self, text: str | None) -> tuple:
        ngrams = self.ngrams(text)
        smoothed_total = self.tokens.total() + len(self.tokens) + 1
        token_counts = [self.tokens[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return (
            len(ngrams),
            sum(map(bool, token_counts)),
            unigram_score,
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return edge_case_rows() + [
        (doc_id, generate_text(rng, rng.randint(1, 120), 400)) for doc_id in range(300)
    ]


def test_reference_probabilities_sum_to_one_in_any_context(rows):
    reference = ReferenceModel([text for _, text in rows], 3)
    assert reference.discounts[3] != [0, 0.5, 1, 1.5]
    for context in [
        (START, START),
        ("an", "an"),
        ("the", "same"),
        (UNKNOWN, "an"),
        (UNKNOWN, UNKNOWN),
    ]:
        assert sum(
            reference.chance((*context, token))
            for token in [*reference.tokens, UNKNOWN]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "shards"), [(1, 1), (2, 9), (3, 4), (5, 2)])
def test_training_and_held_out_scores_match_reference(spark, rows, order, shards):
    reference = ReferenceModel([text for _, text in rows[:250]], order)
    model = fit_language_model(documents(spark, rows[:250]), order=order, shards=shards)
    assert (model.tokens, model.vocabulary) == (
        reference.tokens.total(),
        len(reference.tokens),
    )
    scored = score_texts(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert (
            row.n_tokens,
            row.n_known,
            row.unigram_score,
            row.score,
        ) == pytest.approx(reference.figures(row.text))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_remote_tables_are_memory_mapped_from_spark_distributed_files(
    spark, rows, tmp_path
):
    docs = documents(spark, rows)
    model = fit_language_model(
        docs, order=1, shards=1, output_dir=str(tmp_path / "with space")
    )
    (unigrams,) = model.orders
    shard = unigrams.table.shards[0]
    spark.sparkContext.addFile(local_path(shard.address))
    remote_table = replace(
        unigrams.table,
        shards={
            0: shard._replace(address=shard.address.replace("file:", "hdfs://node"))
        },
    )
    remote_model = replace(model, orders=(replace(unigrams, table=remote_table),))
    assert (
        score_texts(docs, remote_model).collect() == score_texts(docs, model).collect()
    )


def test_shard_count_scales_with_input_to_bound_shard_size(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_TEXT_BYTES_PER_SHARD", 1000)
    docs = documents(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(2000)])
    shards = fit_language_model(docs, order=1).orders[0].table.shards.values()
    assert len(shards) == 20 and max(shard.entries for shard in shards) < 150


def test_entries_are_merged_incrementally(monkeypatch):
    monkeypatch.setattr(hash_tables, "_ENTRIES_BETWEEN_MERGES", 3)
    hashes, sums = hash_tables._merge_entries(
        (np.uint64([0, i, 2**64 - 1]), np.ones((3, 1))) for i in range(1, 9)
    )
    assert dict(zip(hashes.tolist(), sums[:, 0])) == dict.fromkeys(range(1, 9), 1) | {
        0: 8,
        2**64 - 1: 8,
    }


def test_model_fitted_on_empty_input_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score, row.score) == (3, 0, 0.0, 0.0)
