"""Test tokenized pieces against direct tokenizer output, and packed sequences against their capacity limits."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetwear.llm import packing
from fleetwear.llm.jobs import tokenizer_path
from fleetwear.llm.packing import (
    BestFit,
    ShardPlan,
    Packer,
    Resources,
    plan_shards,
    pack_pieces,
)
from fleetwear.llm.tokens import CachingEncoder, tokenize_and_split
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"AJaz9.,!?'-< \n\x0b\x1c ̌́İΣß😀",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_pieces(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        pieces += [
            (doc_id, i, i * 2048, len(chunk), chunk.tobytes()) for i, chunk in chunks
        ]
    return pieces


def validate_and_group_sequences(
    placements, capacity: Resources = BestFit().capacity
) -> list[list[int]]:
    """Return the piece lengths per sequence, asserting that pieces are contiguous and within all capacity limits."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        pieces_by_sequence[sequence_id].append((offset, length))
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*pieces)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        assert np.less_equal(
            [sum(lengths), len(lengths), np.square(lengths).sum()], capacity
        ).all()
    return [[length for _, length in pieces] for pieces in pieces_by_sequence.values()]


def pack(lengths: list[int], fit: BestFit) -> list[list[int]]:
    packer = Packer(fit)
    return validate_and_group_sequences(
        [(*packer.place(length), length) for length in lengths], fit.capacity
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = CachingEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_token_ids_match()


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_piece_is_placed_in_best_fit_sequence_within_capacity(rule):
    lengths = [6, 5, 3, 1]
    assert pack(lengths, BestFit(Resources(10, 9, 100), rule=rule)) == [[6, 3, 1], [5]]
    assert pack(lengths, BestFit(Resources(10, 2, 100), rule=rule)) == [[6, 3], [5, 1]]
    assert pack(lengths, BestFit(Resources(10, 9, 40), rule=rule)) == [[6], [5, 3, 1]]


def test_residual_weights_determine_placement():
    lengths = [7, 4, 4, 1]
    capacity = Resources(10, 9, 100)
    assert pack(lengths, BestFit(capacity, Resources(1, 0, 0))) == [[7], [4, 4, 1]]
    assert pack(lengths, BestFit(capacity, Resources(0, 0, 1))) == [[7, 1], [4, 4]]


def test_open_sequence_limit_preserves_all_pieces(monkeypatch):
    monkeypatch.setattr(packing, "_MAX_OPEN_SEQUENCES", 3)
    lengths = list(range(2048, 0, -17))
    assert sorted(sum(pack(lengths, BestFit()), []), reverse=True) == lengths


@pytest.mark.parametrize("length", [0, 2049])
def test_rejects_empty_or_oversized_piece(length):
    with pytest.raises(ValueError, match="fits no sequence"):
        Packer(BestFit()).place(length)


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = (
        np.clip(np.random.default_rng(1).lognormal(6.3, 0.9, 3000), 1, 2048)
        .astype(int)
        .tolist()
    )
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, piece int, length long")
    )
    packed = pack_pieces(pieces, ShardPlan(3))
    assert to_multiset(packed) == to_multiset(
        pack_pieces(pieces.repartition(7), ShardPlan(3))
    )
    assert to_multiset(packed.select("doc_id", "piece", "length")) == to_multiset(rows)
    sequences = validate_and_group_sequences(
        packed.select("sequence_id", "offset", "length").collect()
    )
    assert len(sequences) <= 1.005 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize("hot_id", ["7", "NULL"])
def test_skewed_doc_id_is_split_across_tasks(spark, hot_id):
    doc_id_expr = f"if(id % 3 = 0, {hot_id}, id) AS doc_id"
    pieces = spark.range(0, 21_000, 1, 24).selectExpr(
        doc_id_expr, "0 AS piece", "512L AS length"
    )
    packed = (
        pack_pieces(pieces, plan_shards(pieces))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert to_multiset(row[:3] for row in packed) == to_multiset(pieces)
    assert (
        len(
            validate_and_group_sequences(
                (row.sequence_id, row.offset, row.length) for row in packed
            )
        )
        <= 21_000 / 4 + 6
    )
    assert (
        max(Counter(row.task for row in packed if row.doc_id in (7, None)).values())
        < 0.6 * 7000
    )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rows = edge_case_rows() + [(size, "a " * size) for size in (2046, 2047, 2048, 4095)]
    rows.append((1, generate_text(random.Random(1), 9000)))
    docs = documents(spark, rows)
    packed = pack_pieces(
        tokenize_and_split(docs, tokenizer_path()), plan_shards(docs)
    ).collect()
    assert to_multiset(row[:5] for row in packed) == to_multiset(reference_pieces(rows))
    assert validate_and_group_sequences(
        (row.sequence_id, row.offset, row.length) for row in packed
    )


def test_empty_input_returns_no_sequences(spark):
    docs = documents(spark, [])
    assert (
        pack_pieces(
            tokenize_and_split(docs, tokenizer_path()), plan_shards(docs)
        ).collect()
        == []
    )
