"""Tests that text operator results are independent of batch and slice boundaries."""

import random

import pyarrow as pa
import pytest

from fleetwear.llm.jobs import tokenizer_path
from fleetwear.llm.kneser_ney import fit_language_model, score_texts
from fleetwear.llm.line_runs import remove_repeated_runs
from fleetwear.llm.quality import fit_quality_model, score_quality
from fleetwear.llm.simhash import simhash_groups
from fleetwear.llm.tables import read_table
from fleetwear.llm.text import slice_batch
from fleetwear.llm.tokens import tokenize_and_split
from fleetwear.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import configured, get_data_dir


def label_docs(docs):
    return docs.selectExpr("doc_id", "int(text LIKE '%zork') AS label")


OPERATORS = {
    "quality": lambda docs: score_quality(
        docs, fit_quality_model(docs, label_docs(docs))
    ),
    "simhash": simhash_groups,
    "line_runs": remove_repeated_runs,
    "kneser_ney": lambda docs: score_texts(docs, fit_language_model(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, label_docs(docs))
    ),
    "tokens": lambda docs: tokenize_and_split(docs, tokenizer_path()),
}


def test_slice_batch_keeps_texts_intact_and_columns_aligned():
    slices = list(
        slice_batch(
            pa.array(["abc", None, "x" * 20, "de", "fghi"]), pa.array(range(5)), size=4
        )
    )
    assert [texts.to_pylist() for texts, _ in slices] == [
        ["abc", ""],
        ["x" * 20],
        ["de"],
        ["fghi"],
    ]
    assert [ids.to_pylist() for _, ids in slices] == [[0, 1], [2], [3], [4]]


@pytest.mark.parametrize("name", OPERATORS)
def test_multi_slice_batch_matches_single_row_batches(spark, name):
    rng = random.Random(1)
    texts = [generate_text(rng, 90) + " zork" * (i % 4 == 0) for i in range(60)]
    rows = [
        *enumerate(texts[:20]),
        (20, "fillerfiller " * 600_000),
        *enumerate(texts[15:], 21),
        *edge_case_rows(),
    ]
    results = []
    for batch_size in ("1", "1000"):
        with configured(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size}
        ):
            results.append(
                sorted(
                    map(
                        str,
                        OPERATORS[name](documents(spark, rows, partitions=1)).collect(),
                    )
                )
            )
    assert results[0] == results[1]


def test_single_file_is_partitioned_to_default_parallelism(spark):
    partition_ids_df = (
        read_table(spark, get_data_dir("sf0.1"), "documents")
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism
