"""Test the jobs and the pipeline on full input tables against the other tests' reference implementations."""

import hashlib
import random
import zlib
from base64 import b32encode
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from fleetwear.llm import jobs
from fleetwear.llm.__main__ import main
from fleetwear.llm.tables import SCHEMAS
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)
from tests.llm.test_kneser_ney import ReferenceModel
from tests.llm.test_line_runs import remove_repeated_line_runs
from tests.llm.test_mixing import reference_targets
from tests.llm.test_packing import reference_pieces, validate_and_group_sequences
from tests.llm.test_personal_data import PII_PATTERNS, reference_spans
from tests.llm.test_projections import reference_groups
from tests.llm.test_quality import plain_counts
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support import get_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_data_dir("sf0.001")


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}", columns=list(columns))
            .sort_by(columns[0])
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(table(data_dir, "documents.parquet", "doc_id", "text"))


def test_quality_verdicts(spark, data_dir, texts):
    actual = jobs.quality_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in actual} == {
        doc_id: plain_counts(text) for doc_id, text in texts.items()
    }
    labels = dict(table(data_dir, "labels.parquet", "doc_id", "quality"))
    assert all(
        row.kept == (labels[row.doc_id] and not row.base_failed)
        for row in actual
        if row.doc_id in labels
    )


def test_personal_data_spans(spark, data_dir, texts):
    actual = jobs.personal_data_spans(spark, data_dir).collect()
    assert len(actual) == len(texts)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)


def test_simhash_duplicates(spark, data_dir, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", min_id, n == min_id)
        for n, min_id in reference_components(fingerprints).items()
    ]
    assert to_multiset(jobs.simhash_duplicates(spark, data_dir)) == to_multiset(
        expected
    )


def test_embedding_duplicates(spark, data_dir):
    _, vectors, labels = map(
        np.array,
        zip(*table(data_dir, "embeddings.parquet", "vec_id", "embedding", "label")),
    )
    assert to_multiset(jobs.embedding_duplicates(spark, data_dir)) == to_multiset(
        reference_groups(vectors, labels)
    )


def test_deduplicated_lines(spark, data_dir, texts):
    actual_df = jobs.deduplicated_lines(spark, data_dir).select("doc_id", "text")
    assert to_multiset(actual_df) == to_multiset(
        zip(texts, remove_repeated_line_runs(list(texts.values())))
    )


def test_source_mix(spark, data_dir, texts):
    actual = jobs.source_mix(spark, data_dir).toPandas()
    assert dict(zip(actual.doc_id, actual["size"])) == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    source_totals = actual.groupby("source").sum()
    assert source_totals.taken.to_dict() == pytest.approx(
        reference_targets(source_totals["size"].to_dict()), abs=0.5
    )


def test_language_model_scores(spark, data_dir, texts):
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in texts}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3
    )
    actual = jobs.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == held_out
    assert {row.train_tokens for row in actual} == {reference.tokens.total()}
    for row in actual:
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.figures(texts[row.doc_id])
        )


def test_archived_pages(spark, tmp_path):
    html = {3: "é", 1: None, 2: "é", 4: ""}
    pages = create_local_dataframe(
        spark,
        [(page_id, None, text) for page_id, text in html.items()],
        SCHEMAS["pages"],
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    empty_digest, accent_digest = (
        b32encode(hashlib.sha1(text.encode()).digest()).decode() for text in ("", "é")
    )
    assert sorted(jobs.archived_pages(spark, str(tmp_path)).collect()) == [
        (1, 0, empty_digest, "response", None),
        (2, 2, accent_digest, "response", None),
        (3, 2, accent_digest, "revisit", 2),
        (4, 0, empty_digest, "revisit", 1),
    ]


def test_toxicity_scores_on_held_out_documents(spark):
    labels = dict(table(get_data_dir("sf0.1"), "labels.parquet", "doc_id", "toxic"))
    actual = jobs.toxicity_scores(spark, get_data_dir("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert (
        confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.9
        and confusion[0, 1] / confusion[0, 0] < 0.01
    )


def test_packed_sequences(spark, data_dir, texts):
    actual = jobs.packed_sequences(spark, data_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(list(texts.items()))
    ]
    assert to_multiset(row[:5] for row in actual) == to_multiset(expected)
    sequences = validate_and_group_sequences(
        (row.sequence_id, row.offset, row.length) for row in actual
    )
    assert len(sequences) <= sum(row.length for row in actual) / 2048 + 2


def test_each_pipeline_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()
    filtered, line_deduped, doc_deduped, mixed = (
        table(f"{tmp_path}/corpus", name, *corpus_pipeline.COLUMNS)
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    accepted_ids = {
        row.doc_id
        for row in jobs.quality_verdicts(spark, data_dir).where("kept").collect()
    }
    assert filtered == [
        row
        for row in table(data_dir, "documents.parquet", *corpus_pipeline.COLUMNS)
        if row[0] in accepted_ids
    ]

    cleaned_texts = remove_repeated_line_runs([row[1] for row in filtered])
    assert (
        line_deduped
        == [
            (row[0], text, *row[2:4], len(text))
            for row, text in zip(filtered, cleaned_texts)
        ]
        != filtered
    )

    components = reference_components(
        {row[0]: reference_fingerprint(row[1]) for row in line_deduped}
    )
    assert (
        doc_deduped
        == [row for row in line_deduped if components[row[0]] == row[0]]
        != line_deduped
    )

    words_before, words_after = (
        Counter(row[3] for row in rows for _ in words(row[1]))
        for rows in (doc_deduped, mixed)
    )
    for source, target in reference_targets(words_before).items():
        assert (
            abs(words_after[source] - target)
            <= 1
            + max(len(words(row[1])) for row in doc_deduped if row[3] == source) / 2
        )
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) <= 3

    assert to_multiset(row[:5] for row in packed) == to_multiset(
        reference_pieces([row[:2] for row in mixed])
    )


def test_pipeline_resumes_after_last_completed_stage_of_failed_run(
    spark, data_dir, tmp_path, monkeypatch
):
    def run_pipeline(
        first_filter: str, second_filter: str, resume: bool = False
    ) -> set[int]:
        stages = [
            (name, lambda _, docs, __, expr=expr: docs.where(expr))
            for name, expr in zip("ab", (first_filter, second_filter))
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return {
            row.doc_id
            for row in corpus_pipeline.run(
                spark, data_dir, str(tmp_path), resume=resume
            ).collect()
        }

    assert run_pipeline("false", "true") == set()
    with pytest.raises(AnalysisException):
        run_pipeline("doc_id IN (1, 2, 3)", "no_such_column")
    assert run_pipeline("no_such_column", "doc_id > 1", resume=True) == {2, 3}


@pytest.mark.parametrize(("number", "rows_out"), list(enumerate([2, 15, 8, 8, 27])))
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, number, rows_out):
    _, stage = corpus_pipeline.STAGES[number]
    result = stage(
        spark,
        documents(
            spark, edge_case_rows() + [(-1, generate_text(random.Random(1), 50))] * 2
        ),
        data_dir,
    )
    assert len(result.collect()) == rows_out
    assert number == 4 or tuple(result.columns) == corpus_pipeline.COLUMNS
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_cli_lists_and_runs_jobs(spark, data_dir, texts, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 10
    main(
        [
            "run",
            "quality_verdicts",
            "--data-dir",
            data_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert table(f"{tmp_path}/results", "quality_verdicts", "doc_id") == [
        (doc_id,) for doc_id in texts
    ]
