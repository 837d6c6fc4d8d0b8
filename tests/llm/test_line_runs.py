"""Test winnowing-based deduplication against a brute-force search of all line runs."""

import random
from itertools import pairwise

import pytest

from fleetwear.llm.line_runs import remove_repeated_runs, select_fingerprints
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    words,
)


def remove_repeated_line_runs(
    texts: list[str], min_lines: int = 3, min_words: int = 50
) -> list[str]:
    seen, result = set(), []
    for text in texts:
        lines, drop_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        for start, first in enumerate(nonblank_indices):
            run, word_count = (), 0
            for last in nonblank_indices[start:]:
                run = (*run, lines[last].strip(" \t\r\x0b\x0c"))
                word_count = word_count + len(words(lines[last]))
                if run in seen and (len(run) >= min_lines or word_count >= min_words):
                    drop_indices.update(range(first, last + 1))
                seen.add(run)
        drop_indices.update(
            i
            for gap in pairwise(nonblank_indices)
            if drop_indices.issuperset(gap)
            for i in range(*gap)
        )
        result.append(
            "\n".join(line for i, line in enumerate(lines) if i not in drop_indices)
        )
    return result


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 9), (1, 50)])
def test_removes_exactly_the_repeated_runs_among_frequent_lines(
    spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_weights = {
        "": 3,
        " ": 1,
        "a": 4,
        " a\r": 1,
        "b": 4,
        "c": 4,
        "e e": 4,
        "f f f": 3,
        "g " * 6: 1,
        "h " * 60: 0.2,
    }
    texts = [
        "\n".join(
            rng.choices(list(line_weights), line_weights.values(), k=rng.randint(0, 14))
        )
        for _ in range(150)
    ]
    cleaned = remove_repeated_runs(
        documents(spark, enumerate(texts)), min_lines=min_lines, min_words=min_words
    )
    assert to_multiset(cleaned.select("doc_id", "text")) == to_multiset(
        enumerate(remove_repeated_line_runs(texts, min_lines, min_words))
    )


def test_duplicate_passage_is_kept_only_in_first_document(spark, as_if_large):
    passage = generate_text(random.Random(1), 60).replace("\n", " ")
    rows = [
        (doc_id, f"Home\nown {doc_id}\n{passage}\nend {doc_id}")
        for doc_id in range(200, 0, -1)
    ]
    cleaned = remove_repeated_runs(documents(spark, rows)).orderBy("doc_id").collect()
    assert (cleaned[0].text, cleaned[0].removed_runs) == (rows[-1][1], [])
    for row in cleaned[1:]:
        assert row.text == f"Home\nown {row.doc_id}\nend {row.doc_id}"
        assert (row.n_lines, row.n_removed_lines, row.removed_runs, row.key) == (
            4,
            1,
            [(2, 2)],
            "theirs",
        )


def test_winnowing_selects_about_two_fingerprints_per_window():
    text = "\n".join(f"line {i}" for i in range(5000)).encode()
    assert len(select_fingerprints(text, 9, 50)) == pytest.approx(
        2 * 5000 / 10, rel=0.1
    )


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (None, "p\nq\nr"),
        (5, "p\nq\nr"),
        (5, "p\nq\nr"),
        (6, "p\nq\nr"),
    ]
    line = "the same line\n"
    expected = [
        (doc_id, line if text == line * 400 else text)
        for doc_id, text in edge_case_rows()
    ]
    expected += [(None, ""), (5, "p\nq\nr"), (5, "p\nq\nr"), (6, "")]
    assert to_multiset(
        remove_repeated_runs(documents(spark, rows)).select("doc_id", "text")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).collect() == []
