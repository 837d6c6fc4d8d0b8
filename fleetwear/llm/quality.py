"""Quality filtering with two heuristic rules and monotone boosted trees over text statistics.

The features use no word lists, so one model works for all whitespace-delimited languages.
Neither training nor scoring shuffles the text column.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetwear.llm.frames import sample_labelled_docs, with_struct_fields
from fleetwear.llm.monotone_trees import BoostingParams, FlatTrees, fit_trees
from fleetwear.llm.text import WORD_PATTERN, Words, chain_hash, make_text_udf

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Model features and their constraints on the score: -1 non-increasing, 1 non-decreasing, 0 unconstrained.
MONOTONE_CONSTRAINTS = {
    "n_words": 1,
    "mean_word_length": 0,
    "words_per_line": 0,
    "short_word_share": 0,
    "sentence_end_share": 0,
    "distinct_word_share": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "stutter_share": -1,
    "upper_word_share": -1,
    "letterless_word_share": -1,
}


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: BoostingParams = BoostingParams(),
) -> FlatTrees:
    """Train a quality classifier on ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Training uses the text statistics of at most ``max_training_rows`` labelled documents, deduplicated
    by id. Features missing from ``monotone_constraints`` are unconstrained. Null and conflicting
    labels are ignored; a model trained without labels accepts every document.
    """
    features_udf = make_text_udf(
        text_statistics, ", ".join(f"{name} double" for name in MONOTONE_CONSTRAINTS)
    )
    features_df = with_struct_fields(
        sample_labelled_docs(docs, labels, max_training_rows), features_udf("text")
    ).drop("text")
    examples = (
        features_df.groupBy("doc_id")
        .max("label", *MONOTONE_CONSTRAINTS)
        .toDF("doc_id", "label", *MONOTONE_CONSTRAINTS)
    )
    table = examples.toArrow().sort_by("doc_id")
    constraints = [monotone_constraints.get(name, 0) for name in MONOTONE_CONSTRAINTS]
    return fit_trees(
        feature_matrix(table), table["label"].to_numpy(), constraints, boosting
    )


def score_quality(
    docs: DataFrame, model: FlatTrees, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the model's ``quality_score`` to each row.

    A text fails the base rules if it has fewer than 20 words, or if more than 30% of its words are in
    repeated 8-grams. It is kept if it passes both rules and scores at least ``threshold``.

    Null or empty texts get zero counts and fail. Only ``text`` is read, without truncation, so null
    ids and duplicate rows pass through and identical texts get identical results. Existing columns
    with the same names are overwritten. Empty input returns an empty DataFrame.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        stats = text_statistics(texts)
        score = model.probability(feature_matrix(stats))
        word_counts = stats["n_words"]
        failed = (word_counts < MIN_WORDS) | (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * word_counts
        )
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (score >= threshold),
            "quality_score": score,
        }

    counts_ddl = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    score_udf = make_text_udf(
        score_batch,
        f"{counts_ddl}, base_failed boolean, kept boolean, quality_score double",
    )
    return with_struct_fields(docs, score_udf("text"))


def feature_matrix(statistics: Mapping[str, np.ndarray] | pa.Table) -> np.ndarray:
    """Build the feature matrix, with one column per entry in ``MONOTONE_CONSTRAINTS``."""
    return np.column_stack(
        [
            np.asarray(statistics[name], dtype=np.float64)
            for name in MONOTONE_CONSTRAINTS
        ]
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts and model features for each text."""
    words = Words.of(texts)
    vocabulary = words.distinct
    safe_word_counts = np.maximum(words.counts, 1)
    word_chars = words.total_of_distinct(pc.utf8_length(vocabulary)).astype(np.int64)
    n_symbols = words.total_of_distinct(
        pc.count_substring_regex(vocabulary, f"[{SYMBOLS}]")
    ).astype(np.int64)
    n_repeat_words = words.total(_in_repeated_window(words)).astype(np.int64)
    n_lines, n_distinct_lines = _count_lines(texts)
    repeats_previous_word = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owner, prepend=-1) == 0
    )

    def word_share(matches: pa.Array) -> np.ndarray:
        return words.total_of_distinct(matches) / safe_word_counts

    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
        "mean_word_length": word_chars / safe_word_counts,
        "words_per_line": words.counts / np.maximum(n_lines, 1),
        "short_word_share": word_share(pc.less_equal(pc.utf8_length(vocabulary), 3)),
        "sentence_end_share": word_share(pc.ends_with(vocabulary, ".")),
        "distinct_word_share": _count_distinct(words.codes, words.owner, len(texts))
        / safe_word_counts,
        "symbol_share": n_symbols / np.maximum(word_chars, 1),
        "dup_line_share": (n_lines - n_distinct_lines) / np.maximum(n_lines, 1),
        "repeat_word_share": n_repeat_words / safe_word_counts,
        "stutter_share": words.total(repeats_previous_word) / safe_word_counts,
        "upper_word_share": word_share(pc.utf8_is_upper(vocabulary)),
        "letterless_word_share": word_share(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
    }


def _count_distinct(
    codes: np.ndarray, text_indices: np.ndarray, texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices.astype(np.int64) << 32 | codes)
    return np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=texts)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    return np.bincount(text_indices, minlength=len(texts)), _count_distinct(
        codes, text_indices, len(texts)
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    codes = words.codes.astype(np.uint64)
    n_windows = max(len(words.codes) - REPEAT_WINDOW + 1, 0)
    hashes = words.owner[:n_windows].astype(np.uint64) + np.uint64(1)
    for offset in range(REPEAT_WINDOW):
        hashes = chain_hash(hashes, codes[offset : offset + n_windows])
    starts = np.flatnonzero(words.owner[:n_windows] == words.owner[REPEAT_WINDOW - 1 :])
    sorted_hashes = np.sort(hashes[starts])
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    starts = starts[
        pc.is_in(hashes[starts], duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    covered = np.zeros(len(codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
