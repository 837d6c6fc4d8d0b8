"""Deduplicate runs of lines by winnowing over line hashes.

A window is a minimal sequence of lines that qualifies as a run. Only the line with the minimum hash in
each window is kept as a fingerprint (Schleimer, Wilkerson and Aiken, 2003), so identical runs select the
same fingerprints. Each occurrence of a fingerprint is joined to the earliest one, and the match is extended
in both directions. Fingerprints are less than a window apart, so these short extensions cover whole runs
and each occurrence only needs the hashes of its neighbouring lines.

A common line may first occur in a different context. Windows left unmatched by the extension are
therefore matched against each other, which finds every duplicate without a pairwise comparison.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetwear.llm.frames import join_results, row_key, with_struct_fields
from fleetwear.llm.text import make_text_udf
from fleetwear.session import checkpoint

_RUNS_SCHEMA = "array<struct<first_line: int, last_line: int>>"
_FINGERPRINTS_SCHEMA = """fingerprints array<struct<
    fingerprint: long, line: int, before: array<long>, after: array<long>,
    windows: array<struct<back: int, ahead: int, first_line: int, last_line: int>>>>"""


def remove_repeated_runs(
    docs: DataFrame, *, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from ``text`` every run of lines that duplicates one starting earlier in the corpus.

    A run must have at least ``min_lines`` lines or ``min_words`` words. Lines are split on line feeds and
    stripped of surrounding whitespace for comparison. Blank lines neither count towards a run nor break it.
    Occurrences are ordered by ``doc_id`` and then by line, so the first occurrence of any line is always kept.

    Every row is returned, with ``n_lines``, ``n_removed_lines`` and ``removed_runs`` (zero-based first and
    last line) replacing any columns with these names. A fully duplicated text becomes empty;
    null and empty texts are unchanged, and long texts are not truncated. Null ids sort last.
    Duplicate rows are not deduplicated against each other, and different texts with the same id are
    ordered by hash. Empty input produces empty output.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, list]:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {
            "fingerprints": [
                select_fingerprints(text, min_lines, min_words) for text in encoded
            ]
        }

    key = row_key("doc_id", "text")
    fingerprints_df = docs.select(
        key.alias("key"),
        make_text_udf(compute_fingerprints, _FINGERPRINTS_SCHEMA)("text").alias(
            "chosen"
        ),
    )
    positions_df = checkpoint(
        fingerprints_df.select("key", F.inline("chosen.fingerprints"))
    )
    duplicates_df = (
        _repeated_windows(positions_df)
        .groupBy("key")
        .agg(F.collect_set("lines").alias("windows"))
    )
    annotated_df = join_results(
        docs,
        key,
        duplicates_df,
        lambda result: {"removed_runs": F.sort_array(result["windows"])},
    )
    remove_runs_udf = make_text_udf(
        _remove_repeated_runs,
        f"text string, n_lines long, n_removed_lines long, removed_runs {_RUNS_SCHEMA}",
    )
    return with_struct_fields(
        annotated_df, remove_runs_udf("text", F.isnull("text"), "removed_runs")
    )


def select_fingerprints(text: bytes, min_lines: int, min_words: int) -> list[tuple]:
    """Return the lines with the minimum hash in a window, each with its neighbours' hashes and its windows."""
    lines = [
        (line_number, line)
        for line_number, line in enumerate(map(bytes.strip, text.split(b"\n")))
        if line
    ]
    hashes = [xxh3_64_intdigest(line) - 2**63 for _, line in lines]
    word_counts = [len(line.split(None, min_words)) for _, line in lines]
    windows_by_index = defaultdict(list)
    for first, last in set(_minimal_windows(word_counts, min_lines, min_words)):
        min_index = min(range(last, first - 1, -1), key=hashes.__getitem__)
        windows_by_index[min_index].append(
            (min_index - first, last - min_index, lines[first][0], lines[last][0])
        )
    fingerprints = []
    for index, windows in windows_by_index.items():
        num_before = max(window[0] for window in windows)
        num_after = max(window[1] for window in windows)
        before = hashes[index - num_before : index][::-1]
        after = hashes[index + 1 : index + 1 + num_after]
        fingerprints.append((hashes[index], lines[index][0], before, after, windows))
    return fingerprints


def _minimal_windows(
    word_counts: Sequence[int], min_lines: int, min_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest run starting at each line and the shortest ending there. Together they cover every run."""
    for start in range(len(word_counts)):
        for scan_range in (range(start, len(word_counts)), range(start, -1, -1)):
            total_words = 0
            for length, end in enumerate(scan_range, 1):
                total_words += word_counts[end]
                if length == min_lines or total_words >= min_words:
                    yield (start, end) if start < end else (end, start)
                    break


def _repeated_windows(positions_df: DataFrame) -> DataFrame:
    """Return the ``key`` and ``lines`` of every window that duplicates an earlier one."""
    extended_df = _later_occurrences(positions_df, "before", "after").withColumns(
        {"same_back": _common_length("before"), "same_ahead": _common_length("after")}
    )
    windows_df = checkpoint(
        extended_df.select("*", F.inline("windows")).selectExpr(
            "key",
            "line",
            "struct(first_line, last_line) AS lines",
            "back <= same_back AND ahead <= same_ahead AS matched",
            "xxhash64(fingerprint, back, slice(before, 1, back), slice(after, 1, ahead)) AS fingerprint",
        )
    )
    second_pass_df = _later_occurrences(windows_df.filter("NOT matched"))
    return (
        windows_df.filter("matched")
        .select("key", "lines")
        .unionByName(second_pass_df.select("key", "lines"))
    )


def _later_occurrences(positions_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each fingerprint's occurrences after the first, with the first one's columns in ``earliest``."""
    earliest_df = positions_df.groupBy("fingerprint").agg(
        F.min(F.struct("key", "line", *extra_columns)).alias("earliest"),
        F.count("*").alias("occurrences"),
    )
    # Checkpointing gives this side its own shuffle, so Spark can split join partitions skewed by very common lines.
    repeated_df = checkpoint(earliest_df.filter("occurrences > 1").drop("occurrences"))
    return positions_df.join(repeated_df, "fingerprint").filter(
        "key != earliest.key OR line != earliest.line"
    )


def _common_length(context_column: str) -> Column:
    """Count the consecutive lines on one side of an occurrence that match the earliest occurrence."""
    matches = F.zip_with(
        context_column,
        f"earliest.{context_column}",
        lambda left, right: left.eqNullSafe(right),
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _remove_repeated_runs(
    texts: pa.Array, missing: pa.Array, windows: pa.Array
) -> dict[str, list]:
    result = {"text": [], "n_lines": [], "n_removed_lines": [], "removed_runs": []}
    for text, is_null, repeated_windows in zip(
        texts.to_pylist(), missing.to_pylist(), windows.to_pylist()
    ):
        lines = text.encode().split(b"\n") if text else []
        runs = _merge_windows(repeated_windows or [], lines)
        starts, stops = [0, *(last + 1 for _, last in runs)], [
            *(first for first, _ in runs),
            len(lines),
        ]
        remaining_lines = [
            line for start, stop in zip(starts, stops) for line in lines[start:stop]
        ]
        result["text"].append(None if is_null else b"\n".join(remaining_lines))
        result["n_lines"].append(len(lines))
        result["n_removed_lines"].append(len(lines) - len(remaining_lines))
        result["removed_runs"].append(runs)
    return result


def _merge_windows(
    windows: Sequence[dict[str, int]], lines: Sequence[bytes]
) -> list[tuple[int, int]]:
    """Merge sorted windows into runs if they overlap or are separated only by blank lines."""
    runs = []
    for window in windows:
        if runs and not any(
            map(bytes.strip, lines[runs[-1][1] + 1 : window["first_line"]])
        ):
            runs[-1] = runs[-1][0], max(runs[-1][1], window["last_line"])
        else:
            runs.append((window["first_line"], window["last_line"]))
    return runs
