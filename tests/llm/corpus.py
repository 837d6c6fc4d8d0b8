"""Small synthetic text corpora for the tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwear.llm.tables import SCHEMAS
from fleetwear.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE école İstanbul a b c d e\x1cf g\x85h \x00 😀 é",
    "x" * 100_000,
    "the same line\n" * 400,
    "\nleading and trailing breaks\r\n\n",
]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key score kept size count n_words fingerprint component_id spans passages removed_runs offset sequence_id "
    "node parent origin weight payload digest _key _found _fields _scan _epochs"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words((text or "").translate(_ASCII_LOWER))


def generate_text(rng: random.Random, length: int, vocab_size: int = 3000) -> str:
    """Generate ``length`` words with a skewed frequency distribution, split into sentences and lines."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(length))
    tokens = (
        "".join("badefigolu"[int(digit)] + "n" for digit in str(rank)) for rank in ranks
    )
    return "".join(
        token + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for token in tokens
    ).strip()


def edge_case_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows for the edge case texts, plus two duplicates and two rows with null ids."""
    rows = list(enumerate(EDGE_CASE_TEXTS, first_id))
    return [*rows, rows[0], rows[4], (None, "a text without an id"), (None, None)]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(id, text[, source])`` rows, with extra columns to test name collisions."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, None) for row in rows
    ]
    return with_conflicting_columns(
        create_local_dataframe(spark, padded_rows, SCHEMAS["documents"]).coalesce(
            partitions
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def create_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, label int")


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}
