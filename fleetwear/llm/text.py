"""Word splitting, hashing and UDF helpers for Arrow batches of text.

A word is a run of characters other than ASCII whitespace. Null texts are treated as empty.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SLICE_BYTES = 2 * 2**20
_GOLDEN_RATIO_BITS = np.uint64(0x9E3779B97F4A7C15)


def slice_batch(
    texts: pa.Array, *other_columns: pa.Array, size: int = _SLICE_BYTES
) -> Iterator[tuple[pa.Array, ...]]:
    """Split a batch on row boundaries into slices of about ``size`` bytes of text to bound memory usage."""
    texts = pc.fill_null(texts, "")
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(end_offsets // size)) + 1), len(texts)]
    ):
        yield tuple(column[start:stop] for column in (texts, *other_columns))
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def make_text_udf(
    func: Callable[..., Mapping[str, Any]], schema: str, size: int = _SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column plus any additional columns and returns a struct.

    ``func`` receives one slice of these columns at a time and returns an array for each schema field.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def measure_batch(*columns):
        results = (func(*chunk) for chunk in slice_batch(*columns, size=size))
        return pa.concat_arrays(
            [
                pa.RecordBatch.from_pydict(chunk, arrow_schema).to_struct_array()
                for chunk in results
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return F.arrow_udf(measure_batch, return_type).asNondeterministic()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the index of the text each word came from."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch. ``codes`` index into ``distinct``, so each unique word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        words, text_indices = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by text, given one value per word occurrence."""
        return np.bincount(self.owner, values, len(self.counts))

    def total_of_distinct(self, values: pa.Array) -> np.ndarray:
        """Sum ``values`` over each text's word occurrences, given one value per distinct word."""
        return self.total(values.to_numpy(zero_copy_only=False)[self.codes])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def chain_hash(prefix_hash: np.ndarray, next_value: np.ndarray) -> np.ndarray:
    """Combine the hash of a sequence prefix with the next element. Both inputs are unsigned 64-bit."""
    mixed = prefix_hash * _GOLDEN_RATIO_BITS
    mixed ^= mixed >> np.uint64(32)
    mixed += next_value
    mixed *= _GOLDEN_RATIO_BITS
    mixed ^= mixed >> np.uint64(29)
    return mixed
