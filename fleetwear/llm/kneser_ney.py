"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Tokens are the ASCII-lowercased words of a text, followed by one end marker. N-grams are keyed by a
64-bit hash. Each order is stored as one :mod:`fleetwear.llm.hash_tables` table, which tasks memory-map.

Lower orders need continuation counts (distinct n-grams) rather than raw counts. Orders are therefore counted
from highest to lowest, with one pass over the texts each: an occurrence of an n-gram with count ``c`` in the
higher-order table adds ``1 / c`` to its prefix and its suffix. As a result, only hashes are shuffled, never words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwear.llm.files import new_directory_uri
from fleetwear.llm.frames import with_struct_fields
from fleetwear.llm.hash_tables import Entries, HashTable, build_hash_table
from fleetwear.llm.text import (
    Words,
    chain_hash,
    hash_strings,
    make_text_udf,
    slice_batch,
)
from fleetwear.session import get_shuffle_partitions

# Column indices of an n-gram's counts: its raw count; its adjusted count (distinct preceding tokens); and,
# for the n-gram as a context, the total count of its continuations and how many have a count of 1, 2 and 3+.
# The highest order stores only the raw count, which also serves as its adjusted count.
OCCURRENCES, ADJUSTED, TOTAL, ONCE, TWICE, MORE = range(6)

# Words never contain spaces, so they cannot be mistaken for these markers.
_START, _END = hash_strings(pa.array(["start of text", "end of text"]))
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_COUNTING_SLICE_BYTES = 6 * 2**20
_TEXT_BYTES_PER_SHARD = 64 * 2**20
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramOrder:
    """The count table for one n-gram order, with the discounts for counts of 0, 1, 2 and 3+."""

    table: HashTable
    discounts: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram orders from 1 up and the empty-context counts. Lightweight, as the tables stay on disk."""

    orders: tuple[NgramOrder, ...]
    empty_context: np.ndarray

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.empty_context[OCCURRENCES])

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return int(self.empty_context[ADJUSTED])

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the columns that :func:`score_texts` adds."""
        tokens = _Tokens(texts)
        probs = np.full(len(tokens.hashes), 1 / (self.vocabulary + 1))
        context = self.empty_context[None, :]
        for length, order in enumerate(self.orders, 1):
            counts = order.table.look_up(tokens.ngrams(length))
            if length == 1:
                unigram_counts = counts[:, OCCURRENCES].copy()
            # A token's context is the (n-1)-gram that ends at the previous position.
            total = np.roll(context[:, TOTAL], 1)
            backoff_mass = np.roll(context[:, ONCE:] @ order.discounts[1:], 1)
            adjusted = _adjusted_counts(counts)
            discounted = (
                adjusted - order.discounts[np.minimum(adjusted, 3).astype(np.intp)]
            )
            np.divide(
                discounted + backoff_mass * probs, total, out=probs, where=total > 0
            )
            context = counts
        score = tokens.total(np.log10(probs))
        return {
            "n_tokens": tokens.counts,
            "n_known": tokens.total(unigram_counts > 0).astype(np.int64),
            "unigram_score": tokens.total(
                np.log10((unigram_counts + 1) / (self.tokens + self.vocabulary + 1))
            ),
            "score": score,
            "perplexity": 10 ** (-score / tokens.counts),
        }


def fit_language_model(
    docs: DataFrame,
    *,
    order: int = 3,
    shards: int | None = None,
    output_dir: str | None = None
) -> LanguageModel:
    """Fit the model by counting all n-grams in ``text`` up to the given ``order``.

    Tables are written to a new directory under ``output_dir``, which defaults to the cluster's shared directory.
    Workers memory-map them in place on a mounted filesystem; from a remote store, Spark copies them to each
    executor. Each table has ``shards`` files, and one shard's entries must fit in a task's memory. The default
    is one shard per 64 MiB of text, and at least one per shuffle partition.

    A null or empty text contributes an end marker. Duplicate rows are counted each time, and only ``text``
    is read. A model fitted on empty input treats every token as out-of-vocabulary, with probability 1.
    """
    storage_options = {
        "ranges": shards or _estimate_num_shards(docs),
        "folder": new_directory_uri(docs.sparkSession, "ngrams", output_dir),
    }
    orders, table = [], None
    for length in range(order, 0, -1):
        extract_entries = partial(_ngram_entries, length=length, above=table)
        width = MORE + 1 if table else 1
        table, summary = build_hash_table(
            docs.select("text"),
            extract_entries,
            _summarise_counts,
            width=width,
            **storage_options
        )
        occurrences, total, num_distinct, *count_of_counts = summary.tolist()
        orders.append(NgramOrder(table, discounts(*count_of_counts)))
    once, twice = count_of_counts[:2]
    empty_context = np.array(
        [occurrences, num_distinct, total, once, twice, num_distinct - once - twice],
        float,
    )
    return LanguageModel(tuple(reversed(orders)), empty_context)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's log10 probability ``score`` and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``unigram_score``, a unigram baseline
    with add-one smoothing. All out-of-vocabulary words share one vocabulary entry.

    Only ``text`` is read, without truncation, so null ids and duplicate rows pass through and identical texts
    get the same score. A null or empty text is scored as just an end marker. The new columns replace any with
    the same names. Empty input produces empty output.
    """
    return with_struct_fields(docs, make_text_udf(model.score, _SCORES_SCHEMA)("text"))


def discounts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """Estimate the discounts from the counts of counts, falling back to fixed values if the data is too sparse."""
    count_of_counts = np.array([once, twice, thrice, four_times], float)
    if count_of_counts.all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * once
            / (once + 2 * twice)
            * count_of_counts[1:]
            / count_of_counts[:-1]
        )
        if (estimates > 0).all():
            return np.concatenate([[0], estimates])
    return np.array(_FALLBACK_DISCOUNTS)


class _Tokens:
    """Concatenated token hashes for a batch of texts, each prefixed with a start marker that is not predicted."""

    def __init__(self, texts: pa.Array):
        words = Words.of(pc.ascii_lower(texts))
        self.counts = words.counts + 1
        self.starts = np.cumsum(self.counts + 1) - self.counts - 1
        self.hashes = np.full(len(words.codes) + 2 * len(texts), _END)
        self.hashes[self.starts] = _START
        self.hashes[np.arange(len(words.codes)) + 2 * words.owner + 1] = hash_strings(
            words.distinct
        )[words.codes]

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position, left-padded with start markers."""
        hashes = self.hashes
        for _ in range(length - 1):
            hashes = chain_hash(np.roll(hashes, 1), self.hashes)
            hashes[self.starts] = _START
        return hashes

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position values for each text, excluding its start marker."""
        return np.add.reduceat(np.where(self.hashes == _START, 0, values), self.starts)


def _estimate_num_shards(docs: DataFrame) -> int:
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD),
        get_shuffle_partitions(docs.sparkSession),
    )


def _adjusted_counts(counts: np.ndarray) -> np.ndarray:
    return counts[:, min(ADJUSTED, counts.shape[1] - 1)]


def _ngram_entries(
    batch: pa.RecordBatch, length: int, above: HashTable | None
) -> Iterator[Entries]:
    """Yield the hash and count increments of the n-gram ending at each position in the texts."""
    for (texts,) in slice_batch(batch["text"], size=_COUNTING_SLICE_BYTES):
        tokens = _Tokens(texts)
        counts = np.zeros(
            (len(tokens.hashes), MORE + 1 if above else 1), np.float32, order="F"
        )
        counts[:, OCCURRENCES] = tokens.hashes != _START
        if above:
            higher_order_counts = above.look_up(tokens.ngrams(length + 1), ADJUSTED + 1)
            counts[:, ADJUSTED] = counts[:, OCCURRENCES] / np.maximum(
                higher_order_counts[:, OCCURRENCES], 1
            )
            weights = counts[1:, ADJUSTED]
            next_counts = _adjusted_counts(higher_order_counts)[1:]
            increments = {
                TOTAL: next_counts,
                ONCE: next_counts == 1,
                TWICE: next_counts == 2,
                MORE: next_counts > 2,
            }
            for column, values in increments.items():
                counts[:-1, column] = weights * values
        yield tokens.ngrams(length), counts


def _summarise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the raw and adjusted totals, the number of distinct n-grams, and the counts of counts for 1 to 4."""
    adjusted = _adjusted_counts(counts)
    count_of_counts = np.bincount(np.minimum(adjusted, 5), minlength=5)[1:5]
    return np.array(
        [
            counts[:, OCCURRENCES].sum(),
            adjusted.sum(),
            np.count_nonzero(adjusted),
            *count_of_counts,
        ]
    )
