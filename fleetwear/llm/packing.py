"""Best-fit vector bin packing of document pieces into training sequences.

A sequence has three capacities: tokens, documents, and intra-document attention cost, which is the
sum of the squared document lengths. Pieces are placed in decreasing order of length, each in the
best-fitting sequence that has enough capacity in every dimension (Panigrahy et al., 2011).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetwear.session import get_shuffle_partitions

_DOCUMENTS_PER_SHARD = 4096
_BUCKETS_PER_TASK = 4
_MAX_OPEN_SEQUENCES = 8192


class Resources(NamedTuple):
    """One value for each resource dimension of a sequence."""

    tokens: float
    documents: float
    attention: float


@dataclass(frozen=True)
class BestFit:
    """Sequence capacities and the heuristic for choosing among the sequences that can hold a piece.

    With all resources normalized by capacity, ``residual_norm`` minimizes the weighted norm of the
    remaining capacity, and ``dot_product`` maximizes the weighted dot product of the piece's demand
    and the capacity already used.
    """

    capacity: Resources = Resources(2048, 256, 2048**2)
    weights: Resources = Resources(1.0, 0.001, 0.001)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self):
        if self.rule not in ("residual_norm", "dot_product"):
            raise ValueError(f"There is no rule {self.rule!r}.")


class Packer:
    """Tracks the open sequences of one shard. At the limit, the fullest is closed before another is opened."""

    def __init__(self, strategy: BestFit):
        self._fit = strategy
        self._capacity = np.array(strategy.capacity, float)[:, None]
        self._weights = np.array(strategy.weights) / np.square(self._capacity[:, 0])
        self._residual = np.empty((len(strategy.capacity), _MAX_OPEN_SEQUENCES))
        self._numbers = np.empty(_MAX_OPEN_SEQUENCES, np.int64)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence number and the piece's offset."""
        demand = np.array([[length], [1], [length**2]], float)
        if length < 1 or (demand > self._capacity).any():
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._fit.capacity}."
            )
        if length == self._fit.capacity.tokens:
            return self._next_number(), 0
        remaining = self._residual[:, : self._open] - demand
        candidates = np.flatnonzero(remaining.min(axis=0) >= 0)
        slot = (
            candidates[self._cost(remaining[:, candidates], demand).argmin()]
            if len(candidates)
            else self._open_sequence()
        )
        offset = self._fit.capacity.tokens - self._residual[0, slot]
        self._residual[:, slot] -= demand[:, 0]
        return int(self._numbers[slot]), int(offset)

    def _cost(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        return self._weights @ (
            remaining * (remaining if self._fit.rule == "residual_norm" else demand)
        )

    def _open_sequence(self) -> int:
        if self._open < _MAX_OPEN_SEQUENCES:
            slot, self._open = self._open, self._open + 1
        else:
            slot = self._residual[0].argmin()
        self._residual[:, slot], self._numbers[slot] = (
            self._capacity[:, 0],
            self._next_number(),
        )
        return slot

    def _next_number(self) -> int:
        self._started += 1
        return self._started - 1


@dataclass(frozen=True)
class ShardPlan:
    """Assigns pieces to ``count`` shards. Ids are hashed into ``buckets``; ``crowded`` lists the skewed ones."""

    count: int
    buckets: int = 1
    crowded: tuple[int, ...] = ()

    def number(self) -> Column:
        """Return a piece's shard number. Duplicates share a shard, but skewed buckets are salted by partition id."""
        salt = (
            [
                F.when(
                    _hash_bucket(self.buckets).isin(*self.crowded),
                    F.spark_partition_id(),
                )
            ]
            if self.crowded
            else []
        )
        return F.pmod(F.xxhash64("doc_id", "piece", "length", *salt), F.lit(self.count))


def plan_shards(docs: DataFrame) -> ShardPlan:
    """Plan shards for tight, fast packing, sized by document count since each has at most one short piece.

    A bucket is skewed if a duplicate or null id makes it much larger than average.
    """
    num_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    bucket_sizes = dict(docs.groupBy(_hash_bucket(num_buckets)).count().collect())
    num_rows = sum(bucket_sizes.values())
    skewed_buckets = sorted(
        bucket
        for bucket, size in bucket_sizes.items()
        if size > 2 * num_rows / num_buckets + _DOCUMENTS_PER_SHARD
    )
    return ShardPlan(
        max(math.ceil(num_rows / _DOCUMENTS_PER_SHARD), 1),
        num_buckets,
        tuple(skewed_buckets),
    )


def pack_pieces(
    pieces: DataFrame, shard_plan: ShardPlan, strategy: BestFit = BestFit()
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    Pieces are hashed into the shards of ``shard_plan``, which are packed in parallel. Each task streams
    its pieces and keeps only the open sequences in memory. Ties in length are broken by id, so the
    result is independent of the partitioning unless a bucket is skewed.

    Duplicate rows and rows with a null id are all packed. Other columns, such as the token ids, are
    passed through, and existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input
    yields an empty result. A length that is null, non-positive or exceeds a capacity raises an error.
    """
    # Identify each shard by its first sequence id, reserving 2^32 sequence ids per shard.
    shard_id = F.shiftleft(shard_plan.number(), 32)
    sharded_df = pieces.drop("sequence_id", "offset").select(
        shard_id.alias("lot"), F.struct("*").alias("row")
    )
    sort_cols = "lot", F.desc("row.length"), "row.doc_id", "row.piece"
    num_partitions = min(
        shard_plan.count, get_shuffle_partitions(sharded_df.sparkSession)
    )
    sorted_df = sharded_df.repartitionById(
        num_partitions, (F.shiftright("lot", 32) % num_partitions).cast("int")
    ).sortWithinPartitions(*sort_cols)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_base_id = packer = None
        for batch in batches:
            base_ids = batch["lot"].to_numpy()
            lengths = batch["row"].field("length").fill_null(0).to_pylist()
            local_ids, offsets = np.empty((2, len(batch)), np.int64)
            for i, (base_id, length) in enumerate(zip(base_ids, lengths)):
                if base_id != current_base_id:
                    current_base_id = base_id
                    packer = Packer(strategy)
                local_ids[i], offsets[i] = packer.place(length)
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": base_ids + local_ids,
                    "offset": offsets,
                }
            )

    schema = (
        StructType([sharded_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_df.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(num_buckets))
