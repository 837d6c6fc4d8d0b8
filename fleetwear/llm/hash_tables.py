"""Lookup tables from 64-bit hashes to rows of counts, aggregated by Spark and memory-mapped by its workers.

A table is partitioned into equal hash ranges. The task that aggregates a range writes it as one shard
file: the sorted hashes, the distinct rows of counts, and each hash's row index. Only shard metadata
is collected to the driver.

A small directory encodes the leading bits of the sorted hashes, and the next 32 bits are stored. An entry
therefore takes six or seven bytes, and about three lookups in a billion collide with another hash's entry.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from fleetwear.llm.files import create_file, local_path

Entries = tuple[np.ndarray, np.ndarray]

_ENTRIES_BETWEEN_MERGES = 1_000_000
_ENTRIES_PER_BUCKET = 16
_MAX_MAPPED_FILES = 256


class Shard(NamedTuple):
    """Metadata for the file that stores one hash range."""

    address: str
    entries: int
    distinct_rows: int


class _ShardArrays(NamedTuple):
    """A shard's arrays, in on-disk order."""

    rows: np.ndarray
    directory: np.ndarray
    remainders: np.ndarray
    row_numbers: np.ndarray

    def find(
        self, bucket: np.ndarray, remainder: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and row numbers of the keys found by a vectorised binary search of the buckets."""
        pos = self.directory[bucket].astype(np.intp)
        end = self.directory[bucket + 1]
        for bit in reversed(range(int((end - pos).max()).bit_length())):
            probe = pos + (2**bit - 1)
            pos += (
                (probe < end) & (self.remainders.take(probe, mode="clip") < remainder)
            ) * 2**bit
        found = (pos < end) & (self.remainders.take(pos, mode="clip") == remainder)
        return np.flatnonzero(found), self.row_numbers[pos[found]]


@dataclass(frozen=True)
class HashTable:
    """An on-disk table with ``width`` counts per hash. Empty hash ranges have no shard."""

    shards: dict[int, Shard]
    range_starts: np.ndarray
    width: int

    def look_up(self, hashes: np.ndarray, width: int | None = None) -> np.ndarray:
        """Return the first ``width`` counts for each hash, or zeros if absent. Files are read in ascending order."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(unique_hashes), min(width or self.width, self.width)))
        for range_id, part in _split_by_range(unique_hashes, self.range_starts):
            if shard := self.shards.get(range_id):
                arrays = self._mapped.get(shard) or self._map(shard)
                found, row_numbers = arrays.find(
                    *_split_hashes(
                        unique_hashes[part], len(self.range_starts), shard.entries
                    )
                )
                counts[part.start + found] = arrays.rows.take(row_numbers, axis=0)[
                    :, : counts.shape[1]
                ]
        return counts.take(inverse, axis=0)

    @cached_property
    def _mapped(self) -> dict[Shard, _ShardArrays]:
        return {}

    def _map(self, shard: Shard) -> _ShardArrays:
        path = local_path(shard.address) or SparkFiles.get(
            shard.address.rpartition("/")[2]
        )
        sizes = [
            8 * shard.distinct_rows * self.width,
            4 * (2 ** _directory_bits(shard.entries) + 1),
            4 * shard.entries,
        ]
        rows, directory, remainders, row_numbers = np.split(
            np.asarray(np.memmap(path, mode="r")), np.cumsum(sizes)
        )
        arrays = _ShardArrays(
            rows.view(np.int64).reshape(-1, self.width),
            directory.view(np.uint32),
            remainders.view(np.uint32),
            row_numbers.view(np.min_scalar_type(shard.distinct_rows - 1)),
        )
        if len(self._mapped) < _MAX_MAPPED_FILES:
            self._mapped[shard] = arrays
        return arrays


def build_hash_table(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterable[Entries]],
    summarise: Callable[[np.ndarray], np.ndarray],
    *,
    width: int,
    ranges: int,
    folder: str,
) -> tuple[HashTable, np.ndarray]:
    """Sum by hash the (hashes, counts) that ``extract_entries`` yields for ``df``, and write the result as shards.

    Counts may be fractions that add up to integers. They are pre-aggregated before the shuffle,
    so frequent hashes do not cause skew. Returns the table and the sum of ``summarise`` applied
    to each shard's counts.
    """
    range_starts = np.array(
        [-(-range_id * 2**64 // ranges) for range_id in range(ranges)], np.uint64
    )

    def partition_entries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in extract_entries(batch):
                hashes, counts = _sum_by_hash([entries])
                parts = dict(_split_by_range(hashes, range_starts))
                packed = [_pack(hashes[part], counts[part]) for part in parts.values()]
                yield pa.record_batch(
                    {
                        "number": pa.array(parts, pa.int32()),
                        "packed": pa.array(packed, pa.binary()),
                    }
                )

    def write_partition(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            _unpack(packed.as_py(), width)
            for batch in batches
            for packed in batch["packed"]
        )
        hashes, sums = _merge_entries(chunks)
        counts = np.rint(sums).astype(np.int64)
        shard = _write_shard(hashes, counts, ranges, folder)
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "number": key[0].as_py(),
                    **shard._asdict(),
                    "summary": summarise(counts),
                }
            ]
        )

    grouped = (
        df.mapInArrow(partition_entries, "number int, packed binary")
        .repartitionById(ranges, "number")
        .groupBy("number")
    )
    schema = "number long, address string, entries long, distinct_rows long, summary array<long>"
    manifest_rdd = grouped.applyInArrow(write_partition, schema).rdd
    manifest = manifest_rdd.collect()
    # The shuffle files are as large as the table, so free the disk space before the next table is built.
    manifest_rdd.cleanShuffleDependencies(blocking=True)
    if not local_path(folder):
        for row in manifest:
            df.sparkSession.sparkContext.addFile(row.address)
    shards = {
        row.number: Shard(row.address, row.entries, row.distinct_rows)
        for row in manifest
    }
    summary = sum(
        (np.array(row.summary) for row in manifest),
        summarise(np.zeros((0, width), np.int64)),
    )
    return HashTable(shards, range_starts, width), summary


def _split_by_range(
    hashes: np.ndarray, range_starts: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Return the id of each non-empty range with its slice of the sorted hashes."""
    bounds = pairwise([*np.searchsorted(hashes, range_starts).tolist(), len(hashes)])
    return (
        (range_id, slice(start, stop))
        for range_id, (start, stop) in enumerate(bounds)
        if start < stop
    )


def _directory_bits(num_entries: int) -> int:
    return (num_entries // _ENTRIES_PER_BUCKET).bit_length()


def _split_hashes(
    hashes: np.ndarray, ranges: int, num_entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split one range's hashes into buckets and remainders, using uint64 wraparound to get their in-range position."""
    leading_bits = hashes * np.uint64(ranges) >> np.uint64(
        32 - _directory_bits(num_entries)
    )
    return (leading_bits >> np.uint64(32)).astype(np.intp), leading_bits.astype(
        np.uint32
    )


def _sum_by_hash(chunks: list[Entries]) -> Entries:
    hashes, inverse = np.unique(
        np.concatenate([hashes for hashes, _ in chunks]), return_inverse=True
    )
    sums = np.empty((len(hashes), chunks[0][1].shape[1]), order="F")
    for column in range(sums.shape[1]):
        sums[:, column] = np.bincount(
            inverse, np.concatenate([counts[:, column] for _, counts in chunks])
        )
    return hashes, sums


def _merge_entries(chunks: Iterable[Entries]) -> Entries:
    """Sum chunks incrementally so that memory scales with distinct hashes rather than total entries."""
    buffer, num_pending = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_pending += len(chunk[0])
        if num_pending > max(_ENTRIES_BETWEEN_MERGES, len(buffer[0][0])):
            buffer, num_pending = [_sum_by_hash(buffer)], 0
    return _sum_by_hash(buffer)


def _pack(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress the delta-encoded hashes, split into byte planes to group zero bytes, followed by the counts."""
    planes = np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes() + counts.astype(np.float32).tobytes(), 1)


def _unpack(packed: bytes, width: int) -> Entries:
    buffer = np.frombuffer(zstandard.decompress(packed), np.uint8)
    planes, counts = np.split(buffer, [len(buffer) // (8 + 4 * width) * 8])
    return np.cumsum(planes.reshape(8, -1).T.copy().view(np.uint64)), counts.view(
        np.float32
    ).reshape(-1, width)


def _write_shard(
    hashes: np.ndarray, counts: np.ndarray, ranges: int, folder: str
) -> Shard:
    buffer = pa.py_buffer(np.ascontiguousarray(counts))
    encoded = pa.Array.from_buffers(
        pa.binary(8 * counts.shape[1]), len(counts), [None, buffer]
    ).dictionary_encode()
    buckets, remainders = _split_hashes(hashes, ranges, len(hashes))
    arrays = _ShardArrays(
        np.frombuffer(b"".join(encoded.dictionary.to_pylist()), np.int64),
        np.searchsorted(
            buckets, np.arange(2 ** _directory_bits(len(hashes)) + 1)
        ).astype(np.uint32),
        remainders,
        encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary) - 1)
        ),
    )
    uri, file = create_file(folder, ".counts")
    with file:
        file.writelines(arrays)
    return Shard(uri, len(hashes), len(encoded.dictionary))
