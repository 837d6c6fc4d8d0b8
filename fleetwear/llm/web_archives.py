"""Write and read WACZ web archives (ZIP packages) without extracting them.

A package contains WARC files under ``archive/`` and CDXJ indexes under ``indexes/``. The WARC files are
stored, not deflated, and each record is a separate gzip member. The central directory locates a WARC file
in the package and the index locates a record in that file, so a range read can fetch any record.
"""

import hashlib
import json
import zipfile
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import cache
from itertools import chain, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetwear.llm.files import create_file, new_directory_uri, open_file
from fleetwear.llm.frames import row_key
from fleetwear.llm.warc_records import decode_record, encode_page
from fleetwear.llm.zip_ranges import (
    STORED,
    ArchiveError,
    data_offset,
    member_lines,
    read_directory,
)
from fleetwear.session import checkpoint, get_shuffle_partitions
from fleetwear.sources.workspace import Workspace

_WARC_FOLDER = "archive/"
_INDEX_FOLDER = "indexes/"
_WARC_NAME = "data.warc.gz"
_INDEX_NAME = "index.cdxj"
_INDEX_LINES_IN_MEMORY = 200_000

_PACKAGES_SCHEMA = pa.schema({"address": pa.string(), "records": pa.int64()})
_READS_SCHEMA = pa.schema(
    {
        "address": pa.string(),
        "member": pa.string(),
        "ranges": pa.list_(pa.list_(pa.int64())),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "address": pa.string(),
        "member": pa.string(),
        "position": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_packages(
    pages: DataFrame,
    output_dir: str | None = None,
    *,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Archive the pages (``page_id``, ``url``, ``html``) and return each package's ``address`` and ``records``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. Packages are written to a new directory under
    ``output_dir``, which defaults to the cluster's shared directory. The returned manifest is saved there
    as the ``packages`` table. Use it instead of listing files, as a failed task may leave an orphaned package.

    Null html becomes an empty payload, and long html is not truncated. A null url becomes ``urn:page:<id>``.
    A null id sorts last and is omitted from the headers. Duplicate rows produce one record. Other columns
    are not read. Empty input produces no packages.
    """
    directory = new_directory_uri(pages.sparkSession, "archives", output_dir)
    created_at = datetime.now(UTC)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed_df = pages.select(
        row_key("page_id", F.struct("url", payload)).alias("key"),
        "url",
        payload.alias("payload"),
    )
    records_df = keyed_df.join(
        _find_revisits(keyed_df, min_revisit_bytes), "key", "left"
    ).dropDuplicates(["key"])

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + 100]
            for batch in batches
            for start in range(0, len(batch), 100)
        )
        rows = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
        for first_row in rows:
            package = _write_package(
                chain([first_row], rows),
                directory,
                created_at,
                package_bytes,
                compression_level,
            )
            yield pa.RecordBatch.from_pylist([package], _PACKAGES_SCHEMA)

    writer_input_df = records_df.select(
        F.col("key.id").alias("page_id"), "url", "payload", "original"
    )
    manifest_df = writer_input_df.mapInArrow(
        write_partition, from_arrow_schema(_PACKAGES_SCHEMA)
    )
    return Workspace(pages.sparkSession, directory).publish(manifest_df, "packages")


def read_packages(packages: DataFrame, *, read_bytes: int = 2**20) -> DataFrame:
    """Read each indexed record once from the packages listed in the ``address`` column.

    Each output row has ``address``, ``member`` and ``position``, plus the columns of
    :func:`fleetwear.llm.warc_records.decode_record`. Index entries are grouped into range reads of about
    ``read_bytes`` and distributed across the cluster, so a large package is read by many tasks. Null
    addresses are skipped. A package that is corrupt, lacks an index or has deflated WARC files fails the job.
    """

    def plan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for address in chain.from_iterable(
            batch["address"].to_pylist() for batch in batches
        ):
            for request in plan_reads(address, read_bytes):
                yield pa.RecordBatch.from_pylist([request], _READS_SCHEMA)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            yield pa.RecordBatch.from_pylist(
                read_records(**request.as_py()), _RECORDS_SCHEMA
            )

    num_partitions = get_shuffle_partitions(packages.sparkSession)
    addresses = (
        packages.select("address")
        .dropna()
        .repartition(num_partitions, "address")
        .distinct()
    )
    requests = addresses.mapInArrow(
        plan_partition, from_arrow_schema(_READS_SCHEMA)
    ).repartition(num_partitions, "address", F.col("ranges")[0])
    return requests.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def plan_reads(address: str, read_bytes: int) -> Iterator[dict[str, Any]]:
    """Yield batches of nearby records as (start, end) package offsets, using the central directory and indexes."""
    with open_file(address) as file:
        members = read_directory(file)
        index_names = [
            name
            for name in members
            if name.startswith(_INDEX_FOLDER) and name.endswith((".cdxj", ".cdx"))
        ]
        if not index_names:
            raise ArchiveError(f"{address} has no CDXJ index.")

        @cache
        def get_member_offset(name: str) -> int:
            if name not in members or members[name].method != STORED:
                raise ArchiveError(f"{address} has no stored member {name}.")
            return data_offset(file, members[name])

        lines = chain.from_iterable(
            member_lines(file, members[name]) for name in index_names
        )
        while line_batch := list(islice(lines, _INDEX_LINES_IN_MEMORY)):
            ranges_by_bucket = defaultdict(set)
            for line in line_batch:
                entry = json.loads(line.split(b" ", 2)[2])
                name = _WARC_FOLDER + entry["filename"]
                start = get_member_offset(name) + int(entry["offset"])
                ranges_by_bucket[name, start // read_bytes].add(
                    (start, start + int(entry["length"]))
                )
            for (name, _), ranges in ranges_by_bucket.items():
                yield {"address": address, "member": name, "ranges": sorted(ranges)}


def read_records(
    address: str, member: str, ranges: list[tuple[int, int]]
) -> list[dict[str, Any]]:
    """Fetch and decode a batch of records with a single range read."""
    base_offset = ranges[0][0]
    with open_file(address) as file:
        content = file.read_at(ranges[-1][1] - base_offset, base_offset)
    return [
        {"address": address, "member": member, "position": start}
        | decode_record(content[start - base_offset : end - base_offset])
        for start, end in ranges
    ]


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each page that duplicates an earlier payload, with the first such page as ``original``."""
    eligible_df = pages.where(F.length("payload") >= min_bytes)
    digests = checkpoint(
        eligible_df.select(
            "key", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min(F.struct("key", "url")).alias("first"), F.count("*").alias("pages")
    )
    # Checkpointing gives this side its own shuffle, so Spark can split join partitions skewed by a common payload.
    duplicates = checkpoint(groups.where("pages > 1"))
    original = F.struct(F.col("first.key.id").alias("page_id"), "first.url")
    return (
        digests.join(duplicates, "digest")
        .where("key != first.key")
        .select("key", original.alias("original"))
        .distinct()
    )


def _write_package(
    pages: Iterator[dict],
    directory: str,
    created_at: datetime,
    max_bytes: int,
    compression_level: int,
) -> dict:
    """Write pages to one package up to its size or record limit, then add the index and ``datapackage.json``."""
    date = f"{created_at:%Y-%m-%dT%H:%M:%SZ}"
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    timestamp = f"{created_at:%Y%m%d%H%M%S}"
    address, file = create_file(directory, ".wacz")
    with file, zipfile.ZipFile(file, "w") as package:
        with package.open(_WARC_FOLDER + _WARC_NAME, "w", force_zip64=True) as warc:
            for page in pages:
                record, headers = encode_page(page, date, compression_level)
                url, digest = headers["WARC-Target-URI"], headers["WARC-Payload-Digest"]
                entry = {
                    "url": url,
                    "digest": digest,
                    "filename": _WARC_NAME,
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                size += warc.write(record)
                checksum.update(record)
                if size >= max_bytes or len(index_lines) == _INDEX_LINES_IN_MEMORY:
                    break
        index_data = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_FOLDER + _INDEX_NAME, index_data)
        resources = [
            _resource_descriptor(_WARC_FOLDER, _WARC_NAME, size, checksum.hexdigest()),
            _resource_descriptor(
                _INDEX_FOLDER,
                _INDEX_NAME,
                len(index_data),
                hashlib.sha256(index_data).hexdigest(),
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return {"address": address, "records": len(index_lines)}


def _resource_descriptor(
    directory: str, name: str, size: int, sha256: str
) -> dict[str, Any]:
    return {
        "name": name,
        "path": directory + name,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _surt_key(url: str) -> str:
    """Return the SURT key used to sort indexes: the lowercased URL with its host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"
