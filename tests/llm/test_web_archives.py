"""Tests for WACZ package round trips and for parsing ZIP central directories written by the standard library.

The pages and corrupt archives are synthetic test data.
"""

import gzip
import json
import zipfile
from pathlib import Path

import pytest

from fleetwear.llm.files import local_path, open_file
from fleetwear.llm.tables import SCHEMAS
from fleetwear.llm.warc_records import decode_record, encode_page
from fleetwear.llm.web_archives import (
    plan_reads,
    read_packages,
    read_records,
    write_packages,
)
from fleetwear.llm.zip_ranges import ArchiveError, data_offset, read_directory
from fleetwear.sources.tables import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns

WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06\x00"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMAS["pages"])
    )


def write_third_party_package(
    path: Path,
    warc_method: int = zipfile.ZIP_STORED,
    index_name: str = "indexes/all.cdxj",
) -> str:
    """Write two non-gzipped WARC files, a deflated index and a comment mimicking an end-of-central-directory record."""
    records = [
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\n%02d\r\n\r\n" % n
        for n in range(40)
    ]
    index, record_size = [], len(records[0])
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name in ("a.warc", "é.warc"):
            package.writestr(f"archive/{name}", b"".join(records), warc_method)
            index += [
                {
                    "filename": name,
                    "offset": str(n * record_size),
                    "length": record_size,
                }
                for n in range(len(records))
            ]
        lines = (
            f"org,example)/ 20240101000000 {json.dumps(entry)}"
            for entry in reversed(index)
        )
        package.writestr(index_name, "\n".join(lines), zipfile.ZIP_DEFLATED)
    return str(path)


def test_payloads_are_deduplicated_and_round_trip_unchanged(
    spark, tmp_path, as_if_large
):
    rows = [
        (i, f"http://example.org/{i}", f"<p>{i % 20}</p>") for i in range(60, 0, -1)
    ]
    rows += [
        (70, None, None),
        (71, "", ""),
        (72, "http://é.example/a b\r\nWARC-Type: x", WARC_LIKE_PAYLOAD),
    ]
    rows += [
        (73, "http://example.org/long", "😀" * 600_000),
        (None, None, "<p>1</p>"),
        rows[0],
        rows[59],
    ]
    packages_df = write_packages(
        create_pages_df(spark, rows), str(tmp_path / "with space"), package_bytes=5000
    )
    records = read_packages(packages_df, read_bytes=1500).collect()

    html_by_id = {i: text or "" for i, _, text in rows}
    records_by_id = {r.headers["warc-record-id"]: r for r in records}
    assert (
        len(records)
        == len(records_by_id)
        == len(html_by_id)
        == packages_df.groupBy().sum().first()[0]
    )
    for record in records:
        page_id = record.headers.get("warc-page-id")
        text = html_by_id[page_id and int(page_id)]
        response = records_by_id.get(record.headers.get("warc-refers-to"), record)
        assert (response.payload, record.payload_bytes) == (
            text.encode(),
            len(text.encode()),
        )
        assert int(response.headers["warc-page-id"]) == min(
            n for n in html_by_id if n and html_by_id[n] == text
        )
        assert record.headers["warc-type"] == (
            "response" if response is record else "revisit"
        )
        assert record.payload_digest == response.payload_digest

    assert packages_df.count() > 3
    for row in packages_df.collect():
        with zipfile.ZipFile(local_path(row.address)) as package:
            assert package.testzip() is None
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"WARC-Record-ID"
                )
                == row.records
            )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    rows = [(i, None, "x" * (9 + i // 2)) for i in range(4)]
    records = read_packages(
        write_packages(create_pages_df(spark, rows), min_revisit_bytes=10)
    ).collect()
    assert [
        row.headers["warc-page-id"]
        for row in records
        if row.headers["warc-type"] == "revisit"
    ] == ["3"]


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_third_party_packages_by_byte_range(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    package_path = write_third_party_package(tmp_path / "other.wacz")
    assert (b"PK\x06\x06" in Path(package_path).read_bytes()) == zip64
    reads = list(plan_reads(package_path, read_bytes=500))
    payloads = sorted(
        record["payload"] for read in reads for record in read_records(**read)
    )
    assert len(reads) > 8 and payloads == sorted(b"%02d" % (i % 40) for i in range(80))


def test_locates_zip_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 * 2**30)
        with zipfile.ZipFile(sparse_file, "w") as package:
            package.writestr("far", b"content")
    with open_file(str(tmp_path / "sparse.zip")) as file:
        member = read_directory(file)["far"]
        assert (
            member.header_offset == 5 * 2**30
            and file.read_at(member.size, data_offset(file, member)) == b"content"
        )


@pytest.mark.parametrize(
    ("options", "kept", "message"),
    [
        ({}, slice(0, 900), "no central directory"),
        ({}, slice(0, 0), "no central directory"),
        ({}, slice(7, None), "signature"),
        ({"warc_method": zipfile.ZIP_DEFLATED}, slice(None), "no stored member"),
        ({"index_name": "pages.txt"}, slice(None), "no CDXJ index"),
    ],
)
def test_rejects_unreadable_package(tmp_path, options, kept, message):
    path = Path(write_third_party_package(tmp_path / "bad.wacz", **options))
    path.write_bytes(path.read_bytes()[kept])
    with pytest.raises(ArchiveError, match=message):
        list(plan_reads(str(path), 500))


def test_rejects_corrupted_or_truncated_record():
    compressed, _ = encode_page(
        {"page_id": 1, "url": None, "payload": b"hello", "original": None},
        "2024-01-01",
        1,
    )
    uncompressed = gzip.decompress(compressed)
    for corrupted in (
        compressed[:-9],
        uncompressed[:-7],
        uncompressed[3:],
        uncompressed.replace(b"hello", b"jello"),
    ):
        with pytest.raises(ArchiveError):
            decode_record(corrupted)


def test_empty_table_produces_no_packages(spark):
    packages_df = write_packages(create_pages_df(spark, []))
    assert packages_df.collect() == read_packages(packages_df).collect() == []
