import gzip
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.comparison import sorted_rows
from tests.llm.corpora import PAGE_SCHEMA, create_df_with_extra_columns, sort_rows
from tillhouse.llm.queries import CAPTURED_AT
from tillhouse.llm.warc_records import read_record
from tillhouse.llm.web_archives import (
    ARCHIVE_MEMBER,
    list_packages,
    read_index,
    read_records,
    resolve_revisits,
    write_packages,
)
from tillhouse.llm.zip_directory import (
    CHUNK_BYTES,
    CorruptArchiveError,
    inflate,
    list_members,
    read_member,
)
from tillhouse.runtime.scratch import materialize_to_parquet

MEMBERS = {
    "stored.txt": b"kept as it is " * 50,
    "né.txt": b"squeezed " * 200_000,
    "empty": b"",
}


def build_zip(comment=b""):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        archive.comment = comment
        for name, data in MEMBERS.items():
            compression = zipfile.ZIP_DEFLATED if "é" in name else zipfile.ZIP_STORED
            archive.writestr(name, data, compression)
    return content.getvalue()


def read_zip(content):
    file = pa.BufferReader(content)
    return {
        member.name: b"".join(read_member(file, member))
        for member in list_members(file)
    }


def make_external_record(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n <{url}>\r\n"
    return f"{header}Content-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()


def write_external_package(path, archive_compression=zipfile.ZIP_STORED):
    """Write a third-party-style WACZ: two WARC files (one uncompressed) and a block-gzipped index."""
    archives = {
        "a.warc": [("http://a.example/1", "one"), ("http://a.example/2", "two")],
        "b.warc.gz": [("http://b.example/", "three")],
    }
    index_lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(path, "w") as package:
        for name, pages in archives.items():
            content = b""
            for url, body in pages:
                record = make_external_record(url, body)
                record = gzip.compress(record) if name.endswith("gz") else record
                byte_range = dict(offset=str(len(content)), length=str(len(record)))
                entry = dict(url=url, filename=name, **byte_range)
                index_lines.append(f"example)/ 2020 {json.dumps(entry)}\n".encode())
                content += record
            package.writestr(f"archive/{name}", content, archive_compression)
        compressed_index = b"".join(map(gzip.compress, index_lines))
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)


def test_finds_central_directory_when_comment_contains_eocd_signature():
    assert (
        read_zip(build_zip(comment=b"PK\x05\x06" + bytes(40) + b"PK\x05\x06"))
        == MEMBERS
    )


def test_reads_zip64_records_and_extra_fields(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    content = build_zip()
    # Simulate a file over 4 GB: the standard end-of-central-directory record holds only placeholders.
    assert (
        b"PK\x06\x06" in content
        and read_zip(content[:-14] + b"\xff" * 12 + bytes(2)) == MEMBERS
    )


def test_raises_on_corrupt_archives_and_records():
    # Deliberately corrupted files and records.
    for content in (
        b"",
        build_zip()[:-5],
        build_zip()[9:],
        build_zip().replace(b"kept", b"lost", 1),
    ):
        with pytest.raises(CorruptArchiveError):
            read_zip(content)
    record = make_external_record("http://a.example/", "a body")
    for corrupt_record in (record[:-8], record[1:], gzip.compress(record)[:-3]):
        with pytest.raises(CorruptArchiveError):
            read_record(corrupt_record)


@pytest.mark.parametrize("size", [0, CHUNK_BYTES, 5 * CHUNK_BYTES + 1])
def test_inflates_entire_stream_in_bounded_chunks(size):
    compressed = gzip.compress(bytes(size)) + gzip.compress(b"next")
    chunks = list(inflate([compressed[:15], compressed[15:]], gzip=True))
    assert (
        b"".join(chunks) == bytes(size) + b"next"
        and max(map(len, chunks)) <= CHUNK_BYTES
    )


def test_raises_on_truncated_index_stream():
    # Deliberately corrupted streams.
    compressed = gzip.compress(b"an entry\n" * 1000)
    for truncated in (compressed[:-20], compressed + compressed[:-1], compressed[1:]):
        with pytest.raises(CorruptArchiveError):
            list(inflate([truncated], gzip=True))


def test_edge_case_pages_round_trip_through_multiple_packages(spark, tmp_path):
    duplicate_html = "é" * 10
    header_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = random.Random(0).randbytes(3_000_000).hex()
    rows = [
        *(
            (n, f"http://example.com/{n}", duplicate_html)
            for n in (None, 1, 1, 2, 9, 9)
        ),
        *((n, f"http://example.com/{n}", "x" * 19) for n in (3, 4)),
        (5, None, None),
        (-6, "http://example.com/a b\r\nWARC-Type: é", header_like_html),
        (7, "", large_html),
    ]
    output_dir = tmp_path / "web archives"
    packages_df = write_packages(
        create_df_with_extra_columns(spark, rows, PAGE_SCHEMA),
        str(output_dir),
        CAPTURED_AT,
        20,
        900,
    )
    records_df = materialize_to_parquet(read_records(read_index(packages_df)))
    records_df = resolve_revisits(records_df, "page_id", "payload")
    resolved_exprs = (
        "original.page_id AS first",
        "string(coalesce(original.payload, payload))",
    )
    assert sorted_rows(
        records_df, "page_id", "url", "record_type", *resolved_exprs
    ) == sort_rows(
        [
            *(
                (n, f"http://example.com/{n}", "revisit", 9, duplicate_html)
                for n in (None, 1, 1, 2)
            ),
            *(
                (n, url, "response", None, html)
                for n, url, html in rows
                if n in (3, 4, 9)
            ),
            (5, "about:blank", "response", None, ""),
            (
                -6,
                "http://example.com/a%20b%0D%0AWARC-Type:%20é",
                "response",
                None,
                header_like_html,
            ),
            (7, "about:blank", "response", None, large_html),
        ]
    )

    files = [zipfile.ZipFile(path) for path in output_dir.glob("*.wacz")]
    warc_bytes = b"".join(gzip.decompress(file.read(ARCHIVE_MEMBER)) for file in files)
    assert len(files) > 3 and warc_bytes.count(duplicate_html.encode()) == 2

    (output_dir / "pages-of-a-lost-executor.wacz").write_bytes(b"PK")
    assert list_packages(spark, str(output_dir)).count() == len(files)
    with pytest.raises(FileExistsError):
        write_packages(
            create_df_with_extra_columns(spark, rows, PAGE_SCHEMA),
            str(output_dir),
            CAPTURED_AT,
        )


def test_reads_external_records_filtered_by_index(spark, tmp_path):
    (tmp_path / "a crawl").mkdir()
    write_external_package(tmp_path / "a crawl" / "crawl.wacz")
    index_df = read_index(list_packages(spark, str(tmp_path))).where(
        "url != 'http://a.example/1'"
    )
    assert sorted_rows(read_records(index_df), "url", "record_type", "payload") == [
        ("http://a.example/2", "resource", b"two"),
        ("http://b.example/", "resource", b"three"),
    ]


def test_error_names_package_that_does_not_support_range_reads(spark, tmp_path):
    write_external_package(tmp_path / "squeezed.wacz", zipfile.ZIP_DEFLATED)
    with pytest.raises(PythonException, match="squeezed.wacz: a.warc is not stored"):
        read_index(list_packages(spark, str(tmp_path))).collect()
