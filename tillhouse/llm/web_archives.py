"""Write web archives as WACZ (ZIP) packages and read them without extracting.

A package stores WARC files under ``archive/``, without ZIP compression, and their CDXJ indexes
under ``indexes/``. Reading takes two steps. ``read_index`` parses the ZIP directories and indexes
into a filterable DataFrame of byte ranges. ``read_records`` distributes those ranges across the
cluster and fetches only those bytes, so even a single large package is read in parallel.

Executors open packages through PyArrow, which supports mounted filesystems, HDFS and object stores.
"""

import hashlib
import json
import posixpath
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    make_valid_utf8,
    md5,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
)

from tillhouse.llm import warc_records
from tillhouse.llm.batches import Batches, rebatch_by_size, map_batches
from tillhouse.llm.documents import cast_long_id, coalesce_to_empty
from tillhouse.llm.warc_records import Capture
from tillhouse.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    inflate,
    list_members,
    read_member,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sets import first_per_key
from tillhouse.runtime.folders import Folder
from tillhouse.runtime.scratch import materialize_to_parquet
from tillhouse.runtime.session import get_shuffle_partitions
from tillhouse.sources.files import require_empty_folder

MANIFEST = "manifest"
ARCHIVE_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

MAX_READ_BYTES = 4 << 20
"""Split size: records that start in the same split of a package are read by the same task."""

MAX_GAP_BYTES = 64 << 10
"""Maximum gap between records that are coalesced into a single read."""

ENTRIES_PER_BATCH = 10_000

_PACKAGE_SCHEMA = pa.schema({"package": pa.string()})
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "mime": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_bytes: int = 1000,
    package_bytes: int = 256 << 20,
) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows to an empty folder and return the package paths.

    Payloads of at least ``revisit_bytes`` are deduplicated: the page with the highest id becomes
    the response and the others become revisits of it. Null ids rank lowest. Null html is written
    as an empty payload, and payloads are never truncated. A null or empty URL becomes
    ``about:blank``. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces no packages.

    Each task attempt writes to unique file names, and only files from successful attempts are
    committed to the manifest, so a lost executor can at worst leave orphaned files.
    """
    spark = pages_df.sparkSession
    require_empty_folder(spark, folder)
    output_path = Folder(spark, folder).create().qualified
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        resized_batches = rebatch_by_size(batches, "payload", MAX_READ_BYTES)
        captures = (
            Capture(**row) for batch in resized_batches for row in batch.to_pylist()
        )
        for first_capture in captures:
            path = f"{output_path}/pages-{uuid.uuid4().hex}.wacz"
            _write_package(path, chain([first_capture], captures), date, package_bytes)
            yield pa.record_batch([[path]], schema=_PACKAGE_SCHEMA)

    packages_df = map_batches(
        _build_captures(pages_df, revisit_bytes), write_partition, _PACKAGE_SCHEMA
    )
    manifest_df = packages_df.select(substring_index("package", "/", -1).alias("name"))
    manifest_df.write.parquet(f"{output_path}/{MANIFEST}")
    return list_packages(spark, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``package`` paths in a folder's manifest, or all ``.wacz`` files if it has none."""
    root = Folder(spark, folder)
    if (root / MANIFEST).exists():
        manifest_df = spark.read.schema("name string").parquet((root / MANIFEST).path)
        return manifest_df.select(
            concat(lit(f"{root.qualified}/"), "name").alias("package")
        )
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files_df.select(col("path").alias("package"))


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return ``(package, start, length, url, mime)`` for every record in the packages' indexes.

    Raises ``CorruptArchiveError`` if a package is corrupt, has no index or applies ZIP compression
    to its WARC files.
    """

    def read_partition(batches: Batches) -> Batches:
        paths = (path for batch in batches for path in batch["package"].to_pylist())
        entries = chain.from_iterable(map(_read_index_entries, paths))
        while entry_batch := list(islice(entries, ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entry_batch, _INDEX_ENTRY_SCHEMA)

    partitioned_df = packages_df.select("package").repartition(
        get_shuffle_partitions(packages_df.sparkSession)
    )
    return map_batches(partitioned_df, read_partition, _INDEX_ENTRY_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Fetch ``(record_id, record_type, page_id, url, refers_to, payload)`` for ``read_index`` rows.

    Revisit records have an empty payload, and ``refers_to`` holds the original response's id.
    """

    def fetch_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for package, ranges in groupby(rows, key=itemgetter(0)):
            with _open_package(package) as file:
                for group in _coalesce_ranges(
                    (start, start + length) for _, start, length in ranges
                ):
                    read_start, read_end = group[0][0], max(end for _, end in group)
                    data = file.read_at(read_end - read_start, read_start)
                    raw_records = (
                        data[start - read_start : end - read_start]
                        for start, end in group
                    )
                    columns = zip(*map(warc_records.read_record, raw_records))
                    yield pa.record_batch(list(columns), schema=_RECORD_SCHEMA)

    # Set the partition count explicitly: index entries are far smaller than the records they locate.
    num_partitions = get_shuffle_partitions(index_df.sparkSession)
    partitioned_df = index_df.select("package", "start", "length").repartition(
        num_partitions, "package", expr(f"start div {MAX_READ_BYTES}")
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("package", "start"),
        fetch_partition,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of each revisit's response, if present.

    The input is scanned more than once, so drop unneeded columns and materialize it first.
    """
    responses_df = records_df.where("record_type = 'response'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    responses_df = first_per_key(responses_df, ["refers_to"], ["refers_to"])
    revisits_df = lookup_join(
        records_df.where("refers_to IS NOT NULL"), responses_df, ["refers_to"], "left"
    )
    return records_df.where("refers_to IS NULL").unionByName(
        revisits_df, allowMissingColumns=True
    )


def _build_captures(pages_df: DataFrame, revisit_bytes: int) -> DataFrame:
    """Convert pages to ``Capture`` rows, detecting duplicate payloads by SHA-256 digest."""
    row_hash = md5(to_json(struct("page_id", "url", "content")))
    record_id = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    url = make_valid_utf8(col("url").cast("string")).alias("url")
    captures_df = (
        pages_df.select(
            cast_long_id("page_id"),
            url,
            coalesce_to_empty("html").cast("binary").alias("payload"),
        )
        .withColumn("content", unhex(sha2("payload", 256)))
        .withColumn("record_id", record_id)
    )
    candidates_df = captures_df.where(F.length("payload") >= revisit_bytes).drop(
        "payload"
    )
    candidates_df = materialize_to_parquet(candidates_df.distinct())
    canonical_record = F.max(struct("page_id", "record_id", "url")).alias("of")
    originals_df = candidates_df.groupBy("content").agg(canonical_record)
    revisits_df = (
        lookup_join(candidates_df, originals_df, ["content"])
        .where("record_id != of.record_id")
        .selectExpr("record_id", "of.record_id AS refers_to", "of.url AS refers_to_url")
    )
    return lookup_join(
        captures_df, materialize_to_parquet(revisits_df), ["record_id"], "left"
    ).select(*Capture._fields)


def _write_package(
    path: str, captures: Iterable[Capture], date: str, package_bytes: int
) -> None:
    """Write captures to one package until the records and index reach ``package_bytes``."""
    index_lines = []

    def serialize_records() -> Iterator[bytes]:
        offset = index_bytes = 0
        filename = posixpath.basename(ARCHIVE_MEMBER)
        for capture in captures:
            record = warc_records.serialize_record(capture, date)
            line = warc_records.serialize_index_line(
                capture, date, filename, offset, len(record)
            )
            index_lines.append(line)
            yield record
            offset = offset + len(record)
            index_bytes = index_bytes + len(index_lines[-1])
            if offset + index_bytes >= package_bytes:
                return

    filesystem, fs_path = _file_system(path)
    with (
        filesystem.open_output_stream(fs_path, buffer_size=MAX_READ_BYTES) as stream,
        zipfile.ZipFile(stream, "w") as package,
    ):
        resources = [
            _write_member(package, ARCHIVE_MEMBER, serialize_records()),
            _write_member(package, INDEX_MEMBER, sorted(index_lines)),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for ``datapackage.json``."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = posixpath.basename(path)
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _read_index_entries(package: str) -> Iterator[dict]:
    with _open_package(package) as file:
        members = {member.name: member for member in list_members(file)}
        index_names = [name for name in members if name.endswith(INDEX_SUFFIXES)]
        if not index_names:
            raise CorruptArchiveError("there is no index")
        for name in index_names:
            chunks = read_member(file, members[name])
            lines = _iter_lines(
                inflate(chunks, gzip=True) if name.endswith(".gz") else chunks
            )
            for entry in filter(None, map(warc_records.read_index_line, lines)):
                archive = members.get(f"archive/{entry['filename']}")
                offset, length = int(entry["offset"]), int(entry["length"])
                if (
                    not archive
                    or archive.method != STORED
                    or offset + length > archive.size
                ):
                    raise CorruptArchiveError(
                        f"{entry['filename']} is not stored as its index says"
                    )
                start = archive.start + offset
                yield {**entry, "package": package, "start": start, "length": length}


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group nearby sorted byte ranges so that each group can be fetched in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > MAX_GAP_BYTES or end - group[0][0] > MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, adding its path to any ``CorruptArchiveError``."""
    filesystem, fs_path = _file_system(package)
    try:
        with filesystem.open_input_file(fs_path) as file:
            yield file
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{package}: {error}") from error


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, which unlike a URI is not percent-encoded."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
