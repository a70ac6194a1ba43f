"""Write web pages as sorted, sharded WARC 1.1 archives and read them back.

Output is byte-identical for the same pages and config, regardless of input partitioning: shard
boundaries come from a hash-based sample, and record IDs, dates and gzip headers are deterministic.
Each task writes to a hidden temporary file and renames it on completion, so task retries are
idempotent. An archive is only considered complete once its manifest is committed.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lpad,
    ntile,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ridemix.llm.expressions import range_index, text_or_empty
from ridemix.llm.staging import stage
from ridemix.llm.tasks import (
    Batches,
    rebatch_by_bytes,
    resolve_file_system,
    map_batches,
    group_sorted_batches,
)
from ridemix.operators.joins import LookupTable
from ridemix.sources.storage import StoragePath

MANIFEST_FOLDER = "manifest"
MANIFEST_SCHEMA = "file string, shard long, records long, bytes long, sha256 string"

# Standard WARC profile for a revisit record whose payload duplicates an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FALLBACK_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_SORT_KEY_URL_CHARS = 256
_SAMPLES_PER_SHARD = 32
_BLOCK_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Options for writing an archive.

    Attributes:
        shards: Number of URL ranges written in parallel. Defaults to the session's number of
            shuffle partitions.
        max_file_bytes: Compressed size limit. A record that would exceed it starts a new file.
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        date: ``WARC-Date`` used for all records, since pages have no timestamp.
        compression_level: Gzip compression level. Each record is compressed separately.
    """

    shards: int | None = None
    max_file_bytes: int = 1_000_000_000
    min_revisit_bytes: int = 100
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 6


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Records are sorted within and across files by the first 256 characters of the URL, then by ID.
    Payloads are deduplicated: the page with the smallest ID is written as a ``response`` and the
    others as ``revisit`` records that reference it. Null IDs sort last, ties are broken by the
    smaller URL, and duplicate rows reference their first occurrence.

    Null HTML becomes an empty payload, and a record over the file size limit gets its own file.
    Null or empty URLs are written as ``about:blank``, and header-unsafe characters are
    percent-encoded. Other columns are ignored. Empty input produces an archive with no WARC files.
    """
    spark = pages.sparkSession
    folder = StoragePath(spark, path)
    if folder.exists():
        raise FileExistsError(f"{path} already exists; choose another path")
    num_shards = layout.shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumns(
        {
            "size": octet_length("payload"),
            "digest": sha2("payload", 256),
            "key": _sort_key(),
        }
    )
    page_index = stage(records.drop("payload"), "page-index")

    page_ref = struct(isnull("page_id").alias("is_last"), "page_id", "url")
    canonical_pages = (
        page_index.where(col("size") >= layout.min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    keep_payload = isnull("original") | (col("original") == page_ref)
    sorted_records = (
        LookupTable(canonical_pages, ["digest"])
        .join(records, "left")
        .withColumn("payload", when(keep_payload, col("payload")).otherwise(lit(b"")))
        .withColumn("shard", _assign_shard(page_index, num_shards))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("key", "url", "digest", "page_id")
        .drop("key")
    )
    manifest = map_batches(
        sorted_records, _write_shards, MANIFEST_SCHEMA, folder=folder.uri, layout=layout
    )
    manifest.write.json((folder / MANIFEST_FOLDER).uri)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the files of a committed archive with their record counts, sizes and checksums."""
    manifest_path = StoragePath(spark, path) / MANIFEST_FOLDER
    if not (manifest_path / "_SUCCESS").exists():
        raise FileNotFoundError(f"{path} holds no committed archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path.uri)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read page records from the files listed in the manifest, failing on corrupt files.

    Revisit records have the size and digest of the full payload, a null ``payload``, and the page
    ID of the referenced response in ``refers_to``.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = read_manifest(spark, path).repartition(num_partitions, "file")
    schema = from_arrow_schema(_RECORD_SCHEMA).simpleString()
    return map_batches(
        manifest, _read_files, schema, folder=StoragePath(spark, path).uri
    )


def _sort_key() -> Column:
    """Build a bounded-length string key that sorts by URL prefix, then by page ID."""
    unsigned_id = coalesce("page_id", lit(2**63 - 1)).bitwiseXOR(lit(-(2**63)))
    url_prefix = substring("url", 1, _SORT_KEY_URL_CHARS)
    return concat(url_prefix, lit("\0"), lpad(F.hex(unsigned_id), 16, "0"))


def _assign_shard(page_index: DataFrame, num_shards: int) -> Column:
    """Range-partition keys into shards, using a size-weighted sample to balance bytes per shard."""
    priority = shiftrightunsigned(xxhash64("key"), 1) / (col("size") + 500.0)
    sample = (
        page_index.orderBy(priority, "key")
        .limit(_SAMPLES_PER_SHARD * num_shards)
        .select("key")
    )
    tile = ntile(num_shards).over(Window.partitionBy(isnull("key")).orderBy("key"))
    min_keys = (
        sample.withColumn("tile", tile).groupBy("tile").agg(F.min("key")).collect()
    )
    bounds = [key for _, key in sorted(min_keys)[1:]]
    return range_index(col("key"), bounds, "string")


def _digest(content: bytes) -> str:
    return f"sha256:{hashlib.sha256(content).hexdigest()}"


def _record_id(*key_parts: Any) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts))}>"


def _target_uri(url: str) -> str:
    return quote(url, safe=_URL_SAFE_CHARS) or _FALLBACK_URL


def _encode_gzip_member(
    headers: dict[str, Any], block: bytes, layout: ArchiveConfig
) -> bytes:
    """Encode a WARC record as a gzip member, omitting headers whose value is ``None``."""
    headers = headers | {
        "WARC-Date": layout.date,
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + b"\r\n\r\n"
    return zlib.compress(record, layout.compression_level, wbits=31)


def _file_header(filename: str, layout: ArchiveConfig) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename, layout.date),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _encode_gzip_member(
        headers, b"software: ridemix\r\nformat: WARC File Format 1.1\r\n", layout
    )


def _encode_page_records(batches: Batches, layout: ArchiveConfig) -> Iterator[bytes]:
    previous_key, duplicate_index = None, 0
    pages = (
        page
        for batch in rebatch_by_bytes(batches, "payload", _BLOCK_BYTES)
        for page in batch.to_pylist()
    )
    for page in pages:
        page_key = (page["page_id"], page["url"], page["digest"])
        previous_key, duplicate_index = page_key, (
            duplicate_index + 1 if page_key == previous_key else 0
        )
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(*page_key, duplicate_index),
            "WARC-Target-URI": _target_uri(page["url"]),
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http;msgtype=response",
            "Page-ID": page["page_id"],
        }
        payload = page["payload"]
        original = page["original"]
        original_key = original and (
            original["page_id"],
            original["url"],
            page["digest"],
        )
        if original_key and (duplicate_index or original_key != page_key):
            payload = b""
            headers |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": _record_id(*original_key, 0),
                "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
                "WARC-Refers-To-Date": layout.date,
                "Refers-To-Page-ID": original["page_id"],
            }
        http_prefix = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        block = b"%bContent-Length: %d\r\n\r\n%b" % (http_prefix, page["size"], payload)
        yield _encode_gzip_member(headers, block, layout)


def _write_shards(batches: Batches, folder: str, layout: ArchiveConfig) -> Batches:
    fs, root = resolve_file_system(folder)
    for shard, shard_batches in group_sorted_batches(batches, "shard"):
        fs.create_dir(root)
        members = _encode_page_records(shard_batches, layout)
        member = next(members)
        for file_index in count():
            filename = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
            temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}.open"
            header = _file_header(filename, layout)
            checksum = hashlib.sha256(header)
            size = len(header)
            record_count = 0
            with fs.open_output_stream(
                temp_path, None, buffer_size=_BLOCK_BYTES
            ) as stream:
                stream.write(header)
                while member and (
                    not record_count or size + len(member) <= layout.max_file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    size, record_count, member = (
                        size + len(member),
                        record_count + 1,
                        next(members, None),
                    )
            fs.move(temp_path, f"{root}/{filename}")
            entry = {
                "file": filename,
                "shard": shard,
                "records": record_count,
                "bytes": size,
            }
            yield pa.RecordBatch.from_pylist([entry | {"sha256": checksum.hexdigest()}])
            if not member:
                break


def _parse_records(stream: BinaryIO, filename: str) -> Iterator[dict[str, Any]]:
    while version := stream.readline():
        if version != b"WARC/1.1\r\n":
            raise ValueError(f"{filename} has no record where one should start")
        header_lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
        headers = dict(line.split(": ", 1) for line in header_lines)
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != b"\r\n\r\n"
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} of {filename} is damaged"
            )
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_headers, _, payload = block.partition(b"\r\n\r\n")
        is_response = headers["WARC-Type"] == "response"
        digest = _digest(payload) if is_response else headers["WARC-Payload-Digest"]
        page_id = headers.get("Page-ID")
        refers_to = headers.get("Refers-To-Page-ID")
        yield {
            "file": filename,
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "page_id": page_id and int(page_id),
            "url": headers["WARC-Target-URI"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": (
                len(payload) if is_response else int(http_headers.rpartition(b" ")[2])
            ),
            "payload_digest": digest.removeprefix("sha256:"),
            "payload": payload if is_response else None,
        }


def _read_files(batches: Batches, folder: str) -> Batches:
    fs, root = resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        filename = entry["file"]
        buffer = []
        buffer_bytes = 0
        record_count = 0
        with fs.open_input_stream(f"{root}/{filename}", None) as compressed_stream:
            for record in _parse_records(
                gzip.GzipFile(fileobj=compressed_stream), filename
            ):
                buffer.append(record)
                buffer_bytes, record_count = (
                    buffer_bytes + record["payload_bytes"] + 500,
                    record_count + 1,
                )
                if buffer_bytes >= _BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffer_bytes = [], 0
        if record_count != entry["records"]:
            raise ValueError(
                f"{filename} has {record_count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
