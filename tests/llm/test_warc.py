"""Tests for WARC archives: round trips, file layout, incomplete writes and corruption."""

from __future__ import annotations

import gzip
import hashlib
import shutil
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from ridemix.llm.warc import ArchiveConfig, read_archive, read_manifest, write_archive
from tests.llm.corpus import documents, generate_text
from tests.support import NO_BROADCAST_CONF, assert_same_rows, settings

SCHEMA = "page_id bigint, url string, html string"
LAYOUT = ArchiveConfig(shards=4, max_file_bytes=6000)
COMMON_HTML = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 10


def generate_pages() -> list[tuple]:
    rng = Random(0)
    pages = [
        (
            i,
            f"https://example.org/{rng.randrange(50)}",
            generate_text(rng, 60) if i % 3 else COMMON_HTML,
        )
        for i in range(-3, 150)
    ]
    pages += [
        (200 + i, None, html)
        for i, html in enumerate([None, "", "x" * 99, "é" * 50] * 2)
    ]
    return [
        *pages,
        *(
            pages[1],
            (None, "", COMMON_HTML),
            (300, "http://a.example/ü \r\nWARC-Type: x", "small"),
        ),
        (301, "https://example.org/" + "long/" * 200, generate_text(rng, 200_000)),
    ]


def read_warc_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_archive(documents(spark, generate_pages(), SCHEMA), str(archive_dir), LAYOUT)
    return archive_dir


def test_round_trip_keeps_all_pages_and_stores_duplicates_as_revisits(spark, archive):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(
        generate_pages(), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        metadata = (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        if payload in first_id_by_payload and len(payload) >= 100:
            expected.append((*metadata, "revisit", first_id_by_payload[payload], None))
        else:
            first_id_by_payload[payload] = page_id
            expected.append((*metadata, "response", None, payload))
    rows = read_archive(spark, str(archive)).collect()
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert_same_rows(
        [tuple(row[column] for column in columns) for row in rows], expected
    )
    assert len({row.record_id for row in rows}) == len(rows)


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = read_manifest(spark, str(archive)).collect()
    assert len(files) > len({entry.shard for entry in manifest}) > 1
    assert sorted(path.name for path in archive.iterdir()) == ["manifest", *files]
    assert {entry.file: entry.sha256 for entry in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert all(
        len(files[entry.file]) <= LAYOUT.max_file_bytes or entry.records == 1
        for entry in manifest
    )
    for content in files.values():
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
    rows = sorted(read_archive(spark, str(archive)).collect(), key=lambda row: row.file)
    keys = [(row.url, row.page_id) for row in rows if row.url.startswith("https")]
    assert keys == sorted(keys)


def test_write_is_deterministic_and_does_not_overwrite(spark, archive, tmp_path):
    pages_df = documents(spark, generate_pages()[::-1], SCHEMA).repartition(7)
    with settings(spark, NO_BROADCAST_CONF):
        write_archive(pages_df, str(tmp_path / "again"), LAYOUT)
    assert read_warc_files(tmp_path / "again") == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(archive), LAYOUT)


def test_rejects_incomplete_or_corrupt_archive(spark, archive, tmp_path):
    shutil.copytree(
        archive, tmp_path / "stopped", ignore=shutil.ignore_patterns("*_SUCCESS*")
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path / "stopped"))

    shutil.copytree(archive, tmp_path / "damaged")
    name, content = read_warc_files(archive).popitem()
    # Deliberately corrupt one HTTP status line.
    corrupted = gzip.decompress(content).replace(b"200 OK", b"404 NO", 1)
    (tmp_path / "damaged" / name).write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="is damaged"):
        read_archive(spark, str(tmp_path / "damaged")).collect()


def test_empty_table(spark, tmp_path):
    write_archive(documents(spark, [], SCHEMA), str(tmp_path / "empty"))
    assert read_archive(spark, str(tmp_path / "empty")).collect() == []
