"""Test that WARC archives round-trip losslessly and are byte-for-byte deterministic."""

import gzip
import hashlib
from pathlib import Path

import pytest

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows
from tillworks.errors import InputError, OutputError
from tillworks.llm import queries, queries_sql, warc
from tillworks.runtime import create_summary_df

SMALL_FILE_LAYOUT = warc.ArchiveLayout(file_bytes=6000, shard_bytes=(20_000, 20_000))
DUPLICATE_HTML = f"<p>{generate_text('copied', 50)}</p>"
# Synthetic pages, some of which embed WARC delimiters and headers.
PAGES = [
    *(
        (
            n,
            f"https://example.com/{n}",
            DUPLICATE_HTML if n % 3 == 2 else generate_text(n, 70),
        )
        for n in range(150)
    ),
    (200, None, None),
    (201, "https://example.com/a b\r\nWARC-Type: revisit", ""),
    (
        202,
        "https://example.com/ş",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n😀\x00",
    ),
    (203, "", generate_text("long", 100_000)),
    *((n, "https://example.com/", "é" * 49 + "a") for n in (204, 205)),
    *((n, "https://example.com/", "é" * 50) for n in (207, 206, 206, None)),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_summary_df(spark, rows, "page_id bigint, url string, html string")
    )


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("archive") / "my pages"
    warc.write_archive(
        create_pages_df(spark, PAGES), str(archive_dir), SMALL_FILE_LAYOUT
    )
    return archive_dir


def test_pages_round_trip_as_response_or_revisit_records(spark, archive):
    records = warc.resolve_revisits(warc.read_archive(spark, str(archive))).collect()
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        record_fields = (
            ("revisit", first_id_by_payload[payload], None)
            if payload in first_id_by_payload
            else ("response", None, payload)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
        if len(payload) >= 100:
            first_id_by_payload.setdefault(payload, page_id)
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert_same_rows(
        [[record[name] for name in columns] for record in records], expected
    )
    assert len({record.record_id for record in records}) == len(PAGES)
    assert "https://example.com/a%20b%0D%0AWARC-Type:%20revisit" in {
        record.url for record in records
    }


def test_files_are_range_partitioned_and_roll_over_at_size_limit(spark, archive):
    manifest = sorted(warc.read_manifest(spark, str(archive)).collect())
    files = read_files(archive)
    assert {entry.file: entry.bytes for entry in manifest} == {
        name: len(files[name]) for name in files
    }
    assert all(
        entry.bytes <= SMALL_FILE_LAYOUT.file_bytes or entry.records == 1
        for entry in manifest
    )
    assert 1 < len({entry.file.split("-")[1] for entry in manifest}) < len(manifest)
    ids = [
        n
        for entry in manifest
        for n in (entry.first_id, entry.last_id)
        if n is not None
    ]
    assert ids == sorted(ids) and sum(entry.records for entry in manifest) == len(PAGES)
    assert gzip.decompress(files[manifest[0].file]).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )


def test_output_is_independent_of_input_order_and_partitioning(
    spark, archive, tmp_path
):
    warc.write_archive(
        create_pages_df(spark, PAGES[::-1]).repartition(5),
        str(tmp_path),
        SMALL_FILE_LAYOUT,
    )
    assert read_files(tmp_path) == read_files(archive)


def test_reads_only_committed_and_uncorrupted_files(spark, tmp_path):
    (entry,) = warc.write_archive(
        create_pages_df(spark, PAGES[:2]), str(tmp_path)
    ).collect()
    with pytest.raises(OutputError, match="not empty"):
        warc.write_archive(create_pages_df(spark, PAGES), str(tmp_path))
    (tmp_path / f".{entry.file}.lost.open").write_bytes(b"what a lost task left behind")
    assert warc.read_archive(spark, str(tmp_path)).count() == 2
    (tmp_path / entry.file).write_bytes(2 * (tmp_path / entry.file).read_bytes())
    with pytest.raises(Exception, match="not the file that the manifest lists"):
        warc.read_archive(spark, str(tmp_path)).collect()
    (tmp_path / warc.MANIFEST / "_SUCCESS").unlink()
    with pytest.raises(InputError, match="no committed archive"):
        warc.read_archive(spark, str(tmp_path))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.write_archive(create_pages_df(spark, []), str(tmp_path)).count() == 0
    assert warc.resolve_revisits(warc.read_archive(spark, str(tmp_path))).count() == 0


def test_archive_listing_matches_sql(spark, medium):
    assert_matches_sql(
        queries.archived_pages(spark, medium), queries_sql.ARCHIVE_LISTING, medium
    )
