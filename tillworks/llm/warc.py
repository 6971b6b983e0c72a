"""Read and write sharded WARC archives that are byte-for-byte reproducible from their pages.

Pages are range-partitioned by ``page_id`` into shards of roughly equal byte size and sorted. One
task writes each shard, rolling over to a new file when the compressed size would exceed a limit.
Each file is renamed to its final path only once complete, and the archive is readable only after
its manifest has been committed. Writes are idempotent: a retried task writes the same bytes to the
same paths, so executor loss is safe.
"""

import gzip
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.errors import InputError, OutputError
from tillworks.llm import warc_format
from tillworks.llm.batches import CHUNK_BYTES
from tillworks.llm.corpus import hash_fraction, id_sort_key
from tillworks.llm.warc_format import WarcRecord, compute_labelled_digest, record_id
from tillworks.operators.joins import look_up
from tillworks.runtime import collect_summary, distribute_library, working_tables
from tillworks.sources import files

MANIFEST = "manifest"

_SORT_KEY = ("page_order", "page_digest")
_MANIFEST_SCHEMA = """
    file string, records bigint, bytes bigint, sha256 string, first_id bigint, last_id bigint
"""
_RECORD_SCHEMA = """
    page_id bigint, url string, record_type string, record_id string, refers_to_record string,
    payload_digest string, payload_bytes bigint, payload binary, file string
"""
_MAX_SHARDS = 25_000
_SAMPLES_PER_SHARD = 16
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, file size and record settings for a WARC archive.

    Files hold at most ``file_bytes`` compressed bytes, unless a single record is larger. ``shards``
    is the target shard count, adjusted to keep the payload size per shard within ``shard_bytes``.
    Records use the fixed ``date``, since wall-clock time would make the output non-deterministic.
    """

    file_bytes: int = 10**9
    shards: int = 512
    shard_bytes: tuple[int, int] = (4 << 20, 4 << 30)
    min_revisit_bytes: int = 100
    compression_level: int = 4
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages_df: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the rest, including duplicates of that row, as revisit records. Null
    html becomes an empty payload, null ids sort last, and whitespace in URLs is percent-encoded.
    ``output_dir`` must be new or empty, on a file system that both Spark and Arrow can access.
    Empty input produces an empty manifest.
    """
    spark = pages_df.sparkSession
    if files.glob(spark, output_dir, "*"):
        raise OutputError(
            f"{output_dir} is not empty; an archive needs a folder of its own"
        )
    distribute_library(spark)
    uri = files.to_arrow_uri(spark, output_dir)
    records_df = pages_df.select(
        id_sort_key("page_id").alias("page_order"),
        F.xxhash64("page_id", "url", F.isnull("url"), "html").alias("page_digest"),
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    with working_tables(spark) as materialize:
        metadata_cols = {
            "bytes": F.octet_length("payload"),
            "sha256": F.sha2("payload", 256),
        }
        index_df = materialize(records_df.withColumns(metadata_cols).drop("payload"))
        shard_col, num_shards = _compute_range_shards(index_df, layout)
        # Each reference row sorts just before its page, so payloads are shuffled once and never
        # joined.
        references_df = _find_revisit_originals(index_df, layout.min_revisit_bytes)
        sorted_df = (
            records_df.unionByName(references_df, allowMissingColumns=True)
            .withColumn("shard", shard_col)
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions("shard", *_SORT_KEY, F.isnotnull("payload"))
        )
        schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, rows in itertools.groupby(
                _iter_rows(batches), itemgetter("shard")
            ):
                yield pa.RecordBatch.from_pylist(
                    list(_write_shard(shard_id, rows, uri, layout)), schema
                )

        sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.json(
            f"{output_dir}/{MANIFEST}"
        )
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each committed file's name, page count, size, SHA-256 and first and last page id."""
    if not files.exists(spark, f"{archive_dir}/{MANIFEST}/_SUCCESS"):
        raise InputError(f"{archive_dir} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{archive_dir}/{MANIFEST}", mode="FAILFAST"
    )


def read_archive(
    spark: SparkSession, archive_dir: str, payloads: bool = True
) -> DataFrame:
    """Read page records from the files in the manifest, verifying file and record digests.

    Revisit records report the digest and size of the full payload but have a null ``payload``. If
    ``payloads`` is false, ``payload`` is null for every record.
    """
    distribute_library(spark)
    manifest_df = read_manifest(spark, archive_dir).select("file", "sha256")
    uri = files.to_arrow_uri(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in _iter_rows(batches):
            rows, buffered_bytes = [], 0
            for record in _read_warc_file(uri, entry["file"], entry["sha256"]):
                rows.append(_record_to_row(record, payloads) | {"file": entry["file"]})
                buffered_bytes += len(record.block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Add ``refers_to``: for a revisit, the ``page_id`` of the response that holds its payload."""
    responses_df = records_df.where(F.col("record_type") == "response").select(
        F.col("record_id").alias("holder"), F.col("page_id").alias("refers_to")
    )
    keyed_df = records_df.withColumn(
        "holder", F.coalesce("refers_to_record", "record_id")
    )
    refers_to = F.when(F.isnotnull("refers_to_record"), F.col("refers_to")).alias(
        "refers_to"
    )
    return look_up(keyed_df, responses_df, ["holder"]).select(
        *records_df.columns, refers_to
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _compute_range_shards(
    index_df: DataFrame, layout: ArchiveLayout
) -> tuple[Column, int]:
    """Return a shard id expression and the number of shards.

    Spark's range partition boundaries vary between runs, so these come from a deterministic
    hash-based sample, weighted by payload size.
    """
    total_bytes = index_df.agg(F.sum("bytes")).first()[0] or 0
    target_bytes = max(
        float(np.clip(total_bytes / layout.shards, *layout.shard_bytes)),
        total_bytes / _MAX_SHARDS,
    )
    sampled_df = index_df.where(
        hash_fraction(*_SORT_KEY) * (target_bytes / _SAMPLES_PER_SHARD) < F.col("bytes")
    )
    samples = collect_summary(
        sampled_df.select(*_SORT_KEY).distinct(), 2 * _SAMPLES_PER_SHARD * _MAX_SHARDS
    )
    bounds = np.array(
        sorted(map(tuple, samples))[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD], "i8,i8"
    )

    @F.arrow_udf("int")
    def assign_shard(page_order: pa.Array, page_digest: pa.Array) -> pa.Array:
        keys = np.column_stack([page_order, page_digest]).view(bounds.dtype).ravel()
        return pa.array(np.searchsorted(bounds, keys, "right"), pa.int32())

    return assign_shard(*_SORT_KEY), len(bounds) + 1


def _find_revisit_originals(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicated payload to the ``original`` page that stores it."""
    eligible_df = index_df.where(F.col("bytes") >= min_bytes)
    originals_df = (
        eligible_df.groupBy("sha256")
        .agg(
            F.min(F.struct(*_SORT_KEY, "page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
    duplicates_df = look_up(
        eligible_df.select(*_SORT_KEY, "sha256"), originals_df, ["sha256"], "inner"
    )
    return duplicates_df.select(*_SORT_KEY, "original")


def _write_shard(
    shard_id: int, rows: Iterable[dict], uri: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write one shard as numbered files and yield a manifest entry for each."""
    fs, output_dir = FileSystem.from_uri(uri)
    fs.create_dir(output_dir)
    gzip_members = (
        (record.headers["WARC-Page-ID"], record.compressed(layout.compression_level))
        for record in _build_page_records(rows, layout.date)
    )
    page_id, member = next(gzip_members, (None, None))
    for file_index in itertools.count():
        if member is None:
            return
        filename = f"pages-{shard_id:05d}-{file_index:05d}.warc.gz"
        temp_path = f"{output_dir}/.{filename}.{uuid.uuid4().hex}.open"
        warcinfo = _build_warcinfo_record(filename, layout.date).compressed(
            layout.compression_level
        )
        entry = {
            "file": filename,
            "records": 0,
            "bytes": len(warcinfo),
            "first_id": page_id,
        }
        digest = hashlib.sha256(warcinfo)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            stream.write(warcinfo)
            while not entry["records"] or (
                member and entry["bytes"] + len(member) <= layout.file_bytes
            ):
                stream.write(member)
                digest.update(member)
                entry["records"] += 1
                entry["bytes"] += len(member)
                entry["last_id"] = page_id
                page_id, member = next(gzip_members, (None, None))
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield entry | {"sha256": digest.hexdigest()}


def _build_warcinfo_record(filename: str, date: str) -> WarcRecord:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(
        headers, b"software: tillworks\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_records(rows: Iterable[dict], date: str) -> Iterator[WarcRecord]:
    get_sort_key = itemgetter(*_SORT_KEY)
    for key, page_rows in itertools.groupby(rows, get_sort_key):
        original = None
        occurrence_counter = itertools.count()
        for row in page_rows:
            if row["payload"] is None:
                original = row["original"]
                continue
            headers = {
                "WARC-Type": "response",
                "WARC-Record-ID": record_id(*key, next(occurrence_counter), date),
                "WARC-Date": date,
                "WARC-Target-URI": _get_target_uri(row),
                "WARC-Page-ID": row["page_id"],
                "WARC-Payload-Digest": compute_labelled_digest(row["payload"]),
                "Content-Type": "application/http; msgtype=response",
            }
            http_header = warc_format.build_http_header(len(row["payload"]))
            original_record_id = original and record_id(
                *get_sort_key(original), 0, date
            )
            if original_record_id in (None, headers["WARC-Record-ID"]):
                yield WarcRecord(headers, http_header + row["payload"])
                continue
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original_record_id,
                "WARC-Refers-To-Target-URI": _get_target_uri(original),
                "WARC-Refers-To-Date": date,
            }
            yield WarcRecord(headers | revisit_headers, http_header)


def _get_target_uri(page: dict) -> str:
    """Return the escaped URL, or a URN built from the page id, as WARC requires a target URI."""
    url = (
        page["url"]
        or f"urn:page:{'unknown' if page['page_id'] is None else page['page_id']}"
    )
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _read_warc_file(
    uri: str, filename: str, expected_sha256: str
) -> Iterator[WarcRecord]:
    fs, archive_dir = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{archive_dir}/{filename}", compression=None) as stream:
        reader = _HashingReader(stream)
        for record in warc_format.read_records(
            io.BufferedReader(gzip.GzipFile(fileobj=reader))
        ):
            if record.headers["WARC-Type"] != "warcinfo":
                yield record
    if reader.digest.hexdigest() != expected_sha256:
        raise InputError(f"{filename} is not the file that the manifest lists")


class _HashingReader:
    def __init__(self, stream: pa.NativeFile):
        self.stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self.stream.read(size)
        self.digest.update(content)
        return content


def _record_to_row(record: WarcRecord, include_payload: bool) -> dict:
    headers, (http_headers, payload) = record.headers, warc_format.parse_http_response(
        record.block
    )
    is_response = headers["WARC-Type"] == "response"
    if (
        is_response
        and compute_labelled_digest(payload) != headers["WARC-Payload-Digest"]
    ):
        raise InputError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {
        "page_id": int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_digest": warc_format.digest_to_hex(headers["WARC-Payload-Digest"]),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response and include_payload else None,
    }
