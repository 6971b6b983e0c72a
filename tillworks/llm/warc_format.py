"""Serialise and parse WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

from tillworks.errors import InputError

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 31


@dataclass(frozen=True)
class WarcRecord:
    headers: Mapping[str, str]
    block: bytes

    def compressed(self, level: int) -> bytes:
        """Gzip the record, recomputing its length and block digest and omitting null headers."""
        headers = {
            **self.headers,
            "WARC-Block-Digest": compute_labelled_digest(self.block),
            "Content-Length": len(self.block),
        }
        lines = (
            f"{name}: {value}" for name, value in headers.items() if value is not None
        )
        header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            _DOUBLE_CRLF.join([header_bytes, self.block, b""]), level, _GZIP_WBITS
        )


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id (a UUIDv5 URN) derived from ``key_parts``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ':'.join(map(str, key_parts))).urn}>"


def compute_labelled_digest(content: bytes) -> str:
    return f"sha256:{base64.b32encode(hashlib.sha256(content).digest()).decode()}"


def digest_to_hex(labelled_digest: str) -> str:
    return base64.b32decode(labelled_digest.removeprefix("sha256:")).hex()


def build_http_header(content_length: int) -> bytes:
    prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return f"{prefix}{content_length}".encode() + _DOUBLE_CRLF


def parse_http_response(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP response into its headers and body."""
    header_bytes, _, body = block.partition(_DOUBLE_CRLF)
    return _fields(header_bytes.split(b"\r\n")[1:]), body


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from a decompressed WARC stream, raising on truncated or corrupt records."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise InputError(f"expected a WARC record, found {version[:40]!r}")
        headers = _fields(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != _DOUBLE_CRLF or headers[
            "WARC-Block-Digest"
        ] != compute_labelled_digest(block):
            raise InputError(f"the record {headers['WARC-Record-ID']} is damaged")
        yield WarcRecord(headers, block)


def _fields(lines: list[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)
