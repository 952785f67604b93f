"""Read and write WARC 1.1 response and revisit records, with one gzip member per record."""

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from string import punctuation
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n"
)
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"


def format_record(capture: Mapping, date: str, content_type: str) -> bytes:
    """Serialize a gzipped record with generated headers, as a revisit if ``original_id`` is set."""
    is_revisit = capture["original_id"] is not None
    http_header = _HTTP_HEADER_TEMPLATE.format(
        content_type, capture["payload_bytes"]
    ).encode()
    block = http_header if is_revisit else http_header + capture["payload"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(capture['digest']).decode()}",
        "WARC-Block-Digest": f"sha1:{_digest(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": capture["original_id"],
            "WARC-Refers-To-Target-URI": _encode_uri(capture["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    header_lines = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    record = _BLANK_LINE.join(
        ["\r\n".join(["WARC/1.1", *header_lines]).encode(), block, b""]
    )
    return gzip.compress(record, compresslevel=1, mtime=0)


def parse_archive(content: bytes) -> Iterator[dict]:
    """Yield response and revisit records from a plain or gzipped archive, skipping other types."""
    for headers, block in _iter_records(content):
        record_type = headers.get("warc-type")
        if record_type not in ("response", "revisit"):
            continue
        payload = None
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2].upper()
        if record_type == "response":
            is_http = headers.get("content-type", "").startswith("application/http")
            payload = block.partition(_BLANK_LINE)[2] if is_http else block
            digest = _digest(payload)
        page_id = headers.get("warc-page-id", "")
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": record_type,
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
            "payload_digest": digest,
            "payload_bytes": None if payload is None else len(payload),
            "payload": payload,
        }


def _iter_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}")
        headers, name = {}, ""
        while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
            if line[0] in " \t":
                headers[name] = f"{headers[name]} {line.strip()}".strip()
            else:
                raw_name, _, value = line.partition(":")
                name = raw_name.lower()
                headers[name] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        expected_digest = headers.get("warc-block-digest", "").removeprefix("sha1:")
        is_base32_sha1 = len(expected_digest) == 32
        if stream.read(4) != _BLANK_LINE or (
            is_base32_sha1 and expected_digest.upper() != _digest(block)
        ):
            raise ValueError(
                f"WARC record {headers.get('warc-record-id')} is cut off or damaged"
            )
        yield headers, block


def _digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _encode_uri(url: str | None) -> str:
    """Percent-encode characters that are unsafe in a header line."""
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL
