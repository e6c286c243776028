"""Serialization and parsing of individual WARC records and the HTTP messages they contain."""

import gzip
import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping

HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HEADER_END_RE = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_RE = re.compile(
    rb"^transfer-encoding:.*\bchunked\s*$", re.IGNORECASE | re.MULTILINE
)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers set to ``None`` and percent-encoding control characters in values."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    lines = [
        re.sub(r"[\x00-\x1f]", lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and block. Raises ``ValueError`` on reaching corrupt data."""
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for version_line in filter(bytes.strip, stream):
            if not version_line.startswith(b"WARC/"):
                raise ValueError("not a record")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
                if headers and line[0] in " \t":
                    headers[next(reversed(headers))] += " " + line.strip()
                else:
                    name, _, value = line.partition(":")
                    headers[name.lower()] = value.strip()
            length = int(headers.get("content-length", ""))
            block = b"".join(_read_at_most(stream, length))
            if len(block) != length:
                raise ValueError("truncated record")
            yield headers, block
    except (OSError, EOFError, zlib.error) as error:
        raise ValueError("broken compression") from error


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding any chunked encoding. Raises ``ValueError`` on malformed framing."""
    header_end = _HEADER_END_RE.search(message)
    if not header_end:
        raise ValueError("broken HTTP head")
    offset, chunks = header_end.end(), []
    if not _CHUNKED_ENCODING_RE.search(message, 0, offset):
        return message[offset:]
    while size_line := _CHUNK_SIZE_RE.match(message, offset):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if start == end:
            return b"".join(chunks)
        if message[end : end + 2] != b"\r\n":
            break
        chunks.append(message[start:end])
        offset = end + 2
    raise ValueError("broken chunk framing")


def _read_at_most(stream: io.BufferedIOBase, length: int) -> Iterator[bytes]:
    """Yield up to ``length`` bytes in bounded reads, so a corrupt length cannot trigger an oversized allocation."""
    while length > 0 and (chunk := stream.read(min(length, 2**24))):
        length -= len(chunk)
        yield chunk
