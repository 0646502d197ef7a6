"""Encoding and parsing of WARC records (ISO 28500), uncompressed or one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping
from io import BytesIO
from typing import BinaryIO

# Magic bytes at the start of an uncompressed record and of a gzip member.
PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
MAGIC_BYTES = 10

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 2**13
# Limits on a valid record header. They bound the work spent on a false-positive magic match.
_MAX_HEADER_LINES = 256
_MAX_HEADER_BYTES = 2**24


def encode_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Encode a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return (
        record if gzip_level is None else zlib.compress(record, gzip_level, _GZIP_WBITS)
    )


def find_record_end(
    file: BinaryIO, offset: int, file_size: int, is_gzip: bool
) -> int | None:
    """Return the end offset of the record at ``offset``, or None if it is invalid or truncated."""
    file.seek(offset)
    try:
        is_complete = (
            _skip_gzip_member(file) if is_gzip else _skip_plain_record(file, file_size)
        )
    except (KeyError, ValueError, zlib.error):
        return None
    return file.tell() if is_complete else None


def read_record(
    file: BinaryIO, offset: int, is_gzip: bool
) -> tuple[dict[str, str], bytes, bytes]:
    """Read a record's fields (keyed by lowercase name), HTTP headers (if any) and raw payload."""
    file.seek(offset)
    stream = BytesIO(b"".join(_decompress_gzip_member(file))) if is_gzip else file
    fields = _read_header_fields(stream)
    block = stream.read(int(fields["content-length"]))
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, b"", block
    http_headers, _, payload = block.partition(_BLANK_LINE)
    return fields, http_headers, payload


def _skip_plain_record(file: BinaryIO, file_size: int) -> bool:
    content_length = int(_read_header_fields(file)["content-length"])
    if not 0 <= content_length <= file_size - file.tell():
        return False
    file.seek(content_length, 1)
    return file.read(len(_BLANK_LINE)) == _BLANK_LINE


def _skip_gzip_member(file: BinaryIO) -> bool:
    """Skip a gzip member and return whether it is exactly one record, buffering only the header."""
    header_bytes, decompressed_size = b"", 0
    for chunk in _decompress_gzip_member(file):
        decompressed_size += len(chunk)
        if len(header_bytes) < _MAX_HEADER_BYTES and _BLANK_LINE not in header_bytes:
            header_bytes += chunk
    header = BytesIO(header_bytes)
    content_length = int(_read_header_fields(header)["content-length"])
    return decompressed_size == header.tell() + content_length + len(_BLANK_LINE)


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    if not PLAIN_MAGIC.fullmatch(stream.read(MAGIC_BYTES)):
        raise ValueError("a WARC record must begin with its version")
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline(_MAX_HEADER_BYTES).decode(errors="replace")
        if line == "\r\n":
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
        else:
            break
    raise ValueError("a WARC header must be named fields and a blank line")


def _decompress_gzip_member(file: BinaryIO) -> Iterator[bytes]:
    """Yield the decompressed chunks of one gzip member, leaving the file at the member's end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    while not decompressor.eof:
        if not (chunk := file.read(_CHUNK_BYTES)):
            raise ValueError("the file ends within a gzip member")
        yield decompressor.decompress(chunk)
    file.seek(-len(decompressor.unused_data), 1)
