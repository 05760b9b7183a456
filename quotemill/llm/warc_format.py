"""Serialize and parse WARC 1.1 records, one per gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

from quotemill.session import ship_module_to_executors

ship_module_to_executors(__name__)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16
_MAX_HEADER_BYTES = 1 << 24


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one well-formed record."""


@dataclass
class Record:
    """A WARC record at byte `offset` in its file, with lowercase field names. `error` is set if it is corrupt."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as `sha1:<base32>` for a WARC header."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_header(first_line: str, fields: dict[str, object]) -> bytes:
    """Build a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def build_compressed_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length to the header."""
    block_fields = {
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    return zlib.compress(
        build_header("WARC/1.1", fields | block_fields) + block + _BLANK_LINE,
        wbits=_GZIP_WINDOW,
    )


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _digest_matches(expected: str | None, content: bytes) -> bool:
    if expected is None:
        return True
    algorithm, _, value = expected.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


class _GzipMemberReader:
    """Decompresses a file's gzip members sequentially, only as far as the current record requires."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._unread = b""

    def next_offset(self) -> int | None:
        """Return the byte offset of the next member, or None at EOF."""
        self._unread = self._unread or self._file.read(_READ_BYTES)
        return self._file.tell() - len(self._unread) if self._unread else None

    def pieces(self) -> Iterator[bytes]:
        """Yield the next member's decompressed content in bounded chunks. zlib verifies the CRC at the end."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof:
            compressed = self._unread or self._file.read(_READ_BYTES)
            chunk = decompressor.decompress(compressed, _READ_BYTES)
            if not (compressed or chunk):
                raise CorruptRecordError("the file ends inside the record")
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def resume_after(self, offset: int) -> None:
        """Skip to the next gzip magic number after `offset`, which may mark the start of a member."""
        self._file.seek(offset + 1)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (chunk := self._file.read(_READ_BYTES)):
            buffer = buffer[-2:] + chunk
        self._unread = b"".join(buffer.partition(_GZIP_MAGIC)[1:])


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """The fields and block of a member. Only Content-Length says where the block ends."""
    content = bytearray()
    for chunk in chunks:
        content += chunk
        if _BLANK_LINE in content or len(content) > _MAX_HEADER_BYTES:
            break
    header, blank_line, content = content.partition(_BLANK_LINE)
    fields = _parse_fields(header)
    if not (
        header.startswith(b"WARC/")
        and blank_line
        and re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    ):
        raise CorruptRecordError("no WARC header with a Content-Length")
    length = int(fields["content-length"])
    for chunk in chunks:
        content += chunk
        if len(content) > length + len(_BLANK_LINE):
            break
    if content[length:] != _BLANK_LINE:
        raise CorruptRecordError("the record does not end where Content-Length says")
    return fields, bytes(content[:length])


def _verify_record(offset: int, fields: dict[str, str], block: bytes) -> Record:
    record = Record(offset, fields, payload=block)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, record.payload = block.partition(_BLANK_LINE)
        record.http_fields = _parse_fields(http_header)
    has_payload = fields.get("warc-type") != "revisit"
    if not _digest_matches(fields.get("warc-block-digest"), block):
        record.error = "the block does not match its digest"
    elif has_payload and not _digest_matches(
        fields.get("warc-payload-digest"), record.payload
    ):
        record.error = "the payload does not match its digest"
    return record


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream a file's records in order, one in memory at a time. Each corrupt region yields one error record."""
    reader = _GzipMemberReader(file)
    in_corrupt_region = False
    while (offset := reader.next_offset()) is not None:
        try:
            fields, block = _parse_member(reader.pieces())
        except (CorruptRecordError, zlib.error) as exc:
            if not in_corrupt_region:
                yield Record(offset, error=str(exc))
            in_corrupt_region = True
            reader.resume_after(offset)
        else:
            in_corrupt_region = False
            yield _verify_record(offset, fields, block)
