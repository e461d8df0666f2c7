"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS
END_OF_RECORD = END_OF_HEADERS = b"\r\n\r\n"

CHUNK_BYTES = 1 << 13
MAX_HEADER_BYTES = 1 << 20
MAX_BLOCK_BYTES = 1 << 30
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A record and its byte ``offset`` in the archive. Header names are lowercase; ``problem`` is None if valid."""

    offset: int
    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


class _FramingError(ValueError):
    """Raised when a valid gzip member doesn't contain exactly one record."""


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format (``sha1:<base32>``)."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(
    headers: Mapping[str, object], block: bytes, level: int = 4
) -> bytes:
    """Serialize and gzip a record, adding the block's digest and length. Headers set to None are omitted."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + END_OF_HEADERS + block + END_OF_RECORD,
        level,
        GZIP_WBITS,
    )


def read_records(
    archive: BinaryIO, max_block_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[Record]:
    """Stream all records from an archive, keeping one in memory at a time.

    Records with invalid framing or digests, or a block larger than ``max_block_bytes``, are yielded with ``problem``
    set. Each byte range that can't be decompressed is reported the same way, and reading resumes at the next member.
    """
    offset, unread, is_resyncing = 0, b"", False
    while unread := unread or archive.read(CHUNK_BYTES):
        member = _GzipMemberReader(archive, unread)
        try:
            record = _read_member(
                io.BufferedReader(member, CHUNK_BYTES), offset, max_block_bytes
            )
        except (zlib.error, EOFError) as error:
            if not is_resyncing:
                yield Record(offset, {}, None, f"damaged gzip member: {error}")
            offset, unread, is_resyncing = _seek_member(archive, offset + 1), b"", True
        else:
            yield record
            unread, is_resyncing = member.inflater.unused_data, False
            offset = archive.tell() - len(unread)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, archive: BinaryIO, unread: bytes):
        self.archive, self.unread = archive, unread
        self.inflater = zlib.decompressobj(GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.inflater.eof:
            compressed = self.unread or self.archive.read(CHUNK_BYTES)
            decompressed = self.inflater.decompress(compressed, len(buffer))
            self.unread = self.inflater.unconsumed_tail
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed and not self.inflater.eof:
                raise EOFError("the archive ends inside it")
        return 0


def _read_member(
    stream: io.BufferedReader, offset: int, max_block_bytes: int
) -> Record:
    headers = {}
    try:
        headers = _read_headers(stream)
        length = headers.get("content-length", "")
        if not (
            length.isdecimal() and len(length) < 20 and int(length) <= max_block_bytes
        ):
            raise _FramingError("Content-Length is missing, not a number or too large")
        block = stream.read(int(length))
        if stream.read(len(END_OF_RECORD) + 1) != END_OF_RECORD:
            raise _FramingError("the member doesn't end where Content-Length says")
    except _FramingError as error:
        while stream.read(CHUNK_BYTES):
            pass
        return Record(offset, headers, None, str(error))

    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(END_OF_HEADERS)[2] if is_http else block
    if not _digest_matches(headers.get("warc-block-digest"), block):
        return Record(offset, headers, payload, "wrong block digest")
    if headers.get("warc-type") == "revisit":
        return Record(offset, headers, None, None)
    if not _digest_matches(headers.get("warc-payload-digest"), payload):
        return Record(offset, headers, payload, "wrong payload digest")
    return Record(offset, headers, payload, None)


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    if not stream.readline(32).startswith(b"WARC/"):
        raise _FramingError("no WARC version line")
    headers = {}
    name = None
    remaining_bytes = MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += " " + text.strip()
        elif ":" in text:
            name, _, value = text.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t\r\n")
        else:
            raise _FramingError("malformed or oversized headers")
    return headers


def _digest_matches(expected: str | None, data: bytes) -> bool:
    """Check ``data`` against a base32 or hexadecimal digest. Digests are optional, so None always matches."""
    if expected is None:
        return True
    algorithm, _, value = expected.lower().replace("-", "").rstrip("=").partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return False
    digest = hashlib.new(algorithm, data).digest()
    return value in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _seek_member(archive: BinaryIO, position: int) -> int:
    """Seek to the next gzip magic number from ``position``, or to EOF if there is none, and return the offset."""
    while True:
        archive.seek(position)
        window = archive.read(CHUNK_BYTES + len(GZIP_MAGIC) - 1)
        if (magic_index := window.find(GZIP_MAGIC)) >= 0:
            return archive.seek(position + magic_index)
        if len(window) <= CHUNK_BYTES:
            return archive.tell()
        position += CHUNK_BYTES
