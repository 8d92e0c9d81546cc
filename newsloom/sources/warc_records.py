"""WARC record parsing and boundary detection within a byte range, for the crawl archive source."""

import base64
import contextlib
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 2**29

_CHUNK_BYTES = 2**20
_COMPRESSED_CHUNK_BYTES = 2**14
_GZIP = b"\x1f\x8b\x08"
_WARC = b"WARC/"
_RECORD_END = b"\r\n\r\n"
_WARC_HEADER = re.compile(
    rb"WARC/\d+\.\d+\r\n((?:(?:[\w-]+:|[ \t])[^\r\n]*+\r\n)++)\r\n"
)
_FIELD = re.compile(r"^([\w-]+):(.*)", re.MULTILINE)
_REQUIRED_HEADERS = ("warc-type", "warc-date", "content-length")
_HTTP_HEADER = re.compile(rb"HTTP/[\d.]+ +(-?\d{1,9})\b(.*?)\r?\n\r?\n", re.DOTALL)
_CHUNK_SIZE = re.compile(rb"(?:\r\n)?([0-9a-fA-F]{1,8})[^\r\n]*\r\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
# Charset labels that browsers treat as aliases of the legacy Thai encoding.
_THAI_CHARSETS = ("windows-874", "tis-620", "iso-8859-11", "dos-874")


class Record(NamedTuple):
    """A valid record, or a corrupt span described by `problem`.

    In a compressed file, `offset` points to the gzip member in which the record starts.
    """

    offset: int
    problem: str | None
    headers: dict[str, str] | None = None
    block: bytes = b""


def records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the file's records, starting at the first valid one between `start` and `end`, if any.

    When `start` is 0, corrupt data before that record is reported too. Records are delimited by
    their declared lengths; the parser searches for the next header only after corrupt data.
    """
    stream = _Stream(file, start, end)
    is_synced = start == 0
    prev_corrupt = False
    while stream.skip_line_ends() and (is_synced or stream.offset < end):
        record = _read_next_record(stream)
        if not record.problem:
            is_synced, stream.search_limit = True, None
        if is_synced and (record.headers or not prev_corrupt):
            yield record
        prev_corrupt = bool(record.problem)


def parse_http_response(block: bytes) -> tuple[int, str | None] | None:
    """Return an HTTP response's status and text (None for non-text media), or None if not HTTP."""
    if not (head := _HTTP_HEADER.match(block)):
        return None
    status = int(head[1])
    headers = dict(_fields(head[2]))
    body = block[head.end() :]
    content_type = headers.get("content-type", "text")
    if not re.search("text|html|xml", content_type, re.IGNORECASE):
        return status, None
    # Some crawlers decode the transfer and content encodings but leave their headers in place.
    if "chunked" in headers.get("transfer-encoding", "").lower() and _CHUNK_SIZE.match(
        body
    ):
        chunks, pos = [], 0
        while (size := _CHUNK_SIZE.match(body, pos)) and int(size[1], 16):
            chunks.append(body[size.end() : (pos := size.end() + int(size[1], 16))])
        body = b"".join(chunks)
    if headers.get("content-encoding"):
        with contextlib.suppress(zlib.error):
            body = zlib.decompressobj(zlib.MAX_WBITS | 32).decompress(
                body, MAX_RECORD_BYTES
            )
    charset_match = _CHARSET.search(f"{content_type} {body[:1024].decode('latin-1')}")
    charset = charset_match[1].lower() if charset_match else "utf-8"
    try:
        return status, body.decode(
            "cp874" if charset in _THAI_CHARSETS else charset, "replace"
        )
    except (LookupError, UnicodeError):
        return status, body.decode(errors="replace")


def _read_next_record(stream: "_Stream") -> Record:
    """Consume the next record or, if it is corrupt, skip to the next candidate header."""
    stream.fill(_CHUNK_BYTES)
    offset = stream.offset
    head = _WARC_HEADER.match(stream.data, 0, _CHUNK_BYTES)
    fields = _fields(head[1]) if head else []
    headers = dict(fields)
    names = [name for name, _ in fields]
    has_required_headers = all(names.count(name) == 1 for name in _REQUIRED_HEADERS)
    if not (
        has_required_headers and re.fullmatch("[0-9]{1,18}", headers["content-length"])
    ):
        problem = "no valid record header"
    elif (end := head.end() + int(headers["content-length"])) > MAX_RECORD_BYTES:
        problem = f"the record is larger than {MAX_RECORD_BYTES} bytes"
    else:
        stream.fill(end + len(_RECORD_END + _WARC))
        block = bytes(stream.data[head.end() : end])
        tail = bytes(stream.data[end : end + 9])
        # A truncated record may appear to end at a blank line inside a later record.
        is_complete = tail.startswith(_RECORD_END) and (
            _WARC.startswith(tail[4:]) or _WARC not in block
        )
        digest_ok = _verify_digest(block, headers.get("warc-block-digest", ""))
        if is_complete and (
            digest_ok or (digest_ok is None and offset not in stream.suspect)
        ):
            stream.skip(end)
            return Record(offset, None, headers, block)
        problem = (
            "the record fails its checksum" if is_complete else "the record is cut off"
        )
    stream.skip_to_next(_WARC)
    return Record(offset, problem, headers or None)


def _fields(raw_headers: bytes) -> list[tuple[str, str]]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    return [
        (name.lower(), value.strip(" \t\r")) for name, value in _FIELD.findall(unfolded)
    ]


def _verify_digest(block: bytes, digest_header: str) -> bool | None:
    """Check `block` against its digest. Return None if the digest is missing or unsupported."""
    algorithm, _, expected = digest_header.partition(":")
    if (name := algorithm.lower().replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return None
    digest = hashlib.new(name, block).digest()
    encoded = (
        encode(digest)
        for encode in (base64.b16encode, base64.b32encode, base64.b64encode)
    )
    return expected.upper().rstrip("=") in (
        value.decode().upper().rstrip("=") for value in encoded
    )


class _Stream:
    """A reader that buffers bytes in `data`, decompressing if needed, and tracks file offsets."""

    def __init__(self, file: BinaryIO, start: int, search_limit: int) -> None:
        self._file = file
        self._is_gzip = file.read(len(_GZIP)) == _GZIP
        self.search_limit = search_limit if start else None
        # Offsets of gzip members that failed their integrity check.
        self.suspect: set[int] = set()
        self.data, self._origins = bytearray(), deque()
        self._chunks = self._inflated(start) if self._is_gzip else self._plain(start)

    @property
    def offset(self) -> int:
        return self._origins[0][0]

    def fill(self, n_bytes: int) -> bool:
        while len(self.data) < n_bytes and (chunk := next(self._chunks, None)):
            self._origins.append((chunk[0], len(chunk[1])))
            self.data += chunk[1]
        return len(self.data) >= n_bytes

    def skip(self, n_bytes: int) -> None:
        del self.data[:n_bytes]
        while n_bytes > 0:
            offset, size = self._origins.popleft()
            if size > n_bytes:
                self._origins.appendleft(
                    (offset + n_bytes * (not self._is_gzip), size - n_bytes)
                )
            n_bytes -= size

    def skip_line_ends(self) -> bool:
        """Skip CR and LF bytes. Return False at end of file."""
        while self.fill(1) and self.data[0] in b"\r\n":
            self.skip(1)
        return bool(self.data)

    def skip_to_next(self, marker: bytes) -> None:
        """Advance at least one byte, up to where `marker` could next start in `data`."""
        index = self.data.find(marker, 1)
        self.skip(index if index > 0 else max(len(self.data) - len(marker), 1))

    def _plain(self, offset: int) -> Iterator[tuple[int, bytes]]:
        self._file.seek(offset)
        while data := self._file.read(_CHUNK_BYTES):
            yield offset, data
            offset += len(data)

    def _inflated(self, start: int) -> Iterator[tuple[int, bytes]]:
        """Yield decompressed chunks, buffering the end of each gzip member until it is checked."""
        offset = self._next_member(start)
        while (
            offset is not None
            and self._file.seek(offset) == offset
            and self._file.peek(1)
        ):
            inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)
            buffer = b""
            try:
                while not inflater.eof:
                    compressed = inflater.unconsumed_tail or self._file.read(
                        _COMPRESSED_CHUNK_BYTES
                    )
                    if (
                        not (data := inflater.decompress(compressed, _CHUNK_BYTES))
                        and not compressed
                    ):
                        break
                    if len(buffer := buffer + data) > 2 * _CHUNK_BYTES:
                        yield offset, buffer[:_CHUNK_BYTES]
                        buffer = buffer[_CHUNK_BYTES:]
            except zlib.error:
                self.suspect.add(offset)
            # Append a sentinel byte to a corrupt member so it is reported even without any output.
            if buffer := buffer + b"?" * (not inflater.eof):
                yield offset, buffer
            member_end = self._file.tell() - len(inflater.unused_data)
            offset = member_end if inflater.eof else self._next_member(offset + 1)

    def _next_member(self, offset: int) -> int | None:
        while self.search_limit is None or offset < self.search_limit:
            self._file.seek(offset)
            data = self._file.read(_COMPRESSED_CHUNK_BYTES + len(_GZIP))
            if (index := data.find(_GZIP)) >= 0 or not data:
                return offset + index if data else None
            offset += _COMPRESSED_CHUNK_BYTES
        return None
