"""Low-level streaming I/O for WARC 1.1 files (ISO 28500)."""

import gzip
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from io import BufferedReader
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem

CHUNK_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"

# Exceptions raised when reading a truncated or malformed stream.
CORRUPTION_ERRORS = (EOFError, ValueError, zlib.error, gzip.BadGzipFile)


class Record(NamedTuple):
    """A WARC record: the raw header, its fields keyed by lowercase name, and an iterator over content block chunks."""

    header: bytes
    fields: dict[str, str]
    block: Iterator[bytes]


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + RECORD_END


def parse_header(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into fields keyed by lowercase name. Folded lines are joined."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in pairs if colon
    }


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Each block must be fully consumed before reading the next record."""
    while line := stream.readline(CHUNK_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:20]!r}")
        header = bytearray(line)
        while line.strip(b"\r\n"):
            header += (line := stream.readline(CHUNK_BYTES))
            if not line.endswith(b"\n") or len(header) > 64 * CHUNK_BYTES:
                raise EOFError("a header does not end")
        fields = parse_header(header)
        if not fields.get("content-length", "").isdecimal():
            raise ValueError("a record has no length")
        yield Record(
            bytes(header), fields, _read_chunks(stream, int(fields["content-length"]))
        )


def _read_chunks(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
            raise EOFError("a block does not end")
        remaining_bytes -= len(chunk)
        yield chunk


def gzip_member(chunks: Iterable[bytes], level: int) -> Iterator[bytes]:
    """Compress the chunks into a single gzip member, omitting the timestamp so that the output is deterministic."""
    compressor = zlib.compressobj(level, wbits=31)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


@contextmanager
def inflated(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it is single-member or multi-member gzip."""
    fs, fs_path = resolve_file_system(path)
    with BufferedReader(
        fs.open_input_stream(fs_path, compression=None), CHUNK_BYTES
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(b"\x1f\x8b")
            else stream
        )


@contextmanager
def published(path: str) -> Iterator[BinaryIO]:
    """Write to a temporary file and rename it to ``path`` on success, so failed or duplicate task attempts are safe."""
    fs, fs_path = resolve_file_system(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and the path within it."""
    uri = re.sub(
        r"^s3[an]:", "s3:", path if re.match(r"\w+:", path) else f"file:{path}"
    )
    return FileSystem.from_uri(quote(uri, safe="/:@"))
