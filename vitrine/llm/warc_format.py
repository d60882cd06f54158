"""WARC 1.1 (ISO 28500) record serialization and parsing, and the WACZ package layout."""

import base64
import gzip
import hashlib
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyarrow import fs

ARCHIVES, INDEXES = "archive/", "indexes/"
RESPONSE, REVISIT = "response", "revisit"
# Extension header that links a record to its row in the source table.
PAGE_ID_HEADER = "WARC-Page-Number"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 4


class Record(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    if re.match(r"(?!file:)[a-z0-9]+://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the web archive convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as an independently readable gzip member, omitting null fields."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}".encode()
    return gzip.compress(
        header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, _GZIP_LEVEL, mtime=0
    )


def parse_record(data: bytes) -> Record:
    """Parse one gzipped or uncompressed record. The HTTP payload keeps its original encoding."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    header, _, body = data.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")
    block = body[:length]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block)
