"""Write pages as WACZ packages: ZIP files holding an uncompressed WARC member and a CDXJ index."""

import hashlib
import json
import re
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm import warc_format as warc
from vitrine.llm.batches import configure_arrow_batch_size
from vitrine.sources import files
from vitrine.workspace import materialize

RECORDS_PER_PACKAGE = 100_000
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_ARCHIVE_NAME = "data.warc.gz"
_INDEX_NAME = "index.cdxj"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _escape_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so a URL is safe in header and index lines."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _surt_key(uri: str) -> str:
    """Return the SURT sort key used by web archive indexes, such as ``com,example)/path``."""
    host, path_and_query = re.fullmatch(
        r"(?:.*?://)?(?:www\.)?([^/?#]*)/?([^#]*).*", uri.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))})/{path_and_query}"


def _record_id(row_hash: str) -> str:
    return f"<{UUID(row_hash[:32], version=5).urn}>"


def _format_page(page: dict, captured_at: datetime) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index entry, without the location fields."""
    uri = _escape_uri(page["url"])
    payload = page["payload"]
    original = page["original"]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    digest = f"sha1:{warc.payload_digest(payload)}"
    fields = {
        "WARC-Type": warc.REVISIT if original else warc.RESPONSE,
        "WARC-Record-ID": _record_id(page["identity"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": digest,
        warc.PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original["identity"])
        fields["WARC-Refers-To-Target-URI"] = _escape_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    block = _HTTP_HEADER % len(payload) + (b"" if original else payload)
    record = warc.format_record(fields, block)
    mime = "warc/revisit" if original else "text/html"
    return record, {"url": uri, "mime": mime, "status": 200, "digest": digest}


def _resource(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.split("/")[-1],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _write_package(
    sink: pa.NativeFile, pages: Iterator[dict], captured_at: datetime
) -> int:
    """Stream pages into one package and return the record count. Only the index is buffered."""
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    archive_path = warc.ARCHIVES + _ARCHIVE_NAME
    index_path = warc.INDEXES + _INDEX_NAME
    with zipfile.ZipFile(sink, "w") as package:
        with package.open(
            zipfile.ZipInfo(archive_path), "w", force_zip64=True
        ) as archive:
            for page in pages:
                record, entry = _format_page(page, captured_at)
                entry |= {
                    "filename": _ARCHIVE_NAME,
                    "offset": size,
                    "length": len(record),
                }
                key = f"{_surt_key(entry['url'])} {captured_at:%Y%m%d%H%M%S}"
                index_lines.append(f"{key} {json.dumps(entry)}\n".encode())
                size += archive.write(record)
                digest.update(record)
        index = b"".join(sorted(index_lines))
        package.writestr(zipfile.ZipInfo(index_path), index, zipfile.ZIP_DEFLATED)
        resources = [
            _resource(archive_path, size, digest.hexdigest()),
            _resource(index_path, len(index), hashlib.sha256(index).hexdigest()),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index_lines)


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``identity`` row hash and, for each revisit, the ``original`` it refers to."""
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    row_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    hashed = hashed.withColumn("identity", row_hash)

    large_pages = hashed.filter(F.octet_length("payload") >= min_revisit_bytes)
    candidates = materialize(large_pages.drop("payload"))
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("last"), "page_id", "identity", "url")
    )
    groups = candidates.groupBy("digest").agg(
        first_page.alias("original"), F.count("*").alias("rows")
    )
    # Materialize so both sides of the join are plain shuffles, letting Spark split skewed keys.
    originals = materialize(groups.filter("rows > 1"))
    revisits = candidates.join(originals, "digest").filter(
        "identity != original.identity"
    )
    return hashed.join(
        revisits.select("identity", "original").distinct(), "identity", "left"
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = UNKNOWN_TIME,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Archive page_id, url and html in a new shared folder; return each package's record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisits of it. Each package is written
    to a temporary file and renamed when complete. Task retries are idempotent, writing the same
    bytes under the same name.

    Null html becomes an empty payload. A null or empty URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Null ids sort last. Duplicate rows are written
    once, empty input produces no packages, and other columns are ignored.
    """
    if files.list_names(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty")
    configure_arrow_batch_size(pages.sparkSession)
    captured_at = captured_at.astimezone(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = warc.resolve_file_system(folder)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        unique_rows = (
            next(duplicates) for _, duplicates in groupby(rows, itemgetter("identity"))
        )
        for package_index, group in groupby(
            enumerate(unique_rows), lambda row: row[0] // records_per_package
        ):
            name = (
                f"pages-{TaskContext.get().partitionId():05d}-{package_index:05d}.wacz"
            )
            temp_path = f"{root}/.draft-{uuid4().hex}"
            file_system.create_dir(root)
            with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as sink:
                record_count = _write_package(
                    sink, map(itemgetter(1), group), captured_at
                )
            file_system.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {"package": [f"{folder}/{name}"], "records": [record_count]}
            )

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    records = _mark_revisits(pages.select("page_id", "url", payload), min_revisit_bytes)
    sorted_records = records.drop("digest").sortWithinPartitions("identity")
    return materialize(
        sorted_records.mapInArrow(write_partition, "package string, records long")
    )
