"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

A package's central directory locates its uncompressed WARC members and CDXJ indexes, and the
indexes locate each record within its member. The resulting table of byte ranges can be filtered
(e.g. by URL) before any record is fetched, and many tasks can read one package in parallel.
"""

import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vitrine.llm import warc_format as warc
from vitrine.llm import zip_directory
from vitrine.sources import files
from vitrine.sources.tables import create_empty_table
from vitrine.workspace import materialize, get_shuffle_parallelism

LOCATION_SCHEMA = "package string, offset long, length long, url string, mime string"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, date string, "
    "refers_to_id string, payload_digest string, payload binary"
)
SPLIT_BYTES = 4 << 20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_LOCATIONS_PER_BATCH = 10_000
# Reading through a gap of this size is cheaper than another object store request.
_MAX_GAP_BYTES = 1 << 16


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = warc.resolve_file_system(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except Exception as error:
        error.add_note(f"while reading {package}")
        raise


def _iter_lines(chunks: Iterator[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Yield the entries of every index in a package, with offsets relative to the package start."""
    members = {member.name: member for member in zip_directory.list_members(file)}
    indexes = [
        member
        for name, member in members.items()
        if name.startswith(warc.INDEXES)
        and name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise ValueError("the package has no CDXJ index")
    for index in indexes:
        chunks = zip_directory.read_member(file, index)
        if index.name.endswith(".gz"):
            chunks = zip_directory.inflate(chunks, _GZIP_WBITS)
        for line in _iter_lines(chunks):
            if not line.strip() or line.startswith(b"!"):
                continue
            entry = json.loads(line.split(b" ", 2)[2])
            name = warc.ARCHIVES + entry["filename"].removeprefix(warc.ARCHIVES)
            archive = members.get(name)
            offset = int(entry["offset"])
            length = int(entry["length"])
            if not archive or archive.method != zip_directory.STORED:
                raise ValueError(
                    f"{name} is no stored member, so it cannot be read by range"
                )
            if not 0 <= offset <= offset + length <= archive.size:
                raise ValueError(f"the index points outside {name}")
            yield entry | {"offset": archive.offset + offset, "length": length}


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``.wacz`` paths in a ``package`` column, without reading file contents."""
    if not files.exists(spark, folder):
        return create_empty_table(spark, "package string")
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(folder)
    )
    return listing.select(F.col("path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return a ``LOCATION_SCHEMA`` row per indexed record of the files in the ``package`` column.

    Null paths are skipped, and duplicate paths are read once per occurrence. A corrupt package
    fails the job with its path in the error, rather than silently dropping records.
    """
    schema = to_arrow_schema(StructType.fromDDL(LOCATION_SCHEMA))

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (
            path for batch in batches for path in batch["package"].to_pylist()
        ):
            with _open_package(package) as file:
                for entries in batched(_iter_index_entries(file), _LOCATIONS_PER_BATCH):
                    rows = [entry | {"package": package} for entry in entries]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return packages.select("package").dropna().mapInArrow(read_indexes, LOCATION_SCHEMA)


def _record_to_row(record: warc.Record) -> dict:
    """Convert a record to a row, computing its payload digest. Revisits use the declared digest."""
    fields = record.fields
    is_revisit = record.fields.get("warc-type") == warc.REVISIT
    page_id = fields.get(warc.PAGE_ID_HEADER.lower())
    declared_digest = fields.get("warc-payload-digest", "")
    digest = (
        declared_digest.removeprefix("sha1:")
        if is_revisit
        else warc.payload_digest(record.payload)
    )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": None if is_revisit else record.payload,
    }


def read_records(locations: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Fetch the records at ``locations`` as ``RECORD_SCHEMA`` rows. Revisits have a null payload.

    Each package is read in splits of ``split_bytes``, with nearby byte ranges coalesced into a
    single request.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_split(split: pa.Table) -> pa.Table:
        split, rows = split.sort_by("offset"), []
        starts = split["offset"].to_numpy()
        ends = starts + split["length"].to_numpy()
        gap_indices = np.flatnonzero(starts[1:] - ends[:-1] > _MAX_GAP_BYTES) + 1
        with _open_package(split["package"][0].as_py()) as file:
            for ranges in np.split(np.column_stack([starts, ends]), gap_indices):
                data = file.read_at(ranges.max() - ranges.min(), ranges.min())
                rows += [
                    _record_to_row(warc.parse_record(data[start:end]))
                    for start, end in ranges - ranges.min()
                ]
        return pa.Table.from_pylist(rows, schema)

    split_id = F.floor(F.col("offset") / split_bytes).alias("split")
    splits = locations.select("package", split_id, "offset", "length")
    # Locations are far smaller than their records, so Spark must not coalesce partitions by size.
    repartitioned = splits.repartition(
        get_shuffle_parallelism(locations.sparkSession), "package", "split"
    )
    return repartitioned.groupBy("package", "split").applyInArrow(
        read_split, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page_id is added as ``refers_to``.

    These values are null if the response is not in ``records``. The input is materialized once, so
    drop the payload column unless it is needed.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe(warc.REVISIT)
    responses = records.where(~is_revisit).select(
        F.col("record_id").alias("refers_to_id"),
        F.struct("page_id", *columns).alias("response"),
    )
    # Materialize so both sides of the join are plain shuffles, letting Spark split skewed keys.
    responses = materialize(responses.dropDuplicates(["refers_to_id"]))
    resolved_cols = {"refers_to": F.col("response.page_id")}
    resolved_cols |= {name: F.col("response")[name] for name in columns}
    revisits = records.where(is_revisit).join(responses, "refers_to_id", "left")
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.unionByName(
        revisits.withColumns(resolved_cols).drop("response")
    )
