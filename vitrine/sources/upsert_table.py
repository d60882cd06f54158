"""Idempotent upserts on plain Parquet, for clusters without a table format that supports MERGE."""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources import files
from vitrine.sources.tables import create_empty_table
from vitrine.workspace import broadcast_if_count_small, get_shuffle_parallelism

MergeFunction = Callable[[DataFrame], DataFrame]

_MAX_MANIFEST_BYTES = 256 << 20
# A folder is rewritten only once the newer folders in its bucket reach this fraction of its size.
_COMPACTION_RATIO = 0.25


def merge_latest(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys, "batch").columns
        return df.groupBy(*keys).agg(
            *(F.max_by(name, "batch").alias(name) for name in value_cols)
        )

    return merge


def merge_sum(*keys: str) -> MergeFunction:
    """Return a merge function that sums the value columns for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = df.drop(*keys, "batch").columns
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table, hash-bucketed by the key column ``bucket_by``.

    Each batch writes only its own rows, then commits a manifest listing each bucket's folders, so
    writes are atomic and idempotent. Reads apply ``merge`` to the rows of the requested buckets,
    including their ``batch`` column. A bucket is compacted only once it has accumulated
    ``compact_at`` folders.

    The first write creates one bucket per shuffle task. The last ``kept_batches`` batches stay
    readable. A writer deletes its own expired files; ``unused_folders`` lists those left by others.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: MergeFunction
    bucket_by: str
    compact_at: int = 16
    kept_batches: int = 8
    # Maps each path created by this writer to the last batch whose manifest references it.
    _made: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return its rows as stored. A retried batch is not written again."""
        batch_ids = self._batches()
        if batch_ids and batch_ids[-1] >= batch_id:
            return self._scan(self._manifest(batch_id)["changes"]).drop("batch")

        buckets = self._buckets(batch_ids) or [
            [] for _ in range(get_shuffle_parallelism(self.spark))
        ]
        new_folders = self._write(_with_batch_id(df, batch_id), batch_id, len(buckets))
        for bucket_id, folder in new_folders.items():
            buckets[bucket_id].append(folder)
        if ids_to_compact := [
            bucket_id
            for bucket_id in new_folders
            if len(buckets[bucket_id]) >= self.compact_at
        ]:
            self._compact(buckets, ids_to_compact, batch_id)

        manifest = {
            "follows": batch_ids[-1:],
            "changes": list(new_folders.values()),
            "buckets": buckets,
        }
        manifest_name = self._manifest_name(batch_id)
        files.publish_text(
            self.spark, f"{self.path}/{manifest_name}", json.dumps(manifest)
        )
        self._made.update(
            dict.fromkeys(
                [manifest_name, *self._made.keys() & _get_referenced_folders(manifest)],
                batch_id,
            )
        )
        self._expire(before=[*batch_ids, batch_id][-self.kept_batches :][0])
        return self._scan(new_folders.values()).drop("batch")

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding batch ``before``.

        If ``keys``, a materialized DataFrame of key columns, is given, only its buckets are scanned.
        """
        batch_ids = self._batches()
        later_ids = [
            batch_id
            for batch_id in batch_ids
            if before is not None and batch_id >= before
        ]
        buckets = self._buckets(
            self._manifest(later_ids[0])["follows"] if later_ids else batch_ids
        )
        if not buckets:
            return create_empty_table(self.spark, self.schema)
        if keys is None:
            df = self._scan(folder for folders in buckets for folder in folders)
        else:
            key_counts = dict(
                keys.groupBy(self._bucket(len(buckets))).count().collect()
            )
            df = self._scan(
                folder for bucket_id in key_counts for folder in buckets[bucket_id]
            )
            df = df.join(
                broadcast_if_count_small(keys, sum(key_counts.values())),
                keys.columns,
                "left_semi",
            )
        return self.merge(df).select(
            create_empty_table(self.spark, self.schema).columns
        )

    def has_passed(self, batch_id: int) -> bool:
        """Return whether a later batch is committed, in which case this one needs no retry."""
        return any(committed_id > batch_id for committed_id in self._batches())

    def unused_folders(self) -> list[str]:
        """List data folders no retained batch references, as left by failed or stopped writers."""
        manifests = map(self._manifest, self._batches()[-self.kept_batches :])
        referenced = {
            folder.split("/")[1]
            for manifest in manifests
            for folder in _get_referenced_folders(manifest)
        }
        existing = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}" for name in existing if name not in referenced
        ]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.bucket_by), F.lit(num_buckets))

    def _batches(self) -> list[int]:
        names = files.list_names(self.spark, f"{self.path}/manifests")
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    @staticmethod
    def _manifest_name(batch_id: int) -> str:
        return f"manifests/{batch_id:012d}.json"

    def _manifest(self, batch_id: int) -> dict:
        path = f"{self.path}/{self._manifest_name(batch_id)}"
        if not files.exists(self.spark, path):
            raise LookupError(f"{self.path} does not keep batch {batch_id}")
        return json.loads(files.read_bytes(self.spark, path, _MAX_MANIFEST_BYTES))

    def _buckets(self, batch_ids: list[int]) -> list[list[str]]:
        """Return each bucket's folders as of the last batch in ``batch_ids``."""
        return self._manifest(batch_ids[-1])["buckets"] if batch_ids else []

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        paths = [f"{self.path}/{name}" for name in folders]
        if not paths:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, batch_id: int, num_buckets: int) -> dict[int, str]:
        """Write rows to a new folder and return the subfolder of each non-empty bucket."""
        folder = f"data/{batch_id:012d}-{uuid4().hex[:12]}"
        bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        new_folders = {
            int(name.removeprefix("bucket=")): f"{folder}/{name}"
            for name in files.list_names(self.spark, f"{self.path}/{folder}")
            if name.startswith("bucket=")
        }
        self._made.update(dict.fromkeys([folder, *new_folders.values()], batch_id))
        return new_folders

    def _compact(
        self, buckets: list[list[str]], bucket_ids: list[int], batch_id: int
    ) -> None:
        """Compact each given bucket's newer folders into one, skipping large older folders.

        Rows are merged only if no folder is skipped, as a tombstone must outlive the rows it deletes.
        """
        num_skipped = {
            bucket_id: self._spared(buckets[bucket_id]) for bucket_id in bucket_ids
        }
        full_df = self._scan(
            name for i in bucket_ids if not num_skipped[i] for name in buckets[i]
        )
        partial_df = self._scan(
            name
            for i in bucket_ids
            if num_skipped[i]
            for name in buckets[i][num_skipped[i] :]
        )
        compacted_df = _with_batch_id(self.merge(full_df), batch_id).unionByName(
            partial_df
        )
        new_folders = self._write(compacted_df, batch_id, len(buckets))
        for bucket_id in bucket_ids:
            buckets[bucket_id][num_skipped[bucket_id] :] = (
                [new_folders[bucket_id]] if bucket_id in new_folders else []
            )

    def _spared(self, folders: list[str]) -> int:
        sizes = [files.size(self.spark, f"{self.path}/{name}") for name in folders]
        count = 0
        while (
            count < len(sizes) - 2
            and sum(sizes[count + 1 :]) < _COMPACTION_RATIO * sizes[count]
        ):
            count += 1
        return count

    def _expire(self, before: int) -> None:
        for name in [
            name for name, last_batch_id in self._made.items() if last_batch_id < before
        ]:
            files.remove(self.spark, f"{self.path}/{name}")
            del self._made[name]


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("bigint"))


def _get_referenced_folders(manifest: dict) -> set[str]:
    """Return the bucket folders referenced by a manifest, along with their parent folders."""
    folders = {
        *manifest["changes"],
        *(name for names in manifest["buckets"] for name in names),
    }
    return folders | {folder.rpartition("/")[0] for folder in folders}
