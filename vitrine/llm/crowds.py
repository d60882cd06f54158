"""Find the core of each very large near-duplicate group, where pairwise comparison can be skipped.

A *hot group* (the ``crowd`` column) contains the texts of overlapping buckets that each exceed one
block. Each text is compared once, on its full n-gram set, with a small reference sample of the
group, the *panel*. A rule then decides whether it belongs to the group's *core*. The cost is linear
rather than quadratic in the group size.

The choice of groups and panels affects only performance. A rule's guarantee about the core holds
for any choice, and texts outside the core are still compared with all their candidates.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.columns import keyed_schema
from vitrine.llm.ngram_sets import NgramSets
from vitrine.sources.tables import create_empty_table
from vitrine.workspace import (
    broadcast_if_small,
    broadcast_if_count_small,
    materialize,
    get_shuffle_parallelism,
)

# Takes the n-gram sets (panel first, then block), the panel size and the similarity threshold.
CoreRule = Callable[[NgramSets, int, float], np.ndarray]

_BLOCK_BYTES = 2 << 20
_PANEL_ROWS = 64
_ROUNDING_TOLERANCE = 1e-9

# Above this many texts, comparing with a panel is far cheaper than comparing pairs in every band.
HOT_BUCKET_ROWS = 4 * _PANEL_ROWS


def all_linked(sets: NgramSets, panel: int, threshold: float) -> np.ndarray:
    """Flag texts close enough to the panel's consensus that every pair meets the threshold.

    The consensus is the c n-grams found in most panel texts. Two texts that lack m and m' of them
    and have x and x' extra n-grams have an intersection of at least c - m - m' and a union of at
    most c + x + x'. Their Jaccard similarity is at least t if each has m + t x <= (1 - t) c / 2.
    """
    consensus = np.bincount(sets.grams, sets.owners < panel) > panel / 2
    overlap = np.bincount(sets.owners, consensus[sets.grams])
    deviation = consensus.sum() - overlap + threshold * (sets.sizes - overlap)
    return (
        deviation[panel:] <= (1 - threshold - _ROUNDING_TOLERANCE) * consensus.sum() / 2
    )


def all_connected(sets: NgramSets, panel: int, threshold: float) -> np.ndarray:
    """Flag texts within two hops, via the panel, of the highest-degree panel text."""
    adjacency = (
        sets.similarities(np.arange(len(sets.sizes)), np.arange(panel)) >= threshold
    )
    np.fill_diagonal(adjacency[:panel], True)
    hub = adjacency[:panel].sum(axis=1).argmax()
    return adjacency[panel:, adjacency[hub]].any(axis=1)


def block_count(count: Column, size: Column, block_rows: int) -> Column:
    """Compute the number of blocks needed for ``count`` texts with the given total ``size``."""
    return F.least(
        F.ceil(F.greatest(count / block_rows, size / _BLOCK_BYTES)), count
    ).cast("int")


def find_hot_buckets(buckets: DataFrame, block_rows: int) -> DataFrame:
    """Return the buckets whose ``texts`` count or ``size`` exceeds one block."""
    return buckets.filter(block_count(F.col("texts"), F.col("size"), block_rows) > 1)


def _assign_hot_groups(
    deduped: DataFrame, hot_buckets: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Return the key, copies, group (``crowd``) and block of each text in ``count`` hot buckets.

    A group is identified by its largest bucket. A text outside that bucket inherits the group id
    from the other members of its own largest bucket.
    """
    entries = deduped.select(
        "key", "size", "copies", F.explode("bands").alias("bucket")
    )
    ranked = hot_buckets.select("bucket", F.struct("texts", "bucket").alias("rank"))
    per_text = entries.join(broadcast_if_count_small(ranked, count), "bucket").groupBy(
        "key", "size", "copies"
    )
    texts = materialize(per_text.agg(F.collect_list("rank").alias("ranks")))
    texts = texts.withColumn("largest", F.array_max("ranks"))

    per_bucket = texts.withColumn("bucket", F.explode("ranks.bucket")).groupBy("bucket")
    bucket_groups = per_bucket.agg(F.max("largest")["bucket"].alias("crowd"))
    largest_buckets = texts.select("key", "size", "copies", "largest.bucket")
    members = largest_buckets.join(
        broadcast_if_count_small(bucket_groups, count), "bucket"
    )
    num_blocks = block_count(F.count("*"), F.sum("size"), block_rows).alias("blocks")
    joined = members.join(
        broadcast_if_count_small(members.groupBy("crowd").agg(num_blocks), count),
        "crowd",
    )
    return joined.select(
        "key", "copies", "crowd", F.pmod(F.hash("key"), "blocks").alias("block")
    )


def _blocks_with_panels(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per block with its ``members`` and the ``panel`` from its group's first block.

    The join key is salted with ``lane`` so that no single task processes an entire group.
    """
    members_agg = F.sort_array(F.collect_set(F.struct("key", "copies", "text"))).alias(
        "members"
    )
    blocks = (
        texts.join(broadcast_if_small(members), "key")
        .groupBy("crowd", "block")
        .agg(members_agg)
    )
    salt = F.col("block") % get_shuffle_parallelism(texts.sparkSession)
    blocks = materialize(blocks.withColumn("lane", salt))
    panels = blocks.groupBy("crowd").agg(
        F.min_by(F.slice("members.text", 1, _PANEL_ROWS), "block").alias("panel"),
        F.collect_set("lane").alias("lane"),
    )
    return blocks.join(panels.withColumn("lane", F.explode("lane")), ["crowd", "lane"])


def find_cores(
    texts: DataFrame,
    deduped: DataFrame,
    buckets: DataFrame,
    rule: CoreRule,
    n: int,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Materialize the key, copies and ``core`` of each text that ``rule`` assigns to a core.

    ``texts`` has key and text, ``deduped`` has the key, size, copies and bands of each distinct
    text, and ``buckets`` has the ``texts`` count and ``size`` of each bucket.
    """
    schema = keyed_schema(texts, "copies long, core long")
    hot_buckets = find_hot_buckets(buckets, block_rows)
    if not (count := hot_buckets.count()):
        return create_empty_table(texts.sparkSession, schema)

    def select_core_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_struct_array()):
            panel, (keys, copies, docs) = (
                block["panel"].values,
                block["members"].values.flatten(),
            )
            in_core = rule(
                NgramSets.of(pa.concat_arrays([panel, docs]), n), len(panel), threshold
            )
            core = pa.repeat(block["crowd"], len(keys))
            yield pa.record_batch([keys, copies, core], schema.names).filter(in_core)

    blocks = _blocks_with_panels(
        texts, _assign_hot_groups(deduped, hot_buckets, count, block_rows)
    )
    return materialize(blocks.mapInArrow(select_core_members, schema))


def core_links(cores: DataFrame) -> DataFrame:
    """Return each text's in-core edge count (``links``) and its core's minimum key (``parent``)."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("all"), F.min("key").alias("parent")
    )
    edge_count = (F.col("all") - F.col("copies")).alias("links")
    return cores.join(broadcast_if_small(totals), "core").select(
        "key", edge_count, "parent"
    )
