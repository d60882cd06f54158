"""Partition records into shards of roughly equal byte size using fixed virtual slots.

Each record hashes to a stable slot, one of a few thousand. A small, versioned map assigns slots to
shards. When the data or the shard count changes, only the map is updated, and only records in the
reassigned slots move. Records are processed with built-in Spark functions only, and just one total
per slot is collected to the driver.

The hash key is the text, so identical texts share a shard. A text whose duplicates alone exceed the
target shard size is listed in the map as a hot key, and its records are hashed by id instead.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.columns import unique_column_name
from vitrine.sources import files
from vitrine.workspace import materialize

VIRTUAL_SLOTS = 4096
BALANCE_TOLERANCE = 0.01

_NUM_SUBPARTITIONS = 1 << 16


@dataclass(frozen=True)
class ShardMap:
    """A versioned mapping from virtual slots to shards.

    ``shards[slot]`` is a slot's shard. ``scattered`` lists the hot text hashes, whose records are
    partitioned by id.
    """

    version: int
    n_shards: int
    shards: list[int]
    scattered: list[int]


def record_size(text_col: str) -> Column:
    """Return a record's size in bytes: its UTF-8 text (0 if null) plus one separator byte."""
    return F.zeroifnull(F.octet_length(text_col)).cast("long") + 1


def _virtual_slot(
    record_id: Column, text_hash: Column, hot_keys: Sequence[int], n_slots: int
) -> Column:
    slot_hash = F.when(text_hash.isin(list(hot_keys)), F.xxhash64(record_id)).otherwise(
        text_hash
    )
    return F.pmod(slot_hash, F.lit(n_slots)).cast("int")


def balance_slots(
    slot_bytes: Sequence[int],
    n_shards: int,
    previous_shards: Sequence[int] = (),
    tolerance: float = BALANCE_TOLERANCE,
) -> list[int]:
    """Assign each slot to a shard, preserving ``previous_shards`` where the balance allows.

    Unassigned slots go to the least-loaded shard, largest first. Slots then move from overloaded
    shards to the least-loaded one, until all are within ``tolerance`` of the mean load or no move
    improves the balance.
    """
    shard_slots = [set() for _ in range(n_shards)]
    loads = [0] * n_shards
    shards = [-1] * len(slot_bytes)
    mean_load = sum(slot_bytes) / n_shards

    def assign_slot(slot: int, shard: int) -> None:
        if shards[slot] >= 0:
            shard_slots[shards[slot]].remove(slot)
            loads[shards[slot]] -= slot_bytes[slot]
        shards[slot] = shard
        shard_slots[shard].add(slot)
        loads[shard] += slot_bytes[slot]

    def get_load(shard: int) -> tuple[int, int]:
        return loads[shard], len(shard_slots[shard])

    def find_best_move() -> tuple[int, int] | None:
        dest, *sources = sorted(range(n_shards), key=get_load)
        for src in reversed(sources):
            gap, ideal_bytes = loads[src] - loads[dest], min(
                loads[src] - mean_load, mean_load - loads[dest]
            )
            candidates = [
                slot for slot in shard_slots[src] if 0 < slot_bytes[slot] < gap
            ]
            if candidates and gap > tolerance * mean_load:
                return (
                    min(
                        candidates,
                        key=lambda slot: (abs(slot_bytes[slot] - ideal_bytes), slot),
                    ),
                    dest,
                )
        return None

    for slot, shard in enumerate(previous_shards):
        if shard < n_shards:
            assign_slot(slot, shard)
    for slot in sorted(range(len(shards)), key=lambda slot: -slot_bytes[slot]):
        if shards[slot] < 0:
            # Assign empty slots round-robin so future records are also spread evenly.
            assign_slot(
                slot,
                (
                    min(range(n_shards), key=get_load)
                    if slot_bytes[slot]
                    else slot % n_shards
                ),
            )
    while move := find_best_move():
        assign_slot(*move)
    return shards


def plan_shards(
    docs: DataFrame,
    n_shards: int,
    previous: ShardMap | None = None,
    n_slots: int = VIRTUAL_SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardMap:
    """Measure the bytes per slot and build the initial shard map or the version after ``previous``.

    The initial map fixes the number of slots. Null and empty texts count as one byte, and duplicate
    rows are all counted. For empty input, slots are assigned round-robin.
    """
    n_slots = len(previous.shards) if previous else n_slots
    if not 1 <= n_shards <= n_slots:
        raise ValueError(f"{n_slots} slots cannot fill {n_shards} shards")
    records = docs.select(id_col, F.xxhash64(text_col), record_size(text_col))
    records = materialize(records.toDF("id", "text_hash", "size"))

    mean_load = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    # Safe to collect: fewer than n_shards texts can each exceed the mean shard load.
    is_hot = ((F.sum("size") > mean_load) & (F.count("*") > 1)).alias("overfills")
    hot_rows = records.groupBy("text_hash").agg(is_hot).filter("overfills").collect()
    previous_hot_keys = previous.scattered if previous else []
    hot_keys = sorted({*previous_hot_keys, *(row.text_hash for row in hot_rows)})

    slot = _virtual_slot(F.col("id"), F.col("text_hash"), hot_keys, n_slots)
    bytes_by_slot = dict(records.groupBy(slot).agg(F.sum("size")).collect())
    slot_bytes = [bytes_by_slot.get(slot_id, 0) for slot_id in range(n_slots)]
    shards = balance_slots(slot_bytes, n_shards, previous.shards if previous else ())
    return ShardMap(previous.version + 1 if previous else 1, n_shards, shards, hot_keys)


def save_shard_map(spark: SparkSession, shard_map: ShardMap, map_dir: str) -> None:
    """Atomically write a shard map to a versioned file. Existing versions are never overwritten."""
    path = f"{map_dir}/v{shard_map.version:08d}.json"
    files.publish_text(spark, path, json.dumps(asdict(shard_map)))


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load a shard map version. By default, return the latest, or None if none has been saved."""
    filenames = [
        name for name in files.list_names(spark, map_dir) if name.endswith(".json")
    ]
    if version is None and not filenames:
        return None
    name = filenames[-1] if version is None else f"v{version:08d}.json"
    return ShardMap(
        **json.loads(files.read_bytes(spark, f"{map_dir}/{name}", max_bytes=64 << 20))
    )


def assign_shards(
    docs: DataFrame, shard_map: ShardMap, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add or overwrite the ``virtual_slot`` and ``shard`` columns, without a shuffle."""
    slot = _virtual_slot(
        F.col(id_col), F.xxhash64(text_col), shard_map.scattered, len(shard_map.shards)
    )
    shards = F.split(F.lit(",".join(map(str, shard_map.shards))), ",").cast(
        "array<int>"
    )
    return docs.withColumn("virtual_slot", slot).withColumn(
        "shard", F.get(shards, "virtual_slot")
    )


def assign_positions(
    sharded: DataFrame, n_shards: int, id_col: str = "doc_id"
) -> DataFrame:
    """Add a contiguous, 0-based ``position`` per shard, in deterministic pseudorandom order.

    To avoid sorting a whole shard in one task, records are hashed into subpartitions, numbered
    within each, and offset by the cumulative count. Rows with the same id are adjacent. An existing
    ``position`` column is overwritten.
    """
    subpart_col = unique_column_name(sharded, "lane")
    offset_col = unique_column_name(sharded, "first_position")
    subpart_id = F.pmod(
        F.hash(id_col), F.lit(_NUM_SUBPARTITIONS // n_shards + 1)
    ).alias("number")
    keyed = materialize(sharded.withColumn(subpart_col, F.struct("shard", subpart_id)))
    running_count = F.sum("count").over(
        Window.partitionBy(f"{subpart_col}.shard").orderBy(f"{subpart_col}.number")
    )
    offsets = (
        keyed.groupBy(subpart_col)
        .count()
        .select(subpart_col, (running_count - F.col("count")).alias(offset_col))
    )
    row_num = F.row_number().over(
        Window.partitionBy(subpart_col).orderBy(F.xxhash64(id_col), id_col)
    )
    joined = keyed.join(F.broadcast(offsets), subpart_col)
    return joined.withColumn("position", F.col(offset_col) + row_num - 1).drop(
        subpart_col, offset_col
    )


def shard_corpus(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Plan the next shard map version, save it in ``map_dir`` and use it to assign shards."""
    spark = docs.sparkSession
    previous = load_shard_map(spark, map_dir)
    shard_map = plan_shards(docs, n_shards, previous, id_col=id_col, text_col=text_col)
    save_shard_map(spark, shard_map, map_dir)
    return assign_shards(docs, shard_map, id_col, text_col)
