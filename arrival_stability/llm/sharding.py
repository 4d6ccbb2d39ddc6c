"""Size-balanced sharding based on a fixed number of virtual slots.

Each record is hashed to one of several thousand slots, and that assignment never changes. A small, versioned map
assigns slots to shards. Rebalancing or changing the shard count only updates the map, so only records in reassigned
slots move. All executor-side logic uses built-in Spark expressions.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrival_stability.llm.corpus import (
    identity,
    long_array_literal,
    text_bytes,
    unnest_rows,
)
from arrival_stability.operators.ranking import with_global_rank
from arrival_stability.sources.files import SharedPath

NUM_VIRTUAL_SLOTS = 8192


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping, where `owners[slot]` is the shard the slot is assigned to."""

    version: int
    shards: int
    owners: tuple[int, ...]


def record_size() -> Column:
    """Return the text size in UTF-8 bytes (zero for null), plus one byte for the separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


def virtual_slot(num_slots: int) -> Column:
    """Return the row's virtual slot, hashed from its id and text.

    Duplicate texts are distributed evenly. Only rows with the same id and text are guaranteed to share a slot.
    """
    return F.pmod(identity(), F.lit(num_slots)).cast("int")


def collect_slot_sizes(
    docs: DataFrame, num_slots: int = NUM_VIRTUAL_SLOTS
) -> list[int]:
    """Return the size of each slot in bytes. Collects at most one row per slot to the driver."""
    bytes_by_slot = dict(
        docs.groupBy(virtual_slot(num_slots)).agg(F.sum(record_size())).collect()
    )
    return [bytes_by_slot.get(slot, 0) for slot in range(num_slots)]


def balance_slots(
    sizes: Sequence[int],
    num_shards: int,
    previous: SlotMap | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Compute the next version of the slot map for the given slot sizes.

    A shard whose load exceeds the mean by more than `tolerance` releases slots totaling at most its excess. Released
    and unassigned slots go to the least loaded shard, largest first. Empty slots are free to move, so they are
    assigned round-robin.
    """
    if not 0 < num_shards <= len(sizes):
        raise ValueError(
            f"{len(sizes)} slots can fill 1 to {len(sizes)} shards, not {num_shards}."
        )
    nonempty_slots = sorted(
        (slot for slot, size in enumerate(sizes) if size), key=lambda slot: -sizes[slot]
    )
    shard_by_slot = {
        slot: previous.owners[slot]
        for slot in nonempty_slots
        if previous and previous.owners[slot] < num_shards
    }
    loads = [0] * num_shards
    for slot, shard in shard_by_slot.items():
        loads[shard] += sizes[slot]

    mean_load = sum(sizes) / num_shards
    overloaded_shards = {
        shard for shard, load in enumerate(loads) if load > mean_load * (1 + tolerance)
    }
    for slot, shard in list(shard_by_slot.items()):
        if shard in overloaded_shards and loads[shard] - sizes[slot] >= mean_load:
            loads[shard] -= sizes[slot]
            del shard_by_slot[slot]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in nonempty_slots:
        if slot not in shard_by_slot:
            load, shard_by_slot[slot] = load_heap[0]
            heapq.heapreplace(load_heap, (load + sizes[slot], shard_by_slot[slot]))
    version = previous.version + 1 if previous else 1
    return SlotMap(
        version,
        num_shards,
        tuple(shard_by_slot.get(slot, slot % num_shards) for slot in range(len(sizes))),
    )


def save_slot_map(spark: SparkSession, slot_map: SlotMap, path: str) -> None:
    """Write the slot map to its own version directory. Existing versions are never overwritten."""
    assignments = F.posexplode(long_array_literal(list(slot_map.owners))).alias(
        "virtual_slot", "shard"
    )
    slot_map_df = spark.range(1, numPartitions=1).select(
        assignments, F.lit(slot_map.shards).alias("shards")
    )
    slot_map_df.write.parquet(f"{path}/version={slot_map.version}")


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load the given slot map version. By default, load the latest committed one, or return None if there is none."""
    if version is None:
        versions = sorted(_list_versions(spark, path), reverse=True)
        version = next(
            (
                v
                for v in versions
                if SharedPath(spark, f"{path}/version={v}/_SUCCESS").exists()
            ),
            None,
        )
        if version is None:
            return None
    rows = sorted(spark.read.parquet(f"{path}/version={version}").collect())
    return SlotMap(version, rows[0].shards, tuple(row.shard for row in rows))


def _list_versions(spark: SparkSession, path: str) -> list[int]:
    names = SharedPath(spark, path).children()
    return [
        int(name.removeprefix("version="))
        for name in names
        if name.startswith("version=")
    ]


def rebalance(
    docs: DataFrame, path: str, num_shards: int, num_slots: int = NUM_VIRTUAL_SLOTS
) -> SlotMap:
    """Compute slot sizes and save a new slot map version under `path`. The first version fixes `num_slots`."""
    spark = docs.sparkSession
    previous = load_slot_map(spark, path)
    sizes = collect_slot_sizes(docs, len(previous.owners) if previous else num_slots)
    next_version = max(_list_versions(spark, path), default=0) + 1
    slot_map = SlotMap(
        next_version, num_shards, balance_slots(sizes, num_shards, previous).owners
    )
    save_slot_map(spark, slot_map, path)
    return slot_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `virtual_slot` and `shard` columns without a shuffle, replacing any existing columns with those names.

    Null ids and texts are hashed like any other value, and duplicate rows are preserved.
    """
    slot = virtual_slot(len(slot_map.owners))
    return docs.withColumn("virtual_slot", slot).withColumn(
        "shard", _shard_for_slot(slot_map)
    )


def find_moved_rows(docs: DataFrame, old_map: SlotMap, new_map: SlotMap) -> DataFrame:
    """Return the rows whose shard differs between two slot maps, with `previous_shard` and `shard` columns."""
    return (
        assign_shards(docs, new_map)
        .withColumn("previous_shard", _shard_for_slot(old_map))
        .filter("shard <> previous_shard")
    )


def _shard_for_slot(slot_map: SlotMap) -> Column:
    return F.get(long_array_literal(list(slot_map.owners)), "virtual_slot").cast("int")


def with_shard_position(
    sharded_df: DataFrame, output_col: str = "position"
) -> DataFrame:
    """Add a zero-based row number within each shard, ordered by virtual slot and id.

    Uses a global rank so that a shard does not have to be processed by a single task.
    """
    nested_df = sharded_df.select(
        "shard", "virtual_slot", "doc_id", F.struct("*").alias("row")
    )
    ranked_df = with_global_rank(nested_df, ["shard", "virtual_slot", "doc_id"], "rank")
    min_ranks = dict(ranked_df.groupBy("shard").agg(F.min("rank")).collect())
    shard_offsets = long_array_literal(
        [min_ranks.get(shard, 0) for shard in range(max(min_ranks, default=0) + 1)]
    )
    return unnest_rows(
        ranked_df, **{output_col: F.col("rank") - F.get(shard_offsets, "shard")}
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write the documents to a new directory, partitioned by `shard`. Each file contains a range of whole slots."""
    sharded_df = assign_shards(docs, slot_map).repartitionByRange(
        "shard", "virtual_slot"
    )
    sharded_df.sortWithinPartitions(
        "shard", "virtual_slot", "doc_id"
    ).write.partitionBy("shard").parquet(path)
