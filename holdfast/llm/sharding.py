"""Document sharding balanced by byte size, using a fixed number of virtual slots.

A document's slot is a hash of its key and never changes; only the small slot-to-shard map does. Every version of the
map is persisted, and rebalancing starts from the latest one, so most documents stay in their current shard.
"""

import heapq
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.frames import (
    add_cell_offsets,
    typed_literal,
    restore_columns,
    number_rows,
    row_hash,
    set_aside,
)
from holdfast.session import materialize
from holdfast.sources.tables import Table

VIRTUAL_SLOTS = 4096
MAX_SLOTS = 1 << 20
RECORD_OVERHEAD_BYTES = 16


class SlotMap:
    """A versioned mapping from `slots` virtual slots to shards, stored as a table at `location`."""

    def __init__(self, spark: SparkSession, location: str, slots: int = VIRTUAL_SLOTS):
        if not 1 <= slots <= MAX_SLOTS:
            raise ValueError(f"there must be from 1 to {MAX_SLOTS} slots, not {slots}")
        self.slots = slots
        self.table = Table(spark, location)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version (the latest by default) with each `virtual_slot`, its `shard` and its `bytes` when written."""
        versions_df = self.table.read(
            like="version int, virtual_slot int, shard int, bytes bigint"
        )
        return versions_df.where(
            F.col("version")
            == (version or versions_df.select(F.max("version")).scalar())
        )

    def rebalance(
        self, bytes_per_slot: Mapping[int, int], num_shards: int, tolerance: float
    ) -> None:
        """Balance `bytes_per_slot` across `num_shards` shards, and append a new version if the mapping changes."""
        if not 1 <= num_shards <= self.slots:
            raise ValueError(
                f"there must be from 1 to {self.slots} shards, not {num_shards}"
            )
        stored_rows = self.read().collect() if self.table.exists() else []
        if stored_rows and len(stored_rows) != self.slots:
            raise ValueError(
                f"the stored map has {len(stored_rows)} slots, not {self.slots}"
            )
        old_mapping = {row.virtual_slot: row.shard for row in stored_rows}
        slot_sizes = [bytes_per_slot.get(slot, 0) for slot in range(self.slots)]
        new_mapping = rebalance_slots(old_mapping, slot_sizes, num_shards, tolerance)
        if new_mapping != old_mapping:
            entries = [
                {"virtual_slot": slot, "shard": new_mapping[slot], "bytes": size}
                for slot, size in enumerate(slot_sizes)
            ]
            entries_literal = typed_literal(
                entries, "array<struct<virtual_slot: int, shard: int, bytes: bigint>>"
            )
            version = F.lit(stored_rows[0].version + 1 if stored_rows else 1).alias(
                "version"
            )
            self.table.append(
                self.table.spark.range(0, 1, 1, 1).select(
                    version, F.inline(entries_literal)
                )
            )


def rebalance_slots(
    old_mapping: Mapping[int, int],
    slot_sizes: Sequence[int],
    num_shards: int,
    tolerance: float,
) -> dict[int, int]:
    """Return a slot-to-shard mapping that differs from `old_mapping` only where a shard is removed or overloaded.

    Rebalances if any slot is unassigned, or if the spread of shard loads exceeds both `tolerance` times the mean load
    and the largest slot. Each shard then keeps the slots that fit within the mean load, and the remaining slots go to
    the least loaded shard, largest first.
    """
    target_load = sum(slot_sizes) / num_shards
    shard_loads = [0] * num_shards
    valid_mapping = {
        slot: shard for slot, shard in old_mapping.items() if shard < num_shards
    }
    for slot, shard in valid_mapping.items():
        shard_loads[shard] += slot_sizes[slot]
    if len(valid_mapping) == len(slot_sizes) and max(shard_loads) - min(
        shard_loads
    ) <= max(tolerance * target_load, max(slot_sizes)):
        return valid_mapping

    slots_by_size_desc = sorted(
        range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]
    )
    new_mapping, shard_loads = {}, [0] * num_shards
    for slot in slots_by_size_desc:
        if (
            slot in valid_mapping
            and shard_loads[valid_mapping[slot]] + slot_sizes[slot] <= target_load
        ):
            new_mapping[slot] = valid_mapping[slot]
            shard_loads[new_mapping[slot]] += slot_sizes[slot]
    load_heap = sorted((load, shard) for shard, load in enumerate(shard_loads))
    for slot in slots_by_size_desc:
        if slot not in new_mapping:
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
            # Assign empty slots round-robin, since future documents will fill them.
            new_mapping[slot] = shard if slot_sizes[slot] else slot % num_shards
    return new_mapping


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    slot_map: SlotMap,
    tolerance: float = 0.01,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Rebalance `slot_map` for `docs`, and add `size`, `virtual_slot`, `map_version`, `shard` and `position`.

    `size` is the text's UTF-8 byte length (0 for null) plus the per-record overhead. `position` is a contiguous,
    zero-based row number within the shard. The slot depends only on the key, so an edited document keeps its slot.
    The exception is a hot key (including null) with more rows than an average slot, which is salted with the text.
    Rows with the same key and text share a slot and are ordered by row hash. Only per-slot byte totals and hot key
    counts are collected from `docs` to the driver. Empty input produces empty output. Input columns are preserved
    unless an added column has the same name.
    """
    size = (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
        + RECORD_OVERHEAD_BYTES
    )
    key_hash = F.xxhash64(F.col(key).cast("string"))
    # Safe to collect: there are fewer hot keys than slots.
    hot_keys = (
        docs.groupBy(key_hash)
        .count()
        .where(F.col("count") > max(docs.count() / slot_map.slots, 1))
        .collect()
    )
    slot_hash = F.when(
        key_hash.isin([row[0] for row in hot_keys]), F.xxhash64(key_hash, text)
    ).otherwise(key_hash)
    slotted_df = set_aside(
        docs,
        size=size,
        virtual_slot=F.pmod(slot_hash, F.lit(slot_map.slots)).cast("int"),
    )
    slot_stats_df = materialize(
        slotted_df.groupBy("virtual_slot").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("count")
        )
    )
    slot_map.rebalance(
        dict(slot_stats_df.drop("count").collect()), num_shards, tolerance
    )

    mapping_df = slot_map.read().select(
        "virtual_slot", "shard", F.col("version").alias("map_version")
    )
    offsets_df = add_cell_offsets(
        slot_stats_df.drop("bytes").join(mapping_df, "virtual_slot"),
        "shard",
        ["virtual_slot"],
    )
    numbered_df = number_rows(
        slotted_df.withColumn("tie", row_hash(slotted_df)),
        F.broadcast(offsets_df),
        ["virtual_slot"],
        "tie",
    )
    return restore_columns(
        numbered_df, docs, "size", "virtual_slot", "map_version", "shard", "position"
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard with each file sorted by position."""
    sharded_df.sortWithinPartitions("shard", "position").write.parquet(
        location, partitionBy="shard"
    )
