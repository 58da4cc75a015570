"""Partition records into shards balanced by byte size, using a fixed set of virtual slots.

Each record hashes to a stable slot, and a small versioned map assigns slots to shards. Rebalancing
updates that map, so only records in reassigned slots change shard. Identical texts form a group and
share a slot, unless the group exceeds the target shard size, in which case it is salted by id.
"""

import heapq
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytide.errors import MissingInputError
from studytide.llm.frames import add_group_row_number
from studytide.sources import files

N_SLOTS = 4096
RECORD_OVERHEAD = 8
TOLERANCE = 0.005


@dataclass(frozen=True)
class SlotMap:
    """A mapping from virtual slots to shards, plus the oversized groups that are salted across all slots."""

    version: int
    n_shards: int
    shard_of: tuple[int, ...]
    spread_groups: tuple[int, ...] = ()

    def virtual_slot(self) -> Column:
        key = F.when(
            F.col("group").isin(*self.spread_groups), F.col("identity")
        ).otherwise(F.col("group"))
        return F.pmod(key, F.lit(len(self.shard_of))).cast("int")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save this version alongside earlier ones, failing if it already exists."""
        files.write_json(spark, f"{folder}/slots-{self.version:08d}.json", asdict(self))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap":
        """Load the given version, defaulting to the latest."""
        paths = files.glob(
            spark,
            folder,
            "slots-*.json" if version is None else f"slots-{version:08d}.json",
        )
        if not paths:
            raise MissingInputError(f"{folder} holds no such slot map.")
        saved = files.read_json(spark, paths[-1])
        return cls(
            saved["version"],
            saved["n_shards"],
            tuple(saved["shard_of"]),
            tuple(saved["spread_groups"]),
        )


def to_records(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``record`` struct and add its ``size`` and its ``group`` and ``identity`` hashes.

    The size is the text's UTF-8 byte length plus ``RECORD_OVERHEAD``; null text is treated as empty. Rows
    with null or duplicate ids are handled like any other. The struct prevents column name collisions.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        F.struct("*").alias("record"),
        (F.octet_length(text).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        F.xxhash64(text).alias("group"),
        F.xxhash64(F.xxhash64(text), F.col("doc_id").cast("bigint")).alias("identity"),
    )


def plan_shards(records: DataFrame, n_shards: int, n_slots: int = N_SLOTS) -> SlotMap:
    """Build the initial slot map for ``records``. For empty input, slots are assigned round-robin."""
    return rebalance(records, SlotMap(0, 0, (-1,) * n_slots), n_shards)


def rebalance(
    records: DataFrame, slot_map: SlotMap, n_shards: int, tolerance: float = TOLERANCE
) -> SlotMap:
    """Return the next version of ``slot_map``, rebalanced across ``n_shards`` shards.

    Shard sizes differ by at most ``tolerance`` times their mean, where slot granularity allows.
    Only per-slot totals and fewer than ``n_shards`` oversized groups are collected to the driver.
    """
    if not 1 <= n_shards <= len(slot_map.shard_of):
        raise ValueError(
            f"There must be between 1 and {len(slot_map.shard_of)} shards."
        )
    target_bytes = (records.agg(F.sum("size")).first()[0] or 0) / n_shards
    oversized_groups = (
        records.groupBy("group")
        .agg(F.sum("size").alias("bytes"))
        .filter(F.col("bytes") > target_bytes)
        .collect()
    )
    salted_map = replace(
        slot_map,
        spread_groups=tuple(
            sorted({*slot_map.spread_groups, *(row.group for row in oversized_groups)})
        ),
    )
    slot_bytes = dict(
        records.groupBy(salted_map.virtual_slot()).agg(F.sum("size")).collect()
    )
    shard_of = _balance_slots(
        slot_map.shard_of, slot_bytes, n_shards, tolerance * target_bytes
    )
    return replace(
        salted_map, version=slot_map.version + 1, n_shards=n_shards, shard_of=shard_of
    )


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Return each ``record`` with its ``size``, ``virtual_slot``, ``shard`` and ``position`` (zero-based row number per shard)."""
    shard_of = F.from_json(F.lit(str(list(slot_map.shard_of))), "array<int>")
    with_slots = records.withColumn("virtual_slot", slot_map.virtual_slot())
    with_shards = with_slots.withColumn("shard", shard_of[F.col("virtual_slot")])
    return add_group_row_number(with_shards, "shard", ["identity"], "position").drop(
        "group", "identity"
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order preserves record order."""
    ordered = assigned.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    ordered.select("shard", "position", "record").write.partitionBy("shard").parquet(
        path
    )


def _balance_slots(
    prev_shard_of: tuple[int, ...],
    slot_bytes: Mapping[int, int],
    n_shards: int,
    max_imbalance: float,
) -> tuple[int, ...]:
    """Place unassigned slots on the least loaded shards, largest first, then move slots to reduce the imbalance."""
    shard_of = [
        shard if 0 <= shard < n_shards else slot % n_shards
        for slot, shard in enumerate(prev_shard_of)
    ]
    slots_by_shard: list[dict[int, int]] = [{} for _ in range(n_shards)]
    unassigned_slots = []
    for slot, size in sorted(slot_bytes.items(), key=lambda item: (-item[1], item[0])):
        if prev_shard_of[slot] == shard_of[slot]:
            slots_by_shard[prev_shard_of[slot]][slot] = size
        else:
            unassigned_slots.append(slot)

    loads = sorted(
        (sum(slots.values()), shard) for shard, slots in enumerate(slots_by_shard)
    )
    for slot in unassigned_slots:
        load, shard = loads[0]
        slots_by_shard[shard][slot] = slot_bytes[slot]
        heapq.heapreplace(loads, (load + slot_bytes[slot], shard))
    while _move_best_slot(slots_by_shard, loads, max_imbalance):
        pass

    for shard, slots in enumerate(slots_by_shard):
        for slot in slots:
            shard_of[slot] = shard
    return tuple(shard_of)


def _move_best_slot(
    slots_by_shard: list[dict[int, int]],
    loads: list[tuple[int, int]],
    max_imbalance: float,
) -> bool:
    """Move one slot from the most loaded shard that has a movable slot to the least loaded shard.

    Picks the slot that minimises the imbalance between the two. Returns whether a slot was moved.
    """
    loads.sort()
    min_load, target_shard = loads[0]
    for rank in range(len(loads) - 1, 0, -1):
        load, source_shard = loads[rank]
        imbalance = load - min_load
        candidates = [
            (abs(2 * size - imbalance), slot)
            for slot, size in slots_by_shard[source_shard].items()
            if size < imbalance
        ]
        if imbalance > max_imbalance and candidates:
            _, slot = min(candidates)
            size = slots_by_shard[target_shard][slot] = slots_by_shard[
                source_shard
            ].pop(slot)
            loads[0], loads[rank] = (min_load + size, target_shard), (
                load - size,
                source_shard,
            )
            return True
    return False
