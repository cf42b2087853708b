"""Size-balanced sharding using a fixed number of virtual slots.

Each record is hashed into one of several thousand slots, and a small persisted map assigns each slot to a shard.
Rebalancing or changing the shard count updates the map and saves it as a new version; only records in reassigned
slots move.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignmart.llm.frames import pack_rows, stage, unpack_rows, text_or_empty
from campaignmart.sources.files import HadoopPath

# Rows are numbered within sub-partitions (lanes) of at most roughly this size, so that no task sorts a whole shard.
_LANE_BYTES, _MIN_LANES = 64 << 20, 1024
# Identical texts share a slot unless their combined size exceeds this fraction of a shard.
_MAX_GROUP_SHARE = 0.5
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping. `spread_texts` lists skewed text hashes, which are distributed by `doc_id`."""

    version: int
    shards: int
    owners: list[int]
    spread_texts: list[int]

    @classmethod
    def load(cls, folder: HadoopPath, version: int | None = None) -> SlotMap | None:
        """Load the given version (the latest by default), or return None if it does not exist."""
        file_names = folder.names(
            "slots-*.json" if version is None else _file_name(version)
        )
        return (
            cls(**json.loads((folder / file_names[-1]).read_text()))
            if file_names
            else None
        )

    def save(self, folder: HadoopPath) -> None:
        """Save this version atomically. Raises `FileExistsError` if another job saved it first."""
        temp_path = folder / f"{uuid.uuid4().hex}.draft"
        temp_path.write_text(json.dumps(asdict(self)))
        temp_path.move_to(folder / _file_name(self.version))

    def slot(self) -> Column:
        """Compute a record's slot from its `text_hash` and `doc_id` columns."""
        text_hash = F.col("text_hash")
        key = F.when(text_hash.isin(self.spread_texts), F.xxhash64("doc_id")).otherwise(
            text_hash
        )
        return F.pmod(key, F.lit(len(self.owners))).cast("int")

    def shard(self, slot: Column) -> Column:
        return F.from_json(F.lit(json.dumps(self.owners)), "array<int>")[slot]


def _file_name(version: int) -> str:
    return f"slots-{version:010d}.json"


def rebalance_slots(
    owners: Sequence[int], slot_bytes: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Return slot owners such that shard sizes differ by at most `tolerance` times their mean, where slot sizes allow.

    Slots without a valid shard are assigned, largest first, to the least-loaded shard. Others move only to reduce skew.
    """
    owners = np.array(owners)
    sizes = np.array(slot_bytes, dtype=np.int64)
    is_unassigned = (owners < 0) | (owners >= shards)
    loads = np.bincount(owners[~is_unassigned], sizes[~is_unassigned], shards)
    for slot in sorted(np.flatnonzero(is_unassigned), key=lambda slot: -sizes[slot]):
        owners[slot] = loads.argmin() if sizes[slot] else slot % shards
        loads[owners[slot]] += sizes[slot]
    while loads.max() - loads.min() > tolerance * loads.mean():
        least_loaded = loads.argmin()
        # Score each slot by how much moving it to the least-loaded shard would reduce the sum of squared loads.
        gains = sizes * (loads[owners] - loads[least_loaded] - sizes)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[owners[slot]] -= sizes[slot]
        loads[least_loaded] += sizes[slot]
        owners[slot] = least_loaded
    return owners.tolist()


def shard_documents(
    docs: DataFrame,
    map_folder: str,
    shards: int = 8,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard`, `position` (consecutive from 0 in each shard) and `map_version`.

    The latest slot map in `map_folder` is rebalanced for these documents and saved as a new version if it changed.
    `slots` applies only to the first version. `size` is the text's UTF-8 byte length (0 if null) plus one separator.
    Identical texts share a shard unless together they exceed half of it. Duplicate rows and rows with a null id each
    get their own position. Records are never split, regardless of size.
    """
    if not 0 < shards <= slots:
        raise ValueError(
            "There must be at least one shard, and at least as many slots as shards."
        )
    text = text_or_empty()
    size = F.octet_length(text).cast("long") + 1
    records = pack_rows(
        docs, doc_id=F.col("doc_id"), text_hash=F.xxhash64(text), size=size
    )
    sizes = stage(records.drop("row"))
    shard_bytes = (sizes.select(F.sum("size")).first()[0] or 0) / shards
    skewed_hashes = _find_skewed_text_hashes(sizes, _MAX_GROUP_SHARE * shard_bytes)
    slot_map = _resolve_slot_map(
        sizes,
        HadoopPath(docs.sparkSession, map_folder),
        shards,
        slots,
        skewed_hashes,
        tolerance,
    )

    n_lanes = max(math.ceil(shard_bytes / _LANE_BYTES), _MIN_LANES)
    preceding_lanes = (
        Window.partitionBy("shard")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lane_offsets = (
        _assign_shards(sizes, slot_map, n_lanes)
        .groupBy("shard", "lane")
        .count()
        .select(
            "shard",
            "lane",
            F.zeroifnull(F.sum("count").over(preceding_lanes)).alias("lane_start"),
        )
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("shard", "lane").orderBy("doc_id", "text_hash")
        )
        - 1
    )
    # The window already partitions and sorts the records by the join keys.
    numbered = (
        _assign_shards(records, slot_map, n_lanes)
        .withColumn("in_lane", row_index)
        .join(lane_offsets, ["shard", "lane"])
    )
    new_columns = {
        "position": F.col("lane_start") + F.col("in_lane"),
        "map_version": F.lit(slot_map.version),
    }
    return unpack_rows(
        numbered.withColumns(new_columns),
        "size",
        "virtual_slot",
        "shard",
        "position",
        "map_version",
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by shard. Read in name order, a shard's files are sorted by `position`."""
    sort_keys = ("shard", "position")
    sharded.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    ).write.parquet(folder, partitionBy="shard")


def _resolve_slot_map(
    sizes: DataFrame,
    folder: HadoopPath,
    shards: int,
    slots: int,
    spread_texts: list[int],
    tolerance: float,
) -> SlotMap:
    stored_map = SlotMap.load(folder) or SlotMap(0, shards, [_UNASSIGNED] * slots, [])
    updated_map = replace(stored_map, shards=shards, spread_texts=spread_texts)
    bytes_by_slot = dict(sizes.groupBy(updated_map.slot()).agg(F.sum("size")).collect())
    slot_bytes = [bytes_by_slot.get(slot, 0) for slot in range(len(stored_map.owners))]
    updated_map = replace(
        updated_map,
        owners=rebalance_slots(stored_map.owners, slot_bytes, shards, tolerance),
    )
    if updated_map != stored_map:
        updated_map = replace(updated_map, version=stored_map.version + 1)
        updated_map.save(folder)
    return updated_map


def _find_skewed_text_hashes(sizes: DataFrame, max_bytes: float) -> list[int]:
    """Return the hashes of texts whose copies total more than `max_bytes`. There are fewer than two per shard."""
    bytes_by_hash = sizes.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    return sorted(
        row.text_hash
        for row in bytes_by_hash.filter(F.col("bytes") > max_bytes).collect()
    )


def _assign_shards(records: DataFrame, slot_map: SlotMap, n_lanes: int) -> DataFrame:
    lane = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_lanes))
    with_slots = records.withColumns({"virtual_slot": slot_map.slot(), "lane": lane})
    return with_slots.withColumn("shard", slot_map.shard(F.col("virtual_slot")))
