"""Tests for virtual-slot sharding: shard balance, record positions and data movement on rebalance."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from campaignmart.llm import sharding
from campaignmart.llm.jobs import shard_assignment
from campaignmart.llm.sharding import (
    SlotMap,
    rebalance_slots,
    shard_documents,
    write_shards,
)
from campaignmart.sources.files import HadoopPath
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    read_table_rows,
)
from tests.support import get_executed_plan


def assert_balanced_and_contiguous(
    rows: list[dict], num_shards: int, position_col: str = "position"
) -> None:
    sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert sum(sizes) == sum(row["size"] for row in rows)
    assert max(sizes) < 1.02 * min(sizes)
    for shard in range(num_shards):
        positions = sorted(row[position_col] for row in rows if row["shard"] == shard)
        assert positions == list(range(len(positions)))


def test_shard_assignment_job_balances_bytes_and_colocates_duplicates(
    spark, sample_dir
):
    texts = {row["doc_id"]: row["text"].encode() for row in read_table_rows(sample_dir)}
    result = records(shard_assignment(spark, sample_dir))
    assert_balanced_and_contiguous(result, 8, "slot")
    expected = sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in result)
        == expected
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in result}) == len(
        set(texts.values())
    )


def test_adding_shard_limits_data_movement_and_preserves_old_map_versions(
    spark, tmp_path
):
    rng = random.Random(2)
    texts = (
        [generate_prose(rng, rng.randint(1, 6)) for _ in range(1000)]
        + [generate_prose(rng, 4)] * 500
        + EDGE_CASE_TEXTS
    )
    docs = documents(
        spark, [*enumerate(texts), (None, "no id"), (3, texts[3])]
    ).withColumn("Shard", F.lit("old"))
    map_dir = str(tmp_path / "maps")
    initial_df, rerun_df, resharded_df = (
        shard_documents(docs, map_dir, num_shards) for num_shards in (4, 4, 5)
    )
    added_columns = ["size", "virtual_slot", "shard", "position", "map_version"]
    assert resharded_df.columns == ["doc_id", "text", *CLASHING_NAMES, *added_columns]
    assert [df.first().map_version for df in (initial_df, rerun_df, resharded_df)] == [
        1,
        1,
        2,
    ]

    before = records(initial_df)
    after = records(resharded_df)
    assert Counter(row["text"] for row in after) == Counter([*texts, "no id", texts[3]])
    assert_balanced_and_contiguous(before, 4)
    assert_balanced_and_contiguous(after, 5)
    initial_map = SlotMap.load(HadoopPath(spark, map_dir), version=1)
    assert all(
        initial_map.owners[row["virtual_slot"]] == row["shard"] for row in before
    )
    moved_bytes = sum(
        row["size"]
        for row in after
        if initial_map.owners[row["virtual_slot"]] != row["shard"]
    )
    assert moved_bytes < 0.22 * sum(row["size"] for row in after)
    with pytest.raises(FileExistsError):
        initial_map.save(HadoopPath(spark, map_dir))

    write_shards(resharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    written_positions = [
        position
        for file in files
        for position in pq.ParquetFile(file).read()["position"].to_pylist()
    ]
    assert written_positions == list(range(sum(row["shard"] == 2 for row in after)))


def test_lane_count_scales_with_shard_size_and_records_are_shuffled_once(
    cluster_like, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharding, "_MIN_LANES", 1)
    monkeypatch.setattr(sharding, "_LANE_BYTES", 100)
    docs = cluster_like.range(1000, 2480).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    sharded_df = shard_documents(docs, str(tmp_path), shards=2)
    assert_balanced_and_contiguous(records(sharded_df), 2)
    final_plan, _ = get_executed_plan(sharded_df).split("== Initial Plan ==")
    assert ", 37) AS lane" in final_plan
    # Expect three shuffles for the per-lane counts and one for the records.
    assert (
        final_plan.count("Exchange")
        == final_plan.count("Exchange hashpartitioning")
        == 4
    )


def test_rebalance_isolates_oversized_slot_and_moves_only_slots_of_removed_shard():
    owners = rebalance_slots([-1] * 41, [10**9] + [10] * 40, 5, 0.01)
    assert sorted(Counter(owners).values()) == [1, 10, 10, 10, 10]
    before = rebalance_slots([-1] * 60, [10] * 60, 4, 0.01)
    after = rebalance_slots(before, [10] * 60, 3, 0.01)
    assert Counter(after) == {0: 20, 1: 20, 2: 20}
    assert all(
        old_shard in (new_shard, 3) for old_shard, new_shard in zip(before, after)
    )
