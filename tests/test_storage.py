"""Tests for table storage, temporary directories and raw table reads."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from campaignmart.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from campaignmart.sources import scratch
from campaignmart.sources.files import TempDirectory, HadoopPath
from campaignmart.sources.table import Table
from tests.support import parse_ts, get_executed_plan, create_df, rows

SCHEMA = "id int, client string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(HadoopPath(spark, tmp_path / "table"), ["id"], SCHEMA)


def create_changes_df(spark, *records):
    return create_df(spark, f"{SCHEMA}, is_removed boolean", records)


def test_missing_table_reads_empty_with_schema_and_raises_without_schema(table):
    assert not table.exists()
    assert (table.read().columns, rows(table.read())) == (["id", "client", "value"], [])
    with pytest.raises(MissingTableError):
        Table(table.path).read()


def test_random_merges_and_replaces_match_dict_model(spark, table, monkeypatch):
    monkeypatch.setattr("campaignmart.sources.table.MAX_LAYERS", 4)
    rng, expected = random.Random(3), {}
    for step in range(12):
        batch = {
            key: (key, "ab"[(key or 0) % 2], step)
            for key in rng.sample([None, *range(8)], 4)
        }
        if step in (2, 9):
            batch = {key: row for key, row in batch.items() if row[1] == "a"}
            table.replace(create_df(spark, SCHEMA, batch.values()), client=["a"])
            expected = {
                key: row for key, row in expected.items() if row[1] != "a"
            } | batch
        else:
            deleted_key = rng.choice(list(batch))
            table.merge(
                create_changes_df(
                    spark, *((*row, key == deleted_key) for key, row in batch.items())
                )
            )
            expected = {
                key: row
                for key, row in (expected | batch).items()
                if key != deleted_key
            }
        assert sorted(rows(table.read()), key=str) == sorted(expected.values(), key=str)


def test_small_merges_do_not_rewrite_large_base_layer(spark, table, monkeypatch):
    monkeypatch.setattr("campaignmart.sources.table.MAX_LAYERS", 3)
    table.overwrite(
        spark.range(50_000).selectExpr(
            "int(id) AS id", "'a' AS client", "hash(id) AS value"
        )
    )
    (base_layer,) = (Path(str(table.path)) / "layers").iterdir()
    for key in range(4):
        table.merge(create_changes_df(spark, (key, "a", 0, key % 2 == 0)))
    assert table.unused_folders() and str(base_layer) not in table.unused_folders()
    assert rows(table.read().filter("id < 4")) == [(1, "a", 0), (3, "a", 0)]


def test_mixed_load_modes_do_not_rewrite_incremental_client_base_files(spark, tmp_path):
    table = Table(HadoopPath(spark, tmp_path), ["id"], SCHEMA, by_client=True)
    columns = (
        "int(id) AS id",
        "if(id < 9, 'full', 'merged') AS client",
        "hash(id) AS value",
    )
    table.replace(spark.range(200_000).selectExpr(*columns), client=["full", "merged"])
    base_files = {file for file in table.read().inputFiles() if "client=merged" in file}
    for run in range(14):
        table.replace(create_df(spark, SCHEMA, [(0, "full", run)]), client=["full"])
        table.merge(create_df(spark, SCHEMA, [(9 + run, "merged", 0)]))
    current_files = set(table.read().inputFiles())
    assert base_files <= current_files and len(current_files - base_files) < 8
    assert rows(table.read().filter("id < 23")) == [
        (0, "full", 13),
        *((key, "merged", 0) for key in range(9, 23)),
    ]


def test_compaction_preserves_tombstones(spark, table):
    table.overwrite(create_df(spark, SCHEMA, [(1, "a", 1), (2, "a", 2)]))
    table.merge(create_changes_df(spark, (1, "a", None, True)))
    table.compact()
    assert rows(table.read_with_removed()) == [(1, "a", None, True), (2, "a", 2, False)]
    assert len(table.unused_folders()) == 2


def test_deleting_client_does_not_restore_old_version_of_reassigned_key(spark, table):
    table.overwrite(create_df(spark, SCHEMA, [(1, "a", 1), (2, None, 2)]))
    table.merge(create_df(spark, SCHEMA, [(1, "b", 1)]))
    table.delete(client=["b"])
    assert rows(table.read()) == [(2, None, 2)]


def test_client_partitions_preserve_special_values_and_support_pruning(spark, tmp_path):
    table = Table(HadoopPath(spark, tmp_path), ["id"], SCHEMA, by_client=True)
    values = [
        (key, client, key)
        for key, client in enumerate(
            ["", "007", "a/b", "x=y %", "O'Neil", "_under", " é"]
        )
    ]
    table.overwrite(create_df(spark, SCHEMA, values))
    table.merge(create_df(spark, SCHEMA, []))
    assert rows(table.read()) == values
    assert re.search(
        r"PartitionFilters: \[[^\]]*007",
        get_executed_plan(table.read().filter("client = '007'")),
    )


def test_reads_are_isolated_from_failed_and_later_writes(spark, table):
    table.overwrite(create_df(spark, SCHEMA, [(1, "a", 1)]))
    snapshot_df = table.read()
    with pytest.raises(PySparkException):
        table.overwrite(
            spark.range(100).selectExpr(
                "id", "if(id < 99, 'a', raise_error('lost')) AS client"
            )
        )
    assert rows(Table(table.path, ["id"]).read()) == [(1, "a", 1)]
    table.overwrite(create_df(spark, SCHEMA, []))
    assert (rows(snapshot_df), rows(table.read())) == ([(1, "a", 1)], [])


def test_concurrent_write_rejects_second_commit(spark, table, monkeypatch):
    original_write_layer = table._write_layer

    def write_layer_after_concurrent_merge(df):
        Table(table.path, ["id"], SCHEMA).merge(
            create_df(spark, SCHEMA, [(1, "first", 1)])
        )
        return original_write_layer(df)

    monkeypatch.setattr(table, "_write_layer", write_layer_after_concurrent_merge)
    with pytest.raises(ConcurrentWriteError):
        table.merge(create_df(spark, SCHEMA, [(2, "second", 2)]))
    assert rows(table.read()) == [(1, "first", 1)]


def test_merge_validates_against_declared_schema(spark, table):
    table.overwrite(create_df(spark, SCHEMA, [(1, "a", 1)]))
    evolved_table = Table(table.path, ["id"], f"{SCHEMA}, more int")
    assert evolved_table.schema_changed() and not table.schema_changed()
    for target, ddl in (
        (table, "client string"),
        (table, "id int, value string"),
        (evolved_table, SCHEMA),
    ):
        with pytest.raises(SchemaMismatchError):
            target.merge(create_df(spark, ddl, []))


def test_table_without_declared_schema_uses_latest_merge_schema(spark, tmp_path):
    table = Table(HadoopPath(spark, tmp_path), ["id"])
    table.overwrite(create_df(spark, SCHEMA, [(1, "a", 1)]))
    table.merge(create_df(spark, "id int, value string, added int", [(2, "two", 2)]))
    assert (table.read().columns, rows(table.read())) == (
        ["id", "value", "added"],
        [(1, "1", None), (2, "two", 2)],
    )


def test_temporary_data_uses_checkpoint_dir_and_is_cleaned_up_on_error(spark):
    retained_df = scratch.materialize(spark.range(2))
    with pytest.raises(KeyError), scratch.temporary_data(spark):
        file, *_ = scratch.materialize(spark.range(3)).inputFiles()
        assert (
            spark.conf.get("spark.checkpoint.dir") in file
            and HadoopPath(spark, file).exists()
        )
        raise KeyError
    assert not HadoopPath(spark, file).exists()
    assert retained_df.count() == 2


def test_other_process_dirs_are_listed_but_not_reused(spark):
    other_process_dir = (
        scratch.get_checkpoint_dir(spark) / "campaignmart-other-temporary-1"
    )
    other_process_dir.make_folder()
    with scratch.temporary_data(spark):
        assert scratch.list_other_process_dirs(spark) == [str(other_process_dir)]
    with pytest.raises(FileExistsError):
        TempDirectory(other_process_dir)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_spark)
