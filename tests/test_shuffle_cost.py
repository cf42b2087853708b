"""Verify that shuffles of full gift rows are minimized and task sizes are bounded. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from campaignmart.catalog import all_jobs
from campaignmart.operators.audit import reconcile_rows
from campaignmart.operators.donors import number_gifts
from campaignmart.operators.file_health import with_flags_and_levels, with_histories
from campaignmart.plans.run import PipelineRun
from campaignmart.reports.revenue import roll_up_revenue
from campaignmart.session import INPUT_BYTES_PER_PARTITION, MAX_TASK_BYTES, small_tasks
from campaignmart.sources.scratch import materialize
from campaignmart.sources.table import Table
from campaignmart.streaming import intake
from tests.support import (
    get_executed_plan,
    gift,
    rows,
    make_client_config,
    write_tables,
)

NUM_ROWS = 4_000
MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture(scope="module")
def gifts_dir(tmp_path_factory) -> str:
    """Write skewed data (one donor has a third of the gifts) with a few updated records and duplicate gift IDs."""

    def make_gift(key: int, timestamp: str, **overrides) -> dict:
        donor = "house" if key % 3 == 0 else f"D{key % 500}"
        return gift(
            key,
            donor,
            f"{2019 + key % 6}-03-{1 + key % 28:02}",
            1 + key % 90,
            timestamp,
            gift_note="x",
            **overrides,
        )

    gifts = [make_gift(key, "2025-01-01") for key in range(NUM_ROWS)]
    gifts += [
        make_gift(key, "2025-02-01", source_code="NEW")
        for key in range(0, NUM_ROWS, 50)
    ]
    gifts += [
        make_gift(NUM_ROWS + key, "2025-01-01", gift_id=f"G{key}")
        for key in range(0, NUM_ROWS, 70)
    ]
    return write_tables(
        tmp_path_factory.mktemp("gifts"),
        gift_bronze=gifts,
        client_config=[make_client_config("acorn")],
    )


@pytest.fixture
def writes(monkeypatch) -> list:
    """Capture each DataFrame written to Parquet, along with the partition size settings in effect."""
    captured = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        captured.append(
            (
                writer._df,
                {
                    writer._spark.conf.get(key, None)
                    for key in (MAX_PARTITION_BYTES_CONF, ADVISORY_PARTITION_SIZE_CONF)
                },
            )
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return captured


def count_shuffled_rows(df, column: str) -> int:
    """Execute the DataFrame and count rows written by shuffles that include the column, even inside a struct."""

    def count_in_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children = node.children()
        child_total = sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            return child_total + node.metrics().apply("shuffleRecordsWritten").value()
        return child_total

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def assert_small_tasks(writes: list, column: str) -> None:
    sizes = [sizes for df, sizes in writes if column in df.columns]
    assert sizes and all(size == {str(MAX_TASK_BYTES)} for size in sizes)


def create_stored_gifts_df(spark):
    donor_expr = "nullif(string(id % 1000), '0') AS donor_id"
    return spark.range(NUM_ROWS).selectExpr(
        "id AS gift_bronze_sk", "'acorn' AS client", donor_expr, "hex(id) AS gift_note"
    )


def test_small_tasks_keeps_smaller_sizes_and_restores_config(cluster_like):
    cluster_like.conf.set(MAX_PARTITION_BYTES_CONF, "1g")
    cluster_like.conf.set(ADVISORY_PARTITION_SIZE_CONF, "2MB")
    with pytest.raises(ZeroDivisionError), small_tasks(
        cluster_like, 500 * INPUT_BYTES_PER_PARTITION
    ):
        active_settings = [
            cluster_like.conf.get(key)
            for key in (
                MAX_PARTITION_BYTES_CONF,
                ADVISORY_PARTITION_SIZE_CONF,
                INITIAL_PARTITIONS_CONF,
            )
        ]
        raise ZeroDivisionError
    assert active_settings == [str(MAX_TASK_BYTES), "2MB", "500"]
    assert [
        cluster_like.conf.get(key, None)
        for key in (
            MAX_PARTITION_BYTES_CONF,
            ADVISORY_PARTITION_SIZE_CONF,
            INITIAL_PARTITIONS_CONF,
        )
    ] == ["1g", "2MB", None]


@pytest.mark.parametrize("window_rows", [600, NUM_ROWS])
def test_with_histories_shuffles_gifts_once(
    cluster_like, gifts_dir, monkeypatch, window_rows
):
    monkeypatch.setattr(
        "campaignmart.operators.ordered.MAX_ROWS_PER_WINDOW", window_rows
    )
    run = PipelineRun.scratch(cluster_like, gifts_dir)
    gifts_df = run.raw.gifts().filter("source_code IS NULL")
    actual_df = with_histories(gifts_df, run.config())
    expected_df = with_flags_and_levels(number_gifts(gifts_df), run.config())
    assert rows(actual_df, *expected_df.columns) == rows(expected_df)
    assert 0 < count_shuffled_rows(actual_df, "gift_bronze_sk") <= gifts_df.count()


def test_tables_use_zstd_unless_session_sets_codec(cluster_like, gifts_dir):
    table = PipelineRun.scratch(cluster_like, gifts_dir).warehouse.table("numbers")
    table.overwrite(cluster_like.range(3))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"zstd"}
    cluster_like.conf.set("spark.sql.parquet.compression.codec", "snappy")
    table.overwrite(cluster_like.range(3))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"snappy"}


def test_audit_shuffles_only_rows_with_duplicate_key_or_id(cluster_like, gifts_dir):
    raw = PipelineRun.scratch(cluster_like, gifts_dir).raw
    reconciled_df = reconcile_rows(raw.gifts(), raw.rules())
    expected_outcomes = [("duplicate_id", 58), ("loaded", NUM_ROWS), ("superseded", 80)]
    assert rows(reconciled_df.groupBy("outcome").sum("copies")) == expected_outcomes
    assert rows(reconciled_df, *raw.gifts().columns) == rows(raw.gifts())
    assert count_shuffled_rows(reconciled_df, "gift_note") < NUM_ROWS / 2


def test_exports_are_imported_and_loaded_in_small_tasks(spark, messy_dir, writes):
    all_jobs()["client_columns_load"](spark, messy_dir)
    assert_small_tasks(writes, "gift_note")


def test_renewal_features_are_computed_in_small_tasks(spark, gifts_dir, writes):
    all_jobs()["donor_renewal_model"](spark, gifts_dir)
    assert_small_tasks(writes, "features")


def test_value_features_are_computed_in_small_tasks(spark, gifts_dir, writes):
    all_jobs()["donor_value_model"](spark, gifts_dir)
    assert_small_tasks(writes, "features")


def test_streaming_merge_reads_only_keys_and_timestamps_from_target(
    spark, gifts_dir, monkeypatch
):
    plans, original_merge = [], Table.merge

    def spy_merge(table, changes):
        plans.append(changes._jdf.queryExecution().optimizedPlan().toString())
        original_merge(table, changes)

    monkeypatch.setattr(Table, "merge", spy_merge)
    assert all_jobs()["stream_gift_merge"](spark, gifts_dir).count() == NUM_ROWS + 58
    target_projections = [
        line for line in plans[-1].splitlines() if " AS previous#" in line
    ]
    assert target_projections and not any(
        "donor_id" in line for line in target_projections
    )


def test_rollup_counts_distinct_donors_without_row_explosion(spark, gifts_dir):
    raw = PipelineRun.scratch(spark, gifts_dir).raw
    gifts_df = raw.gifts().withColumn(
        "state", F.expr("nullif(string(gift_bronze_sk % 7), '0')")
    )
    totals_df = roll_up_revenue(gifts_df, raw.config())
    expected_df = gifts_df.groupBy(F.year("gift_date")).agg(
        F.count_distinct("donor_id")
    )
    assert rows(totals_df.filter("depth = 3"), "fy", "donors") == rows(expected_df)
    assert rows(totals_df.filter("depth = 0"), "donors") == [(501,)]
    assert count_shuffled_rows(totals_df, "donor_id") <= 2 * gifts_df.count()


def test_revenue_is_rolled_up_in_small_tasks(spark, gifts_dir, writes):
    assert rows(
        all_jobs()["revenue_rollup"](spark, gifts_dir).filter("depth = 0"), "gifts"
    ) == [(NUM_ROWS + 58,)]
    assert_small_tasks(writes, "revenue")


def test_mail_plan_codes_are_not_broadcast(spark, messy_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        intake,
        "add_to_totals",
        lambda table, deltas_df, *args: plans.append(get_executed_plan(deltas_df)),
    )
    intake.stream_unlisted_codes(spark, messy_dir)
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
