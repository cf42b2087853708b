"""Standalone data-quality jobs and an audit of the rows that a load rejects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.functions.numbers import money_total
from campaignmart.operators import checks
from campaignmart.operators.audit import (
    reconcile_rows,
    conflicting_donor_types,
    conflicting_drops,
    profile_text,
)
from campaignmart.operators.gifts import (
    DONOR_KEY,
    GIFT_KEY,
    clean_text,
    cleaned_gifts,
    dated_gifts,
    is_valid_gift,
    latest_gifts,
    valid_gifts,
)
from campaignmart.operators.mail_plan import CODE_KEY, filter_valid_mailings
from campaignmart.operators.source_codes import (
    SOURCE_LISTED,
    get_giving_periods,
    build_placeholder_codes,
)
from campaignmart.operators.watermarks import get_latest_deletes
from campaignmart.plans.run import PipelineRun
from campaignmart.session import small_tasks
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize

_RESULT_COLUMNS = ("check_level", "measure", "failed")


def qa_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the volume and missing-ID checks on each client's gifts and record the results."""
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    run.record_checks(
        checks.transaction_checks(
            latest_gifts(run.raw.gifts(), "gift_date", "donor_id", "gift_id")
        )
    )
    return run.warehouse.check_results.read().select(
        "client", "check_name", "column_name", *_RESULT_COLUMNS
    )


def qa_source_codes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check that each client has planned codes, placeholder codes and coded gifts, and record the results."""
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    config = run.raw.config()
    gifts = dated_gifts(run.raw.gifts(), "source_code")
    planned = filter_valid_mailings(run.raw.mail_plan(), config).select(
        *CODE_KEY, F.lit(SOURCE_LISTED).alias("source")
    )
    placeholders = build_placeholder_codes(
        get_giving_periods(config, gifts, run.run_time), config
    ).select(*planned.columns)
    table_results = checks.source_code_checks(planned.unionByName(placeholders)).join(
        config, "client", "left_semi"
    )
    run.record_checks(table_results.unionByName(checks.gift_code_checks(gifts, config)))
    return run.warehouse.check_results.read().select(
        "client", "check_name", *_RESULT_COLUMNS
    )


def qa_gift_amounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Warn when the total amount loaded into the gift table is less than the staged total."""
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    staged = cleaned_gifts(run.raw.gifts())
    totals = materialize(checks.compare_amounts(staged, staged.filter(is_valid_gift())))
    run.record_checks(checks.amount_checks(totals))
    return totals.withColumn("failed", F.expr("staged_total > loaded_total"))


def qa_donors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the donors on all ingested gifts for missing IDs, conflicts, and donors whose gifts were all deleted."""
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    gifts = clean_text(latest_gifts(run.raw.gifts(), "donor_id", "donor_type"))
    donors = gifts.select(*DONOR_KEY, "donor_type").distinct()
    active_gifts = gifts.join(
        get_latest_deletes(run.raw.delete_log()), GIFT_KEY, "left_anti"
    )
    run.record_checks(
        checks.donor_checks(checks.reconcile_donors(donors, active_gifts))
    )
    return run.warehouse.check_results.read().select(
        "client", "check_name", *_RESULT_COLUMNS
    )


def gift_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and null-like strings in each client's raw gift columns, and flag entirely empty columns."""
    return profile_text(RawTables(spark, data_dir).gifts())


def gift_reject_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify every raw gift row as loaded or rejected with a reason, and store the rejected rows."""
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    with small_tasks(spark, run.raw.size("gift_bronze")):
        reconciled = materialize(reconcile_rows(run.raw.gifts(), run.raw.rules()))
        run.store(
            run.warehouse.rejected_gifts, reconciled.filter("outcome != 'loaded'")
        )
    return reconciled.groupBy("client", "outcome").agg(
        F.sum("copies").alias("row_count"),
        money_total(F.expr("gift_amount * copies")).alias("amount"),
    )


def donor_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List donors whose gifts have conflicting donor types, which blocks publishing the client's data."""
    return conflicting_donor_types(
        valid_gifts(RawTables(spark, data_dir).gifts(), "donor_type")
    )


def mail_plan_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source codes whose mail drops have conflicting values, along with the value assigned to their gifts."""
    return conflicting_drops(RawTables(spark, data_dir).mail_plan())
