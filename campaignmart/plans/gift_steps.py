"""Individual steps of the gift load as standalone jobs, for inspecting how each affects a client's data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.functions.codes import curated_key
from campaignmart.operators import file_health
from campaignmart.operators.campaigns import match_source_codes, side_by_side
from campaignmart.operators.gifts import (
    DONOR_KEY,
    GIFT_KEY,
    dated_gifts,
    deduplicate_by_gift_id,
    latest_gifts,
    valid_gifts,
    with_fiscal_year,
)
from campaignmart.operators.joins import salted_join
from campaignmart.operators.mail_plan import CODE_KEY, PLAN_KEY
from campaignmart.operators.rules import (
    RULE_COLUMNS,
    code_white_mail,
    repair_gift_codes,
    suppress,
)
from campaignmart.operators.source_codes import USAGE_KEY, build_placeholder_codes
from campaignmart.plans.run import PipelineRun
from campaignmart.plans.transactions import field_warnings
from campaignmart.sources.raw import RawTables


def gift_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the gifts that a client's rules exclude from reporting, such as tests, pledges and soft credits."""
    raw = RawTables(spark, data_dir)
    columns = [*RULE_COLUMNS, "gift_amount"]
    return suppress(latest_gifts(raw.gifts(), *columns), raw.rules()).select(
        GIFT_KEY, "client", *columns
    )


def white_mail_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a synthetic source code to gifts without one, using their client's rules."""
    raw = RawTables(spark, data_dir)
    gifts = latest_gifts(raw.gifts(), "source_code", *RULE_COLUMNS)
    return code_white_mail(gifts, raw.rules()).select(
        GIFT_KEY, "client", "rule_id", "source_code"
    )


def gift_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair gift source codes for clients that have repair enabled, leaving other gifts unchanged."""
    raw = RawTables(spark, data_dir)
    gifts = latest_gifts(
        raw.gifts(), "source_code", "campaign_code", "list_code", "package_id"
    )
    repaired = repair_gift_codes(gifts, raw.config())
    return repaired.select(
        GIFT_KEY, *CODE_KEY, "masked_code", "list_code", "package_id"
    )


def gift_id_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce the two gift ID columns, generate missing IDs, and deduplicate records exported more than once."""
    raw_gifts = RawTables(spark, data_dir).gifts()
    return deduplicate_by_gift_id(
        latest_gifts(
            raw_gifts, "gift_id", "gift_id_alt", "gift_amount", "campaign_name"
        )
    )


def gift_donor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the donor's first gift date and one-time or repeat donor status to each gift."""
    flagged = file_health.with_donor_flags(
        valid_gifts(RawTables(spark, data_dir).gifts(), "gift_id")
    )
    return flagged.selectExpr(
        GIFT_KEY,
        *DONOR_KEY,
        "gift_id AS gift_id_bkup",
        "first_gift_date",
        "donor_group",
        "gift_history"
    )


def gift_level_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each gift, and its donor's first gift, into the client's gift levels."""
    raw = RawTables(spark, data_dir)
    banded = file_health.with_levels(valid_gifts(raw.gifts()), raw.config())
    return banded.select(GIFT_KEY, *DONOR_KEY, "gift_level", "join_level")


def client_file_health_fields(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the standard and client-configured donor report fields to each gift.

    A warning is recorded for any configured field that cannot be computed.
    """
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    config = run.raw.config()
    fields = run.report_fields()
    run.record_checks(field_warnings(run))
    gifts = valid_gifts(
        run.raw.gifts(), "gift_id", "state", "gift_channel", "donor_type"
    )
    standard_columns = {
        "gift_month": F.month("gift_date"),
        "gift_amount_flag": file_health.amount_flag(),
    }
    gifts = file_health.with_flags_and_levels(gifts, config).withColumns(
        standard_columns
    )
    output_columns = [
        *file_health.STANDARD_FIELDS.values(),
        *(field.column for field in fields),
    ]
    return file_health.with_configured_fields(gifts, config, fields).select(
        GIFT_KEY, *DONOR_KEY, *output_columns
    )


def gift_campaign_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join gifts to the mail plan, resolving campaign, name and list values and keeping codes with no gifts."""
    raw = RawTables(spark, data_dir)
    resolved_columns = ["source_code", "campaign_code", "list_code", "campaign_name"]
    gifts = latest_gifts(raw.gifts(), *resolved_columns, "gift_amount")
    joined = side_by_side(gifts, raw.mail_plan(), ["package_name", "quantity"])
    return joined.select(
        GIFT_KEY,
        PLAN_KEY,
        "client",
        *resolved_columns,
        "package_name",
        "raw_quantity",
        "gift_amount"
    )


def gift_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each gift to a planned code by the best of three methods, falling back to its fiscal year's placeholder."""
    raw = RawTables(spark, data_dir)
    config = raw.config()
    dated = dated_gifts(raw.gifts(), "source_code", "campaign_code", "campaign_name")
    gifts = with_fiscal_year(dated, config, "gift_fy")
    periods = dated.groupBy("client").agg(
        F.min("gift_date").alias("period_start"), F.max("gift_date").alias("period_end")
    )
    planned = raw.mail_plan().withColumn(
        "sc_key_curated", curated_key("sc_", "source_code")
    )
    matched = match_source_codes(
        gifts.select(*USAGE_KEY).distinct(),
        planned,
        build_placeholder_codes(periods, config),
    )
    return salted_join(gifts, matched, USAGE_KEY, GIFT_KEY).select(
        GIFT_KEY, "client", "sc_key_curated", "match_method"
    )
