"""Transformations for the mail plan, which has one row per mail drop of a source code."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions import codes
from campaignmart.functions.dates import (
    fiscal_year,
    timestamp_literal,
    sheet_date,
    truncate_to_seconds,
)
from campaignmart.functions.text import drop_zero_fraction
from campaignmart.operators.columns import select_existing_columns
from campaignmart.operators.dedupe import first_per_key
from campaignmart.operators.joins import with_client_totals, with_settings

PLAN_KEY = "sourcecode_bronze_sk"
CODE_KEY = ("client", "source_code")
CAMPAIGN_KEY = ("client", "campaign_code")
# A mailing's fiscal period as entered by the planners. It may not match the mail date.
PLAN_FISCAL_COLUMNS = ("fy_sc", "fy_month_sc", "fy_quarter_sc")

# Spreadsheets render an empty date cell as a date in or just before this year.
SPREADSHEET_EPOCH_YEAR = 1900


def coalesce_alt_codes(plan: DataFrame) -> DataFrame:
    """Fill null source and campaign codes from their `_alt` columns, then drop those columns."""
    alt_columns = {name: f"{name}_alt" for name in ("source_code", "campaign_code")}
    return plan.withColumns(
        {name: F.coalesce(name, alt) for name, alt in alt_columns.items()}
    ).drop(*alt_columns.values())


def first_drops(plan: DataFrame, *columns: str) -> DataFrame:
    """Return the row with the lowest plan key for each source code, with the given columns."""
    drops = plan.filter("source_code IS NOT NULL").select(PLAN_KEY, *CODE_KEY, *columns)
    # Rows added by a hook have a null key. They sort last, with ties broken by their column values.
    return first_per_key(
        drops, CODE_KEY, F.struct(F.isnull(PLAN_KEY), PLAN_KEY, *columns)
    )


def get_distinct_source_codes(plan: DataFrame) -> DataFrame:
    """Return each client's distinct non-null source codes."""
    return plan.filter("source_code IS NOT NULL").select(*CODE_KEY).distinct()


def filter_valid_mailings(plan: DataFrame, config: DataFrame) -> DataFrame:
    """Keep rows with a valid mail date, casting it to a timestamp and adding its fiscal year as `fy`."""
    return (
        with_settings(plan, config, "first_month")
        .withColumn("mail_date", sheet_date("mail_date").cast("timestamp_ntz"))
        .withColumn("fy", fiscal_year("mail_date").cast("bigint"))
        .filter(f"fy > {SPREADSHEET_EPOCH_YEAR}")
        .drop("first_month")
    )


def fill_missing_campaign_names(mailings: DataFrame) -> DataFrame:
    """Fill null campaign names with a fallback name."""
    return mailings.withColumn(
        "campaign_name", F.coalesce("campaign_name", codes.fallback_campaign_name())
    )


def with_mailing_details(
    mailings: DataFrame, gifts: DataFrame, run_time: datetime
) -> DataFrame:
    """Add each mailing's label, age in days as of the client's latest `gift_date`, and processing timestamp.

    A null processing timestamp falls back to the client's latest one, then to the run time.
    """
    df = with_client_totals(mailings, gifts, _latest_gift=F.max("gift_date"))
    df = with_client_totals(df, mailings, _latest_processing=F.max("data_processed_at"))
    processed_at = F.coalesce(
        "data_processed_at", "_latest_processing", timestamp_literal(run_time)
    )
    details = {
        "client_campaign": codes.planned_campaign_label(),
        "days_since_mail_date": F.datediff("_latest_gift", "mail_date"),
        "data_processed_at": processed_at,
        "data_processed_at_og_sc": truncate_to_seconds(processed_at),
    }
    return df.withColumns(details).drop("_latest_gift", "_latest_processing")


def campaign_starts(plan: DataFrame) -> DataFrame:
    """Return each campaign's earliest valid mail date as `start_date`."""
    return (
        plan.select(*CAMPAIGN_KEY, sheet_date("mail_date").alias("day"))
        .filter(f"campaign_code IS NOT NULL AND year(day) > {SPREADSHEET_EPOCH_YEAR}")
        .groupBy(*CAMPAIGN_KEY)
        .agg(F.min("day").alias("start_date"))
    )


def expand_source_codes(plan: DataFrame) -> DataFrame:
    """Aggregate mail drops to one row per source code, and add synthetic codes to match incomplete responses.

    `origin` gives the row type: 'listed', 'any_segment' (one per package) or 'landing' (one per campaign).
    Synthetic rows have a null key and quantity.
    """
    listed = first_per_key(plan, CODE_KEY, PLAN_KEY, quantity=F.sum("quantity")).filter(
        "campaign_code NOT IN ('', ' ') AND package_code NOT IN ('', ' ')"
    )
    common_columns = [PLAN_KEY, *CAMPAIGN_KEY, "campaign_name", "mail_date"]
    packages = select_existing_columns(
        listed, [*common_columns, "package_code", "package_name", "package_cpp"]
    )
    landings = listed.selectExpr(
        *common_columns,
        f"'{codes.LANDING_PACKAGE}' AS package_code",
        "'landing' AS origin",
    )
    candidates = packages.withColumn("origin", F.lit("any_segment")).unionByName(
        landings, allowMissingColumns=True
    )
    synthetic_codes = (
        first_per_key(candidates, [*CAMPAIGN_KEY, "package_code", "origin"], PLAN_KEY)
        .drop(PLAN_KEY)
        .withColumn("rfm_code", F.lit(codes.ANY_SEGMENT))
        .withColumn(
            "source_code", F.concat("campaign_code", "package_code", "rfm_code")
        )
    )
    return (
        listed.withColumn("origin", F.lit("listed"))
        .unionByName(synthetic_codes, allowMissingColumns=True)
        .withColumn("masked_code", codes.masked_code("source_code", "campaign_code"))
        .withColumn("source_code", F.upper(drop_zero_fraction("source_code")))
        .withColumn(
            "package_code", codes.resolve_package_code("package_code", "source_code")
        )
    )
