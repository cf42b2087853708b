"""Build the source-code table's three row types: listed in the plan, yearly placeholders and inferred from gifts.

Gifts are pre-aggregated to *code usage*: one row per combination of codes and fiscal year. This is far smaller
than the gift table and avoids skew, even when half the gifts share one code.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.codes import curated_key, inferred_campaign_label
from campaignmart.functions.dates import timestamp_literal
from campaignmart.functions.text import null_if_missing
from campaignmart.operators.dedupe import most_frequent
from campaignmart.operators.joins import (
    lookup_join,
    salted_join,
    with_client_totals,
    with_settings,
)
from campaignmart.operators.mail_plan import (
    CAMPAIGN_KEY,
    CODE_KEY,
    PLAN_KEY,
    get_distinct_source_codes,
)
from campaignmart.operators.ordered import GroupSpec

# Values of the `source` column.
SOURCE_LISTED = "load_source_codes"
SOURCE_BUDGETED = "budget_missing_sc"
SOURCE_PLACEHOLDER = "unsourced fallbacks"
SOURCE_INFERRED = "inferred from trx"

USAGE_KEY = ("client", "source_code", "campaign_code", "campaign_name", "gift_fy")

# Missing-value strings for source codes, and for campaign codes and groups, respectively.
_MISSING_CODE_VALUES = ("", "NONE")
MISSING_CAMPAIGN_VALUES = ("", " ", "NONE", "None")


def code_usage(gifts: DataFrame) -> DataFrame:
    """Return the earliest (`first_date`) and latest (`gift_date`) gift dates per combination of codes and `gift_fy`."""
    return gifts.groupBy(*USAGE_KEY).agg(
        F.expr("min(gift_date) AS first_date"), F.expr("max(gift_date) AS gift_date")
    )


def with_source_code_keys(plan: DataFrame) -> DataFrame:
    """Add `source_code_key`: the code's zero-based dense rank within its client, nulls first."""
    client_groups = GroupSpec.sized_by(plan, ["client"], *CODE_KEY)
    numbered = client_groups.number(
        plan.select(*CODE_KEY).distinct(), ["source_code"], "source_code_key", start=0
    )
    return salted_join(plan, numbered, CODE_KEY, PLAN_KEY)


def build_listed_codes(mailings: DataFrame) -> DataFrame:
    """Convert mail plan rows to source-code table rows."""
    return with_source_code_keys(mailings).withColumns(
        {
            "source": F.when(
                F.col("source_code").startswith("BUDGET_SC"), SOURCE_BUDGETED
            ).otherwise(SOURCE_LISTED),
            "sc_key_curated": curated_key("sc_", "source_code"),
            "mail_date_original": F.col("mail_date"),
            "fy_mail_date_original": F.col("fy"),
        }
    )


def get_giving_periods(
    clients: DataFrame,
    gifts: DataFrame,
    run_time: datetime,
    stored_gifts: DataFrame | None = None,
) -> DataFrame:
    """Return each client's `period_start` and `period_end` from `gifts`, falling back to stored gifts, then run time."""
    dates = gifts.selectExpr("client", "gift_date", "true AS is_new")
    if stored_gifts is not None:
        dates = dates.unionByName(
            stored_gifts.selectExpr("client", "gift_date", "false AS is_new")
        )
    periods = with_client_totals(
        clients.select("client"),
        dates,
        period_start=F.expr(
            "coalesce(min(gift_date) FILTER (WHERE is_new), min(gift_date))"
        ),
        period_end=F.expr(
            "coalesce(max(gift_date) FILTER (WHERE is_new), max(gift_date))"
        ),
    )
    return periods.withColumns(
        {
            name: F.coalesce(name, timestamp_literal(run_time))
            for name in ("period_start", "period_end")
        }
    )


def build_placeholder_codes(
    periods: DataFrame, config: DataFrame, extra_years: int = 0
) -> DataFrame:
    """Build a placeholder code for each calendar year of the giving period, the year before it, and an unknown year.

    Gifts in a fiscal year that ends after the period's last calendar year have no match unless `extra_years` is 1.
    """
    years_sql = f"array_append(sequence(year(period_start) - 1, year(period_end) + {extra_years}), NULL)"
    return (
        with_settings(periods, config, "first_month")
        .selectExpr(
            "client",
            "coalesce(first_month, 1) AS first_month",
            f"posexplode({years_sql}) AS (place, fy)",
        )
        .withColumn("year", F.expr("coalesce(string(fy), 'XXXX')"))
        .selectExpr(
            "client",
            "concat('UNSOURCED-FY', year) AS source_code",
            "concat('UNSOURCED-FY', year) AS campaign_code",
            "concat('Unsourced FY', year) AS campaign_name",
            "concat(upper(client), '-UNSOURCED-FY', year) AS client_campaign",
            "bigint(fy) AS fy",
            "try_make_timestamp_ntz(fy, first_month, 1, 0, 0, 0) AS mail_date",
            "bigint(place) AS source_code_key",
            f"'{SOURCE_PLACEHOLDER}' AS source",
        )
        .withColumn("sc_key_curated", curated_key("unsourced_FY", "fy"))
    )


def unlisted(usage: DataFrame, plan: DataFrame) -> DataFrame:
    """Return usage rows whose source code is not in the plan, replacing missing-value codes with null."""
    unmatched = lookup_join(
        usage, get_distinct_source_codes(plan), CODE_KEY, "left_anti"
    )
    return unmatched.withColumn(
        "source_code", null_if_missing("source_code", _MISSING_CODE_VALUES)
    )


def build_inferred_codes(usage: DataFrame, plan: DataFrame) -> DataFrame:
    """Build rows for codes that appear in gifts but not in the plan, numbered from 1 per client.

    The mail date is inferred from the mailing's earliest gift. Gifts belong to the same mailing if they share a
    fiscal year and source code, or campaign name when the code is null. A client's gifts with neither are
    treated as one mailing across all years.
    """
    mailing_key = ["client", "subject", "subject_fy"]
    unmatched = (
        unlisted(usage, plan)
        .withColumn("subject", F.coalesce("source_code", "campaign_name"))
        .withColumn("subject_fy", F.expr("if(subject IS NULL, NULL, gift_fy)"))
    )
    mail_dates = unmatched.groupBy(*mailing_key).agg(
        F.expr("min(first_date) AS mail_date"), F.expr("bigint(min(gift_fy)) AS fy")
    )
    natural_key = ["source_code", "campaign_code", "campaign_name", "mail_date"]
    inferred = (
        lookup_join(unmatched, mail_dates, mailing_key, "inner")
        .select("client", *natural_key, "fy")
        .distinct()
    )
    client_groups = GroupSpec.sized_by(usage, ["client"], *USAGE_KEY)
    numbered = client_groups.number(
        with_campaign_groups(inferred, plan), natural_key, "source_code_key"
    )
    return numbered.withColumns(
        {"source": F.lit(SOURCE_INFERRED), "client_campaign": inferred_campaign_label()}
    )


def with_campaign_groups(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each campaign's most frequent `campaign_group` in the mail plan."""
    cleaned_plan = plan.replace(
        list(MISSING_CAMPAIGN_VALUES), None, ["campaign_code", "campaign_group"]
    )
    groups = most_frequent(
        cleaned_plan.filter("campaign_code IS NOT NULL"), CAMPAIGN_KEY, "campaign_group"
    )
    return lookup_join(df, groups, CAMPAIGN_KEY)
