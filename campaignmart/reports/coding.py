"""Match rates between gift source codes and the mail plan, with matchback and suggestions for unmatched gifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.functions.codes import (
    ANY_SEGMENT,
    LANDING_PACKAGE,
    is_missing_source_code,
    padded_code,
)
from campaignmart.functions.numbers import money_total, safe_divide
from campaignmart.functions.text import drop_zero_fraction
from campaignmart.operators.gifts import (
    BY_DONOR,
    DONOR_KEY,
    GIFT_KEY,
    latest_gifts,
    positive_gifts,
    valid_gifts,
)
from campaignmart.operators.joins import lookup_join, with_client_totals
from campaignmart.operators.mail_plan import CODE_KEY
from campaignmart.operators.ordered import GroupSpec
from campaignmart.sources.raw import RawTables

MATCHBACK_DAYS = 90


def compute_code_coverage(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate gifts and revenue by mail-plan match type: exact, repaired, catch-all, unlisted or uncoded."""
    code_variants = f"""inline(array(
        struct(source_code AS code, 'exact' AS form),
        struct(upper(source_code) AS code, 'repaired' AS form),
        struct(campaign_code || package_code || '{ANY_SEGMENT}' AS code, 'catch_all' AS form),
        struct(campaign_code || '{LANDING_PACKAGE}{ANY_SEGMENT}' AS code, 'catch_all' AS form)))"""
    known_codes = plan.selectExpr("client", code_variants).filter("code IS NOT NULL")
    exact_lookup = (
        known_codes.filter("form = 'exact'")
        .selectExpr("client", "code AS source_code", "form AS direct")
        .distinct()
    )
    fallback_lookup = (
        known_codes.filter("form != 'exact'")
        .groupBy("client", F.col("code").alias("repaired_code"))
        .agg(
            F.expr(
                "if(bool_or(form = 'repaired'), 'repaired', 'catch_all') AS indirect"
            )
        )
    )
    code_totals = (
        gifts.groupBy(*CODE_KEY)
        .agg(F.expr("count(*) AS gifts"), F.expr("sum(gift_amount) AS revenue"))
        .withColumn("repaired_code", drop_zero_fraction(padded_code("source_code")))
    )
    coverage = F.coalesce(
        F.when(is_missing_source_code("source_code"), "uncoded"),
        "direct",
        "indirect",
        F.lit("unlisted"),
    )
    return (
        lookup_join(
            lookup_join(code_totals, exact_lookup, CODE_KEY),
            fallback_lookup,
            ["client", "repaired_code"],
        )
        .groupBy("client", coverage.alias("coverage"))
        .agg(F.sum("gifts").alias("gifts"), money_total("revenue").alias("revenue"))
        .withColumn(
            "gift_share",
            safe_divide("gifts", F.expr("sum(gifts) OVER (PARTITION BY client)")),
        )
    )


def code_repair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much revenue matches a mailing exactly, after code repair, by a catch-all code, or not at all."""
    raw = RawTables(spark, data_dir)
    return compute_code_coverage(
        valid_gifts(raw.gifts(), "source_code"), raw.mail_plan()
    )


def match_back_uncoded_gifts(
    gifts: DataFrame, lookback_days: int = MATCHBACK_DAYS
) -> DataFrame:
    """Match each uncoded gift to the donor's latest coded gift at or before it, within `lookback_days`."""
    flagged = gifts.select(
        GIFT_KEY,
        *DONOR_KEY,
        "gift_date",
        "source_code",
        is_missing_source_code("source_code").alias("uncoded"),
    )
    candidate = F.expr(f"if(uncoded, NULL, struct(gift_date, {GIFT_KEY}, source_code))")
    return (
        GroupSpec.sized_by(gifts, BY_DONOR, GIFT_KEY)
        .greatest_before(
            flagged, ["gift_date", "uncoded", GIFT_KEY], candidate, "coded"
        )
        .filter("uncoded")
        .withColumn(
            "coded",
            F.expr(
                f"if(datediff(gift_date, coded.gift_date) <= {lookback_days}, coded, NULL)"
            ),
        )
        .selectExpr(
            GIFT_KEY,
            *DONOR_KEY,
            f"coded.{GIFT_KEY} AS matched_sk",
            "coded.source_code AS matched_source_code",
            "datediff(gift_date, coded.gift_date) AS days_since",
        )
    )


def uncoded_gift_matchback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each gift without a source code to the mailing that its donor last responded to."""
    return match_back_uncoded_gifts(
        positive_gifts(RawTables(spark, data_dir).gifts(), "source_code")
    )


def suggest_codes(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Suggest the most used planned code at Hamming distance 1 for each gift code missing from the plan.

    Two such codes are equal once the differing character is removed, so an equi-join on the remaining characters
    against pre-aggregated planned codes avoids pairwise comparisons. Only codes with the exact length of a planned
    code are exploded, so one unusually long planned code doesn't make every free-text gift code a candidate.
    """
    codes = (
        gifts.selectExpr(*CODE_KEY, "1 AS gifts", "false AS planned")
        .unionByName(plan.selectExpr(*CODE_KEY, "0 AS gifts", "true AS planned"))
        .filter("source_code != ''")
        .groupBy(*CODE_KEY)
        .agg(F.expr("sum(gifts) AS gifts"), F.expr("bool_or(planned) AS planned"))
    )
    deletion_variants = (
        with_client_totals(
            codes, plan, planned_lengths=F.collect_set(F.length("source_code"))
        )
        .filter("array_contains(planned_lengths, length(source_code))")
        .withColumn("gap", F.expr("explode(sequence(1, length(source_code)))"))
        .withColumn("rest", F.expr("overlay(source_code PLACING '' FROM gap FOR 1)"))
    )
    join_keys = ["rest", "gap", "client"]
    candidates = (
        deletion_variants.filter("planned")
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr("min(struct(-gifts, source_code)) AS best"),
        )
    )
    return (
        lookup_join(
            deletion_variants.filter("NOT planned"), candidates, join_keys, "inner"
        )
        .groupBy(*CODE_KEY, "gifts")
        .agg(
            F.expr("sum(candidates) AS candidates"),
            F.expr("min(best).source_code AS suggested_code"),
        )
    )


def code_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest planned codes for unknown gift codes that differ by a single character."""
    raw = RawTables(spark, data_dir)
    return suggest_codes(latest_gifts(raw.gifts(), "source_code"), raw.mail_plan())
