"""Raw table audits: string column profiling, conflict detection and row-level reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.text import MISSING_TEXT
from campaignmart.operators.gifts import (
    BY_DONOR,
    DONOR_KEY,
    GIFT_KEY,
    clean_text,
    source_gift_id,
    latest_gifts,
    resolved_gift_id,
    with_outcome,
)
from campaignmart.operators.joins import lookup_join, salted_join
from campaignmart.operators.key_filter import split_repeated
from campaignmart.operators.mail_plan import CODE_KEY, PLAN_KEY
from campaignmart.operators.rules import RULE_COLUMNS, flag_suppressed
from campaignmart.sources.scratch import materialize


def profile_text(df: DataFrame) -> DataFrame:
    """Profile each string column per client: null count, export artifact counts and maximum length."""
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != "client"
    ]
    return (
        df.unpivot("client", string_columns, "column_name", "value")
        .groupBy("client", "column_name")
        .agg(
            F.expr("count(*) AS total_rows"),
            F.expr("count_if(value IS NULL) AS null_rows"),
            F.count_if(F.col("value").isin(*MISSING_TEXT)).alias("sentinel_rows"),
            F.expr("count_if(value = '<NA>') AS na_rows"),
            F.expr("count_if(endswith(value, '.0')) AS dot_zero_rows"),
            F.expr("max(length(value)) AS max_length"),
        )
        .withColumn("all_null", F.expr("null_rows = total_rows"))
    )


def conflicting_donor_types(gifts: DataFrame) -> DataFrame:
    """Summarize gifts by `donor_type` for donors with multiple types. `is_latest` flags the latest gift's type."""
    type_stats = gifts.groupBy(*BY_DONOR, "donor_type").agg(
        F.expr("count(*) AS gifts"),
        F.expr("min(gift_date) AS first_gift_date"),
        F.expr(f"max(struct(gift_date, {GIFT_KEY})) AS last"),
    )
    conflicts = (
        type_stats.groupBy(*BY_DONOR)
        .agg(F.expr("count(*) AS types"), F.expr("max(last) AS latest"))
        .filter("types > 1")
    )
    return lookup_join(type_stats, conflicts, DONOR_KEY, "inner").selectExpr(
        *DONOR_KEY,
        "donor_type",
        "gifts",
        "first_gift_date",
        "last.gift_date AS last_gift_date",
        "last = latest AS is_latest",
    )


def conflicting_drops(plan: DataFrame) -> DataFrame:
    """Find columns that conflict across a source code's mail drops, with the distinct count and the value used."""
    compared_columns = [
        "campaign_code",
        "package_code",
        "rfm_code",
        "campaign_name",
        "campaign_group",
        "list_code",
    ]
    return (
        plan.filter("source_code IS NOT NULL")
        .unpivot([PLAN_KEY, *CODE_KEY], compared_columns, "column_name", "value")
        .groupBy(*CODE_KEY, "column_name", "value")
        .agg(F.expr("count(*) AS drops"), F.min(PLAN_KEY).alias("first_key"))
        .groupBy(*CODE_KEY, "column_name")
        .agg(
            F.expr("sum(drops) AS drops"),
            F.expr("count(*) AS variants"),
            F.expr("min_by(value, first_key) AS used_value"),
        )
        .filter("variants > 1")
    )


def reconcile_rows(raw_gifts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return every raw record version in full, with its `outcome` and the number of raw rows it represents (`copies`).

    Extra copies of a version are labelled 'repeat'. The remaining copy is 'superseded' if a newer version exists, and
    otherwise gets the load's validation outcome. Only rows that may have a duplicate key or gift id are shuffled.
    """
    candidates, unique = split_repeated(
        raw_gifts, [GIFT_KEY], ["client", resolved_gift_id()]
    )
    candidates = candidates.union(unique.filter(F.isnull(GIFT_KEY)))
    unique = unique.filter(F.isnotnull(GIFT_KEY))
    unique = flag_suppressed(
        unique.withColumn("_delivered", F.struct(*raw_gifts.columns)), rules
    )
    unique = with_outcome(clean_text(unique), fold_ids=False).selectExpr(
        "_delivered.*", "outcome", "1L AS copies"
    )
    return _reconcile_versions(materialize(candidates), rules).unionByName(unique)


def _reconcile_versions(raw_gifts: DataFrame, rules: DataFrame) -> DataFrame:
    base_columns = [
        GIFT_KEY,
        "update_ts",
        "client",
        "donor_id",
        "gift_date",
        "gift_amount",
    ]
    with_ids = raw_gifts.withColumn("gift_id", source_gift_id())
    latest = flag_suppressed(
        latest_gifts(with_ids, *base_columns, "gift_id", *RULE_COLUMNS), rules
    )
    outcomes = with_outcome(clean_text(latest)).selectExpr(
        GIFT_KEY, "update_ts AS newest_ts", "outcome"
    )
    outcome_expr = """inline(array(
        struct(if(update_ts <=> newest_ts, outcome, 'superseded') AS outcome, 1L AS copies),
        struct('repeat' AS outcome, count - 1 AS copies)))"""
    versions = salted_join(
        raw_gifts.groupBy(*raw_gifts.columns).count(),
        outcomes,
        [GIFT_KEY],
        "update_ts",
        "inner",
    )
    return versions.selectExpr(*raw_gifts.columns, outcome_expr).filter("copies > 0")
