"""Donor-level attributes derived from gift history.

First and last gifts are computed as the min and max of a struct, so they share a partial aggregation pass with
the counts and sums, and a donor's gifts never need to be shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.dates import fiscal_year
from campaignmart.operators.gifts import BY_DONOR, DONOR_KEY, GIFT_KEY, gift_sort_order
from campaignmart.operators.joins import with_settings
from campaignmart.operators.ordered import GroupSpec

MAJOR_GIFT = 10000
CORE_DONOR_YEARS = 2

# Columns of the first gift that are stored in the donor table as `join_<column>`, if present in the input.
JOIN_COLUMNS = ("gift_amount", "source_code", "campaign_code", "gift_channel")
DETAIL_COLUMNS = ("donor_type", "state", "zip_code")


def number_gifts(gifts: DataFrame, donor_groups: GroupSpec | None = None) -> DataFrame:
    """Add `donor_gift_number`, the gift's 1-based row number within its donor's history."""
    return (donor_groups or GroupSpec.sized_by(gifts, BY_DONOR, GIFT_KEY)).number(
        gifts, gift_sort_order(), "donor_gift_number"
    )


def donor_totals(gifts: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate gifts per donor: count, total, maximum amount, first and last date, and any `extra_aggregates`."""
    return gifts.groupBy(*BY_DONOR).agg(
        F.expr("count(*) AS gifts"),
        F.expr("sum(gift_amount) AS gift_total"),
        F.expr("max(gift_amount) AS max_gift_amount"),
        F.expr("min(gift_date) AS first_gift_date"),
        F.expr("max(gift_date) AS last_gift_date"),
        *extra_aggregates,
    )


def donor_profiles(
    gifts: DataFrame,
    config: DataFrame,
    major_threshold: int = MAJOR_GIFT,
    first_gift_columns: Sequence[str] = JOIN_COLUMNS,
) -> DataFrame:
    """Build each donor's profile: totals, first-gift attributes, latest address, major gift dates and lifespan in years."""
    available = [name for name in first_gift_columns if name in gifts.columns]
    first_gift = F.struct(
        "gift_date",
        F.negative("gift_amount"),
        "gift_id",
        GIFT_KEY,
        F.struct(*available).alias("gift"),
    )
    major_gift_date = F.expr(
        f"if(gift_amount >= {major_threshold}, date(gift_date), NULL)"
    )
    totals = donor_totals(
        gifts,
        F.min(first_gift).alias("first"),
        F.max(
            F.struct(
                "gift_date", "gift_amount", "gift_id", GIFT_KEY, "state", "zip_code"
            )
        ).alias("last"),
        F.min("gift_amount").alias("min_gift_amount"),
        F.min(major_gift_date).alias("min_major_gift_date"),
        F.max(major_gift_date).alias("max_major_gift_date"),
    )
    lifespan = F.expr("(datediff(last_gift_date, first_gift_date) + 1) / 365")
    derived = {
        **{f"join_{name}": F.col(f"first.gift.{name}") for name in available},
        "join_month": F.expr("bigint(month(first_gift_date))"),
        "join_cy": F.expr("bigint(year(first_gift_date))"),
        "join_fy": fiscal_year("first_gift_date").cast("bigint"),
        "last_gift_date": F.expr("date(last.gift_date)"),
        "last_gift_time": F.col("last.gift_date"),
        "state_last_gift": F.col("last.state"),
        "zip_code_last_gift": F.col("last.zip_code"),
        "donor_average_gift": F.expr("double(gift_total) / gifts"),
        "major_gift_definition": F.lit(major_threshold),
        "lifespan": lifespan,
        "core_donor": F.when(lifespan >= CORE_DONOR_YEARS, "1").otherwise("0"),
    }
    return (
        with_settings(totals, config, "first_month")
        .withColumns(derived)
        .drop("first", "last", "first_month")
    )


def current_details(gifts: DataFrame) -> DataFrame:
    """Return each donor's details from the last gift, filling nulls from the first, and count the changed fields."""
    record = F.struct("gift_date", GIFT_KEY, *DETAIL_COLUMNS)
    first_and_last = gifts.groupBy(*BY_DONOR).agg(
        F.min(record).alias("base"), F.max(record).alias("newer")
    )
    current_exprs = {
        name: f"coalesce(newer.{name}, base.{name})" for name in DETAIL_COLUMNS
    }
    change_count = " + ".join(
        f"int({expr} IS DISTINCT FROM base.{name})"
        for name, expr in current_exprs.items()
    )
    return first_and_last.selectExpr(
        *DONOR_KEY,
        *(f"{expr} AS {name}" for name, expr in current_exprs.items()),
        f"{change_count} AS changed_fields",
    )
