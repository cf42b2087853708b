"""Revenue by fiscal period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignmart.functions.dates import fiscal_month, fiscal_year
from campaignmart.functions.numbers import money_total
from campaignmart.operators.gifts import (
    BY_DONOR,
    DONOR_KEY,
    valid_gifts,
    with_fiscal_year,
)
from campaignmart.operators.joins import with_settings
from campaignmart.session import small_tasks
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize

ROLLUP_LEVELS = ("client", "fy", "gift_channel", "state")


def roll_up_revenue(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Roll up gifts, donors and revenue over `ROLLUP_LEVELS`; `depth` distinguishes subtotals from real nulls.

    Gifts are pre-aggregated per donor, and each donor's first row in a group is flagged. The rollup sums these flags
    to count distinct donors without keeping a set of donor ids.
    """
    per_donor = (
        with_fiscal_year(gifts, config)
        .groupBy(*ROLLUP_LEVELS, "donor_id")
        .agg(F.expr("count(*) AS gifts"), F.expr("sum(gift_amount) AS revenue"))
    )
    donor_window = Window.partitionBy(*BY_DONOR).orderBy(*ROLLUP_LEVELS[1:])
    has_donor_key = F.expr("client IS NOT NULL AND donor_id IS NOT NULL")
    group_keys = {
        f"donors_{depth}": F.struct(*ROLLUP_LEVELS[: max(depth, 1)])
        for depth in range(len(ROLLUP_LEVELS) + 1)
    }
    first_row_flags = {
        name: has_donor_key & ~key.eqNullSafe(F.lag(key).over(donor_window))
        for name, key in group_keys.items()
    }
    leaf_totals = (
        per_donor.withColumns(
            {
                name: is_first.cast("bigint")
                for name, is_first in first_row_flags.items()
            }
        )
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("gifts", "revenue", *first_row_flags)
            )
        )
    )
    totals = leaf_totals.rollup(*ROLLUP_LEVELS).agg(
        (len(ROLLUP_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("gifts").alias("gifts"),
        F.array(*map(F.sum, first_row_flags)).alias("donors"),
        money_total("revenue").alias("revenue"),
    )
    return totals.select(
        "depth", *ROLLUP_LEVELS, "gifts", F.expr("donors[depth] AS donors"), "revenue"
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gifts, donors and revenue by client, fiscal year, channel and state, with subtotals at each level."""
    raw = RawTables(spark, data_dir)
    with small_tasks(spark, raw.size("gift_bronze")):
        return materialize(
            roll_up_revenue(
                valid_gifts(raw.gifts(), "gift_channel", "state"), raw.config()
            )
        )


def compute_year_to_date(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Compute current and prior year-to-date revenue and donors for all twelve months of each fiscal year with gifts.

    Donors are counted from the month of their first gift of the year, so the distinct count becomes a running sum.
    """
    year_key = ["client", "fy"]
    fiscal_gifts = with_settings(gifts, config, "first_month").select(
        *DONOR_KEY,
        fiscal_year("gift_date").alias("fy"),
        fiscal_month("gift_date").alias("month"),
        "gift_amount",
    )
    monthly_revenue = fiscal_gifts.groupBy(*year_key, "month").agg(
        F.sum("gift_amount").alias("amount")
    )
    first_gift_counts = (
        fiscal_gifts.groupBy(*year_key, "donor_id")
        .agg(F.min("month").alias("month"))
        .groupBy(*year_key, "month")
        .count()
    )
    totals = (
        monthly_revenue.unionByName(first_gift_counts, allowMissingColumns=True)
        .withColumn("fiscal_month", F.expr("explode(sequence(1, 12))"))
        .groupBy(*year_key, "fiscal_month")
        .agg(
            money_total(F.expr("if(month = fiscal_month, amount, NULL)")).alias(
                "revenue"
            ),
            money_total(F.expr("if(month <= fiscal_month, amount, NULL)")).alias(
                "ytd_revenue"
            ),
            F.expr(
                "sum(if(month <= fiscal_month, zeroifnull(count), 0)) AS ytd_donors"
            ),
        )
    )
    prior_year_window = (
        Window.partitionBy("client", "fiscal_month").orderBy("fy").rangeBetween(-1, -1)
    )
    prior_cols = {
        f"prior_{name}": F.max(name).over(prior_year_window)
        for name in ("ytd_revenue", "ytd_donors")
    }
    return totals.withColumns(prior_cols)


def fiscal_ytd_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date revenue and donors with the same point of the previous fiscal year."""
    raw = RawTables(spark, data_dir)
    return compute_year_to_date(valid_gifts(raw.gifts()), raw.config())
