"""Donor file health reports: acquisition, retention, upgrades and lapses.

Gifts are pre-aggregated per donor and year or month before any window function, so a window partition has at most
one row per period, even for a skewed key such as the account that receives all anonymous gifts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignmart.functions.dates import month_number, month_start
from campaignmart.functions.numbers import (
    MONEY_TOTAL,
    gift_level,
    money_total,
    safe_divide,
)
from campaignmart.operators.gifts import (
    BY_DONOR,
    gift_sort_order,
    positive_gifts,
    with_fiscal_year,
)
from campaignmart.operators.joins import with_client_totals, with_settings
from campaignmart.sources.raw import RawTables


def aggregate_donor_years(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Compute `gifts`, `total` and `largest` per donor and fiscal year with gifts, plus both prior-year amounts."""
    donor_years = (
        with_fiscal_year(gifts, config)
        .groupBy(*BY_DONOR, "fy")
        .agg(
            F.expr("count(*) AS gifts"),
            F.expr("sum(gift_amount) AS total"),
            F.expr("max(gift_amount) AS largest"),
        )
    )
    donor_window = Window.partitionBy(*BY_DONOR).orderBy("fy")
    is_renewal = F.lag("fy").over(donor_window) == F.col("fy") - 1
    prior_cols = {
        f"prior_{name}": F.when(is_renewal, F.lag(name).over(donor_window))
        for name in ("total", "largest")
    }
    return donor_years.withColumns(prior_cols)


def _aggregate_donor_months(gifts: DataFrame) -> DataFrame:
    return gifts.groupBy(*BY_DONOR, month_number("gift_date").alias("month")).agg(
        F.expr("count(*) AS gifts"), F.expr("sum(gift_amount) AS total")
    )


def summarize_donor_lifecycle(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed donors per fiscal year, with current and prior-year giving."""
    donor_window = Window.partitionBy(*BY_DONOR).orderBy("fy")
    status_expr = "CASE WHEN earlier_fy IS NULL THEN 'new' WHEN earlier_fy = fy - 1 THEN 'retained' ELSE 'reactivated' END"
    current_and_next_year_expr = f"""inline(array(
        struct(fy, {status_expr} AS status, gifts, total, prior_total),
        struct(fy + 1 AS fy, if(later_fy = fy + 1, NULL, 'lapsed') AS status, 0 AS gifts, NULL AS total,
               total AS prior_total)))"""
    return (
        aggregate_donor_years(gifts, config)
        .withColumns(
            {
                "earlier_fy": F.lag("fy").over(donor_window),
                "later_fy": F.lead("fy").over(donor_window),
            }
        )
        .selectExpr("client", current_and_next_year_expr)
        .filter("status IS NOT NULL")
        .groupBy("client", "fy", "status")
        .agg(
            F.count("*").alias("donors"),
            F.sum("gifts").alias("gifts"),
            money_total("total").alias("revenue"),
            money_total("prior_total").alias("prior_revenue"),
        )
        .withColumn(
            "latest_fy",
            F.expr("max(if(gifts > 0, fy, NULL)) OVER (PARTITION BY client)"),
        )
        .filter("fy <= latest_fy")
        .drop("latest_fy")
    )


def file_health_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed donors per fiscal year, with their giving."""
    raw = RawTables(spark, data_dir)
    return summarize_donor_lifecycle(positive_gifts(raw.gifts()), raw.config())


def summarize_cohorts(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Compute retention and cumulative value per donor for each acquisition cohort and year since acquisition."""
    cohort_activity = (
        aggregate_donor_years(gifts, config)
        .withColumn("join_fy", F.min("fy").over(Window.partitionBy(*BY_DONOR)))
        .groupBy("client", "join_fy", F.expr("fy - join_fy AS age"))
        .agg(F.expr("count(*) AS donors"), F.expr("sum(total) AS total"))
        .withColumn(
            "latest_fy", F.expr("max(join_fy + age) OVER (PARTITION BY client)")
        )
    )
    return (
        cohort_activity.withColumn(
            "years_since", F.expr("explode(sequence(0, latest_fy - join_fy))")
        )
        .groupBy("client", "join_fy", "years_since")
        .agg(
            F.expr("sum(if(age = 0, donors, 0)) AS cohort_donors"),
            F.expr("sum(if(age = years_since, donors, 0)) AS active_donors"),
            money_total(F.expr("if(age = years_since, total, NULL)")).alias("revenue"),
            F.expr("sum(total) FILTER (WHERE age <= years_since) AS so_far"),
        )
        .withColumn("retention", safe_divide("active_donors", "cohort_donors"))
        .withColumn("value_per_donor", safe_divide("so_far", "cohort_donors"))
        .drop("so_far")
    )


def cohort_retention_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track retention and cumulative value per donor for each year's cohort of new donors."""
    raw = RawTables(spark, data_dir)
    return summarize_cohorts(positive_gifts(raw.gifts()), raw.config())


def compute_second_gift_conversion(gifts: DataFrame) -> DataFrame:
    """Compute second-gift conversions and days to the second gift per acquisition year and channel.

    Spark applies the limit of two gifts per donor before the shuffle, and the exact median stores each
    distinct day count once, so neither step grows with the size of a donor or group.
    """
    gift_number = F.row_number().over(
        Window.partitionBy(*BY_DONOR).orderBy(*gift_sort_order())
    )
    donors = (
        gifts.withColumn("place", gift_number)
        .filter("place <= 2")
        .groupBy(*BY_DONOR)
        .agg(
            F.expr("year(min(gift_date)) AS join_cy"),
            F.expr("min_by(gift_channel, place) AS join_channel"),
            F.expr(
                "if(count(*) = 2, datediff(max(gift_date), min(gift_date)), NULL) AS gap"
            ),
        )
    )
    return donors.groupBy("client", "join_cy", "join_channel").agg(
        F.expr("count(*) AS donors"),
        F.expr("count(gap) AS converted"),
        F.expr("count_if(gap <= 90) AS within_90"),
        F.expr("count_if(gap <= 365) AS within_365"),
        F.expr("median(gap) AS median_days"),
    )


def second_gift_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many new donors give a second time, and how soon, by acquisition year and channel."""
    return compute_second_gift_conversion(
        positive_gifts(RawTables(spark, data_dir).gifts(), "gift_channel")
    )


def compute_gift_level_migration(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Count renewing donors per fiscal year by the prior and current level of their largest gift."""
    renewals = with_settings(
        aggregate_donor_years(gifts, config).filter("prior_largest IS NOT NULL"),
        config,
        "level_bounds",
    )
    banded = renewals.withColumns(
        {
            "prior_level": gift_level("prior_largest"),
            "gift_level": gift_level("largest"),
        }
    )
    return banded.groupBy("client", "fy", "prior_level", "gift_level").agg(
        F.expr("count(*) AS donors"),
        F.expr("count_if(largest > prior_largest) AS upgraded"),
        F.expr("count_if(largest < prior_largest) AS downgraded"),
        money_total(F.expr("total - prior_total")).alias("revenue_change"),
    )


def gift_level_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how renewing donors move between gift levels from one fiscal year to the next."""
    raw = RawTables(spark, data_dir)
    return compute_gift_level_migration(positive_gifts(raw.gifts()), raw.config())


def find_giving_streaks(gifts: DataFrame) -> DataFrame:
    """Find each donor's consecutive-month giving streaks; those ending in the client's last two months are `active`."""
    monthly = _aggregate_donor_months(gifts)
    streaks = (
        monthly.withColumn(
            "run",
            F.col("month")
            - F.row_number().over(Window.partitionBy(*BY_DONOR).orderBy("month")),
        )
        .groupBy(*BY_DONOR, "run")
        .agg(
            month_start(F.min("month")).alias("start_month"),
            month_start(F.max("month")).alias("end_month"),
            F.expr("int(count(*)) AS months"),
            F.sum("gifts").alias("gifts"),
            money_total("total").alias("gift_total"),
        )
    )
    joined = with_client_totals(
        streaks, monthly, latest_month=month_start(F.max("month"))
    )
    return joined.withColumn(
        "active", F.expr("add_months(end_month, 1) >= latest_month")
    ).drop("run", "latest_month")


def recurring_giving_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring donors' streaks of consecutive monthly payments, both active and ended."""
    return find_giving_streaks(
        positive_gifts(RawTables(spark, data_dir).gifts(), "is_recurring").filter(
            "is_recurring"
        )
    )


def compute_rolling_active_donors(gifts: DataFrame) -> DataFrame:
    """Compute exact rolling 12- and 24-month donor counts, and 12-month multi-gift donors and revenue, per month.

    Each month with gifts opens an interval that ends when it leaves the window or at the donor's next giving month.
    An interval emits a positive delta at its start and a negative one at its end; the counts are their running sums.
    """
    donor_window = Window.partitionBy(*BY_DONOR).orderBy("month")
    intervals = (
        _aggregate_donor_months(gifts)
        .withColumns(
            {
                "earlier": F.lag("month").over(donor_window),
                "later": F.lead("month").over(donor_window),
            }
        )
        .withColumn("second_latest", F.expr("if(gifts > 1, month, earlier)"))
        .groupBy(
            "client",
            "month",
            F.expr("least(month + 12, later) AS end_12"),
            F.expr("least(month + 24, later) AS end_24"),
            F.expr("least(greatest(second_latest + 12, month), later) AS end_multi"),
        )
        .agg(F.expr("count(*) AS donors"), F.expr("sum(total) AS total"))
    )
    deltas_expr = """stack(5,
        month,      donors,  donors,  donors,  total,
        end_12,     -donors, NULL,    NULL,    NULL,
        end_24,     NULL,    -donors, NULL,    NULL,
        end_multi,  NULL,    NULL,    -donors, NULL,
        month + 12, NULL,    NULL,    NULL,    -total) AS (month, active_12, active_24, multi_12, revenue_12)"""
    calendar = (
        intervals.groupBy("client")
        .agg(F.expr("sequence(min(month), max(month)) AS months"))
        .selectExpr("client", "explode(months) AS month", "true AS reported")
    )
    cumulative_window = Window.partitionBy("client").orderBy("month")
    metric_types = {
        "active_12": "bigint",
        "active_24": "bigint",
        "multi_12": "bigint",
        "revenue_12": MONEY_TOTAL,
    }
    return (
        intervals.selectExpr("client", deltas_expr)
        .unionByName(calendar, allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window).cast(dtype)
                for name, dtype in metric_types.items()
            }
        )
        .filter("reported")
        .select("client", month_start("month").alias("month_start"), *metric_types)
    )


def rolling_active_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each client's active donor count by month."""
    return compute_rolling_active_donors(
        positive_gifts(RawTables(spark, data_dir).gifts())
    )
