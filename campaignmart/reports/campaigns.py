"""Performance reports for campaigns, packages and rented lists, including comparisons against the plan."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignmart.functions.numbers import (
    MONEY_TOTAL,
    money_total,
    safe_divide,
    sheet_number,
)
from campaignmart.functions.text import drop_zero_fraction, match_key
from campaignmart.operators.campaigns import answered_drops
from campaignmart.operators.gifts import (
    BY_DONOR,
    first_gift,
    positive_gifts,
    valid_gifts,
)
from campaignmart.operators.joins import lookup_join
from campaignmart.operators.mail_plan import CAMPAIGN_KEY, campaign_starts
from campaignmart.sources.raw import RawTables

PACKAGE_KEY = (*CAMPAIGN_KEY, "package_code")
EARLY_WEEKS = 4


def _aggregate_mailing_costs(plan: DataFrame) -> DataFrame:
    return (
        plan.filter("campaign_code IS NOT NULL")
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.expr("sum(zeroifnull(quantity)) AS quantity"),
            F.expr(
                "sum(zeroifnull(quantity) * (zeroifnull(package_cpp) + zeroifnull(list_cpp))) AS cost"
            ),
        )
    )


def summarize_campaigns(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate mail quantity, cost and returns per planned campaign, attributing gifts by source code."""
    returns = (
        answered_drops(gifts, plan, "campaign_code")
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.expr("count(*) AS gifts"),
            F.expr("count(DISTINCT donor_id) AS donors"),
            F.expr("sum(gift_amount) AS received"),
        )
    )
    revenue = F.zeroifnull("received").cast(MONEY_TOTAL)
    return (
        lookup_join(_aggregate_mailing_costs(plan), returns, CAMPAIGN_KEY)
        .fillna(0, ["gifts", "donors"])
        .select(
            *CAMPAIGN_KEY,
            "quantity",
            "cost",
            "gifts",
            "donors",
            revenue.alias("revenue"),
            (revenue - F.col("cost")).alias("net_revenue"),
            safe_divide("gifts", "quantity").alias("response_rate"),
            safe_divide(revenue, "gifts").alias("average_gift"),
            safe_divide("cost", revenue).alias("cost_per_dollar"),
        )
    )


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mail quantity, cost, response and net revenue for every planned campaign."""
    raw = RawTables(spark, data_dir)
    return summarize_campaigns(valid_gifts(raw.gifts(), "source_code"), raw.mail_plan())


def compare_packages(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute each package's response rate and two-proportion z-score against the campaign's most mailed package."""
    packages = (
        plan.filter("campaign_code IS NOT NULL AND package_code IS NOT NULL")
        .groupBy(*PACKAGE_KEY)
        .agg(F.expr("sum(quantity) AS quantity"))
        .filter("quantity > 0")
    )
    responders = (
        answered_drops(gifts, plan, "campaign_code", "package_code")
        .groupBy(*PACKAGE_KEY)
        .agg(F.expr("count(DISTINCT donor_id) AS responders"))
    )
    response_rates = (
        lookup_join(packages, responders, PACKAGE_KEY)
        .fillna({"responders": 0})
        .withColumn("response_rate", safe_divide("responders", "quantity"))
    )
    controls = response_rates.groupBy(*CAMPAIGN_KEY).agg(
        F.expr(
            "min(struct(-quantity, package_code, quantity, responders, response_rate)) AS control"
        )
    )
    z_score = """CASE WHEN package_code != control.package_code AND pooled > 0 AND pooled < 1
                      THEN (response_rate - control.response_rate)
                           / sqrt(pooled * (1 - pooled) * (1 / quantity + 1 / control.quantity)) END"""
    return (
        lookup_join(response_rates, controls, CAMPAIGN_KEY)
        .withColumn(
            "pooled",
            F.expr("(responders + control.responders) / (quantity + control.quantity)"),
        )
        .selectExpr(
            *PACKAGE_KEY,
            "quantity",
            "responders",
            "response_rate",
            "control.package_code AS control_package",
            f"{z_score} AS z_score",
        )
    )


def package_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each mail package's response with its campaign's control package."""
    raw = RawTables(spark, data_dir)
    return compare_packages(positive_gifts(raw.gifts(), "source_code"), raw.mail_plan())


def compute_acquisition_list_value(gifts: DataFrame) -> DataFrame:
    """Aggregate acquired donors and their one- and two-year revenue by mailing list and acquisition year."""
    daily_totals = gifts.groupBy(*BY_DONOR, F.expr("date(gift_date) AS day")).agg(
        first_gift("list_code").alias("first"),
        F.expr("count(*) AS gifts"),
        F.expr("sum(gift_amount) AS amount"),
    )
    donors = (
        daily_totals.withColumn(
            "age", F.datediff("day", F.min("day").over(Window.partitionBy(*BY_DONOR)))
        )
        .groupBy(*BY_DONOR)
        .agg(
            F.expr("min_by(first, age) AS first"),
            F.expr("sum(gifts) FILTER (WHERE age <= 365) AS gifts_365"),
            F.expr("sum(amount) FILTER (WHERE age <= 365) AS amount_365"),
            F.expr("sum(amount) FILTER (WHERE age <= 730) AS amount_730"),
        )
    )
    list_code = drop_zero_fraction("first.list_code").alias("list_code")
    return donors.groupBy(
        "client", list_code, F.year("first.gift_date").alias("join_cy")
    ).agg(
        F.expr("count(*) AS donors"),
        money_total("first.gift_amount").alias("first_revenue"),
        F.expr("count_if(gifts_365 > 1) AS repeat_donors"),
        money_total("amount_365").alias("revenue_365"),
        money_total("amount_730").alias("revenue_730"),
    )


def acquisition_list_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rented mailing lists by the revenue from acquired donors in their first two years."""
    return compute_acquisition_list_value(
        positive_gifts(RawTables(spark, data_dir).gifts(), "list_code")
    )


def compare_with_budget(gifts: DataFrame, raw_budget: DataFrame) -> DataFrame:
    """Compare originally budgeted and actual revenue by campaign code, including campaigns found in only one input."""
    budget = raw_budget.filter("trim(budg_type) = 'Original'").select(
        F.trim("client").alias("client"),
        match_key("budg_campaign_code").alias("campaign_code"),
        sheet_number(F.trim("budg_revenue"), "decimal(18,2)").alias("planned"),
        F.lit(True).alias("is_line"),
    )
    actuals = gifts.select(
        "client", match_key("campaign_code").alias("campaign_code"), "gift_amount"
    )
    return (
        actuals.unionByName(budget, allowMissingColumns=True)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.count("is_line").alias("budget_lines"),
            F.count("gift_amount").alias("gifts"),
            F.sum("planned").alias("budget_revenue"),
            money_total("gift_amount").alias("actual_revenue"),
        )
        .withColumn(
            "variance", F.expr("actual_revenue - budget_revenue").cast(MONEY_TOTAL)
        )
        .withColumn("attainment", safe_divide("actual_revenue", "budget_revenue"))
    )


def budget_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report original budget versus actual revenue per campaign, including campaigns with no budget or no gifts."""
    raw = RawTables(spark, data_dir)
    return compare_with_budget(valid_gifts(raw.gifts(), "campaign_code"), raw.budget())


def compute_daily_returns(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate daily `gifts` and `revenue` per campaign from its start date, with `delay` as days since the start."""
    daily_totals = gifts.groupBy(*CAMPAIGN_KEY, F.expr("date(gift_date) AS day")).agg(
        F.expr("count(*) AS gifts"), F.expr("sum(gift_amount) AS revenue")
    )
    with_start_dates = lookup_join(
        daily_totals, campaign_starts(plan), CAMPAIGN_KEY, "inner"
    )
    return with_start_dates.withColumn("delay", F.datediff("day", "start_date")).filter(
        "delay >= 0"
    )


def weekly_returns(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate returns per campaign and week since its start, with cumulative revenue and its share of the total."""
    campaign_window = Window.partitionBy(*CAMPAIGN_KEY)
    return (
        compute_daily_returns(gifts, plan)
        .groupBy(*CAMPAIGN_KEY, F.expr("int(delay div 7 + 1) AS week_number"))
        .agg(F.sum("gifts").alias("gifts"), money_total("revenue").alias("revenue"))
        .withColumn(
            "cumulative_revenue",
            F.sum("revenue")
            .over(campaign_window.orderBy("week_number"))
            .cast(MONEY_TOTAL),
        )
        .withColumn(
            "cumulative_share",
            safe_divide("cumulative_revenue", F.sum("revenue").over(campaign_window)),
        )
    )


def response_curve_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's weekly and cumulative returns after mailing."""
    raw = RawTables(spark, data_dir)
    return weekly_returns(positive_gifts(raw.gifts(), "campaign_code"), raw.mail_plan())


def forecast_campaign_revenue(
    gifts: DataFrame, plan: DataFrame, curves: DataFrame, weeks: int = EARLY_WEEKS
) -> DataFrame:
    """Forecast each campaign's total by dividing revenue in its first `weeks` weeks by the share expected by then."""
    returns = (
        compute_daily_returns(gifts, plan)
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.expr(f"sum(revenue) FILTER (WHERE delay < {7 * weeks}) AS early"),
            F.expr("sum(revenue) AS final"),
        )
    )
    expected_shares = (
        curves.filter(
            f"week_number <= {weeks} AND expected_share > 0 AND expected_share <= 1"
        )
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.expr(
                "max(struct(week_number, expected_share)).expected_share AS expected_share"
            )
        )
    )
    return lookup_join(
        lookup_join(campaign_starts(plan), returns, CAMPAIGN_KEY),
        expected_shares,
        CAMPAIGN_KEY,
    ).select(
        *CAMPAIGN_KEY,
        "start_date",
        F.zeroifnull("early").cast(MONEY_TOTAL).alias("early_revenue"),
        F.zeroifnull("final").cast(MONEY_TOTAL).alias("final_revenue"),
        "expected_share",
        safe_divide(F.zeroifnull("early"), "expected_share").alias("projected_revenue"),
    )


def campaign_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each campaign's final revenue from its first four weeks and report it alongside actual revenue."""
    raw = RawTables(spark, data_dir)
    gifts = positive_gifts(raw.gifts(), "campaign_code")
    return forecast_campaign_revenue(
        gifts, raw.mail_plan(), raw.read_optional("response_curve_bronze")
    )


def compute_payback_period(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the days from start to first break-even for each mailed campaign with a positive cost."""
    costs = lookup_join(
        campaign_starts(plan),
        _aggregate_mailing_costs(plan).filter("cost > 0"),
        CAMPAIGN_KEY,
        "inner",
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy(*CAMPAIGN_KEY).orderBy("delay")
    )
    returns = (
        lookup_join(
            compute_daily_returns(gifts, plan),
            costs.select(*CAMPAIGN_KEY, "cost"),
            CAMPAIGN_KEY,
            "inner",
        )
        .withColumn("covered", cumulative_revenue >= F.col("cost"))
        .groupBy(*CAMPAIGN_KEY)
        .agg(
            F.expr("sum(revenue) AS revenue"),
            F.expr("min(delay) FILTER (WHERE covered) AS payback_days"),
        )
    )
    revenue = F.zeroifnull("revenue").cast(MONEY_TOTAL)
    return (
        lookup_join(costs, returns, CAMPAIGN_KEY)
        .withColumn("revenue", revenue)
        .drop("quantity")
    )


def campaign_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each campaign's payback period in days, including campaigns that never broke even."""
    raw = RawTables(spark, data_dir)
    return compute_payback_period(
        valid_gifts(raw.gifts(), "campaign_code"), raw.mail_plan()
    )
