"""Donor ranking reports. All ranks are exact and avoid sorting all of a client's donors in a single task."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignmart.functions.numbers import MONEY_TOTAL, money_total, safe_divide
from campaignmart.operators.donors import MAJOR_GIFT, donor_totals
from campaignmart.operators.gifts import (
    DONOR_KEY,
    GIFT_KEY,
    first_gift,
    gift_sort_order,
    positive_gifts,
    valid_gifts,
)
from campaignmart.operators.joins import salted_join, with_client_totals
from campaignmart.operators.ordered import GroupSpec
from campaignmart.reports.retention import aggregate_donor_years
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize

TOP_DONORS = 100
RFM_SCORE_LEVELS = 5


def get_top_donors(
    gifts: DataFrame, config: DataFrame, limit: int = TOP_DONORS
) -> DataFrame:
    """Return the top `limit` donors per client and fiscal year. Spark limits each partition before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("client", "fy").orderBy(F.desc("total"), "donor_id")
    )
    return (
        aggregate_donor_years(gifts, config)
        .filter("total > 0")
        .withColumn("donor_rank", rank)
        .filter(f"donor_rank <= {limit}")
        .selectExpr(
            "client",
            "fy",
            "donor_rank",
            "donor_id",
            "gifts",
            "total AS gift_total",
            "prior_total",
        )
    )


def top_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each client's 100 largest donors of every fiscal year."""
    raw = RawTables(spark, data_dir)
    return get_top_donors(valid_gifts(raw.gifts()), raw.config())


def compute_rfm_scores(gifts: DataFrame) -> DataFrame:
    """Score each donor from 1 to 5 on recency, frequency and monetary value, by the share of donors ranked lower.

    Only distinct values are ranked, which yields each client's minimum threshold for each score.
    """
    measures = {
        "r_score": "unix_date(date(last_gift_date))",
        "f_score": "gifts",
        "m_score": "gift_total",
    }
    donors = materialize(
        donor_totals(gifts).select(*DONOR_KEY, "last_gift_date", "gifts", "gift_total")
    )
    value_counts = (
        donors.selectExpr(
            "client",
            *(
                f"CAST({expr} AS {MONEY_TOTAL}) AS {name}"
                for name, expr in measures.items()
            ),
        )
        .unpivot("client", list(measures), "measure", "value")
        .groupBy("client", "measure", "value")
        .count()
    )
    ranked = GroupSpec(["client", "measure"]).total_before(
        value_counts, ["value"], "count", "worse"
    )
    thresholds = {
        f"{name}_{level}": F.expr(
            f"min(value) FILTER (WHERE measure = '{name}' AND {RFM_SCORE_LEVELS} * worse >= {level} * n)"
        )
        for name in measures
        for level in range(1, RFM_SCORE_LEVELS)
    }
    donors_with_thresholds = with_client_totals(
        donors, with_client_totals(ranked, donors, n=F.count("*")), **thresholds
    )
    score_exprs = (
        " + ".join(
            [
                "1",
                *(
                    f"if({expr} >= {name}_{level}, 1, 0)"
                    for level in range(1, RFM_SCORE_LEVELS)
                ),
            ]
        )
        + f" AS {name}"
        for name, expr in measures.items()
    )
    return (
        with_client_totals(
            donors_with_thresholds, donors, latest=F.max("last_gift_date")
        )
        .selectExpr(
            *DONOR_KEY,
            "datediff(latest, last_gift_date) AS recency_days",
            "gifts",
            "gift_total",
            *score_exprs,
        )
        .withColumn("segment", F.concat_ws("", *measures))
    )


def donor_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every donor on recency, frequency and monetary value (RFM), to choose audiences for the next mailing."""
    return compute_rfm_scores(positive_gifts(RawTables(spark, data_dir).gifts()))


def compute_revenue_concentration(gifts: DataFrame) -> DataFrame:
    """Compute revenue and cumulative revenue share per percentile band of a client's donors, largest donors first.

    Donors with tied totals are ranked as one group, which is then split across the bands that it spans.
    """
    donor_counts = donor_totals(gifts).groupBy("client", "gift_total").count()
    ranked = GroupSpec(["client"]).total_before(
        donor_counts, [F.negative("gift_total")], "count", "ahead"
    )
    bands_expr = "sequence((100 * (ahead + 1) + n - 1) div n, (100 * (ahead + count) + n - 1) div n)"
    band_donors_expr = "least(ahead + count, band * n div 100) - greatest(ahead, (band - 1) * n div 100)"
    window = Window.partitionBy("client")
    cumulative_share = safe_divide(
        F.sum("revenue").over(window.orderBy("percent_band")),
        F.sum("revenue").over(window),
    )
    return (
        with_client_totals(ranked, ranked, n=F.sum("count"))
        .withColumn("band", F.explode(F.expr(bands_expr)))
        .withColumn("donors", F.expr(band_donors_expr))
        .filter("donors > 0")
        .groupBy("client", F.expr("int(band) AS percent_band"))
        .agg(
            F.sum("donors").alias("donors"),
            money_total(F.expr("gift_total * donors")).alias("revenue"),
            F.min("gift_total").alias("smallest_total"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def donor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of each client's revenue comes from its largest donors, by percentile band."""
    return compute_revenue_concentration(
        positive_gifts(RawTables(spark, data_dir).gifts())
    )


def compute_major_gift_pathways(
    gifts: DataFrame, major_gift_threshold: int = MAJOR_GIFT
) -> DataFrame:
    """Summarize each major donor's acquisition source and giving history before their first major gift."""
    sort_key = F.struct(*gift_sort_order())
    major_donors = (
        gifts.filter(f"gift_amount >= {major_gift_threshold}")
        .groupBy(*DONOR_KEY)
        .agg(
            F.min(sort_key).alias("major_place"),
            first_gift().alias("major"),
            F.count("*").alias("major_gifts"),
        )
    )
    return (
        salted_join(gifts, major_donors, DONOR_KEY, GIFT_KEY, "inner")
        .withColumn(
            "before", F.when(sort_key < F.col("major_place"), F.col("gift_amount"))
        )
        .groupBy(*DONOR_KEY, "major", "major_gifts")
        .agg(
            first_gift("source_code").alias("first"),
            F.count("before").alias("gifts_before"),
            money_total("before").alias("total_before"),
            F.max("before").alias("largest_before"),
        )
        .selectExpr(
            *DONOR_KEY,
            "first.source_code AS join_source_code",
            "major.gift_date AS first_major_date",
            "major.gift_amount AS first_major_amount",
            "datediff(major.gift_date, first.gift_date) AS days_to_major",
            "gifts_before",
            "total_before",
            "largest_before",
            "major_gifts",
        )
    )


def major_donor_pathway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each major donor's giving before their first major gift."""
    return compute_major_gift_pathways(
        positive_gifts(RawTables(spark, data_dir).gifts(), "source_code")
    )
