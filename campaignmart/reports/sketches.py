"""Approximate aggregations using fixed-size sketches, for reports where an exact result isn't worth a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators.gifts import positive_gifts, valid_gifts
from campaignmart.sources.raw import RawTables
from campaignmart.sources.warehouse import Warehouse

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DONOR_SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 90, 99)
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
MIN_FREQUENT_SHARE = 0.01


def build_monthly_donor_sketches(gifts: DataFrame) -> DataFrame:
    """Build a gift count and donor HLL sketch per client and month. Batches can be appended and merged later."""
    return gifts.groupBy(
        "client", F.expr("trunc(date(gift_date), 'month') AS month")
    ).agg(
        F.count("*").alias("gifts"),
        F.hll_sketch_agg("donor_id", DONOR_SKETCH_BITS).alias("sketch"),
    )


def estimate_donors_per_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into gift counts and distinct donor estimates per month, per year and over all time."""
    periods_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    return (
        sketches.withColumn("gift_period", F.expr(periods_expr))
        .groupBy("client", "gift_period")
        .agg(
            F.sum("gifts").alias("gifts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("donors"),
        )
    )


def approx_donor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct donors per month, year and all time from stored monthly sketches."""
    table = Warehouse.scratch(spark).table("donor_sketches")
    table.append(
        build_monthly_donor_sketches(valid_gifts(RawTables(spark, data_dir).gifts()))
    )
    return estimate_donors_per_period(table.read())


def estimate_amount_quantiles(
    gifts: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate gift amount percentiles per client and calendar year."""
    quantiles = F.percentile_approx(
        "gift_amount", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        gifts.groupBy("client", F.year("gift_date").alias("gift_cy"))
        .agg(F.count("*").alias("gifts"), quantiles.alias("amount"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("client", "gift_cy", "gifts", F.inline(F.arrays_zip("pct", "amount")))
        .select("client", "gift_cy", "pct", "gifts", "amount")
    )


def approx_gift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the gift amount distribution per client and year, to set gift levels and the major-gift threshold."""
    return estimate_amount_quantiles(positive_gifts(RawTables(spark, data_dir).gifts()))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return all values that occur in at least `min_share` of a client's rows, and none below half that share.

    The frequent-items sketch is sized to keep the count error under a quarter of `min_share`, and the cutoff is
    three quarters of `min_share`.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(20 / min_share)
    top_k_cols = (
        F.expr(f"approx_top_k({name}, {top_k}, {max_items_tracked}) AS {name}")
        for name in columns
    )
    return (
        df.groupBy("client")
        .agg(F.count("*").alias("client_rows"), *top_k_cols)
        .unpivot(["client", "client_rows"], list(columns), "column_name", "top")
        .selectExpr(
            "client",
            "column_name",
            "inline(top) AS (raw_value, row_estimate)",
            "client_rows",
        )
        .filter(
            f"raw_value IS NOT NULL AND row_estimate >= {0.75 * min_share} * client_rows"
        )
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect house accounts and catch-all codes: ids and codes that occur in a large share of a client's raw rows."""
    return find_frequent_values(
        RawTables(spark, data_dir).gifts(), ["donor_id", "source_code"]
    )
