"""Predict whether and how much each donor will give in an upcoming calendar year.

The models train on snapshots of prior years: features describe a donor's history as of 1 January, and labels come
from the donor's giving during that year. Gifts from the prediction year are never used for features or training.
"""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.functions.numbers import money_total
from campaignmart.operators.gifts import DONOR_KEY, positive_gifts
from campaignmart.session import small_tasks
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize

PREDICTED_YEAR = 2024
TRAINING_YEARS = 2

# Aggregates over a donor's gifts. `age` is the days from the gift to the snapshot date, or null for gifts on or after it.
FEATURES = {
    "recency": "ln(min(age))",
    "idle_years": "least(min(age) / 365, 4)",
    "tenure": "ln(max(age))",
    "frequency": "ln(count(age))",
    "gave_once": "double(count(age) = 1)",
    "gifts_last_year": "log1p(count_if(age <= 365))",
    "gifts_year_before": "log1p(count_if(age BETWEEN 366 AND 730))",
    "gift_size": "avg(if(age > 0, ln(gift_amount), NULL))",
    "given_last_year": "log1p(sum(if(age <= 365, double(gift_amount), 0)))",
    "pays_monthly": "double(count_if(is_recurring AND age <= 45) > 0)",
    "monthly_share": "count_if(is_recurring AND age > 0) / count(age)",
    "replies": "log1p(count_if(is_recurring IS NOT TRUE AND age > 0))",
    "recent_replies": "log1p(sum(if(is_recurring IS NOT TRUE AND age > 0, exp(-age / 365), 0)))",
}


def donor_snapshots(
    gifts: DataFrame, year: int, training_years: int = TRAINING_YEARS
) -> DataFrame:
    """Return start-of-year `features` and the `actual_total` per donor, for `year` and each training year."""
    snapshots = (
        gifts.withColumn(
            "year", F.expr(f"explode(sequence({year - training_years}, {year}))")
        )
        .filter("year(gift_date) <= year")
        .withColumn(
            "age",
            F.expr(
                "if(year(gift_date) < year, datediff(make_date(year, 1, 1), gift_date), NULL)"
            ),
        )
        .groupBy(*DONOR_KEY, "year")
        .agg(
            F.array(*map(F.expr, FEATURES.values())).alias("features"),
            F.count("age").alias("earlier_gifts"),
            money_total(F.expr("if(age IS NULL, gift_amount, NULL)")).alias(
                "actual_total"
            ),
        )
        .filter("earlier_gifts > 0")
    )
    return materialize(snapshots).withColumn("features", array_to_vector("features"))


def predict_renewal(gifts: DataFrame, year: int = PREDICTED_YEAR) -> DataFrame:
    """Return each existing donor's probability of giving in `year` (logistic regression) and the actual outcome."""
    scored = _with_renewal_probability(donor_snapshots(gifts, year), year).filter(
        f"year = {year}"
    )
    return scored.selectExpr(
        *DONOR_KEY, "chance AS renewal_probability", "actual_total > 0 AS renewed"
    )


def predict_value(gifts: DataFrame, year: int = PREDICTED_YEAR) -> DataFrame:
    """Predict each existing donor's expected total in `year`: renewal probability times a log-normal amount."""
    snapshots = _with_renewal_probability(
        donor_snapshots(gifts, year), year
    ).withColumn("size", F.expr("ln(actual_total)"))
    training_filter = f"year < {year} AND actual_total > 0"
    if snapshots.filter(training_filter).isEmpty():
        scored = snapshots.withColumn("amount", F.lit(0.0))
    else:
        fitted = (
            _build_glm("gaussian", "size", "fitted")
            .fit(snapshots.filter(training_filter))
            .transform(snapshots)
        )
        variance, max_log_total = (
            fitted.filter(training_filter)
            .selectExpr("var_pop(size - fitted)", "max(size)")
            .first()
        )
        scored = fitted.withColumn(
            "amount",
            F.exp(F.least("fitted", F.lit(max_log_total))) * math.exp(variance / 2),
        )
    return scored.filter(f"year = {year}").selectExpr(
        *DONOR_KEY, "chance * amount AS predicted_total", "actual_total"
    )


def _with_renewal_probability(snapshots: DataFrame, year: int) -> DataFrame:
    """Add the probability as `chance`. Fall back to a smoothed base rate if training data has fewer than two classes."""
    labelled = snapshots.withColumn("gave", F.expr("double(actual_total > 0)"))
    training = labelled.filter(f"year < {year}")
    sample_count, renewal_count = training.selectExpr(
        "count(*)", "count_if(gave = 1)"
    ).first()
    if renewal_count in (0, sample_count):
        return labelled.withColumn(
            "chance", F.lit((renewal_count + 1) / (sample_count + 2))
        )
    return _build_glm("binomial", "gave", "chance").fit(training).transform(labelled)


def _build_glm(
    family: str, label_col: str, prediction_col: str
) -> GeneralizedLinearRegression:
    """Build a GLM estimator. With so few features, least squares needs far fewer passes than a gradient-based solver."""
    return GeneralizedLinearRegression(
        family=family,
        labelCol=label_col,
        predictionCol=prediction_col,
        regParam=1e-3,
        tol=1e-2,
    )


def donor_renewal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from giving history how likely each donor is to give in 2024."""
    raw = RawTables(spark, data_dir)
    with small_tasks(spark, raw.size("gift_bronze")):
        return predict_renewal(positive_gifts(raw.gifts(), "is_recurring"))


def donor_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from giving history how much each donor will give in 2024, to decide who is worth mailing."""
    raw = RawTables(spark, data_dir)
    with small_tasks(spark, raw.size("gift_bronze")):
        return predict_value(positive_gifts(raw.gifts(), "is_recurring"))
