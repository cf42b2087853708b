"""Mailing response models: package and segment effects, and response delay curves."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators.gifts import dated_gifts, latest_gifts
from campaignmart.operators.joins import lookup_join, with_client_totals
from campaignmart.operators.mail_plan import CODE_KEY, first_drops
from campaignmart.reports.campaigns import compute_daily_returns
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import materialize, temporary_data

FITTING_STEPS = 20
MAX_CELLS_PER_TASK = 250_000
MIN_DELAYS = 30

_EFFECTS_SCHEMA = "client string, factor string, factor_code string, quantity bigint, gifts bigint, effect double"


def response_cells(gifts: DataFrame, plan: DataFrame) -> DataFrame:
    """Aggregate pieces mailed and gifts received per client, `package` and `segment`."""
    cell_keys = ["package_code", "rfm_code"]
    valid_filter = "package_code IS NOT NULL AND rfm_code IS NOT NULL AND quantity > 0"
    gift_counts = gifts.groupBy(*CODE_KEY).agg(F.count("*").alias("gifts"))
    responses = lookup_join(
        gift_counts,
        first_drops(plan, *cell_keys, "quantity").where(valid_filter),
        CODE_KEY,
        "inner",
    )
    return (
        plan.where(valid_filter)
        .selectExpr("client", *cell_keys, "quantity", "0L AS gifts")
        .unionByName(
            responses.selectExpr("client", *cell_keys, "0L AS quantity", "gifts")
        )
        .groupBy(
            "client",
            F.col("package_code").alias("package"),
            F.col("rfm_code").alias("segment"),
        )
        .agg(F.sum("quantity").alias("quantity"), F.sum("gifts").alias("gifts"))
    )


def fit_effects(
    cells: DataFrame, steps: int = FITTING_STEPS, max_cells: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Fit gifts = quantity * package effect * segment effect per client, by iterative proportional fitting.

    A client's package-by-segment table is fitted in a single task if it has at most `max_cells` cells.
    Larger tables run the same iterations as distributed joins and aggregations.
    """
    cells = materialize(cells)
    with_counts = with_client_totals(cells, cells, cells=F.count("*"))
    small = with_counts.where(f"cells <= {max_cells}")
    large = with_counts.where(f"cells > {max_cells}")
    effects = _fit_in_tasks(small, steps)
    return (
        effects
        if large.isEmpty()
        else effects.unionByName(_fit_by_joins(materialize(large), steps))
    )


def _fit_in_tasks(cells: DataFrame, steps: int) -> DataFrame:
    def fit_client(pdf: pd.DataFrame) -> pd.DataFrame:
        factors = ("package", "segment")
        totals = {
            factor: pdf.groupby(factor, sort=False)[["quantity", "gifts"]].sum()
            for factor in factors
        }
        level_idx = {
            factor: totals[factor].index.get_indexer(pdf[factor]) for factor in factors
        }
        effects = {factor: np.ones(len(totals[factor])) for factor in factors}
        for factor, other in [factors, factors[::-1]] * steps:
            expected = np.bincount(
                level_idx[factor],
                pdf["quantity"].to_numpy() * effects[other][level_idx[other]],
            )
            observed = totals[factor]["gifts"].to_numpy()
            effects[factor] = np.divide(
                observed, expected, out=np.zeros(len(observed)), where=expected > 0
            )
        client = pdf["client"].iloc[0]
        fitted = (
            totals[factor].assign(client=client, factor=factor, effect=effects[factor])
            for factor in factors
        )
        return pd.concat(
            part.rename_axis("factor_code").reset_index() for part in fitted
        )

    return cells.groupBy("client").applyInPandas(fit_client, _EFFECTS_SCHEMA)


def _fit_by_joins(cells: DataFrame, steps: int) -> DataFrame:
    def refit_factor(factor: str, weighted: DataFrame) -> DataFrame:
        return weighted.groupBy(
            "client", F.lit(factor).alias("factor"), F.col(factor).alias("factor_code")
        ).agg(
            F.sum("quantity").alias("quantity"),
            F.sum("gifts").alias("gifts"),
            F.expr(
                "zeroifnull(try_divide(sum(gifts), sum(quantity * effect))) AS effect"
            ),
        )

    def join_effects(factor: str, effects: DataFrame) -> DataFrame:
        return lookup_join(
            cells,
            effects.selectExpr("client", f"factor_code AS {factor}", "effect"),
            ["client", factor],
        )

    weighted = cells.withColumn("effect", F.lit(1.0))
    with temporary_data(cells.sparkSession):
        for _ in range(steps):
            packages = refit_factor("package", weighted)
            segments = materialize(
                refit_factor("segment", join_effects("package", packages))
            )
            weighted = join_effects("segment", segments)
        return materialize(packages.unionByName(segments), lasting=True)


def package_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of package and audience segment on response, each controlling for the other."""
    raw = RawTables(spark, data_dir)
    return fit_effects(
        response_cells(latest_gifts(raw.gifts(), "source_code"), raw.mail_plan())
    )


def fit_delay_curves(
    gifts: DataFrame, plan: DataFrame, min_samples: int = MIN_DELAYS
) -> DataFrame:
    """Fit a maximum-likelihood gamma distribution to the days from mailing to gift, per client and campaign prefix.

    Gifts are assumed to be made at noon. The fit needs only the mean delay and the mean log delay.
    """
    return (
        compute_daily_returns(gifts, plan)
        .withColumn("days", F.expr("delay + 0.5D"))
        .groupBy("client", F.substring("campaign_code", 1, 2).alias("code_prefix"))
        .agg(
            F.expr("sum(gifts) AS gifts"),
            F.expr("sum(gifts * days) / sum(gifts) AS mean"),
            F.expr("sum(gifts * ln(days)) / sum(gifts) AS mean_log"),
            F.expr("min(delay) < max(delay) AS varies"),
        )
        .where(f"gifts >= {min_samples} AND varies")
        .withColumn("spread", F.expr("ln(mean) - mean_log"))
        .withColumn("gamma_shape", F.expr(_SHAPE_FROM_SPREAD))
        .selectExpr(
            "client",
            "code_prefix",
            "gifts",
            "gamma_shape",
            "mean / gamma_shape AS gamma_scale",
        )
    )


# Approximate ln(k) - digamma(k) with six steps of the digamma recurrence followed by its asymptotic series.
_LOG_MINUS_DIGAMMA = """(
    aggregate(sequence(0, 5), 0D, (total, i) -> total + 1 / (k + i)) - log1p(6 / k)
    + 1 / (2 * (k + 6)) + 1 / (12 * pow(k + 6, 2)) - 1 / (120 * pow(k + 6, 4)) + 1 / (252 * pow(k + 6, 6)))"""
# Solve ln(k) - digamma(k) = spread for the shape k. k * (ln(k) - digamma(k)) lies between 1/2 and 1 and varies
# slowly with k, so each fixed-point iteration gains about one digit of precision.
_SHAPE_FROM_SPREAD = f"aggregate(sequence(1, 15), 0.5D / spread, (k, step) -> k * {_LOG_MINUS_DIGAMMA} / spread)"


def response_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a response curve per client and campaign type. Recurring gifts aren't mailing responses and are excluded."""
    raw = RawTables(spark, data_dir)
    gifts = dated_gifts(
        raw.gifts(), "campaign_code", "gift_amount", "is_recurring"
    ).where("is_recurring IS NOT TRUE")
    return fit_delay_curves(gifts, raw.mail_plan())
