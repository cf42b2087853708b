"""Forecast donor counts with a Markov chain whose state is the number of years since a donor's last gift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignmart.operators.gifts import BY_DONOR, positive_gifts
from campaignmart.sources.raw import RawTables

FORECAST_YEARS = 10
MAX_IDLE_YEARS = 3


def _count_giving_intervals(gifts: DataFrame) -> DataFrame:
    """Count each client's donors by giving `year` and `next_year` of giving, which is null if they gave no more."""
    return (
        gifts.select(*BY_DONOR, F.year("gift_date").alias("year"))
        .distinct()
        .withColumn(
            "next_year",
            F.lead("year").over(Window.partitionBy(*BY_DONOR).orderBy("year")),
        )
        .groupBy("client", "year", "next_year")
        .agg(F.count("*").alias("donors"))
        .withColumn("latest_year", F.max("year").over(Window.partitionBy("client")))
    )


def _build_markov_chains(gifts: DataFrame) -> DataFrame:
    """Build each client's state vector `donors` as of `latest_year`, and its transition matrix `rates[to][from]`."""
    states = range(MAX_IDLE_YEARS + 1)
    transitions = (
        _count_giving_intervals(gifts)
        .withColumn(
            "now",
            F.expr("explode(sequence(year, coalesce(next_year - 1, latest_year)))"),
        )
        .selectExpr(
            "client",
            "latest_year",
            "donors",
            f"least(now - year, {MAX_IDLE_YEARS}) AS origin",
            f"""CASE WHEN now + 1 = next_year THEN 0
                     WHEN now < latest_year THEN least(now + 1 - year, {MAX_IDLE_YEARS}) END AS target""",
        )
    )

    def build_rate_sql(origin: int, target: int) -> str:
        origin_filter = f"FILTER (WHERE origin = {origin} AND target IS NOT NULL)"
        return f"coalesce(sum(if(target = {target}, donors, 0)) {origin_filter} / sum(donors) {origin_filter}, {int(origin == target)})"

    state_counts = (
        F.expr(f"double(sum(if(origin = {state} AND target IS NULL, donors, 0)))")
        for state in states
    )
    rates = (
        F.array(*(F.expr(build_rate_sql(origin, target)) for origin in states))
        for target in states
    )
    return transitions.groupBy("client", "latest_year").agg(
        F.array(*state_counts).alias("donors"), F.array(*rates).alias("rates")
    )


def forecast_donors(gifts: DataFrame, years: int = FORECAST_YEARS) -> DataFrame:
    """Forecast expected donor counts by year and state, assuming historical renewal rates and no new donors."""
    inflow_sql = "aggregate(zip_with(state, into, (count, rate) -> count * rate), 0D, (total, part) -> total + part)"
    forecast_sql = f"aggregate(sequence(1, ahead), donors, (state, step) -> transform(rates, into -> {inflow_sql}))"
    return (
        _build_markov_chains(gifts)
        .withColumn("ahead", F.expr(f"explode(sequence(1, {years}))"))
        .selectExpr(
            "client",
            "latest_year + ahead AS forecast_year",
            f"posexplode({forecast_sql}) AS (idle_years, expected_donors)",
        )
    )


def donor_file_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project ten years of active and lapsed donors from each client's past renewal rates."""
    return forecast_donors(positive_gifts(RawTables(spark, data_dir).gifts()))
