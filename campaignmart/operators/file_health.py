"""Gift dimensions for the donor ("file health") report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.dates import fiscal_year
from campaignmart.functions.numbers import gift_level
from campaignmart.operators.donors import MAJOR_GIFT, number_gifts
from campaignmart.operators.gifts import BY_DONOR, DONOR_KEY, GIFT_KEY
from campaignmart.operators.joins import lookup_join, salted_join, with_settings
from campaignmart.operators.ordered import GroupSpec

# Report fields available on every gift, mapped to their column names.
STANDARD_FIELDS = {
    "DonorGroup": "donor_group",
    "GiftLevel": "gift_level",
    "GiftMonth": "gift_month",
    "GiftHistory": "gift_history",
    "GiftAmountFlag": "gift_amount_flag",
    "JoinLevel": "join_level",
    "Giving Channel": "gift_channel",
    "DonorType": "donor_type",
}
# Entries in a client's `file_health_columns` that are report parameters rather than columns.
REPORT_PARAMETERS = ("EndofRptPeriod", "calcDate")

# Null gift ids count as distinct, so multiple rows are a single gift only if all ids are non-null and equal.
# `{over}` is a placeholder for a window clause; leave it empty in a groupBy.
_DONOR_FLAGS = (
    "min(gift_date){over} AS first_gift_date",
    "if(count(*){over} > 1, 'Multi', 'Single') AS donor_group",
    """if(count(*){over} > 1 AND (count(gift_id){over} < count(*){over} OR min(gift_id){over} != max(gift_id){over}),
          'Multi', 'Single') AS gift_history""",
)
_JOIN_AMOUNT = (
    "min_by(gift_amount, struct(gift_date, -gift_amount)){over} AS _join_amount"
)


@dataclass(frozen=True)
class ReportField:
    """A report field that clients can request by `name`. `add` takes gifts with history columns and adds `column`.

    Fields with `from_history` set are recomputed when the donor's other gifts change.
    """

    name: str
    column: str
    add: Callable[[DataFrame], DataFrame]
    from_history: bool = False


def join_year_field(config: DataFrame) -> ReportField:
    """Build the report field for the fiscal year of the donor's first gift."""

    def add_join_year(gifts: DataFrame) -> DataFrame:
        with_first_month = with_settings(gifts, config, "first_month")
        return with_first_month.withColumn(
            "join_fy", fiscal_year("first_gift_date")
        ).drop("first_month")

    return ReportField("JoinFiscalYear", "join_fy", add_join_year, from_history=True)


def region_field(regions: DataFrame) -> ReportField:
    """Build the report field that looks up `region_name` by the gift's `state`. Unmatched states get null."""
    lookup = regions.filter("state IS NOT NULL").selectExpr(
        "state", "region_name AS region"
    )
    return ReportField(
        "Region",
        "region",
        lambda gifts: salted_join(gifts.drop("region"), lookup, ["state"], GIFT_KEY),
    )


def with_donor_flags(gifts: DataFrame) -> DataFrame:
    """Add the donor's `first_gift_date` and flags for donors with multiple records or multiple gift ids."""
    return _with_donor_aggregates(gifts, gifts, *_DONOR_FLAGS)


def with_levels(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Add `gift_level` for each gift and `join_level` for the donor's first gift, using the client's level bounds."""
    return _assign_levels(_with_donor_aggregates(gifts, gifts, _JOIN_AMOUNT), config)


def with_flags_and_levels(
    gifts: DataFrame, config: DataFrame, of: DataFrame | None = None
) -> DataFrame:
    """Combine `with_donor_flags` and `with_levels` in a single aggregation and join.

    `of` is an optional, cheaper-to-compute DataFrame of the same gifts to aggregate instead.
    """
    return _assign_levels(
        _with_donor_aggregates(
            gifts, gifts if of is None else of, *_DONOR_FLAGS, _JOIN_AMOUNT
        ),
        config,
    )


def with_histories(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Combine `number_gifts` and `with_flags_and_levels` in a single shuffle of the gifts.

    Donors with too many gifts for one task are numbered in ranges, and their small set of aggregates is broadcast.
    """
    donor_groups = GroupSpec.sized_by(gifts, BY_DONOR, GIFT_KEY)
    results = []
    if donor_groups.large is None:
        return with_flags_and_levels(
            number_gifts(gifts, donor_groups), config, of=gifts
        )
    aggregates = (*_DONOR_FLAGS, _JOIN_AMOUNT)
    for subset, subset_groups in donor_groups.apart(gifts):
        numbered = number_gifts(subset, subset_groups)
        if subset_groups.large is None:
            results.append(
                lookup_join(
                    numbered,
                    F.broadcast(_aggregate_by_donor(numbered, aggregates)),
                    DONOR_KEY,
                )
            )
        else:
            over_clause = f" OVER (PARTITION BY {', '.join(BY_DONOR)})"
            results.append(
                numbered.selectExpr(
                    "*",
                    *(aggregate.format(over=over_clause) for aggregate in aggregates),
                )
            )
    return _assign_levels(reduce(DataFrame.unionByName, results), config)


def amount_flag(major_threshold: int = MAJOR_GIFT) -> Column:
    """Classify gifts as Reversal, Major or Regular to flag those that would distort averages."""
    amount = F.col("gift_amount")
    return (
        F.when(amount < 0, "Reversal")
        .when(amount >= major_threshold, "Major")
        .otherwise("Regular")
    )


def with_configured_fields(
    gifts: DataFrame, config: DataFrame, fields: Sequence[ReportField]
) -> DataFrame:
    """Add the report fields, setting each to null for clients that haven't configured it."""
    for field in fields:
        gifts = field.add(gifts)
    enabled = {
        field.column: F.array_contains("file_health_columns", field.name)
        for field in fields
    }
    masked = {
        column: F.when(is_enabled, F.col(column))
        for column, is_enabled in enabled.items()
    }
    return (
        with_settings(gifts, config, "file_health_columns")
        .withColumns(masked)
        .drop("file_health_columns")
    )


def unavailable_fields(config: DataFrame, fields: Sequence[ReportField]) -> DataFrame:
    """Return each `client` and required `column_name` that is neither a standard field nor one of `fields`."""
    available = [*STANDARD_FIELDS, *(field.name for field in fields)]
    return required_columns(config).filter(~F.col("column_name").isin(available))


def required_columns(config: DataFrame) -> DataFrame:
    """Return one row per client and required report column. Clients with none get a null `column_name`."""
    names = F.array_except(
        F.array_compact("file_health_columns"), F.lit(list(REPORT_PARAMETERS))
    )
    return config.select("client", F.explode_outer(names).alias("column_name"))


def _with_donor_aggregates(
    df: DataFrame, gifts: DataFrame, *aggregates: str
) -> DataFrame:
    return salted_join(df, _aggregate_by_donor(gifts, aggregates), DONOR_KEY, GIFT_KEY)


def _aggregate_by_donor(gifts: DataFrame, aggregates: Sequence[str]) -> DataFrame:
    return gifts.groupBy(*BY_DONOR).agg(
        *(F.expr(aggregate.format(over="")) for aggregate in aggregates)
    )


def _assign_levels(gifts: DataFrame, config: DataFrame) -> DataFrame:
    levels = {
        "gift_level": gift_level("gift_amount"),
        "join_level": gift_level("_join_amount"),
    }
    return (
        with_settings(gifts, config, "level_bounds")
        .withColumns(levels)
        .drop("level_bounds", "_join_amount")
    )
