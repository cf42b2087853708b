"""Reports on errors and corrections in gift records: duplicate entries, reversals and late-arriving changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.functions.dates import is_valid_date
from campaignmart.functions.numbers import MONEY_TOTAL, money_total
from campaignmart.operators.gifts import (
    BY_DONOR,
    DONOR_KEY,
    GIFT_KEY,
    positive_gifts,
    valid_gifts,
)
from campaignmart.operators.ordered import GroupSpec
from campaignmart.sources.raw import RawTables

DOUBLE_ENTRY_DAYS = 3
# Month-end close occurs after this many full days of the following month.
CLOSING_DAYS = 10
TRACKED_COLUMNS = ("donor_id", "gift_date", "gift_amount", "source_code")


def find_double_entries(
    gifts: DataFrame, lookback_days: int = DOUBLE_ENTRY_DAYS
) -> DataFrame:
    """Return gifts that follow another gift with the same donor and amount within `lookback_days`."""
    match_columns = [*DONOR_KEY, "gift_amount"]
    entries = gifts.select(GIFT_KEY, *match_columns, "gift_date", "gift_id")
    entry = F.struct("gift_date", GIFT_KEY, "gift_id")
    return (
        GroupSpec.sized_by(entries, [*BY_DONOR, "gift_amount"], GIFT_KEY)
        .greatest_before(entries, ["gift_date", GIFT_KEY], entry, "previous")
        .selectExpr(
            GIFT_KEY,
            *match_columns,
            f"previous.{GIFT_KEY} AS previous_sk",
            "datediff(gift_date, previous.gift_date) AS days_apart",
            "(gift_id = previous.gift_id) IS TRUE AS same_gift_id",
        )
        .filter(f"days_apart <= {lookback_days}")
    )


def suspected_double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate gift entries, which deduplication by gift ID can miss."""
    return find_double_entries(
        positive_gifts(RawTables(spark, data_dir).gifts(), "gift_id")
    )


def match_reversals(gifts: DataFrame) -> DataFrame:
    """Match each negative gift to the donor's latest gift of the opposite amount on or before the same day."""
    entries = gifts.selectExpr(
        GIFT_KEY,
        *DONOR_KEY,
        "gift_date",
        "gift_amount",
        "source_code",
        "abs(gift_amount) AS magnitude",
    )
    order_by = [F.expr("date(gift_date)"), F.expr("gift_amount < 0"), GIFT_KEY]
    candidate = F.expr(
        f"if(gift_amount > 0, struct(gift_date, {GIFT_KEY}, source_code), NULL)"
    )
    return (
        GroupSpec.sized_by(entries, [*BY_DONOR, "magnitude"], GIFT_KEY)
        .greatest_before(entries, order_by, candidate, "original")
        .filter("gift_amount < 0")
        .selectExpr(
            GIFT_KEY,
            *DONOR_KEY,
            "gift_amount",
            f"original.{GIFT_KEY} AS original_sk",
            "original.source_code AS original_source_code",
            "datediff(gift_date, original.gift_date) AS days_after",
        )
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each negative gift to the gift it most likely reverses, to attribute refunds to the correct mailing."""
    return match_reversals(
        valid_gifts(RawTables(spark, data_dir).gifts(), "source_code")
    )


def _deduplicate_versions(
    raw_gifts: DataFrame, *columns: str
) -> tuple[DataFrame, GroupSpec]:
    versions = raw_gifts.select(GIFT_KEY, "update_ts", *columns).distinct()
    return versions, GroupSpec.sized_by(versions, [GIFT_KEY], GIFT_KEY, "update_ts")


def build_version_history(raw_gifts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per change to `TRACKED_COLUMNS`, valid until the next change."""
    versions, by_gift = _deduplicate_versions(raw_gifts, *TRACKED_COLUMNS)
    tracked_values = F.struct(*TRACKED_COLUMNS)
    with_previous = by_gift.greatest_before(
        versions,
        ["update_ts"],
        F.struct("update_ts", tracked_values.alias("was")),
        "before",
    )
    changes = by_gift.number(
        with_previous.filter(~tracked_values.eqNullSafe(F.col("before.was"))),
        ["update_ts"],
        "place",
    )
    return by_gift.next_value(changes, "update_ts", "valid_to").selectExpr(
        GIFT_KEY,
        "int(place) AS version_no",
        *TRACKED_COLUMNS,
        "update_ts AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def gift_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each gift's history with validity periods from its raw versions, so earlier reports can be reproduced."""
    return build_version_history(RawTables(spark, data_dir).gifts())


def compute_restatements(
    raw_gifts: DataFrame, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Compare each month's gift count and total at month-end close with their current values."""
    valid_at_close = "(update_ts IS NULL OR update_ts < close) AND (replaced IS NULL OR replaced >= close)"
    versions, by_gift = _deduplicate_versions(
        raw_gifts, "client", "gift_date", "gift_amount"
    )
    return (
        by_gift.next_value(versions, "update_ts", "replaced")
        .filter(is_valid_date("gift_date") & F.expr("gift_amount != 0"))
        .withColumn("month_start", F.expr("trunc(date(gift_date), 'month')"))
        .withColumn(
            "close",
            F.expr(
                f"CAST(add_months(month_start, 1) + {closing_days} AS timestamp_ntz)"
            ),
        )
        .withColumns(
            {"at_close": F.expr(valid_at_close), "is_current": F.isnull("replaced")}
        )
        .filter("at_close OR is_current")
        .groupBy("client", "month_start")
        .agg(
            F.count_if("at_close").alias("closed_gifts"),
            money_total(F.expr("if(at_close, gift_amount, NULL)")).alias(
                "closed_total"
            ),
            F.count_if("is_current").alias("current_gifts"),
            money_total(F.expr("if(is_current, gift_amount, NULL)")).alias(
                "current_total"
            ),
        )
        .withColumn(
            "restated", F.expr("current_total - closed_total").cast(MONEY_TOTAL)
        )
    )


def late_change_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving gifts and corrections changed each month's revenue after month-end close."""
    return compute_restatements(RawTables(spark, data_dir).gifts())


def compute_delivery_lags(raw_gifts: DataFrame) -> DataFrame:
    """Summarize days from gift date to first `update_ts` and count revised records, per client and gift year."""
    first_version = "min_by(struct(client, gift_date), update_ts) AS first"
    gift_lags = (
        raw_gifts.filter("update_ts IS NOT NULL")
        .groupBy(GIFT_KEY)
        .agg(
            F.expr(first_version),
            F.expr("min(update_ts) AS arrived"),
            F.expr("max(update_ts) AS settled"),
        )
        .filter(is_valid_date("first.gift_date"))
        .withColumn("lag", F.datediff("arrived", "first.gift_date"))
    )
    return gift_lags.groupBy(
        "first.client", F.year("first.gift_date").alias("gift_cy")
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("median(lag) AS median_days"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY lag) AS p95_days"),
        F.expr("max(lag) AS max_days"),
        F.expr("count_if(settled > arrived) AS revised"),
    )


def delivery_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each client's gift delivery lag, to decide when a month can be closed."""
    return compute_delivery_lags(RawTables(spark, data_dir).gifts())
