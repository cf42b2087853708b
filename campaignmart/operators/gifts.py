"""Build gifts from raw record versions: deduplicate to the latest version, then clean and validate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.dates import fiscal_year, is_valid_date
from campaignmart.functions.text import MISSING_TEXT, drop_point_zero, null_if_missing
from campaignmart.operators.dedupe import latest_per_key, recency
from campaignmart.operators.joins import with_settings
from campaignmart.operators.key_filter import split_repeated

GIFT_KEY = "gift_bronze_sk"
DONOR_KEY = ("client", "donor_id")
# DONOR_KEY reordered for sorting. Spark compares a prefix of the first column first, so the high-cardinality one leads.
BY_DONOR = ("donor_id", "client")


def latest_gifts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the key, client and given columns of each record's latest version, without cleaning.

    Only these columns are read and shuffled, and all downstream branches of a query plan reuse that shuffle.
    """
    return latest_per_key(raw, [GIFT_KEY], ["client", *columns])


def latest_gifts_all_columns(raw: DataFrame) -> DataFrame:
    """Return `latest_gifts` with all columns, scanning the keys first to avoid shuffling single-version records."""
    multi_version, single_version = split_repeated(raw, [GIFT_KEY])
    return latest_gifts(multi_version, *raw.columns).unionByName(single_version)


def dated_gifts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the latest gift versions that have a valid date, without cleaning their text."""
    return latest_gifts(raw, "gift_date", *columns).filter(is_valid_date("gift_date"))


def cleaned_gifts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return the latest gift versions with donor, date, amount and the given columns, cleaned by `clean_text`."""
    return clean_text(
        latest_gifts(raw, "donor_id", "gift_date", "gift_amount", *columns)
    )


def valid_gifts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return cleaned gifts with a donor, a valid date and a non-zero amount, including reversals (negative amounts)."""
    return cleaned_gifts(raw, *columns).filter(is_valid_gift())


def positive_gifts(raw: DataFrame, *columns: str) -> DataFrame:
    """Return valid gifts, excluding reversals."""
    return valid_gifts(raw, *columns).filter("gift_amount > 0")


def clean_text(gifts: DataFrame) -> DataFrame:
    """Strip the trailing '.0' from donor IDs, then replace missing-value strings with null."""
    string_columns = [
        name
        for name, dtype in gifts.dtypes
        if dtype == "string" and name not in DONOR_KEY
    ]
    cleaned = gifts.withColumn("donor_id", null_if_missing(drop_point_zero("donor_id")))
    return (
        cleaned.replace(list(MISSING_TEXT), None, string_columns)
        if string_columns
        else cleaned
    )


def rejection_reason() -> Column:
    """Return the reason a cleaned gift fails validation, or null if it is valid."""
    return (
        F.when(F.expr("coalesce(gift_amount, 0) = 0"), "no_amount")
        .when(~is_valid_date("gift_date"), "no_date")
        .when(F.isnull("donor_id"), "no_donor")
    )


def is_valid_gift() -> Column:
    """Return whether a cleaned gift has no `rejection_reason`."""
    return F.isnull(rejection_reason())


def gift_sort_order() -> list[Column]:
    """Return the sort order for a donor's gifts: date, then amount descending, then key."""
    return [F.col("gift_date"), F.negative("gift_amount"), F.col(GIFT_KEY)]


def first_gift(*columns: str) -> Column:
    """Aggregate a group to its first gift by `gift_sort_order`, as a struct with the amount and the given columns."""
    return F.min(F.struct(*gift_sort_order(), "gift_amount", *columns))


def with_fiscal_year(
    gifts: DataFrame, config: DataFrame, output_column: str = "fy"
) -> DataFrame:
    """Add each gift's fiscal year, using its client's fiscal calendar."""
    return (
        with_settings(gifts, config, "first_month")
        .withColumn(output_column, fiscal_year("gift_date"))
        .drop("first_month")
    )


def with_calendar(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Add each gift's calendar month, calendar year and fiscal year."""
    with_date_parts = gifts.selectExpr(
        "*",
        "bigint(month(gift_date)) AS gift_month",
        "bigint(year(gift_date)) AS gift_cy",
    )
    return with_fiscal_year(with_date_parts, config, "gift_fy")


def source_gift_id() -> Column:
    """Return the client-supplied ID from `gift_id` or `gift_id_alt`, or null if it is missing."""
    return null_if_missing(F.expr("coalesce(nullif(gift_id, 'nan'), gift_id_alt)"))


def resolved_gift_id() -> Column:
    """Return the source gift ID, falling back to one derived from the record key that is stable across runs."""
    return F.coalesce(source_gift_id(), F.expr(f"concat('_', string({GIFT_KEY}))"))


def deduplicate_by_gift_id(gifts: DataFrame) -> DataFrame:
    """Deduplicate by client and resolved gift ID, keeping the record with the highest key.

    The campaign name comes from the highest-keyed record where it is not null.
    """
    id_origin = (
        F.when(F.isnull(source_gift_id()), "assigned")
        .when(F.expr("gift_id != 'nan'"), "own")
        .otherwise("twin")
    ).alias("id_origin")
    return (
        gifts.select(
            "client",
            GIFT_KEY,
            "gift_amount",
            "campaign_name",
            resolved_gift_id().alias("gift_id"),
            id_origin,
        )
        .groupBy("gift_id", "client")
        .agg(
            F.expr(
                f"max_by(struct({GIFT_KEY}, gift_amount, id_origin), {GIFT_KEY}) AS kept"
            ),
            F.expr("count(*) AS records"),
            F.expr(
                f"max_by(campaign_name, {GIFT_KEY}) FILTER (WHERE campaign_name IS NOT NULL) AS campaign_name"
            ),
        )
        .select("client", "gift_id", "kept.*", "records", "campaign_name")
    )


def with_outcome(gifts: DataFrame, fold_ids: bool = True) -> DataFrame:
    """Add `outcome`: 'loaded', or the first reason to reject the gift. Expects cleaned gifts with `is_suppressed`.

    With `fold_ids`, unsuppressed records that share a client and `gift_id` are marked as duplicates, except for
    the one with the highest key or, among imported records, the latest.
    """
    outcome = F.when(F.col("is_suppressed"), "suppressed")
    if fold_ids:
        surviving_key = F.max(GIFT_KEY)
        if "line_no" in gifts.columns:
            imported_at = F.when(F.isnotnull("line_no"), recency("update_ts"))
            surviving_key = F.max_by(
                GIFT_KEY, F.struct(imported_at, "line_no", GIFT_KEY)
            )
        deduplicated_keys = (
            gifts.filter("NOT is_suppressed AND gift_id IS NOT NULL")
            .groupBy("client", "gift_id")
            .agg(surviving_key.alias("_kept"))
            .select("_kept")
        )
        gifts = gifts.join(deduplicated_keys, F.expr(f"{GIFT_KEY} = _kept"), "left")
        outcome = outcome.when(
            F.expr("gift_id IS NOT NULL AND _kept IS NULL"), "duplicate_id"
        )
    return gifts.withColumn(
        "outcome", F.coalesce(outcome, rejection_reason(), F.lit("loaded"))
    ).drop("is_suppressed", "_kept")
