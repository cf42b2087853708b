"""Data quality checks. Each computes its metrics in one pass and returns one result row per client and check."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.numbers import MONEY_TOTAL
from campaignmart.functions.text import is_missing, null_if_missing
from campaignmart.operators.joins import with_client_totals, with_settings
from campaignmart.operators.source_codes import SOURCE_INFERRED, SOURCE_PLACEHOLDER

# Values of `dataset` and `check_level`.
TRANSACTIONS = "Transactions"
SOURCE_CODE = "Source Code"
GIFT = "Gift"
DONOR = "Donor"
DONOR_REPORT = "Donor Report"
WARNING = "warning"
ERROR = "error"


@dataclass(frozen=True)
class Check:
    """A data quality check. `measure`, `fails` and `detail` are SQL expressions evaluated on a row of metrics."""

    name: str
    level: str
    measure: str
    fails: str
    detail: str
    column: str | None = None


def evaluate_checks(
    metrics: DataFrame, dataset: str, checks: Sequence[Check]
) -> DataFrame:
    """Evaluate the checks on each client's row of metrics, returning one row per client and check."""
    results = (
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(check.column).cast("string").alias("column_name"),
            F.lit(check.level).alias("check_level"),
            F.expr(f"try_cast({check.measure} AS bigint) AS measure"),
            F.expr(f"({check.fails}) AS failed"),
            F.expr(f"{check.detail} AS detail"),
        )
        for check in checks
    )
    return metrics.select(
        "client", F.lit(dataset).alias("dataset"), F.inline(F.array(*results))
    )


def transaction_checks(gifts: DataFrame, min_volume: int = 0) -> DataFrame:
    """Record the number of dated gifts and warn about missing ids.

    Small batches are normal in incremental loads, so the volume check fails only below an explicit `min_volume`.
    """
    id_columns = ("donor_id", "gift_id")
    metrics = gifts.groupBy("client").agg(
        F.count("gift_date").alias("dated"),
        *(F.count_if(is_missing(name)).alias(name) for name in id_columns),
    )
    volume_check = Check(
        "Transactions.parquet volume",
        ERROR,
        "dated",
        f"dated < {min_volume}",
        "dated || ' dated gifts'",
        "gift_date",
    )
    id_checks = (
        Check(
            "IDs Present",
            WARNING,
            name,
            f"{name} > 0",
            f"{name} || ' gifts without a {name}'",
            name,
        )
        for name in id_columns
    )
    return evaluate_checks(metrics, TRANSACTIONS, [volume_check, *id_checks])


def source_code_checks(source_codes: DataFrame) -> DataFrame:
    """Check that each client's source code table contains non-inferred codes and placeholders."""
    metrics = (
        source_codes.groupBy("client", "source_code")
        .agg(
            F.expr(
                f"bool_or(source NOT IN ('{SOURCE_INFERRED}', '{SOURCE_PLACEHOLDER}')) AS is_listed"
            ),
            F.expr(f"bool_or(source = '{SOURCE_PLACEHOLDER}') AS is_placeholder"),
        )
        .groupBy("client")
        .agg(
            F.expr("count_if(is_listed AND source_code != '') AS codes"),
            F.expr("count_if(is_placeholder) AS years"),
        )
    )
    checks = [
        Check(
            "Source Codes populated",
            ERROR,
            "codes + years",
            "codes + years = 0",
            "codes || ' planned codes'",
        ),
        Check(
            "Placeholders populated",
            ERROR,
            "years",
            "years = 0",
            "years || ' placeholder codes'",
        ),
    ]
    return evaluate_checks(metrics, SOURCE_CODE, checks)


def gift_code_checks(gifts: DataFrame, config: DataFrame) -> DataFrame:
    """Warn if a client has source code processing enabled but no gifts with a source code."""
    clients = config.filter("source_code_processing").select("client")
    metrics = with_client_totals(
        clients, gifts, codes=F.count_distinct(null_if_missing("source_code"))
    ).fillna(0)
    check = Check(
        "Source Codes Processed",
        WARNING,
        "codes",
        "codes = 0",
        "codes || ' source codes on gifts'",
    )
    return evaluate_checks(metrics, GIFT, [check])


def compare_amounts(
    staged: DataFrame, loaded: DataFrame, count_reversals: bool = False
) -> DataFrame:
    """Return each client's staged and loaded totals over the staged date range, rounded to whole currency units.

    Unless `count_reversals` is set, reversals count only toward the loaded total, lowering it relative to staged.
    """
    staged = staged.filter(
        f"gift_date IS NOT NULL AND gift_amount {'!=' if count_reversals else '>'} 0"
    )
    date_bounds = {"window_start": F.min("gift_date"), "window_end": F.max("gift_date")}
    in_range = with_client_totals(loaded, staged, **date_bounds).filter(
        "gift_date BETWEEN window_start AND window_end"
    )
    totals = staged.groupBy("client").agg(
        *(bound.alias(name) for name, bound in date_bounds.items()),
        F.sum("gift_amount").alias("staged_total"),
    )
    rounded = {
        name: F.bround(F.zeroifnull(name), 0).cast(MONEY_TOTAL)
        for name in ("staged_total", "loaded_total")
    }
    return with_client_totals(
        totals, in_range, loaded_total=F.sum("gift_amount")
    ).withColumns(rounded)


def amount_checks(totals: DataFrame) -> DataFrame:
    """Warn for the donor (FH) and campaign (CP) reports if the loaded total is less than the staged total."""
    detail = "concat('staged ', staged_total, ', loaded ', loaded_total)"
    checks = [
        Check(
            name,
            WARNING,
            "staged_total - loaded_total",
            "staged_total > loaded_total",
            detail,
            "gift_amount",
        )
        for name in (
            "Gift Amount compared to Staged for FH",
            "Gift Amount compared to CP",
        )
    ]
    return evaluate_checks(totals, GIFT, checks)


def field_checks(unavailable: DataFrame) -> DataFrame:
    """Warn about each report field (`column_name`) that a client requires but that can't be derived."""
    check = Check(
        "Report field available",
        WARNING,
        "1",
        "true",
        "column_name || ' cannot be made'",
    )
    return evaluate_checks(unavailable, DONOR_REPORT, [check])


def reconcile_donors(donors: DataFrame, gifts: DataFrame) -> DataFrame:
    """Return the `donor_rows` count and `has_gifts` flag for each donor in either table. Null ids group together."""
    combined = donors.selectExpr("client", "donor_id", "true AS is_donor").unionByName(
        gifts.selectExpr("client", "donor_id", "false AS is_donor")
    )
    return combined.groupBy("client", "donor_id").agg(
        F.expr("count_if(is_donor) AS donor_rows"),
        F.expr("bool_or(NOT is_donor) AS has_gifts"),
    )


def donor_findings(donors: DataFrame, gifts: DataFrame) -> DataFrame:
    """Return the `reconcile_donors` rows that violate a donor check."""
    return reconcile_donors(donors, gifts).filter(
        "donor_id IS NULL OR donor_rows != 1 OR NOT has_gifts"
    )


def donor_checks(reconciled: DataFrame) -> DataFrame:
    """Check for null ids, duplicate ids and mismatched donor counts between tables. The input may omit valid donors."""
    metrics = reconciled.groupBy("client").agg(
        F.expr("zeroifnull(sum(if(donor_id IS NULL, donor_rows, 0))) AS unnamed"),
        F.expr("zeroifnull(sum(donor_rows)) - count_if(donor_rows > 0) AS repeats"),
        F.expr("count_if(donor_rows > 0) - count_if(has_gifts) AS surplus"),
    )
    checks = [
        Check(
            "Missing donor_ids",
            WARNING,
            "unnamed",
            "unnamed != 0",
            "unnamed || ' donor rows without an id'",
        ),
        Check(
            "Duplicated donor_ids",
            ERROR,
            "repeats",
            "repeats != 0",
            "repeats || ' rows in conflict with another'",
        ),
        Check(
            "Donor_id counts match Gift",
            ERROR,
            "surplus",
            "surplus != 0",
            "surplus || ' more than on gifts'",
        ),
    ]
    return evaluate_checks(metrics, DONOR, checks)


def summarize_checks(
    clients: DataFrame, results: DataFrame, datasets: Sequence[str]
) -> DataFrame:
    """Count each client's failed checks in `datasets` as `warnings` and `errors`. `passed` means no errors."""
    failed = results.filter(F.col("failed") & F.col("dataset").isin(*datasets))
    failure_counts = with_client_totals(
        clients.select("client"),
        failed,
        warnings=F.expr(f"count_if(check_level = '{WARNING}')"),
        errors=F.expr(f"count_if(check_level = '{ERROR}')"),
    )
    return failure_counts.fillna(0).withColumn("passed", F.expr("errors = 0"))


def summarize_source_code_checks(
    clients: DataFrame, results: DataFrame, config: DataFrame
) -> DataFrame:
    """Determine which clients' source codes can be published. Clients with `force_publish` pass despite errors."""
    summary = with_settings(
        summarize_checks(clients, results, [SOURCE_CODE]), config, "force_publish"
    )
    return summary.withColumn("passed", F.expr("passed OR force_publish IS TRUE")).drop(
        "force_publish"
    )


def summarize_reporting_checks(clients: DataFrame, results: DataFrame) -> DataFrame:
    """Determine which clients' gifts, donors and budget can be published."""
    return summarize_checks(clients, results, [GIFT, DONOR, SOURCE_CODE])
