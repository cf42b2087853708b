"""Boundary tests for each report, using small inputs and hand-calculated expected values."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from campaignmart.catalog import all_jobs
from tests.support import parse_ts, gift, rows, make_client_config, write_tables

START = datetime(2021, 1, 1)
CAMPAIGN, CODE = "DM0001A", "DM0001APKG1A01"


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job: str, gifts: list[dict], *columns: str, **tables) -> list[tuple]:
        return rows(
            all_jobs()[job](spark, write_tables(tmp_path, gift_bronze=gifts, **tables)),
            *columns,
        )

    return run_report


@pytest.fixture
def on():
    """Return a factory for gifts dated a given number of days after START, with sequential keys starting at 1."""
    keys = count(1)
    return lambda day, donor, amount, **overrides: gift(
        next(keys), donor, str(START + timedelta(day)), amount, None, **overrides
    )


def drop(key: int = 1, **overrides) -> dict:
    mailing = {
        "source_code": CODE,
        "campaign_code": CAMPAIGN,
        "package_code": "PKG1",
        "mail_date": "2021-01-01",
    }
    costs = {"quantity": 100, "package_cpp": Decimal("0.4"), "list_cpp": Decimal("0.1")}
    return {
        "sourcecode_bronze_sk": key,
        "client": "acorn",
        **mailing,
        **costs,
        **overrides,
    }


def test_double_entries_are_detected_within_three_calendar_days(report, on):
    gifts = [
        on(0, "a", 10),
        on(3.9, "a", 10),
        on(7, "a", 10),
        on(7, "a", 11),
        on(7, "b", 10),
        on(7, "b", 10),
    ]
    actual = report(
        "suspected_double_entries", gifts, "gift_bronze_sk", "previous_sk", "days_apart"
    )
    assert actual == [(2, 1, 3), (6, 5, 0)]


def test_reversal_matches_latest_gift_of_same_amount_on_or_before_its_date(report, on):
    gifts = [
        on(0, "a", 10),
        on(5.9, "a", 10),
        on(6, "a", 10),
        on(5, "a", -10),
        on(9, "a", -11),
    ]
    actual = report(
        "reversal_matching", gifts, "gift_bronze_sk", "original_sk", "days_after"
    )
    assert actual == [(4, 2, 0), (5, None, None)]


def test_matchback_uses_90_day_lookback_and_breaks_ties_by_highest_key(report, on):
    gifts = [
        on(0, "a", 1, source_code="X"),
        on(0, "a", 1, source_code="Y"),
        *(on(day, "a", 1) for day in (-1, 90, 91)),
    ]
    actual = report(
        "uncoded_gift_matchback",
        gifts,
        "gift_bronze_sk",
        "matched_source_code",
        "days_since",
    )
    assert actual == [(3, None, None), (4, "Y", 90), (5, None, None)]


def test_second_gift_conversion_includes_days_90_and_365(report, on):
    gifts = [on(day, str(gap), 5) for gap in (90, 91, 365, 366) for day in (0, gap)] + [
        on(0, "once", 5)
    ]
    columns = ("donors", "converted", "within_90", "within_365", "median_days")
    assert report("second_gift_conversion", gifts, *columns) == [(5, 4, 1, 3, 228.0)]


def test_acquisition_list_value_includes_days_365_and_730(report, on):
    gifts = [
        on(0, "a", 1, list_code="41.0"),
        on(365, "a", 2),
        on(366, "a", 4),
        on(730, "a", 8),
        on(731, "a", 16),
    ]
    columns = (
        "list_code",
        "first_revenue",
        "repeat_donors",
        "revenue_365",
        "revenue_730",
    )
    assert report("acquisition_list_value", gifts, *columns) == [("41", 1, 1, 3, 15)]


def test_month_closes_after_tenth_day_of_next_month(report):
    on_time_ts = "2021-02-10 23:59:59.999999"
    late_ts = "2021-02-11"
    versions = [(1, 10, on_time_ts), (1, 15, late_ts), (2, 1, late_ts)]
    gifts = [
        gift(key, "a", "2021-01-31", amount, timestamp)
        for key, amount, timestamp in versions
    ]
    columns = ("closed_gifts", "closed_total", "current_gifts", "restated")
    assert report("late_change_restatement", gifts, *columns) == [(1, 10, 2, 6)]


def test_change_history_skips_unchanged_versions(report):
    versions = ((5, None), (5, "2021-02-01"), (6, "2021-03-01"))
    gifts = [
        gift(1, "a", "2021-01-01", amount, timestamp) for amount, timestamp in versions
    ]
    history = report(
        "gift_change_history", gifts, "version_no", "valid_from", "valid_to"
    )
    assert history == [
        (1, None, parse_ts("2021-03-01")),
        (2, parse_ts("2021-03-01"), None),
    ]


def test_delivery_lag_uses_first_timestamped_version(report):
    versions = [
        (1, None),
        (1, "2021-01-02"),
        (1, "2021-06-01"),
        (2, "2021-01-05"),
        (3, None),
    ]
    gifts = [gift(key, "a", "2021-01-01", 5, timestamp) for key, timestamp in versions]
    assert report(
        "delivery_lag_profile", gifts, "records", "median_days", "p95_days", "revised"
    ) == [(2, 2.5, 4, 1)]


def test_campaign_performance_nets_reversals_and_sums_all_mail_drops(report, on):
    gifts = [
        on(1, donor, amount, source_code=CODE)
        for donor, amount in (("a", 100), ("a", -20), ("b", 120))
    ]
    columns = (
        "quantity",
        "cost",
        "donors",
        "revenue",
        "net_revenue",
        "response_rate",
        "cost_per_dollar",
    )
    actual = report(
        "campaign_performance", gifts, *columns, sourcecode_bronze=[drop(1), drop(2)]
    )
    assert actual == [(200, 100, 2, 200, 100, 0.015, 0.5)]


def test_first_package_is_control_when_quantities_tie(report, on):
    gifts = [
        on(1, str(donor), 5, source_code=CODE if donor < 10 else "B")
        for donor in range(40)
    ]
    plan = [drop(1), drop(2, source_code="B", package_code="PKG2")]
    actual = report(
        "package_test_results",
        gifts,
        "package_code",
        "control_package",
        "z_score",
        sourcecode_bronze=plan,
    )
    assert actual == [
        ("PKG1", "PKG1", None),
        ("PKG2", "PKG1", pytest.approx(0.2 / (0.2 * 0.8 * 0.02) ** 0.5)),
    ]


@pytest.mark.parametrize(
    ("job", "shown", "expected"),
    [
        (
            "response_curve_actual",
            ("week_number", "cumulative_share"),
            [(1, 0.1), (2, 0.5), (4, 0.8), (5, 1.0)],
        ),
        (
            "campaign_projection",
            ("early_revenue", "final_revenue", "projected_revenue"),
            [(80, 100, 160.0)],
        ),
        ("campaign_payback", ("cost", "revenue", "payback_days"), [(50, 100, 7)]),
    ],
)
def test_campaign_revenue_by_days_since_mailing(report, on, job, shown, expected):
    daily_amounts = ((-1, 999), (6, 10), (7, 40), (27, 30), (28, 20))
    gifts = [
        on(day, "a", amount, campaign_code=CAMPAIGN) for day, amount in daily_amounts
    ]
    campaign = {"client": "acorn", "campaign_code": CAMPAIGN}
    curve = [
        {**campaign, "week_number": week, "expected_share": share}
        for week, share in ((3, 0.5), (4, 1.2), (5, 0.9))
    ]
    assert (
        report(
            job, gifts, *shown, sourcecode_bronze=[drop()], response_curve_bronze=curve
        )
        == expected
    )


def test_budget_sums_only_original_lines_with_numeric_values(report, on):
    lines = [("Original", " 80.0 "), ("Original", "$9"), ("Reforecast", "500")]
    campaign = {"client": "acorn", "budg_campaign_code": "A"}
    budget = [
        {**campaign, "budg_type": budget_type, "budg_revenue": revenue}
        for budget_type, revenue in lines
    ]
    gifts = [on(0, "a", 100, campaign_code="A "), on(0, "a", 7, campaign_code="B")]
    columns = ("campaign_code", "budget_lines", "variance", "attainment")
    actual = report("budget_vs_actual", gifts, *columns, budget_bronze=budget)
    assert actual == [("A", 2, 20, 1.25), ("B", 0, None, None)]


def test_source_codes_are_classified_by_mail_plan_match_type(report, on):
    codes = [CODE, f"{CODE}.0", "DM0001APKG1", "OTHER", None]
    gifts = [on(0, "a", 2**i, source_code=code) for i, code in enumerate(codes)]
    actual = report(
        "code_repair_coverage", gifts, "revenue", "coverage", sourcecode_bronze=[drop()]
    )
    assert actual == [
        (1, "exact"),
        (2, "repaired"),
        (4, "catch_all"),
        (8, "unlisted"),
        (16, "uncoded"),
    ]


def test_suggests_most_frequent_code_at_hamming_distance_one(report, on):
    gifts = [on(0, "a", 1, source_code=code) for code in ("AB2", "AB9", "AB", "A99")]
    plan = [drop(1, source_code="AB1"), drop(2, source_code="AB2")]
    columns = ("source_code", "candidates", "suggested_code")
    actual = report("code_typo_suggestions", gifts, *columns, sourcecode_bronze=plan)
    assert actual == [("AB9", 2, "AB2")]


@pytest.mark.parametrize(
    ("job", "shown", "expected"),
    [
        (
            "file_health_lifecycle",
            ("fy", "status", "donors", "revenue", "prior_revenue"),
            [
                (2021, "new", 2, 20, 0),
                (2022, "lapsed", 1, 0, 10),
                (2022, "retained", 1, 25, 10),
                (2023, "lapsed", 1, 0, 25),
                (2023, "reactivated", 1, 5, 0),
            ],
        ),
        (
            "cohort_retention_value",
            ("years_since", "retention", "value_per_donor"),
            [(0, 1, 10), (1, 0.5, 22.5), (2, 0.5, 25)],
        ),
        (
            "gift_level_migration",
            ("fy", "prior_level", "gift_level", "upgraded", "revenue_change"),
            [(2022, 10, 25, 1, 15)],
        ),
        (
            "top_donors",
            ("fy", "donor_rank", "donor_id"),
            [(2021, 1, "a"), (2021, 2, "b"), (2022, 1, "a"), (2023, 1, "b")],
        ),
    ],
)
def test_fiscal_year_starts_on_july_first(report, on, job, shown, expected):
    june_30, july_1 = 180, 181
    gifts = [
        on(june_30, "b", 10),
        on(june_30, "a", 10),
        on(july_1, "a", 25),
        on(july_1 + 365, "b", 5),
    ]
    actual = report(
        job,
        gifts,
        *shown,
        client_config=[
            make_client_config("acorn", first_month=7, level_bounds=[10, 25])
        ],
    )
    assert actual == expected


def test_year_to_date_counts_distinct_donors(report, on):
    gifts = [on(0, "a", 1), on(31, "a", 2), on(59, "b", 4), on(365 + 31, "a", 8)]
    months = report(
        "fiscal_ytd_compare",
        gifts,
        "fy",
        "fiscal_month",
        "ytd_revenue",
        "ytd_donors",
        "prior_ytd_revenue",
    )
    assert months[1:3] == [(2021, 2, 3, 1, None), (2021, 3, 7, 2, None)]
    assert months[12:14] == [(2022, 1, 0, 0, 1), (2022, 2, 8, 1, 3)]


def test_rollup_distinguishes_subtotals_from_nulls_and_counts_donors_per_client(
    report, on
):
    gifts = [on(0, "a", 1), on(0, "a", 2, state="QR"), on(0, "a", 4, client="birch")]
    totals = report(
        "revenue_rollup", gifts, "depth", "client", "state", "donors", "revenue"
    )
    assert totals[0] == (0, None, None, 2, 7)
    assert {
        (3, "acorn", None, 1, 3),
        (4, "acorn", None, 1, 1),
        (4, "acorn", "QR", 1, 2),
    } < set(totals)


def test_skipped_month_ends_streak(report, on):
    gifts = [
        on(day, donor, 5, is_recurring=True)
        for day, donor in ((30, "a"), (31, "a"), (90, "a"), (120, "b"))
    ]
    actual = report(
        "recurring_giving_streaks", gifts, "start_month", "months", "active"
    )
    assert actual == [
        (date(2021, 1, 1), 2, False),
        (date(2021, 4, 1), 1, True),
        (date(2021, 5, 1), 1, True),
    ]


def test_donor_stays_active_for_twelve_months(report, on):
    gifts = [on(0, "a", 1), on(30, "a", 2), on(365, "b", 4)]
    months = report(
        "rolling_active_donors",
        gifts,
        "month_start",
        "active_12",
        "active_24",
        "multi_12",
        "revenue_12",
    )
    assert months[-2:] == [
        (date(2021, 12, 1), 1, 1, 1, 3),
        (date(2022, 1, 1), 1, 2, 0, 4),
    ]


def test_tied_donors_get_lower_rfm_score(report, on):
    gifts = [
        on(day, donor, amount)
        for day, (donor, amount) in enumerate(zip("abcde", (5, 5, 5, 6, 7)))
    ]
    actual = report("donor_rfm_segments", gifts, "donor_id", "segment")
    assert actual == list(zip("abcde", ("111", "211", "311", "414", "515")))


def test_tied_donors_are_distributed_across_percentile_bands(report, on):
    gifts = [on(0, donor, amount) for donor, amount in zip("abcd", (50, 20, 20, 10))]
    actual = report("donor_concentration", gifts, "percent_band", "cumulative_share")
    assert actual == [(25, 0.5), (50, 0.7), (75, 0.9), (100, 1.0)]


def test_major_gift_starts_at_10000_and_sorts_before_same_day_gifts(report, on):
    gifts = [
        on(0, "a", "9999.99"),
        on(9, "a", 5),
        on(9, "a", 10_000),
        on(0, "b", "9999.99"),
    ]
    actual = report(
        "major_donor_pathway",
        gifts,
        "donor_id",
        "days_to_major",
        "gifts_before",
        "total_before",
    )
    assert actual == [("a", 9, 1, Decimal("9999.99"))]


def test_donors_are_linked_transitively_through_reassigned_gifts(report):
    versions = [
        (1, "c", None),
        (1, "b", "2021-02-01"),
        (2, "b.0", None),
        (2, "a", "2021-02-01"),
        (3, "alone", None),
    ]
    gifts = [
        gift(key, donor, "2021-01-01", 5, timestamp)
        for key, donor, timestamp in versions
    ]
    actual = report("linked_donor_groups", gifts, "donor_id", "group_id", "group_size")
    assert actual == [(donor, "a", 3) for donor in "abc"]


def test_null_donor_type_conflicts_with_non_null_type(report, on):
    gifts = [
        on(0, "a", 1, donor_type="Company"),
        on(0, "a", 1),
        on(0, "b", 1, donor_type="nan"),
        on(0, "b", 1),
    ]
    actual = report(
        "donor_type_conflicts", gifts, "donor_id", "donor_type", "is_latest"
    )
    assert actual == [("a", None, True), ("a", "Company", False)]


def test_mail_plan_conflict_is_resolved_by_lowest_key(report):
    plan = [
        drop(2, campaign_name="Autumn"),
        drop(1, campaign_name="Spring"),
        drop(3, campaign_name="Autumn"),
    ]
    actual = report(
        "mail_plan_conflicts",
        [],
        "column_name",
        "drops",
        "variants",
        "used_value",
        sourcecode_bronze=plan,
    )
    assert actual == [("campaign_name", 3, 2, "Spring")]
