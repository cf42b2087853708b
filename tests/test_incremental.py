"""Unit tests for batch merges, change publishing and control table updates."""

from decimal import Decimal

import pytest

from campaignmart.operators import checks
from campaignmart.operators.source_codes import (
    get_giving_periods,
    build_placeholder_codes,
)
from campaignmart.plans.run import PipelineRun
from campaignmart.sources.table import Table
from tests.support import parse_ts, deletion, create_df, gift, rows, write_tables

MARK, LATER = "2024-03-01", "2024-04-01"
GIFTS = [
    gift(1, "moves", "2023-01-01", "10", MARK),
    gift(1, "stays", "2023-01-01", "10", LATER),
    gift(2, "stays", "2023-01-02", "99", None),
    gift(2, "stays", "2023-01-02", "20", MARK),
    gift(3, "voided", "2023-01-03", "30", None),
    gift(3, "voided", "2023-01-03", "0", MARK),
    gift(4, "deleted", "2023-01-04", "40", None),
    gift(5, "spared", "2023-01-05", "50", MARK),
]
DONORS = [("spared", Decimal(50)), ("stays", Decimal(30))]


@pytest.fixture
def run(spark, tmp_path):
    watermark = {
        "client": "acorn",
        "load_stage": "dbo_gift",
        "watermark_ts": parse_ts(MARK),
        "delete_ts": parse_ts(MARK),
    }
    deletes = [deletion(4, LATER), deletion(5, MARK)]
    data_dir = write_tables(
        tmp_path, gift_bronze=GIFTS, delete_lookup=deletes, load_watermarks=[watermark]
    )
    return PipelineRun.scratch(spark, data_dir)


def donors(run):
    return rows(run.warehouse.donor.read(), "donor_id", "gift_total")


def test_advancing_watermarks_is_monotonic_and_scoped_to_one_stage(spark, run):
    run.seed_marks(
        create_df(
            spark, "client string, watermark_ts timestamp_ntz", [("a", parse_ts(LATER))]
        ),
        "dbo_gift",
        "other",
    )
    consumed = [("a", parse_ts(MARK), parse_ts(MARK))]
    run.advance_marks(
        create_df(
            spark,
            "client string, watermark_ts timestamp_ntz, delete_ts timestamp_ntz",
            consumed,
        ),
        "dbo_gift",
    )
    assert rows(run.marks("dbo_gift")) == [("a", parse_ts(LATER), parse_ts(MARK))]
    assert rows(run.marks("other")) == [("a", parse_ts(LATER), None)]


def test_record_checks_overwrites_only_matching_client_and_dataset(spark, run):
    schema = "client string, dataset string, check_name string"
    run.record_checks(
        create_df(
            spark,
            schema,
            [("a", "Gift", "old"), ("a", "Donor", "old"), ("b", "Gift", "old")],
        )
    )
    run.record_checks(create_df(spark, schema, [("a", "Gift", "new")]))
    stored = rows(run.warehouse.check_results.read(), "client", "dataset", "check_name")
    assert stored == [("a", "Donor", "old"), ("a", "Gift", "new"), ("b", "Gift", "old")]


def test_reversals_fail_amount_check_unless_counted_on_both_sides(spark):
    schema = "client string, gift_date timestamp_ntz, gift_amount decimal(18,2)"
    gifts_df = create_df(
        spark,
        schema,
        [("a", parse_ts(MARK), Decimal("12.50")), ("a", parse_ts(MARK), Decimal("-3"))],
    )
    total_columns = ("staged_total", "loaded_total")
    assert rows(checks.compare_amounts(gifts_df, gifts_df), *total_columns) == [
        (12, 10)
    ]
    assert rows(
        checks.compare_amounts(gifts_df, gifts_df, count_reversals=True), *total_columns
    ) == [(10, 10)]


def test_extra_placeholder_covers_new_fiscal_year(spark):
    gifts_df = create_df(
        spark,
        "client string, gift_date timestamp_ntz",
        [("acorn", parse_ts("2023-08-01"))],
    )
    config_df = create_df(spark, "client string, first_month int", [("acorn", 7)])
    placeholders_df = build_placeholder_codes(
        get_giving_periods(config_df, gifts_df, parse_ts(LATER)),
        config_df,
        extra_years=1,
    )
    assert rows(placeholders_df, "source_code_key", "fy") == [
        (0, 2022),
        (1, 2023),
        (2, 2024),
        (3, None),
    ]
