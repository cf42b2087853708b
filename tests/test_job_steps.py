"""Tests for the warehouse tables that individual jobs write as a side effect."""

import pytest

from campaignmart.catalog import all_jobs
from campaignmart.sources.raw import RawTables
from campaignmart.sources.scratch import get_checkpoint_dir
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.gift_table import streamed_gifts
from tests.support import (
    parse_ts,
    deletion,
    append_raw_files,
    gift,
    rows,
    make_client_config,
    write_tables,
)

MARK, LATER = "2024-03-01", "2024-04-01"
DETAILS = {
    "state": "QR",
    "gift_channel": "Web",
    "campaign_code": "DM0001A",
    "donor_type": "Household",
}
GIFTS = [
    gift(1, "7", "2023-01-01", "10", MARK, **DETAILS),
    gift(2, "7", "2023-02-01", "20", LATER, **DETAILS | {"donor_type": "Company"}),
    gift(3, None, "2023-01-15", "4", MARK, gift_type="Test"),
    gift(4, "8", "2023-01-20", "40", MARK, **DETAILS),
]
CHECKS = ("dataset", "check_name", "measure")
DONOR_CHECKS = (
    "Donor_id counts match Gift",
    "Duplicated donor_ids",
    "Missing donor_ids",
)
AMOUNT_MISMATCH_FAILURES = [
    ("Gift", "Gift Amount compared to CP", 4),
    ("Gift", "Gift Amount compared to Staged for FH", 4),
]


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    watermark = {
        "client": "acorn",
        "entity": "gift",
        "watermark_ts": parse_ts(MARK),
        "delete_ts": parse_ts(MARK),
    }
    rule = {
        "rule_id": 1,
        "client": "acorn",
        "rule_kind": "suppress",
        "column_name": "gift_type",
        "match_value": "Test",
    }
    data_dir = write_tables(
        tmp_path_factory.mktemp("raw"),
        client_config=[
            make_client_config(
                "acorn",
                file_health_columns=["Region", "Age"],
                source_code_processing=True,
            )
        ],
        state_regions=[{"state": "QR", "region_name": "Coast"}],
        gift_rules=[rule],
        delete_lookup=[deletion(4, LATER)],
        load_watermarks=[
            {**watermark, "load_stage": stage} for stage in ("dbo_gift", "curated_gift")
        ],
    )
    for row in GIFTS:
        append_raw_files(data_dir, gift_bronze=[row])
    return data_dir


@pytest.fixture
def after(spark, raw_dir, tmp_path):
    def run_job(job: str) -> Warehouse:
        all_jobs()[job](spark, raw_dir, str(tmp_path))
        return Warehouse(spark, str(tmp_path))

    return run_job


def marks(warehouse: Warehouse, stage: str) -> list[tuple]:
    return rows(
        warehouse.watermarks.read().filter(f"load_stage = '{stage}'"),
        "watermark_ts",
        "delete_ts",
    )


def get_failed_checks(warehouse: Warehouse) -> list[tuple]:
    return rows(warehouse.check_results.read().filter("failed"), *CHECKS)


@pytest.mark.parametrize(
    ("job", "table_in", "stage"),
    [
        ("stream_gift_merge", streamed_gifts, None),
    ],
)
def test_source_rows_are_stored_with_all_columns(
    spark, raw_dir, after, job, table_in, stage
):
    warehouse = after(job)
    source_df = RawTables(spark, raw_dir).gifts().filter("donor_id = '7'")
    assert rows(
        table_in(warehouse).read().filter("donor_id = '7'"), *source_df.columns
    ) == rows(source_df)
    assert not stage or marks(warehouse, stage) == [(parse_ts(LATER), parse_ts(MARK))]


def test_rejected_row_is_stored_with_rejection_reason(after):
    rejected_df = after("gift_reject_audit").rejected_gifts.read()
    assert rows(rejected_df, "gift_id", "gift_type", "outcome") == [
        ("G3", "Test", "suppressed")
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("qa_transactions", [("Transactions", "IDs Present", 1)]),
        ("qa_source_codes", [("Gift", "Source Codes Processed", 0)]),
        ("qa_gift_amounts", AMOUNT_MISMATCH_FAILURES),
        ("qa_donors", [("Donor", name, 1) for name in DONOR_CHECKS]),
    ],
)
def test_checks_are_recorded(after, job, expected):
    assert get_failed_checks(after(job)) == expected
