"""Tests for the streaming jobs with out-of-order data and mid-batch failures."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from campaignmart.sources.raw import RawTables
from campaignmart.sources.table import Table
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming import gift_table, intake
from campaignmart.streaming.service import start_streams
from tests.support import parse_ts, deletion, append_raw_files, gift, rows, write_tables

OLD, NEW = "2024-03-01", "2024-04-01"
SUNDAY, MONDAY = "2024-01-07", "2024-01-08"
REDELIVERED_GIFT = gift(4, "kept", MONDAY, "4", None, source_code="UNPLANNED")
DELIVERIES = [
    {
        "gift_bronze": [
            gift(1, "voided", MONDAY, "0", NEW),
            gift(3, "left", SUNDAY, "300", OLD),
            REDELIVERED_GIFT,
        ],
        "delete_lookup": [deletion(2, None)],
    },
    {
        "gift_bronze": [
            gift(1, "voided", MONDAY, "1", OLD),
            gift(2, "deleted", MONDAY, "2", NEW, source_code="PLANNED"),
            gift(3, "kept", MONDAY, "3", NEW, source_code="UNPLANNED"),
            REDELIVERED_GIFT,
            REDELIVERED_GIFT,
        ]
    },
]


@pytest.mark.parametrize(
    "failing", [(), ("weekly_returns", "delivery_counts", "unlisted_codes")]
)
def test_streams_handle_out_of_order_data_duplicates_and_retries(
    spark, tmp_path, monkeypatch, failing
):
    """The second batch fails immediately after writing each table in `failing`, if any, and is then retried."""
    source_codes = [
        {"sourcecode_bronze_sk": 1, "client": "acorn", "source_code_alt": "PLANNED"}
    ]
    raw = RawTables(spark, write_tables(tmp_path, sourcecode_bronze=source_codes))
    warehouse = Warehouse.scratch(spark)
    original_merge = Table.merge

    def merge_then_fail(self, changes):
        original_merge(self, changes)
        if str(self.path).endswith(failing):
            raise ConnectionError("stopped for the test")

    for batch_index, batch in enumerate(DELIVERIES):
        append_raw_files(tmp_path, **batch)
        if batch_index and failing:
            with monkeypatch.context() as patch:
                patch.setattr(Table, "merge", merge_then_fail)
                for query in start_streams(raw, warehouse):
                    with pytest.raises(
                        StreamingQueryException, match="stopped for the test"
                    ):
                        query.awaitTermination()
        for query in start_streams(raw, warehouse):
            query.awaitTermination()

    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert rows(
        gift_table.streamed_gifts(warehouse).read(), "gift_bronze_sk", "gift_amount"
    ) == [(3, 3), (4, 4)]
    donor_totals_df = gift_table.get_donor_totals_table(warehouse).read()
    assert rows(
        donor_totals_df, "donor_id", "gifts", "gift_total", "max_gift_amount"
    ) == [("kept", 2, 7, 4)]
    returns_df = gift_table.get_weekly_returns_table(warehouse).read()
    assert rows(returns_df, "campaign_code", "week_start", "gifts", "revenue") == [
        (None, date(2024, 1, 8), 2, 7)
    ]
    counts_df = intake.delivery_counts(warehouse).read()
    assert rows(counts_df, "load_day", "versions") == [
        (None, 1),
        (date(2024, 3, 1), 2),
        (date(2024, 4, 1), 3),
    ]
    codes_df = intake.unlisted_codes(warehouse).read()
    assert rows(codes_df, "source_code", "versions", "first_seen", "last_seen") == [
        ("UNPLANNED", 2, parse_ts(NEW), parse_ts(NEW))
    ]
