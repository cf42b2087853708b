"""Tests for importing client exports. All test data is synthetic, including the malformed cells."""

from datetime import datetime
from decimal import Decimal

import pytest

from campaignmart.plans.imports import import_lines, plan_export_load
from campaignmart.plans.run import PipelineRun
from campaignmart.sources.exports import (
    BUDGET_EXPORT,
    GIFT_EXPORT,
    MAIL_PLAN_EXPORT,
    to_files_and_lines,
)
from campaignmart.sources.warehouse import GIFT_SCHEMA, TableSchemas, Warehouse
from tests.support import create_df, rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return PipelineRun.scratch(spark, str(tmp_path))


def import_rows(run, export_type, headers, *values, first_line=100):
    export_df = create_df(
        run.spark, ", ".join(f"c{i} string" for i in range(len(headers))), values
    ).toDF(*headers)
    return import_lines(
        run,
        export_type,
        *to_files_and_lines(export_df, export_type, "acorn", first_line),
    )


def test_parses_timestamps_and_amounts_and_records_unparseable_cells(run):
    lines = [
        ("02/01/2024 14:30:00", "$1,250.00"),
        (" 1/5/2024", "-$40"),
        ("2024-01-02T03:04:05.25", " "),
        ("2024", "12,50"),
        ("soon", None),
    ]
    for _ in range(2):
        imported_df = import_rows(
            run, GIFT_EXPORT, ["_update_ts", "Gift Amount ($)"], *lines
        )
        assert rows(imported_df, "line_no", "update_ts", "gift_amount") == [
            (100, datetime(2024, 2, 1, 14, 30), Decimal(1250)),
            (101, datetime(2024, 1, 5), Decimal(-40)),
            (102, datetime(2024, 1, 2, 3, 4, 5, 250_000), None),
            (103, None, None),
            (104, None, None),
        ]
        rejected_df = run.warehouse.rejected_lines.read()
        assert rows(rejected_df, "line_no", "cells") == [
            (103, ["2024", "12,50"]),
            (104, ["soon", None]),
        ]
        error_counts = rows(
            run.warehouse.unreadable_cells.read(), "client", "column_name", "cells"
        )
        assert error_counts == [("acorn", "gift_amount", 1), ("acorn", "update_ts", 2)]


def test_maps_duplicate_prefixed_and_custom_columns_and_keeps_gift_keys_stable(run):
    headers = [
        "GiftID",
        "Gift_ID",
        " GiftDate ",
        "GiftType",
        "ACORN_GiftType",
        "DM_Acquisition_List",
        "Batch #",
    ]
    row_without_id = (None, None, "01/31/2024", "x", None, None, None)
    import_rows(
        run,
        GIFT_EXPORT,
        headers,
        ("nan", "7", "", "x", "Cash", "41", "B1"),
        row_without_id,
        row_without_id,
    )
    imported_df = import_rows(
        run, GIFT_EXPORT, ["Gift ID"], ("8",), ("7",), first_line=200
    )
    assert rows(
        imported_df,
        "line_no",
        "gift_bronze_sk",
        "gift_id",
        "gift_date",
        "gift_type",
        "list_code",
    ) == [
        (100, 100, "7", None, "Cash", "41"),
        (101, 102, None, datetime(2024, 1, 31), None, None),
        (102, 102, None, datetime(2024, 1, 31), None, None),
        (200, 200, "8", None, None, None),
        (201, 100, "7", None, None, None),
    ]
    assert rows(
        run.raw.read_whole("gift_bronze", ["batch_nmb"]).filter("line_no = 100"),
        "batch_nmb",
    ) == [("B1",)]


def test_plan_export_preserves_duplicate_mail_drops(run):
    df = import_rows(
        run,
        MAIL_PLAN_EXPORT,
        ["SourceCode", "Source Code", "Quantity"],
        *[(None, "S1", "1,250")] * 2,
    )
    assert rows(df, "sourcecode_bronze_sk", "source_code", "quantity") == [
        (100, "S1", 1250),
        (101, "S1", 1250),
    ]


def test_budget_export_preserves_string_values(run):
    imported_df = import_rows(
        run, BUDGET_EXPORT, [" Budg_FY ", "Budg_Client_CampCode"], ("2021.0", "own")
    )
    assert rows(imported_df, "budg_fy", "budg_client_campcode") == [("2021.0", "own")]


def test_plan_load_preserves_source_fiscal_year_and_records_rejected_lines(
    spark, tmp_path
):
    headers = ["SourceCode", "Mail Date", "FY_SC"]
    export_file = {
        "file_id": 1,
        "client": "acorn",
        "table_name": "sourcecode",
        "headers": headers,
    }
    lines = [(1, 1, ["A", "08/01/2023", " FY99 "]), (2, 1, ["B", "TBD"]), (3, 2, ["C"])]
    lines = [dict(zip(("line_no", "file_id", "cells"), line)) for line in lines]
    output_dir = str(tmp_path / "warehouse")
    plan_export_load(
        spark,
        write_tables(tmp_path / "raw", export_files=[export_file], plan_export=lines),
        output_dir,
    )
    warehouse = Warehouse(spark, output_dir)
    columns = (
        "sc_key_curated",
        "fy",
        "fy_sc",
        "fy_month_sc",
        "mail_date_original",
        "fy_mail_date_original",
    )
    stored_rows = rows(warehouse.source_code.read(), *columns)
    assert stored_rows == [
        ("ACORN_sc_A", 2023, "FY99", None, datetime(2023, 8, 1), 2023)
    ]
    rejected_rows = rows(warehouse.rejected_lines.read(), "line_no", "reason", "cells")
    assert rejected_rows == [(2, "no_mail_date", ["B", "TBD"]), (3, "no_file", ["C"])]


def test_json_config_extends_default_schemas(spark):
    config_json = '{"gift": {"pledge": "DecimalType", "state": "LongType"}, "join_columns": ["state"]}'
    schemas = TableSchemas.from_json(config_json)
    assert schemas.gift == f"{GIFT_SCHEMA}, `pledge` decimal(18,2)"
    assert schemas.join_columns == (*TableSchemas.join_columns, "state")
    with pytest.raises(ValueError, match="gifts"):
        TableSchemas.from_json('{"gifts": {}}')
