"""Tests for column expressions on hand-picked values. The malformed codes and dates are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campaignmart.functions import codes, dates, numbers, text
from campaignmart.functions.headers import normalize_column_name, database_name_column
from tests.support import create_df, rows

HEADERS = {
    "Budg_FYQtr": "budg_fy_qtr",
    "a - b": "a__b",
    "Gift#": "giftnmb",
    "_SourceCode": "_source_code",
    "Gift Amount ($)": "gift_amount",
    "HTMLReceiptURL": "html_receipt_url",
    "Drop·Zone": "drop_zone",
    "GRÖẞE": "größe",
    "back\\slash": "back_slash",
    "Two\rLines_\n": "two\r_lines_\n",
    "?!": "",
}

TEXT_CASES = {
    text.drop_point_zero: {
        "7.0": "7",
        "7.00": "7.00",
        "7.0.0": "7.0",
        "7.0\n": "7.0\n",
        "710": "710",
        None: None,
    },
    text.drop_zero_fraction: {
        "7.000": "7",
        "7.": "7.",
        "7.01": "7.01",
        "7.0\n": "7.0\n",
    },
    text.null_if_missing: {"nan": None, "None": None, "": None, "NaN": "NaN", " ": " "},
    text.match_key: {None: "", "  a b ": "a b", "\ta": "\ta"},
    numbers.sheet_number: {
        "-12.505": -12.505,
        "+7": 7.0,
        "1,250": None,
        "1e3": None,
        "5.": None,
        "1" * 16: None,
    },
    numbers.sheet_count: {
        "2021.0": 2021,
        "-0.9": 0,
        "999999999999999.99": 999999999999999,
        "１": None,
        "3\n": None,
    },
    dates.sheet_date: {
        " 2024-02-29 10:00": date(2024, 2, 29),
        "12/31/2023 09:30 AM": date(2023, 12, 31),
        "2023-02-29": None,
        "2023-2-9": None,
        "2023": None,
        "0000-01-01": None,
        "": None,
    },
    codes.padded_code: {
        "": "X" * 14,
        "nnanan": "nanXXXXXXXXXXX",
        "DMFinance": "DMFiceXXXXXXXX",
        "a" * 15: "a" * 15,
    },
    codes.report_channel: {
        "DM1E": "Renewal",
        "DMA": "ACQ",
        "CRD": "Corporate",
        "SO1R": "Leadership",
        "DM1R ": None,
    },
    database_name_column: HEADERS,
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    df = create_df(spark, "value string", [(value,) for value in cases])
    assert dict(rows(df.select("value", function("value")))) == cases


def test_normalize_column_name_matches_spark_expression():
    assert {header: normalize_column_name(header) for header in HEADERS} == HEADERS


def test_padded_code_with_trailing_only_preserves_embedded_nan(spark):
    df = create_df(spark, "code string", [("DMFinance",), ("DM0001Anannan",)])
    padded_df = df.select(codes.padded_code("code", trailing_only=True))
    assert rows(padded_df) == [("DM0001AXXXXXXX",), ("DMFinanceXXXXX",)]


def test_mask_precedes_segment_only_for_acquisition_campaigns(spark):
    cases = [
        ("DM0001APKG1A01", "DM0001A", "DM0001APKG1___A01"),
        ("DM0001RPKG1A01", "DM0001R", "DM0001RPKG1A01___"),
        ("SHORT", "DM0001A", "SHORT___"),
        ("A" * 200, "A", "A" * 11 + "___" + "A" * 189),
        ("DM0001APKG1A01", None, "DM0001APKG1A01___"),
        (None, "DM0001A", None),
    ]
    df = create_df(spark, "code string, campaign string, expected string", cases)
    assert rows(
        df.withColumn("expected", codes.masked_code("code", "campaign"))
    ) == rows(df)


def test_planned_campaign_label_falls_back_to_source_code(spark):
    mail_plan_df = create_df(
        spark,
        "client string, source_code string, campaign_code string, campaign_name string, fy bigint",
        [
            ("acorn", "S1", None, None, 2024),
            ("acorn", "S2", None, "Gala", None),
            ("acorn", "S3", "C", "", 2024),
        ],
    )
    labels_df = mail_plan_df.select(codes.planned_campaign_label())
    assert rows(labels_df) == [
        ("ACORN--Gala",),
        ("ACORN-C-MD_FY2024",),
        ("ACORN-S1-MD_FY2024",),
    ]


def test_fiscal_calendar(spark):
    cases = [
        (date(2023, 6, 30), 7, 2023, 12),
        (date(2023, 7, 1), 7, 2024, 1),
        (date(2023, 12, 31), 1, 2023, 12),
        (date(2023, 12, 31), 13, 2023, 12),
        (date(2023, 3, 1), 0, 2023, 3),
        (date(2023, 3, 1), None, 2023, 3),
        (None, 7, None, None),
    ]
    df = create_df(spark, "day date, first_month int, year int, month int", cases)
    actual_df = df.withColumns(
        {"year": dates.fiscal_year("day"), "month": dates.fiscal_month("day")}
    )
    assert rows(actual_df) == rows(df)


def test_timestamps_in_session_timezone_dst_gap_are_not_shifted(spark):
    dst_gap_ts = dates.timestamp_literal(datetime(2018, 11, 4, 0, 30, 1, 999999))
    result = spark.range(1).select(
        dates.truncate_to_seconds(dst_gap_ts),
        dates.month_start(dates.month_number(dst_gap_ts)),
    )
    assert rows(result) == [(datetime(2018, 11, 4, 0, 30, 1), date(2018, 11, 1))]


def test_gift_level_handles_unsorted_duplicate_and_null_bounds(spark):
    cases = [
        ("25", [100, None, 25, 10, 25], 25),
        ("9.99", [10], None),
        ("50", None, None),
        ("-1", [-5, 0], -5),
    ]
    df = create_df(
        spark,
        "amount decimal(18,2), bounds array<int>, level int",
        [(Decimal(amount), *rest) for amount, *rest in cases],
    )
    assert rows(df.withColumn("level", numbers.gift_level("amount", "bounds"))) == rows(
        df
    )


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert rows(spark.range(2).select(numbers.safe_divide(F.lit(1), "id"))) == [
        (None,),
        (1.0,),
    ]
