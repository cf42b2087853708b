"""Tests for DataFrame column names, types and declared schemas."""

from datetime import date, datetime

from pyspark.sql.types import StructType

from campaignmart.operators import columns
from tests.support import get_executed_plan, create_df, rows


def export(spark, headers, *data):
    return create_df(
        spark, ", ".join(f"c{i} string" for i in range(len(headers))), data
    ).toDF(*headers)


def test_unknown_and_missing_types_default_to_string_with_warning(caplog):
    schema = columns.parse_declared_schema(
        '{"a": "TIMESTAMP_LTZ", "b": "Money", "c": null, "d": "DecimalType"}'
    )
    assert (
        schema.simpleString() == "struct<a:timestamp,b:string,c:string,d:decimal(18,2)>"
    )
    assert len(caplog.records) == 2


def test_conform_to_schema_returns_null_for_invalid_casts_and_missing_columns(spark):
    source_df = create_df(
        spark,
        "Count string, flag boolean, day date, extra int",
        [("x", True, date(2024, 1, 2), 1)],
    )
    target_schema = StructType.fromDDL(
        "day timestamp_ntz, count int, flag date, `odd.name` double"
    )
    conformed_df = columns.conform_to_schema(source_df, target_schema)
    assert conformed_df.schema.simpleString() == target_schema.simpleString()
    assert rows(conformed_df) == [(datetime(2024, 1, 2), None, None, None)]


def test_join_with_empty_frame_is_optimized_away(spark):
    empty_df = columns.empty_frame(spark, StructType.fromDDL("id bigint"))
    assert "Join" not in get_executed_plan(empty_df.join(spark.range(5), "id", "left"))


def test_compare_schemas_ignores_column_order(spark):
    old_schema = StructType.fromDDL("a int, b int, c int")
    new_schema = StructType.fromDDL("d int, c string, a int")
    assert columns.compare_schemas(old_schema, new_schema) == columns.SchemaDifference(
        ["d"], ["b"], {"c": ("int", "string")}
    )
    assert not columns.compare_schemas(old_schema, StructType(old_schema.fields[::-1]))


def test_duplicate_columns_coalesce_left_to_right(spark):
    df = export(
        spark,
        ["GiftID", "A.b`", "Gift_ID", "GiftID"],
        (None, "x", "2", "3"),
        ("1", "y", "2", None),
    )
    normalized_df = columns.normalize_headers(df)
    assert normalized_df.columns == ["gift_id", "a_b"]
    assert rows(normalized_df) == [("1", "y"), ("2", "x")]


def test_duplicate_columns_with_different_types_coalesce_as_string(spark):
    df = create_df(spark, "DonorID int, Donor_ID string", [(None, "A-1"), (5, "x")])
    assert rows(columns.normalize_headers(df)) == [("5",), ("A-1",)]


def test_prefixed_column_overrides_unprefixed_column_even_when_null(spark):
    stripped_df = columns.strip_prefix(
        export(spark, ["region", "ACORN_region", "acorns"], ("old", None, "3")),
        "acorn_",
    )
    assert (stripped_df.columns, rows(stripped_df)) == (
        ["region", "acorns"],
        [(None, "3")],
    )


def test_renames_are_applied_simultaneously(spark):
    renamed_df = columns.rename_columns(
        export(spark, ["A", "b"], ("1", "2")), {"a": "b", "b": "c", "absent": "d"}
    )
    assert (renamed_df.columns, rows(renamed_df)) == (["b", "c"], [("1", "2")])


def test_existing_boolean_column_takes_precedence_over_rename_and_is_cast_to_digit(
    spark,
):
    df = create_df(
        spark, "sustainer string, is_recurring boolean", [("Y", None), ("N", True)]
    )
    assert rows(columns.rename_columns(df, {"sustainer": "is_recurring"})) == [
        ("0",),
        ("1",),
    ]
