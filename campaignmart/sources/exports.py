"""Normalize client exports with arbitrary headers to the raw table schemas.

Exports arrive as two DataFrames. *Files* have `file_id`, `client`, `table_name`, `headers` and `renames`; *lines* have
a unique `line_no`, a `file_id` and string `cells`. Headers are treated as data rather than schema, so a single query
plan handles any number of files with different layouts.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StructType,
    TimestampNTZType,
)

from campaignmart.functions.dates import parse_export_timestamp
from campaignmart.functions.headers import database_name_column, strip_header_spaces
from campaignmart.functions.numbers import export_amount, parse_export_count
from campaignmart.functions.text import is_missing
from campaignmart.operators.joins import salted_join
from campaignmart.operators.ordered import GroupSpec
from campaignmart.sources.raw import CUSTOM_COLUMNS, SCHEMAS

# Parsers for a cell's trimmed text, by target type. Unparseable values become null.
_PARSERS_BY_TYPE: Mapping[type, Callable[[Column, DataType], Column]] = {
    TimestampNTZType: lambda text, _: parse_export_timestamp(text),
    DecimalType: export_amount,
    LongType: lambda text, _: parse_export_count(text),
    BooleanType: lambda text, dtype: text.try_cast(dtype),
}


@dataclass(frozen=True)
class ExportSpec:
    """The target raw `table` and default column renames for export files with a given `table_name`."""

    table_name: str
    table: str
    key: str | None = None
    usual_renames: Mapping[str, str] = field(default_factory=dict)


GIFT_EXPORT = ExportSpec(
    "gift",
    "gift_bronze",
    "gift_bronze_sk",
    {"_update_ts": "update_ts", "dm_acquisition_list": "list_code"},
)
MAIL_PLAN_EXPORT = ExportSpec("sourcecode", "sourcecode_bronze", "sourcecode_bronze_sk")
BUDGET_EXPORT = ExportSpec(
    "budget",
    "budget_bronze",
    usual_renames={"budg_client_camp_code": "budg_client_campcode"},
)
EXPORT_SPECS = {
    spec.table: spec for spec in (GIFT_EXPORT, MAIL_PLAN_EXPORT, BUDGET_EXPORT)
}


def to_files_and_lines(
    export: DataFrame,
    spec: ExportSpec,
    client: str,
    first_line: int,
    renames: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Convert a client's export into one file row with id `first_line` and lines numbered from `first_line`."""
    rename_pairs = [
        list(pair) for pair in {**spec.usual_renames, **(renames or {})}.items()
    ]
    files = export.sparkSession.range(
        first_line, first_line + 1, numPartitions=1
    ).select(
        F.col("id").alias("file_id"),
        F.lit(client).alias("client"),
        F.lit([header.strip() for header in export.columns]).alias("headers"),
        F.transform(
            F.lit(rename_pairs).cast("array<array<string>>"),
            lambda pair: F.struct(pair[0].alias("old_name"), pair[1].alias("new_name")),
        ).alias("renames"),
    )
    positional_names = [f"_{index}" for index in range(len(export.columns))]
    lines = export.toDF(*positional_names).select(
        F.lit(first_line).cast("long").alias("file_id"),
        F.array(*(F.col(name).cast("string") for name in positional_names)).alias(
            "cells"
        ),
        F.monotonically_increasing_id().alias("place"),
    )
    return files, GroupSpec(["file_id"]).number(
        lines, ["place"], "line_no", start=first_line
    ).drop("place")


def resolve_column_names(spec: ExportSpec) -> Column:
    """Return the target column name for each of a file's headers, or null if the column is dropped.

    Headers are normalized to database names. In gift files, a client-prefixed column loses its prefix and overrides the
    unprefixed column. Renames then apply in order; if the target already exists, it is kept and the source is dropped.
    """
    table_name = F.lit(spec.table_name)
    names = F.transform(
        "headers",
        lambda header: database_name_column(strip_header_spaces(header, table_name)),
    )
    if spec is GIFT_EXPORT:
        names = F.transform(F.array(names), _strip_client_prefix)[0]

    def apply_rename(current_names: Column, rename: Column) -> Column:
        target = F.when(
            ~F.array_contains(F.array_compact(current_names), rename.new_name),
            rename.new_name,
        )
        changes_name = rename.old_name != rename.new_name
        return F.transform(
            current_names,
            lambda name: F.when(
                changes_name & (name == rename.old_name), target
            ).otherwise(name),
        )

    return F.coalesce(
        F.aggregate("renames", names.cast("array<string>"), apply_rename), names
    )


def _strip_client_prefix(names: Column) -> Column:
    prefix = F.concat(F.lower("client"), F.lit("_"))

    def strip_prefix(name: Column) -> Column:
        is_overridden = F.array_contains(F.array_compact(names), F.concat(prefix, name))
        return F.when(
            F.startswith(name, prefix), F.substr(name, F.length(prefix) + 1)
        ).when(~is_overridden, name)

    return F.transform(names, strip_prefix)


def parse_lines(lines: DataFrame, files: DataFrame, spec: ExportSpec) -> DataFrame:
    """Parse each line into the raw table's typed non-key columns, plus a string map of the client's custom columns.

    Duplicate columns are coalesced from left to right. `unreadable` lists the columns whose non-blank text failed to
    parse. Lines with no matching file have a null `client`.
    """
    schema = StructType.fromDDL(SCHEMAS[spec.table])
    dtypes = {
        column.name: column.dataType
        for column in schema
        if column.name not in (spec.key, "client")
    }

    def find_indices(name: Column) -> Column:
        return F.array_compact(
            F.transform(
                "names", lambda candidate, index: F.when(candidate == name, index)
            )
        )

    custom_names = F.array_except(F.array_compact("names"), F.lit(list(dtypes)))
    layouts = files.withColumn("names", resolve_column_names(spec)).select(
        "file_id",
        "client",
        F.struct(*(find_indices(F.lit(name)).alias(name) for name in dtypes)).alias(
            "places"
        ),
        F.map_from_arrays(custom_names, F.transform(custom_names, find_indices)).alias(
            "own_places"
        ),
    )
    # Treat a gift id of 'nan' as null so that a duplicate gift_id column can supply the value.
    text_cols = {
        name: _coalesce_cells(
            F.col("places")[name], "nan" if name == "gift_id" else None
        )
        for name in dtypes
    }
    text_cols[CUSTOM_COLUMNS] = F.transform_values(
        "own_places", lambda _, indices: _coalesce_cells(indices)
    )
    parsed_cols = {
        name: parser(F.trim(name), dtype)
        for name, dtype in dtypes.items()
        if (parser := _PARSERS_BY_TYPE.get(type(dtype)))
    }
    non_blank_flags = F.struct(
        *((F.trim(name) != "").alias(name) for name in parsed_cols)
    )
    parse_failures = (
        F.when(F.col("filled")[name] & F.isnull(name), name) for name in parsed_cols
    )
    return (
        salted_join(
            lines.select("line_no", "file_id", "cells"), layouts, ["file_id"], "line_no"
        )
        .withColumns(text_cols)
        .withColumns({**parsed_cols, "filled": non_blank_flags})
        .withColumn("unreadable", F.array_compact(F.array(*parse_failures)))
        .drop("places", "own_places", "filled")
    )


def _coalesce_cells(indices: Column, null_value: str | None = None) -> Column:
    def get_cell(index: Column) -> Column:
        return (
            F.nullif(F.get("cells", index), F.lit(null_value))
            if null_value
            else F.get("cells", index)
        )

    first_non_null = F.get(F.array_compact(F.transform(indices, get_cell)), 0)
    return F.when(F.size(indices) > 1, first_non_null).otherwise(
        get_cell(F.get(indices, 0))
    )


def with_gift_keys(gifts: DataFrame, existing_gifts: DataFrame) -> DataFrame:
    """Add a surrogate key to parsed lines: the record's key in `existing_gifts`, or else one of its line numbers.

    Lines with the same client and gift id are versions of one record. Lines without an id share a record only if they
    are identical and in the same file.
    """
    content_hash = F.sha2(F.to_json(F.struct("file_id", "cells")), 256)
    hashed_gifts = gifts.withColumn(
        "content", F.when(is_missing("gift_id"), content_hash)
    )
    record_key = ["gift_id", "content", "client"]
    existing_keys = existing_gifts.filter(~is_missing("gift_id")).select(
        "client", "gift_id", GIFT_EXPORT.key
    )
    new_key = F.when(F.isnull("content"), F.min("line_no")).otherwise(F.max("line_no"))
    key_lookup = (
        hashed_gifts.select(*record_key, "line_no")
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*record_key)
        .agg(
            F.coalesce(F.max(GIFT_EXPORT.key), new_key).alias(GIFT_EXPORT.key),
            F.count("line_no").alias("lines"),
        )
        .filter("lines > 0")
    )
    return salted_join(
        hashed_gifts, key_lookup.drop("lines"), record_key, "line_no", "inner"
    ).drop("content")
