"""Operators for column names, types and declared schemas. None of them triggers a shuffle."""

import json
import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from campaignmart.functions.headers import normalize_column_name
from campaignmart.functions.numbers import parse_strict_integer

log = logging.getLogger(__name__)

# Type names supported in schema declarations.
KNOWN_TYPES = {
    "StringType": StringType(),
    "LongType": LongType(),
    "IntegerType": IntegerType(),
    "DoubleType": DoubleType(),
    "FloatType": FloatType(),
    "TimestampType": TimestampType(),
    "TimestampNTZType": TimestampNTZType(),
    "DateType": DateType(),
    "BooleanType": BooleanType(),
    "DecimalType": DecimalType(18, 2),
}
TYPE_ALIASES = {"TIMESTAMP_LTZ": "TimestampType"}
DEFAULT_TYPE = "StringType"


@dataclass(frozen=True)
class SchemaDifference:
    """Differences between an old and a new schema, ignoring column order. Falsy if there are none."""

    added: list[str]
    removed: list[str]
    retyped: dict[str, tuple[str, str]]

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def compare_schemas(old: StructType, new: StructType) -> SchemaDifference:
    """Return the added columns, removed columns and type changes between two schemas."""
    old_types = {field.name: field.dataType.simpleString() for field in old}
    new_types = {field.name: field.dataType.simpleString() for field in new}
    return SchemaDifference(
        added=[name for name in new_types if name not in old_types],
        removed=[name for name in old_types if name not in new_types],
        retyped={
            name: (dtype, new_types[name])
            for name, dtype in old_types.items()
            if new_types.get(name, dtype) != dtype
        },
    )


def parse_declared_schema(declaration: str | Mapping[str, str | None]) -> StructType:
    """Parse a column-to-type mapping, or its JSON string, into a schema. Missing or unknown types default to string."""
    types = json.loads(declaration) if isinstance(declaration, str) else declaration
    schema = StructType()
    for name, type_name in types.items():
        data_type = KNOWN_TYPES.get(TYPE_ALIASES.get(type_name, type_name))
        if data_type is None:
            log.warning(
                "Column %s is declared with type %r and is read as text.",
                name,
                type_name,
            )
        schema.add(name, data_type or KNOWN_TYPES[DEFAULT_TYPE])
    return schema


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema` exactly. Missing columns and values that can't be cast become null."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        field.name: _cast(
            F.col(quote_identifier(field.name)),
            source_types[field.name.lower()],
            field.dataType,
        )
        for field in schema
        if source_types.get(field.name.lower(), field.dataType).simpleString()
        != field.dataType.simpleString()
    }
    return (df.withColumns(casts) if casts else df).selectExpr(
        *(
            f"{quote_identifier(field.name) if field.name.lower() in source_types else _typed_null_sql(field.dataType)} AS {quote_identifier(field.name)}"
            for field in schema
        )
    )


def _cast(column: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        return parse_strict_integer(column, target_type)
    is_compatible = any(
        isinstance(source_type, family) and isinstance(target_type, family)
        for family in (
            (NumericType, BooleanType),
            (DateType, TimestampType, TimestampNTZType),
            type(target_type),
        )
    )
    return (column if is_compatible else column.cast("string")).try_cast(target_type)


def _typed_null_sql(data_type: DataType) -> str:
    return f"CAST(NULL AS {data_type.simpleString()})"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so that it can safely contain any character."""
    return "`" + name.replace("`", "``") + "`"


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(1).filter("false").drop("id"), schema)


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping any that don't exist."""
    return df.selectExpr(
        *(quote_identifier(name) for name in names if name in df.columns)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalize column names for the database. Columns whose names collide are coalesced from left to right."""
    temp_names = [f"_{index}" for index in range(len(df.columns))]
    columns_by_name: dict[str, dict[str, DataType]] = {}
    for temp_name, field in zip(temp_names, df.schema):
        columns_by_name.setdefault(normalize_column_name(field.name), {})[
            temp_name
        ] = field.dataType
    return df.toDF(*temp_names).select(
        *(
            _coalesce_duplicate_columns(types).alias(name)
            for name, types in columns_by_name.items()
        )
    )


def _coalesce_duplicate_columns(column_types: Mapping[str, DataType]) -> Column:
    """Coalesce duplicate columns. Mixed types are first cast to string, which is lossless and cannot fail."""
    if len(set(column_types.values())) == 1:
        return F.coalesce(*column_types)
    return F.coalesce(*(F.col(name).cast("string") for name in column_types))


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Strip a case-insensitive prefix from column names. On a collision, the prefixed column takes precedence."""
    renames = {
        name: name[len(prefix) :]
        for name in df.columns
        if name.lower().startswith(prefix.lower())
    }
    target_names = {name.lower() for name in renames.values()}
    selected = [
        name
        for name in df.columns
        if name in renames or name.lower() not in target_names
    ]
    return df.selectExpr(
        *(
            f"{quote_identifier(name)} AS {quote_identifier(renames.get(name, name))}"
            for name in selected
        )
    )


def rename_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Apply all renames at once, matching case-insensitively and skipping missing columns.

    If a target column already exists, it is kept and the source column is dropped. A boolean target column is
    converted to '1' or '0' to match the format of the source column.
    """
    existing = {name.lower() for name in df.columns}
    active_renames = {
        old.lower(): new for old, new in renames.items() if old.lower() in existing
    }
    collisions = {new.lower() for new in active_renames.values()} & (
        existing - active_renames.keys()
    )
    selected = []
    for field in df.schema:
        name, column = field.name.lower(), F.col(quote_identifier(field.name))
        if name in collisions and isinstance(field.dataType, BooleanType):
            column = F.when(column, "1").otherwise("0")
        if name not in active_renames or active_renames[name].lower() not in collisions:
            selected.append(column.alias(active_renames.get(name, field.name)))
    return df.select(*selected)


def standardize_columns(
    df: DataFrame, prefix: str, renames: Mapping[str, str]
) -> DataFrame:
    """Normalize an export's headers, coalesce duplicate columns, strip the client's prefix and apply the renames."""
    return rename_columns(strip_prefix(normalize_headers(df), prefix), renames)
