"""Helpers for building small test tables and comparing results."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from campaignmart.sources.raw import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "array<struct<old_name:string,new_name:string>>": pa.list_(
        pa.struct({"old_name": "string", "new_name": "string"})
    ),
}


def to_arrow_schema(ddl: str) -> pa.Schema:
    fields = (field.split() for field in " ".join(ddl.split()).split(", "))
    return pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in fields])


def create_df(
    spark: SparkSession, ddl: str, data: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = to_arrow_schema(ddl)
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in data
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def parse_ts(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def gift(
    key: int,
    donor: str | None,
    date: str | None,
    amount,
    stamp: str | None,
    **overrides,
) -> dict:
    """Build a raw gift row. By default, the client is 'acorn' and the gift ID is derived from `key`."""
    return {
        "gift_bronze_sk": key,
        "client": "acorn",
        "gift_id": f"G{key}",
        "donor_id": donor,
        "gift_date": parse_ts(date),
        "gift_amount": None if amount is None else Decimal(amount),
        "update_ts": parse_ts(stamp),
        **overrides,
    }


def deletion(key: int, stamp: str | None) -> dict:
    return {
        "effective_pk": key,
        "table_name": "gift_bronze",
        "delete_ts": parse_ts(stamp),
    }


def make_client_config(client: str, **overrides) -> dict:
    default_flags = dict.fromkeys(
        ("source_code_processing", "repair_codes", "force_publish"), False
    )
    return {
        "client": client,
        "first_month": 1,
        "load_mode": "incremental",
        **default_flags,
        **overrides,
    }


def append_raw_files(raw_dir: Path | str, **tables: Iterable[Mapping]) -> None:
    """Append the given rows to each named raw table as a new Parquet file."""
    for name, records in tables.items():
        table_dir = Path(raw_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            list(records), to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(raw_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables and return their directory. Tables that are not provided are written empty."""
    append_raw_files(raw_dir, **{**dict.fromkeys(SCHEMAS, ()), **tables})
    return str(raw_dir)


def run_sql(statement: str, raw_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in `raw_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(raw_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the result as sorted tuples, nulls first. For a DataFrame, select only `columns` if given."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    records = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats approximately."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert actual.num_rows == expected.num_rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
