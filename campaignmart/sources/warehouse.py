"""Warehouse tables maintained by the loads, with their keys and declared schemas."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cache

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from campaignmart.operators.columns import parse_declared_schema, quote_identifier
from campaignmart.operators.donors import JOIN_COLUMNS
from campaignmart.sources.files import HadoopPath
from campaignmart.sources.raw import SCHEMAS
from campaignmart.sources.scratch import create_temp_dir
from campaignmart.sources.table import Table

# Audit columns: when a row was first ingested and last modified by a load. `update_ts` always comes from the source.
INGEST_TS_COLUMN = "ingest_ts"
MODIFY_TS_COLUMN = "modify_ts"
AUDIT_SCHEMA = f"{INGEST_TS_COLUMN} timestamp_ntz, {MODIFY_TS_COLUMN} timestamp_ntz"

GIFT_SCHEMA = f"""
    gift_bronze_sk bigint, client string, gift_id string, gift_id_bkup string, donor_id string,
    gift_date timestamp_ntz, gift_amount decimal(18,2), gift_month bigint, gift_cy bigint, gift_fy int,
    gift_type string, gift_channel string, is_recurring boolean, donor_type string, state string, zip_code string,
    source_code string, masked_code string, campaign_code string, campaign_name string, package_id string,
    list_code string, sc_key_curated string, match_method string, tracked_campaign boolean,
    donor_gift_number bigint, first_gift_date timestamp_ntz, donor_group string, gift_history string,
    gift_level int, join_level int, gift_amount_flag string, join_fy int, region string,
    data_processed_at timestamp_ntz, update_ts timestamp_ntz, {AUDIT_SCHEMA}"""

# Transaction columns in addition to the gift columns. Gifts get the mail plan columns by joining on `sc_key_curated`.
TRANSACTION_EXTRAS_SCHEMA = """
    gift_note string, package_code string, package_name string, rfm_code string, campaign_group string,
    report_channel string, mail_date timestamp_ntz, raw_quantity bigint, package_cpp decimal(10,4),
    list_cpp decimal(10,4)"""

DONOR_SCHEMA = f"""
    client string, donor_id string, donor_type string,
    first_gift_date timestamp_ntz, join_gift_amount decimal(18,2), join_source_code string,
    join_campaign_code string, join_gift_channel string, join_month bigint, join_cy bigint, join_fy bigint,
    last_gift_date date, last_gift_time timestamp_ntz, state_last_gift string, zip_code_last_gift string,
    gifts bigint, gift_total decimal(28,2), min_gift_amount decimal(18,2), max_gift_amount decimal(18,2),
    donor_average_gift double, min_major_gift_date date, max_major_gift_date date, major_gift_definition int,
    lifespan double, core_donor string, data_processed_at timestamp_ntz, {AUDIT_SCHEMA}"""

SOURCE_CODE_MISSING_SCHEMA = f"""
    client string, source string, source_code string, source_code_key bigint, campaign_code string,
    campaign_name string, campaign_group string, client_campaign string, mail_date timestamp_ntz, fy bigint,
    data_processed_at timestamp_ntz, {AUDIT_SCHEMA}"""

SOURCE_CODE_SCHEMA = f"""
    sc_key_curated string, {SOURCE_CODE_MISSING_SCHEMA}, masked_code string, package_code string, package_name string,
    rfm_code string, list_code string, report_channel string, quantity bigint, package_cpp decimal(10,4),
    list_cpp decimal(10,4), mail_date_original timestamp_ntz, fy_mail_date_original bigint,
    days_since_mail_date int, data_processed_at_og_sc timestamp_ntz, sourcecode_bronze_sk bigint,
    fy_sc string, fy_month_sc string, fy_quarter_sc string"""

BUDGET_LINES_SCHEMA = """
    client string, budg_type string, budg_fy bigint, budg_fy_qtr string, budg_fy_month bigint,
    budg_campaign_code string, budg_campaign_name string, budg_campaign_group string, budg_channel string,
    budg_program string, budg_mail_date timestamp_ntz, budg_quantity bigint, budg_gifts bigint,
    budg_revenue double, budg_cost double, budg_ye_gifts bigint, budg_ye_revenue double,
    budg_client_campcode string, data_processed_at timestamp_ntz"""

CHECK_RESULTS_SCHEMA = """
    client string, run_ts timestamp_ntz, dataset string, check_name string, column_name string,
    check_level string, measure bigint, failed boolean, detail string"""

RUN_LOG_SCHEMA = (
    "client string, run_ts timestamp_ntz, step string, succeeded boolean, detail string"
)
MAX_GIFT_DATES_SCHEMA = "client string, table_name string, max_gift_date timestamp_ntz"

CODE_COMBINATION_SCHEMA = "client string, source_code string, campaign_code string, campaign_name string, gift_fy int"
CODE_USAGE_SCHEMA = f"""
    {CODE_COMBINATION_SCHEMA}, first_date timestamp_ntz, gift_date timestamp_ntz,
    sc_key_curated string, match_method string, tracked_campaign boolean"""
DONOR_FINDINGS_SCHEMA = (
    "client string, donor_id string, donor_rows bigint, has_gifts boolean"
)
MOVED_GIFTS_SCHEMA = "gift_bronze_sk bigint, client string, new_client string"

REJECTED_LINES_SCHEMA = f"""
    table_name string, line_no bigint, reason string, file_id bigint, client string, cells array<string>,
    unreadable array<string>, {AUDIT_SCHEMA}"""
UNREADABLE_CELLS_SCHEMA = (
    "client string, table_name string, column_name string, cells bigint"
)


@dataclass(frozen=True)
class TableSchemas:
    """DDL schemas of the tables that clients can extend with custom columns. Undeclared columns are not stored.

    Donors inherit the `join_columns` of their first gift, as `join_<column>`.
    """

    gift: str = GIFT_SCHEMA
    transaction_extras: str = TRANSACTION_EXTRAS_SCHEMA
    donor: str = DONOR_SCHEMA
    source_code: str = SOURCE_CODE_SCHEMA
    join_columns: tuple[str, ...] = JOIN_COLUMNS

    @classmethod
    def from_json(cls, text: str) -> TableSchemas:
        """Extend the default schemas from JSON: `{"gift": {name: type}, "donor": ..., "source_code": ..., "join_columns": [...]}`.

        Type names are those supported by `parse_declared_schema`. A default column may be listed, but keeps its type.
        """
        config = json.loads(text)
        join_columns = tuple(
            dict.fromkeys([*JOIN_COLUMNS, *config.pop("join_columns", ())])
        )
        if unknown_tables := config.keys() - {"gift", "donor", "source_code"}:
            raise ValueError(
                f"These tables can't be declared: {', '.join(sorted(unknown_tables))}."
            )
        schemas = {
            table: _extend_ddl(getattr(cls, table), parse_declared_schema(column_types))
            for table, column_types in config.items()
        }
        return cls(**schemas, join_columns=join_columns)

    def added(self, table: str) -> list[str]:
        """Return the columns added to the default schema of the `gift`, `donor` or `source_code` table."""
        default_columns = column_names(getattr(TableSchemas, table))
        return [
            name
            for name in column_names(getattr(self, table))
            if name not in default_columns
        ]

    def fingerprint(self) -> str:
        """Return a schema fingerprint that changes whenever the gift or donor table needs to be rebuilt."""
        table_fields = (
            sorted(field.simpleString() for field in StructType.fromDDL(ddl))
            for ddl in (self.gift, self.donor)
        )
        return json.dumps([*table_fields, sorted(self.join_columns)])


@cache
def column_names(ddl: str) -> tuple[str, ...]:
    return tuple(StructType.fromDDL(ddl).names)


def _extend_ddl(ddl: str, extra_schema: StructType) -> str:
    new_fields = (
        field for field in extra_schema if field.name not in column_names(ddl)
    )
    return ", ".join(
        [
            ddl,
            *(
                f"{quote_identifier(field.name)} {field.dataType.simpleString()}"
                for field in new_fields
            ),
        ]
    )


class Warehouse:
    """Loaded, published and control tables under one root directory. Reports should read the published tables."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        declarations: TableSchemas | None = None,
    ):
        self.root = HadoopPath(spark, warehouse_dir)
        self.declarations = schemas = declarations or TableSchemas()
        loaded = self.root / "loaded"
        published = self.root / "published"
        control = self.root / "control"

        self.transactions = Table(
            loaded / "transactions",
            schema=f"{schemas.gift}, {schemas.transaction_extras}",
        )
        self.gift = Table(
            loaded / "gift", ["gift_bronze_sk"], schemas.gift, by_client=True
        )
        self.donor = Table(loaded / "donor", ["client", "donor_id"], schemas.donor)
        self.source_code = Table(loaded / "source_code", schema=schemas.source_code)
        self.source_code_missing = Table(
            loaded / "source_code_missing", schema=SOURCE_CODE_MISSING_SCHEMA
        )
        self.budget = Table(
            loaded / "budget", schema=f"{BUDGET_LINES_SCHEMA}, {AUDIT_SCHEMA}"
        )
        self.response_curve = Table(loaded / "response_curve")
        self.rejected_gifts = Table(loaded / "rejected_gifts")
        self.rejected_lines = Table(
            loaded / "rejected_lines",
            ["table_name", "line_no", "reason"],
            REJECTED_LINES_SCHEMA,
        )

        self.published_gift = Table(published / "gift", self.gift.key, by_client=True)
        self.published_donor = Table(
            published / "donor", self.donor.key, by_client=True
        )
        self.published_source_code = Table(published / "source_code")
        self.published_budget = Table(published / "budget")
        self.published_response_curve = Table(published / "response_curve")

        self.watermarks = Table(
            control / "watermarks", ["client", "load_stage"], SCHEMAS["load_watermarks"]
        )
        self.check_results = Table(
            control / "check_results", ["client", "dataset"], CHECK_RESULTS_SCHEMA
        )
        self.max_gift_dates = Table(
            control / "max_gift_dates", ["client", "table_name"], MAX_GIFT_DATES_SCHEMA
        )
        self.column_registry = Table(
            control / "column_registry", ["client"], "client string, column_name string"
        )
        self.stale_donors = Table(
            control / "stale_donors", schema="client string, donor_id string"
        )
        self.donor_findings = Table(
            control / "donor_findings", schema=DONOR_FINDINGS_SCHEMA
        )
        self.code_usage = Table(control / "code_usage", schema=CODE_USAGE_SCHEMA)
        self.stale_usage = Table(
            control / "stale_usage", schema=CODE_COMBINATION_SCHEMA
        )
        self.moved_gifts = Table(control / "moved_gifts", schema=MOVED_GIFTS_SCHEMA)
        self.layouts = Table(control / "layouts", schema="client string, layout string")
        self.unreadable_cells = Table(
            control / "unreadable_cells", schema=UNREADABLE_CELLS_SCHEMA
        )
        self.run_log = Table(control / "run_log", schema=RUN_LOG_SCHEMA)

    @classmethod
    def scratch(
        cls, spark: SparkSession, declarations: TableSchemas | None = None
    ) -> Warehouse:
        """Create an empty temporary warehouse in the shared checkpoint directory, removed at process exit."""
        return cls(spark, str(create_temp_dir(spark, "warehouse")), declarations)

    def table(self, name: str, *key: str, schema: str | None = None) -> Table:
        """Return an additional table under the `loaded` directory."""
        return Table(self.root / "loaded" / name, key, schema)
