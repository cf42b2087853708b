"""Raw (bronze) tables for all clients, and the configuration tables used by the loads."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignmart.errors import MissingTableError
from campaignmart.operators.columns import empty_frame, quote_identifier
from campaignmart.sources.files import HadoopPath

log = logging.getLogger(__name__)

SCHEMAS = {
    "gift_bronze": """
        gift_bronze_sk bigint, client string, gift_id string, gift_id_alt string, donor_id string,
        gift_date timestamp_ntz, gift_amount decimal(18,2), source_code string, campaign_code string,
        campaign_name string, package_id string, list_code string, gift_type string, gift_channel string,
        is_recurring boolean, donor_type string, state string, zip_code string, gift_note string,
        data_processed_at timestamp_ntz, update_ts timestamp_ntz""",
    "sourcecode_bronze": """
        sourcecode_bronze_sk bigint, client string, source_code string, source_code_alt string,
        campaign_code string, campaign_code_alt string, package_code string, rfm_code string,
        campaign_name string, package_name string, campaign_group string, list_code string, quantity bigint,
        package_cpp decimal(10,4), list_cpp decimal(10,4), mail_date string, data_processed_at timestamp_ntz""",
    "budget_bronze": """
        client string, budg_type string, budg_fy string, budg_fy_qtr string, budg_fy_month string,
        budg_campaign_code string, budg_campaign_name string, budg_campaign_group string, budg_channel string,
        budg_program string, budg_mail_date string, budg_quantity string, budg_gifts string,
        budg_revenue string, budg_cost string, budg_ye_gifts string, budg_ye_revenue string,
        budg_client_campcode string, data_processed_at timestamp_ntz""",
    "response_curve_bronze": """
        client string, campaign_code string, curve_name string, week_number int, expected_share double,
        data_processed_at timestamp_ntz""",
    "delete_lookup": "effective_pk bigint, table_name string, delete_ts timestamp_ntz",
    "client_config": """
        client string, first_month int, load_mode string, source_code_processing boolean, repair_codes boolean,
        force_publish boolean, file_health_columns array<string>, level_bounds array<int>""",
    "gift_rules": """
        rule_id bigint, client string, rule_kind string, column_name string, match_value string,
        source_code string""",
    "load_watermarks": """
        client string, entity string, load_stage string, watermark_ts timestamp_ntz, delete_ts timestamp_ntz""",
    "export_headers": """
        client string, table_name string, export_no int, column_no int, raw_header string, type_name string""",
    "qa_log": """
        client string, run_ts timestamp_ntz, dataset string, check_name string, check_level string,
        failed boolean, detail string""",
    "state_regions": "state string, region_name string",
    "export_files": """
        file_id bigint, client string, table_name string, headers array<string>,
        renames array<struct<old_name:string,new_name:string>>""",
    "gift_export": "line_no bigint, file_id bigint, cells array<string>",
    "plan_export": "line_no bigint, file_id bigint, cells array<string>",
}

# Map column that stores the client-specific columns of imported rows as strings.
CUSTOM_COLUMNS = "own_columns"


class RawTables:
    """A directory containing one Parquet file or directory per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = HadoopPath(spark, data_dir)

    def has(self, table: str) -> bool:
        return (self._folder / f"{table}.parquet").exists()

    def require(self, *tables: str) -> None:
        """Raise `MissingTableError` if any of the tables is missing."""
        if missing := [table for table in tables if not self.has(table)]:
            raise MissingTableError(
                f"Absent from {self._folder}: {', '.join(missing)}."
            )

    def path(self, table: str) -> str:
        """Return the path of a required table."""
        self.require(table)
        return str(self._folder / f"{table}.parquet")

    def size(self, *tables: str) -> int:
        """Return the total size in bytes of the given tables, all of which must exist."""
        return sum(HadoopPath(self.spark, self.path(table)).size() for table in tables)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Declared columns missing from the files are null."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def read_whole(
        self,
        table: str,
        requested_columns: Iterable[str] = (),
        reserved_columns: Iterable[str] = (),
    ) -> DataFrame:
        """Like `read`, but include undeclared columns from the merged file schema, except `reserved_columns`.

        `requested_columns` are also looked up in the custom columns map of imported rows.
        """
        schema = StructType.fromDDL(SCHEMAS[table])
        excluded_names = {*schema.names, *reserved_columns}
        merged_schema = (
            self.spark.read.option("mergeSchema", True).parquet(self.path(table)).schema
        )
        extra_fields = [
            field for field in merged_schema if field.name.lower() not in excluded_names
        ]
        df = self.spark.read.schema(StructType([*schema, *extra_fields])).parquet(
            self.path(table)
        )
        df = df.toDF(*(name.lower() for name in df.columns))
        if CUSTOM_COLUMNS not in df.columns:
            return df
        top_level_cols = {
            name: F.col(quote_identifier(name)).cast("string") for name in df.columns
        }
        custom_cols = {
            name: F.col(CUSTOM_COLUMNS)[name]
            for name in requested_columns
            if name not in excluded_names
        }
        return df.withColumns(
            {
                name: F.coalesce(top_level_cols.get(name, value), value)
                for name, value in custom_cols.items()
            }
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, which must be a directory or not exist yet."""
        df.write.mode("append").parquet(str(self._folder / f"{table}.parquet"))

    def read_optional(self, table: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table is missing."""
        return (
            self.read(table)
            if self.has(table)
            else empty_frame(self.spark, StructType.fromDDL(SCHEMAS[table]))
        )

    def gifts(self) -> DataFrame:
        """Return all delivered versions of every gift record."""
        return self.read("gift_bronze")

    def gifts_are_stamped(self) -> bool:
        """Return whether raw gifts have an `update_ts` column. Warn if not, as every read is then a full scan."""
        has_update_ts = (
            "update_ts" in self.spark.read.parquet(self.path("gift_bronze")).columns
        )
        if not has_update_ts:
            log.warning(
                "The raw gifts have no update_ts column; watermarks are ignored and all rows are read."
            )
        return has_update_ts

    def mail_plan(self) -> DataFrame:
        """Return the mail plan, with one row per mail drop of a source code."""
        return self.read("sourcecode_bronze")

    def budget(self) -> DataFrame:
        """Return the budget lines, with values as unparsed strings."""
        return self.read("budget_bronze")

    def response_curves(self) -> DataFrame | None:
        """Return the planned response curves with an inferred schema, or None if this optional table is missing."""
        table = "response_curve_bronze"
        return self.spark.read.parquet(self.path(table)) if self.has(table) else None

    def delete_log(self) -> DataFrame:
        """Return source deletes for all tables, or an empty DataFrame if there is no log."""
        return self.read_optional("delete_lookup")

    def config(self) -> DataFrame:
        """Return one configuration row per client."""
        return self.read("client_config")

    def rules(self) -> DataFrame:
        """Return each client's suppression and white-mail rules."""
        return self.read("gift_rules")

    def watermarks(self) -> DataFrame:
        """Return the watermarks from each client's last load."""
        return self.read("load_watermarks")

    def export_headers(self) -> DataFrame:
        """Return the header rows of each client's last two exports."""
        return self.read("export_headers")

    def intake_checks(self) -> DataFrame:
        """Return the data quality check results recorded by previous runs."""
        return self.read("qa_log")
