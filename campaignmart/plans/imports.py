"""Import client exports into the raw tables and propagate their custom columns to the reporting tables."""

from dataclasses import replace
from functools import partial
from importlib.resources import files as package_files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from campaignmart.operators.columns import conform_to_schema, empty_frame
from campaignmart.operators.exports import FULL
from campaignmart.operators.gifts import DONOR_KEY, GIFT_KEY
from campaignmart.operators.joins import salted_join
from campaignmart.operators.mail_plan import (
    PLAN_FISCAL_COLUMNS,
    PLAN_KEY,
    with_mailing_details,
)
from campaignmart.plans.loads import run_load, with_latest_verdict
from campaignmart.plans.run import PipelineRun
from campaignmart.plans.source_codes import describe_plan
from campaignmart.session import run_concurrently, small_tasks
from campaignmart.sources.exports import (
    GIFT_EXPORT,
    MAIL_PLAN_EXPORT,
    ExportSpec,
    parse_lines,
    with_gift_keys,
)
from campaignmart.sources.raw import CUSTOM_COLUMNS, SCHEMAS, RawTables
from campaignmart.sources.scratch import materialize, create_temp_dir, temporary_data
from campaignmart.sources.warehouse import TableSchemas

# Values of the `reason` column in the rejected lines table.
REASON_NO_FILE = "no_file"
REASON_UNREADABLE_CELLS = "unreadable_cells"
REASON_NO_MAIL_DATE = "no_mail_date"

_IMPORT_COLUMNS = (
    f"line_no bigint, unreadable array<string>, {CUSTOM_COLUMNS} map<string,string>"
)
_SETTINGS_TABLES = ("client_config", "gift_rules", "state_regions")


def import_lines(
    run: PipelineRun, spec: ExportSpec, files: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append new export lines to the run's raw table and return all rows imported so far.

    Lines with no matching file are excluded. Both those and lines with unparseable cells are recorded in the warehouse
    with their original text, and unparseable cells are counted per client and column. The raw table is written last,
    so an interrupted import is safe to rerun.
    """
    warehouse = run.warehouse
    schema = StructType.fromDDL(f"{SCHEMAS[spec.table]}, {_IMPORT_COLUMNS}")

    def read_raw_table() -> DataFrame:
        if not run.raw.has(spec.table):
            return empty_frame(run.spark, schema)
        return run.spark.read.schema(schema).parquet(run.raw.path(spec.table))

    with temporary_data(run.spark):
        parsed = materialize(
            parse_lines(
                lines.join(read_raw_table().select("line_no"), "line_no", "left_anti"),
                files,
                spec,
            )
        )
        reason = F.when(F.isnull("client"), REASON_NO_FILE).when(
            F.size("unreadable") > 0, REASON_UNREADABLE_CELLS
        )
        write_rejected_lines(
            run, spec, parsed.withColumn("reason", reason).filter("reason IS NOT NULL")
        )
        cells = warehouse.rejected_lines.read().filter(
            F.col("table_name") == spec.table
        )
        cells = cells.select(
            "client", "table_name", F.explode("unreadable").alias("column_name")
        )
        counts = cells.groupBy(*cells.columns).agg(F.count("*").alias("cells"))
        warehouse.unreadable_cells.replace(counts, table_name=[spec.table])

        new_rows = parsed.filter("client IS NOT NULL")
        if spec is GIFT_EXPORT:
            new_rows = with_gift_keys(new_rows, read_raw_table())
        elif spec.key:
            new_rows = new_rows.withColumn(spec.key, F.col("line_no"))
        run.raw.append(spec.table, conform_to_schema(new_rows, schema))
    return read_raw_table().filter("line_no IS NOT NULL")


def write_rejected_lines(run: PipelineRun, spec: ExportSpec, lines: DataFrame) -> None:
    """Upsert `lines`, which must have a `reason` column, into the rejected lines table for review."""
    run.warehouse.rejected_lines.merge(
        run.stamped(lines.withColumn("table_name", F.lit(spec.table)))
    )


def load_custom_column_schemas() -> TableSchemas:
    """The usual tables plus the fund of gifts and donors and the printer of mailings, from `own_columns.json`."""
    return TableSchemas.from_json(
        (package_files(__package__) / "own_columns.json").read_text(encoding="utf-8")
    )


def _with_temp_raw_tables(run: PipelineRun) -> PipelineRun:
    return replace(
        run, raw=RawTables(run.spark, str(create_temp_dir(run.spark, "raw")))
    )


def export_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Normalize gift exports, which have client-specific headers, string dates and no row keys, to the raw schema."""
    run = PipelineRun.scratch(spark, data_dir, warehouse_dir)
    gifts = import_lines(
        _with_temp_raw_tables(run),
        GIFT_EXPORT,
        run.raw.read("export_files"),
        run.raw.read("gift_export"),
    )
    critical_columns = F.lit(["gift_date", "update_ts", "gift_amount"])
    return gifts.select(
        *(
            "line_no",
            "client",
            GIFT_KEY,
            "gift_id",
            "donor_id",
            "gift_date",
            "gift_amount",
        ),
        *(
            "source_code",
            "campaign_code",
            "campaign_name",
            "package_id",
            "list_code",
            "gift_type",
            "gift_channel",
        ),
        *(
            "donor_type",
            "state",
            "zip_code",
            "gift_note",
            F.col(CUSTOM_COLUMNS)["fund"].alias("fund"),
            "update_ts",
        ),
        F.size(F.array_intersect("unreadable", critical_columns)).alias(
            "unreadable_cells"
        ),
    )


def plan_export_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load client mail-plan exports into the source-code table, preserving the fiscal periods set in the plan."""
    run = PipelineRun.scratch(
        spark, data_dir, warehouse_dir, load_custom_column_schemas()
    )
    import_run = _with_temp_raw_tables(run)
    lines = run.raw.read("plan_export")
    imported = import_lines(
        import_run, MAIL_PLAN_EXPORT, run.raw.read("export_files"), lines
    )
    with temporary_data(spark):
        plan = describe_plan(run, import_run.raw_plan())
        empty_gifts = import_run.raw.read_optional(GIFT_EXPORT.table)
        source_codes = run.store(
            run.warehouse.source_code,
            with_mailing_details(plan, empty_gifts, run.run_time),
        )
    source_codes = source_codes.withColumnRenamed(PLAN_KEY, "line_no")
    dropped = imported.select("line_no", "client").join(
        source_codes.select("line_no"), "line_no", "left_anti"
    )
    write_rejected_lines(
        run,
        MAIL_PLAN_EXPORT,
        lines.join(dropped, "line_no").withColumn("reason", F.lit(REASON_NO_MAIL_DATE)),
    )
    output_columns = (
        "source_code",
        "campaign_code",
        "package_code",
        "printer",
        "quantity",
        "mail_date",
        "fy",
    )
    return source_codes.select(
        "line_no", "client", *output_columns, *PLAN_FISCAL_COLUMNS
    )


def client_columns_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Propagate custom columns and report fields from client exports to the published gift and donor tables."""
    source_run = PipelineRun.scratch(
        spark, data_dir, warehouse_dir, load_custom_column_schemas()
    )
    run = _with_temp_raw_tables(source_run)
    files = source_run.raw.read("export_files")
    with small_tasks(spark, source_run.raw.size("gift_export", "plan_export")):
        run_concurrently(
            spark,
            lambda: import_lines(
                run, GIFT_EXPORT, files, source_run.raw.read("gift_export")
            ),
            lambda: import_lines(
                run, MAIL_PLAN_EXPORT, files, source_run.raw.read("plan_export")
            ),
            lambda: run.raw.append(
                "budget_bronze", run.raw.read_optional("budget_bronze")
            ),
            *(
                partial(run.raw.append, name, source_run.raw.read(name))
                for name in _SETTINGS_TABLES
            ),
        )
    run_load(run, FULL).require_some_loaded()
    donors = (
        run.warehouse.donor.read()
        .select(*DONOR_KEY, "join_fund", "join_gift_type")
        .distinct()
    )
    gifts = with_latest_verdict(
        salted_join(run.warehouse.gift.read(), donors, DONOR_KEY, GIFT_KEY), run
    )
    extra_columns = ("fund", "region", "join_fund", "join_gift_type", "published")
    return gifts.select(
        "client", "gift_id", "donor_id", "gift_date", "gift_amount", *extra_columns
    )
