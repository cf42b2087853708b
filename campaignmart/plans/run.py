"""Pipeline run context: the inputs, warehouse, logging and watermarks shared by all steps of a load."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.clients import Clients
from campaignmart.functions.dates import timestamp_literal, now
from campaignmart.hooks import Hooks
from campaignmart.operators.donors import MAJOR_GIFT
from campaignmart.operators.file_health import (
    ReportField,
    join_year_field,
    region_field,
)
from campaignmart.operators.mail_plan import PLAN_FISCAL_COLUMNS
from campaignmart.operators.watermarks import (
    advance_watermarks,
    to_watermark_rows,
    get_stage_watermarks,
)
from campaignmart.sources.raw import RawTables
from campaignmart.sources.table import Table
from campaignmart.sources.warehouse import (
    GIFT_SCHEMA,
    INGEST_TS_COLUMN,
    MODIFY_TS_COLUMN,
    TRANSACTION_EXTRAS_SCHEMA,
    TableSchemas,
    Warehouse,
    column_names,
)

log = logging.getLogger(__name__)

# Standalone jobs use a fixed run time so that their output is deterministic.
FIXED_RUN_TIME = datetime(2025, 4, 1)


@dataclass(frozen=True)
class LoadOptions:
    """Load options not covered by the client config table. The `skip_` fields list client names.

    With `keep_deleted`, deletes consumed by earlier loads also apply to reprocessed rows. `report_fields` are
    donor-report fields in addition to the built-in ones; their columns must be declared in the gift table's schema.
    """

    fold_repeated_ids: bool = True
    keep_deleted: bool = True
    report_fields: Sequence[ReportField] = ()
    min_gift_volume: int = 0
    major_gift: int = MAJOR_GIFT
    skip_campaign_columns: Sequence[str] = ()
    skip_transaction_checks: Sequence[str] = ()
    skip_gift_checks: Sequence[str] = ()


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run scoped to `clients`, or covering entire tables if `clients` is None.

    `run_time` is the fallback for missing timestamps. `stamp` is the wall-clock audit timestamp for written rows.
    `unread` holds the raw gifts newer than the watermarks of all clients, once they have been read.
    """

    raw: RawTables
    warehouse: Warehouse
    run_time: datetime = field(default_factory=now)
    hooks: Hooks = field(default_factory=Hooks)
    options: LoadOptions = LoadOptions()
    clients: Clients | None = None
    stamp: datetime = field(default_factory=now)
    unread: DataFrame | None = None

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        data_dir: str,
        warehouse_dir: str | None = None,
        schemas: TableSchemas | None = None,
    ) -> PipelineRun:
        """Create a reproducible run that reads `data_dir` and writes to `warehouse_dir` or a temporary warehouse."""
        warehouse = (
            Warehouse(spark, warehouse_dir, schemas)
            if warehouse_dir
            else Warehouse.scratch(spark, schemas)
        )
        return cls(RawTables(spark, data_dir), warehouse, FIXED_RUN_TIME)

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def only(self, clients: Iterable[str]) -> PipelineRun:
        """Return a copy of this run scoped to the given clients."""
        return replace(self, clients=Clients.of(clients))

    def without(self, clients: Iterable[str]) -> PipelineRun:
        """Return a copy of this run that excludes the given clients."""
        return self.only(self.clients - clients)

    def again(self) -> PipelineRun:
        """Create a follow-up run that sees only the state persisted by this one."""
        warehouse = Warehouse(
            self.spark, str(self.warehouse.root), self.warehouse.declarations
        )
        return replace(
            self,
            warehouse=warehouse,
            hooks=self.hooks.for_clients(self.clients),
            stamp=now(),
        )

    def own(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this run's clients."""
        return df if self.clients is None else self.clients.keep(df)

    def client_rows(self) -> DataFrame:
        """Return one row per client in this run, or per configured client if the run is unscoped."""
        return (
            self.config().select("client")
            if self.clients is None
            else self.clients.rows(self.spark)
        )

    def config(self) -> DataFrame:
        """Read the client config. If the table is missing, all clients use calendar years with all flags disabled."""
        return self.raw.read_optional("client_config")

    def raw_gifts(self) -> DataFrame:
        """Read the raw gifts for all clients, including custom columns."""
        derived_columns = column_names(f"{GIFT_SCHEMA}, {TRANSACTION_EXTRAS_SCHEMA}")
        return self.raw.read_whole(
            "gift_bronze", self.warehouse.declarations.added("gift"), derived_columns
        )

    def raw_plan(self) -> DataFrame:
        """Read the mail plan for this run's clients, including custom columns."""
        extra_columns = [
            *PLAN_FISCAL_COLUMNS,
            *self.warehouse.declarations.added("source_code"),
        ]
        return self.own(self.raw.read_whole("sourcecode_bronze", extra_columns))

    def report_fields(self) -> list[ReportField]:
        """Return the donor-report fields that this run can compute and store, beyond the standard ones."""
        fields = [join_year_field(self.config()), *self.options.report_fields]
        if self.raw.has("state_regions"):
            fields.insert(0, region_field(self.raw.read("state_regions")))
        return [field for field in fields if self.warehouse.gift.declares(field.column)]

    def processed_at(self) -> Column:
        """Return the row's processing timestamp, falling back to the run time."""
        return F.coalesce("data_processed_at", timestamp_literal(self.run_time))

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add audit timestamp columns, preserving any existing ingestion timestamp."""
        audit_ts = timestamp_literal(self.stamp)
        ingest_ts = (
            F.coalesce(INGEST_TS_COLUMN, audit_ts)
            if (INGEST_TS_COLUMN, "timestamp_ntz") in df.dtypes
            else audit_ts
        )
        return df.withColumns({INGEST_TS_COLUMN: ingest_ts, MODIFY_TS_COLUMN: audit_ts})

    def put(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table's rows for this run's clients, leaving other clients' rows unchanged."""
        if self.clients is None:
            table.overwrite(df)
        elif self.clients.names is not None:
            table.replace(df, client=self.clients.names)
        elif table.exists():
            other_client_rows = self.clients.drop(table.read_with_removed())
            table.overwrite(
                self.own(df).unionByName(other_client_rows, allowMissingColumns=True)
            )
        else:
            table.overwrite(self.own(df))

    def clear(self, table: Table, **filters: Sequence[str]) -> None:
        """Delete the table's rows for this run's clients, optionally limited to those matching `filters`."""
        if self.clients is None:
            table.delete(**filters)
        elif self.clients.names is not None:
            table.delete(**filters, client=self.clients.names)
        elif table.exists():
            should_delete = reduce(
                operator.and_,
                (F.col(name).isin(*values) for name, values in filters.items()),
                F.col("_own"),
            )
            table.overwrite(
                self.clients.flag(table.read_with_removed(), "_own")
                .filter(~should_delete)
                .drop("_own")
            )

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Add audit timestamps, write with `put`, and return the written rows."""
        self.put(table, self.stamped(df))
        return self.own(table.read())

    def record_checks(self, results: DataFrame) -> None:
        """Upsert check results, replacing earlier results for the same clients and datasets."""
        self.warehouse.check_results.merge(
            results.withColumn("run_ts", timestamp_literal(self.stamp))
        )

    def record(
        self, step: str, outcomes: DataFrame, succeeded: Column, detail: Column
    ) -> None:
        """Append a run log entry for each row of `outcomes`, which has one row per client."""
        log_columns = {
            "run_ts": timestamp_literal(self.stamp),
            "step": F.lit(step),
            "succeeded": succeeded,
            "detail": detail,
        }
        log_entries = outcomes.withColumns(log_columns)
        self.warehouse.run_log.append(log_entries)
        if log.isEnabledFor(logging.INFO):
            for client, message in log_entries.select(
                "client", "detail"
            ).toLocalIterator():
                log.info("%s, %s: %s", client, step, message)

    def marks(self, stage: str) -> DataFrame:
        """Read a stage's stored watermarks for this run's clients."""
        return self.own(get_stage_watermarks(self.warehouse.watermarks.read(), stage))

    def seed_marks(self, consumed: DataFrame, *stages: str) -> None:
        """Reset stage watermarks after a full load to each client's maximum `watermark_ts`, with no deletes applied."""
        watermarks = consumed.groupBy("client").agg(
            F.expr("max(watermark_ts) AS watermark_ts")
        )
        self.warehouse.watermarks.merge(to_watermark_rows(watermarks, *stages))

    def advance_marks(self, consumed: DataFrame, stage: str, *next_stages: str) -> None:
        """Advance a stage's watermarks to the consumed `watermark_ts` and `delete_ts`; copy them to `next_stages`."""
        self.warehouse.watermarks.merge(
            to_watermark_rows(
                advance_watermarks(self.marks(stage), consumed), stage, *next_stages
            )
        )

    def record_latest_gift(self, table_name: str, gifts: DataFrame) -> None:
        """Record a table's latest gift date per client for reporting. Clients without gifts keep their previous date."""
        max_dates = (
            gifts.filter("gift_date IS NOT NULL")
            .groupBy("client")
            .agg(F.max("gift_date").alias("max_gift_date"))
        )
        self.warehouse.max_gift_dates.merge(
            max_dates.withColumn("table_name", F.lit(table_name))
        )


def get_consumed_timestamps(df: DataFrame) -> DataFrame:
    """Return the source timestamps of raw rows in the schema expected by `seed_marks` and `advance_marks`."""
    return df.selectExpr("client", "update_ts AS watermark_ts")
