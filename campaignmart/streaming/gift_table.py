"""Streaming upserts into a gift table, and aggregates maintained incrementally from its changes.

The table itself is the streaming state: it stores the latest `update_ts` of every key, including tombstoned keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from campaignmart.functions.numbers import MONEY_TOTAL
from campaignmart.operators.changes import (
    affected_donors,
    arrivals,
    gift_versions,
    gifts_of,
    newer_versions,
    signed_rows,
    untouched,
    with_orphans,
)
from campaignmart.operators.donors import donor_totals
from campaignmart.operators.gifts import DONOR_KEY, GIFT_KEY
from campaignmart.operators.watermarks import get_gift_deletes
from campaignmart.sources.raw import SCHEMAS, RawTables
from campaignmart.sources.scratch import materialize, temporary_data
from campaignmart.sources.table import Table
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.files import replay
from campaignmart.streaming.totals import LAST_BATCH_COLUMN, add_to_totals

# The only gift columns that change handlers need as state.
TRACKED_GIFT_SCHEMA = """
    gift_bronze_sk bigint, client string, donor_id string, gift_date timestamp_ntz, gift_amount decimal(18,2),
    campaign_code string, update_ts timestamp_ntz"""

# Called with a micro-batch's changes and batch ID, before the changes are merged into the gift table.
ChangeHandler = Callable[[DataFrame, int], None]


def streamed_gifts(warehouse: Warehouse) -> Table:
    """Return the target gift table for `build_upsert_writer`, with all raw columns."""
    return warehouse.table("streamed_gift", GIFT_KEY, schema=SCHEMAS["gift_bronze"])


def get_donor_totals_table(warehouse: Warehouse) -> Table:
    """Return the target table for `make_donor_handler`, with totals per donor."""
    schema = """
        client string, donor_id string, gifts bigint, gift_total decimal(28,2), max_gift_amount decimal(18,2),
        first_gift_date timestamp_ntz, last_gift_date timestamp_ntz"""
    return warehouse.table("streamed_donor", *DONOR_KEY, schema=schema)


def get_weekly_returns_table(warehouse: Warehouse) -> Table:
    """Return the target table for `make_weekly_returns_handler`, with totals per campaign and week."""
    schema = f"""
        client string, campaign_code string, week_start date, gifts bigint, revenue decimal(28,2), {LAST_BATCH_COLUMN} bigint"""
    return warehouse.table(
        "weekly_returns", "client", "campaign_code", "week_start", schema=schema
    )


def with_tombstones(gifts: DataFrame, delete_log: DataFrame) -> DataFrame:
    """Add a tombstone for each delete, with a far-future timestamp so that no update can restore the key."""
    tombstones = get_gift_deletes(delete_log).selectExpr(
        GIFT_KEY, "TIMESTAMP_NTZ '+10000-01-01 00:00:00' AS update_ts"
    )
    return gifts.unionByName(tombstones, allowMissingColumns=True)


def build_upsert_writer(
    gifts: DataFrame, table: Table, *handlers: ChangeHandler
) -> DataStreamWriter:
    """Build a stream writer that upserts raw gift rows into `table`.

    Handlers write first. If the job stops before the upsert commits, the retried batch produces the same
    changes; if it stops afterwards, the retry produces none.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = batch_df.select(GIFT_KEY).distinct()
        existing_gifts = table.read_with_removed(
            lambda df: df.join(batch_keys, GIFT_KEY, "left_semi")
        )
        if not handlers:
            existing_gifts = existing_gifts.select(GIFT_KEY, "update_ts")
        changes = newer_versions(
            gift_versions(batch_df, *batch_df.columns), existing_gifts
        )
        with temporary_data(batch_df.sparkSession):
            if handlers:
                changes = materialize(changes)
            for handler in handlers:
                handler(changes, batch_id)
            table.merge(changes.drop("previous"))

    return gifts.select(*table.read().columns).writeStream.foreachBatch(upsert_batch)


def make_donor_handler(gift_table: Table, donor_table: Table) -> ChangeHandler:
    """Return a handler that recomputes affected donors from all their gifts, as min and max can't be retracted."""

    def handle_changes(changes: DataFrame, batch_id: int) -> None:
        donors = affected_donors(changes)
        unchanged_gifts = untouched(
            gift_table.read(lambda df: gifts_of(df, donors)), changes
        )
        donor_table.merge(
            with_orphans(
                donor_totals(arrivals(changes).unionByName(unchanged_gifts)), donors
            )
        )

    return handle_changes


def make_weekly_returns_handler(returns_table: Table) -> ChangeHandler:
    """Return a handler that adds new gift versions to weekly campaign totals and retracts the versions they replace."""

    def handle_changes(changes: DataFrame, batch_id: int) -> None:
        deltas = signed_rows(
            changes, ["client", "campaign_code", "gift_date", "gift_amount"]
        ).selectExpr(
            "client",
            "campaign_code",
            "date_sub(date(gift_date), weekday(gift_date)) AS week_start",
            "bigint(sign) AS gifts",
            "sign * gift_amount AS revenue",
        )
        aggregations = {
            "gifts": F.sum("gifts"),
            "revenue": F.sum("revenue").cast(MONEY_TOTAL),
        }
        add_to_totals(
            returns_table, deltas, batch_id, aggregations, is_empty=F.expr("gifts = 0")
        )

    return handle_changes


def stream_gift_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge streams of gift changes and deletes into the gift table."""
    table = streamed_gifts(
        Warehouse(spark, warehouse_dir) if warehouse_dir else Warehouse.scratch(spark)
    )
    columns_by_table = {
        "gift_bronze": table.read().columns,
        "delete_lookup": ("effective_pk", "table_name"),
    }
    replay(
        RawTables(spark, data_dir),
        columns_by_table,
        lambda gifts, delete_log: build_upsert_writer(
            with_tombstones(gifts, delete_log), table
        ),
    )
    return table.read().select(
        GIFT_KEY, *DONOR_KEY, "gift_date", "gift_amount", "source_code", "update_ts"
    )


def _replay_with_handler(
    raw: RawTables, warehouse: Warehouse, make_handler: Callable[[Table], ChangeHandler]
) -> None:
    """Replay raw gifts through one change handler, using a private gift table as its state."""
    state_table = warehouse.table("followed_gift", GIFT_KEY, schema=TRACKED_GIFT_SCHEMA)
    replay(
        raw,
        {"gift_bronze": state_table.read().columns},
        lambda gifts: build_upsert_writer(
            gifts, state_table, make_handler(state_table)
        ),
    )


def stream_donor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update donor totals from a stream of gifts and corrections."""
    warehouse = Warehouse.scratch(spark)
    donor_table = get_donor_totals_table(warehouse)
    _replay_with_handler(
        RawTables(spark, data_dir),
        warehouse,
        lambda state_table: make_donor_handler(state_table, donor_table),
    )
    return donor_table.read()


def stream_campaign_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update weekly returns per campaign by gift date, including late-arriving gifts and corrections."""
    warehouse = Warehouse.scratch(spark)
    returns_table = get_weekly_returns_table(warehouse)
    _replay_with_handler(
        RawTables(spark, data_dir),
        warehouse,
        lambda _: make_weekly_returns_handler(returns_table),
    )
    return returns_table.read().drop(LAST_BATCH_COLUMN)
