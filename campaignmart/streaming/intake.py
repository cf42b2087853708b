"""Streaming data quality checks on incoming deliveries. Each record version is counted once, even if redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from campaignmart.functions.codes import is_missing_source_code
from campaignmart.functions.dates import calendar_date, is_valid_date
from campaignmart.functions.text import is_missing
from campaignmart.operators.gifts import GIFT_KEY
from campaignmart.operators.joins import lookup_join
from campaignmart.operators.mail_plan import (
    CODE_KEY,
    coalesce_alt_codes,
    get_distinct_source_codes,
)
from campaignmart.sources.raw import RawTables
from campaignmart.sources.table import Table
from campaignmart.sources.warehouse import Warehouse
from campaignmart.streaming.files import replay
from campaignmart.streaming.totals import LAST_BATCH_COLUMN, add_to_totals

_VERSION_KEY = (GIFT_KEY, "update_ts", "client")


def delivery_counts(warehouse: Warehouse) -> Table:
    """Return the table maintained by `count_deliveries`."""
    schema = f"""
        client string, load_day date, versions bigint, dated bigint, missing_donor_ids bigint,
        missing_gift_ids bigint, {LAST_BATCH_COLUMN} bigint"""
    return warehouse.table("delivery_counts", "client", "load_day", schema=schema)


def unlisted_codes(warehouse: Warehouse) -> Table:
    """Return the table maintained by `monitor_unlisted_codes`."""
    schema = f"""
        client string, source_code string, versions bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
        {LAST_BATCH_COLUMN} bigint"""
    return warehouse.table("unlisted_codes", *CODE_KEY, schema=schema)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily redelivered row
    can't skew one task. `current_timestamp` is fixed per micro-batch, even when the batch is retried.
    """
    timestamped_df = df.withColumn("batch_time", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_first")
    )
    return flagged_df.filter("is_first").drop("is_first")


def count_deliveries(gifts: DataFrame, table: Table) -> DataStreamWriter:
    """Build a stream writer that counts record versions, valid gift dates and missing IDs per client and load day."""
    flags = {
        "versions": F.lit(True),
        "dated": is_valid_date("gift_date"),
        "missing_donor_ids": is_missing("donor_id"),
        "missing_gift_ids": is_missing("gift_id"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        count_cols = (F.col(name).cast("bigint") for name in flags)
        increments_df = batch_df.select(
            "client", calendar_date("update_ts").alias("load_day"), *count_cols
        )
        add_to_totals(
            table, increments_df, batch_id, {name: F.sum(name) for name in flags}
        )

    versions_df = deduplicate_stream(
        gifts.withColumns(flags).select(*_VERSION_KEY, *flags)
    )
    return versions_df.writeStream.outputMode("update").foreachBatch(process_batch)


def monitor_unlisted_codes(
    gifts: DataFrame, mail_plan: DataFrame, table: Table
) -> DataStreamWriter:
    """Build a stream writer that tracks counts and first/last seen times of gift source codes not in the mail plan."""
    agg_exprs = {
        "versions": F.sum("versions"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
    }
    # Use a sort-merge join: the plan grows with each mailing, and a broadcast goes through the driver in every batch.
    planned_codes_df = get_distinct_source_codes(coalesce_alt_codes(mail_plan)).hint(
        "merge"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        code_stats_df = batch_df.groupBy(*CODE_KEY).agg(
            F.expr("count(*) AS versions"),
            F.expr("min(update_ts) AS first_seen"),
            F.expr("max(update_ts) AS last_seen"),
        )
        add_to_totals(
            table,
            lookup_join(code_stats_df, planned_codes_df, CODE_KEY, "left_anti"),
            batch_id,
            agg_exprs,
        )

    versions_df = deduplicate_stream(
        gifts.filter(~is_missing_source_code("source_code")).select(
            *_VERSION_KEY, "source_code"
        )
    )
    return versions_df.writeStream.outputMode("update").foreachBatch(process_batch)


def stream_intake_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor daily delivery volumes and missing IDs as data arrives, ignoring redelivered rows."""
    table = delivery_counts(Warehouse.scratch(spark))
    sources = {"gift_bronze": (*_VERSION_KEY, "gift_date", "donor_id", "gift_id")}
    replay(
        RawTables(spark, data_dir),
        sources,
        lambda gifts: count_deliveries(gifts, table),
    )
    return (
        table.read()
        .drop(LAST_BATCH_COLUMN)
        .withColumn("warning", F.expr("missing_donor_ids > 0 OR missing_gift_ids > 0"))
    )


def stream_unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source codes that arrive on gifts but are missing from the mail plan, as soon as they appear."""
    raw = RawTables(spark, data_dir)
    table = unlisted_codes(Warehouse.scratch(spark))
    sources = {"gift_bronze": (*_VERSION_KEY, "source_code")}
    replay(
        raw,
        sources,
        lambda gifts: monitor_unlisted_codes(gifts, raw.mail_plan(), table),
    )
    return table.read().drop(LAST_BATCH_COLUMN)
