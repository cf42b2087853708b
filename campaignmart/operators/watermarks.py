"""Watermarks for incremental loads: the latest update and delete timestamps processed per client and stage.

A `watermarks` argument holds the watermarks of a single stage: `client`, `watermark_ts` and `delete_ts`.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.functions.dates import timestamp_literal
from campaignmart.operators.dedupe import recency
from campaignmart.operators.gifts import GIFT_KEY
from campaignmart.operators.joins import with_settings

# Values of `load_stage`.
STAGE_LOADED_GIFTS = "dbo_gift"
STAGE_LOADED_DONORS = "dbo_donor"
STAGE_PUBLISHED_GIFTS = "curated_gift"
STAGE_PUBLISHED_DONORS = "curated_donor"

MAX_WATERMARKS_IN_FILTER = 100


def get_stage_watermarks(watermark_table: DataFrame, stage: str) -> DataFrame:
    """Return the watermarks for the given stage."""
    return watermark_table.filter(F.col("load_stage") == stage).select(
        "client", "watermark_ts", "delete_ts"
    )


def to_watermark_rows(watermarks: DataFrame, *stages: str) -> DataFrame:
    """Convert watermarks to watermark table rows, one per client and stage."""
    df = watermarks.withColumn("load_stage", F.explode(F.lit(list(stages))))
    return df.withColumn("entity", F.substring_index("load_stage", "_", -1))


def advance_watermarks(watermarks: DataFrame, processed: DataFrame) -> DataFrame:
    """Advance each client's watermarks to its latest processed timestamps, never moving them backwards."""
    combined = watermarks.unionByName(processed, allowMissingColumns=True)
    return combined.groupBy("client").agg(
        *(F.max(name).alias(name) for name in ("watermark_ts", "delete_ts"))
    )


def filter_unprocessed_rows(
    df: DataFrame,
    watermarks: DataFrame,
    ts_column: str = "update_ts",
    include_null_ts: bool = True,
) -> DataFrame:
    """Return rows newer than their client's watermark, and all rows for clients without one.

    Rows with a null timestamp have no known arrival time, so they are read on every run unless `include_null_ts` is
    false. Watermarks are inlined as literals for predicate pushdown, or joined if there are too many.
    """
    always_include = F.isnull(ts_column) if include_null_ts else F.lit(False)
    collected = (
        watermarks.filter("watermark_ts IS NOT NULL")
        .orderBy("client")
        .take(MAX_WATERMARKS_IN_FILTER + 1)
    )
    if len(collected) > MAX_WATERMARKS_IN_FILTER:
        joined = with_settings(df, watermarks, "watermark_ts")
        return joined.filter(
            always_include
            | F.expr(f"watermark_ts IS NULL OR {ts_column} > watermark_ts")
        ).select(df.columns)
    client = F.col("client")
    timestamp = F.col(ts_column)
    predicates = (
        (client == row.client) & (timestamp > timestamp_literal(row.watermark_ts))
        for row in collected
    )
    return df.filter(
        reduce(
            operator.or_,
            predicates,
            always_include | ~client.isin([row.client for row in collected]),
        )
    )


def filter_processed_rows(
    df: DataFrame, watermarks: DataFrame, include_null_ts: bool = True
) -> DataFrame:
    """Return the rows that had already been processed when the watermarks were saved."""
    is_processed = (
        "update_ts IS NULL OR update_ts <= watermark_ts"
        if include_null_ts
        else "update_ts <= watermark_ts"
    )
    return (
        with_settings(df, watermarks, "watermark_ts")
        .filter(is_processed)
        .drop("watermark_ts")
    )


def get_gift_deletes(delete_log: DataFrame) -> DataFrame:
    """Return the key and `delete_ts` of each gift entry in the delete log."""
    entries = delete_log.filter(
        "table_name = 'gift_bronze' AND effective_pk IS NOT NULL"
    )
    return entries.selectExpr(f"effective_pk AS {GIFT_KEY}", "delete_ts")


def filter_unprocessed_deletes(
    delete_log: DataFrame, watermarks: DataFrame, clients: DataFrame
) -> DataFrame:
    """Filter out delete log entries already processed for all the given clients, using predicate pushdown."""
    client_watermarks = with_settings(clients, watermarks, "delete_ts")
    (min_watermark,) = client_watermarks.selectExpr(
        "if(count(delete_ts) = count(*), min(delete_ts), NULL)"
    ).first()
    return (
        delete_log
        if min_watermark is None
        else delete_log.filter(F.col("delete_ts") > timestamp_literal(min_watermark))
    )


def get_latest_deletes(delete_log: DataFrame) -> DataFrame:
    """Return one row per deleted gift key, with a `deletion` struct of its latest `delete_ts`, which may be null."""
    return (
        get_gift_deletes(delete_log)
        .groupBy(GIFT_KEY)
        .agg(F.expr("struct(max(delete_ts) AS delete_ts) AS deletion"))
    )


def flag_consumed_deletes(
    versions: DataFrame, delete_log: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Add `is_deleted`: whether the key was deleted between this version and the delete watermark, inclusive."""
    outer_columns = {"_key": F.col(GIFT_KEY), "_since": recency("update_ts")}
    df = with_settings(
        versions, watermarks.withColumnRenamed("delete_ts", "_mark"), "_mark"
    ).withColumns(outer_columns)
    in_range = F.col("delete_ts").between(
        F.col("_since").outer(), F.col("_mark").outer()
    )
    deletes = get_gift_deletes(delete_log).filter(
        (F.col(GIFT_KEY) == F.col("_key").outer()) & in_range
    )
    return df.withColumn("is_deleted", deletes.exists()).drop("_mark", *outer_columns)


def flag_pending_deletes(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Replace `deletion` with `is_deleted` and `delete_ts`, considering only deletes after the client's watermark."""
    is_pending = (
        "deletion IS NOT NULL AND (_mark IS NULL OR deletion.delete_ts > _mark) IS TRUE"
    )
    return (
        with_settings(df, watermarks.withColumnRenamed("delete_ts", "_mark"), "_mark")
        .withColumn("is_deleted", F.expr(is_pending))
        .withColumn("delete_ts", F.expr("if(is_deleted, deletion.delete_ts, NULL)"))
        .drop("_mark", "deletion")
    )
