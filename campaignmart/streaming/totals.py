"""Persisted running totals, updated exactly once per micro-batch."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.operators.joins import lookup_join
from campaignmart.sources.scratch import materialize, temporary_data
from campaignmart.sources.table import TOMBSTONE_COLUMN, Table

LAST_BATCH_COLUMN = "last_batch"


def add_to_totals(
    table: Table,
    increments_df: DataFrame,
    batch_id: int,
    agg_exprs: Mapping[str, Column],
    is_empty: Column | None = None,
) -> None:
    """Add a micro-batch's increments to the stored totals, upserting only the affected keys.

    `increments_df` has the same columns as the stored rows, and `agg_exprs` defines how to combine them. Each stored
    row records the last batch ID applied to it, which makes retries idempotent. A table is therefore tied to one
    stream checkpoint: a new checkpoint restarts batch IDs at 0 and needs a new table.
    """
    agg_cols = [expr.alias(name) for name, expr in agg_exprs.items()]
    metadata_cols = {
        LAST_BATCH_COLUMN: F.lit(batch_id).cast("bigint"),
        TOMBSTONE_COLUMN: F.lit(False) if is_empty is None else is_empty,
    }
    with temporary_data(increments_df.sparkSession):
        batch_totals_df = materialize(increments_df.groupBy(*table.key).agg(*agg_cols))
        stored_df = table.read_with_removed(
            lambda df: lookup_join(df, batch_totals_df, table.key, "left_semi")
        )
        # Start from stored_df to run in the table's session; AQE is disabled in a stateful stream's session.
        combined_df = (
            stored_df.unionByName(batch_totals_df, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(*agg_cols, F.max(LAST_BATCH_COLUMN).alias(LAST_BATCH_COLUMN))
        )
        table.merge(
            combined_df.filter(
                f"{LAST_BATCH_COLUMN} IS NULL OR {LAST_BATCH_COLUMN} < {batch_id}"
            ).withColumns(metadata_cols)
        )
