"""Deterministic deduplication: keep one row per key according to an explicit ordering.

Rows are selected with an aggregate. Partial aggregation reduces each input partition to one row per key before
the shuffle, so hot keys don't cause skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.functions import ColumnOrName


def recency(timestamp: ColumnOrName) -> Column:
    """Return a sort key for the timestamp that treats null as the oldest value."""
    return F.coalesce(timestamp, F.expr("TIMESTAMP_NTZ '-9999-01-01 00:00:00'"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the keys and `columns` (default: all) of the latest row per key by `update_ts`, treating null as oldest.

    Different imported rows can share a timestamp. Such ties are broken by the highest `line_no`.
    """
    order_by = (
        F.struct(recency("update_ts"), "line_no")
        if "line_no" in df.columns
        else recency("update_ts")
    )
    return _one_per_key(df, keys, columns or df.columns, F.max_by, order_by, {})


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName, **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest `order_by` value per key. `aggregates` replace or add columns."""
    return _one_per_key(df, keys, df.columns, F.min_by, order_by, aggregates)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    select_fn: Callable[..., Column],
    order_by: ColumnOrName,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    value_columns = [
        name
        for name in dict.fromkeys(columns)
        if name not in keys and name not in aggregates
    ]
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    # Keys are ordered from coarse to fine. Reverse them because Spark sorts fastest with the most selective key first.
    deduped = df.groupBy(*reversed(keys)).agg(
        select_fn(F.struct(*value_columns), order_by).alias("_row"), *agg_exprs
    )
    return deduped.select(*keys, "_row.*", *aggregates)


def most_frequent(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of `column` per key, breaking ties by the smallest value."""
    counts = df.filter(F.isnotnull(column)).groupBy(*keys, column).count()
    return counts.groupBy(*keys).agg(
        F.min_by(column, F.struct(F.negative("count"), column)).alias(column)
    )
