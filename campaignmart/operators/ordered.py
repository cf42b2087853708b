"""Skew-tolerant running aggregates over ordered groups.

A standard window sorts each group in a single task. Groups too large for that are range-partitioned evenly by
(group, order). The window runs within each range, and the few groups that span a range boundary carry a partial
aggregate into the next range. This works even if a third of the table has the same donor, date and amount.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from campaignmart.functions import ColumnOrName, column
from campaignmart.operators.joins import (
    estimate_key_sizes,
    lookup_join,
    shuffle_partitions,
)
from campaignmart.sources.scratch import materialize

MAX_ROWS_PER_WINDOW = 50_000
# If more keys than this are skewed, all groups are range-partitioned.
MAX_SKEWED_KEYS = 1_000

SortOrder = Sequence[ColumnOrName]


@dataclass(frozen=True)
class GroupSpec:
    """A grouping by `keys`. Groups whose key hash is in `large` are range-partitioned; by default all groups are."""

    keys: Sequence[str]
    large: Sequence[int] | None = None

    @classmethod
    def sized_by(cls, df: DataFrame, keys: Sequence[str], *row_key: str) -> GroupSpec:
        """Build a spec that splits only the skewed groups in `df`. `row_key` identifies a row. Triggers a small job."""
        sizes = estimate_key_sizes(df, keys, *row_key).filter(
            f"size > {MAX_ROWS_PER_WINDOW}"
        )
        skewed_hashes = [
            row.key_hash for row in sizes.orderBy("key_hash").take(MAX_SKEWED_KEYS + 1)
        ]
        return cls(
            keys, skewed_hashes if len(skewed_hashes) <= MAX_SKEWED_KEYS else None
        )

    def apart(self, df: DataFrame) -> list[tuple[DataFrame, GroupSpec]]:
        """Split `df` into non-skewed and skewed groups, returning each subset with its spec."""
        if not self.large:
            return [(df, self)]
        is_skewed = F.xxhash64(*self.keys).isin(*self.large)
        return [
            (df.filter(~is_skewed), GroupSpec(self.keys, [])),
            (df.filter(is_skewed), GroupSpec(self.keys)),
        ]

    def number(
        self, df: DataFrame, order: SortOrder, output_column: str, start: int = 1
    ) -> DataFrame:
        """Add consecutive row numbers within each group. Only identical rows may tie in the sort order."""
        return self.total_before(df, order, F.lit(1), output_column).withColumn(
            output_column, F.col(output_column) + start
        )

    def total_before(
        self, df: DataFrame, order: SortOrder, value: ColumnOrName, output_column: str
    ) -> DataFrame:
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
        totals = self._running(
            df, order, column(value), output_column, F.sum, _null_safe_add
        )
        return totals.withColumn(output_column, F.zeroifnull(output_column))

    def greatest_before(
        self, df: DataFrame, order: SortOrder, value: ColumnOrName, output_column: str
    ) -> DataFrame:
        """Add the maximum non-null `value` over the group's preceding rows.

        For a struct that starts with the sort columns, this is the previous non-null value: an as-of match.
        """
        return self._running(df, order, column(value), output_column, F.max, F.greatest)

    def next_value(self, df: DataFrame, value: str, output_column: str) -> DataFrame:
        """Add the next higher `value` in the group. Values must be distinct within a group; null sorts lowest."""
        return self._running(
            df, [F.desc(value)], F.col(value), output_column, F.min, F.least
        )

    def _running(
        self,
        df: DataFrame,
        order: SortOrder,
        value: Column,
        output_column: str,
        aggregate: Callable[[Column], Column],
        combine: Callable[[str, str], Column],
    ) -> DataFrame:
        def apply_window(subset: DataFrame) -> DataFrame:
            return subset.withColumn(
                output_column,
                aggregate(value).over(_preceding_rows_window(self.keys, order)),
            )

        if self.large is None:
            return _running_aggregate_by_range(
                df, self.keys, order, value, output_column, aggregate, combine
            )
        if not self.large:
            return apply_window(df)
        is_skewed = F.xxhash64(*self.keys).isin(*self.large)
        skewed = _running_aggregate_by_range(
            df.filter(is_skewed),
            self.keys,
            order,
            value,
            output_column,
            aggregate,
            combine,
        )
        return apply_window(df.filter(~is_skewed)).unionByName(skewed)


def _preceding_rows_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_aggregate_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Column,
    output_column: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    # Repartition by range ID, or the window would hash several ranges into one task. Range boundaries are
    # resampled for every job, so materialize the result to keep them stable.
    partitioned = materialize(
        df.withColumn("_group", F.xxhash64(*keys))
        .repartitionByRange("_group", *keys, *order)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(shuffle_partitions(df), "_range")
        .withColumn(
            output_column,
            aggregate(value).over(
                _preceding_rows_window(["_group", "_range", *keys], order)
            ),
        )
    )
    # Both broadcasts have at most one row per range, because only a range's last group can continue into the next.
    last_groups = (
        partitioned.groupBy("_range")
        .agg(F.max("_group").alias("_group"))
        .select("_group")
    )
    prefix_aggregates = (
        partitioned.join(F.broadcast(last_groups), "_group", "left_semi")
        .groupBy("_range", *keys)
        .agg(aggregate(value).alias("_carried"))
        .withColumn(
            "_carried",
            aggregate(F.col("_carried")).over(_preceding_rows_window(keys, ["_range"])),
        )
        .filter("_carried IS NOT NULL")
    )
    joined = lookup_join(partitioned, F.broadcast(prefix_aggregates), ["_range", *keys])
    return joined.withColumn(output_column, combine(output_column, "_carried")).drop(
        "_group", "_range", "_carried"
    )


def _null_safe_add(near: str, far: str) -> Column:
    return F.zeroifnull(near) + F.zeroifnull(far)
