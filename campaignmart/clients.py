"""Client sets, held in memory or backed by a DataFrame depending on their size."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Iterator, Set
from functools import cached_property
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.operators.joins import with_settings
from campaignmart.sources.scratch import materialize

MAX_NAMED = 1_000

_MAX_DISPLAYED_CLIENTS = 20


class Clients(Set):
    """A set of clients. Small sets keep `names` in memory for predicate pushdown; large sets use a DataFrame."""

    def __init__(self, names: Iterable[str] = (), table: DataFrame | None = None):
        self.names = tuple(sorted(set(names))) if table is None else None
        self._table = table

    @classmethod
    def of(cls, clients: Iterable[str]) -> Clients:
        return clients if isinstance(clients, cls) else cls(clients)

    @classmethod
    def found_in(cls, df: DataFrame) -> Clients:
        """Build a set from the distinct non-null values of the `client` column."""
        distinct_df = df.select("client").filter("client IS NOT NULL").distinct()
        first_rows = distinct_df.orderBy("client").take(MAX_NAMED + 1)
        if len(first_rows) > MAX_NAMED:
            return cls(table=materialize(distinct_df, lasting=True))
        return cls(row.client for row in first_rows)

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per client."""
        if self.names is None:
            return self._table
        names = F.lit(list(self.names)).cast("array<string>")
        return spark.range(1, numPartitions=1).select(F.explode(names).alias("client"))

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's client is in this set."""
        if self.names is not None:
            return df.withColumn(flag_col, self._is_named)
        flagged_df = with_settings(
            df, self._table.withColumn(flag_col, F.lit(True)), flag_col
        )
        return flagged_df.fillna({flag_col: False})

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose client is in this set."""
        if self.names is not None:
            return df.filter(self._is_named)
        return self.flag(df, "_is_member").filter("_is_member").drop("_is_member")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose client is not in this set."""
        return self.flag(df, "_is_member").filter("NOT _is_member").drop("_is_member")

    def halves(self) -> tuple[Clients, Clients]:
        """Split into two sets of roughly equal size. Both are non-empty if there are at least two clients."""
        if self.names is not None:
            first_half = Clients(self.names[: len(self.names) // 2])
        else:
            median_client = next(islice(self, len(self) // 2, None))
            first_half = Clients.found_in(
                self._table.filter(F.col("client") < median_client)
            )
        return first_half, self - first_half

    def __and__(self, other: Iterable[str]) -> Clients:
        return self._combine(other, operator.and_, DataFrame.intersect)

    def __or__(self, other: Iterable[str]) -> Clients:
        return self._combine(other, operator.or_, DataFrame.union)

    def __sub__(self, other: Iterable[str]) -> Clients:
        return self._combine(other, operator.sub, DataFrame.subtract)

    def __contains__(self, client: object) -> bool:
        return bool(self & [client])

    def __iter__(self) -> Iterator[str]:
        """Iterate over the names in sorted order. DataFrame-backed sets are fetched one partition at a time."""
        if self.names is not None:
            return iter(self.names)
        return (row.client for row in self._table.orderBy("client").toLocalIterator())

    def __len__(self) -> int:
        return self._table.count() if self.names is None else len(self.names)

    def __bool__(self) -> bool:
        return self.names != ()

    def __repr__(self) -> str:
        names = list(islice(self, _MAX_DISPLAYED_CLIENTS + 1))
        return ", ".join(names[:_MAX_DISPLAYED_CLIENTS]) + " and others" * (
            len(names) > _MAX_DISPLAYED_CLIENTS
        )

    @cached_property
    def _is_named(self) -> Column:
        return F.col("client").isin(*self.names)

    def _combine(
        self, other: Iterable[str], set_op: Callable, df_op: Callable
    ) -> Clients:
        other = Clients.of(other)
        if self.names is not None and other.names is not None:
            return Clients(set_op(set(self.names), set(other.names)))
        spark = (self._table if self.names is None else other._table).sparkSession
        return Clients.found_in(df_op(self.rows(spark), other.rows(spark)))
