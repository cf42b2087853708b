"""Joins that handle data skew, where one key, such as the anonymous donor or a blank code, dominates a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.sources.scratch import materialize

MAX_SETTINGS_BYTES = 8 * 1024 * 1024

_SAMPLE_ONE_IN = 64
_MIN_ROWS_PER_SALT = 512
_MAX_SALTED_KEYS = 256
_SALTS_PER_PARTITION = 8


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, based on source file sizes. Does not trigger a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def with_settings(df: DataFrame, settings: DataFrame, *columns: str) -> DataFrame:
    """Left join the given columns from a settings table with one row per client. Unmatched clients get nulls.

    Uses a broadcast join if the settings are small, and a shuffle join otherwise.
    """
    lookup = settings.select("client", *columns)
    if estimated_bytes(lookup) <= MAX_SETTINGS_BYTES:
        return df.join(F.broadcast(lookup), "client", "left")
    return lookup_join(df, lookup, ["client"])


def with_client_totals(
    df: DataFrame, source: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add per-client aggregates computed over `source`.

    They are joined as in `with_settings`, and materialized first unless the size of `source` shows they are small.
    """
    per_client = source.groupBy("client").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    if estimated_bytes(per_client) <= MAX_SETTINGS_BYTES:
        return df.join(F.broadcast(per_client), "client", "left")
    return with_settings(df, materialize(per_client), *aggregates)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Null-safe join to a lookup with at most one row per key. Filter out null keys first if they shouldn't match.

    Spark broadcasts the lookup if it is small at runtime. Otherwise AQE splits skewed partitions, but only if the
    join does not share its partitioning with an upstream or downstream aggregation. Using a hash of the keys as
    the first join key guarantees this, and lets the join sort on integers instead of strings.
    """
    if mismatched := [
        name
        for name in keys
        if df.schema[name].dataType != lookup.schema[name].dataType
    ]:
        raise TypeError(
            f"Join keys must have the same type on both sides to hash alike: {mismatched}."
        )
    aliases = {name: f"_lookup_{name}" for name in ("_key_hash", *keys)}
    join_condition = F.expr(
        " AND ".join(
            [*(f"{name} <=> {alias}" for name, alias in aliases.items()), condition]
        )
    )
    key_hash = F.xxhash64(*keys)
    lookup = lookup.withColumn("_key_hash", key_hash).withColumnsRenamed(aliases)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(lookup, join_condition, how)
        .drop("_key_hash", *aliases.values())
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_key: str,
    how: str = "left",
) -> DataFrame:
    """Run a `lookup_join` that salts skewed keys to spread their rows across tasks.

    Rows with a skewed key get a salt derived from `row_key`, and only the matching lookup row is replicated once
    per salt. Other keys are joined unsalted, so the result does not depend on which keys are selected. Salting is
    skipped if Spark will broadcast the lookup.
    """
    if will_be_broadcast(lookup):
        return lookup_join(df, lookup, keys, how)
    num_salts = F.coalesce(
        F.try_element_at(_salts_per_key(df, keys, row_key), F.xxhash64(*keys)), F.lit(1)
    )
    salted = df.withColumn("_salt", F.pmod(F.hash(row_key), num_salts))
    replicated = lookup.withColumn("_pieces", num_salts).withColumn(
        "_salt", F.expr("explode(sequence(0, _pieces - 1))")
    )
    return lookup_join(salted, replicated.drop("_pieces"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def distinct_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of an inner `lookup_join`, deduplicating before a shuffle join to avoid skew."""
    if will_be_broadcast(lookup):
        return lookup_join(df, lookup, keys, "inner").distinct()
    return lookup_join(df.distinct(), lookup, keys, "inner")


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table so Spark knows its size before shuffling the other side of a join."""
    return lookup if will_be_broadcast(lookup) else materialize(lookup)


def will_be_broadcast(lookup: DataFrame) -> bool:
    """Return whether the lookup fits the broadcast threshold with the hash column, which at most doubles its size."""
    return (
        2 * estimated_bytes(lookup)
        <= lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_key_sizes(df: DataFrame, keys: Sequence[str], *row_key: str) -> DataFrame:
    """Estimate the row count (`size`) per `key_hash`. Rare keys may be missed, so use this only to guide partitioning.

    Rows are sampled by a hash of `row_key` rather than at random, so the estimates are deterministic.
    """
    sampled = df.filter(F.xxhash64(*row_key).between(0, 2**64 // _SAMPLE_ONE_IN))
    return sampled.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        F.expr(f"count(*) * {_SAMPLE_ONE_IN} AS size")
    )


def _salts_per_key(df: DataFrame, keys: Sequence[str], row_key: str) -> Column:
    """Return a map from key hash to salt count for the most frequent keys.

    A budget of a few salts per shuffle partition is split by row count, so a small lookup stays small when replicated.
    """
    salt_budget = _SALTS_PER_PARTITION * shuffle_partitions(df)
    num_salts_sql = f"int(least(key.size div {_MIN_ROWS_PER_SALT}, ceil({salt_budget} * (key.size / total))))"
    return (
        estimate_key_sizes(df, keys, row_key)
        .filter(f"size >= {2 * _MIN_ROWS_PER_SALT}")
        .orderBy(F.desc("size"), "key_hash")
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            "collect_list(struct(key_hash, size)) AS largest", "sum(size) AS total"
        )
        .selectExpr(
            f"map_from_entries(transform(largest, key -> struct(key.key_hash, {num_salts_sql})))"
        )
        .scalar()
    )


def merge_non_null(
    base: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `updates` to `base`, adding new columns and overwriting shared ones where the update is not null."""
    aliases = {
        name: f"_newer_{name}"
        for name in updates.columns
        if name in base.columns and name not in keys
    }
    joined = lookup_join(base, updates.withColumnsRenamed(aliases), keys)
    return joined.withColumns(
        {name: F.coalesce(alias, name) for name, alias in aliases.items()}
    ).drop(*aliases.values())
