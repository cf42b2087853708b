"""Column expressions and DataFrame helpers shared by the corpus operators."""

import contextvars
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.sources.scratch import materialize, temporary_data

WORD = r"[^\x20\x09-\x0D]+"

# By default, Spark retains shuffle files until the next garbage collection, reads 4,096 rows per batch regardless of
# text length, and sends 64 MB Arrow batches to Python.
_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a non-null string."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def fold_id(n_folds: int) -> Column:
    """Assign a fold from 0 to `n_folds - 1` using the CRC-32 of the `doc_id` string, reproducible outside Spark."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once. In an array function, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return docs.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items())
    )


def unpack_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the columns nested by `pack_rows` and append `extra_columns`, replacing any with the same name."""
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in original_columns), *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`, preserving the input columns."""
    return unpack_rows(
        pack_rows(docs, doc_id=F.col("doc_id")).join(
            excluded.select("doc_id"), "doc_id", "left_anti"
        )
    )


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure jobs to use small batches and delete their shuffle files on completion."""
    # Don't override settings that are explicitly configured on the session or in use by another thread.
    unset_keys = [
        key for key in _LOW_FOOTPRINT_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _LOW_FOOTPRINT_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def stage(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint directory with the `lean_jobs` settings and read them back."""
    with lean_jobs(rows.sparkSession):
        return materialize(rows)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `build`, then delete any intermediate data it staged."""
    outer_context = contextvars.copy_context()
    with temporary_data(spark):
        return outer_context.run(stage, build())
