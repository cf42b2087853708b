"""Intermediate results, kept under `spark.checkpoint.dir` so that they outlive any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from campaignmart.sources.files import TempDirectory, HadoopPath

_PREFIX = "campaignmart"
_PROCESS_PREFIX = f"{_PREFIX}-{uuid.uuid4().hex[:12]}"
_current_temp_dir: ContextVar[TempDirectory | None] = ContextVar(
    "temporary_folder", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> HadoopPath:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return HadoopPath(spark, configured_dir)
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return HadoopPath(spark, f"file://{tempfile.gettempdir()}")


def create_temp_dir(spark: SparkSession, purpose: str) -> TempDirectory:
    """Create a temporary directory on shared storage that is removed at process exit."""
    return TempDirectory(
        get_checkpoint_dir(spark)
        / f"{_PROCESS_PREFIX}-{purpose}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def temporary_data(spark: SparkSession) -> Iterator[None]:
    """Clean up the data that `materialize` writes inside the block on exit, even after an exception."""
    temp_dir = create_temp_dir(spark, "temporary")
    token = _current_temp_dir.set(temp_dir)
    try:
        yield
    finally:
        _current_temp_dir.reset(token)
        temp_dir.remove()


def materialize(
    df: DataFrame, partition_by: str | None = None, lasting: bool = False
) -> DataFrame:
    """Write the DataFrame to Parquet, optionally partitioned by `partition_by`, and read it back.

    This truncates the lineage, enables column pruning downstream, and gives Spark accurate size statistics.
    If `lasting` is set, the result is not cleaned up by an enclosing `temporary_data` block.
    """
    spark = df.sparkSession
    temp_dir = None if lasting else _current_temp_dir.get()
    path = str((temp_dir or create_temp_dir(spark, "result")) / uuid.uuid4().hex)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def list_other_process_dirs(spark: SparkSession) -> list[str]:
    """List the temporary directories of other processes, whether still running or killed.

    They are not deleted, because active and orphaned directories are indistinguishable here.
    """
    root = get_checkpoint_dir(spark)
    return [
        str(root / name)
        for name in root.names(f"{_PREFIX}-*-temporary-*")
        if not name.startswith(_PROCESS_PREFIX)
    ]
