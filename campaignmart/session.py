"""Spark session setup, task sizing and concurrent job execution."""

import contextvars
import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only tune performance and resource usage; results do not depend on them.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Gift rows are about 20x larger in memory than in Parquet, so sorts spill at Spark's default partition sizes.
MAX_TASK_BYTES = 16 * 1024 * 1024
INPUT_BYTES_PER_PARTITION = 8 * 1024 * 1024

_TASK_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's configuration. If `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("campaignmart").config(
        map={**SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the shuffle partition count with the input size.

    Session settings that already give smaller partitions are kept. Overridden settings are restored on exit.
    """
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_TASK_SIZE_CONFS, _INITIAL_PARTITIONS_CONF)
    }
    overrides = {
        key: MAX_TASK_BYTES
        for key in _TASK_SIZE_CONFS
        if not 0 < _parse_bytes(original_conf[key] or "0") <= MAX_TASK_BYTES
    }
    num_partitions = input_bytes // INPUT_BYTES_PER_PARTITION
    if num_partitions > int(
        original_conf[_INITIAL_PARTITIONS_CONF]
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_CONF] = num_partitions
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that small jobs can use the cores that large ones leave idle.

    Returns the results in submission order. Waits for all jobs to finish before raising any error.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(job)
            )
            for job in jobs
        ]
    return [future.result() for future in futures]
