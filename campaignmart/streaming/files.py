"""Streaming file sources for raw tables, and helpers to replay stored tables through a streaming job."""

import math
import threading
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from campaignmart.session import small_tasks
from campaignmart.sources.files import HadoopPath
from campaignmart.sources.raw import SCHEMAS, RawTables
from campaignmart.sources.scratch import create_temp_dir

REPLAY_DELIVERIES = 3
# Spark can't coalesce small shuffle partitions in a stateful stream, so replays derive the count from the input size.
REPLAY_BYTES_PER_PARTITION = 32 * 1024 * 1024

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_query_start_lock = threading.Lock()


def read_table_stream(
    spark: SparkSession,
    table: str,
    source_dir: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from `source_dir`, using the raw table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(source_dir)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    max_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query with at most `max_partitions` shuffle partitions.

    State grows with the number of gifts, so it is stored off-heap in RocksDB unless another state store is configured.
    A query copies the session configuration when it starts; the caller's settings are restored afterwards.
    """
    with _query_start_lock:
        original_conf = {
            name: spark.conf.get(name, None)
            for name in (_STATE_STORE_CONF, _SHUFFLE_PARTITIONS_CONF)
        }
        try:
            spark.conf.set(
                _STATE_STORE_CONF, original_conf[_STATE_STORE_CONF] or _ROCKSDB_PROVIDER
            )
            if max_partitions:
                spark.conf.set(
                    _SHUFFLE_PARTITIONS_CONF,
                    min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))),
                )
            return writer.start(checkpointLocation=checkpoint_dir)
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def replay(
    raw: RawTables,
    columns_by_table: Mapping[str, Sequence[str]],
    build_writer: Callable[..., DataStreamWriter],
    num_deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Backfill a streaming job from full raw tables. `build_writer` takes one stream per table in `columns_by_table`.

    Tables with at least `num_deliveries` files are streamed in place, a subset of the files per micro-batch. Others
    are split into deliveries regardless of row timestamps; the query stops after each and resumes from its checkpoint.
    """
    spark = raw.spark
    paths = {table: HadoopPath(spark, raw.path(table)) for table in columns_by_table}
    input_bytes = sum(path.size() for path in paths.values())
    max_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes // REPLAY_BYTES_PER_PARTITION
    )
    file_counts = {table: len(path.names("*.parquet")) for table, path in paths.items()}
    tables_to_split = [
        table for table in columns_by_table if file_counts[table] < num_deliveries
    ]
    temp_dir = create_temp_dir(spark, "replay")

    def read_stream(table: str) -> DataFrame:
        if table in tables_to_split:
            return read_table_stream(spark, table, str(temp_dir / "arrived" / table))
        return read_table_stream(
            spark,
            table,
            str(paths[table]),
            math.ceil(file_counts[table] / num_deliveries),
        )

    try:
        for table in tables_to_split:
            df = raw.read(table).select(*columns_by_table[table])
            df = df.withColumn(
                "delivery", F.monotonically_increasing_id() % num_deliveries
            )
            df.write.partitionBy("delivery").parquet(str(temp_dir / "waiting" / table))
        for delivery_id in range(num_deliveries if tables_to_split else 1):
            for table in tables_to_split:
                delivery_dir = temp_dir / "waiting" / table / f"delivery={delivery_id}"
                delivery_dir.make_folder()
                delivery_dir.move_to(temp_dir / "arrived" / table / str(delivery_id))
            writer = build_writer(*map(read_stream, columns_by_table)).trigger(
                availableNow=True
            )
            with small_tasks(spark, input_bytes):
                start(
                    spark, writer, str(temp_dir / "checkpoint"), max_partitions
                ).awaitTermination()
    finally:
        temp_dir.remove()
