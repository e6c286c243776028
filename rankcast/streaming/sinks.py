"""Append and snapshot sinks that store a stream's output and checkpoint in one folder.

When restarted on the same folder, a stream resumes from its checkpoint without losing or duplicating rows.
Without an ``interval``, it processes the available data and then stops.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rankcast.sources.files import resolve_hadoop_path
from rankcast.sources.published import publish_table, read_published_table

# Readers have this many micro-batches to finish with a snapshot before it is deleted.
RETAINED_SNAPSHOTS = 20

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's changes, and avoid a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running ``query`` and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def start_append_sink(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    interval: str | None = None,
) -> StreamingTable:
    """Append each micro-batch to a Parquet table. Spark's file sink logs committed batches and skips replays."""
    spark, path = df.sparkSession, f"{folder}/table"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamingTable(
        _start_query(writer, folder, interval),
        lambda: spark.read.schema(df.schema).parquet(path),
    )


def start_snapshot_sink(
    aggregated_df: DataFrame,
    folder: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    interval: str | None = None,
) -> StreamingTable:
    """Apply ``transform`` to a streaming aggregate and publish it after each micro-batch. Replays are idempotent.

    Only the latest ``RETAINED_SNAPSHOTS`` snapshots from this run are kept; those from other runs are never deleted.
    """
    spark = aggregated_df.sparkSession
    path = f"{folder}/table"
    published_paths: list[str] = []

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        published_paths.append(
            publish_table(transform(batch_df), path, {"batch": batch_id}).path
        )
        if len(published_paths) > RETAINED_SNAPSHOTS:
            fs, expired_path = resolve_hadoop_path(spark, published_paths.pop(0))
            fs.delete(expired_path, True)

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        publish_batch
    )
    return StreamingTable(
        _start_query(writer, folder, interval),
        lambda: read_published_table(spark, path),
    )


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Keep state off-heap in RocksDB for streams started in this context, without overriding session settings."""
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _start_query(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
