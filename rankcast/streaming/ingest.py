"""Streaming ingestion of delivered CSV files into a typed song table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from rankcast.functions.csv_text import NO_HEADER
from rankcast.sources.deliveries import (
    find_empty_deliveries,
    split_files,
    stream_delivery_folder,
    parse_records,
)
from rankcast.sources.published import get_current_snapshot, publish_table
from rankcast.streaming.sinks import StreamingTable, start_append_sink


def ingest_files(
    deliveries: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Append each incoming file's records, or a row explaining why it produced none.

    Both go into one table, partitioned by ``kind``, so each file is read once and a batch's songs and
    rejections are committed together. Read them with ``get_ingested_songs`` and ``get_rejected_files``.
    """
    records = parse_records(
        split_files(deliveries), carry=["problem"], keep_empty_files=True
    )
    kind = (
        when(col("problem").isNotNull(), "unreadable_file")
        .when(col("record_no").isNull(), "empty_file")
        .otherwise("song")
    )
    return start_append_sink(
        records.withColumn("kind", kind), folder, ["kind"], interval
    )


def ingest_folder(
    spark: SparkSession, input_folder: str, folder: str, interval: str | None = None
) -> StreamingTable:
    """Run ``ingest_files`` on the CSV files that arrive under ``input_folder``.

    File streams skip zero-byte files, so these are detected and recorded whenever the table is read.
    """
    sink = ingest_files(stream_delivery_folder(spark, input_folder), folder, interval)
    empty_files_path = f"{folder}/empty-files"

    def read_with_empty_files() -> DataFrame:
        detected_df = find_empty_deliveries(spark, input_folder).select("file_id")
        snapshot = get_current_snapshot(spark, empty_files_path)
        recorded_df = (
            spark.read.parquet(snapshot.path) if snapshot else detected_df.limit(0)
        )
        if not detected_df.subtract(recorded_df).isEmpty():
            recorded_df = spark.read.parquet(
                publish_table(
                    recorded_df.union(detected_df).distinct(), empty_files_path
                ).path
            )
        rejected_df = recorded_df.withColumns(
            {"problem": lit(NO_HEADER), "kind": lit("unreadable_file")}
        )
        return sink.read().unionByName(rejected_df, allowMissingColumns=True)

    return StreamingTable(sink.query, read_with_empty_files)


def get_ingested_songs(ingested_df: DataFrame) -> DataFrame:
    """Return one row per record from the readable files."""
    return ingested_df.filter(col("kind") == "song").drop("kind", "problem")


def get_rejected_files(ingested_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``reason`` of each unreadable file."""
    return ingested_df.filter(col("kind") == "unreadable_file").selectExpr(
        "file_id", "problem AS reason"
    )
