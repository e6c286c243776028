"""Batch and streaming readers for Parquet tables."""

import re
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from rankcast.errors import InputError
from rankcast.functions.sql import quoted
from rankcast.reporting import log
from rankcast.sources.files import is_file, uri_to_path

# Streams process a backlog in micro-batches of this size, so an interruption loses little work.
BATCH_BYTES = 256 * 2**30

# Spark error conditions that indicate a missing or corrupt source rather than a cluster failure.
_UNREADABLE_CONDITIONS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "CANNOT_READ_FILE_FOOTER",
    "is not a Parquet file",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a folder of part files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, raising ``InputError`` with its path if it is missing or not Parquet."""
    path = table_path(data_dir, name)
    return read_or_fail(path, lambda: spark.read.parquet(path))


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Create a file stream reader that, unlike Spark's default, also picks up files with old timestamps."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the existing and newly arriving Parquet files of table ``name``."""
    schema = read_table(spark, data_dir, name).schema
    reader = create_file_stream_reader(spark, batch_bytes).schema(schema)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # A file stream requires a folder or a glob, so match a single file with a glob.
        path = table_path(data_dir, "{" + name + "}")
    return reader.parquet(path)


def read_or_fail(path: str, read: Callable[[], Any]) -> Any:
    """Call ``read``; for a missing or corrupt source, raise ``InputError`` naming the failing file or ``path``."""
    try:
        return read()
    except (PySparkException, Py4JJavaError) as error:
        reasons = [
            condition for condition in _UNREADABLE_CONDITIONS if condition in str(error)
        ]
        if not reasons:
            raise
        if file_match := re.search(
            r"(?:reading file|footer for file:) (\S+?)\.\s", str(error)
        ):
            path = uri_to_path(file_match[1])
        raise InputError(
            f"cannot read {path}: {reasons[0].lower().replace('_', ' ')}"
        ) from error


def read_optional(
    spark: SparkSession, read: Callable[[], DataFrame], column_types: Mapping[str, str]
) -> DataFrame:
    """Call ``read``; for a missing or unreadable source, warn and return an empty DataFrame with ``column_types``.

    Counting the rows opens every part file's footer, so one corrupt file makes the whole source unreadable.
    """
    try:
        source_df = read()
        read_or_fail("a source", source_df.count)
        return source_df
    except InputError as error:
        log.warning("%s; it counts as empty", error)
        return create_empty_table(
            spark,
            ", ".join(
                f"{quoted(name)} {dtype}" for name, dtype in column_types.items()
            ),
        )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given DDL schema."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )


def create_small_table(
    spark: SparkSession, columns: Mapping[str, Iterable[Any]]
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as a model's feature importances."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )
