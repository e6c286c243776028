"""Spark helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rankcast.llm.arrays import iter_text_batches
from rankcast.storage import new_shared_path

# Identifies a document even when ids are null or duplicated; only rows with the same id and text share a key.
DOC_KEY_COLUMNS = ("doc", "variant")

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(col_name: str = "text") -> Column:
    """The bytes of a string column; null counts as empty."""
    return coalesce(col(col_name).cast("binary"), lit(b""))


def document_key() -> tuple[Column, Column]:
    """Return the ``DOC_KEY_COLUMNS`` expressions: the id (nulls sort last) and a non-negative hash of id and text."""
    doc_id = col("doc_id").cast("long")
    return coalesce(doc_id, lit(_NULL_ID_SENTINEL)), shiftrightunsigned(
        xxhash64(doc_id, utf8()), 1
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY_COLUMNS`` and ``text``, cast to binary."""
    return docs.select(*document_key(), utf8()).toDF(*DOC_KEY_COLUMNS, "text")


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any in ``df``."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def left_join_as_struct(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` as one struct column to avoid name collisions; return the result and that column's name.

    ``join_keys`` maps each key column of ``right_df`` to an expression over ``left_df``, by default the document key.
    ``right_df`` grows with the corpus, so it is never broadcast.
    """
    struct_name, join_keys = unused_column_name(left_df), join_keys or dict(
        zip(DOC_KEY_COLUMNS, document_key())
    )
    # Compute the join keys before the shuffle so the text column can be pruned if nothing else needs it.
    temp_keys = {struct_name + field: expr for field, expr in join_keys.items()}
    conditions = [
        col(struct_name + field) == col(struct_name)[field] for field in join_keys
    ]
    struct_df = right_df.select(F.struct("*").alias(struct_name)).hint("merge")
    return (
        left_df.withColumns(temp_keys)
        .join(struct_df, conditions, "left")
        .drop(*temp_keys),
        struct_name,
    )


def deduplicate_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each document key in ``keys_df``.

    Duplicates are dropped map-side first, and the join reuses that shuffle, so each text is shuffled only once.
    """
    prefix = unused_column_name(docs)
    temp_keys = [prefix + field for field in DOC_KEY_COLUMNS]
    deduplicated = docs.withColumns(
        dict(zip(temp_keys, document_key()))
    ).dropDuplicates(temp_keys)
    return deduplicated.join(
        keys_df.select(*DOC_KEY_COLUMNS).toDF(*temp_keys).hint("merge"),
        temp_keys,
        "left_semi",
    ).drop(*temp_keys)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing those of the same name."""
    struct_name = unused_column_name(df)
    df = df.withColumn(struct_name, struct)
    return df.withColumns(
        {
            field: col(struct_name)[field]
            for field in df.schema[struct_name].dataType.names
        }
    ).drop(struct_name)


def apply_text_udf(
    func: Callable[..., Iterable[tuple]],
    schema_ddl: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns a struct matching ``schema_ddl`` for each row.

    ``func`` takes a list of texts as bytes, plus one list per extra column, and returns one tuple per text.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for row_slice, texts in iter_text_batches(columns[0]):
            batch_results = func(
                texts, *(column[row_slice].to_pylist() for column in columns[1:])
            )
            results.append(pa.array(list(batch_results), arrow_type))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Catalyst does not evaluate it a second time for a filter on its result.
    return arrow_udf(compute_batch, schema).asNondeterministic()(text, *extra_columns)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of many complete groups each. ``key`` must be an integer column and groups small."""

    def compute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            table = pa.Table.from_batches([*pending, batch]).combine_chunks()
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield from func(table[:last_group_start]).to_batches()
            pending = table[last_group_start:].to_batches()
        if pending:
            yield from func(pa.Table.from_batches(pending)).to_batches()

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(compute_partition, schema)
    )


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to its source rows so that Spark can split a hot key across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so the result survives executor loss.

    Shuffle file cleanup is enabled for this step, so Spark drops those files as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 32 * 2**20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
