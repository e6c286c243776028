"""Split a table into contiguous, size-balanced shards using a distributed prefix sum.

Rows are range-partitioned, one partition per task. Only the per-partition totals are needed to convert each
partition's running sums into global offsets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    get,
    greatest,
    length,
    lit,
    row_number,
    spark_partition_id,
)

from rankcast.errors import InputError
from rankcast.functions.sql import array_literal
from rankcast.llm.corpus import unused_column_name, materialize, utf8

ROW_OVERHEAD_BYTES = 16


def document_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus a fixed per-row overhead."""
    return length(utf8()).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign rows, ordered by ``order_by``, to ``shards`` contiguous byte ranges of equal size.

    Adds ``size``, ``offset`` (total bytes before the row), ``shard`` (zero-based index of the range containing the
    row's midpoint) and ``slot`` (consecutive zero-based position within the shard). Shard sizes differ from the
    mean by at most the largest row size, so a very large row or too few rows can leave shards empty.

    A size that is null or below 1 counts as one byte. Null keys sort first and ties are broken by size. Rows that
    tie on both, such as duplicates, get adjacent positions in arbitrary order. Empty input returns an empty result.
    """
    if shards < 1:
        raise InputError("shards must be at least 1")
    sized_df = df.withColumn("size", greatest(size.cast("long"), lit(1)))
    sort_cols = [*order_by, "size"]
    temp_col = unused_column_name(sized_df)
    # The partition ID key lets range boundaries split tied rows. Boundaries are sampled, so materialize the result.
    repartitioned_df = sized_df.withColumn(
        temp_col, spark_partition_id()
    ).repartitionByRange(*sort_cols, temp_col)
    ranged_df = materialize(
        repartitioned_df.withColumn(temp_col, spark_partition_id()), "ranges"
    )

    totals = {
        index: sums
        for index, *sums in ranged_df.groupBy(temp_col)
        .agg(count("*"), F.sum("size"))
        .collect()
    }
    counts, sizes = zip(
        *(totals.get(index, (0, 0)) for index in range(max(totals, default=0) + 1))
    )
    running_window = (
        Window.partitionBy(temp_col)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    row_index = (
        _exclusive_prefix_sum(counts, temp_col) + row_number().over(running_window) - 1
    )
    offset = (
        _exclusive_prefix_sum(sizes, temp_col)
        + F.sum("size").over(running_window)
        - col("size")
    )
    shard_expr = f"CAST(2 * `offset` + size AS DECIMAL(20)) * {shards} DIV {2 * max(sum(sizes), 1)}"
    sharded_df = ranged_df.withColumns(
        {"offset": offset, temp_col: row_index}
    ).withColumn("shard", expr(shard_expr).cast("int"))

    shard_counts = dict(sharded_df.groupBy("shard").count().collect())
    shard_start = _exclusive_prefix_sum(
        [shard_counts.get(shard, 0) for shard in range(shards)], "shard"
    )
    return sharded_df.withColumn("slot", col(temp_col) - shard_start).drop(temp_col)


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write documents ordered by ``doc_id`` to a new directory, with one Parquet file per ``shard=N`` partition."""
    sharded_df = assign_shards(docs, shards, document_size(), ["doc_id", crc32(utf8())])
    sharded_df.repartition(shards, "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _exclusive_prefix_sum(totals: Sequence[int], index_col: str) -> Column:
    """Return a column with ``sum(totals[:i])``, where ``i`` is the value of ``index_col``."""
    return get(array_literal(accumulate(totals, initial=0), "bigint"), index_col)
