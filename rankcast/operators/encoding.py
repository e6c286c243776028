"""Categorical encoding for string columns. Dictionaries are DataFrames, so columns can have any cardinality."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
)

from rankcast.functions.sql import array_literal, column, quoted, text_literal
from rankcast.functions.text import markers_to_null_sql
from rankcast.operators import joins
from rankcast.operators.cleaning import (
    columns_of_kind,
    present_columns,
    with_sql_columns,
)
from rankcast.operators.ordering import add_row_numbers
from rankcast.sources.published import Snapshot, publish, require_snapshot
from rankcast.sources.tables import create_empty_table
from rankcast.storage import new_shared_path, store_table

# Placeholder category that replaces missing values before encoding.
UNKNOWN = "Unknown"

_DICTIONARY_SCHEMA = "column_name string, value string, code bigint"
_ROW_HASH_COLUMN = "_row_hash"


class DictionarySize(NamedTuple):
    """The cardinality of a column's dictionary and its estimated size in bytes when joined."""

    values: int = 0
    bytes: int = 0


@dataclass(frozen=True)
class Dictionaries:
    """Fitted label encodings. Each column's distinct values are numbered from 0 in code-point order.

    ``table`` has the columns ``column_name``, ``value`` and ``code``. Values in ``markers`` are treated
    as null. Nulls are encoded as the string ``null_as``, or have no code if ``null_as`` is None.
    """

    table: DataFrame
    sizes: Mapping[str, DictionarySize]
    null_as: str | None = None
    markers: Sequence[str] = ()

    def of(self, col_name: str) -> DataFrame:
        """Return the ``value`` to ``code`` mapping for one column."""
        return self.table.filter(col("column_name") == col_name).select("value", "code")

    def only(self, *names: str) -> "Dictionaries":
        """Return a copy restricted to the given columns."""
        return replace(self, sizes={name: self.sizes[name] for name in names})

    def save(self, spark: SparkSession, folder: str) -> Snapshot:
        """Publish the dictionaries as a snapshot in ``folder``."""
        metadata = {
            "sizes": dict(self.sizes),
            "null_as": self.null_as,
            "markers": list(self.markers),
        }
        return publish(
            spark, folder, self.table.write.partitionBy("column_name").parquet, metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Dictionaries":
        """Load the dictionaries from the latest snapshot in ``folder``."""
        snapshot = require_snapshot(spark, folder)
        table = (
            spark.read.schema(_DICTIONARY_SCHEMA)
            .parquet(snapshot.path)
            .select("column_name", "value", "code")
        )
        sizes = {
            name: DictionarySize(*size)
            for name, size in snapshot.facts["sizes"].items()
        }
        return cls(table, sizes, snapshot.facts["null_as"], snapshot.facts["markers"])


def fit_dictionaries(
    df: DataFrame,
    columns: Sequence[str],
    null_as: str | None = None,
    markers: Sequence[str] = (),
) -> Dictionaries:
    """Fit dictionaries for all ``columns`` with one pass over ``df`` and one sort of the distinct values."""
    spark, columns = df.sparkSession, list(dict.fromkeys(columns))
    if not columns:
        return Dictionaries(
            create_empty_table(spark, _DICTIONARY_SCHEMA), {}, null_as, markers
        )
    # Unpivot with only the column index; the name is looked up after deduplication, once per distinct value.
    casts_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    cells = df.selectExpr(f"posexplode(array({casts_sql})) AS (slot, value)")
    cells = with_sql_columns(
        cells, {"value": _category_sql("value", null_as, markers)}
    ).filter("value IS NOT NULL")
    values_df = cells.distinct().select(
        get(array_literal(columns, "string"), "slot").alias("column_name"), "value"
    )
    numbered_df = add_row_numbers(values_df, ["column_name", "value"], "position")
    column_stats = (
        numbered_df.groupBy("column_name")
        .agg(
            F.min("position"), count("*"), F.sum(joins.estimate_row_bytes(numbered_df))
        )
        .collect()
    )
    sizes = dict.fromkeys(columns, DictionarySize())
    offsets = dict.fromkeys(columns, 0)
    for name, offset, *size in column_stats:
        offsets[name], sizes[name] = offset, DictionarySize(*size)
    cases_sql = " ".join(
        f"WHEN {text_literal(name)} THEN {offset}L" for name, offset in offsets.items()
    )
    table = numbered_df.selectExpr(
        "column_name", "value", f"position - CASE column_name {cases_sql} END AS code"
    )
    if (
        len(columns) > 1
        and sum(size.bytes for size in sizes.values()) > joins.BROADCAST_BYTES
    ):
        # Partition by column name so that reading a small dictionary does not scan the large ones.
        table = store_table(
            table, new_shared_path(spark, "dictionaries"), ["column_name"]
        )
    return Dictionaries(table, sizes, null_as, markers)


def apply_encoding(
    df: DataFrame,
    dictionaries: Dictionaries,
    suffix: str = "_encoded",
    unseen: int | None = 0,
) -> DataFrame:
    """Add ``<column><suffix>`` for each fitted column in ``df``; an empty suffix overwrites the original column.

    Values missing from the dictionary are encoded as ``unseen``. Dictionaries are broadcast, smallest first,
    while their combined size is within the broadcast threshold; the rest use a salted join to handle skew.
    """
    names = present_columns(df, dictionaries.sizes)
    join_keys = {name: f"_category_{index}" for index, name in enumerate(names)}
    code_cols = {name: f"_code_{index}" for index, name in enumerate(names)}
    keyed_df = with_sql_columns(
        df,
        {
            join_keys[name]: _category_sql(
                name, dictionaries.null_as, dictionaries.markers
            )
            for name in names
        },
    )
    joined_df = keyed_df.withColumn(_ROW_HASH_COLUMN, joins.row_hash(df))
    total_bytes = 0
    for name in sorted(names, key=lambda name: dictionaries.sizes[name].bytes):
        lookup_df = dictionaries.of(name).toDF(join_keys[name], code_cols[name])
        total_bytes += dictionaries.sizes[name].bytes
        if total_bytes <= joins.BROADCAST_BYTES:
            joined_df = joined_df.join(broadcast(lookup_df), join_keys[name], "left")
        else:
            joined_df = joins.salted_join(
                joined_df,
                lookup_df,
                [join_keys[name]],
                keys=keyed_df,
                hashed=_ROW_HASH_COLUMN,
            )
        joined_df = joined_df.drop(join_keys[name])
    default = "NULL" if unseen is None else unseen
    encoded_exprs = {
        name + suffix: f"coalesce({code_cols[name]}, {default})" for name in names
    }
    return with_sql_columns(joined_df, encoded_exprs).drop(
        _ROW_HASH_COLUMN, *code_cols.values()
    )


def label_encode(
    df: DataFrame, col_name: str, null_as: str | None = None
) -> tuple[DataFrame, Dictionaries]:
    """Return ``df`` with ``<col_name>_encoded`` and the fitted dictionary. Nulls stay null without ``null_as``."""
    dictionaries = fit_dictionaries(df, [col_name], null_as)
    return apply_encoding(df, dictionaries, unseen=None), dictionaries


def encode_strings(
    df: DataFrame,
    null_as: str = UNKNOWN,
    suffix: str = "_encoded",
    exclude: Sequence[str] = (),
    markers: Sequence[str] = (),
) -> tuple[DataFrame, Dictionaries]:
    """Label-encode all string columns not in ``exclude``, returning the result and the dictionaries for reuse."""
    columns = [name for name in columns_of_kind(df, "text") if name not in exclude]
    dictionaries = fit_dictionaries(df, columns, null_as, markers)
    return apply_encoding(df, dictionaries, suffix), dictionaries


def decode_labels(
    df: DataFrame, dictionaries: Dictionaries, col_name: str, code_col: str, output: str
) -> DataFrame:
    """Decode ``code_col`` into ``output`` using the dictionary for ``col_name``."""
    lookup_df = dictionaries.of(col_name).toDF(output, code_col)
    return joins.lookup_join(
        df, lookup_df, [code_col], table_bytes=dictionaries.sizes[col_name].bytes
    )


def one_hot_encode(
    df: DataFrame, dictionaries: Dictionaries, col_name: str, output: str = "indicators"
) -> DataFrame:
    """Add ``<col_name>_encoded`` and a one-hot array with one element per dictionary value, dropping no category.

    An array is used because values that differ only in case would collide as column names. Values without
    a code produce all zeros.
    """
    cardinality = dictionaries.sizes[col_name].values
    code = column(f"{col_name}_encoded").cast("int")
    one_hot = array_insert(array_repeat(lit(0), cardinality - 1), code + 1, lit(1))
    encoded_df = apply_encoding(df, dictionaries.only(col_name), unseen=None)
    return encoded_df.withColumn(
        output, coalesce(one_hot, array_repeat(lit(0), cardinality))
    )


def indicator_names(
    dictionaries: Dictionaries, col_name: str, prefix: str
) -> DataFrame:
    """Return the zero-based ``position`` and feature ``name`` of each element in a ``one_hot_encode`` array."""
    return dictionaries.of(col_name).select(
        col("code").alias("position"), concat(lit(f"{prefix}_"), "value").alias("name")
    )


def _category_sql(col_name: str, null_as: str | None, markers: Sequence[str]) -> str:
    value_sql = markers_to_null_sql(f"CAST({quoted(col_name)} AS STRING)", markers)
    return (
        value_sql
        if null_as is None
        else f"coalesce({value_sql}, {text_literal(null_as)})"
    )
