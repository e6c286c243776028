"""Projections, filters and value cleaning. Operators that rewrite columns skip any that are missing."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import NumericType, StringType

from rankcast.errors import InputError
from rankcast.functions.numbers import double_literal, to_double_sql, to_number_sql
from rankcast.functions.sql import column, quoted
from rankcast.functions.text import MISSING_MARKERS, markers_to_null_sql
from rankcast.reporting import log
from rankcast.schema import NUMERIC_COLUMNS, POINTS_COLUMNS, VOTE_COLUMNS

ColumnKind = Literal["numeric", "text"]

_KIND_TYPES = {"numeric": NumericType, "text": StringType}

# With much larger batches, Spark's generated code is too large for the JVM to compile.
_COLUMNS_PER_GROUP = 20


def present_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def missing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are not columns of ``df``."""
    columns = set(df.columns)
    return [name for name in names if name not in columns]


def columns_of_kind(df: DataFrame, kind: ColumnKind) -> list[str]:
    """Return the names of the numeric or string columns, depending on ``kind``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _KIND_TYPES[kind])
    ]


def batch_columns(names: Sequence[str]) -> list[Sequence[str]]:
    """Split ``names`` into batches. On columnar sources, aggregating per batch is faster than all at once."""
    return [
        names[start : start + _COLUMNS_PER_GROUP]
        for start in range(0, len(names), _COLUMNS_PER_GROUP)
    ]


def with_sql_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    projection = {**{name: quoted(name) for name in df.columns}, **expressions}
    return df.selectExpr(
        *(f"{sql} AS {quoted(name)}" for name, sql in projection.items())
    )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, ignoring any that are missing."""
    return df.withColumnsRenamed(dict(mapping))


def select_columns(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns in order (all columns by default), excluding those in ``drop``."""
    return df.select(
        *(
            quoted(name)
            for name in (df.columns if keep is None else keep)
            if name not in drop
        )
    )


def select_by_type(df: DataFrame, kind: ColumnKind) -> DataFrame:
    """Select only the numeric or string columns, depending on ``kind``."""
    return select_columns(df, columns_of_kind(df, kind))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def conform_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``column_types``, in order, adding missing ones as typed nulls."""
    null_exprs = {
        name: f"CAST(NULL AS {column_types[name]})"
        for name in missing_columns(df, column_types)
    }
    return select_columns(with_sql_columns(df, null_exprs), list(column_types))


def align_features(
    df: DataFrame,
    features: Sequence[str],
    fill: float | Mapping[str, float] = 0.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select ``keep`` followed by ``features`` as non-null doubles, matched by name rather than position.

    Null or non-numeric values and missing features are set to ``fill``, a scalar or a per-feature mapping.
    """

    def feature_sql(name: str) -> str:
        fill_sql = double_literal(fill[name] if isinstance(fill, Mapping) else fill)
        return (
            f"coalesce({to_double_sql(df, name)}, {fill_sql})"
            if name in df.columns
            else fill_sql
        )

    return df.selectExpr(
        *map(quoted, keep),
        *(f"{feature_sql(name)} AS {quoted(name)}" for name in features),
    )


def require_columns(
    df: DataFrame,
    columns: Sequence[str],
    non_empty: bool = False,
    table: str = "the table",
) -> DataFrame:
    """Return ``df``, raising ``InputError`` if columns are missing or if it is empty and ``non_empty`` is set."""
    if missing := missing_columns(df, columns):
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}")
    if non_empty and df.isEmpty():
        raise InputError(f"{table} has no usable rows")
    return df


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports predicate pushdown."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )


def sentinels_to_null(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace strings that exactly match one of ``tokens`` with null; ``-5`` and `` - `` are unchanged."""
    string_cols = [
        name
        for name in columns_of_kind(df, "text")
        if columns is None or name in columns
    ]
    return with_sql_columns(
        df, {name: markers_to_null_sql(quoted(name), tokens) for name in string_cols}
    )


def to_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as doubles. Values that are not finite decimal numbers, such as ``6 dB``, become null."""
    return with_sql_columns(
        df, {name: to_number_sql(df, name) for name in present_columns(df, columns)}
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``slot`` (the column index) and the parsed ``value``.

    Grouping by ``slot`` then aggregates any number of columns in one pass and keeps the generated code small.
    """
    values_sql = ", ".join(to_double_sql(df, name) for name in columns)
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values_sql})) AS (slot, value)"
    )


def fill_constant(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Parse each column in ``values`` as numeric, filling null or unparsable values with its constant."""
    return with_sql_columns(
        df,
        {
            name: f"coalesce({to_number_sql(df, name)}, {values[name]})"
            for name in present_columns(df, values)
        },
    )


def select_measure(
    df: DataFrame,
    candidates: Sequence[str] = POINTS_COLUMNS,
    output: str = "total_points",
    required: Sequence[str] = ("year", "country"),
) -> DataFrame:
    """Populate ``output`` from the first existing candidate column and drop rows that cannot be ranked.

    The column is chosen from the schema, with no per-row fallback: rows where it is null are dropped.
    """
    available = present_columns(df, candidates)
    if not available:
        raise InputError(
            f"the table lacks a points column: one of {', '.join(candidates)} is required"
        )
    if available[0] != candidates[0]:
        log.warning(
            "there is no %s column; using %s instead", candidates[0], available[0]
        )
    measure_df = with_sql_columns(
        require_columns(df, required), {output: to_number_sql(df, available[0])}
    )
    return drop_missing(measure_df, [*required, output])


def get_max_period(df: DataFrame, period: str = "year") -> float | None:
    """Return the maximum value of ``period``, or None if it has no non-null values."""
    return df.agg(F.max(column(period))).first()[0]


def filter_latest_period(df: DataFrame, period: str = "year") -> DataFrame:
    """Filter to the latest period. The maximum is collected first so that the scan can prune other periods."""
    return df.filter(column(period) == lit(get_max_period(df, period)))


def filter_finalists(entries: DataFrame) -> DataFrame:
    """Keep the songs with a non-null year, country and final score."""
    required_cols = ("year", "country", "final_total_points")
    parsed_df = to_numeric(
        require_columns(entries, required_cols, table="entries"),
        ["year", "final_total_points"],
    )
    return drop_missing(parsed_df, required_cols)


def clean_songs(songs: DataFrame) -> DataFrame:
    """Parse numeric columns, replace missing-value markers with null, and fill null vote counts with 0."""
    typed_df = sentinels_to_null(to_numeric(songs, NUMERIC_COLUMNS))
    return fill_constant(typed_df, dict.fromkeys(VOTE_COLUMNS, 0))
