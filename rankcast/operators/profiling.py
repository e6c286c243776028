"""Data profiling: table shape, null counts and most frequent values, each computed in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    inline_outer,
    lit,
    when,
)

from rankcast.functions.csv_text import FIELD_TYPES, infer_field_type_sql
from rankcast.functions.numbers import is_number_sql
from rankcast.functions.sql import (
    array_literal,
    column,
    quoted,
    string_literals_sql,
    text_literal,
)
from rankcast.functions.text import MISSING_MARKERS
from rankcast.operators.cleaning import columns_of_kind
from rankcast.operators.ranking import top_k_per_group
from rankcast.storage import materialize


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and ``value`` cast to string."""
    stack_args = ", ".join(
        f"{text_literal(name)}, CAST({quoted(name)} AS STRING)" for name in columns
    )
    return df.selectExpr(
        *map(quoted, id_columns),
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
    )


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``column_count`` and ``column_names``."""
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        array_literal(df.columns, "string").alias("column_names"),
    )


def preview(
    df: DataFrame, order_by: Sequence[Column | str] = (), n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``. If it is omitted, use storage order, which avoids a full scan."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def count_nulls(
    df: DataFrame, only_missing: bool = False, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Return each column's stored ``kind``, null count and count of missing-value ``markers``."""
    text_columns = set(columns_of_kind(df, "text"))

    def build_profile_sql(name: str) -> str:
        marker_count_sql = (
            f"count_if({quoted(name)} IN ({string_literals_sql(markers)}))"
            if name in text_columns and markers
            else "0L"
        )
        return f"""named_struct(
            'column_name', {text_literal(name)},
            'kind', '{"text" if name in text_columns else "numeric"}',
            'row_count', count(*),
            'null_count', count(*) - count({quoted(name)}),
            'marker_count', {marker_count_sql})"""

    profiles_df = df.selectExpr(
        f"array({', '.join(map(build_profile_sql, df.columns))}) AS profiles"
    )
    counts_df = profiles_df.select(inline_outer("profiles"))
    return counts_df.filter("null_count > 0") if only_missing else counts_df


def collect_null_counts(df: DataFrame, only_missing: bool = False) -> dict[str, int]:
    """Collect each column's null count into a dict for reporting."""
    return dict(
        count_nulls(df, only_missing, markers=())
        .select("column_name", "null_count")
        .collect()
    )


def get_top_values(df: DataFrame, columns: Sequence[str], n: int = 3) -> DataFrame:
    """Return each column's ``n`` most frequent non-null values with exact counts. Ties go to the lower value."""
    values_df = unpivot_as_text(df, columns).filter(col("value").isNotNull())
    counts_df = values_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count")
    )
    top_df = top_k_per_group(counts_df, ["column_name"], "row_count", n, "value")
    return top_df.select("column_name", "rank", "value", "row_count")


def summarize_entities(
    df: DataFrame, *extra_aggs: Column, entity: str = "country", period: str = "year"
) -> DataFrame:
    """Materialize ``rows``, the ``first`` and ``last`` period and ``extra_aggs`` per ``entity``, including null."""
    entity_col = column(entity) if entity in df.columns else lit(None).cast("string")
    period_col = column(period) if period in df.columns else lit(None).cast("bigint")
    return materialize(
        df.groupBy(entity_col.alias("entity")).agg(
            count("*").alias("rows"),
            F.min(period_col).alias("first"),
            F.max(period_col).alias("last"),
            *extra_aggs,
        )
    )


def summarize_dataset(
    df: DataFrame,
    entity: str = "country",
    period: str = "year",
    n: int = 3,
    overview: DataFrame | None = None,
) -> DataFrame:
    """Return a single row with the table's shape, period range, entity count and ``n`` most frequent entities.

    Pass the result of ``summarize_entities`` as ``overview`` to avoid an extra scan.
    """
    summary_df = (
        summarize_entities(df, entity=entity, period=period)
        if overview is None
        else overview
    )
    top_entities = (
        summary_df.filter("entity IS NOT NULL").orderBy(desc("rows"), "entity").take(n)
    )
    return summary_df.agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        F.min("first").alias("first_period"),
        F.max("last").alias("last_period"),
        count("entity").alias("entity_count"),
        array_literal([str(row.entity) for row in top_entities], "string").alias(
            "top_entities"
        ),
        array_literal([row.rows for row in top_entities], "bigint").alias("top_counts"),
    )


def find_unparsable_values(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Find values that fail numeric parsing and are not missing-value markers.

    Returns one row per column and value, with its ``row_count`` and the minimum key as ``first_<key>``.
    """
    values_df = unpivot_as_text(df, columns, [key])
    unparsable_df = values_df.filter(
        ~col("value").isin(*markers) & ~expr(is_number_sql("value"))
    )
    return unparsable_df.groupBy("column_name", "value").agg(
        count("*").alias("row_count"), F.min(column(key)).alias(f"first_{key}")
    )


def infer_column_type(column_name: str, condition: Column) -> Column:
    """Build an aggregate expression that infers the narrowest of ``FIELD_TYPES`` for a string column.

    Only rows matching ``condition`` are considered. Integers with nulls are 'float'; with no rows the type is 'text'.
    """
    type_index = coalesce(
        expr(infer_field_type_sql(quoted(column_name))), lit(FIELD_TYPES.index("float"))
    )
    widest_index = coalesce(
        F.max(when(condition, type_index)), lit(FIELD_TYPES.index("text"))
    )
    return get(array_literal(FIELD_TYPES, "string"), widest_index)
