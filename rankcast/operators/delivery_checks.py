"""Per-file type inference, validation, points column selection and labelling for delivered files.

All functions take the split files from ``rankcast.sources.deliveries``. Records are partially aggregated in
the tasks that parse them, so aggregations only shuffle one row per file or per header field.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from rankcast.functions.csv_text import field_value_sql
from rankcast.functions.numbers import (
    exact_fraction,
    to_flag,
    parse_number_sql,
    truncate_to_long,
)
from rankcast.functions.sql import array_literal
from rankcast.operators import labels
from rankcast.operators.joins import lookup_join
from rankcast.operators.profiling import infer_column_type
from rankcast.schema import POINTS_COLUMNS
from rankcast.sources.deliveries import (
    explode_fields,
    first_in_header_sql,
    header_position_sql,
    parse_records,
)
from rankcast.storage import materialize, new_shared_path, store_table

REQUIRED_COLUMNS = ("year", "country")

_RANKABLE_PREDICATE = (
    "year IS NOT NULL AND country IS NOT NULL AND total_points IS NOT NULL"
)


def infer_file_column_types(files: DataFrame) -> DataFrame:
    """Return the position, name, inferred type and null count of each column in each readable file."""
    # Default to an empty array so that header-only files still report their columns.
    records = explode_fields(files, ["header"]).withColumn(
        "fields", coalesce("fields", array())
    )
    exploded_df = records.select(
        "file_id", "record_no", posexplode(arrays_zip("header", "fields"))
    )
    cells = exploded_df.selectExpr(
        "file_id",
        "pos + 1 AS column_no",
        "col.header AS column_name",
        "record_no IS NOT NULL AS is_cell",
        f"{field_value_sql('col.fields')} AS value",
    )
    return cells.groupBy("file_id", "column_no", "column_name").agg(
        infer_column_type("value", col("is_cell")).alias("inferred_type"),
        count_if(col("is_cell") & col("value").isNull()).alias("null_count"),
    )


def with_points_column(files: DataFrame) -> DataFrame:
    """Add ``points_column``: the best points column in the file's header, else null."""
    return files.withColumn("points_column", expr(first_in_header_sql(POINTS_COLUMNS)))


def filter_rankable_records(files: DataFrame) -> DataFrame:
    """Keep the records with a year, a country and ``total_points``, read from their file's ``points_column``.

    The column is chosen from the header: a record without final points never falls back to semi-final points.
    """
    records = _parse_records_with_points(with_points_column(files), ["points_column"])
    rankable = when(
        expr(_RANKABLE_PREDICATE),
        array(struct("year", "country", "points_column", "total_points")),
    )
    # Use explode, since a filter would be pushed below the field splitting and re-evaluate it for each predicate.
    return records.select("file_id", "record_no", inline(rankable))


def validate_files(files: DataFrame) -> DataFrame:
    """Report each file's ``status``, dimensions, points column, missing required columns and usable record count."""
    annotated_df = with_points_column(files).withColumns(
        {
            "readable": col("problem").isNull(),
            "column_count": size("header"),
            "missing_columns": array_except(
                array_literal(REQUIRED_COLUMNS, "string"), "header"
            ),
        }
    )
    metadata_cols = ["readable", "column_count", "points_column", "missing_columns"]
    counts_df = (
        _parse_records_with_points(annotated_df, metadata_cols)
        .groupBy("file_id", *metadata_cols)
        .agg(
            count("record_no").alias("record_count"),
            count_if(expr(_RANKABLE_PREDICATE)).alias("usable_count"),
        )
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(col("points_column").isNull(), "no_points_column")
        .when(size("missing_columns") > 0, "missing_columns")
        .when(col("usable_count") == 0, "no_usable_rows")
        .otherwise("ok")
    )
    return counts_df.select(
        "file_id",
        status.alias("status"),
        "column_count",
        "record_count",
        "points_column",
        "missing_columns",
        "usable_count",
    )


def with_label_source(files: DataFrame) -> DataFrame:
    """Add ``label_source``: the highest-priority outcome column in the file's header, or 'random' if there is none."""
    source = coalesce(
        expr(first_in_header_sql(labels.LABEL_SOURCES)), lit(labels.RANDOM_SOURCE)
    )
    return files.withColumn("label_source", source)


def label_records(files: DataFrame) -> DataFrame:
    """Label records as if ``label_auto`` were applied to each file independently.

    Records in a file with no label source get a null ``label`` and a random ``control_label``.
    """
    indexed_df = with_label_source(files).withColumn(
        "at", expr(header_position_sql("label_source"))
    )
    fields_df = explode_fields(indexed_df, ["label_source", "at"]).filter(
        "record_no IS NOT NULL"
    )
    values_df = fields_df.withColumn("cell", expr("get(fields, at)")).selectExpr(
        "file_id", "record_no", "label_source", f"{parse_number_sql('cell')} AS value"
    )
    values_df = store_table(
        values_df, new_shared_path(files.sparkSession, "label values")
    )
    records = lookup_join(
        values_df, materialize(_compute_label_thresholds(values_df)), ["file_id"]
    )

    source = col("label_source")
    value = col("value")
    threshold = col("least_success")
    label = (
        when(source == "final_place", to_flag(value <= labels.TOP_TEN))
        .when(source == "final_total_points", to_flag(zeroifnull(value) >= threshold))
        .when(source.isin("qualified_10", "winner"), truncate_to_long(value))
        .when(source == "place", to_flag(value <= labels.PODIUM))
        .when(source == "year", to_flag(value >= threshold))
    )
    labelled_df = records.select("file_id", "record_no", source, label.alias("label"))
    control_df = labels.label_random(
        labelled_df, "file_id", "record_no", output="control_label"
    )
    return control_df.withColumn(
        "control_label", when(source == labels.RANDOM_SOURCE, col("control_label"))
    )


def _compute_label_thresholds(values_df: DataFrame) -> DataFrame:
    """Compute the minimum value labelled 1 for each file whose labels depend on its value distribution.

    Value counts are pre-aggregated, so a large file's window partition holds only its distinct years or points.
    A value is at or above an interpolated quantile if and only if it is at or above the upper interpolation point.
    """
    value = expr("if(label_source = 'year', value, zeroifnull(value))").alias("value")
    ranked = values_df.filter("label_source IN ('final_total_points', 'year')").groupBy(
        "file_id", "label_source", value
    )
    file_window = Window.partitionBy("file_id")
    greater_count = F.sum("count").over(file_window.orderBy(desc("value"))) - col(
        "count"
    )
    ranked = ranked.count().withColumns(
        {"n": F.sum("count").over(file_window), "greater": greater_count}
    )

    q = exact_fraction(labels.POINTS_QUANTILE)
    recent = exact_fraction(labels.RECENT_FRACTION)
    upper_index_sql = (
        f"({q.numerator} * (n - 1) + {q.denominator - 1}) div {q.denominator}"
    )
    top_k_sql = f"if(label_source = 'year', {recent.numerator} * n div {recent.denominator}, n - {upper_index_sql})"
    return (
        ranked.filter(f"greater < {top_k_sql}")
        .groupBy("file_id")
        .agg(F.min("value").alias("least_success"))
    )


def _parse_records_with_points(
    files: DataFrame, passthrough_cols: list[str]
) -> DataFrame:
    records = parse_records(
        files,
        [*REQUIRED_COLUMNS, *POINTS_COLUMNS],
        carry=passthrough_cols,
        keep_empty_files=True,
    )
    points = coalesce(
        *(when(col("points_column") == name, col(name)) for name in POINTS_COLUMNS)
    )
    return records.withColumn("total_points", points)
