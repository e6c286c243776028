"""Jobs that ingest delivered CSV files and export tables as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_replace

from rankcast.operators import delivery_checks
from rankcast.operators.labels import WEAK_SOURCES
from rankcast.plans.sql_parts import select_list_sql
from rankcast.plans.state import resolve_output_folder, resolve_state_folder
from rankcast.reporting import Report
from rankcast.schema import DESCRIPTIVE_COLUMNS, NUMERIC_TEXT_COLUMNS, POINTS_COLUMNS
from rankcast.sources import deliveries
from rankcast.sources.csv import read_written_csv, write_csv
from rankcast.sources.published import publish_table
from rankcast.sources.tables import read_table


def read_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files with mixed encodings and headers into one typed entries table, reporting unreadable files.

    To read a folder of CSV files, pass the result of ``deliveries.read_delivery_folder`` to ``read_songs``.
    """
    return deliveries.read_songs(
        read_table(spark, data_dir, "entry_files"), Report("read entry files")
    )


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding that losslessly decodes each file, with its byte and character counts."""
    return deliveries.decode_files(read_table(spark, data_dir, "entry_files")).select(
        "file_id",
        "encoding",
        length("content").cast("bigint").alias("byte_count"),
        length("text").cast("bigint").alias("char_count"),
        length(regexp_replace("text", r"\p{ASCII}++", ""))
        .cast("bigint")
        .alias("non_ascii_count"),
    )


def transcode_entry_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a UTF-8 copy of each file, distinguishing Windows-1252 from Latin-1, and return the written table.

    To transcode a folder of CSV files, pass the result of ``deliveries.read_delivery_folder`` to ``transcode_files``.
    """
    files = read_table(spark, data_dir, "entry_files").select(
        "file_id", "file_name", "content"
    )
    published = publish_table(
        deliveries.transcode_files(files),
        resolve_state_folder(spark, folder, "transcoded files"),
    )
    return spark.read.parquet(published.path)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, revealing where a non-numeric marker turns a numeric column into strings."""
    return delivery_checks.infer_file_column_types(_read_split_files(spark, data_dir))


def validate_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file is valid forecast input, and return its first failed check if not."""
    return delivery_checks.validate_files(_read_split_files(spark, data_dir))


def choose_points_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rankable records with their final points, or semi-final points if the file has no final points column."""
    files = _read_split_files(spark, data_dir)
    report = Report("choose points measure")
    readable_files = _filter_readable(delivery_checks.with_points_column(files))
    points_col = col("points_column")
    report.listing(
        "files that fall back to heat points",
        readable_files.filter(points_col != POINTS_COLUMNS[0]),
    )
    report.listing(
        "files without a points column",
        readable_files.filter(points_col.isNull()).select("file_id"),
    )
    return delivery_checks.filter_rankable_records(files)


def label_by_available_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each file's entries from its best outcome column, falling back to recency and then to random labels."""
    files = _read_split_files(spark, data_dir)
    weakly_labelled_files = _filter_readable(
        delivery_checks.with_label_source(files)
    ).filter(col("label_source").isin(*WEAK_SOURCES))
    Report("label by available outcome").listing(
        "files labelled by year or by chance", weakly_labelled_files
    )
    return delivery_checks.label_records(files)


def export_entries_csv(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all entries as CSV to ``<folder>/current``, overwriting the previous export, and read them back.

    If ``folder`` is omitted, each data directory uses its own fixed export folder under the shared folder.
    """
    folder = resolve_output_folder(spark, folder, "entries export", data_dir)
    export = write_csv(read_table(spark, data_dir, "entries"), folder)
    Report("export entries").note("export folder", export.path)
    return read_written_csv(spark, folder)


EXPORT_ENTRIES_CSV_SQL = f"""
SELECT * REPLACE ({select_list_sql([*DESCRIPTIVE_COLUMNS, *NUMERIC_TEXT_COLUMNS], "nullif({}, '')".format)})
FROM entries
"""


def _read_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.split_and_materialize(read_table(spark, data_dir, "entry_files"))


def _filter_readable(files: DataFrame) -> DataFrame:
    """Filter to readable files and drop the intermediate parsing columns."""
    return files.filter("problem IS NULL").drop("problem", "large", "header", "records")
