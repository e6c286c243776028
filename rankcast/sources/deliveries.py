"""Read large numbers of small delivered CSV files, each with its own encoding, header and parse errors.

A delivery table has one row per file, with a ``file_id`` and the raw bytes in ``content``. Each file is read
once, in place, and a malformed file cannot affect the others. Only records from unusually large files are
shuffled, to balance them across tasks. A file must fit in one cell; use ``rankcast.sources.csv`` for larger ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, posexplode_outer, when
from pyspark.sql.streaming import DataStreamReader

from rankcast.functions import csv_text
from rankcast.functions.csv_text import (
    LATIN_1,
    NO_HEADER,
    RECORD_TOO_LONG,
    UNCLOSED_QUOTE,
    WINDOWS_1252,
)
from rankcast.functions.numbers import parse_number_sql
from rankcast.functions.sql import quoted, string_literals_sql, text_literal
from rankcast.reporting import Report
from rankcast.schema import NUMERIC_COLUMNS, SONG_COLUMNS
from rankcast.sources.files import uri_to_path
from rankcast.sources.tables import (
    create_file_stream_reader,
    read_or_fail,
    create_small_table,
)
from rankcast.storage import new_shared_path, store_table

# A single task takes about a second to parse the records in a file of this size.
LARGE_FILE_BYTES = 4 * 2**20
_RECORDS_PER_CHUNK = 1024

_FOLDER_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]", "recursiveFileLookup": "true"}
_FOLDER_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files under ``folder`` into a delivery table, using each path as the file ID."""
    scanned_df = _load_folder(spark.read, folder)
    return scanned_df.unionByName(_find_unscanned_files(scanned_df))


def find_empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``read_delivery_folder`` rows for zero-byte files, without opening any file."""
    return _find_unscanned_files(_load_folder(spark.read, folder))


def stream_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream existing and new files like ``read_delivery_folder``, except that zero-byte files are skipped."""
    return _load_folder(create_file_stream_reader(spark), folder)


def decode_files(deliveries: DataFrame) -> DataFrame:
    """Add each file's detected ``encoding`` and decoded ``text``."""
    with_encoding = deliveries.withColumn(
        "encoding", expr(csv_text.detect_encoding_sql("content"))
    )
    return with_encoding.withColumn(
        "text", expr(csv_text.decode_text_sql("content", "encoding"))
    )


def transcode_files(deliveries: DataFrame) -> DataFrame:
    """Replace ``content`` with its ``source_encoding``, decoded ``text`` and ``utf8_byte_count``.

    Unlike ``decode_files``, this decodes a file as Windows-1252 if Latin-1 would produce control characters.
    """
    is_windows_1252 = (col("encoding") == LATIN_1) & expr(
        csv_text.looks_like_windows_1252_sql("text")
    )
    windows_text = when(
        col("source_encoding") == WINDOWS_1252,
        expr(csv_text.as_windows_1252_sql("text")),
    )
    encoding = when(is_windows_1252, WINDOWS_1252).otherwise(col("encoding"))
    decoded_df = decode_files(deliveries).withColumn("source_encoding", encoding)
    other_columns = map(quoted, deliveries.drop("content").columns)
    transcoded_df = decoded_df.select(
        *other_columns,
        "source_encoding",
        windows_text.otherwise(col("text")).alias("text"),
    )
    return transcoded_df.withColumn(
        "utf8_byte_count", octet_length("text").cast("bigint")
    )


def split_files(deliveries: DataFrame) -> DataFrame:
    """Return one row per file: ``file_id``, a ``large`` flag, ``problem``, ``header`` names and raw ``records``.

    ``problem`` holds the reason a file is unreadable, and is null otherwise. Unreadable files get an empty
    header and no records, so downstream steps need no filter, which would make Spark split each file twice.
    """
    lines = decode_files(deliveries).selectExpr(
        "file_id",
        f"length(content) > {LARGE_FILE_BYTES} IS TRUE AS large",
        f"{csv_text.split_records_sql('text')} AS lines",
    )
    split_df = lines.selectExpr(
        "file_id",
        "large",
        f"{csv_text.parse_fields_sql('get(lines, 0)')} AS header",
        "slice(lines, 2, size(lines)) AS records",
        f"{csv_text.is_complete_record_sql('try_element_at(lines, -1)')} AS closed",
    )
    problem_sql = f"""CASE
        WHEN header IS NULL THEN '{NO_HEADER}'
        WHEN NOT closed THEN '{UNCLOSED_QUOTE}'
        WHEN exists(records, record -> {csv_text.has_extra_fields_sql("record", "size(header)")})
            THEN '{RECORD_TOO_LONG}' END"""
    return split_df.withColumn("problem", expr(problem_sql)).selectExpr(
        "file_id",
        "large",
        "problem",
        "if(problem IS NULL, header, array()) AS header",
        "if(problem IS NULL, records, array()) AS records",
    )


def split_and_materialize(deliveries: DataFrame) -> DataFrame:
    """Write ``split_files`` output to the shared folder, partitioned by ``large``, for later steps and reports."""
    files = split_files(deliveries)
    return store_table(
        files, new_shared_path(files.sparkSession, "split files"), ["large"]
    )


def get_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``reason`` of each unreadable file in the ``split_files`` output."""
    return files.filter("problem IS NOT NULL").selectExpr(
        "file_id", "problem AS reason"
    )


def first_in_header_sql(names: Sequence[str]) -> str:
    """Build SQL for the first of ``names`` present in a split file's header, or null if there is none."""
    when_clauses = (
        f"WHEN array_contains(header, {name}) THEN {name}"
        for name in map(text_literal, names)
    )
    return f"CASE {' '.join(when_clauses)} END"


def header_position_sql(name_expr: str) -> str:
    """Build SQL for the first zero-based header index of the string expression ``name_expr``, or -1 if absent."""
    return f"CAST(array_position(header, {name_expr}) - 1 AS INT)"


def explode_fields(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Explode split files to one row per record: ``file_id``, the ``carry`` columns, ``record_no`` and ``fields``.

    A file with no records yields a single row with a null ``record_no``.
    """
    select_exprs = (
        "file_id",
        *carry,
        posexplode_outer("records").alias("position", "record"),
    )
    partition_keys = "file_id", expr(f"position div {_RECORDS_PER_CHUNK}")
    if files.isStreaming:
        # A stream cannot be materialized midway, so handling large and small files separately would read it twice.
        records = files.select(*select_exprs).repartition(*partition_keys)
    else:
        large_file_records = (
            files.filter("large").select(*select_exprs).repartition(*partition_keys)
        )
        records = (
            files.filter("NOT large")
            .select(*select_exprs)
            .unionByName(large_file_records)
        )
    return records.selectExpr(
        "file_id",
        *carry,
        "position + 1L AS record_no",
        f"{csv_text.parse_fields_sql('record')} AS fields",
    )


def parse_records(
    files: DataFrame,
    columns: Sequence[str] = SONG_COLUMNS,
    numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    carry: Sequence[str] = (),
    keep_empty_files: bool = False,
) -> DataFrame:
    """Parse split files into one row per record, matching ``columns`` by exact header name.

    ``numeric_columns`` are parsed as doubles. Missing columns and missing trailing fields are null.
    ``carry`` lists the columns of ``files`` to pass through to each record.
    """
    positions_sql = f"transform(array({string_literals_sql(columns)}), name -> {header_position_sql('name')})"
    records = explode_fields(
        files.withColumn("places", expr(positions_sql)), [*carry, "places"]
    )
    if not keep_empty_files:
        records = records.filter(col("record_no").isNotNull())
    passthrough_columns = ("file_id", "record_no", *carry)
    raw_df = records.selectExpr(
        *passthrough_columns,
        *(
            f"get(fields, places[{index}]) AS {quoted(name)}"
            for index, name in enumerate(columns)
        ),
    )

    def parse_column_sql(name: str) -> str:
        parser = (
            parse_number_sql if name in numeric_columns else csv_text.field_value_sql
        )
        return f"{parser(quoted(name))} AS {quoted(name)}"

    return raw_df.selectExpr(*passthrough_columns, *map(parse_column_sql, columns))


def read_songs(deliveries: DataFrame, report: Report) -> DataFrame:
    """Parse the songs in all readable files, and list each unreadable file and its reason in ``report``."""
    files = split_and_materialize(deliveries)
    report.listing("unreadable files", get_unreadable_files(files))
    return parse_records(files)


def _find_unscanned_files(scanned_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists but does not scan, so they can be reported as unreadable."""
    listed_df = create_small_table(
        scanned_df.sparkSession,
        {"file_id": [uri_to_path(uri) for uri in scanned_df.inputFiles()]},
    )
    unscanned_df = listed_df.selectExpr("string(file_id)").join(
        scanned_df.select("file_id"), "file_id", "left_anti"
    )
    return unscanned_df.withColumn("content", lit(b""))


def _load_folder(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    reader = (
        reader.format("binaryFile").schema(_FOLDER_SCHEMA).options(**_FOLDER_OPTIONS)
    )
    return read_or_fail(folder, lambda: reader.load(folder)).selectExpr(
        "path AS file_id", "content"
    )
