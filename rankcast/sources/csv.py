"""Read and write CSV files of any size, with headers, using Spark's built-in CSV data source."""

import codecs
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, is_valid_utf8
from pyspark.sql.types import StringType, StructField, StructType

from rankcast.errors import InputError
from rankcast.functions import csv_text
from rankcast.functions.csv_text import (
    LATIN_1,
    NO_HEADER,
    RECORD_TOO_LONG,
    UNCLOSED_QUOTE,
    UTF_8,
    UTF_16,
    WINDOWS_1252,
)
from rankcast.functions.numbers import INTEGER_PATTERN, parse_number_sql
from rankcast.functions.sql import quoted, string_literals_sql
from rankcast.operators.cleaning import sentinels_to_null, union_all
from rankcast.operators.joins import lookup_join
from rankcast.operators.profiling import unpivot_as_text
from rankcast.sources.files import exists, escape_glob, uri_to_path
from rankcast.sources.published import (
    Snapshot,
    get_fixed_path_snapshot,
    publish_at_fixed_path,
)
from rankcast.sources.tables import read_or_fail, create_small_table
from rankcast.storage import new_shared_path, store_table

# Quotes inside a field are escaped by doubling; backslashes are literal characters.
_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# An explicit line separator stops Spark from auto-detecting one and from normalizing line breaks inside fields.
_MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
_EXPORT_OPTIONS = {**_QUOTING, **_MULTILINE_OPTIONS, "header": True, "encoding": UTF_8}

_ENCODINGS = {
    "utf-8": UTF_8,
    "ascii": UTF_8,
    "utf-16": UTF_16,
    "iso8859-1": LATIN_1,
    "cp1252": WINDOWS_1252,
}
_KIND_TO_SPARK_TYPE = {"integer": "bigint", "float": "double", "text": "string"}

_FILE, _SPLIT, _SERIAL, _FAULT, _SUSPECT = _BOOKKEEPING = (
    "_file",
    "_split",
    "_serial",
    "_fault",
    "_suspect",
)
_SOURCE_METADATA_EXPRS = (
    f"_metadata.file_path AS {_FILE}",
    f"_metadata.file_block_start AS {_SPLIT}",
    f"monotonically_increasing_id() AS {_SERIAL}",
)

# Spark's reader silently substitutes this character for malformed UTF-16.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class _FileGroup:
    """Files that share an encoding, header and multiline mode, and can therefore be read in one scan."""

    spark: SparkSession
    paths: list[str]
    encoding: str
    multiline: bool
    header: list[str]
    starts_blank: bool

    @property
    def names(self) -> list[str]:
        """Return the column names, suffixing empty or duplicate names with their position."""
        names = {}
        for position, name in enumerate(self.header, 1):
            unique_name = (
                name if name and name.lower() not in names else f"{name}_{position}"
            )
            names[unique_name.lower()] = unique_name
        return list(names.values())

    def records(self) -> DataFrame:
        """Read all fields as strings, with each record's source metadata and parse error, if any.

        Spark retains the raw text of a record whose field count differs from the schema's, provided that all
        columns are read. Adding one extra column makes this apply to every record except those with exactly
        one extra field.
        """
        schema = StructType(
            [
                StructField(name, StringType())
                for name in (*self.names, "_spare", "_raw")
            ]
        )
        reader = self.spark.read.schema(schema).options(
            **_QUOTING, **(_MULTILINE_OPTIONS if self.multiline else {})
        )
        df = reader.csv(
            self.paths,
            header=True,
            encoding=_get_spark_charset(self.encoding),
            columnNameOfCorruptRecord="_raw",
        )
        df = df.selectExpr(
            "*", *_SOURCE_METADATA_EXPRS, r"btrim(_raw, '\r\n') AS _record"
        )

        fields_sql = f"array({', '.join(map(quoted, self.names))})"
        if self.multiline:
            # With LF as the only separator, Spark keeps the CR of a CRLF and treats a leading CRLF as the header.
            fields_sql = rf"if(contains(array_join({fields_sql}, ''), '\r'), {csv_text.parse_fields_sql('_record')}, {fields_sql})"
        df = df.withColumn("_fields", F.expr(fields_sql)).filter(
            "_record IS DISTINCT FROM ''"
        )
        value_exprs = [
            _repair_encoding_sql(f"get(_fields, {index})", self.encoding)
            for index in range(len(self.header))
        ]
        if self.multiline and self.starts_blank:
            df = df.filter(
                f"array({', '.join(value_exprs)}) IS DISTINCT FROM array({string_literals_sql(self.header)})"
            )

        error_sql = f"""CASE
            WHEN NOT {csv_text.is_complete_record_sql("_record")} THEN '{UNCLOSED_QUOTE}'
            WHEN _raw IS NULL OR _spare IS NOT NULL OR {csv_text.has_extra_fields_sql("_record", str(len(self.header)))}
                THEN '{RECORD_TOO_LONG}' END"""
        has_replacement_char_sql = f"{_REPLACEMENT_CHAR in ''.join(self.header)} OR contains(_raw, '{_REPLACEMENT_CHAR}')"
        return df.selectExpr(
            *(
                f"{expr} AS {quoted(name)}"
                for expr, name in zip(value_exprs, self.names)
            ),
            _FILE,
            _SPLIT,
            _SERIAL,
            f"concat({_FILE}, ': ', {error_sql}) AS {_FAULT}",
            f"{self.encoding == UTF_16} AND ({has_replacement_char_sql}) AS {_SUSPECT}",
        )


def read_csv(
    spark: SparkSession,
    path: str,
    encoding: str | None = UTF_8,
    types: Mapping[str, str] | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Read a CSV file, folder or glob pattern into one typed DataFrame, matching columns by header name.

    ``encoding`` may be UTF-8, UTF-16, Latin-1 or Windows-1252, and records may end in LF or CRLF. Values in
    ``NULL_TOKENS`` are read as null. Columns not listed in ``types`` are inferred as bigint or double only if
    every value parses, so a single ``-`` keeps a column a string. ``row_key`` adds a 1-based row number
    column in file order. A missing or malformed file raises an ``InputError`` that names the file.

    Files are parsed once and materialized as a table in the shared folder. UTF-16 files and files with
    multiline fields are not splittable and are parsed by one task each; all others are split across tasks.
    """
    groups = _group_files(spark, path, encoding)
    records = store_table(
        union_all(group.records() for group in groups),
        new_shared_path(spark, "parsed csv"),
    )
    if any(group.encoding == UTF_16 for group in groups):
        _validate_utf16(records)
    inferred_types = _validate_and_infer_types(records)
    cleaned_df = sentinels_to_null(records, list(inferred_types), csv_text.NULL_TOKENS)
    cast_exprs = [
        _cast_column_sql(name, (types or {}).get(name, dtype))
        for name, dtype in inferred_types.items()
    ]
    if row_key is None or row_key.lower() in map(str.lower, inferred_types):
        return cleaned_df.selectExpr(*cast_exprs)
    return _number_in_file_order(
        cleaned_df.selectExpr(*cast_exprs, _FILE, _SPLIT, _SERIAL), row_key
    )


def read_csv_any_encoding(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Like ``read_csv``, but detect each file's encoding: UTF-16 if it has a BOM, UTF-8 if valid, else Latin-1."""
    return read_csv(spark, path, None, types, row_key)


def write_csv(df: DataFrame, folder: str) -> Snapshot:
    """Write ``df`` to ``<folder>/current`` as UTF-8 CSV files with headers, overwriting any previous output.

    Strings round-trip unchanged, except that empty strings and nulls are both written as empty fields.
    """
    writer = df.write.options(
        **_EXPORT_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return publish_at_fixed_path(
        df.sparkSession, folder, writer.csv, {"schema": df.schema.jsonValue()}
    )


def write_leaderboard(leaderboard: DataFrame, folder: str) -> Snapshot:
    """Like ``write_csv``, but write a single file sorted by ``rank``. Intended for tables with one row per country."""
    return write_csv(leaderboard.repartition(1).sortWithinPartitions("rank"), folder)


def read_written_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest ``write_csv`` output in ``folder`` with its original schema."""
    snapshot = get_fixed_path_snapshot(spark, folder)
    schema = StructType.fromJson(snapshot.facts["schema"])
    return spark.read.schema(schema).options(**_EXPORT_OPTIONS).csv(snapshot.path)


def _get_spark_charset(encoding: str) -> str:
    """Return the charset to pass to Spark. Windows-1252 is unsupported, so it is read as Latin-1 and repaired."""
    return LATIN_1 if encoding == WINDOWS_1252 else encoding


def _repair_encoding_sql(expr: str, encoding: str) -> str:
    return csv_text.as_windows_1252_sql(expr) if encoding == WINDOWS_1252 else expr


def _normalize_encoding(name: str) -> str:
    try:
        return _ENCODINGS[codecs.lookup(name).name]
    except LookupError:
        raise InputError(
            f"the encoding {name} is not one of {', '.join(sorted(set(_ENCODINGS.values())))}"
        ) from None


def _group_files(
    spark: SparkSession, path: str, encoding: str | None
) -> list[_FileGroup]:
    """Group files by encoding, multiline mode and header, using one splittable scan that yields a small row per file."""
    requested_encoding = encoding and _normalize_encoding(encoding)
    lines = read_or_fail(
        path,
        lambda: spark.read.text(escape_glob(path) if exists(spark, path) else path),
    )
    position_sql = f"struct({_SPLIT}, {_SERIAL})"
    first_line_sql = (
        f"min_by(CAST(value AS BINARY), if(value = '', NULL, {position_sql}))"
    )
    file_stats = (
        lines.selectExpr("value", *_SOURCE_METADATA_EXPRS)
        .groupBy(_FILE)
        .agg(
            F.expr(
                f"concat(md5({first_line_sql}), min_by(value = '', {position_sql}))"
            ).alias("header_digest"),
            F.expr(csv_text.has_utf16_bom_sql(first_line_sql)).alias("utf16"),
            bool_and(is_valid_utf8("value")).alias("utf8"),
            bool_and(F.expr(csv_text.is_complete_record_sql("value"))).alias(
                "whole_lines"
            ),
        )
    )
    paths_by_group = defaultdict(list)
    for file in sorted(file_stats.filter("header_digest IS NOT NULL").collect()):
        charset = requested_encoding or (
            UTF_16 if file.utf16 else UTF_8 if file.utf8 else LATIN_1
        )
        if charset == UTF_8 and not file.utf8:
            raise InputError(
                f"cannot read {uri_to_path(file[_FILE])}: it is not well-formed {UTF_8}"
            )
        multiline = charset == UTF_16 or not file.whole_lines
        paths_by_group[charset, multiline, file.header_digest].append(
            escape_glob(uri_to_path(file[_FILE]))
        )
    if not paths_by_group:
        raise InputError(f"cannot read {path}: {NO_HEADER}")
    return [
        _FileGroup(
            spark, paths, charset, multiline, *_read_header(spark, paths[0], charset)
        )
        for (charset, multiline, _), paths in paths_by_group.items()
    ]


def _read_header(
    spark: SparkSession, path: str, encoding: str
) -> tuple[list[str], bool]:
    """Return the fields of the file's first non-empty line, and whether a blank CRLF line precedes it.

    Uses Spark's CSV source because the text source has no encoding option.
    """
    reader = spark.read.schema("line string").options(**_MULTILINE_OPTIONS)
    lines = reader.csv(
        path, sep="\x1f", quote="", encoding=_get_spark_charset(encoding)
    )
    line_sql = _repair_encoding_sql(r"regexp_replace(line, '\r$', '')", encoding)
    lines = lines.selectExpr(
        f"{line_sql} AS line", "monotonically_increasing_id() > 0 AS starts_blank"
    ).filter("line != ''")
    header_row = lines.selectExpr(
        f"{csv_text.parse_fields_sql('line')} AS fields",
        f"{csv_text.is_complete_record_sql('line')} AS whole",
        "starts_blank",
    ).first()
    if header_row is None or not header_row.whole:
        raise InputError(f"cannot read {path}: {NO_HEADER}")
    return header_row.fields, header_row.starts_blank


def _validate_utf16(records: DataFrame) -> None:
    """Validate the raw bytes of files that produced a replacement character, since valid text can also contain one."""
    if suspect_paths := [
        escape_glob(uri_to_path(uri))
        for (uri,) in records.filter(_SUSPECT).select(_FILE).distinct().collect()
    ]:
        binary_df = records.sparkSession.read.format("binaryFile").load(suspect_paths)
        if (
            invalid_file := binary_df.filter(
                F.expr(csv_text.detect_encoding_sql("content")) != UTF_16
            )
            .select("path")
            .first()
        ):
            raise InputError(
                f"cannot read {invalid_file.path}: it is not well-formed {UTF_16}"
            )


def _validate_and_infer_types(records: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of every column in a single pass, raising ``InputError`` on a malformed record."""
    names = [name for name in records.columns if name not in _BOOKKEEPING]
    unpivoted_df = sentinels_to_null(
        unpivot_as_text(records, names, [_FAULT]), ["value"], csv_text.NULL_TOKENS
    )
    float_index = csv_text.FIELD_TYPES.index("float")
    is_long_integer_sql = (
        f"octet_length(value) > 18 AND value RLIKE r'{INTEGER_PATTERN}'"
    )
    type_index_sql = f"if({is_long_integer_sql} AND try_cast(value AS BIGINT) IS NULL, {float_index}, {csv_text.infer_field_type_sql('value')})"
    column_stats = (
        unpivoted_df.groupBy("column_name", _FAULT)
        .agg(F.max(F.expr(type_index_sql)).alias("kind"))
        .groupBy("column_name")
        .agg(F.max("kind"), F.min(_FAULT))
    )
    field_types = dict.fromkeys(names, "float")
    for name, widest_type_index, error in column_stats.collect():
        if error:
            raise InputError(f"cannot read {error}")
        if widest_type_index is not None:
            field_types[name] = csv_text.FIELD_TYPES[widest_type_index]
    return {
        name: _KIND_TO_SPARK_TYPE[field_type]
        for name, field_type in field_types.items()
    }


def _cast_column_sql(name: str, dtype: str) -> str:
    value = (
        parse_number_sql(quoted(name))
        if dtype == "double"
        else f"try_cast({quoted(name)} AS {dtype})"
    )
    return f"{value} AS {quoted(name)}"


def _number_in_file_order(df: DataFrame, row_key: str) -> DataFrame:
    """Add row numbers without sorting: IDs are consecutive within a file split, so each split needs one offset."""
    names = [quoted(name) for name in df.columns if name not in _BOOKKEEPING]
    splits = sorted(df.groupBy(_FILE, _SPLIT).agg(F.min(_SERIAL), count("*")).collect())
    if not splits:
        return df.select(col(_SERIAL).alias(row_key), *names)
    offsets, next_row_number = [], 1
    for _, _, min_id, row_count in splits:
        offsets.append(next_row_number - min_id)
        next_row_number += row_count
    files, split_starts, *_ = zip(*splits)
    offsets_df = create_small_table(
        df.sparkSession, {_FILE: files, _SPLIT: split_starts, "_shift": offsets}
    )
    joined_df = lookup_join(df, offsets_df, [_FILE, _SPLIT])
    return joined_df.select((col(_SERIAL) + col("_shift")).alias(row_key), *names)
