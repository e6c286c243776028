"""SQL expressions for parsing CSV files stored in a table column, where Spark's file reader cannot be used.

Fields are comma-separated, and records end with LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes; other quotes and backslashes are literal. All regex quantifiers
are possessive, so matching takes linear time and constant stack space regardless of file size.

Each function takes and returns SQL expression strings, so it can also be used inside a SQL lambda.
"""

from rankcast.functions.numbers import INTEGER_PATTERN, is_number_sql
from rankcast.functions.text import markers_to_null_sql

UTF_8 = "UTF-8"
UTF_16 = "UTF-16"
LATIN_1 = "ISO-8859-1"
WINDOWS_1252 = "windows-1252"

# Windows-1252 maps Latin-1's C1 control range to quotes, dashes and letters, except for five undefined bytes.
_CP1252_UNDEFINED_BYTES = b"\x81\x8d\x8f\x90\x9d"
_CP1252_DEFINED_BYTES = bytes(range(0x80, 0xA0)).translate(
    None, _CP1252_UNDEFINED_BYTES
)

# Reasons a file can fail to parse.
NO_HEADER = "no header"
UNCLOSED_QUOTE = "unclosed quote"
RECORD_TOO_LONG = "record with more fields than the header"

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# Inferable field types, from narrowest to widest. A column takes the widest type among its fields.
FIELD_TYPES = ("integer", "float", "text")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Skips empty lines, then matches a record without quotes, any other record, or all remaining text.
# The last alternative applies only when a quote is never closed.
_NEXT_RECORD_PATTERN = (
    rf'\G(?:\r?\n)*+(?!\z)((?:[^"\r\n]++|{_RECORD_PATTERN})(?=\r?\n|\z)|[\s\S]++)'
)

# Matches bytes decoded as Latin-1: a byte-order mark, then complete code units with paired surrogates.
_VALID_UTF16_PATTERN = (
    r"(?s)\A(?:\xFF\xFE(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"
    r"|\xFE\xFF(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+)\z"
)


def has_utf16_bom_sql(content: str) -> str:
    """Check whether the bytes start with a UTF-16 byte-order mark."""
    return f"substring({content}, 1, 2) IN (X'FFFE', X'FEFF')"


def detect_encoding_sql(content: str) -> str:
    """Return the first of UTF-16, UTF-8 and Latin-1 that decodes the bytes losslessly."""
    return f"""CASE
        WHEN {has_utf16_bom_sql(content)} AND decode({content}, '{LATIN_1}') RLIKE r'{_VALID_UTF16_PATTERN}'
            THEN '{UTF_16}'
        WHEN is_valid_utf8(CAST({content} AS STRING)) THEN '{UTF_8}'
        ELSE '{LATIN_1}' END"""


def looks_like_windows_1252_sql(text: str) -> str:
    """Check whether text decoded as Latin-1 has C1 control characters, all of them defined in Windows-1252."""
    has_defined, has_undefined = (
        f"{text} RLIKE '[{codes.decode(LATIN_1)}]'"
        for codes in (_CP1252_DEFINED_BYTES, _CP1252_UNDEFINED_BYTES)
    )
    return f"({has_defined} AND NOT {has_undefined})"


def as_windows_1252_sql(text: str) -> str:
    """Reinterpret text decoded as Latin-1 as Windows-1252."""
    return f"translate({text}, '{_CP1252_DEFINED_BYTES.decode(LATIN_1)}', '{_CP1252_DEFINED_BYTES.decode(WINDOWS_1252)}')"


def decode_text_sql(content: str, encoding: str) -> str:
    """Decode the bytes to a string, stripping any leading byte-order mark."""
    return f"""CASE {encoding}
        WHEN '{UTF_16}' THEN decode({content}, '{UTF_16}')
        WHEN '{UTF_8}'
            THEN CAST(if(substring({content}, 1, 3) = X'EFBBBF', substring({content}, 4), {content}) AS STRING)
        ELSE decode({content}, '{LATIN_1}') END"""


def split_records_sql(text: str) -> str:
    """Split the text into records, header first. An unclosed quote leaves the last record incomplete."""
    return f"regexp_extract_all({text}, r'{_NEXT_RECORD_PATTERN}', 1)"


def is_complete_record_sql(record: str) -> str:
    """Check whether every quoted field in the record is closed."""
    return (
        rf"""(NOT contains({record}, '"') OR {record} RLIKE r'\A{_RECORD_PATTERN}\z')"""
    )


def parse_fields_sql(record: str) -> str:
    """Split the record into fields and unquote them."""
    quoted_pattern = rf'\A"({_QUOTED_CONTENT_PATTERN})"'
    unquoted = f"""concat(
        replace(regexp_extract(field, r'{quoted_pattern}', 1), '""', '"'),
        regexp_replace(field, r'{quoted_pattern}', ''))"""
    return f"""if(
        contains({record}, '"'),
        transform({_raw_fields_sql(record)}, field -> if(startswith(field, '"'), {unquoted}, field)),
        split({record}, ','))"""


def has_extra_fields_sql(record: str, max_fields: str) -> str:
    """Check whether the record has more than ``max_fields`` fields; a comma count short-circuits most records."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ',', ''))"
    return f"({comma_count} >= {max_fields} AND size({_raw_fields_sql(record)}) > {max_fields})"


def field_value_sql(field: str) -> str:
    """Return the field, or null if it is one of ``NULL_TOKENS``."""
    return markers_to_null_sql(field, NULL_TOKENS)


def infer_field_type_sql(value: str) -> str:
    """Return the index in ``FIELD_TYPES`` of the narrowest type that fits the value, or null for a null value."""
    return f"""CASE
        WHEN {value} RLIKE r'{INTEGER_PATTERN}' THEN 0
        WHEN {is_number_sql(value)} THEN 1
        WHEN {value} IS NOT NULL THEN 2 END"""


def _raw_fields_sql(record: str) -> str:
    return rf"regexp_extract_all(concat({record}, ','), r'\G({_FIELD_PATTERN}),', 1)"
