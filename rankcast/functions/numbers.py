"""Numeric parsing and null-safe arithmetic for dirty data."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, try_divide, typeof, when
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from rankcast.functions.sql import quoted

DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def finite_or_null_sql(value: str) -> str:
    """Build SQL that returns the double ``value``, or null if it is NaN or infinite.

    A finite number modulo infinity is unchanged, and anything else gives NaN. Referencing the value only once
    keeps the generated code for a wide table small enough for the JVM to compile.
    """
    return f"nanvl({value} % double('Infinity'), NULL)"


def parse_number_sql(text: str) -> str:
    """Build SQL that parses the string expression ``text`` as a finite decimal number, or null if invalid.

    A cast alone would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal floats.
    """
    return finite_or_null_sql(
        f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN try_cast({text} AS DOUBLE) END"
    )


def is_number_sql(text: str) -> str:
    """Build SQL that checks whether the string expression ``text`` is a finite decimal number."""
    return f"({parse_number_sql(text)} IS NOT NULL)"


def to_number_sql(df: DataFrame, col_name: str) -> str:
    """Build SQL that converts a column to a finite number or null. Strings are parsed; integers keep their type."""
    col_sql = quoted(col_name)
    data_type = df.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return parse_number_sql(col_sql)
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null_sql(col_sql)
    if isinstance(data_type, NumericType):
        return col_sql
    return f"CAST({col_sql} AS DOUBLE)"


def to_double_sql(df: DataFrame, col_name: str) -> str:
    """Build SQL that converts a column to a finite double or null."""
    return f"CAST({to_number_sql(df, col_name)} AS DOUBLE)"


def double_literal(value: float) -> str:
    """Format ``value`` as a SQL literal that round-trips to the same double."""
    return f"double('{float(value)!r}')"


def number(df: DataFrame, col_name: str, default: float | None = None) -> Column:
    """Convert a column to a finite number, using ``default`` for null or invalid values."""
    parsed = expr(to_number_sql(df, col_name))
    return parsed if default is None else coalesce(parsed, lit(default))


def truncate_to_long(value: Column) -> Column:
    """Truncate ``value`` toward zero, returning 0 for null or on 64-bit overflow."""
    # A cast alone would clamp the double 2**63 to the maximum bigint.
    in_range = (typeof(value) == "bigint") | (value < 2.0**63)
    return coalesce(when(in_range, value.try_cast("bigint")), lit(0))


def to_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 otherwise; never null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def exact_fraction(value: float) -> Fraction:
    """Convert a decimal parameter to an exact fraction, so that 0.7 of 10 rows is exactly 7."""
    return Fraction(str(value))
