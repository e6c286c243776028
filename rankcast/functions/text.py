"""Missing-value markers, keyword matching and number formatting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, signum, when

from rankcast.functions.sql import string_literals_sql

# Values treated as missing in the song tables (exact match only).
MISSING_MARKERS = ("-", "")


def markers_to_null_sql(text: str, markers: Sequence[str]) -> str:
    """Build SQL that returns the string expression ``text``, or null if it equals one of ``markers``."""
    return (
        f"CASE WHEN {text} NOT IN ({string_literals_sql(markers)}) THEN {text} END"
        if markers
        else text
    )


def contains_keyword(text: Column, keyword: str, whole_word: bool = False) -> Column:
    """Check whether ``text`` contains ``keyword``, ignoring ASCII case; a whole word has no adjacent ASCII letter."""
    pattern = re.escape(keyword)
    if whole_word:
        pattern = f"(?<![a-z]){pattern}(?![a-z])"
    return text.rlike(f"(?i){pattern}")


def fixed_decimals(value: Column, digits: int) -> Column:
    """Format a double with exactly ``digits`` decimals, rounding its exact binary value half to even."""
    # The JVM formatter rounds exactly, except that it treats the double nearest to half a unit in the
    # last decimal place (0.0005 for three digits) as a tie.
    half_unit = float(f"5e-{digits + 1}")
    adjusted = when(
        F.abs(value) == half_unit, signum(value) * round(half_unit, digits)
    ).otherwise(value)
    return call_function("format_number", adjusted, lit(f"{0:.{digits}f}"))


def percentage(value: Column, digits: int = 2) -> Column:
    """Format a fraction as a percentage string, such as ``7.50%``."""
    return concat(fixed_decimals(value * 100, digits), lit("%"))
