"""Helpers for quoting identifiers and escaping literals in Spark SQL.

Operators that touch dozens of columns build each expression as a SQL string, which takes one
JVM call instead of one call per operation.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier; it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name``, without treating dots as nested field access."""
    return col(quoted(name))


def text_literal(value: str) -> str:
    """Escape ``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literals_sql(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated SQL string literals."""
    return ", ".join(map(text_literal, values))


def array_literal(values: Iterable[float | str | dict], element_type: str) -> Column:
    """Build a constant array column of any length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
