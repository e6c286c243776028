"""DuckDB SQL fragments shared across job queries."""

from collections.abc import Callable, Iterable

from rankcast.schema import INTEGER_COLUMNS

FINALISTS_SQL = """(
    SELECT * FROM entries
    WHERE year IS NOT NULL AND country IS NOT NULL AND final_total_points IS NOT NULL)"""

TOP_TEN_SQL = "coalesce(final_place <= 10, false)::INTEGER"
TOP_THREE_SQL = "coalesce(final_place <= 3, false)::INTEGER"


def select_list_sql(
    names: Iterable[str], build_expr: Callable[[str], str], suffix: str = ""
) -> str:
    """Build a SELECT list that applies ``build_expr`` to each column, aliased to its name plus ``suffix``."""
    return ",\n    ".join(f"{build_expr(name)} AS {name}{suffix}" for name in names)


def union_sql(names: Iterable[str], build_query: Callable[[str], str]) -> str:
    """Build one query per name and combine them with UNION ALL."""
    return "\nUNION ALL\n".join(map(build_query, names))


def parsed(name: str) -> str:
    """Return SQL that casts a numeric column to double; strings that are not finite decimals become null."""
    if name in INTEGER_COLUMNS:
        return f"{name}::DOUBLE"
    is_decimal = rf"regexp_full_match({name}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    value = f"TRY_CAST(trim({name}) AS DOUBLE)"
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def zero_filled(name: str) -> str:
    """Return SQL that parses a numeric column and fills nulls with 0."""
    return f"coalesce({parsed(name)}, 0)"


def mean_filled(name: str) -> str:
    """Return SQL that parses a numeric column and fills nulls with its mean, or 0 if all values are null."""
    return f"coalesce({parsed(name)}, avg({parsed(name)}) OVER (), 0)"


def whole(name: str) -> str:
    """Return SQL that truncates a numeric column toward zero; nulls and values that overflow BIGINT become 0."""
    value = (
        name
        if name in INTEGER_COLUMNS
        else f"TRY_CAST(trunc({parsed(name)}) AS BIGINT)"
    )
    return f"coalesce({value}, 0)"


def unmarked(name: str) -> str:
    """Return SQL that replaces the sentinels '-' and '' in a string column with null."""
    return f"nullif(nullif({name}, '-'), '')"


def category(name: str) -> str:
    """Return SQL that replaces nulls and sentinels in a string column with 'Unknown'."""
    return f"coalesce({unmarked(name)}, 'Unknown')"


def ordinal_code_sql(value: str) -> str:
    """Return SQL that encodes a value as its zero-based index among the sorted distinct values."""
    return f"dense_rank() OVER (ORDER BY {value}) - 1"
