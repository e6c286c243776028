"""Shared test helpers for building small DataFrames and comparing results."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples, or scalar values for a single-column schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        dict(zip(arrow_schema.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect a dict that maps the ``key`` column to the ``value`` column."""
    return dict(df.select(key, value).collect())


def collect_keys_where(df: DataFrame, condition: str, key: str = "entry_id") -> list:
    """Collect the sorted keys of the rows that match a SQL condition."""
    return [row[0] for row in collect_sorted_rows(df.where(condition), key)]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string, without truncating expressions."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .treeString(True, False, 10_000, False, False)
    )


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross or nested loop joins, Python UDFs or unpartitioned windows."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"\n     got {got}\nexpected {wanted}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir, ignore_other_columns: bool = False
) -> None:
    """Assert that ``df`` has the same schema and rows as DuckDB's result for ``sql`` over ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            parquet_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{parquet_glob}'"
            )
        expected = connection.sql(sql)
        df = df.select(*expected.columns) if ignore_other_columns else df
        expected_schema = list(zip(expected.columns, map(str, expected.types)))
        assert [
            (name, _to_duckdb_type(dtype)) for name, dtype in df.dtypes
        ] == expected_schema
        assert_same_rows(df.collect(), expected.fetchall())


def _to_duckdb_type(spark_type: str) -> str:
    if spark_type.startswith("array<"):
        return (
            _to_duckdb_type(spark_type.removeprefix("array<").removesuffix(">")) + "[]"
        )
    return _DUCKDB_TYPES.get(spark_type, spark_type.upper())


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
