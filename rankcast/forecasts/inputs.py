"""Load and merge the source tables for a forecast."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.csv_text import LATIN_1
from rankcast.operators.cleaning import rename_columns, to_numeric
from rankcast.operators.joins import auto_join
from rankcast.operators.profiling import count_nulls
from rankcast.parallel import run_concurrently
from rankcast.reporting import Report
from rankcast.schema import ENTRY_KEY, ROSTER_TYPES, SOURCE_TYPES
from rankcast.sources.csv import read_csv
from rankcast.sources.tables import read_optional, read_table, create_small_table

# Countries used when no roster is provided, in roster order. Each tuple holds the name, the region and
# a flag that is 1 if the country qualifies automatically for the final.
DEFAULT_ROSTER = (
    ("Germany", "Western Europe", 1),
    ("France", "Western Europe", 1),
    ("Italy", "Southern Europe", 1),
    ("Spain", "Southern Europe", 1),
    ("United Kingdom", "Western Europe", 1),
    ("Sweden", "Northern Europe", 0),
    ("Norway", "Northern Europe", 0),
    ("Netherlands", "Western Europe", 0),
    ("Australia", "Oceania", 0),
    ("Ukraine", "Eastern Europe", 0),
    ("Poland", "Eastern Europe", 0),
    ("Finland", "Northern Europe", 0),
    ("Denmark", "Northern Europe", 0),
    ("Belgium", "Western Europe", 0),
    ("Switzerland", "Western Europe", 0),
    ("Austria", "Western Europe", 0),
    ("Portugal", "Southern Europe", 0),
    ("Greece", "Southern Europe", 0),
    ("Cyprus", "Southern Europe", 0),
    ("Malta", "Southern Europe", 0),
)

# Fallback host when no source has a host column.
DEFAULT_HOST = "Switzerland"


@dataclass(frozen=True)
class Sources:
    """Source tables: past songs keyed by a unique ``entry_id``, contests by year, and regions by country.

    A missing or unreadable source raises an error naming it, or loads as an empty table if ``optional`` is set.
    """

    entries: DataFrame
    contests: DataFrame
    countries: DataFrame

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, optional: bool = False
    ) -> "Sources":
        """Read the three Parquet tables from ``data_dir``."""
        return cls._read_each(spark, partial(read_table, spark, data_dir), optional)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        entries: str,
        contests: str,
        countries: str,
        encoding: str | None = LATIN_1,
        optional: bool = False,
    ) -> "Sources":
        """Read three CSV files or folders with headers. If ``encoding`` is None, it is detected per file.

        Column names are lowercased and years are parsed as numbers. Songs without an ``entry_id`` are
        numbered in file order.
        """
        paths = {"entries": entries, "contests": contests, "countries": countries}

        def read_csv_source(name: str) -> DataFrame:
            row_key = ENTRY_KEY if name == "entries" else None
            raw_df = read_csv(spark, str(paths[name]), encoding, row_key=row_key)
            renamed_df = rename_columns(
                raw_df, {header: header.lower() for header in raw_df.columns}
            )
            return to_numeric(renamed_df, ["year"])

        return cls._read_each(spark, read_csv_source, optional)

    def by_name(self) -> dict[str, DataFrame]:
        """Return the source DataFrames keyed by name."""
        return {
            "entries": self.entries,
            "contests": self.contests,
            "countries": self.countries,
        }

    @classmethod
    def _read_each(
        cls, spark: SparkSession, read_fn: Callable[[str], DataFrame], optional: bool
    ) -> "Sources":
        def read_source(name: str) -> DataFrame:
            return (
                read_optional(spark, partial(read_fn, name), SOURCE_TYPES[name])
                if optional
                else read_fn(name)
            )

        return cls(
            *run_concurrently(
                spark, *(partial(read_source, name) for name in SOURCE_TYPES)
            )
        )


def build_default_roster(spark: SparkSession) -> DataFrame:
    """Build a roster DataFrame from ``DEFAULT_ROSTER``."""
    countries, regions, auto_qualifier_flags = zip(*DEFAULT_ROSTER)
    positions = range(1, len(countries) + 1)
    return create_small_table(
        spark,
        dict(zip(ROSTER_TYPES, (countries, positions, auto_qualifier_flags, regions))),
    )


def merge_sources(
    sources: Sources, report: Report, attach_unkeyed: bool = True
) -> DataFrame:
    """Join all non-empty sources into one wide table, reporting each table's shape and the result's null counts."""
    spark = sources.entries.sparkSession
    source_dfs = sources.by_name()
    row_counts = dict(
        zip(
            source_dfs,
            run_concurrently(spark, *(df.count for df in source_dfs.values())),
        )
    )
    for name, df in source_dfs.items():
        report.note(name, {"rows": row_counts[name], "columns": df.columns})
    merged_df = auto_join(
        sources.contests,
        sources.countries,
        sources.entries,
        row_counts=(
            row_counts["contests"],
            row_counts["countries"],
            row_counts["entries"],
        ),
        attach_unkeyed=attach_unkeyed,
    )
    null_counts = count_nulls(merged_df, markers=()).collect()
    report.note(
        "merged table", {"rows": null_counts[0].row_count, "columns": merged_df.columns}
    )
    report.note(
        "columns with nulls",
        {row.column_name: row.null_count for row in null_counts if row.null_count},
    )
    return merged_df
