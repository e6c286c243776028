"""Z-score standardization, fitted on one DataFrame and applicable to any other."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.numbers import double_literal, to_double_sql
from rankcast.operators.aggregates import column_moments
from rankcast.operators.cleaning import present_columns, with_sql_columns
from rankcast.sources.published import Snapshot, publish_metadata, require_snapshot


@dataclass(frozen=True)
class Scaler:
    """Fitted means and population standard deviations. Zero-variance columns use a deviation of 1."""

    means: Mapping[str, float]
    deviations: Mapping[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with (value - mean) / stddev, preserving nulls."""

        def build_zscore_sql(name: str) -> str:
            mean = double_literal(self.means[name])
            stddev = double_literal(self.deviations[name])
            return f"({to_double_sql(df, name)} - {mean}) / {stddev}"

        return with_sql_columns(
            df,
            {name: build_zscore_sql(name) for name in present_columns(df, self.means)},
        )

    def save(self, spark: SparkSession, folder: str) -> Snapshot:
        """Publish the means and standard deviations to ``folder``."""
        return publish_metadata(spark, folder, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scaler":
        """Load the latest scaler saved in ``folder``."""
        return cls(**require_snapshot(spark, folder).facts)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler from the mean and standard deviation of each column's numeric values."""
    moments = column_moments(df, columns)
    return Scaler(
        {name: stats.mean for name, stats in moments.items()},
        {name: stats.deviation or 1.0 for name, stats in moments.items()},
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Scaler]:
    """Return ``df`` with ``columns`` standardized, and the fitted scaler for use on new data."""
    scaler = fit_scaler(df, columns)
    return scaler.transform(df), scaler
