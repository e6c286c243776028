"""Missing value imputation, with fill values that are fitted once and can be applied to any DataFrame."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.numbers import double_literal, to_double_sql
from rankcast.operators.aggregates import column_means
from rankcast.operators.cleaning import present_columns, with_sql_columns
from rankcast.operators.ordering import exact_quantiles
from rankcast.operators.sketches import approximate_quantiles
from rankcast.sources.published import Snapshot, publish_metadata, require_snapshot


@dataclass(frozen=True)
class Fills:
    """Fitted fill values by column. Columns with no numeric values default to 0."""

    values: Mapping[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        """Parse the fitted columns present in ``df`` as doubles and impute their missing values."""

        def build_fill_sql(name: str) -> str:
            return f"coalesce({to_double_sql(df, name)}, {double_literal(self.values[name])})"

        return with_sql_columns(
            df,
            {name: build_fill_sql(name) for name in present_columns(df, self.values)},
        )

    def save(self, spark: SparkSession, path: str) -> Snapshot:
        """Publish the fill values to ``path``."""
        return publish_metadata(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Fills":
        """Load the fill values most recently saved to ``path``."""
        return cls(**require_snapshot(spark, path).facts)


def fit_means(df: DataFrame, columns: Sequence[str]) -> Fills:
    """Compute the means of the ``columns`` present in ``df``."""
    return Fills(column_means(df, present_columns(df, columns)))


def fit_medians(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> Fills:
    """Compute the medians of the ``columns`` present in ``df``. Exact medians interpolate, so 1, 2, 3, 10 gives 2.5."""
    columns = present_columns(df, columns)
    quantile_fn = approximate_quantiles if approximate else exact_quantiles
    medians = quantile_fn(df, columns, 0.5) if columns else {}
    return Fills({name: median or 0.0 for name, median in medians.items()})


def impute_mean(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Fills]:
    """Impute missing values with column means. Return the result and the fitted means for reuse on new data."""
    means = fit_means(df, columns)
    return means.transform(df), means


def impute_median(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> tuple[DataFrame, Fills]:
    """Impute missing values with column medians. Return the result and the fitted medians for reuse on new data."""
    medians = fit_medians(df, columns, approximate)
    return medians.transform(df), medians
