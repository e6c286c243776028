"""Univariate feature selection using ANOVA F-scores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from rankcast.functions.numbers import safe_divide
from rankcast.functions.sql import array_literal, column
from rankcast.operators.cleaning import unpivot_numeric, present_columns
from rankcast.operators.imputation import Fills, fit_means
from rankcast.parallel import run_concurrently
from rankcast.sources.tables import create_small_table

# Scores equal to this many significant digits are tied; further digits depend on floating-point summation order.
_SIGNIFICANT_DIGITS = 10


def anova_f_scores(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    means: Fills | None = None,
    one_pass: bool = False,
) -> DataFrame:
    """Compute the one-way ANOVA ``f_score`` of each ``feature``, imputing nulls with the feature mean.

    The score is null for a constant feature, a single class or one row per class, and infinite if the feature
    is constant within every class. Values are centred first, so a large offset does not reduce precision. Passing
    fitted ``means`` saves a pass. So does ``one_pass``, which centres the sums instead: this is equally exact for
    integers, but fractional values lose as many digits as their offset exceeds their spread in orders of magnitude.
    """
    means = means or (
        Fills(dict.fromkeys(features, 0.0)) if one_pass else fit_means(df, features)
    )
    centres = array_literal([means.values[name] for name in features], "double")
    class_stats_df = (
        unpivot_numeric(df, features, [label])
        .withColumn("value", col("value") - get(centres, "slot"))
        .groupBy("slot", column(label))
        .agg(
            count("*").alias("size"),
            count("value").alias("known"),
            zeroifnull(F.sum("value")).alias("total"),
            zeroifnull(var_pop("value")).alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .transform(_impute_class_stats)
    )
    size, mean = col("size"), col("mean")
    k, n = count("*"), F.sum(size)
    ss_between = greatest(
        F.sum(size * mean * mean) - F.sum(size * mean) ** 2 / n, lit(0.0)
    )
    ss_within = F.sum(
        when(col("least") < col("greatest"), size * col("variance")).otherwise(0.0)
    )
    is_defined = (F.min("least") < F.max("greatest")) & (k > 1) & (n > k)
    f_ratio = when(
        ss_within > 0, try_divide(ss_between * (n - k), ss_within * (k - 1))
    ).otherwise(float("inf"))
    scores_df = class_stats_df.groupBy("slot").agg(
        when(is_defined, nanvl(f_ratio, lit(None))).alias("f_score")
    )
    feature_names_df = create_small_table(
        df.sparkSession, {"slot": range(len(features)), "feature": features}
    )
    return feature_names_df.join(scores_df, "slot", "left").select("feature", "f_score")


def select_k_best(
    df: DataFrame | Sequence[DataFrame],
    features: Sequence[str],
    label: str,
    k: int = 15,
    means: Fills | None = None,
    one_pass: bool = False,
) -> list[str]:
    """Return the ``k`` features with the highest F-scores, in their original order.

    Undefined scores rank last, and ties go to the later feature. A wide table may be passed as several DataFrames,
    each containing all rows, the label and a subset of the features.
    """

    def collect_scores(
        batch_df: DataFrame, names: Sequence[str]
    ) -> dict[str, float | None]:
        return dict(anova_f_scores(batch_df, names, label, means, one_pass).collect())

    if isinstance(df, DataFrame):
        scores = collect_scores(df, features)
    else:
        results = run_concurrently(
            df[0].sparkSession,
            *(
                partial(collect_scores, batch_df, present_columns(batch_df, features))
                for batch_df in df
            ),
        )
        scores = {
            name: score
            for batch_scores in results
            for name, score in batch_scores.items()
        }

    def sort_key(index: int) -> tuple[float, int]:
        score = scores[features[index]]
        return (
            -1.0 if score is None else float(f"{score:.{_SIGNIFICANT_DIGITS}g}")
        ), index

    top_indices = sorted(range(len(features)), key=sort_key, reverse=True)[:k]
    return [features[index] for index in sorted(top_indices)]


def _impute_class_stats(classes: DataFrame) -> DataFrame:
    """Adjust per-class statistics for mean imputation. The output ``mean`` is relative to the overall feature mean."""
    feature_window = Window.partitionBy("slot")
    size = col("size")
    non_null_count = col("known")
    overall_mean = safe_divide(
        F.sum("total").over(feature_window), F.sum(non_null_count).over(feature_window)
    )
    fill = least(
        greatest(overall_mean, F.min("least").over(feature_window)),
        F.max("greatest").over(feature_window),
    )
    # Centre on the rounded mean so that integer sums stay exact.
    centred_df = classes.withColumn("fill", fill).withColumn(
        "total", col("total") - non_null_count * rint("fill")
    )
    mean_diff = safe_divide(col("total"), non_null_count) - overall_mean
    imputed_value = when(non_null_count < size, col("fill"))
    return centred_df.select(
        "slot",
        size,
        (mean_diff * non_null_count / size).alias("mean"),
        (
            (col("variance") + mean_diff * mean_diff * (size - non_null_count) / size)
            * non_null_count
            / size
        ).alias("variance"),
        least("least", imputed_value).alias("least"),
        greatest("greatest", imputed_value).alias("greatest"),
    )
