"""Training label generation. Each operator adds one integer column, named ``label`` by default."""

from functools import partial
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rankcast.functions.draws import SEED, hash_bernoulli
from rankcast.functions.numbers import exact_fraction, to_flag, number, truncate_to_long
from rankcast.operators.cleaning import present_columns
from rankcast.operators.ordering import exact_quantiles, compute_order_statistics
from rankcast.operators.sketches import approximate_quantiles
from rankcast.reporting import log

LABEL = "label"

TOP_TEN, PODIUM = 10, 3

# When places are unavailable, the highest-scoring or most recent 30 percent of songs are labelled positive.
POINTS_QUANTILE = 0.7
RECENT_FRACTION = 0.3
CONTROL_PROBABILITY = 0.3

# Candidate label source columns, in order of preference.
LABEL_SOURCES = (
    "final_place",
    "final_total_points",
    "qualified_10",
    "winner",
    "place",
    "year",
)
RANDOM_SOURCE = "random"

# Labels derived from these sources carry no information about success.
WEAK_SOURCES = ("year", RANDOM_SOURCE)


def label_winner(
    df: DataFrame, place: str = "final_place", output: str = LABEL
) -> DataFrame:
    """Label first place as 1 and all other rows, including those with a missing place, as 0."""
    return df.withColumn(output, to_flag(number(df, place) == 1))


def label_top_n(
    df: DataFrame, place: str = "final_place", n: int = TOP_TEN, output: str = LABEL
) -> DataFrame:
    """Label the top ``n`` places as 1 and all other rows, including those with a missing place, as 0."""
    return df.withColumn(output, to_flag(number(df, place) <= n))


def label_from_flag(df: DataFrame, source: str, output: str = LABEL) -> DataFrame:
    """Use a flag column as the label, truncating toward zero and treating missing values as 0."""
    return df.withColumn(output, truncate_to_long(number(df, source)))


def label_quantile(
    df: DataFrame,
    measure: str,
    q: float = POINTS_QUANTILE,
    approximate: bool = False,
    output: str = LABEL,
    threshold_output: str | None = None,
) -> DataFrame:
    """Label rows as 1 where ``measure`` (0 if missing) is at or above its ``q`` quantile. Ties get the same label."""
    value = number(df, measure, 0)
    quantile_fn = approximate_quantiles if approximate else exact_quantiles
    threshold = lit(
        quantile_fn(df.select(value.alias("value")), ["value"], q)["value"]
    ).cast("double")
    if threshold_output:
        df = df.withColumn(threshold_output, threshold)
    return df.withColumn(output, to_flag(value >= threshold))


def label_recent(
    df: DataFrame,
    period: str = "year",
    fraction: float = RECENT_FRACTION,
    output: str = LABEL,
) -> DataFrame:
    """Label rows as 1 if their period occurs in the most recent ``fraction`` of all rows. Periods are never split."""

    def get_cutoff_ranks(row_count: int, non_null_count: int) -> list[int]:
        recent_count = floor(exact_fraction(fraction) * row_count)
        return [max(non_null_count - recent_count, 0)] if recent_count else []

    values_by_rank = compute_order_statistics(df, [period], get_cutoff_ranks)[
        period
    ].values
    cutoff = lit(min(values_by_rank.values(), default=None))
    return df.withColumn(output, to_flag(number(df, period) >= cutoff))


def label_random(
    df: DataFrame,
    *keys: str,
    p: float = CONTROL_PROBABILITY,
    seed: int = SEED,
    output: str = LABEL
) -> DataFrame:
    """Add a reproducible random label that is 1 with probability ``p``, for negative control runs."""
    return df.withColumn(
        output, to_flag(hash_bernoulli(keys, p, "control label", seed))
    )


def label_auto(df: DataFrame, key: str, output: str = LABEL) -> DataFrame:
    """Label by the first ``LABEL_SOURCES`` column in ``df``, falling back to random labels. Warn on weak sources."""
    source = next(iter(present_columns(df, LABEL_SOURCES)), RANDOM_SOURCE)
    if source in WEAK_SOURCES:
        log.warning(
            "there is no outcome column; labels by '%s' say nothing about success",
            source,
        )
    if source == RANDOM_SOURCE:
        return label_random(df, key, output=output)
    label_fns = {
        "final_place": partial(label_top_n, n=TOP_TEN),
        "final_total_points": label_quantile,
        "qualified_10": label_from_flag,
        "winner": label_from_flag,
        "place": partial(label_top_n, n=PODIUM),
        "year": label_recent,
    }
    return label_fns[source](df, source, output=output)
