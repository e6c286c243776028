"""Exact, deterministic train/test splits and class weights, without shuffling the table.

The test rows of each class are those with the lowest key hashes. A histogram of hash prefixes locates the
bucket in which the class's quota is reached, and only that bucket is sorted. This yields one cutoff per
class, which is used to flag rows in a plain projection.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from math import ceil
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import coalesce, col, lit, row_number, shiftright, when

from rankcast.errors import InputError
from rankcast.functions.draws import RANDOM_BITS, SEED, hash_random_int
from rankcast.functions.numbers import exact_fraction
from rankcast.functions.sql import column

IS_TEST = "is_test"
TEST_SHARE = 0.2

# Reject label columns with more distinct values than this, since they are unlikely to be class labels.
MOST_CLASSES = 1000

# Each counting pass extends the hash prefix by this many bits, until the bucket is small enough to sort in one task.
BITS_PER_PASS = 10
SORTABLE_ROWS = 2_000_000


class _CutoffBucket(NamedTuple):
    """The hash bucket containing a class's last test row. ``wanted`` is that row's one-based rank in the bucket."""

    prefix: int
    rows: int
    wanted: int


def split_random(
    df: DataFrame,
    key: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    quota_output: str | None = None,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(test_fraction * n)`` random rows. ``key`` must be unique."""
    return _split(
        df, key, lit(0), test_fraction, seed, quota_output, least_class_rows=1
    )


def split_stratified(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: float = TEST_SHARE,
    seed: int = SEED,
    quota_output: str | None = None,
    least_class_rows: int = 2,
) -> DataFrame:
    """Split like ``split_random``, allocating test rows across classes with ``compute_class_quotas``.

    A single-row class cannot appear in both splits, so it raises an error unless ``least_class_rows`` allows it.
    If set, ``quota_output`` names an added column with the number of test rows in each row's class.
    """
    return _split(
        df, key, column(label), test_fraction, seed, quota_output, least_class_rows
    )


def compute_class_quotas(
    class_counts: Mapping[Any, int], test_fraction: float = TEST_SHARE
) -> dict[Any, int]:
    """Allocate ``ceil(test_fraction * n)`` test rows in proportion to class size.

    Uses the largest remainder method, breaking ties in favour of the lower label.
    """
    n = sum(class_counts.values())
    test_size = ceil(exact_fraction(test_fraction) * n)
    quotas = {label: test_size * count // n for label, count in class_counts.items()}
    by_remainder = sorted(
        class_counts, key=lambda label: (-(test_size * class_counts[label] % n), label)
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def add_balanced_weights(
    df: DataFrame, label: str, output: str = "weight"
) -> DataFrame:
    """Add the sample weight ``n / (num_classes * class_count)``, so that every class has the same total weight."""
    class_counts = dict(
        _collect_per_class(df.groupBy(column(label)).count(), rows_per_class=1)
    )
    total = sum(class_counts.values())
    weights = {
        value: total / (len(class_counts) * count)
        for value, count in class_counts.items()
    }
    return df.withColumn(
        output, _lookup_by_class(column(label), weights).cast("double")
    )


def _split(
    df: DataFrame,
    key: str,
    stratum: Column,
    test_fraction: float,
    seed: int,
    quota_output: str | None,
    least_class_rows: int,
) -> DataFrame:
    if not 0 <= test_fraction <= 1:
        raise InputError(
            f"the held-out share must lie between 0 and 1, not {test_fraction}"
        )
    key_hash = hash_random_int([key], "hold-out", seed)
    hashed_df = df.select(
        stratum.alias("stratum"), key_hash.alias("lot"), column(key).alias("key")
    )
    buckets = _count_buckets(hashed_df, BITS_PER_PASS)
    class_counts = {label: counts.total() for label, counts in buckets.items()}
    if small_classes := sorted(
        label for label, count in class_counts.items() if count < least_class_rows
    ):
        raise InputError(
            f"cannot stratify: classes {small_classes} have fewer than {least_class_rows} rows"
        )
    quotas = compute_class_quotas(class_counts, test_fraction)
    test_conditions = {
        label: (key_hash < cutoff_hash)
        | ((key_hash == cutoff_hash) & (column(key) <= cutoff_key))
        for label, cutoff_hash, cutoff_key in _find_test_cutoffs(
            hashed_df, buckets, quotas
        )
    }
    split_df = df.withColumn(
        IS_TEST, coalesce(_lookup_by_class(stratum, test_conditions), lit(False))
    )
    return (
        split_df.withColumn(
            quota_output, _lookup_by_class(stratum, quotas).cast("bigint")
        )
        if quota_output
        else split_df
    )


def _find_test_cutoffs(
    hashed_df: DataFrame, buckets: Mapping[Any, Counter], quotas: Mapping[Any, int]
) -> list[Row]:
    """Return the stratum, hash and key of the last test row for each class with a non-zero quota."""
    bits = BITS_PER_PASS
    cutoffs = {
        label: _find_cutoff_bucket(buckets[label], quota)
        for label, quota in quotas.items()
        if quota
    }
    if not cutoffs:
        return []
    while bits + BITS_PER_PASS <= RANDOM_BITS and any(
        bucket.rows > SORTABLE_ROWS for bucket in cutoffs.values()
    ):
        buckets = _count_buckets(
            _filter_to_buckets(hashed_df, cutoffs, bits), bits + BITS_PER_PASS
        )
        cutoffs = {
            label: _find_cutoff_bucket(buckets[label], bucket.wanted)
            for label, bucket in cutoffs.items()
        }
        bits += BITS_PER_PASS
    position = row_number().over(
        Window.partitionBy("stratum", _hash_prefix(bits)).orderBy("lot", "key")
    )
    target_rank = _lookup_by_class(
        col("stratum"), {label: bucket.wanted for label, bucket in cutoffs.items()}
    )
    ranked_df = _filter_to_buckets(hashed_df, cutoffs, bits).withColumn(
        "position", position
    )
    return (
        ranked_df.filter(col("position") == target_rank)
        .select("stratum", "lot", "key")
        .collect()
    )


def _count_buckets(hashed_df: DataFrame, bits: int) -> dict[Any, Counter]:
    buckets = defaultdict(Counter)
    counts_df = hashed_df.groupBy("stratum", _hash_prefix(bits)).count()
    for label, prefix, count in _collect_per_class(counts_df, 2**BITS_PER_PASS):
        buckets[label][prefix] = count
    return buckets


def _find_cutoff_bucket(counts: Counter, target_rank: int) -> _CutoffBucket:
    for prefix in sorted(counts):
        if target_rank <= counts[prefix]:
            return _CutoffBucket(prefix, counts[prefix], target_rank)
        target_rank -= counts[prefix]
    raise InputError("the table changed while it was being split")


def _filter_to_buckets(
    hashed_df: DataFrame, cutoffs: Mapping[Any, _CutoffBucket], bits: int
) -> DataFrame:
    prefixes = {label: bucket.prefix for label, bucket in cutoffs.items()}
    return hashed_df.filter(
        _hash_prefix(bits) == _lookup_by_class(col("stratum"), prefixes)
    )


def _hash_prefix(bits: int) -> Column:
    return shiftright("lot", RANDOM_BITS - bits)


def _lookup_by_class(label: Column, mapping: Mapping[Any, Any]) -> Column:
    return coalesce(
        *(when(label == value, result) for value, result in mapping.items()), lit(None)
    )


def _collect_per_class(counts_df: DataFrame, rows_per_class: int) -> list[Row]:
    """Collect ``counts_df``, whose first column is the class label. Raise on too many classes or a null label."""
    rows = counts_df.take(MOST_CLASSES * rows_per_class + 1)
    classes = {row[0] for row in rows}
    if len(classes) > MOST_CLASSES:
        raise InputError(f"the label has more than {MOST_CLASSES} classes")
    if None in classes:
        raise InputError("the label must not be null")
    return rows
