"""Joins between a large fact table and lookup tables of any size.

A lookup table is broadcast only after its size has been measured. Above the broadcast threshold, a shuffle join
is used and hot keys are salted to spread them across tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DateType,
    IntegralType,
    StringType,
    TimestampType,
)

from rankcast.functions.sql import column, quoted
from rankcast.parallel import run_concurrently
from rankcast.sources.tables import create_small_table
from rankcast.storage import materialize

BROADCAST_BYTES = 64 * 2**20

# Keys are counted in this many hash buckets, which bounds the hot bucket table regardless of key cardinality.
KEY_BUCKETS = 2**16

# Buckets are salted so that no split exceeds this fraction of all rows, unless the split is already small.
LARGEST_SHARE = 2**-14
SMALL_PART_ROWS = 1000

# Candidate join keys, in order of preference.
KEY_SETS = (
    ("year", "country"),
    ("year", "country_code"),
    ("contest_id", "country"),
    ("id", "country"),
    ("year", "participant"),
    ("edition", "country"),
    ("country",),
    ("year",),
)

_EXACT_TYPES = (IntegralType, StringType, BinaryType, DateType, TimestampType)
_BUCKET = "_key_bucket"
_PARTS = "_bucket_parts"
_SALT = "_salt"


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of each row of ``df`` in a join's hash table."""
    size_exprs = [f"{16 * (len(df.columns) + 2)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"4L * coalesce(octet_length(CAST({quoted(field.name)} AS STRING)), 0)"
            )
    return expr(" + ".join(size_exprs))


def row_hash(df: DataFrame) -> Column:
    """Hash a row's exact-typed columns, which unlike floating-point sums are deterministic across task retries."""
    exact_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return xxhash64(lit(0), *exact_columns)


def lookup_join(
    fact_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Perform a left or inner equi-join. Null keys never match, and the columns of ``fact_df`` come first.

    Unless ``table_bytes`` gives its measured size, ``table`` is scanned an extra time to measure it, so
    materialize it first if it is expensive to compute.
    """
    if table_bytes is None:
        table_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0
    if table_bytes > BROADCAST_BYTES:
        return salted_join(fact_df, table, on, how)
    return fact_df.join(broadcast(table), list(on), how).select(
        *_joined_columns(fact_df, table, on)
    )


def salted_join(
    fact_df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys: DataFrame | None = None,
    hashed: str | None = None,
) -> DataFrame:
    """Variant of ``lookup_join`` for a large table that salts hot keys and replicates only their lookup rows.

    The salt is derived from ``row_hash``. In a chain of joins, ``hashed`` names a precomputed hash column, so no column
    is shuffled just to compute a later salt. ``keys`` can supply the join keys of ``fact_df`` from a cheaper plan.
    """
    bucket = pmod(
        xxhash64(*(column(key).try_cast(fact_df.schema[key].dataType) for key in on)),
        KEY_BUCKETS,
    )
    hot_buckets = broadcast(
        _find_hot_buckets(fact_df if keys is None else keys, bucket)
    )
    num_salts = coalesce(_PARTS, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_buckets, bucket == col(_BUCKET), "left")
            .withColumn(_SALT, salt)
            .drop(_BUCKET, _PARTS)
        )

    salted_df = add_salt(
        fact_df, pmod(xxhash64(bucket, hashed or row_hash(fact_df)), num_salts)
    )
    replicated_df = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT], how).select(
        *_joined_columns(fact_df, table, on)
    )


def join_contests(
    entries: DataFrame, contests: DataFrame, on: str = "year"
) -> DataFrame:
    """Inner-join entries to contests, dropping entries whose year has no contest."""
    return lookup_join(
        entries,
        _rename_conflicting_columns(contests, entries, [on], "contest"),
        [on],
        "inner",
    )


def join_regions(df: DataFrame, countries: DataFrame, on: str = "country") -> DataFrame:
    """Left-join the country columns onto ``df``, leaving them null for unmatched countries."""
    return lookup_join(
        df, _rename_conflicting_columns(countries, df, [on], "country"), [on]
    )


def attach_group_stats(
    df: DataFrame, stats_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join per-group aggregates onto each detail row. Unlike a window, this never shuffles a whole group to one task."""
    return lookup_join(df, materialize(stats_df), on)


def attach_first_row(
    df: DataFrame, other: DataFrame, suffix: str, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Add the columns that ``df`` lacks from the first row of ``other``, named ``<column>_<suffix>``.

    Without ``order_by``, the first row in storage order is used. If ``other`` is empty, the new columns are null.
    """
    new_fields = [field for field in other.schema if field.name not in df.columns]
    first_row = (other.orderBy(*order_by) if order_by else other).first()
    return df.withColumns(
        {
            f"{field.name}_{suffix}": lit(first_row and first_row[field.name]).cast(
                field.dataType
            )
            for field in new_fields
        }
    )


def lookup_with_default(
    df: DataFrame,
    key: str,
    mapping: DataFrame | Mapping[str, str],
    value: str,
    default: str = "Unknown",
) -> DataFrame:
    """Add a ``value`` column by looking up each row's ``key`` in a DataFrame or dict, falling back to ``default``."""
    if not isinstance(mapping, DataFrame):
        mapping = create_small_table(
            df.sparkSession, {key: mapping.keys(), value: mapping.values()}
        )
    joined_df = lookup_join(df, mapping.select(column(key), column(value)), [key])
    return joined_df.withColumn(value, coalesce(column(value), lit(default)))


def auto_join(
    contests: DataFrame,
    countries: DataFrame,
    entries: DataFrame,
    key_sets: Sequence[Sequence[str]] = KEY_SETS,
    row_counts: Sequence[int] | None = None,
    attach_unkeyed: bool = True,
) -> DataFrame:
    """Join the three sources, using the larger of contests and entries as the base (contests on a tie).

    Each remaining source is left-joined on the first key set it shares with the base, and its conflicting
    columns get the suffix ``_contest``, ``_song`` or ``_country``. If there is no shared join key and
    ``attach_unkeyed`` is set, its first row is attached instead. Empty sources are skipped. Pass ``row_counts``,
    in argument order, to avoid counting the sources.
    """
    sources = {"contest": contests, "country": countries, "song": entries}
    row_counts = row_counts or run_concurrently(
        entries.sparkSession, *(df.count for df in sources.values())
    )
    counts_by_source = dict(zip(sources, row_counts))
    base_name, other_name = (
        ("contest", "song")
        if counts_by_source["contest"] >= counts_by_source["song"]
        else ("song", "contest")
    )
    merged_df = sources[base_name]
    for name in (other_name, "country"):
        if not counts_by_source[name]:
            continue
        common_columns = set(merged_df.columns) & set(sources[name].columns)
        join_keys = next(
            (keys for keys in key_sets if common_columns.issuperset(keys)), None
        )
        if join_keys:
            merged_df = lookup_join(
                merged_df,
                _rename_conflicting_columns(sources[name], merged_df, join_keys, name),
                join_keys,
            )
        elif attach_unkeyed:
            merged_df = attach_first_row(merged_df, sources[name], name)
    return merged_df


def find_unmatched_keys(
    df: DataFrame, lookups: Mapping[str, DataFrame], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` for each join key value in ``df``, including null, that has no match in its lookup table.

    ``lookups`` maps each key column to its lookup table. Rows are aggregated before the anti-join, so hot keys
    cause no skew. Returns ``key_name``, ``key_value`` as a string, and the aggregates.
    """
    key_structs = [
        struct(lit(key).alias("key_name"), _as_key_value(key)) for key in lookups
    ]
    unmatched_df = (
        df.select("*", inline(array(*key_structs)))
        .groupBy("key_name", "key_value")
        .agg(*aggregates)
    )
    for key, table in lookups.items():
        lookup_keys_df = table.select(lit(key).alias("key_name"), _as_key_value(key))
        unmatched_df = unmatched_df.join(
            lookup_keys_df, ["key_name", "key_value"], "left_anti"
        )
    return unmatched_df


def _as_key_value(key: str) -> Column:
    return column(key).cast("string").alias("key_value")


def _find_hot_buckets(fact_df: DataFrame, bucket: Column) -> DataFrame:
    """Return the key buckets that need salting (at most ``1 / LARGEST_SHARE``) and the number of salts for each."""
    bucket_counts = materialize(fact_df.groupBy(bucket.alias(_BUCKET)).count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(total_rows * LARGEST_SHARE, SMALL_PART_ROWS)
    num_salts = ceil(col("count") / rows_per_salt)
    return bucket_counts.filter(num_salts > 1).select(_BUCKET, num_salts.alias(_PARTS))


def _joined_columns(
    fact_df: DataFrame, table: DataFrame, on: Sequence[str]
) -> list[str]:
    return [
        quoted(name)
        for name in (
            *fact_df.columns,
            *(name for name in table.columns if name not in on),
        )
    ]


def _rename_conflicting_columns(
    table: DataFrame, base_df: DataFrame, on: Sequence[str], suffix: str
) -> DataFrame:
    existing_names = {name.lower() for name in base_df.columns if name not in on}
    conflicting_names = [
        name for name in table.columns if name.lower() in existing_names
    ]
    return table.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in conflicting_names}
    )
