"""Near-duplicate detection with SimHash and pivot-based candidate filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any pivot. A table of distances to many pivots therefore prunes nearly all pairs, and the remaining
candidates are verified by exact Hamming distance.

To distribute the search, fingerprints are partitioned into buckets (the ``cell`` column). Fingerprints within
distance ``d`` match exactly on at least one of any ``d + 1`` disjoint bands of bits, so they share a bucket.
Oversized buckets are split recursively in the same way.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from rankcast.errors import InputError
from rankcast.llm.components import connected_components
from rankcast.llm.corpus import (
    DOC_KEY_COLUMNS,
    document_key,
    skew_aware_join,
    map_groups,
    deduplicate_by_key,
    apply_text_udf,
    materialize,
    union_all,
    utf8,
)

NUM_PIVOTS = 32
_SHINGLES_PER_BATCH = 2**15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_limit: int = 2000,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (64 bits in a long) and ``component_id`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half
    of the XXH64 hashes (seed 42) of the text's shingles, including duplicates. Fingerprints match if their Hamming
    distance is at most ``max_distance``, and ``component_id`` is the smallest ID in the connected component.

    Text shorter than a shingle is treated as one shingle. Null or blank text has fingerprint zero and is matched
    normally, as are rows with null or duplicate IDs. A group with only null IDs has a null ``component_id``. Empty
    input returns an empty result. Buckets larger than ``cell_limit`` fingerprints are split without losing matches.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    groups = fingerprints.join(
        _find_group_representatives(fingerprints, max_distance, cell_limit),
        "fingerprint",
    )
    return groups.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_limit: int = 2000,
) -> DataFrame:
    """Keep the full row with the smallest ID (nulls last) from each group in ``find_near_duplicate_groups``."""
    representatives = _find_group_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance, cell_limit
    )
    return deduplicate_by_key(
        docs, representatives.filter("fingerprint = root").select("leader.*")
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = (
        np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        .view(np.uint8)
        .reshape(-1, 8)
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += (
            np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH])
            .reshape(-1, 64)
            .sum(0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 3, cell_limit: int = 2000
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values, with the same connectivity as all matching pairs."""
    if not 0 <= max_distance < 64 or cell_limit < 2:
        raise InputError("max_distance must be from 0 to 63, and cell_limit at least 2")
    buckets = union_all(
        _bucket_fingerprints(
            fingerprints.select("fingerprint"), max_distance + 1, cell_limit
        )
    )
    return map_groups(
        buckets,
        "cell",
        lambda table: _find_edges_in_buckets(table, max_distance),
        "one long, other long",
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise InputError("shingle_words must be at least 1")
    simhash = apply_text_udf(
        lambda texts: ((compute_simhash(text, shingle_words),) for text in texts),
        "bits long",
        utf8(),
    )
    return materialize(
        docs.select(*document_key(), "doc_id", simhash.bits).toDF(
            *DOC_KEY_COLUMNS, "doc_id", "fingerprint"
        ),
        "fingerprints",
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, cell_limit: int
) -> DataFrame:
    """Map each distinct fingerprint to its group's smallest fingerprint (``root``) and first document (``leader``)."""
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        ),
        "classes",
    )
    roots = connected_components(
        find_fingerprint_edges(distinct_df, max_distance, cell_limit)
    ).toDF("fingerprint", "root")
    components_df = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = components_df.groupBy("root").agg(F.min("first").alias("leader"))
    return materialize(
        skew_aware_join(components_df.drop("first"), representatives, "root"), "leaders"
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, num_bands: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield a ``(cell, fingerprint)`` DataFrame for each level of splitting.

    Each bucket holds at most ``max_bucket_size`` fingerprints, which agree on the bits in its ``fixed`` mask.
    """
    pending_df = fingerprints.withColumn("fixed", lit(0).cast("long"))
    for level in count():
        bits = np.int64(1) << np.random.default_rng(level).permutation(64)
        masks = [
            lit(int(np.bitwise_or.reduce(band))).cast("long")
            for band in np.array_split(bits, num_bands)
        ]
        bucketed_df = pending_df.withColumn(
            "fixed", explode(array(*map(col("fixed").bitwiseOR, masks)))
        )
        bucketed_df = bucketed_df.distinct() if level else bucketed_df
        bucket_id = xxhash64(
            lit(level), "fixed", col("fingerprint").bitwiseAND(col("fixed"))
        )
        bucketed_df = bucketed_df.withColumn("cell", bucket_id)
        oversized_df = materialize(
            bucketed_df.groupBy("cell").count().filter(col("count") > max_bucket_size),
            "crowded cells",
        )
        yield bucketed_df.join(oversized_df, "cell", "left_anti").select(
            "cell", "fingerprint"
        )
        if oversized_df.isEmpty():
            return
        pending_df = materialize(
            bucketed_df.join(oversized_df, "cell", "left_semi").drop("cell"),
            "crowded fingerprints",
        )


def _find_edges_in_buckets(buckets: pa.Table, max_distance: int) -> pa.Table:
    """Link each fingerprint to the first one in its component within its bucket. Buckets must be complete."""
    fingerprints = buckets["fingerprint"].to_numpy().view(np.uint64)
    bucket_ids = buckets["cell"].to_numpy()
    pivots = np.random.default_rng(NUM_PIVOTS).integers(
        2**64, size=NUM_PIVOTS, dtype=np.uint64
    )
    order = np.lexsort((np.bitwise_count(fingerprints ^ pivots[0]), bucket_ids))
    fingerprints = fingerprints[order]
    bucket_ids = bucket_ids[order]
    pivot_table = np.bitwise_count(fingerprints ^ pivots[:, None]).astype(np.int8)

    # Each bucket is sorted by distance to the first pivot, so a row is done once its neighbor is out of range.
    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for offset in count(1):
        active = active[active + offset < len(fingerprints)]
        neighbors = active + offset
        in_range = (bucket_ids[neighbors] == bucket_ids[active]) & (
            pivot_table[0, neighbors] - pivot_table[0, active] <= max_distance
        )
        candidates = active = active[in_range]
        if not len(active):
            break
        for distances in pivot_table[1:]:
            candidates = candidates[
                np.abs(distances[candidates + offset] - distances[candidates])
                <= max_distance
            ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _merge_components(roots, matches, matches + offset)

    has_edge = fingerprints != fingerprints[roots]
    return pa.table(
        {
            "one": fingerprints[has_edge].view(np.int64),
            "other": fingerprints[roots[has_edge]].view(np.int64),
        }
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``(src, dst)`` pair and return the smallest row index in each row's component."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
