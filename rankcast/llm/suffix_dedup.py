"""Exact substring deduplication using a sparse suffix array.

A *window* is a substring of ``min_bytes`` bytes. Sorting one suffix per window would shuffle hundreds of times
the corpus size, so windows share suffixes:

1. Each window selects a minimizer position, its *anchor*, based only on its content. Identical windows select the
   same offset, and adjacent windows usually select the same position. Windows that share an anchor form a *chunk*.
2. Anchors are bucketed by the leading bytes of their suffix. A singleton bucket cannot contain a duplicate.
3. Within the buckets, deep-shallow sorting builds suffix arrays over the text after each anchor and the reversed
   text before it. A window is a duplicate if and only if another anchor matches enough bytes in both directions.

Hashes are only used to partition the work; every removal is verified by comparing the actual bytes.
"""

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from rankcast.errors import InputError
from rankcast.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    iter_text_batches,
    find_run_starts,
    mix64,
    find_true_runs,
)
from rankcast.llm.corpus import (
    DOC_KEY_COLUMNS,
    skew_aware_join,
    select_keyed_texts,
    map_groups,
    materialize,
    union_all,
)
from rankcast.llm.spans import SPAN_SCHEMA, Span, remove_spans, get_gap_slices
from rankcast.llm.suffix_sort import deep_shallow_sort

# A chunk is the byte range from ``start`` to ``end`` of a text; ``lead`` is the anchor's offset within the chunk.
_CHUNK_SCHEMA = f"{SPAN_SCHEMA}, lead int, bucket long"
_TILE_BYTES = 2**15


class _WindowConfig(NamedTuple):
    """Window size and length of the prefix at each anchor that determines its bucket, both in bytes."""

    window: int
    prefix: int

    @property
    def choices(self) -> int:
        """Number of candidate anchor positions in a window."""
        return self.window - self.prefix + 1


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_limit: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. Matches are found in the original input; they may overlap or
    occur within one document, but never cross document boundaries. Adds ``n_bytes``, ``n_removed``, ``spans`` (the
    maximal removed ranges), ``kept_bytes``, and ``kept_text``, which omits any partially removed character.

    Null text is treated as empty, and long texts are not truncated. IDs do not affect matching and may be null;
    duplicate rows count as duplicate text. Empty input returns an empty result. Buckets with more than
    ``bucket_limit`` suffixes are split, which does not change the result.
    """
    stats_schema = (
        "n_bytes long, n_removed long, spans array<struct<start long, end long>>"
    )
    spans = find_repeated_spans(docs, min_bytes, bucket_limit)
    return remove_spans(
        docs,
        spans,
        _remove_byte_spans,
        f"{stats_schema}, kept_bytes binary, kept_text string",
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, bucket_limit: int = 1000
) -> DataFrame:
    """Return spans, by document key, that cover exactly the repeated windows. Spans may overlap."""
    if min_bytes < 8:
        raise InputError("min_bytes must be at least 8")
    config = _WindowConfig(min_bytes, prefix=8 * max(1, min_bytes // 24))
    texts = select_keyed_texts(docs)
    anchors = materialize(
        texts.mapInArrow(
            lambda batches: _chunk_by_minimizer(batches, config), _CHUNK_SCHEMA
        ),
        "anchors",
    )
    chunks = materialize(
        _join_chunk_text(
            _drop_singleton_buckets(anchors.filter("bucket IS NOT NULL")), texts
        ),
        "pieces",
    )

    sortable_dfs, duplicate_dfs = _split_skewed_buckets(chunks, config, bucket_limit)
    matches = map_groups(
        union_all(sortable_dfs),
        "bucket",
        lambda table: _find_repeats_in_buckets(table, config),
        SPAN_SCHEMA,
    )
    return union_all(
        df.select(*DOC_KEY_COLUMNS, "start", "end")
        for df in (matches, anchors.filter("bucket IS NULL"), *duplicate_dfs)
    )


def _remove_byte_spans(text: bytes, spans: list[Span]) -> tuple:
    kept_parts = [text[gap] for gap in get_gap_slices(spans)]
    n_removed = sum(end - start for start, end in spans)
    return (
        len(text),
        n_removed,
        spans,
        b"".join(kept_parts),
        "".join(part.decode(errors="ignore") for part in kept_parts),
    )


def _chunk_by_minimizer(
    batches: Iterator[pa.RecordBatch], config: _WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the chunk offsets of each text. A null bucket marks a periodic run that repeats the preceding chunk."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            block = TextBlock(texts)
            starts, anchors = _find_minimizers(block, config)
            ends = (
                np.append(starts[1:], len(block.buffer))[: len(starts)]
                + config.window
                - 1
            )
            doc_indices = np.searchsorted(block.bounds[:-1], anchors, "right") - 1
            starts = np.maximum(starts, block.bounds[doc_indices])
            ends = np.minimum(ends, block.bounds[doc_indices + 1] - 1)
            is_valid = ends - starts >= config.window
            starts, ends, anchors, doc_indices = (
                starts[is_valid],
                ends[is_valid],
                anchors[is_valid],
                doc_indices[is_valid],
            )

            buckets = np.zeros(len(anchors), np.uint64)
            for offset in range(0, config.prefix, 8):
                buckets = mix64(buckets + block.grams[anchors + offset])

            is_periodic = _flag_periodic_chunks(block, starts, ends, buckets)
            run_starts = find_run_starts(np.where(is_periodic, -1, starts), doc_indices)
            doc_offsets = block.bounds[doc_indices[run_starts]]
            columns = {
                **{
                    name: batch[name][rows].take(doc_indices[run_starts])
                    for name in DOC_KEY_COLUMNS
                },
                "start": pa.array(starts[run_starts] - doc_offsets, pa.int32()),
                "end": pa.array(
                    np.maximum.reduceat(ends, run_starts) - doc_offsets, pa.int32()
                ),
                "lead": pa.array((anchors - starts)[run_starts], pa.int32()),
                "bucket": pa.array(
                    buckets[run_starts].view(np.int64), mask=is_periodic[run_starts]
                ),
            }
            yield pa.record_batch(columns)


def _find_minimizers(
    block: TextBlock, config: _WindowConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of the first window to select each anchor, and the anchor (the leftmost minimum-hash position)."""
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    position_mask = np.uint64(2**32 - 1)
    positions = np.arange(_TILE_BYTES + config.choices, dtype=np.uint64)
    for tile_start in range(0, len(block.buffer) - config.window + 1, _TILE_BYTES):
        grams = (
            block.grams[tile_start : tile_start + _TILE_BYTES + config.window - 8]
            * GOLDEN_GAMMA
        )
        last_grams = grams[config.prefix - 8 :]
        min_keys = (
            (grams[: len(last_grams)] + last_grams * GOLDEN_GAMMA) & ~position_mask
        ) | positions[: len(last_grams)]
        covered = 1
        while step := min(covered, config.choices - covered):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered += step
        run_starts = find_run_starts(min_keys)
        starts.append(tile_start + run_starts)
        anchors.append(
            tile_start + (min_keys[run_starts] & position_mask).astype(np.int64)
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    unique_indices = find_run_starts(anchors)
    return starts[unique_indices], anchors[unique_indices]


def _flag_periodic_chunks(
    block: TextBlock, starts: np.ndarray, ends: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Flag chunks equal to both preceding chunks. Periodic text such as ``abababab`` produces one per period."""
    equals_previous = np.zeros(len(starts), bool)
    for i in np.flatnonzero(buckets[1:] == buckets[:-1]) + 1:
        equals_previous[i] = (
            block.buffer[starts[i] : ends[i]]
            == block.buffer[starts[i - 1] : ends[i - 1]]
        )
    return equals_previous & np.roll(equals_previous, 1)


def _drop_singleton_buckets(chunks: DataFrame) -> DataFrame:
    """Keep chunks that share a bucket with another chunk, adding the bucket size as ``members``."""
    bucket_sizes = chunks.groupBy("bucket").agg(count("*").alias("members"))
    return skew_aware_join(chunks, bucket_sizes.filter("members > 1"), "bucket")


def _join_chunk_text(chunks: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each chunk's bytes, returning the chunk once per matching document row."""
    chunks_by_doc = chunks.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct(*chunks.drop(*DOC_KEY_COLUMNS).columns)).alias("pieces")
    )
    chunks_with_text = transform(
        "pieces",
        lambda chunk: chunk.withField(
            "text", substring("text", chunk.start + 1, chunk.end - chunk.start)
        ),
    )
    return texts.join(chunks_by_doc, list(DOC_KEY_COLUMNS)).select(
        *DOC_KEY_COLUMNS, inline(chunks_with_text)
    )


def _split_skewed_buckets(
    chunks: DataFrame, config: _WindowConfig, limit: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the chunks in buckets of at most ``limit`` members, and the exact duplicates found in larger buckets.

    Oversized buckets are deduplicated first. If a bucket still exceeds the limit, its chunks are split into
    sub-chunks with fewer windows. Those windows share more bytes, which gives a more selective bucket key. At the
    last level each sub-chunk is a single window, so an oversized bucket contains only exact duplicates.
    """
    sortable_dfs = []
    duplicate_dfs = []
    band_widths = [isqrt(config.choices), 1]
    while True:
        sortable_dfs.append(chunks.filter(col("members") <= limit))
        skewed = chunks.filter(col("members") > limit)
        if skewed.isEmpty():
            return sortable_dfs, duplicate_dfs
        first_occurrence = F.min(struct(*DOC_KEY_COLUMNS, "start", "end")).alias(
            "first"
        )
        chunk_counts = skewed.groupBy("bucket", "lead", "text").agg(
            first_occurrence, count("*").alias("copies")
        )
        distinct_chunks = materialize(chunk_counts, "crowded pieces")
        duplicate_dfs.append(
            skewed.join(
                distinct_chunks.filter("copies > 1"), ["lead", "text"], "left_semi"
            )
        )
        if not band_widths:
            return sortable_dfs, duplicate_dfs
        candidates = _drop_singleton_buckets(
            distinct_chunks.select("first.*", "lead", "bucket", "text")
        )
        sortable_dfs.append(candidates.filter(col("members") <= limit))
        subchunks = _split_by_anchor_distance(
            candidates.filter(col("members") > limit), config, band_widths.pop(0)
        )
        chunks = materialize(_drop_singleton_buckets(subchunks), "narrowed pieces")


def _split_by_anchor_distance(
    chunks: DataFrame, config: _WindowConfig, band_width: int
) -> DataFrame:
    """Split chunks by grouping their windows into bands of ``band_width`` by distance to the anchor."""
    lead, band = col("lead"), col("band")
    last_lead = lead - (col("end") - col("start") - config.window)
    band_min = band * band_width
    band_max = least(band * band_width + band_width - 1, lit(config.choices - 1))
    subchunk_lead = least(lead, band_max)
    offset = lead - subchunk_lead
    size = subchunk_lead - greatest(last_lead, band_min) + config.window
    shared_bytes = substring(
        "text", lead - band_min + 1, config.window - (band_max - band_min)
    )
    bands = sequence(
        (last_lead / band_width).cast("int"), (lead / band_width).cast("int")
    )
    return chunks.withColumn("band", explode(bands)).select(
        *DOC_KEY_COLUMNS,
        (col("start") + offset).alias("start"),
        (col("start") + offset + size).alias("end"),
        subchunk_lead.alias("lead"),
        xxhash64(band, shared_bytes).alias("bucket"),
        substring("text", offset + 1, size).alias("text"),
    )


def _find_repeats_in_buckets(chunks: pa.Table, config: _WindowConfig) -> pa.Table:
    """Return the spans of windows that occur more than once in ``chunks``, which must contain complete buckets."""
    leads, starts, ends = (chunks[name].to_numpy() for name in ("lead", "start", "end"))
    last_leads = leads - (ends - starts - config.window)
    text_lead_pairs = list(zip(chunks["text"].to_pylist(), leads.tolist()))
    forward_index = _SuffixArray(
        [text[lead:] for text, lead in text_lead_pairs], config.window
    )
    reverse_index = _SuffixArray(
        [text[:lead][::-1] for text, lead in text_lead_pairs], config.choices
    )

    # One row per chunk and one column per window; a padding column stops runs from merging across rows.
    is_repeated = np.zeros((len(chunks), config.choices + 1), bool)
    for window_lead in range(config.choices):
        rows = np.flatnonzero((last_leads <= window_lead) & (window_lead <= leads))
        keys = forward_index.intervals(rows, config.window - window_lead) * len(
            chunks
        ) + reverse_index.intervals(rows, window_lead)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        rows = rows[counts[inverse] > 1]
        is_repeated[rows, leads[rows] - window_lead] = True

    run_starts, run_ends = find_true_runs(is_repeated.ravel())
    chunk_indices, offsets = np.divmod(run_starts, config.choices + 1)
    span_starts = starts[chunk_indices] + offsets
    spans = (
        chunks.select(DOC_KEY_COLUMNS)
        .take(chunk_indices)
        .append_column("start", pa.array(span_starts, pa.int32()))
    )
    return spans.append_column(
        "end",
        pa.array(span_starts + run_ends - run_starts + config.window - 1, pa.int32()),
    )


class _SuffixArray:
    """Suffix array and longest common prefix (LCP) array for suffixes of at most ``width`` bytes."""

    def __init__(self, suffixes: list[bytes], width: int):
        matrix = np.array(suffixes, f"S{width}").view(np.uint8).reshape(-1, width)
        order, self.common = deep_shallow_sort(matrix)
        self.ranks = np.argsort(order)

    def intervals(self, suffix_indices: np.ndarray, length: int) -> np.ndarray:
        """Return an LCP interval ID per suffix. Suffixes with the same first ``length`` bytes share an ID."""
        return np.cumsum(self.common < length)[self.ranks[suffix_indices]]
