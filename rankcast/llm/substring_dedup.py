"""Substring deduplication: remove later occurrences of word sequences by iteratively doubling the window length.

A window of words can repeat only if both of its halves do. Short windows are therefore counted first, and only the
*segments* of text in which every window repeats are searched again at twice the length.

Nearly every word starts a window, so one Spark row per window would be many times larger than the text. Instead,
segments are partitioned into blocks. Each block sends one packed message (packet) of distinct window hashes to each
hash bucket, and the bucket replies with one message. This limits skew: even a window shared by a third of the
corpus costs only one entry per block.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftright

from rankcast.errors import InputError
from rankcast.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    concat_ranges,
    find_run_starts,
    mix64,
    find_true_runs,
)
from rankcast.llm.corpus import DOC_KEY_COLUMNS, select_keyed_texts, materialize
from rankcast.llm.spans import SPAN_SCHEMA, Span, remove_spans, get_gap_slices

BLOCK_BYTES = 4 * 2**20

# A segment holds a document's words from ``start`` (inclusive) to ``end`` (exclusive).
_SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, text binary"
_MESSAGE_SCHEMA = "receiver long, sender long, records binary"

# An occurrence of a full-length window: its 128-bit digest, its document, and its first word's index in the block.
_OCCURRENCE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc", "<i8"), ("word", "<u4")]
)
_HALF_WIDTH_BITS = np.uint64(32)


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    first_length: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document ID, then position, and the first is kept. Words are split on ASCII
    whitespace and compared exactly. Windows are matched on the original input by 128-bit digest.
    Adds ``n_words``, ``n_removed``, ``spans`` (the removed word ranges) and ``kept_text`` (the remaining words
    joined by single spaces).

    Null or blank text has no words, and long text is never truncated. Null IDs sort last, and different texts with
    the same ID are ordered by hash. Rows with the same ID and text count as one document and get the same result.
    Empty input returns an empty result.
    """
    if min(window, first_length) < 1:
        raise InputError("window and first_length must be at least 1")
    spans = docs.sparkSession.createDataFrame([], SPAN_SCHEMA).limit(0)
    for length, segments in iter_doubling_levels(
        docs, first_length, window, block_bytes
    ):
        if length == window:
            spans = segments
    schema = "n_words long, n_removed long, spans array<struct<start long, end long>>, kept_text string"
    return remove_spans(docs, spans, _remove_word_spans, schema)


def iter_doubling_levels(
    docs: DataFrame,
    first_length: int = 5,
    window: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each window length with its candidate segments, doubling the length until no candidates remain.

    Collisions in the short hashes can cause false positives but never false negatives. If ``window`` is given, the
    length is capped there, since longer repeats cover no additional words. That final level is exact and returns
    only occurrences after the first.
    """
    segments, total_bytes = _build_initial_segments(docs)
    length = first_length
    while total_bytes:
        if window and length >= window:
            find_later = partial(_find_later_segments, length=window)
            yield window, _run_level(
                segments,
                total_bytes / block_bytes,
                partial(_emit_first_occurrences, length=window),
                _find_later_occurrences,
                find_later,
            )
            return
        find_repeated = partial(
            _find_repeated_segments, length=length, min_words=window or length
        )
        segments = _run_level(
            segments,
            total_bytes / block_bytes,
            partial(_emit_window_hashes, length=length),
            _shared,
            find_repeated,
        )
        total_bytes = segments.agg(F.sum(F.length("text"))).first()[0]
        if total_bytes:
            yield length, segments
        length *= 2


def _remove_word_spans(text: bytes, spans: list[Span]) -> tuple:
    words = text.split()
    kept_text = b" ".join(
        filter(None, (b" ".join(words[gap]) for gap in get_gap_slices(spans)))
    )
    return (
        len(words),
        sum(end - start for start, end in spans),
        spans,
        kept_text.decode(errors="replace"),
    )


def _build_initial_segments(docs: DataFrame) -> tuple[DataFrame, int | None]:
    """Return one segment per distinct document, and their total size in bytes."""
    texts = select_keyed_texts(docs)
    doc_stats = texts.groupBy(*DOC_KEY_COLUMNS).agg(
        count("*").alias("rows"), F.max(F.length("text")).alias("bytes")
    )
    total_bytes, has_duplicates = doc_stats.agg(
        F.sum("bytes"), F.max("rows") > 1
    ).first()
    return (texts.distinct() if has_duplicates else texts).withColumn(
        "start", lit(0)
    ), total_bytes


def _run_level(
    segments: DataFrame,
    min_blocks: float,
    map_fn: Callable,
    reduce_fn: Callable,
    filter_fn: Callable,
) -> DataFrame:
    """Run one level: ``map_fn`` per block, ``reduce_fn`` per bucket, then ``filter_fn`` to select the next segments."""
    num_blocks = max(
        ceil(min_blocks),
        int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Range-partition on ``variant`` so that block order preserves the order of texts that share an ID.
    blocks = segments.withColumn(
        "block", shiftright(shiftright("variant", 32) * num_blocks, 31)
    ).groupBy("block")
    requests = blocks.applyInArrow(
        lambda table: map_fn(_WordBlock(table, num_blocks)), _MESSAGE_SCHEMA
    )
    responses = requests.groupBy("receiver").applyInArrow(
        lambda packets: reduce_fn(packets), _MESSAGE_SCHEMA
    )
    next_segments = blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        lambda table, packets: filter_fn(_WordBlock(table, num_blocks), packets),
        _SEGMENT_SCHEMA,
    )
    return materialize(next_segments, "stretches")


class _WordBlock:
    """The words in one block's segments, indexed in corpus order."""

    def __init__(self, segments: pa.Table, num_buckets: int):
        self.stretches = segments.sort_by(
            [(name, "ascending") for name in (*DOC_KEY_COLUMNS, "start")]
        )
        self.number = segments["block"][0].as_py()
        self.buckets = np.uint64(num_buckets)
        self.text = TextBlock(self.stretches["text"].to_pylist())
        self.starts, self.ends = self.text.words()
        self.bounds = np.searchsorted(self.starts, self.text.bounds)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a segment."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - length + 1, 0)
        )

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket ID for each hash."""
        return ((hashes >> _HALF_WIDTH_BITS) * self.buckets) >> _HALF_WIDTH_BITS

    def marks(self, length: int) -> np.ndarray:
        """Return a key per window: its bucket ID in the high 32 bits and its rolling hash in the low 32 bits."""
        hashes = self.text.word_hashes(self.starts, self.ends)
        powers = np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
        inverses = np.cumprod(
            np.full(len(hashes), np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
        window_starts = self.windows(length)
        hashes = mix64(
            (prefix_sums[window_starts + length] - prefix_sums[window_starts])
            * inverses[window_starts]
        )
        return (self.bucket_of(hashes) << _HALF_WIDTH_BITS) | hashes.astype(np.uint32)

    def first_occurrences(self, length: int) -> np.ndarray:
        """Return the block's first occurrence of each distinct window as ``_OCCURRENCE_DTYPE``, sorted by digest."""
        normalized = TextBlock([b" ".join(self.text.buffer.split())])
        (starts, ends), window_starts = normalized.words(), self.windows(length)
        ngrams = map(
            normalized.buffer.__getitem__,
            map(
                slice,
                starts[window_starts].tolist(),
                ends[window_starts + length - 1].tolist(),
            ),
        )
        high, low = (
            np.fromiter(map(xxhash.xxh3_128_digest, ngrams), "S16", len(window_starts))
            .view("<u8")
            .reshape(-1, 2)
            .T
        )
        indices = _first_occurrence_indices(high, low)
        occurrences = np.empty(len(indices), _OCCURRENCE_DTYPE)
        occurrences["high"], occurrences["low"], occurrences["word"] = (
            high[indices],
            low[indices],
            window_starts[indices],
        )
        occurrences["doc"] = np.repeat(
            self.stretches["doc"].to_numpy(), np.diff(self.bounds)
        )[window_starts[indices]]
        return occurrences

    def covered_by(
        self, window_starts: np.ndarray, length: int, min_words: int
    ) -> pa.Table:
        """Merge runs of consecutive windows into segments, keeping those with at least ``min_words`` words."""
        segment_indices = np.repeat(
            np.arange(len(self.stretches)), np.diff(self.bounds)
        )
        # Pad each segment with a False sentinel so that runs cannot cross segment boundaries.
        mask = np.zeros(len(segment_indices) + len(self.stretches), bool)
        mask[window_starts + segment_indices[window_starts]] = True
        run_starts, run_ends = find_true_runs(mask)
        sizes = run_ends - run_starts + length - 1
        run_starts, sizes = run_starts[sizes >= min_words], sizes[sizes >= min_words]
        segment_indices = (
            np.searchsorted(
                self.bounds + np.arange(len(self.bounds)), run_starts, "right"
            )
            - 1
        )
        run_starts = run_starts - segment_indices

        starts = (
            self.stretches["start"].to_numpy()[segment_indices]
            + run_starts
            - self.bounds[segment_indices]
        )
        texts = [
            self.text.buffer[a:b]
            for a, b in zip(self.starts[run_starts], self.ends[run_starts + sizes - 1])
        ]
        columns = {
            **{
                name: self.stretches[name].take(segment_indices)
                for name in DOC_KEY_COLUMNS
            },
            "start": pa.array(starts, pa.int32()),
            "end": pa.array(starts + sizes, pa.int32()),
            "text": pa.array(texts, pa.binary()),
        }
        return pa.table(columns)


def _emit_window_hashes(block: _WordBlock, length: int) -> pa.Table:
    """Emit the block's distinct window hashes to their buckets."""
    keys = np.sort(block.marks(length))
    keys = keys[find_run_starts(keys)]
    return _pack_messages(
        keys.astype(np.uint32), keys >> _HALF_WIDTH_BITS, block.number
    )


def _shared(packets: pa.Table) -> pa.Table:
    """Reply to each block with those of its hashes that another block also sent."""
    hashes, senders = _unpack_messages(packets, np.uint32)
    shared_indices = _find_matching_indices(hashes, _find_duplicate_hashes(hashes))
    return _pack_messages(
        hashes[shared_indices], senders[shared_indices], packets["receiver"][0].as_py()
    )


def _find_repeated_segments(
    block: _WordBlock, packets: pa.Table, length: int, min_words: int
) -> pa.Table:
    """Return the segments in which every window repeats, in this block or another."""
    keys, (shared_hashes, buckets) = block.marks(length), _unpack_messages(
        packets, np.uint32
    )
    repeated_keys = np.concatenate(
        [
            _find_duplicate_hashes(keys),
            (buckets.astype(np.uint64) << _HALF_WIDTH_BITS) | shared_hashes,
        ]
    )
    return block.covered_by(
        block.windows(length)[_find_matching_indices(keys, repeated_keys)],
        length,
        min_words,
    )


def _emit_first_occurrences(block: _WordBlock, length: int) -> pa.Table:
    """Emit the block's first occurrence of each window to its bucket."""
    occurrences = block.first_occurrences(length)
    return _pack_messages(
        occurrences, block.bucket_of(occurrences["high"]), block.number
    )


def _find_later_occurrences(packets: pa.Table) -> pa.Table:
    """Reply to each block with the positions of its windows that have an earlier occurrence in another block."""
    occurrences, senders = _unpack_messages(
        packets.sort_by("sender"), _OCCURRENCE_DTYPE
    )
    doc_order = np.argsort(occurrences["doc"], kind="stable")
    is_duplicate = np.ones(len(occurrences), bool)
    is_duplicate[
        doc_order[
            _first_occurrence_indices(
                occurrences["high"][doc_order], occurrences["low"][doc_order]
            )
        ]
    ] = False
    return _pack_messages(
        occurrences["word"][is_duplicate],
        senders[is_duplicate],
        packets["receiver"][0].as_py(),
    )


def _find_later_segments(block: _WordBlock, packets: pa.Table, length: int) -> pa.Table:
    """Return the segments in which every window has an earlier occurrence, in this block or another."""
    is_duplicate = np.zeros(len(block.starts), bool)
    is_duplicate[block.windows(length)] = True
    is_duplicate[block.first_occurrences(length)["word"]] = False
    is_duplicate[_unpack_messages(packets, np.uint32)[0]] = True
    return block.covered_by(np.flatnonzero(is_duplicate), length, length)


def _first_occurrence_indices(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Return the first index of each distinct digest, sorted by digest."""
    order = np.argsort(high)
    starts = find_run_starts(high[order], low[order])
    if len(starts) > len(find_run_starts(high[order])):
        order = np.lexsort((low, high))
        starts = find_run_starts(high[order], low[order])
    return np.minimum.reduceat(order, starts)


def _find_duplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[1:][hashes[1:] == hashes[:-1]]


def _find_matching_indices(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes in ``targets``. A bitmap prefilter on the low bits avoids most lookups."""
    low_bits_mask = hashes.dtype.type(2**21 - 1)
    bitmap = np.zeros(2**21, bool)
    bitmap[targets & low_bits_mask] = True
    candidates = np.flatnonzero(bitmap[hashes & low_bits_mask])
    return candidates[
        pc.is_in(pa.array(hashes[candidates]), pa.array(targets)).to_numpy(
            zero_copy_only=False
        )
    ]


def _pack_messages(records: np.ndarray, receivers: np.ndarray, sender: int) -> pa.Table:
    """Serialize each run of consecutive records with the same receiver into one message."""
    starts = find_run_starts(receivers)
    offsets = (np.append(starts, len(records)) * records.itemsize).astype(np.int32)
    payloads = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, records.tobytes()))],
    )
    senders = np.full(len(starts), sender, np.int64)
    return pa.table(
        {
            "receiver": receivers[starts].astype(np.int64),
            "sender": senders,
            "records": payloads,
        }
    )


def _unpack_messages(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages and return their records along with each record's sender."""
    payloads = packets["records"].to_pylist()
    records = np.frombuffer(b"".join(payloads), dtype)
    record_counts = np.fromiter(map(len, payloads), np.int64) // records.itemsize
    return records, np.repeat(packets["sender"].to_numpy(), record_counts)
