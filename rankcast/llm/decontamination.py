"""Detect exact and approximate benchmark excerpts in documents with a q-gram filter (Rasmussen et al., 2006).

An edit destroys at most ``q`` of an excerpt's q-grams and shifts the later ones by at most one diagonal. So wherever
an excerpt of ``m`` characters occurs with ``k`` edits, a band of ``k + 1`` diagonals contains ``m - q + 1 - k * q``
shared q-grams. These are counted in a sliding window over the whole item. The item and text are then aligned locally
around the first q-gram of each window that reaches this threshold, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    pmod,
    sort_array,
    xxhash64,
)

from rankcast.errors import InputError
from rankcast.llm.arrays import (
    sizes_to_offsets,
    iter_text_batches,
    concat_ranges,
    find_run_starts,
)
from rankcast.llm.corpus import (
    DOC_KEY_COLUMNS,
    left_join_as_struct,
    select_keyed_texts,
    materialize,
    union_all,
    utf8,
)

_MATCH_SCHEMA = "doc long, variant long, item_id long, edits long"
_HITS_AT_ONCE, _SEEDS_AT_ONCE = 2**17, 2**11
_GRAM_BASE = np.uint32(0x9E3779B1)


class MatchTolerance(NamedTuple):
    """Thresholds for matching a benchmark item against a document.

    An item matches if an excerpt of it occurs with edits in at most ``edit_share`` of its characters, and with too
    few edits to destroy all of its q-grams. An excerpt can start anywhere and has at least ``excerpt_chars``
    characters, or is the entire item if that is shorter. Items under ``min_chars`` characters are skipped because
    they would match by chance.
    """

    edit_share: float = 0.1
    q: int = 8
    excerpt_chars: int = 80
    min_chars: int = 20

    def budget(self, num_chars: int) -> int:
        """Return the maximum number of edits allowed in an excerpt of this length."""
        return min(int(self.edit_share * num_chars), num_chars // self.q - 1)

    def lengths(self, item_length: int) -> range:
        """Return the excerpt lengths to search for. Any longer excerpt has a half with an equal or lower edit rate."""
        if item_length < max(self.min_chars, self.q):
            return range(0)
        return range(
            min(item_length, self.excerpt_chars),
            min(item_length + 1, 2 * self.excerpt_chars),
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = 2**19,
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` of the matched items, and the closest excerpt's ``min_edits``.

    ``benchmark`` needs an integer ``item_id`` and a ``text`` column. Matching ignores case and normalizes whitespace.
    Tasks load about ``block_bytes`` of the benchmark at a time, so a larger one takes several passes over ``docs``.

    Null and empty texts on either side never match, and long texts are not truncated. Rows with null or duplicate
    ids are processed normally; an item with a null id flags the document but is omitted from ``item_ids``. A clean
    document has empty ``item_ids`` and null ``min_edits``. An empty benchmark flags no documents.
    """
    if (
        tolerance.q < 1
        or tolerance.excerpt_chars < 2 * tolerance.q
        or tolerance.edit_share < 0
    ):
        raise InputError(
            "q must be from 1 to half of excerpt_chars, and edit_share not negative"
        )
    texts = select_keyed_texts(docs)
    matches = union_all(
        materialize(
            texts.mapInArrow(
                partial(_find_matches, items=items, tolerance=tolerance), _MATCH_SCHEMA
            ),
            "leaks",
        )
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    doc_matches = matches.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set("item_id").alias("item_ids"), F.min("edits").alias("edits")
    )
    joined, struct_name = left_join_as_struct(docs, doc_matches)
    match_col = col(struct_name)
    item_ids = coalesce(sort_array(match_col.item_ids), array())
    output_cols = {
        "contaminated": match_col.isNotNull(),
        "item_ids": item_ids,
        "min_edits": match_col.edits,
    }
    return joined.withColumns(output_cols).drop(struct_name)


def normalize_text(text: bytes) -> str:
    """Decode and casefold a text, and collapse its whitespace to single spaces."""
    return " ".join(text.decode(errors="replace").casefold().split())


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the deduplicated items in hash-partitioned blocks of about ``block_bytes``."""
    items = benchmark.select(
        col("item_id").cast("long"), utf8().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(length("text") + 8)).first()[0] or 1
    num_blocks = ceil(total_bytes / block_bytes)
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()


def _find_matches(
    batches: Iterator[pa.RecordBatch], items: pa.Table, tolerance: MatchTolerance
) -> Iterator[pa.RecordBatch]:
    """Yield matching document-item pairs. Each pair appears at least once with its minimum edit count."""
    index = _QGramIndex(items, tolerance)
    # Normalized items contain no newlines, so aligning across this separator would exceed the edit budget.
    separator = "\n" * (index.most_edits + 1)
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"]):
            texts = [separator + normalize_text(text) for text in texts]
            chars = _to_code_points("".join([*texts, separator]))
            offsets = sizes_to_offsets(list(map(len, texts)))
            for seeds in index.seeds(chars):
                item_idx, positions, edits = index.align(chars, *seeds)
                doc_idx = np.searchsorted(offsets, positions) - 1
                order = np.lexsort((edits, item_idx, doc_idx))
                best = order[find_run_starts(doc_idx[order], item_idx[order])]
                keys = {
                    name: batch[name][rows].take(doc_idx[best])
                    for name in DOC_KEY_COLUMNS
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "item_id": index.item_ids.take(item_idx[best]),
                        "edits": edits[best],
                    }
                )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class _QGramIndex:
    """Inverted index of the q-grams in a block of items. Hash collisions can only increase the hit counts.

    Item positions (``places``) are offsets into the concatenated items, and ``positions`` are offsets into the
    concatenated document texts. Their difference identifies a diagonal.
    """

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        texts = [normalize_text(text) for text in items["text"].to_pylist()]
        self.item_ids = items["item_id"].combine_chunks()
        self.q = tolerance.q
        # Delimit the items with tabs, which never occur in normalized text.
        self.chars = _to_code_points("\t".join(["", *texts, ""]))
        self.sizes = np.fromiter(map(len, texts), np.int64)
        self.starts = sizes_to_offsets(self.sizes + 1)[:-1] + 1

        length_ranges = [tolerance.lengths(len(text)) for text in texts]
        self.shortest = np.array([r.start for r in length_ranges], np.int64)
        self.longest = max((r[-1] for r in length_ranges if r), default=self.q)
        self.budgets = np.fromiter(
            map(tolerance.budget, range(self.longest + 1)), np.int64
        )
        self.most_edits = int(self.budgets[-1])
        intact_qgrams = np.arange(self.longest + 1) - self.q + 1 - self.q * self.budgets
        min_hits = np.array(
            [intact_qgrams[r.start : r.stop].min() if r else 0 for r in length_ranges],
            np.int64,
        )
        self.needed_at = np.repeat(min_hits, self.sizes + 1)

        self.place_bits = (len(self.chars) + self.longest).bit_length()
        self.band_bits = self.most_edits.bit_length() + 1
        self.slot_bits = (8 * len(self.chars) + 1).bit_length()
        item_positions = concat_ranges(
            self.starts, np.where(min_hits > 0, self.sizes - self.q + 1, 0)
        )
        slots = self._slots(self.chars)[item_positions]
        self.places = item_positions[np.argsort(slots)]
        self.entries = sizes_to_offsets(
            np.bincount(slots, minlength=2**self.slot_bits)
        ).astype(np.int32)
        self.used = np.diff(self.entries) > 0

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position."""
        hashes = np.zeros(max(len(chars) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _GRAM_BASE
        return hashes >> np.uint32(32 - self.slot_bits)

    def seeds(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of seeds: item and text positions with equal characters. Every match extends from a seed."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self.used.take(slots))
        slots = slots[positions].astype(np.intp)
        entry_starts = self.entries[slots]
        hit_counts = self.entries[slots + 1] - entry_starts

        # Count hits in chunks to bound memory on repetitive text. Chunks overlap by the maximum match length.
        chunk_starts = find_run_starts(
            sizes_to_offsets(hit_counts)[:-1] // _HITS_AT_ONCE
        )
        pending = np.empty((2, 0), np.int64)
        for chunk in map(
            slice,
            chunk_starts,
            [*(chunk_starts[1:] + self.longest + self.most_edits), None],
        ):
            item_positions = self.places[
                concat_ranges(entry_starts[chunk], hit_counts[chunk])
            ]
            pending = np.hstack(
                [
                    pending,
                    self._promising(
                        chars,
                        item_positions,
                        np.repeat(positions[chunk], hit_counts[chunk]),
                    ),
                ]
            )
            while pending.shape[1] > _SEEDS_AT_ONCE:
                yield pending[:, :_SEEDS_AT_ONCE]
                pending = pending[:, _SEEDS_AT_ONCE:]
        if pending.size:
            yield pending

    def _promising(
        self, chars: np.ndarray, item_positions: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the hits that start both a run of equal characters and a window with enough hits in its band."""
        band_width, candidates = 2**self.band_bits, []
        # Bands overlap by half, so at least one band contains all diagonals of a match.
        for shift in (0, band_width // 2):
            diagonals = positions - item_positions + shift
            # Sort by band, then by item position. The lowest bits store the diagonal's offset within the band.
            keys = (
                diagonals >> self.band_bits << self.place_bits | item_positions
            ) << self.band_bits | diagonals & (band_width - 1)
            keys.sort()
            band_keys = keys >> self.band_bits
            item_starts = band_keys & (2**self.place_bits - 1)
            last_idx = np.arange(len(keys)) + self.needed_at.take(item_starts) - 1
            has_min_hits = (last_idx < len(keys)) & (
                band_keys.take(last_idx, mode="clip") - band_keys
                <= self.longest - self.q
            )
            item_starts = item_starts[has_min_hits]
            bands = band_keys[has_min_hits] >> self.place_bits
            text_starts = (
                item_starts
                + bands * band_width
                + keys[has_min_hits] % band_width
                - shift
            )
            # All hits in a run extend to the same alignments, so keep only the first.
            is_run_start = (self.chars[item_starts] == chars[text_starts]) & (
                self.chars[item_starts - 1] != chars[text_starts - 1]
            )
            candidates.append(
                item_starts[is_run_start] * len(chars) + text_starts[is_run_start]
            )
        return np.stack(np.divmod(np.union1d(*candidates), len(chars)))

    def align(
        self, chars: np.ndarray, item_positions: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the item index, text position and minimum edit count of each seed that extends to a match."""
        items = np.searchsorted(self.starts, item_positions, side="right") - 1
        prefix_lengths = item_positions - self.starts[items]
        backward = self._extend(
            chars, item_positions - 1, positions - 1, prefix_lengths, -1
        )
        forward = self._extend(
            chars, item_positions, positions, self.sizes[items] - prefix_lengths, 1
        )
        # Find the longest excerpt for each edit count, over all splits of the edits between the two directions.
        edit_counts = np.arange(self.most_edits + 1)
        lengths = np.stack(
            [
                (backward[: edits + 1] + forward[edits::-1]).max(axis=0)
                for edits in edit_counts
            ]
        )
        within_budget = (lengths >= self.shortest[items]) & (
            self.budgets.take(lengths, mode="clip") >= edit_counts[:, None]
        )
        matched = within_budget.any(axis=0)
        return (
            items[matched],
            positions[matched],
            within_budget.argmax(axis=0)[matched].astype(np.int64),
        )

    def _extend(
        self,
        chars: np.ndarray,
        item_positions: np.ndarray,
        positions: np.ndarray,
        max_lengths: np.ndarray,
        step: int,
    ) -> np.ndarray:
        """Extend each seed in direction ``step`` and return the number of aligned item characters per edit count.

        Each edit widens the band by one diagonal per side; only each diagonal's furthest cell is kept (Ukkonen, 1985).
        """
        max_lengths = np.minimum(max_lengths, self.longest)
        furthest = np.zeros((1, len(item_positions)), np.int64)
        lengths = []
        for edits in range(self.most_edits + 1):
            if edits:
                previous = np.pad(furthest, ((2, 2), (0, 0)), constant_values=-1)
                furthest = np.minimum(
                    np.maximum(
                        np.maximum(previous[1:-1], previous[2:]) + 1, previous[:-2]
                    ),
                    max_lengths,
                )
            origins = positions + step * np.arange(-edits, edits + 1)[:, None]
            offsets = step * furthest
            diagonals, seeds = np.nonzero(
                self.chars.take(item_positions + offsets)
                == chars.take(origins + offsets)
            )
            while len(seeds):
                num_aligned = furthest[diagonals, seeds]
                is_equal = (
                    self.chars[item_positions[seeds] + step * num_aligned]
                    == chars[origins[diagonals, seeds] + step * num_aligned]
                )
                can_extend = is_equal & (num_aligned < max_lengths[seeds])
                diagonals = diagonals[can_extend]
                seeds = seeds[can_extend]
                furthest[diagonals, seeds] += 1
            lengths.append(furthest.max(axis=0))
        return np.stack(lengths)
