"""Toxic passage and document detection using maximal scoring segments of words.

Each word is scored by its log-odds of coming from a toxic rather than a clean document. A linear scan finds all
maximal segments (Ruzzo and Tompa, 1999). In clean text, segment scores follow an extreme value distribution
(Karlin and Altschul, 1990), which gives an E-value: the number of segments scoring at least as high expected by
chance in a text of that length. A document's evidence is the sum of the negative log E-values of its significant
segments, and is calibrated to a probability using the labels.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    log1p,
    posexplode,
    transform,
    xxhash64,
)

from rankcast.llm.arrays import (
    GOLDEN_GAMMA,
    TextBlock,
    iter_text_batches,
    mix64,
    find_true_runs,
)
from rankcast.llm.corpus import expand_struct, apply_text_udf, materialize, utf8

# Hierarchical smoothing: a word's Dirichlet prior is centred on its longest stem, each stem's on the next shorter
# one, and the shortest stem's on the whole corpus. Each prior has the weight of PRIOR_PSEUDOCOUNT occurrences.
STEM_BYTES = (4, 6, 8)
PRIOR_PSEUDOCOUNT = 10

# Within a document, each word counts once and each stem counts once per distinct word that has it, up to this cap.
MAX_OCCURRENCES = 8

# Log-odds below this threshold mostly reflect language and topic, so those words all get a small fixed penalty.
MIN_LOG_ODDS = 2.0
BASELINE_WORD_SCORE = -0.02

# A passage is significant if at most this many scoring as high are expected by chance in a text of the same length.
MAX_E_VALUE = 0.1

_FAMILY_HASHES, _FAMILY_WORDS = 3, 5
_CENSORED_EXCESS, _ASSUMED_SEGMENTS = 8, 10
_GRADES, _GRADES_PER_LOG = 64, 8
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_SEGMENT_FIELDS = (
    "n_words long, passages array<struct<start long, end long, score double>>"
)


class WordOdds:
    """Occurrence counts of each stem and word, in all training documents and in toxic ones."""

    def __init__(self, counts: pa.Table, n_documents: int, n_toxic_documents: int):
        self.features = counts["feature"].to_numpy()
        # Append a zero count for unseen features, which are looked up at index -1.
        self.seen, self.toxic = (
            np.append(counts[name].to_numpy(), 0).astype(np.int32)
            for name in ("seen", "toxic")
        )
        self.toxic_share = (n_toxic_documents + 1) / (n_documents + 2)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def segments(
        self, texts: list[bytes], training_labels: list[int] | None = None
    ) -> Iterator[tuple]:
        """Yield each text's word count and maximal segments, using leave-one-out counts if labels are given."""
        features, token_ids, doc_bounds = _hash_word_features(texts)
        feature_indices = self._index.get_indexer(features.ravel()).reshape(
            features.shape
        )
        total_counts = self.seen.take(feature_indices)
        toxic_counts = self.toxic.take(feature_indices)
        if training_labels is not None:
            token_ids, word_ids, doc_indices = _index_word_document_pairs(
                token_ids, doc_bounds
            )
            doc_counts = np.stack(
                [
                    np.minimum(
                        _count_words_sharing_feature(level[word_ids], doc_indices),
                        MAX_OCCURRENCES,
                    )
                    for level in features
                ]
            )
            total_counts = np.maximum(total_counts[:, word_ids] - doc_counts, 0)
            toxic_counts = np.clip(
                toxic_counts[:, word_ids]
                - doc_counts * np.take(training_labels, doc_indices),
                0,
                total_counts,
            )
        scores = self._log_odds(total_counts, toxic_counts).take(token_ids)

        # Collapse each run of below-threshold words into a single step of the scan.
        hits = np.flatnonzero(scores >= MIN_LOG_ODDS)
        step_scores = np.column_stack(
            [(np.diff(hits, prepend=-1) - 1) * BASELINE_WORD_SCORE, scores[hits]]
        )
        for (start, end), (hit_start, hit_end) in zip(
            pairwise(doc_bounds.tolist()), pairwise(np.searchsorted(hits, doc_bounds))
        ):
            word_ids = (hits[hit_start:hit_end] - start).tolist()
            doc_segments = find_maximal_segments(
                step_scores[hit_start:hit_end].ravel()[1:].tolist()
            )
            yield end - start, [
                (word_ids[begin // 2], word_ids[stop // 2] + 1, score)
                for begin, stop, score in doc_segments
            ]

    def _log_odds(
        self, total_by_level: np.ndarray, toxic_by_level: np.ndarray
    ) -> np.ndarray:
        toxic_rate = self.toxic_share
        for total_counts, toxic_counts in zip(total_by_level, toxic_by_level):
            toxic_rate = (toxic_counts + PRIOR_PSEUDOCOUNT * toxic_rate) / (
                total_counts + PRIOR_PSEUDOCOUNT
            )
        toxic_rate = np.minimum(toxic_rate, 0.999)
        return np.log(toxic_rate / (1 - toxic_rate)) - log(
            self.toxic_share / (1 - self.toxic_share)
        )


class ExtremeValueDistribution(NamedTuple):
    """Null model for clean text: ``rate`` segments per word, falling by a factor of ``exp(-decay)`` per unit of score."""

    rate: float
    decay: float

    def significant(self, segments: DataFrame) -> DataFrame:
        """Keep significant ``passages``, adding ``surprise`` (-log E-value) to each and the sum as ``evidence``."""

        def neg_log_e_value(passage: Column) -> Column:
            return self.decay * (passage.score - MIN_LOG_ODDS) - F.log(
                self.rate * col("n_words")
            )

        scored_passages = transform(
            "passages",
            lambda passage: passage.withField("surprise", neg_log_e_value(passage)),
        )
        significant_passages = F.filter(
            scored_passages, lambda passage: passage.surprise >= -log(MAX_E_VALUE)
        )
        evidence = aggregate(
            "passages", lit(0.0), lambda acc, passage: acc + passage.surprise
        )
        return segments.withColumn("passages", significant_passages).withColumn(
            "evidence", evidence
        )


class ToxicityModel(NamedTuple):
    """Word odds, the null distribution of segment scores, and the toxicity probability for each evidence bin."""

    odds: WordOdds
    law: ExtremeValueDistribution
    probabilities: list[float]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 200_000
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    At most ``max_training_rows`` labels are used, sampled by a hash of the ID. Counts are kept for every stem and
    word seen more than twice, with no vocabulary size limit. Each cluster of duplicates or near-duplicates counts
    roughly once. Labels containing nulls are ignored, and conflicting labels resolve to toxic. If there are no
    toxic examples, every score is 0.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        (F.max(col("toxic").cast("int")) > 0).cast("int").alias("toxic")
    )
    texts = docs.select("doc_id", "text")
    sample = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    training_labels = materialize(
        _deduplicate_by_minhash(texts.join(broadcast(sample), "doc_id")),
        "training labels",
    )
    training_docs = texts.join(broadcast(training_labels), "doc_id")

    counts = training_docs.select(utf8().alias("text"), "toxic").mapInArrow(
        _count_features, "feature long, seen long, toxic long"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic")
    )
    frequent_features = counts.where("seen > 2")
    odds = WordOdds(
        frequent_features.toArrow(),
        *training_labels.agg(count("*"), count_if(col("toxic") == 1)).first(),
    )

    held_out = expand_struct(
        training_docs,
        apply_text_udf(odds.segments, _SEGMENT_FIELDS, utf8(), col("toxic")),
    )
    held_out = materialize(
        held_out.select("toxic", "n_words", "passages"), "training segments"
    )
    null_distribution = _fit_null_distribution(held_out.where("toxic = 0"))
    bin_counts = (
        null_distribution.significant(held_out)
        .groupBy(_evidence_bin())
        .agg(count("*"), F.sum("toxic"))
        .collect()
    )
    return ToxicityModel(
        odds, null_distribution, _fit_isotonic_rates(sorted(bin_counts))
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``n_words``, the significant ``passages`` as word positions, ``evidence``, ``score`` and ``predicted``.

    ``score`` is the probability of being toxic, and ``predicted`` is 1 when it is at least ``threshold``. Words are
    lowercased runs of letters and digits. Only the text is used, without truncation, so identical texts get the
    same score regardless of ID. Null or empty text scores the same as any text with no significant passage. Empty
    input returns an empty result.
    """
    with_evidence = model.law.significant(
        expand_struct(
            docs, apply_text_udf(model.odds.segments, _SEGMENT_FIELDS, utf8())
        )
    )
    scored = with_evidence.withColumn(
        "score", get(lit(model.probabilities), _evidence_bin())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


class _Segment(NamedTuple):
    """A candidate segment with the cumulative scores ``before`` and ``after`` it.

    ``lower`` is the index of the nearest earlier candidate that starts from a lower cumulative score.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and sum of every maximal scoring segment, in linear time."""
    segments, total = [], 0.0
    for position, score in enumerate(scores):
        start = position
        start_total = total
        total = total + score
        if score <= 0:
            continue
        prev_index = len(segments) - 1
        while prev_index >= 0 and (
            segments[prev_index].before >= start_total
            or segments[prev_index].after < total
        ):
            prev_segment = segments[prev_index]
            if prev_segment.before < start_total:
                start = prev_segment.start
                start_total = prev_segment.before
                del segments[prev_index:]
            prev_index = prev_segment.lower
        segments.append(_Segment(start, position + 1, start_total, total, prev_index))
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in segments
    ]


def _tokenize(texts: list[bytes]) -> tuple[TextBlock, np.ndarray, np.ndarray]:
    """Return the lowercased texts and the start and end offsets of their words."""
    block = TextBlock(
        [text.decode(errors="replace").lower().encode() for text in texts]
    )
    in_word = _IS_WORD_BYTE.take(block.bytes)
    # Latin-1 symbols and general punctuation are also delimiters; other non-ASCII characters count as letters.
    for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
        in_word[np.flatnonzero(block.bytes == lead_byte)[:, None] + np.arange(size)] = (
            False
        )
    return block, *find_true_runs(in_word)


def _hash_word_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary's hashes by level (stems first), each token's vocabulary ID, and each text's token offset."""
    block, starts, ends = _tokenize(texts)
    token_ids, hashes = pd.factorize(block.word_hashes(starts, ends))
    representatives = np.empty(len(hashes), np.intp)
    representatives[token_ids] = np.arange(len(token_ids))
    prefixes = block.heads(starts[representatives], ends[representatives])
    stems = [
        mix64(prefixes & np.uint64(256**size - 1)) * np.uint64(2 * size + 1)
        for size in STEM_BYTES
    ]
    return (
        np.stack([*stems, hashes]).view(np.int64),
        token_ids,
        np.searchsorted(starts, block.bounds),
    )


def _index_word_document_pairs(
    token_ids: np.ndarray, doc_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's (word, document) pair ID, and the word ID and document index of each distinct pair."""
    pair_ids, pairs = pd.factorize(
        token_ids * len(doc_bounds)
        + np.repeat(np.arange(len(doc_bounds) - 1), np.diff(doc_bounds))
    )
    return pair_ids, *np.divmod(pairs, len(doc_bounds))


def _count_words_sharing_feature(
    features: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """For each (word, document) pair, count the document's distinct words that have the same feature."""
    group_ids, _ = pd.factorize(features + doc_indices)
    return np.bincount(group_ids).take(group_ids)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial feature counts per batch, over all documents and over toxic documents."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], 2**22):
            features, token_ids, doc_bounds = _hash_word_features(texts)
            _, word_ids, doc_indices = _index_word_document_pairs(token_ids, doc_bounds)
            labels = batch["toxic"][rows].to_numpy().take(doc_indices)
            for level in features:
                codes, unique_features = pd.factorize(level)
                weights = np.minimum(
                    MAX_OCCURRENCES
                    / _count_words_sharing_feature(level[word_ids], doc_indices),
                    1,
                )
                total_counts, toxic_counts = (
                    np.rint(np.bincount(codes[word_ids], w))
                    for w in (weights, weights * labels)
                )
                yield pa.record_batch(
                    {
                        "feature": unique_features,
                        "seen": np.int64(total_counts),
                        "toxic": np.int64(toxic_counts),
                    }
                )


def _deduplicate_by_minhash(labelled_docs: DataFrame) -> DataFrame:
    """Return the labels of documents that have the lowest ``doc_id``, per label, for all of their MinHash values.

    Without deduplication, every word of a toxic text with a thousand copies would look toxic.
    """

    def compute_minhashes(texts: list[bytes]) -> Iterator[tuple]:
        block, starts, ends = _tokenize(texts)
        prefix_sums = np.append(
            np.uint64(0), np.cumsum(block.word_hashes(starts, ends))
        )
        multipliers = np.cumprod(np.full((_FAMILY_HASHES, 1), GOLDEN_GAMMA), axis=0)
        for doc_start, doc_end in pairwise(
            np.searchsorted(starts, block.bounds).tolist()
        ):
            shingle_size = min(_FAMILY_WORDS, doc_end - doc_start)
            shingles = (
                prefix_sums[doc_start + shingle_size : doc_end + 1]
                - prefix_sums[doc_start : doc_end + 1 - shingle_size]
            )
            yield ((shingles * multipliers).min(axis=1).view(np.int64),)

    signatures = expand_struct(
        labelled_docs, apply_text_udf(compute_minhashes, "hashes array<long>", utf8())
    )
    representatives = signatures.select(
        "doc_id", "toxic", posexplode("hashes")
    ).groupBy("pos", "col", "toxic")
    representatives = (
        representatives.agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "toxic")
        .count()
    )
    return representatives.where(col("count") >= _FAMILY_HASHES).drop("count")


def _fit_null_distribution(clean_docs: DataFrame) -> ExtremeValueDistribution:
    """Fit an exponential tail to the segment scores of clean documents, censored for robustness to label noise."""
    n_words = clean_docs.agg(F.sum("n_words")).first()[0] or 0
    excess = least(col("score") - MIN_LOG_ODDS, lit(_CENSORED_EXCESS)).cast(
        "decimal(12, 6)"
    )
    scores = clean_docs.select(explode("passages.score").alias("score"))
    n_segments, n_uncensored, total_excess = scores.agg(
        count("*"), count_if(excess < _CENSORED_EXCESS), F.sum(excess)
    ).first()
    # True log-odds have a decay of 1, so add pseudo-observations to shrink the estimate towards that value.
    decay = (n_uncensored + _ASSUMED_SEGMENTS) / (
        float(total_excess or 0) + _ASSUMED_SEGMENTS
    )
    return ExtremeValueDistribution(rate=(n_segments + 1) / (n_words + 1), decay=decay)


def _evidence_bin() -> Column:
    return least(
        F.round(_GRADES_PER_LOG * log1p("evidence")).cast("int"), lit(_GRADES - 1)
    )


def _fit_isotonic_rates(bin_counts: list[tuple[int, int, int]]) -> list[float]:
    """Fit a toxic rate for every evidence bin from ``(bin, n_docs, n_toxic)`` rows by pooling adjacent violators."""
    pools = []
    for _, n_docs, n_toxic in bin_counts:
        pool = np.array([n_docs, n_toxic, 1])
        while pools and pools[-1][1] / pools[-1][0] > pool[1] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    rates = [
        n_toxic / n_docs for n_docs, n_toxic, n_bins in pools for _ in range(n_bins)
    ]
    return np.interp(
        np.arange(_GRADES),
        [bin_index for bin_index, *_ in bin_counts] or [0],
        rates or [0],
    ).tolist()
