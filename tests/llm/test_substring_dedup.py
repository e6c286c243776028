"""Test doubling-based substring deduplication against a brute-force sliding window."""

import random

import numpy as np
import pytest

from rankcast.llm.corpus import document_key
from rankcast.llm.substring_dedup import (
    _first_occurrence_indices,
    iter_doubling_levels,
    remove_repeated_words,
)
from tests.llm.texts import make_corpus_with_duplicates, make_documents_df, random_text
from tests.support import assert_same_rows, collect_sorted_rows


def reference_dedup(rows, window, tie_breakers):
    seen, results = set(), {}
    for row in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, tie_breakers[row])
    ):
        words, removed_positions = (row[1] or "").encode().split(), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed_positions.update(range(i, i + window))
            seen.add(ngram)
        kept_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results[row] = row[0], len(words), len(removed_positions), kept_text.decode()
    return [results[row] for row in rows]


def assert_matches_reference_dedup(spark, rows, window, **options):
    docs_df = make_documents_df(spark, rows)
    tie_breakers = {
        (doc_id, text): text_hash
        for doc_id, text, _, text_hash in docs_df.select("*", *document_key()).collect()
    }
    deduped_df = remove_repeated_words(docs_df, window, **options).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_same_rows(deduped_df.collect(), reference_dedup(rows, window, tie_breakers))


@pytest.mark.parametrize(
    "window, options", [(20, {}), (7, {"first_length": 2, "block_bytes": 2000})]
)
def test_removes_all_but_first_occurrence(spark, window, options):
    assert_matches_reference_dedup(
        spark, make_corpus_with_duplicates(), window, **options
    )


def test_distinguishes_words_with_colliding_short_hashes(spark):
    rng = random.Random(2)
    words = ["beginning-1-and-ending", "beginning-2-and-ending"]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(60))))
        for doc_id in range(40)
    ]
    assert_matches_reference_dedup(spark, rows, 12, first_length=3)


def test_keeps_one_copy_of_passage_when_documents_share_an_id(spark):
    passage = random_text("passage", 25)
    deduped_df = remove_repeated_words(
        make_documents_df(spark, [(1, f"first {passage}"), (1, f"second {passage}")])
    )
    assert collect_sorted_rows(deduped_df, "n_removed") == [(0,), (25,)]


def test_doubling_continues_until_no_candidates_remain(spark):
    short_passage = random_text("short", 12)
    long_passage = random_text("long", 45)
    docs_df = make_documents_df(
        spark,
        [
            f"a {short_passage} b {long_passage}",
            f"{long_passage} c {short_passage} d",
            random_text("unrelated", 90),
        ],
    )
    spans_by_length = {
        length: collect_sorted_rows(spans_df, "doc", "start", "end")
        for length, spans_df in iter_doubling_levels(docs_df)
    }
    assert list(spans_by_length) == [5, 10, 20, 40]
    assert spans_by_length[10] == [(0, 1, 13), (0, 14, 59), (1, 0, 45), (1, 46, 58)]
    assert spans_by_length[40] == [(0, 14, 59), (1, 0, 45)]


def test_removes_nothing_from_corpus_without_duplicates(spark):
    assert collect_sorted_rows(
        remove_repeated_words(
            make_documents_df(spark, [random_text(1, 80), random_text(2, 80)])
        ),
        "n_removed",
    ) == [(0,), (0,)]


def test_finds_duplicates_at_end_of_very_long_texts(spark):
    suffix = random_text("ending", 30)
    deduped_df = remove_repeated_words(
        make_documents_df(
            spark, [suffix, f"{random_text('long', 300_000)} {suffix}", "la " * 200_000]
        )
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (0, 0),
        (1, 30),
        (2, 199_999),
    ]


def test_digests_matching_in_only_one_half_are_distinct():
    assert _first_occurrence_indices(
        np.array([5, 5, 5, 1]), np.array([2, 3, 2, 9])
    ).tolist() == [3, 0, 1]
