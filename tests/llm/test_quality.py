"""Test quality signals against a reference implementation, and the label model on rules of known accuracy."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rankcast.llm.label_model import BAD, fit_label_model
from rankcast.llm.quality import add_quality_signals, score_quality
from tests.llm.texts import make_corpus_with_duplicates, make_documents_df, random_text
from tests.support import assert_same_rows, collect_as_dict, collect_keys_where, table


def reference_signals(doc_id, text):
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_signals_match_reference(spark):
    rows = [
        *make_corpus_with_duplicates(),
        (500, "a#b <c>\n\n \na#b <c>\r\na#b <c>\n \n$%&|*"),
        (501, random_text("long", 200_000)),
    ]
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    scored_df = score_quality(add_quality_signals(make_documents_df(spark, rows)))
    assert_same_rows(
        scored_df.select("doc_id", *signal_columns).collect(),
        [reference_signals(*row) for row in rows],
    )
    assert not collect_keys_where(
        scored_df, "kept AND base_failed OR kept IS NULL", "doc_id"
    )


def test_label_model_recovers_accuracies_without_labels_and_beats_majority_vote(spark):
    rng = random.Random(5)
    accuracies = [0.97, 0.9, 0.7, 0.6, 0.55]
    true_labels = rng.choices([-1, 1], [0.35, 0.65], k=20_000)
    votes = [
        [
            (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        ]
        for label in true_labels
    ]
    votes_df = table(spark, "truth int, votes array<int>", zip(true_labels, votes))
    model = fit_label_model(votes_df, col("votes"), len(accuracies))
    assert model.accuracies == pytest.approx(accuracies, abs=0.025)
    assert model.classes == pytest.approx([0.35, 0.65], abs=0.02)

    n_correct = votes_df.filter(
        (model.posterior(col("votes")) >= 0.5) == (col("truth") > 0)
    ).count()
    assert (
        n_correct
        > sum(
            (sum(row_votes) >= 0) == (label > 0)
            for label, row_votes in zip(true_labels, votes)
        )
        + 500
    )


def test_rejects_junk_but_keeps_document_with_one_weak_negative_vote(spark):
    clean_texts = [random_text(seed, 120) for seed in range(100)]
    junk_texts = [
        random_text(seed, 120).replace(" ", separator)
        for seed in range(5)
        for separator in (" | ", "### ")
    ]
    junk_texts += [
        random_text(seed, 120).upper().replace(" ", "!! ") for seed in range(5)
    ]
    repeated_line_text = "\n".join(
        f"{random_text(seed, 30)}\nrefrain" for seed in range(5)
    )
    scored_df = score_quality(
        add_quality_signals(
            make_documents_df(spark, [repeated_line_text, *clean_texts, *junk_texts])
        )
    )
    assert collect_keys_where(scored_df, "kept", "doc_id") == list(range(101))
    assert collect_as_dict(scored_df, "doc_id", "votes")[0].count(BAD) == 1


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [random_text(seed, 60) + "\nrefrain" * (seed % 4) for seed in range(200)]
    assert (
        score_quality(add_quality_signals(make_documents_df(spark, texts)))
        .filter("NOT kept")
        .isEmpty()
    )
