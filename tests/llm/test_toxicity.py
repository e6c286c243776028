"""Test maximal segment search against a recursive reference, and the model on documents with injected toxic words."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankcast.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    random_text,
)
from tests.support import collect_as_dict, collect_sorted_rows, table

# Nonsense words used as placeholders for real insults.
INSULTS = ["grumbok", "snarfle", "blorg", "Zwäck"]


def reference_segments(scores, start, end):
    spans = [
        (sum(scores[lo:hi]), lo - hi, lo, hi)
        for lo, hi in combinations(range(start, end + 1), 2)
    ]
    total, _, lo, hi = max(spans, default=(0,) * 4)
    return (
        [
            *reference_segments(scores, start, lo),
            (lo, hi, total),
            *reference_segments(scores, hi, end),
        ]
        if total > 0
        else []
    )


def make_toxic_text(seed, n_words=100):
    rng = random.Random(seed)
    words = random_text(seed, n_words).split()
    for _ in range(3):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS) + "!")
    return " ".join(words)


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(doc_id) if doc_id % 8 == 0 else random_text(doc_id, 100)
        for doc_id in range(400)
    ]
    near_duplicates = [
        replace_random_words(
            make_toxic_text("family", 400) + " harmless bystander phrase", seed, 1
        )
        for seed in range(200)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0 or doc_id >= 400)) for doc_id in range(600)]
    labels += [
        (None, 1),
        (3, None),
        (8, 0),
        (9001, 0),
        (9002, 1),
        (9006, 0),
        (9007, 0),
        (77777, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, [*texts, *near_duplicates, *EDGE_CASE_ROWS]),
        make_labels_df(spark, labels),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=18))
def test_maximal_segments_match_reference(scores):
    assert find_maximal_segments(scores) == reference_segments(scores, 0, len(scores))


def test_classifies_unseen_documents(spark, model):
    texts = [
        make_toxic_text(seed) if seed % 2 else random_text(seed, 100)
        for seed in range(1000, 1100)
    ]
    predictions = collect_as_dict(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "predicted"
    )
    assert predictions == {doc_id: doc_id % 2 for doc_id in range(100)}


def test_locates_all_toxic_passages_in_very_long_text(spark, model):
    toxic_passage = "“Grumbok”, ba snarfle BLORG zwäck"
    (row,) = score_toxicity(
        make_documents_df(
            spark,
            [
                f"{random_text(1, 1000)} {toxic_passage} {random_text(2, 200_000)} {toxic_passage}"
            ],
        ),
        model,
    ).collect()
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (1000, 1005),
        (201_005, 201_010),
    ]
    assert (
        row.evidence == pytest.approx(sum(passage.surprise for passage in row.passages))
        and row.predicted
    )


def test_does_not_flag_edge_case_rows_or_benign_words_from_duplicated_toxic_text(
    spark, model
):
    scored_rows = score_toxicity(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "harmless bystander phrase")]),
        model,
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= row.score < 0.1 and not row.passages and not row.predicted
        for row in scored_rows
    )


def test_learns_rare_toxic_word_among_many_more_frequent_words(spark):
    common_words = [f"w{i}" for i in range(200_000)]
    texts = [f"{random_text(seed, 30)} {INSULTS[0]}" for seed in range(4)]
    texts += [
        " ".join(random.Random(seed).sample(common_words, len(common_words)))
        for seed in range(5)
    ]
    texts += [random_text(seed, 100) for seed in range(100, 300)]
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 4)) for doc_id in range(len(texts))]
    )
    model = fit_toxicity(make_documents_df(spark, texts), labels_df)
    scored_df = score_toxicity(
        make_documents_df(spark, [f"w1 {INSULTS[0]} w2", "w1 w2"]), model
    )
    assert collect_as_dict(scored_df, "doc_id", "predicted") == {0: 1, 1: 0}
    assert len(model.odds.features) > 500_000


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_examples(spark, labels):
    docs_df = make_documents_df(spark, [make_toxic_text(0), random_text(1, 50), None])
    assert (
        collect_sorted_rows(
            score_toxicity(
                docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
            ),
            "score",
        )
        == [(0,)] * 3
    )
