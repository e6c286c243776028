"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import os
from collections import Counter, defaultdict
from math import exp

import numpy as np
import pytest
import sentencepiece

from rankcast.llm.pieces import DEFAULT_MODEL, load_vocabulary
from rankcast.llm.segmentation import decode_token_ids, sample_segmentations
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import collect_sorted_rows, table


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(alpha=0.2)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def enumerate_segmentations(text, tokenizer, vocabulary):
    """Map every possible segmentation of ``text`` to its probability."""

    def enumerate_paths(suffix):
        prefixes = [
            (length, tokenizer.piece_to_id(suffix[:length]))
            for length in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for length, piece_id in prefixes
                if piece_id
                for tail in enumerate_paths(suffix[length:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: exp(vocabulary.scores[list(path)].sum())
        for path in enumerate_paths("▁" + text.replace(" ", "▁"))
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_total(
    spark, library, vocabulary
):
    expected = enumerate_segmentations("to sea", library, vocabulary)
    samples = sample_segmentations(
        make_documents_df(spark, ["to sea"]), vocabulary, len(expected) + 5
    ).collect()
    assert len(samples) == len(expected) > 20
    assert {
        tuple(row.ids): exp(row.log_probability) for row in samples
    } == pytest.approx(expected, rel=1e-5)
    assert {row.inclusion_score for row in samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(spark, library, vocabulary):
    probabilities = enumerate_segmentations("to sea", library, vocabulary)
    n_trials = 20_000
    samples = (
        sample_segmentations(
            make_documents_df(spark, ["to sea"] * n_trials), vocabulary, 3
        )
        .toArrow()
        .to_pylist()
    )
    frequencies = [Counter(), Counter(), Counter()]
    weights = Counter()
    for row in samples:
        frequencies[row["sample"]][tuple(row["ids"])] += 1 / n_trials
        weights[tuple(row["ids"])] += (
            exp(row["log_probability"] - row["inclusion_score"]) / n_trials
        )
    assert len({(row["doc_id"], tuple(row["ids"])) for row in samples}) == 3 * n_trials

    for path, prob in probabilities.items():
        second_draw_prob = sum(
            first_prob * prob / (1 - first_prob)
            for first_path, first_prob in probabilities.items()
            if first_path != path
        )
        assert (
            frequencies[0][path],
            frequencies[1][path],
            weights[path],
        ) == pytest.approx((prob, second_draw_prob, prob), abs=0.012)


def test_samples_are_distinct_and_decode_to_original_text(spark, library, vocabulary):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "  two  spaces ",
        "<s> <0x41>",
        "a" * 3000,
        random_text("long", 200_000),
    ]
    samples_df = sample_segmentations(
        make_documents_df(spark, texts), vocabulary
    ).withColumn("text", decode_token_ids("ids", vocabulary))
    samples_by_doc = defaultdict(set)
    for row in samples_df.toArrow().to_pylist():
        assert row["round_trip"] and row["text"] == library.decode(row["ids"]) == (
            texts[row["doc_id"]] or ""
        )
        assert (
            np.isfinite(row["inclusion_score"])
            and row["log_probability"] <= 0 >= row["inclusion_score"]
        )
        samples_by_doc[row["doc_id"]].add(tuple(row["ids"]))
    assert [len(samples_by_doc[doc_id]) for doc_id in range(len(texts))] == [
        1,
        1,
        2,
        3,
        3,
        3,
        3,
        1,
    ] + [3] * 9


def test_samples_depend_on_seed_and_key_but_not_on_partitioning(spark, vocabulary):
    rows = [
        *((doc_id, random_text(doc_id % 10, 300)) for doc_id in range(40)),
        *EDGE_CASE_ROWS,
    ]
    single_partition, multi_partition = (
        collect_sorted_rows(
            sample_segmentations(
                make_documents_df(spark, rows, n_partitions), vocabulary
            )
        )
        for n_partitions in (1, 7)
    )
    assert single_partition == multi_partition
    assert single_partition != collect_sorted_rows(
        sample_segmentations(make_documents_df(spark, rows), vocabulary, seed=1)
    )
    assert (
        len(
            {
                tuple(ids)
                for doc_id, _, ids, *_ in single_partition
                if doc_id in range(40)
            }
        )
        == 120
    )


def test_decodes_null_empty_special_and_invalid_token_ids(spark, vocabulary):
    ids_df = table(
        spark,
        "key int, ids array<int>",
        [(0, None), (1, []), (2, [1, 2]), (3, [-1, None, 10**6, 258])],
    )
    assert collect_sorted_rows(
        ids_df.select("key", decode_token_ids("ids", vocabulary))
    ) == [(0, None), (1, ""), (2, ""), (3, "�" * 4)]
