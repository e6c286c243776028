"""Test the q-gram filter against brute-force alignment of every excerpt with every document."""

import random

import numpy as np
import pytest

from rankcast.llm import decontamination
from rankcast.llm.decontamination import MatchTolerance, flag_contamination
from tests.llm.texts import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.support import assert_same_rows, collect_sorted_rows, table


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def min_edit_distance(item, text, tolerance):
    """Try every excerpt start and length, and return the minimum edit distance within budget, or None."""
    if len(item) < tolerance.min_chars:
        return None
    item_codes, text_codes = (
        np.array(list(map(ord, value)), int) for value in (item, text)
    )
    min_length = min(len(item), tolerance.excerpt_chars)
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    dp_rows = np.zeros((len(item) - min_length + 1, len(offsets)), np.int16)
    distances = []
    for length in range(1, len(item) + 1):
        dp_rows = dp_rows[: len(item) - length + 1]
        mismatches = item_codes[length - 1 :][: len(dp_rows), None] != text_codes
        dp_rows = np.hstack(
            [
                dp_rows[:, :1] + 1,
                np.minimum(dp_rows[:, :-1] + mismatches, dp_rows[:, 1:] + 1),
            ]
        )
        dp_rows = np.minimum.accumulate(dp_rows - offsets, axis=1) + offsets
        if dp_rows.min() > tolerance.budget(len(item)):
            break
        if length >= min_length and dp_rows.min() <= tolerance.budget(length):
            distances.append(int(dp_rows.min()))
    return min(distances, default=None)


def reference_flags(rows, items, tolerance):
    def normalize(text):
        return " ".join((text or "").casefold().split())

    for doc_id, text in rows:
        matches = [
            (item_id, min_edit_distance(normalize(item), normalize(text), tolerance))
            for item_id, item in items
        ]
        matches = [(item_id, edits) for item_id, edits in matches if edits is not None]
        item_ids = sorted({item_id for item_id, _ in matches} - {None})
        yield doc_id, bool(matches), item_ids, min(
            (edits for _, edits in matches), default=None
        )


def add_typos(text, rng, count, edit_templates):
    chars = list(text)
    for index in rng.sample(range(len(chars)), count):
        chars[index] = rng.choice(edit_templates).format(chars[index])
    return "".join(chars)


@pytest.mark.parametrize(
    "tolerance, block_bytes",
    [(MatchTolerance(), 2**19), (MatchTolerance(0.2, 3, 60), 500)],
)
def test_matches_brute_force_alignment(spark, monkeypatch, tolerance, block_bytes):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", 300)
    rng = random.Random(6)
    items = [
        (index, random_text(f"item {index}", word_count))
        for index, word_count in enumerate([5, 14, 30, 60])
    ]
    items += [
        (None, random_text("nameless", 20)),
        (7, None),
        (8, ""),
        (9, "one"),
        items[1],
    ]
    rows = list(EDGE_CASE_ROWS)
    for doc_id in range(100):
        _, item = items[doc_id % 5]
        edit_templates = rng.choice([["#"], [""], ["{}#"], ["#", "", "{}#"]])
        leaked_text = add_typos(
            item,
            rng,
            int(len(item) * tolerance.edit_share * rng.uniform(0.5, 1.6)),
            edit_templates,
        )
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, doc_id % 7)} {leaked_text} {random_text(-doc_id, doc_id % 4)}",
            )
        )
    expected = list(reference_flags(rows, items, tolerance))
    assert 25 < sum(flag for _, flag, *_ in expected) < 85
    flagged_df = flag_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        tolerance,
        block_bytes,
    )
    assert_same_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids", "min_edits").collect(),
        expected,
    )


def test_matches_ignore_case_and_whitespace_and_do_not_span_documents(spark):
    item = random_text("item", 25)
    texts = [
        item[:80],
        item[80:],
        item.upper().replace(" ", " \n "),
        f"{random_text('long', 300_000)} {item}",
    ]
    # Adjacent documents that would reach the minimum match length only if concatenated.
    texts += [item[:70], item[70:140]]
    flagged_df = flag_contamination(
        make_documents_df(spark, texts, 1), make_benchmark_df(spark, [(4, item)])
    )
    actual = collect_sorted_rows(flagged_df, "doc_id", "item_ids", "min_edits")
    assert actual == [
        (0, [4], 0),
        (1, [4], 0),
        (2, [4], 0),
        (3, [4], 0),
        (4, [], None),
        (5, [], None),
    ]


def test_detects_excerpts_from_start_middle_and_end_of_item(spark):
    items = [
        (size, random_text(size, size).replace(" ", "-")[:size])
        for size in (233, 394, 5000)
    ]
    excerpts = [
        (size, item[start : start + length])
        for size, item in items
        for length in (50, 80, 200, size * 4 // 5)
        for start in (0, (size - length) // 2, size - length)
    ]
    texts = [
        f"{random_text(doc_id, 20)} {excerpt} {random_text(-doc_id, 20)}"
        for doc_id, (_, excerpt) in enumerate(excerpts)
    ]
    actual = collect_sorted_rows(
        flag_contamination(
            make_documents_df(spark, texts), make_benchmark_df(spark, items)
        ),
        "doc_id",
        "item_ids",
    )
    assert actual == [
        (doc_id, [size] if len(excerpt) >= 80 else [])
        for doc_id, (size, excerpt) in enumerate(excerpts)
    ]


def test_edit_budget_grows_with_excerpt_length(spark):
    item = random_text("item", 30).replace(" ", "-")[:100]
    # Place the synthetic edits so that every 80-character excerpt of the item contains all of them.
    texts = [item[:45] + "#" * edits + item[45 + edits :] for edits in (10, 11)]
    flagged_df = flag_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(4, item)])
    )
    assert collect_sorted_rows(flagged_df, "doc_id", "min_edits") == [
        (0, 10),
        (1, None),
    ]


def test_empty_benchmark_flags_nothing(spark):
    flagged_df = flag_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(flagged_df, "contaminated") == [(False,)] * len(
        EDGE_CASE_ROWS
    )
