"""Synthetic documents for tests."""

import random
from itertools import product

from tests.support import table

SYLLABLES = "ba ke li mo nu ré sö ta vi ño".split()
WORDS = [
    "".join(syllables)
    for length in (1, 2, 3)
    for syllables in product(SYLLABLES, repeat=length)
]

# Null, empty and blank texts, unusual whitespace and scripts, null and duplicate IDs, and a duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "no break wide \x00 nul 漢字 🙂 ▁mark ÀB"),
    (None, "a text without an id"),
    (None, "another text without an id"),
    (None, None),
    (-5, "a negative id"),
    (9006, "two texts share this id"),
    (9006, "and this is the second of them"),
    (9007, "this row comes twice, exactly as it is"),
    (9007, "this row comes twice, exactly as it is"),
]


def random_text(seed, n_words: int) -> str:
    """Return a text of ``n_words`` random words, deterministic for a given seed."""
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def replace_random_words(text: str, seed, n_replacements: int) -> str:
    """Return ``text`` with ``n_replacements`` of its words replaced at random."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), n_replacements):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def make_documents_df(spark, rows, n_partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from plain texts with their index as ``doc_id``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return table(spark, "doc_id long, text string", rows).repartition(n_partitions)


def make_corpus_with_duplicates() -> list:
    """Return rows with exact and near duplicates, a passage shared by a third of the texts, and in-text repeats."""
    passage = random_text("passage", 60)
    original = random_text("original", 300)
    texts = [random_text(seed, 20 + seed) for seed in range(40)]
    texts += [
        f"{random_text(-seed, seed)} {passage}\n{random_text(seed + 100, 30)}"
        for seed in range(30)
    ]
    texts += [original] * 6 + [
        replace_random_words(original, seed, 1 + seed) for seed in range(10)
    ]
    texts += [
        original.replace(" ", "\t ", 150),
        random_text(7, 27) + " " + random_text(8, 28),
    ]
    texts += [
        f"{random_text('twice', 50)} between {random_text('twice', 50)}",
        "la " * 400,
        "z" * 900,
        "y" * 200,
        "x" * 201,
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, original),
        (3, passage),
        *[(9008, random_text("row", 70))] * 2,
    ]
