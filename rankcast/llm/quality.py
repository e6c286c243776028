"""Document quality scoring with weak supervision: labeling rules vote or abstain, weighted by estimated accuracy.

Votes are combined, so a document that fails one low-accuracy rule and passes the others is kept.
"""

import string
from collections import Counter
from collections.abc import Sequence
from itertools import compress, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from rankcast.llm.corpus import expand_struct, apply_text_udf, utf8
from rankcast.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model


class LabelingRule(NamedTuple):
    """A labeling function that applies two thresholds to ``measure``, a SQL expression over the quality signals.

    Votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` threshold. Abstains between
    the two and when the measure is null.
    """

    name: str
    measure: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return a column with this rule's vote for each row."""
        scaled_measure = (expr(self.measure) - self.good) / (self.bad - self.good)
        return (
            when(scaled_measure <= 0, GOOD)
            .when(scaled_measure >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", good=0.05, bad=0.1),
    LabelingRule("letters", "try_divide(n_letters, word_chars)", good=0.92, bad=0.88),
    LabelingRule(
        "plain words", "try_divide(n_plain_words, n_words)", good=0.9, bad=0.8
    ),
    LabelingRule("capitals", "try_divide(n_capitals, n_letters)", good=0.1, bad=0.3),
    LabelingRule(
        "exclamations", "try_divide(n_exclamations, n_words)", good=0.05, bad=0.2
    ),
    LabelingRule(
        "word length", "abs(try_divide(word_chars, n_words) - 6.5)", good=2.5, bad=3.5
    ),
    LabelingRule(
        "repeated lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.3
    ),
    LabelingRule(
        "repeated phrases", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.4
    ),
    LabelingRule("length", "n_words", good=50, bad=20),
)

SIGNALS = {
    "n_words": "words, the runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_letters": "ASCII letters, and characters beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words that end in a letter or digit, or in one punctuation mark after it",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
}

# Map each byte to a character class code so that signals can be computed by counting short substrings.
_CHAR_CLASSES = {
    " ": string.whitespace.encode(),
    "a": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "A": string.ascii_uppercase.encode(),
    "0": string.digits.encode(),
    "#": b"#*$%&|<>",
    "!": b"!",
    ".": b".,;:?)\"'",
}
_CHAR_CLASS_TABLE = bytes(
    next((ord(code) for code in _CHAR_CLASSES if byte in _CHAR_CLASSES[code]), ord("~"))
    for byte in range(256)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD_ENDING_TABLE = bytes.maketrans(b"A0!", b"aa.")


def add_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the ``SIGNALS`` columns, computed without truncating the text. All are 0 for null or blank text."""
    schema = ", ".join(f"{name} long" for name in SIGNALS)
    return expand_struct(
        docs, apply_text_udf(lambda texts: map(_compute_signals, texts), schema, utf8())
    )


def fit_rules(
    signals_df: DataFrame, rules: Sequence[LabelingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from the votes on all rows of ``signals_df``, without ground-truth labels."""
    return fit_label_model(
        signals_df, array(*(rule.vote() for rule in rules)), len(rules)
    )


def score_quality(
    signals_df: DataFrame,
    rules: Sequence[LabelingRule] = RULES,
    model: LabelModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add the rules' ``votes``, the posterior ``quality_probability``, and the ``base_failed`` and ``kept`` flags.

    A document fails the base filter if it has fewer than 50 words (including null and empty text) or if more than
    half of its words are in repeated trigrams. Otherwise it is kept if its probability is at least ``threshold``.
    IDs are ignored, duplicate rows are each counted and get the same result, and empty input returns an empty
    result. If ``model`` is omitted, fitting one takes an extra pass over ``signals_df``, so persist it first.
    """
    model = model or fit_rules(signals_df, rules)
    return (
        signals_df.withColumn("votes", array(*(rule.vote() for rule in rules)))
        .withColumn("quality_probability", model.posterior(col("votes")))
        .withColumn(
            "base_failed", expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
        )
        .withColumn(
            "kept", ~col("base_failed") & (col("quality_probability") >= threshold)
        )
    )


def _compute_signals(text: bytes) -> tuple[int, ...]:
    words = text.split()
    char_classes = text.translate(_CHAR_CLASS_TABLE, _CONTINUATION_BYTES)
    lines = [line for line in text.split(b"\n") if line.strip()]
    ending_classes = char_classes.translate(_WORD_ENDING_TABLE) + b" "
    num_uppercase = char_classes.count(b"A")
    return (
        len(words),
        len(char_classes) - char_classes.count(b" "),
        char_classes.count(b"#"),
        char_classes.count(b"a") + num_uppercase,
        num_uppercase,
        char_classes.count(b"!"),
        ending_classes.count(b"a ") + ending_classes.count(b"a. "),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(map(b" ".join, zip(words, words[1:], words[2:])))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeated = {
        trigram for trigram, frequency in trigram_counts.items() if frequency > 1
    }
    starts = compress(count(), map(repeated.__contains__, trigrams))
    return len({start + offset for start in starts for offset in range(3)})
