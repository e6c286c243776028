"""Weak supervision label model that estimates each rule's accuracy from the votes alone (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, get, lit

from rankcast.errors import InputError

BAD, ABSTAIN, GOOD = -1, 0, 1

# Fitting collects one row per distinct vote pattern to the driver, which is at most 3 ** MAX_RULES rows.
MAX_RULES = 12

# Priors for the class balance and for a rule's votes on bad and good rows. Their weight is a fixed pseudo-count plus
# a fraction of the row count, so a corpus with no bad rows is not forced into two classes.
_CLASS_PRIOR = np.array([0.2, 0.8])
_VOTE_PRIOR = np.array([[0.6, 0.1, 0.3], [0.02, 0.1, 0.88]])
_ASSUMED_ROWS, _ASSUMED_SHARE = 20, 0.01


class LabelModel(NamedTuple):
    """Class probabilities (bad, good) and conditional vote probabilities indexed by class, rule and vote."""

    classes: np.ndarray
    votes: np.ndarray

    @property
    def accuracies(self) -> list[float]:
        """The estimated accuracy of each rule, excluding abstentions."""
        bad, good = self.classes[:, None, None] * self.votes
        correct = bad[:, 0] + good[:, 2]
        incorrect = bad[:, 2] + good[:, 0]
        return (correct / (correct + incorrect)).tolist()

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a row is good, given its array of votes."""
        log_odds = lit(float(np.log(self.classes[1] / self.classes[0])))
        for rule_idx, weights in enumerate(
            np.log(self.votes[1] / self.votes[0]).tolist()
        ):
            log_odds += get(lit(weights), votes[rule_idx] - BAD)
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    df: DataFrame, votes: Column, num_rules: int, max_iter: int = 500
) -> LabelModel:
    """Fit the model to arrays of ``num_rules`` votes by expectation-maximisation. Empty input returns the prior."""
    if not 1 <= num_rules <= MAX_RULES:
        raise InputError(f"there must be 1 to {MAX_RULES} rules")
    patterns = df.groupBy(votes.alias("votes")).count().toArrow()
    vote_matrix = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, num_rules)
    )
    order = np.lexsort(vote_matrix.T)
    one_hot_votes = np.eye(3, dtype=bool)[vote_matrix[order] - BAD]
    row_counts = patterns["count"].to_numpy()[order]

    pseudo_counts = (_ASSUMED_ROWS + _ASSUMED_SHARE * row_counts.sum()) * _CLASS_PRIOR
    model = LabelModel(_CLASS_PRIOR, np.repeat(_VOTE_PRIOR[:, None], num_rules, axis=1))
    for _ in range(max_iter):
        joint_probs = model.classes * np.exp(
            np.einsum("prv,crv->pc", one_hot_votes, np.log(model.votes))
        )
        expected_counts = (
            row_counts[:, None] * joint_probs / joint_probs.sum(axis=1, keepdims=True)
        )

        class_counts = expected_counts.sum(axis=0) + pseudo_counts
        vote_counts = (
            np.einsum("prv,pc->crv", one_hot_votes, expected_counts)
            + (pseudo_counts[:, None] * _VOTE_PRIOR)[:, None]
        )
        prev_model = model
        model = LabelModel(
            class_counts / class_counts.sum(), vote_counts / class_counts[:, None, None]
        )
        if np.abs(model.votes - prev_model.votes).max() < 1e-10:
            break
    return model
