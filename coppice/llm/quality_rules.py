"""Quality filtering by weak supervision.

Each rule is a labeling function that votes good or bad, or abstains. No single rule decides: rule accuracies are
estimated from the votes on the whole corpus, without labels, and each document is scored by its posterior probability
of being good. Spark counts the distinct vote patterns, of which there are at most ``3 ** len(rules)``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from coppice.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model

MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by two SQL predicates on ``measure_texts`` columns. Abstains if neither holds."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        """Return the vote as a column: 1 for good, -1 for bad, or 0 to abstain."""
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
            .alias(self.name)
        )


def _make_ratio_rule(
    name: str,
    count_expr: str,
    good_below: float,
    bad_above: float,
    of: str = "n_words",
    least: int = 20,
) -> Rule:
    """Build a rule on the ratio ``count_expr / of``, where lower is better. It abstains if ``of`` is below ``least``."""
    meets_minimum = f"{of} >= {least}"
    return Rule(
        name,
        f"{meets_minimum} AND {count_expr} < {good_below}D * {of}",
        f"{meets_minimum} AND {count_expr} > {bad_above}D * {of}",
    )


RULES = (
    _make_ratio_rule("symbols", "n_symbols", 0.03, 0.1),
    _make_ratio_rule("letterless_words", "n_words - n_letter_words", 0.1, 0.25),
    _make_ratio_rule("shouting", "n_capital_words", 0.1, 0.3),
    _make_ratio_rule("cluttered_words", "n_cluttered_words", 0.05, 0.25),
    _make_ratio_rule("echoes", "n_echo_words", 0.1, 0.3),
    _make_ratio_rule("repeated_phrases", "n_repeat_words", 0.2, 0.6),
    _make_ratio_rule("repeated_lines", "n_dup_lines", 0.1, 0.3, of="n_lines", least=4),
    # Vocabulary size grows roughly with the square root of text length.
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_words >= 20 AND n_distinct_words < 3 * sqrt(n_words)",
    ),
    Rule(
        "word_length",
        "n_words >= 20 AND word_chars BETWEEN 4 * n_words AND 8 * n_words",
        "n_words >= 20 AND word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule(
        "sentences",
        "n_sentence_ends >= 2 AND n_words BETWEEN 5 * n_sentence_ends AND 40 * n_sentence_ends",
        "n_words >= 50 AND n_words NOT BETWEEN 2 * n_sentence_ends AND 100 * n_sentence_ends",
    ),
)


def estimate_accuracies(
    measures_df: DataFrame, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Fit the label model to the votes on all rows, including duplicates. Empty input falls back to the priors."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(
            f"There must be 1 to {MAX_RULES} rules, so that their patterns of votes can be collected."
        )
    pattern_counts = (
        measures_df.groupBy(*(rule.vote() for rule in rules)).count().toArrow()
    )
    *votes, counts = pattern_counts.sort_by(
        [(rule.name, "ascending") for rule in rules]
    ).columns
    return fit_label_model(
        np.stack([column.to_numpy() for column in votes], 1), counts.to_numpy()
    )


def apply_quality_rules(
    measures_df: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``votes``, the posterior ``quality_probability``, and ``kept``, true at or above ``min_probability``.

    If all rules abstain, as on a null or empty text, the probability is the corpus's fraction of good documents.
    All rows are preserved, including duplicates. Existing columns with the same names are overwritten.
    """
    log_odds = lit(model.prior_log_odds)
    for rule, good_weight, bad_weight in zip(
        rules, model.evidence(GOOD).tolist(), model.evidence(BAD).tolist(), strict=True
    ):
        vote = col("votes")[rule.name]
        log_odds += (
            when(vote == GOOD, good_weight).when(vote == BAD, bad_weight).otherwise(0.0)
        )
    return (
        measures_df.withColumn("votes", struct(*(rule.vote() for rule in rules)))
        .withColumn("quality_probability", 1 / (1 + exp(-log_odds)))
        .withColumn("kept", col("quality_probability") >= min_probability)
    )
