"""Score document quality with weak supervision, estimating rule accuracy from rule agreement.

No labels are required. Spark counts each vote pattern across the corpus, and
expectation-maximisation fits each rule's class-conditional vote probabilities to those counts
(Dawid and Skene, 1979). Unlike requiring every rule to pass, this prevents a single unreliable rule
from rejecting a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, sqrt, struct, try_divide, when

from hireloom.llm.fitting import sigmoid
from hireloom.llm.text_signals import text_signals
from hireloom.sources.scratch import materialize

BAD, ABSTAIN, GOOD = range(3)

MIN_QUALITY = 0.9
# Hard limits on word count and the percentage of words in repeated n-grams, regardless of votes.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Pseudo-counts (bad, abstain, good) added to every rule, for the bad and good classes. They prevent
# label switching when the corpus is tiny or contains only one class.
PRIOR_VOTE_COUNTS = np.array([[4.0, 2.0, 4.0], [0.2, 5.0, 15.0]])
MAX_ITERATIONS = 200
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling function over a signal, optionally normalised by the signal `per`.

    Votes `GOOD` if the value is within `good`, `BAD` if it is outside `allowed` by more than the
    count's sampling noise, and abstains otherwise. The noise margin avoids penalising short texts.
    """

    name: str
    signal: str
    per: str | None
    good: tuple[float, float]
    allowed: tuple[float, float]

    def vote(self, signals: Column) -> Column:
        """Return this rule's vote: `BAD`, `ABSTAIN` or `GOOD`."""
        count = signals[self.signal]
        denominator = signals[self.per] if self.per else lit(1)
        value = try_divide(count, denominator)
        margin = try_divide(sqrt(count), denominator)
        out_of_range = (value + margin < self.allowed[0]) | (
            value - margin > self.allowed[1]
        )
        return (
            when(value.between(*self.good), GOOD)
            .when(out_of_range, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("length", "n_words", None, good=(50, np.inf), allowed=(MIN_WORDS, np.inf)),
    Rule("word_length", "word_chars", "n_words", good=(4, 8), allowed=(3, 10)),
    Rule("symbols", "n_symbols", "n_words", good=(0, 0.02), allowed=(0, 0.1)),
    Rule("marks", "n_marks", "word_chars", good=(0, 0.07), allowed=(0, 0.11)),
    Rule("letters", "n_lettered_words", "n_words", good=(0.95, 1), allowed=(0.8, 1)),
    Rule(
        "sentences",
        "n_sentence_ends",
        "n_words",
        good=(0.03, 0.25),
        allowed=(0.015, 0.5),
    ),
    Rule("shouting", "n_upper_words", "n_words", good=(0, 0.1), allowed=(0, 0.4)),
    Rule("variety", "n_distinct_words", "n_words", good=(0.3, 1), allowed=(0.1, 1)),
    Rule("top_word", "top_word_count", "n_words", good=(0, 0.15), allowed=(0, 0.25)),
    Rule("echoes", "n_echo_words", "n_words", good=(0, 0.05), allowed=(0, 0.2)),
    Rule("repeats", "n_repeat_words", "n_words", good=(0, 0.15), allowed=(0, 0.3)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.15), allowed=(0, 0.3)),
)


@dataclass(frozen=True)
class LabelModel:
    """Class prior `good_share` and vote probabilities `chances[class, rule, vote]`.

    Class 0 is bad and class 1 is good.
    """

    good_share: float
    chances: np.ndarray

    @property
    def prior_odds(self) -> float:
        """The prior log-odds that a document is good."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio for each rule and vote, with zero for abstentions."""
        vote_probs = self.chances / (1 - self.chances[:, :, [ABSTAIN]])
        return np.log(vote_probs[1] / vote_probs[0]) * (np.arange(3) != ABSTAIN)

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each rule, excluding abstentions."""
        bad = self.chances[0] * (1 - self.good_share)
        good = self.chances[1] * self.good_share
        return (bad[:, BAD] + good[:, GOOD]) / (1 - bad[:, ABSTAIN] - good[:, ABSTAIN])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        weights = (lit(row)[votes[i]] for i, row in enumerate(self.evidence.tolist()))
        return 1 / (1 + exp(-sum(weights, lit(self.prior_odds))))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to `votes`, collecting at most 3 ** `n_rules` counts to the driver."""
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns], int).reshape(-1, n_rules)
    counts = np.array([row["count"] for row in patterns], float)
    one_hot = np.eye(3)[votes]

    posterior = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(MAX_ITERATIONS):
        weights = np.stack((counts * (1 - posterior), counts * posterior))
        vote_counts = (
            np.einsum("cp,prv->crv", weights, one_hot) + PRIOR_VOTE_COUNTS[:, None, :]
        )
        totals = weights.sum(axis=1) + PRIOR_VOTE_COUNTS.sum(axis=1)
        model = LabelModel(
            totals[1] / totals.sum(), vote_counts / totals[:, None, None]
        )
        prev_posterior = posterior
        posterior = sigmoid(
            model.prior_odds + np.einsum("prv,rv->p", one_hot, model.evidence)
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < TOLERANCE:
            break
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return `doc_id`, the signals, `votes`, `quality`, `base_failed` and `kept` for each row.

    `quality` is the probability that the full `text` is good. A row is kept if its quality is at
    least `threshold` and the text is neither too short nor too repetitive (`base_failed`).

    Null or empty text has no words and fails. Every row is scored and used for fitting, including
    those with null or duplicate ids. Other columns are ignored, and empty input returns no rows.
    """
    scored_df = _score_quality(docs, col("doc_id"), rules, threshold)
    result_cols = ("votes", "quality", "base_failed", "kept")
    return scored_df.select(col("carried").alias("doc_id"), "signals.*", *result_cols)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = MIN_QUALITY
) -> DataFrame:
    """Return the rows that pass `assess_quality`, preserving all columns regardless of name."""
    return (
        _score_quality(docs, struct("*"), rules, threshold)
        .filter("kept")
        .select("carried.*")
    )


def _score_quality(
    docs: DataFrame, passthrough: Column, rules: Sequence[Rule], threshold: float
) -> DataFrame:
    signals_expr = text_signals(docs.sparkSession, "text").alias("signals")
    signals_df = materialize(
        docs.select(passthrough.alias("carried"), signals_expr), "text-signals"
    )
    signals = col("signals")
    votes_df = signals_df.withColumn(
        "votes", array(*(rule.vote(signals) for rule in rules))
    )
    model = fit_label_model(votes_df, len(rules))

    n_words = signals["n_words"]
    n_repeat_words = signals["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return votes_df.withColumns(
        {"quality": model.probability(col("votes")), "base_failed": base_failed}
    ).withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
