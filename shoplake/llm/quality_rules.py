"""Score text quality by rule-based weak supervision, using only built-in Spark functions.

No single rule rejects a document. Each votes good or bad when confident and abstains otherwise.
A label model estimates each rule's reliability from their agreement across the corpus, and a
document is kept if its posterior probability of being good meets a threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from shoplake.llm import documents
from shoplake.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from shoplake.llm.text_measures import measure_texts
from shoplake.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """A labelling function on `signal`, a SQL expression over the columns of `measure_texts`.

    It votes good at or beyond the `good_at` threshold and bad at or beyond `bad_at`. It abstains
    when the signal is null or between the two thresholds.
    """

    name: str
    signal: str
    good_at: float
    bad_at: float

    def vote(self) -> Column:
        """Return a column expression for the rule's vote on each row."""
        scaled_signal = (expr(self.signal) - self.good_at) / (
            self.bad_at - self.good_at
        )
        return (
            when(scaled_signal >= 1, BAD)
            .when(scaled_signal <= 0, GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", good_at=0.05, bad_at=0.1),
    Rule("odd_words", "try_divide(n_odd_words, n_words)", good_at=0.1, bad_at=0.2),
    Rule("letters", "try_divide(n_letters, word_chars)", good_at=0.9, bad_at=0.7),
    Rule("capitals", "try_divide(n_capitals, n_letters)", good_at=0.2, bad_at=0.5),
    Rule(
        "word_length",
        "abs(ln(try_divide(word_chars, 5.5 * n_words)))",
        good_at=0.6,
        bad_at=1,
    ),
    Rule(
        "variety",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good_at=0.85,
        bad_at=0.7,
    ),
    Rule(
        "doubled_words", "try_divide(n_doubled_words, n_words)", good_at=0.1, bad_at=0.2
    ),
    Rule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", good_at=0.1, bad_at=0.3
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good_at=0.1, bad_at=0.5),
    Rule("stop_words", "n_stop_words", good_at=2, bad_at=0),
    Rule("sentences", "try_divide(n_sentence_lines, n_lines)", good_at=0.5, bad_at=0.1),
)


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the `measure_texts` metrics plus an array of rule `votes`, scanning the texts once."""
    metrics_df = materialize(measure_texts(docs), "measures")
    return metrics_df.withColumn("votes", array(*(rule.vote() for rule in rules)))


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Add `quality_probability`, `base_failed` and `kept` to the output of `apply_quality_rules`.

    `base_failed` marks texts rejected regardless of votes: those under 20 words (including null or
    empty texts) or with over 30 percent of their words in repeated windows. Any other text is kept
    if its probability is at least `min_probability`. Returns one row per input row; duplicate rows
    each contribute to the fit and get the same result.
    """
    votes_df = apply_quality_rules(docs, rules)
    probability = fit_label_model(votes_df, len(rules)).posterior(col("votes"))
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality_probability": probability, "base_failed": base_failed}
    )
    is_likely_good = col("quality_probability") >= min_probability
    return scored_df.withColumn("kept", ~col("base_failed") & is_likely_good)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the input rows that `score_quality` marks as `kept`, unchanged."""
    rejected_df = score_quality(docs, rules, min_probability).filter(~col("kept"))
    return documents.exclude_documents(docs, rejected_df)
