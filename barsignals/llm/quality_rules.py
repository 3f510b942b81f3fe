"""Rule-based quality scoring with weak supervision, using only built-in Spark functions.

Each labeling rule checks a text's metrics and votes good or bad, or abstains. No single rule is treated as ground
truth: expectation-maximisation estimates each rule's per-class accuracy from the agreement between rules (Dawid and
Skene, 1979), and each text is scored by the posterior probability that it is good. Texts are read once and never
shuffled. The model is fitted on all documents, using the count of each vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsignals.llm.frames import WORD_PATTERN, select_texts, extract_words
from barsignals.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Limits the number of vote patterns collected to the driver to 3 ** MAX_RULES.
MAX_RULES = 12
# Prior on each rule's accuracy: 10 pseudo-votes per class, 7 of them correct.
PRIOR_VOTES, PRIOR_ACCURACY = 10.0, 0.7
MAX_STEPS, TOLERANCE = 200, 1e-7

# Maps each metric column to the regex whose matches it counts.
COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_marks": r"[^\p{L}\p{M}\s]",
    "n_plain_words": r"(?<!\S)[(\"']?\p{L}[\p{L}\p{M}'’-]*+[)\"']?[.,;:!?]?(?!\S)",
    "n_small_words": r"(?<!\S)[\p{Ll}\p{Lo}]{1,3}+[.,]?(?!\S)",
    "n_sentence_ends": r"[.!?。](?!\S)",
}


@dataclass(frozen=True)
class LabelingRule:
    """A pair of SQL predicates on text metrics. The rule abstains if neither matches or the text has no words."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        return (
            F.when(F.col("n_words") == 0, ABSTAIN)
            .when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


LABELING_RULES = (
    LabelingRule(
        "symbols", "n_symbols <= 0.02 * n_words", "n_symbols >= 0.1 * n_words"
    ),
    LabelingRule(
        "letters", "n_marks <= 0.1 * word_chars", "n_marks >= 0.25 * word_chars"
    ),
    LabelingRule(
        "capitals", "n_capitals <= 0.1 * word_chars", "n_capitals >= 0.4 * word_chars"
    ),
    LabelingRule(
        "plain_words",
        "n_plain_words >= 0.85 * n_words",
        "n_plain_words < 0.7 * n_words",
    ),
    LabelingRule(
        "small_words",
        "n_small_words >= 0.15 * n_words",
        "n_words >= 20 AND n_small_words < 0.08 * n_words",
    ),
    LabelingRule(
        "word_length",
        "word_chars / n_words BETWEEN 3.5 AND 7",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    LabelingRule(
        "sentences",
        "n_sentence_ends / n_words BETWEEN 0.03 AND 0.25",
        "n_words >= 50 AND n_sentence_ends / n_words NOT BETWEEN 0.01 AND 0.5",
    ),
    LabelingRule(
        "repeated_words",
        "n_words >= 20 AND n_repeat_words <= 0.2 * n_words",
        "n_repeat_words >= 0.4 * n_words",
    ),
    LabelingRule(
        "repeated_lines",
        "n_lines >= 3 AND n_dup_lines <= 0.1 * n_lines",
        "n_dup_lines >= 0.3 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each rule's accuracy on good and on bad texts."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio (good versus bad) for every possible vote."""
        return [
            {
                GOOD: math.log(acc_good / (1 - acc_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - acc_good) / acc_bad),
            }
            for acc_good, acc_bad in zip(self.right_on_good, self.right_on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        terms = (
            F.when(votes[i] == GOOD, weights[GOOD])
            .when(votes[i] == BAD, weights[BAD])
            .otherwise(0.0)
            for i, weights in enumerate(self.evidence())
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.prior_log_odds))))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[LabelingRule] = LABELING_RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `votes`, `p_good`, `base_failed` and `kept` per document.

    `base_failed` flags texts with fewer than 50 words (including null texts) or with more than 50% repeated words.
    Any other text is kept if `p_good` is at least `threshold`, regardless of how many rules vote against it. If all
    rules abstain, `p_good` is the estimated fraction of good texts in the corpus.

    Returns one row per input row, including those with null or duplicate ids. Other columns are ignored.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    votes = F.array(*(rule.vote() for rule in rules))
    with_votes = materialize(compute_text_metrics(docs), "measures").withColumn(
        "votes", votes
    )
    model = fit_label_model(
        {
            tuple(row.votes): row["count"]
            for row in with_votes.groupBy("votes").count().collect()
        }
    )
    return with_votes.withColumns(
        {
            "p_good": model.posterior(F.col("votes")),
            "base_failed": F.expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `COUNT_PATTERNS` counts and the metrics below per document (all 0 if it has no words).

    * `n_words` and `word_chars`: the number of words and their total length in code points.
    * `n_lines` and `n_dup_lines`: the number of lines containing a word, and how many duplicate an earlier line.
    * `n_repeat_words`: the number of words covered by a trigram that occurs more than once in the text.
    """
    counts = [
        F.regexp_count("text", F.lit(pattern)).alias(name)
        for name, pattern in COUNT_PATTERNS.items()
    ]
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = select_texts(docs).select(
        "doc_id", *counts, extract_words("text").alias("words"), lines.alias("lines")
    )
    with_trigrams = tokenized.withColumn("windows", _sorted_trigrams(F.col("words")))
    with_repeats = with_trigrams.withColumn(
        "starts", _repeated_trigram_starts(F.col("windows"))
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("starts")),
        **{name: F.col(name) for name in COUNT_PATTERNS},
    }
    return with_repeats.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def fit_label_model(pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
    """Fit the label model by EM on the document count of each vote pattern, initialized by soft majority vote."""
    sorted_patterns = sorted(pattern_counts.items())
    posteriors = [_sigmoid(sum(votes)) for votes, _ in sorted_patterns]
    for _ in range(MAX_STEPS):
        model = _estimate_label_model(sorted_patterns, posteriors)
        rule_weights, prev_posteriors = model.evidence(), posteriors
        posteriors = [
            _sigmoid(
                model.prior_log_odds
                + sum(weights[vote] for weights, vote in zip(rule_weights, votes))
            )
            for votes, _ in sorted_patterns
        ]
        if all(
            abs(new - old) < TOLERANCE for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def _estimate_label_model(
    patterns: Sequence[tuple[tuple[int, ...], int]], posteriors: Sequence[float]
) -> LabelModel:
    good_counts = [count * p_good for (_, count), p_good in zip(patterns, posteriors)]
    bad_counts = [
        count * (1 - p_good) for (_, count), p_good in zip(patterns, posteriors)
    ]
    votes_by_rule = list(zip(*(votes for votes, _ in patterns)))
    acc_good = tuple(
        _estimate_accuracy(votes, good_counts, GOOD) for votes in votes_by_rule
    )
    # Clamp accuracy at chance level: a rule may be uninformative, but its votes never favour the opposite class.
    acc_bad = tuple(
        max(_estimate_accuracy(votes, bad_counts, BAD), 1 - acc)
        for votes, acc in zip(votes_by_rule, acc_good)
    )
    return LabelModel(
        (sum(good_counts) + 1) / (sum(good_counts) + sum(bad_counts) + 2),
        acc_good,
        acc_bad,
    )


def _estimate_accuracy(
    votes: Sequence[int], doc_counts: Sequence[float], true_label: int
) -> float:
    correct_votes = sum(
        count for vote, count in zip(votes, doc_counts) if vote == true_label
    )
    total_votes = sum(
        count for vote, count in zip(votes, doc_counts) if vote != ABSTAIN
    )
    return (correct_votes + PRIOR_VOTES * PRIOR_ACCURACY) / (total_votes + PRIOR_VOTES)


def _sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""
    num_trigrams = F.size(words) - 2
    shifted = [
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate("abc", start=1)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), num_trigrams).alias("start"))
    )
    return F.when(num_trigrams > 0, trigrams).otherwise(F.array())


def _repeated_trigram_starts(trigrams: Column) -> Column:
    def matches_at(gram: Column, index: Column) -> Column:
        other = F.get(trigrams, index)
        return (
            (gram["c"] == other["c"])
            & (gram["b"] == other["b"])
            & (gram["a"] == other["a"])
        )

    return F.sort_array(
        F.filter(
            trigrams, lambda gram, i: matches_at(gram, i - 1) | matches_at(gram, i + 1)
        )["start"]
    )


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by trigrams at `starts`. Each contributes the gap to the next start, capped at three."""
    word_counts = F.transform(
        starts, lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(3))
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x)
