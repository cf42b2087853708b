"""Quality rules combined by weak supervision, using only DataFrame operations.

Each rule votes good, votes bad, or abstains. Without any labels, expectation-maximization (EM) uses the agreement
between rules to estimate how each votes on good and on bad documents (Dawid and Skene, 1979). Documents are then scored
by their posterior probability of being good, so a single weak negative vote is not enough to drop one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.frames import WORD, once, stage, select_texts, extract_words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPEAT_WINDOW = 3
_VOTES = (-1, 0, 1)
# The prior adds pseudo-documents to each class (a fixed count plus a fraction of the corpus) on which all rules have
# this accuracy. It determines which class is the good one and prevents a clean corpus from being split in two.
_PRIOR_ACCURACY = 0.8
_PRIOR_DOCUMENTS = 5
_PRIOR_SHARE = 0.02


@dataclass(frozen=True)
class Rule:
    """A labeling rule made of two SQL predicates on the `compute_text_metrics` columns. Abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        bad="n_letters < 0.8 * word_chars",
        good="n_letters > 0.93 * word_chars",
    ),
    Rule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    Rule("capitals", bad="n_capitals > 0.3 * n_letters"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    Rule(
        "sentence_length",
        bad="n_words NOT BETWEEN 2 * n_sentences AND 200 * n_sentences",
        good="n_words < 35 * n_sentences",
    ),
    Rule(
        "plain_prose",
        good="n_symbols < 0.01 * n_words AND n_repeat_words < 0.3 * n_words",
    ),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the metrics used by the rules, without a shuffle. All are 0 for a null or empty text.

    `n_lines` counts lines containing a word, `n_dup_lines` counts those that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a word trigram that occurs more than once in the text.
    """
    text = F.col("text")

    def count_chars(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = select_texts(docs).withColumns(
        {"words": extract_words(text), "lines": lines}
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars(r"[#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_letters": count_chars(r"[\p{L}\p{M}]+"),
        "n_capitals": count_chars(r"\p{Lu}+"),
        "n_letterless_words": F.regexp_count(
            F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_sentences": F.regexp_count(text, F.lit(r"[.!?](?!\S)")),
    }
    return tokenized.select(
        "doc_id", *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams in O(n log n), sorting by a 64-bit hash to make duplicates adjacent."""

    def hash_ngram(start: Column) -> Column:
        digest = F.xxhash64(
            *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return F.struct(digest.alias("digest"), start.alias("start"))

    def count_covered(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.digest == F.get(ngrams, i - 1).digest) | (
                ngram.digest == F.get(ngrams, i + 1).digest
            )

        spans = F.transform(
            F.filter(ngrams, is_duplicate).start,
            lambda pos: F.sequence(pos, pos + _REPEAT_WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    return F.when(
        F.size(words) > _REPEAT_WINDOW,
        once(F.sort_array(F.transform(starts, hash_ngram)), count_covered),
    ).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """Expected counts of `good` and `bad` documents for each (rule name, vote) pair."""

    good: Counter
    bad: Counter

    def __add__(self, other: LabelModel) -> LabelModel:
        return LabelModel(self.good + other.good, self.bad + other.bad)

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        correct = {
            name: self.good[name, 1] + self.bad[name, -1] for name, _ in self.good
        }
        return {
            name: count / (count + self.good[name, -1] + self.bad[name, 1])
            for name, count in correct.items()
        }

    def probability(self) -> Column:
        """Return the posterior probability that a document is good, given its `votes` column."""
        prior_odds = self.good.total() / self.bad.total()
        log_odds = F.lit(math.log(prior_odds))
        for name in self.accuracies():
            log_ratios = [
                F.lit(
                    math.log(self.good[name, vote] / self.bad[name, vote] / prior_odds)
                )
                for vote in _VOTES
            ]
            log_odds += F.array(*log_ratios)[F.col("votes")[name] + 1]
        return 1 / (1 + F.exp(-F.round(log_odds, 9)))


def fit_label_model(
    metrics: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_steps: int = 50,
    tolerance: float = 1e-3,
) -> LabelModel:
    """Run EM on the votes of all documents until every accuracy changes by less than `tolerance`, up to `max_steps`.

    Documents are pre-aggregated by vote pattern, so each iteration reads at most 3 ** len(rules) rows.
    """
    vote_patterns = stage(
        metrics.groupBy(_votes(rules).alias("votes")).count().hint("rebalance")
    )
    model = prior = _prior(_expected_votes(vote_patterns, F.lit(1.0)).good, rules)
    for _ in range(max_steps):
        prev_accuracies, model = model.accuracies(), prior + _expected_votes(
            vote_patterns, model.probability()
        )
        if all(
            abs(accuracy - prev_accuracies[name]) < tolerance
            for name, accuracy in model.accuracies().items()
        ):
            break
    return model


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return the `compute_text_metrics` columns plus `base_failed`, `kept`, `quality_probability` and `votes` per row.

    A text fails the base check if it has fewer than 50 words (including null and empty texts) or if over half of its
    words are in repeated phrases. Other texts are kept if their probability is at least `threshold`. Each row is scored
    separately, so ids may be null or duplicated.
    """
    metrics = stage(compute_text_metrics(docs))
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    probability = fit_label_model(metrics, rules).probability()
    return metrics.withColumn("votes", _votes(rules)).select(
        *metrics.columns,
        base_failed.alias("base_failed"),
        (~base_failed & (probability >= threshold)).alias("kept"),
        probability.alias("quality_probability"),
        "votes",
    )


def _votes(rules: Sequence[Rule]) -> Column:
    return F.struct(*(rule.vote().alias(rule.name) for rule in rules))


def _expected_votes(vote_patterns: DataFrame, probability: Column) -> LabelModel:
    names = vote_patterns.schema["votes"].dataType.names
    rule_votes = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.col("votes")[name].alias("vote"))
            for name in names
        )
    )
    totals = (
        vote_patterns.withColumn("p", probability)
        .select("count", "p", F.inline(rule_votes))
        .groupBy("rule", "vote")
        .agg(F.expr("sum(count * p) AS good"), F.expr("sum(count * (1 - p)) AS bad"))
        .collect()
    )
    return LabelModel(
        *(
            Counter({(row.rule, row.vote): row[label] for row in totals})
            for label in ("good", "bad")
        )
    )


def _prior(vote_counts: Counter, rules: Sequence[Rule]) -> LabelModel:
    """Build the prior pseudo-counts, using each rule's observed abstention rate for both classes."""
    n_docs = vote_counts.total() / len(rules)
    good = Counter()
    n_pseudo_docs = _PRIOR_DOCUMENTS + _PRIOR_SHARE * n_docs
    for rule in rules:
        abstain_rate = (vote_counts[rule.name, 0] + 1) / (n_docs + 2)
        vote_probs = (
            (1 - abstain_rate) * (1 - _PRIOR_ACCURACY),
            abstain_rate,
            (1 - abstain_rate) * _PRIOR_ACCURACY,
        )
        good.update(
            {
                (rule.name, vote): prob * n_pseudo_docs
                for vote, prob in zip(_VOTES, vote_probs)
            }
        )
    return LabelModel(
        good, Counter({(name, -vote): count for (name, vote), count in good.items()})
    )
