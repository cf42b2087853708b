"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class of word | class of previous word) * P(word | its class)

Classes are learned by exchange clustering. Transitions use Witten-Bell smoothing towards the class frequencies, and
emissions use additive smoothing with one out-of-vocabulary word per suffix. Tokens are ASCII-lowercased words plus
one end token per text. All word counts are exact: the full vocabulary stays in a DataFrame, and only a fixed number of
the most frequent words are sent to each task.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.arrays import (
    MEGABYTE,
    list_array,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
)
from campaignmart.llm.frames import lean_jobs, stage, stage_with_cleanup, select_texts
from campaignmart.llm.word_classes import SUFFIX_CHARS, Units, bigrams, exchange_classes
from campaignmart.operators.joins import salted_join
from campaignmart.sources.scratch import temporary_data

Batches = Iterable[pa.RecordBatch]

_PARTIAL_SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_sum double, score double, rare_words array<string>"


@dataclass(frozen=True)
class ModelOptions:
    """Model settings. Up to `free_words` words with at least `min_count` occurrences are clustered individually.

    The remaining words are clustered by suffix. Counts for the top `shipped_words` words are sent to every task and
    the rest are looked up with a join; this cutoff does not affect scores.
    """

    classes: int = 64
    passes: int = 6
    free_words: int = 16_384
    endings: int = 2_048
    min_count: int = 10
    smoothing: float = 0.5
    shipped_words: int = 200_000

    def __post_init__(self):
        if self.classes < 2 or self.smoothing <= 0:
            raise ValueError(
                "A model needs two classes or more, and a positive smoothing."
            )


@dataclass(frozen=True)
class Scorer:
    """Model parameters sent to each task, bounded in size by `ModelOptions`.

    `steps[a, b]` is log10(P(class b | class a) / smoothed count of class b), so a token's log-probability is its
    `steps` entry plus log10 of its own smoothed count.
    """

    units: Units
    classes: np.ndarray
    steps: np.ndarray
    words: pa.Array
    counts: np.ndarray
    texts: int
    smoothing: float

    def partial_scores(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Score texts, treating words outside `self.words` as unseen and listing them for later correction."""
        counts_or_zero = np.append(self.counts, 0)
        for batch in slice_text_batches(batches, 2 * MEGABYTE):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            encoded = words.dictionary_encode()
            distinct_words = encoded.dictionary
            indices = encoded.indices.to_numpy()
            word_counts = counts_or_zero[
                pc.index_in(distinct_words, self.words).fill_null(-1).to_numpy()
            ][indices]
            transition_scores = self.steps[
                bigrams(self.classes[self.units.of(distinct_words)][indices], offsets)
            ]
            counts = np.insert(word_counts, offsets[1:], self.texts)
            starts = offsets[:-1] + np.arange(len(batch))
            is_rare = word_counts == 0
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets) + 1,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_sum": np.add.reduceat(np.log10(counts + 1), starts),
                    "score": np.add.reduceat(
                        transition_scores + np.log10(counts + self.smoothing), starts
                    ),
                    "rare_words": list_array(
                        lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
                    ),
                }
            )


@dataclass(frozen=True)
class ClassModel:
    """Fitted model. `vocabulary` holds a `count` per training `word`; `tokens` and `types` include the end token."""

    vocabulary: DataFrame
    scorer: Scorer
    tokens: int
    types: int

    def classes_of(self, words: list[str]) -> list[int]:
        return self.scorer.classes[
            self.scorer.units.of(pa.array(words, pa.string()))
        ].tolist()


def fit_class_model(
    docs: DataFrame, options: ModelOptions = ModelOptions()
) -> ClassModel:
    """Fit the model on all unigrams and bigrams in `docs`. Duplicate rows count each time, and IDs are ignored.

    A null or empty text counts as one end token. Empty input gives an empty vocabulary, but scores remain finite.
    """
    texts = select_texts(docs).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    vocabulary = stage(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_texts = texts.count()
    top_k = max(options.shipped_words, options.free_words)
    n_words, n_types, count_threshold = _vocabulary_totals(vocabulary, top_k)

    top_words = _most_frequent(
        vocabulary.filter(F.col("count") >= count_threshold), top_k
    )
    word_units = top_words.filter(pc.field("count") >= options.min_count)[
        : options.free_words
    ]
    suffixes = _frequent_suffixes(vocabulary, word_units, options)
    units = Units(_copy_array(word_units["word"]), _copy_array(suffixes["word"]))
    with temporary_data(docs.sparkSession), lean_jobs(docs.sparkSession):
        classes, transitions = exchange_classes(
            texts, n_words + n_texts, units, options.classes, options.passes
        )

    # Reserve one out-of-vocabulary word per suffix, in addition to its observed words.
    suffix_types = suffixes["types"].to_numpy()
    types = np.concatenate(
        [
            np.ones(1 + len(word_units)),
            suffix_types + 1,
            [n_types - len(word_units) - suffix_types.sum() + 1],
        ]
    )
    transition_scores = _log_transition_scores(
        transitions, options.smoothing * np.bincount(classes, types, options.classes)
    )
    scorer_vocabulary = top_words[: options.shipped_words]
    words = _copy_array(scorer_vocabulary["word"])
    counts = scorer_vocabulary["count"].to_numpy()
    scorer = Scorer(
        units, classes, transition_scores, words, counts, n_texts, options.smoothing
    )
    return ClassModel(vocabulary, scorer, n_words + n_texts, n_types + (n_texts > 0))


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score`, `score` and `perplexity` per row.

    `score` is the log10 probability of the full text under the model, and `base_score` is the same under an add-one
    unigram baseline. A null or empty text counts as one end token. Rows are scored independently, so IDs may be null
    or duplicated.
    """

    def build() -> DataFrame:
        partial_scores = select_texts(docs).mapInArrow(
            model.scorer.partial_scores, _PARTIAL_SCORE_SCHEMA
        )
        partial_scores = stage(
            partial_scores.withColumn("row_id", F.monotonically_increasing_id())
        )
        rare_words = partial_scores.select(
            "row_id", F.explode("rare_words").alias("word")
        )
        corrections = (
            salted_join(rare_words, model.vocabulary, ["word"], "row_id", "inner")
            .groupBy("row_id")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("more_base"),
                F.sum(F.log10(F.col("count") / model.scorer.smoothing + 1)).alias(
                    "more_score"
                ),
            )
        )
        base_sum = F.col("base_sum") + F.zeroifnull("more_base")
        score = F.col("score") + F.zeroifnull("more_score")
        return (
            partial_scores.drop("rare_words")
            .join(corrections, "row_id", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
                (
                    base_sum
                    - F.col("n_tokens") * F.log10(F.lit(model.tokens + model.types + 1))
                ).alias("base_score"),
                score.alias("score"),
                F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
            )
        )

    return stage_with_cleanup(docs.sparkSession, build)


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, 8 * MEGABYTE):
        words, _ = split_words(pc.ascii_lower(batch["text"]))
        yield pa.record_batch(pc.value_counts(words).flatten(), names=["word", "count"])


def _vocabulary_totals(vocabulary: DataFrame, top_k: int) -> tuple[int, int, int]:
    """Return the total and distinct word counts and a lower bound on the `top_k` counts, using a log2 histogram.

    Without filtering on this bound, every vocabulary partition would send `top_k` words to the final top-k task.
    """
    buckets = (
        vocabulary.groupBy(F.length(F.bin("count")))
        .agg(F.min("count"), F.sum("count"), F.count("*"))
        .collect()
    )
    n_words = n_types = count_threshold = 0
    for _, bucket_min, bucket_words, bucket_types in sorted(buckets, reverse=True):
        if n_types < top_k:
            count_threshold = bucket_min
        n_words = n_words + bucket_words
        n_types = n_types + bucket_types
    return n_words, n_types, count_threshold


def _most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    sort_keys = [("count", "descending"), ("word", "ascending")]
    return (
        counts.orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
        .sort_by(sort_keys)
    )


def _frequent_suffixes(
    vocabulary: DataFrame, word_units: pa.Table, options: ModelOptions
) -> pa.Table:
    """Return the most frequent suffixes (`word`) of words outside `word_units`, with distinct word counts (`types`)."""
    rare_words = vocabulary
    if len(word_units):
        word, count = (word_units[name][-1].as_py() for name in ("word", "count"))
        rare_words = rare_words.filter(
            (F.col("count") < count)
            | ((F.col("count") == count) & (F.col("word") > word))
        )
    by_suffix = rare_words.groupBy(F.right("word", F.lit(SUFFIX_CHARS)).alias("word"))
    suffixes = by_suffix.agg(F.sum("count").alias("count"), F.count("*").alias("types"))
    return _most_frequent(
        suffixes.filter(F.col("count") >= options.min_count), options.endings
    )


def _copy_array(strings: pa.ChunkedArray) -> pa.Array:
    """Copy the strings into a new array that does not retain the source table's buffers."""
    return pa.array(strings.to_pylist(), pa.string())


def _log_transition_scores(
    transitions: np.ndarray, pseudocounts: np.ndarray
) -> np.ndarray:
    mass = transitions.sum(axis=0) + pseudocounts
    n_successors = np.maximum(np.count_nonzero(transitions, axis=1), 1)[:, None]
    probabilities = (transitions + n_successors * mass / mass.sum()) / (
        transitions.sum(axis=1)[:, None] + n_successors
    )
    return np.log10(
        np.divide(probabilities, mass, out=np.ones_like(probabilities), where=mass > 0)
    )
