"""Test the class-based bigram model against reference formulas and held-out text."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from campaignmart.llm import word_classes
from campaignmart.llm.frames import select_texts
from campaignmart.llm.jobs import language_model_scores
from campaignmart.llm.language_model import (
    ModelOptions,
    fit_class_model,
    score_documents,
)
from campaignmart.llm.word_classes import (
    Units,
    log_likelihood,
    move_gains,
    neighbour_rows,
    neighbour_table,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    read_table_rows,
    words_of,
)

PARTS_OF_SPEECH = (
    ["the", "a", "one"],
    ["cat", "dog", "owl", "hen"],
    ["sees", "hears", "likes", "feeds", "calls"],
)
OPTIONS = ModelOptions(classes=5, passes=10, min_count=5, shipped_words=6)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    sentences = [
        " ".join(rng.choice(words) for words in PARTS_OF_SPEECH * 3) for _ in range(200)
    ]
    rare_word_texts = [f"The {letter}ing sees" for letter in "bcdfghjk"]
    return [
        *enumerate(sentences + rare_word_texts + EDGE_CASE_TEXTS),
        (None, "a cat"),
        (0, sentences[0]),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(documents(spark, training), OPTIONS)


def test_move_gains_match_recomputed_log_likelihood_change():
    rng = np.random.default_rng(0)
    sequence = rng.integers(0, 9, 400)
    classes = rng.integers(0, 4, 9)
    bigram_counts = np.zeros((9, 9))
    np.add.at(bigram_counts, (sequence, np.roll(sequence, -1)), 1)

    def count_class_bigrams(assignment):
        return np.eye(4)[assignment].T @ bigram_counts @ np.eye(4)[assignment]

    for unit in range(9):
        other_memberships = np.eye(4)[classes] * (np.arange(9) != unit)[:, None]
        next_counts = bigram_counts[unit] @ other_memberships
        prev_counts = bigram_counts[:, unit] @ other_memberships
        expected = [
            log_likelihood(
                count_class_bigrams(np.where(np.arange(9) == unit, target, classes))
            )
            for target in range(4)
        ]
        gains = move_gains(
            count_class_bigrams(classes),
            classes[unit],
            next_counts,
            prev_counts,
            bigram_counts[unit, unit],
        )
        assert gains + log_likelihood(count_class_bigrams(classes)) == pytest.approx(
            expected
        )


def test_tree_aggregation_returns_one_row_of_exact_counts_per_unit(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(word_classes, "_PAIRS_AT_ONCE", 20_000)
    monkeypatch.setattr(word_classes, "_ROWS_PER_SUM", 2)
    rng = random.Random(20)
    vocabulary = [f"w{i}" for i in range(1, 200)]
    sequences = [rng.choices(range(1, 200), k=length) for length in range(100)] + [
        [1] * 7000
    ] * 10
    docs = documents(
        cluster_like,
        enumerate(" ".join(f"w{unit}" for unit in sequence) for sequence in sequences),
    )
    units = Units(pa.array(vocabulary), pa.array([], pa.string()))
    bigram_counts = Counter(
        pair for sequence in sequences for pair in pairwise([0, *sequence, 0])
    )

    table = list(
        neighbour_rows(
            neighbour_table(select_texts(docs), bigram_counts.total(), units)
            .toArrow()
            .to_batches()
        )
    )
    assert sorted(unit for unit, _, _ in table) == list(range(200))
    actual = {
        (unit, neighbour): count
        for unit, neighbours, counts in table
        for neighbour, count in zip(neighbours, counts)
    }
    assert actual == {
        **bigram_counts,
        **{
            (second, first + len(units)): count
            for (first, second), count in bigram_counts.items()
        },
    }


def test_scorer_keeps_most_frequent_words_and_breaks_ties_alphabetically(spark):
    counts = {"z": 40, "y": 9, "c": 5, "b": 5, "d": 4, "a": 3, "e": 1}
    docs = documents(
        spark, enumerate(f"{word} " * count for word, count in counts.items())
    )
    fitted_model = fit_class_model(
        docs, ModelOptions(passes=0, free_words=2, shipped_words=3)
    )
    assert fitted_model.scorer.words.to_pylist() == ["z", "y", "b"]
    assert (fitted_model.tokens, fitted_model.types) == (
        sum(counts.values()) + len(counts),
        len(counts) + 1,
    )


def test_exchange_clustering_separates_parts_of_speech(model):
    class_sets = [set(model.classes_of(words)) for words in PARTS_OF_SPEECH]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_scores_match_formula_for_in_memory_joined_and_unseen_words(
    spark, model, training
):
    sequences = [["", *words_of(text, lower=True), ""] for _, text in training]
    counts = Counter(token for sequence in sequences for token in sequence[1:])
    class_by_word = {
        word: model.classes_of([word])[0] if word else 0
        for word in [*counts, "unseen-ing", "unseen"]
    }
    transitions = Counter(
        (class_by_word[a], class_by_word[b])
        for sequence in sequences
        for a, b in pairwise(sequence)
    )
    class_mass = Counter()
    for word, class_id in class_by_word.items():
        class_mass[class_id] += counts[word] + OPTIONS.smoothing

    def compute_probability(prev_word: str, word: str) -> float:
        successors = {
            next_class: n
            for (prev_class, next_class), n in transitions.items()
            if prev_class == class_by_word[prev_word]
        }
        class_id = class_by_word[word]
        smoothed = (
            successors.get(class_id, 0)
            + len(successors) * class_mass[class_id] / class_mass.total()
        )
        return (
            smoothed
            / (sum(successors.values()) + len(successors))
            * (counts[word] + OPTIONS.smoothing)
            / class_mass[class_id]
        )

    assert sum(
        compute_probability("cat", word) for word in class_by_word
    ) == pytest.approx(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "The cat sees",
        "sees cat The",
        "a bing unseen-ing unseen",
        "one owl calls " * 30_000,
    ]
    scores = {
        row["doc_id"]: row
        for row in records(score_documents(documents(spark, enumerate(texts)), model))
    }
    for doc_id, text in enumerate(texts):
        doc_tokens = ["", *words_of(text, lower=True), ""]
        expected = sum(
            n * math.log10(compute_probability(*pair))
            for pair, n in Counter(pairwise(doc_tokens)).items()
        )
        assert scores[doc_id]["score"] == pytest.approx(expected)
        assert scores[doc_id]["n_known"] == sum(
            token in counts for token in doc_tokens[1:]
        )
    assert (
        scores[texts.index("The cat sees")]["score"]
        > scores[texts.index("sees cat The")]["score"] + 3
    )


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, model):
    input_rows = [(1, "a hen calls"), (1, "a hen calls"), (None, "a hen calls")]
    scores = [
        row["score"]
        for row in records(score_documents(documents(spark, input_rows), model))
    ]
    assert scores == pytest.approx([scores[0]] * 3)


def test_job_returns_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    tokens_by_doc = {
        row["doc_id"]: [*words_of(row["text"], lower=True), ""]
        for row in read_table_rows(sample_dir)
    }
    held_out = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    result = records(language_model_scores(spark, sample_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(tokens_by_doc)
    for row in result:
        doc_tokens = tokens_by_doc[row["doc_id"]]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (
            row["doc_id"] in held_out,
            len(doc_tokens),
            total,
        )
        assert row["n_known"] == sum(token in counts for token in doc_tokens)
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        assert row["base_score"] == pytest.approx(base_score)
    assert (
        np.mean([row["score"] > row["base_score"] for row in result if row["held_out"]])
        > 0.9
    )
