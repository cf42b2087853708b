"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from campaignmart.llm import near_dedup
from campaignmart.llm.components import connected_components
from campaignmart.llm.jobs import near_duplicate_groups
from campaignmart.llm.shingles import Similarity
from campaignmart.llm.statements import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_sql,
    words_of,
)
from tests.support import assert_same_rows, create_df, rows


def find_groups_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized_texts = [words_of(text, lower=True) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        - {()}
        for words in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for (a, first), (b, second) in combinations(enumerate(shingle_sets), 2):
        if (
            first
            and labels[a] != labels[b]
            and 100 * len(first & second) >= 80 * len(first | second)
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir).toArrow(),
        run_sql(NEAR_DUPLICATE_GROUPS_SQL, sample_dir),
    )


def test_handles_transitive_matches_threshold_pairs_and_edge_cases(cluster_like):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two  WORDS",
        "two words two",
    ]
    for length in (20, 49, 300):
        words = generate_words(rng, 3 * length)
        texts += [
            " ".join(words[start : start + length])
            for start in rng.sample(range(2 * length), 25)
        ]
    exactly_80_percent = generate_words(rng, 54)
    very_long = generate_words(rng, 60_000)
    texts += [
        " ".join(words)
        for words in (
            exactly_80_percent,
            exactly_80_percent[:44],
            very_long,
            very_long[500:],
        )
    ]
    rng.shuffle(texts)
    expected = find_groups_brute_force(texts, 5)
    result = near_dedup.find_near_duplicates(
        documents(cluster_like, [*enumerate(texts), (0, texts[0]), (None, "x")])
    )
    assert rows(result) == [(None, 1, None, True), expected[0], *expected]


def test_finds_pairs_that_do_not_match_the_earliest_document_in_any_bucket(
    spark, monkeypatch
):
    """With single MinHashes, documents sharing a passage collide in buckets whose earliest member is not a match."""
    monkeypatch.setattr(near_dedup, "_BLOCK_DOCUMENTS", 16)
    rng = random.Random(5)
    passage = generate_words(rng, 100)
    texts = [" ".join(passage + generate_words(rng, 40)) for _ in range(40)]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(9, 30))) for _ in range(60)
    ]
    expected = find_groups_brute_force(texts, 2)
    similarity = Similarity(words=2, collections=12, hashes=1)
    assert (
        rows(
            near_dedup.find_near_duplicates(
                documents(spark, enumerate(texts)), similarity
            )
        )
        == expected
    )
    assert 50 < sum(is_canonical for *_, is_canonical in expected) < 95


def test_half_key_collision_rate_matches_independent_minhashes():
    rng = random.Random(6)
    similarity = Similarity(words=1)
    word_lists = [[f"{rng.random()}" for _ in range(50)] for _ in range(2000)]
    texts = [
        " ".join(doc_words)
        for words in word_lists
        for doc_words in (words[:45], words[5:])
    ]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    keys = np.array(
        pa.Table.from_batches(similarity.signatures([batch]))["half_keys"].to_pylist()
    )
    collision_counts = (keys[::2] == keys[1::2]).sum(axis=1)
    expected_rate = 0.8**similarity.hashes
    assert collision_counts.mean() == pytest.approx(
        similarity.collections * expected_rate, rel=0.03
    )
    assert collision_counts.var() == pytest.approx(
        similarity.collections * expected_rate * (1 - expected_rate), rel=0.15
    )
    assert similarity.miss_probability(0.8) < 1e-4


def test_long_shuffled_path_forms_one_connected_component(spark):
    ids = random.Random(7).sample(range(-20, 20), 40)
    edges = create_df(
        spark,
        "doc_id bigint, other_id bigint",
        [(max(pair), min(pair)) for pair in zip(ids, ids[1:])],
    )
    assert rows(connected_components(edges)) == [
        (doc_id, -20) for doc_id in range(-19, 20)
    ]
