"""Test source mixing against an iterative water-filling reference and weighted sampling probabilities."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from campaignmart.llm.mixing import (
    MixtureOptions,
    cycling_weights,
    mix_sources,
    mixing_plan,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, records, with_clashing_columns, words_of
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def compute_redistributed_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


def test_meets_source_targets_with_full_and_partial_epochs(cluster_like):
    rng = random.Random(14)
    doc_counts = {
        "hot": 900,
        "Zed": 2,
        "a": 40,
        "b": 85,
        "é": 150,
        "😀": 60,
        "～": 200,
        "": 100,
        None: 30,
    }
    text_rows = [
        ("w " * rng.randint(1, 30), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    text_rows += [
        *((text, "a") for text in EDGE_CASE_TEXTS),
        (None, "wordless"),
        ("w " * 5000, "hot"),
    ]
    input_rows = [(doc_id, *row) for doc_id, row in enumerate(text_rows)] + [
        (0, *text_rows[0]),
        (None, "no id", "b"),
    ]
    docs = with_clashing_columns(create_df(cluster_like, DOCUMENTS_SCHEMA, input_rows))
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, text, source in input_rows:
        sizes[source] += len(words_of(text))

    weights = cycling_weights(docs)
    plan = records(mixing_plan(docs, weights))
    assert len(plan) == len(input_rows)
    for row in plan:
        rows_by_source[row["source"]].append(row)
    for source, target in compute_redistributed_targets(sizes).items():
        source_rows, epochs = rows_by_source[source], target // max(sizes[source], 1)
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == sizes[source]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert {row["copies"] for row in source_rows} <= {epochs, min(epochs + 1, 3)}

    mixed_docs = mix_sources(docs.repartition(5), weights)
    assert mixed_docs.columns == docs.columns
    expected_copies = Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter(doc_id for (doc_id,) in rows(mixed_docs, "doc_id")) == expected_copies
    )


def test_sampling_is_weighted_by_quality_and_excludes_unweighted_sources(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, "word", "ab"[doc_id >= 9000]) for doc_id in range(10_000)],
    )
    quality = F.expr("CASE doc_id % 3 WHEN 0 THEN 1.0 WHEN 1 THEN 4.0 END")
    plan = mixing_plan(
        docs,
        create_df(spark, WEIGHTS_SCHEMA, [("a", 2.0), ("absent", 5.0)]),
        MixtureOptions(share=0.1),
        quality,
    )
    sampled_ids = [doc_id for (doc_id,) in rows(plan.filter("copies = 1"), "doc_id")]
    assert len(sampled_ids) == 1000 and max(sampled_ids) < 9000
    exclusion_rates = {
        group: 1 - count / 3000
        for group, count in Counter(doc_id % 3 for doc_id in sampled_ids).items()
    }
    assert exclusion_rates.keys() == {0, 1}
    assert exclusion_rates[1] == pytest.approx(exclusion_rates[0] ** 4, abs=0.05)
