"""Test the pipeline end to end on a synthetic corpus, and every job on empty tables."""

import random
from functools import partial

import pytest

import corpus_pipeline
from campaignmart.llm import jobs
from campaignmart.llm.frames import stage
from campaignmart.session import run_concurrently
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_low_quality_text,
    generate_prose,
    records,
    with_clashing_columns,
    words_of,
    write_corpus,
)

JOBS = (
    jobs.language_model_scores,
    jobs.shard_assignment,
    jobs.deduplicated_lines,
    jobs.near_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.token_lengths,
    jobs.deduplicated_passages,
    jobs.source_mixture,
    jobs.rule_verdicts,
    jobs.classifier_scores,
    corpus_pipeline.run,
)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    texts = {doc_id: generate_prose(rng, rng.randint(12, 25)) for doc_id in range(300)}
    texts |= {
        doc_id: generate_low_quality_text(rng, doc_id) for doc_id in range(300, 450)
    }
    labels = [(doc_id, int(doc_id < 300)) for doc_id in texts]
    benchmark_item = generate_prose(rng, 3)
    texts |= {
        500: texts[1],
        501: texts[2] + " Pamo.",
        502: f"{generate_prose(rng, 12)} {benchmark_item}",
    }
    sources = ("a", "b", None)
    input_rows = [
        (doc_id, text, sources[doc_id % 3])
        for doc_id, text in [*texts.items(), *enumerate(EDGE_CASE_TEXTS, 600)]
    ]
    data_dir = write_corpus(
        tmp_path,
        [*input_rows, input_rows[0], (None, texts[5], "a")],
        labels,
        [(0, benchmark_item)],
    )

    docs = with_clashing_columns(jobs.read_table(spark, data_dir))
    results = []
    input_columns = docs.columns
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stage(apply_stage(spark, docs, data_dir))
        results.append(records(docs))
    ids_by_stage = [{row["doc_id"] for row in rows} & texts.keys() for rows in results]
    filtered, deduplicated, decontaminated, mixed, sharded = ids_by_stage
    assert filtered == {*range(300), 500, 501, 502}
    assert (filtered - deduplicated, deduplicated - decontaminated) == (
        {500, 501},
        {502},
    )
    assert sharded == mixed < decontaminated

    word_counts = [
        sum(len(words_of(row["text"])) for row in results[3] if row["source"] == source)
        for source in sources
    ]
    assert [6 * count / sum(word_counts) for count in word_counts] == pytest.approx(
        [1, 2, 3], abs=0.05
    )
    assert len({(row["shard"], row["position"]) for row in results[4]}) == len(
        results[3]
    )


def test_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [])
    results = run_concurrently(
        spark, *(partial(job, spark.newSession(), data_dir) for job in JOBS)
    )
    assert all("doc_id" in result.columns and result.count() == 0 for result in results)
