"""Test text metrics against a Python reference and the label model against rules with known accuracies."""

import random
import re
from collections import Counter

import pytest

from campaignmart.llm.jobs import rule_verdicts
from campaignmart.llm.quality_rules import (
    Rule,
    fit_label_model,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    records,
    read_table_rows,
    words_of,
)
from tests.support import get_executed_plan, create_df, rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text or "")), len(
        words
    ) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_and_base_check_match_reference_on_edge_cases(spark):
    rng = random.Random(15)
    unique_words = [f"w{i}" for i in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a\n \na\n \na \n<a>",
        " ".join(unique_words[:49]),
        generate_prose(rng, 8000),
    ]
    texts += [" ".join(["a"] * repeats + unique_words[:25]) for repeats in (25, 26)]
    texts += [
        "".join(rng.choices("ab#😀 \n\t", k=rng.randint(0, 300))) for _ in range(100)
    ]
    input_rows = [(None, "no id"), (0, texts[0]), *enumerate(texts)]
    result = evaluate_quality(documents(spark, input_rows))
    assert rows(result, "doc_id", *METRIC_COLUMNS) == [
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in input_rows
    ]
    assert result.filter("base_failed AND kept").isEmpty()


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(16)
    true_accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.6}
    votes = [
        tuple(
            label * rng.choices((1, -1, 0), (accuracy, 1 - accuracy, 0.4))[0]
            for accuracy in true_accuracies.values()
        )
        for label in (1, -1) * 5000
    ]
    rules = [
        Rule(name, bad=f"{name} < 0", good=f"{name} > 0") for name in true_accuracies
    ]
    model = fit_label_model(
        create_df(spark, "a int, b int, c int, d int", votes), rules
    )
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.03)


@pytest.mark.parametrize("junk_texts", [0, 20, 200])
def test_tolerates_single_negative_vote_and_rejects_low_quality_texts(
    spark, junk_texts
):
    rng = random.Random(17)
    repeated_lines_text = "\nLa.\n".join(generate_prose(rng, 1) for _ in range(12))
    texts = [repeated_lines_text, *(generate_prose(rng, 12) for _ in range(100))]
    texts += [generate_low_quality_text(rng, kind) for kind in range(junk_texts)]
    result = evaluate_quality(documents(spark, enumerate(texts)))
    assert rows(result.filter("kept"), "doc_id") == [(doc_id,) for doc_id in range(101)]
    assert result.filter("doc_id = 0").first().votes.repeated_lines == -1


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        compute_text_metrics(
            spark.range(3).selectExpr("id AS doc_id", "repeat('a b ', int(id)) AS text")
        )
    )
    assert not re.search("Exchange|Python|Arrow", plan)


def test_rule_verdicts_job_agrees_with_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    result = [
        row for row in records(rule_verdicts(spark, sample_dir)) if row["n_words"] >= 50
    ]
    for label in (0, 1):
        predictions = [
            row["kept"] for row in result if labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(bool(label)) > 0.95 * len(predictions)
