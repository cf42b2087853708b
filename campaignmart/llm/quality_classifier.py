"""Supervised document quality classification with a byte-level convolutional network (see `byte_network`).

The network is trained on a bounded sample of the labeled documents. Its few thousand weights are then serialized with
the tasks, which score every text in full without a shuffle. A score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.arrays import slice_text_batches
from campaignmart.llm.byte_network import ForwardPass, TrainingSchedule, Weights, train
from campaignmart.llm.frames import select_texts, text_or_empty


@dataclass(frozen=True)
class SampleLimits:
    """Training data limits: up to `max_rows` labeled rows are sampled by hash, then those over `max_text_bytes` dropped."""

    max_rows: int = 4_000
    max_text_bytes: int = 65_536


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> Weights:
    """Fit the network to `labels`, which has a `doc_id` and a `quality` of 0 or 1. Training is deterministic.

    Other label values, nulls and labels without a matching document are ignored. Conflicting labels resolve to the
    lower value, and rows are deduplicated. If there are no labels, every score is 0.5.
    """
    texts = select_texts(docs)
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample.max_rows)
    )
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= sample.max_text_bytes)
        .groupBy("doc_id", "quality")
        .agg(F.min("text").cast("binary").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(examples["text"].to_pylist(), examples["quality"].to_numpy(), schedule)


def quality_score(weights: Weights) -> Column:
    """Return a column with the probability that `text` has label 1. Null texts are scored as empty strings."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        scores = [
            ForwardPass(weights, batch["text"].to_pylist()).probabilities
            for batch in batches
        ]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text_or_empty().cast("binary"))


def classify(docs: DataFrame, weights: Weights, threshold: float = 0.5) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`) per row. Ids may be null or duplicated."""
    scored = docs.select("doc_id", quality_score(weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, weights: Weights, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving the input columns."""
    return docs.filter(quality_score(weights) >= threshold)
