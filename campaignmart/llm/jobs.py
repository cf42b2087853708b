"""Jobs that run each corpus operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignmart.llm.decontamination import detect_contamination
from campaignmart.llm.frames import fold_id, text_or_empty
from campaignmart.llm.language_model import fit_class_model, score_documents
from campaignmart.llm.line_dedup import remove_duplicate_lines
from campaignmart.llm.mixing import cycling_weights, mixing_plan
from campaignmart.llm.near_dedup import find_near_duplicates
from campaignmart.llm.quality_classifier import classify, fit_classifier
from campaignmart.llm.quality_rules import evaluate_quality
from campaignmart.llm.sharding import shard_documents
from campaignmart.llm.shingles import Similarity
from campaignmart.llm.substring_dedup import remove_duplicate_spans
from campaignmart.llm.token_counts import max_prefix_length, count_tokens
from campaignmart.sources.scratch import create_temp_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents` (doc_id, text, source), `labels` (doc_id, quality) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based bigram model and a unigram baseline trained on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = fold_id(7).eqNullSafe(2)
    model = fit_class_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size; `slot` is the position within the shard."""
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir).select("doc_id", "text", checksum)
    return shard_documents(
        docs, str(create_temp_dir(spark, "slot-maps")), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    return remove_duplicate_lines(
        read_table(spark, data_dir).select("doc_id", "text"), max_edits=1
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively at 80% similarity of their word bigram sets, keeping the first per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir), Similarity(words=2, percent=80)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and report the matching spans."""
    return detect_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens and the characters that fit in a 1,024-token context window."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(read_table(spark, data_dir), tokenizer_file).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in an earlier document; return word counts and the remaining text's SHA-256."""
    deduplicated = remove_duplicate_spans(read_table(spark, data_dir), min_words=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mixture with source weights cycling through 1, 2, 3 and at most three epochs per source."""
    docs = read_table(spark, data_dir)
    plan = mixing_plan(docs, cycling_weights(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents to keep by a weighted vote of the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir))
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_probability"
    )


def classifier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a neural quality classifier trained on the labels from two of three folds."""
    docs = read_table(spark, data_dir)
    held_out = fold_id(3).eqNullSafe(1)
    weights = fit_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classify(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
