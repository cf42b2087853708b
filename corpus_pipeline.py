"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns. Edge cases are handled as documented by the operators in `campaignmart.llm`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from campaignmart.llm.decontamination import drop_contaminated
from campaignmart.llm.frames import stage_with_cleanup
from campaignmart.llm.jobs import read_table
from campaignmart.llm.mixing import cycling_weights, mix_sources
from campaignmart.llm.near_dedup import drop_near_duplicates
from campaignmart.llm.quality_classifier import drop_low_quality, fit_classifier
from campaignmart.llm.sharding import shard_documents
from campaignmart.llm.shingles import Similarity
from campaignmart.sources.scratch import create_temp_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on `labels`. Null texts score as empty; without labels, all rows are kept."""
    return drop_low_quality(
        docs, fit_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the earliest. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs, Similarity(words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match source weights that cycle through 1, 2, 3 (null source last)."""
    return mix_sources(docs, cycling_weights(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and nulls, a position in one of eight shards of similar byte size."""
    return shard_documents(docs, str(create_temp_dir(spark, "slot-maps")), shards=8)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage_with_cleanup(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs
