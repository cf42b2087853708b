"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each table's key is a pair of *half keys*, each
derived from a small group of minhashes, so m groups yield m * (m - 1) / 2 tables (Andoni and Indyk, 2006).

Buckets are never expanded into all pairs. Members are first compared with the bucket's lowest-id document, which
resolves a near-duplicate cluster of any size. Documents that share too few shingles with other components to match any
of them are then pruned, which eliminates buckets caused by a common passage. If a bucket still spans several
components, members outside the largest one are compared with all other members, block by block. The result equals the
connected components of all similar pairs that share a bucket, and every edge is verified on the full shingle sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.components import connected_components, with_components
from campaignmart.llm.frames import (
    stage,
    stage_with_cleanup,
    select_texts,
    exclude_documents,
)
from campaignmart.llm.shingles import (
    PAIR_SCHEMA,
    SHINGLE_SET_SCHEMA,
    SIGNATURE_SCHEMA,
    Similarity,
)
from campaignmart.operators.joins import lookup_join, salted_join, shuffle_partitions

_BLOCK_DOCUMENTS = 512


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the component) and a `kept` flag for each row.

    Text is ASCII-lowercased before shingling; a text with fewer words than the shingle size yields one shingle. Null
    texts and texts without words have no shingles and match nothing. Duplicate rows all get the same result. A row
    with a null id matches nothing, has a null component and is kept.
    """
    texts = select_texts(docs)

    def build_result() -> DataFrame:
        signatures = stage(texts.mapInArrow(similarity.signatures, SIGNATURE_SCHEMA))
        # Deduplicate identical shingle sets first, so only the lowest-id document of each is searched.
        eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        canonical = stage(
            eligible.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        deduped = eligible.join(
            canonical.select("doc_id"), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])

        labels = with_components(
            canonical, _find_duplicate_components(stage(deduped), texts, similarity)
        ).drop("doc_id")
        labeled = salted_join(
            signatures.select("doc_id", "n_shingles", "fingerprint"),
            labels,
            ["fingerprint"],
            "doc_id",
        )
        component_id = F.when(
            F.isnotnull("doc_id"), F.coalesce("component_id", "doc_id")
        )
        is_kept = component_id.eqNullSafe(F.col("doc_id"))
        return labeled.select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )

    return stage_with_cleanup(docs.sparkSession, build_result)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the lowest-id document of each `find_near_duplicates` component, preserving the input columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter("NOT kept")
    )


def _find_duplicate_components(
    signatures: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    members = _bucket_members(signatures)
    candidates = texts.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    shingle_sets = stage(
        candidates.mapInArrow(similarity.shingle_sets, SHINGLE_SET_SCHEMA)
    )

    other_members = members.filter("doc_id != earliest")
    initial_pairs = other_members.selectExpr("doc_id", "earliest AS other_id")
    components = connected_components(
        _verify_pairs(stage(initial_pairs.distinct()), shingle_sets, similarity)
    )

    pending = other_members.filter("members > 2")
    unresolved = _cross_component_documents(
        shingle_sets.join(pending.select("doc_id").distinct(), "doc_id"),
        components,
        similarity,
    )
    block_pairs = _unresolved_block_pairs(
        pending.join(unresolved, "doc_id"), signatures
    )
    extra_pairs = stage(
        block_pairs.mapInArrow(similarity.possible_pairs, PAIR_SCHEMA).distinct()
    )
    if extra_pairs.isEmpty():
        return components
    known_edges = components.withColumnRenamed("component_id", "other_id")
    return connected_components(
        known_edges.unionByName(_verify_pairs(extra_pairs, shingle_sets, similarity))
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of shared LSH buckets with each key's smaller `half`. Only shared half keys can form one."""
    shared_halves = _filter_shared_keys(
        signatures.select("doc_id", F.explode("half_keys").alias("key"))
    )
    return stage(
        _filter_shared_keys(
            stage(
                shared_halves.groupBy("doc_id").agg(
                    F.sort_array(F.collect_list("key")).alias("halves")
                )
            )
            .select(
                "doc_id", "halves", F.posexplode("halves").alias("place", "greater")
            )
            .select(
                "doc_id", "greater", F.expr("explode(slice(halves, 1, place)) AS half")
            )
            .select("doc_id", "half", F.expr("half ^ greater AS key"))
        )
    )


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Keep rows whose `key` occurs more than once, adding the bucket size (`members`) and lowest id (`earliest`)."""
    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("earliest"), F.count("*").alias("members")
    )
    return salted_join(keys, buckets.filter("members > 1"), ["key"], "doc_id", "inner")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    other_sets = shingle_sets.selectExpr(
        "doc_id AS other_id", "shingles AS other_shingles"
    )
    joined = salted_join(pairs, other_sets, ["other_id"], "doc_id", "inner").join(
        shingle_sets, "doc_id"
    )
    return joined.mapInArrow(similarity.confirmed, PAIR_SCHEMA)


def _cross_component_documents(
    shingle_sets: DataFrame, components: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return documents, with their `component_id`, that share enough shingles with other components to be candidates."""
    sized_sets = with_components(shingle_sets, components).withColumn(
        "size", F.size("shingles")
    )
    shingles = stage(sized_sets).select(
        "doc_id", "component_id", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(component_id) < max(component_id) AS is_spread")
    )
    return stage(
        salted_join(
            shingles,
            shingle_flags.filter("is_spread").select("shingle"),
            ["shingle"],
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id", "component_id", "size")
        .count()
        .filter(f"100 * count >= {similarity.percent} * bigint(size)")
        .select("doc_id", "component_id")
    )


def _unresolved_block_pairs(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the block pairs that cover the remaining comparisons in each bucket.

    Buckets with the same half key and the same largest component mostly overlap, so they are merged. That component's
    blocks are numbered from 0 and need not be compared with each other; all other members get negative block ids.
    """
    members = stage(members.select("key", "half", "doc_id", "component_id"))
    merge_keys = ["half", "largest"]
    unresolved_buckets = (
        members.groupBy("key", "component_id")
        .count()
        .groupBy("key")
        .agg(
            F.expr("min(struct(-count, component_id)).component_id AS largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
    )
    members = stage(
        salted_join(members, unresolved_buckets, ["key"], "doc_id", "inner")
        .selectExpr(
            *merge_keys, "doc_id", "component_id", "component_id = largest AS inside"
        )
        .distinct()
    )
    group_keys = [*merge_keys, "inside"]
    block_index = F.pmod(
        F.xxhash64("doc_id"), F.ceil(F.col("count") / _BLOCK_DOCUMENTS)
    )
    blocks = stage(
        salted_join(
            members, members.groupBy(*group_keys).count(), group_keys, "doc_id", "inner"
        )
        .withColumn(
            "block", F.when(F.col("inside"), block_index).otherwise(-1 - block_index)
        )
        .join(signatures.drop("fingerprint"), "doc_id")
        .groupBy(*merge_keys, "block")
        .agg(
            F.collect_list(
                F.struct("doc_id", "component_id", "n_shingles", "parity", "half_keys")
            ).alias("members")
        )
    )
    other_blocks = blocks.withColumnsRenamed(
        {"block": "other_block", "members": "other_members"}
    )
    block_pairs = lookup_join(
        blocks.filter("block < 0"),
        other_blocks,
        merge_keys,
        "inner",
        "block <= other_block",
    )
    return block_pairs.repartition(
        shuffle_partitions(block_pairs), *merge_keys, "block", "other_block"
    )
