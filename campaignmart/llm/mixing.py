"""Mix sources according to target weights, using only DataFrame operations.

Each source's word budget is filled with full epochs first, and the remainder by weighted sampling without replacement
(Efraimidis and Spirakis, 2006). A document's sampling key is an exponential variate divided by its quality weight, and
documents are selected in ascending key order until their cumulative size meets the budget. Keys are hash-based, so
results are deterministic across reruns and task retries.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.frames import (
    pack_rows,
    stage,
    stage_with_cleanup,
    unpack_rows,
    text_or_empty,
    extract_words,
)
from campaignmart.operators.joins import lookup_join, salted_join
from campaignmart.operators.ordered import GroupSpec

_MIN_QUALITY = 1e-6
_ALL_SOURCES = GroupSpec(["corpus"])


@dataclass(frozen=True)
class MixtureOptions:
    """Sampling settings. The total budget is `share` times the corpus word count, capped at `max_epochs` per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def cycling_weights(docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, ordering sources by code point with nulls last."""
    sources = docs.select("source", F.lit(0).alias("corpus")).distinct()
    numbered = _ALL_SOURCES.number(
        sources, [F.asc_nulls_last("source")], "place", start=0
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return numbered.select(
        "source", weights[(F.col("place") % len(cycle)).cast("int")].alias("weight")
    )


def letter_share() -> Column:
    """Return the fraction of characters that are letters or whitespace, used as the default quality weight."""
    n_other_chars = F.length(F.regexp_replace(text_or_empty(), r"[\p{L}\s]+", ""))
    return 1 - n_other_chars / F.greatest(F.length(text_or_empty()), F.lit(1))


def mixing_plan(
    docs: DataFrame,
    weights: DataFrame,
    options: MixtureOptions = MixtureOptions(),
    quality: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, source `target`, `copies` and sampled words (`taken`) per row.

    `weights` must have one `weight` per `source`. Null is treated as a regular source. Sources with no positive weight
    or no words contribute nothing. Any budget a source cannot fill within `max_epochs` is redistributed to the others
    by weight. Documents are never split, so a source deviates from its target by at most half a document. Null texts
    have size 0. Null or non-positive quality values are clamped to the minimum. Duplicate rows share a sampling key
    and are selected or skipped together; rows with a null ID derive their key from the text alone.
    """
    keyed_docs = stage(_with_sampling_key(docs, options, quality).drop("row"))
    plan = _with_copies(keyed_docs, _source_plans(keyed_docs, weights, options))
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "size * copies AS taken",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    options: MixtureOptions = MixtureOptions(),
    quality: Column | None = None,
) -> DataFrame:
    """Build the mixture by replicating each row according to `mixing_plan`, preserving the input columns."""
    keyed_docs = _with_sampling_key(docs, options, quality)
    plan = _with_copies(
        keyed_docs, _source_plans(stage(keyed_docs.drop("row")), weights, options)
    )
    return unpack_rows(
        plan.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _with_sampling_key(
    docs: DataFrame, options: MixtureOptions, quality: Column | None
) -> DataFrame:
    quality = letter_share() if quality is None else quality.cast("double")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(options.seed), F.col("doc_id").cast("long"), text_or_empty()),
        12,
    )
    key = -F.log((hash_bits + 0.5) / 2.0**52) / F.greatest(
        F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    n_words = F.size(extract_words(text_or_empty())).cast("long")
    return pack_rows(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=n_words, key=key
    )


def _with_copies(keyed_docs: DataFrame, source_plans: DataFrame) -> DataFrame:
    plan = salted_join(keyed_docs, source_plans, ["source"], "doc_id")
    return plan.withColumn("copies", F.expr("epochs + if(key <= last_key, 1, 0)"))


def _source_plans(
    keyed_docs: DataFrame, weights: DataFrame, options: MixtureOptions
) -> DataFrame:
    """Compute each source's target, number of full `epochs` and sampling key cutoff (`last_key`) for the remainder."""

    def build() -> DataFrame:
        budgets = stage(
            _compute_source_targets(keyed_docs, weights, options)
            .withColumn(
                "epochs",
                F.expr("int(zeroifnull(floor(try_divide(target, source_size))))"),
            )
            .withColumn("rest", F.expr("target - epochs * source_size"))
        )
        sizes_by_key = keyed_docs.groupBy("source", "key").agg(
            F.sum("size").alias("size")
        )
        running_totals = GroupSpec(["source"]).total_before(
            sizes_by_key, ["key"], "size", "before"
        )
        cutoff_keys = (
            salted_join(running_totals, budgets, ["source"], "key")
            .filter("before + size / 2 < rest")
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        return lookup_join(budgets, cutoff_keys, ["source"])

    return stage_with_cleanup(keyed_docs.sparkSession, build)


def _compute_source_targets(
    keyed_docs: DataFrame, weights: DataFrame, options: MixtureOptions
) -> DataFrame:
    """Allocate source targets by non-iterative water-filling: `target = min(cap, level * weight)`.

    Sources reach their caps in ascending order of `cap / weight`. Each source yields a candidate level by assuming
    that exactly the preceding sources are capped. No candidate exceeds the true level and one equals it, so the
    maximum is the true level.
    """
    weights = weights.select(
        F.col("source").cast(keyed_docs.schema["source"].dataType),
        F.col("weight").cast("double"),
    )
    sources = stage(
        lookup_join(
            keyed_docs.groupBy("source").agg(F.sum("size").alias("source_size")),
            weights,
            ["source"],
        )
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumns(
            {"cap": F.col("source_size") * options.max_epochs, "corpus": F.lit(0)}
        )
    )
    total_words, total_weight = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(weight))"
    ).first()
    sort_keys = [F.col("cap") / F.col("weight"), "source"]
    running_totals = _ALL_SOURCES.total_before(
        sources.filter("weight > 0"), sort_keys, "cap", "capped_words"
    )
    running_totals = _ALL_SOURCES.total_before(
        running_totals, sort_keys, "weight", "capped_weight"
    )
    levels = F.try_divide(
        total_words * options.share - F.col("capped_words"),
        total_weight - F.col("capped_weight"),
    )
    level = running_totals.select(F.max(levels)).first()[0] or 0.0
    return sources.select(
        "source", "source_size", F.least("cap", level * F.col("weight")).alias("target")
    )
