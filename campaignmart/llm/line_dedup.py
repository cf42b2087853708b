"""Deduplicate lines by edit distance, using only DataFrame operations.

Two lines within edit distance k can be made equal by deleting at most k characters from each. These deletion variants
are hashed into join keys, candidate pairs are verified by Levenshtein distance, and the earliest line is kept
(Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).

A naive implementation emits one row per character in the corpus. For k = 1, two lossless pruning steps skip variants
that cannot match. A single edit leaves one half of a line unchanged, so lines that share neither half with another
line are filtered out. A shared half is then hashed into the key, so only the other half needs variants.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.frames import (
    WORD,
    once,
    pack_rows,
    stage,
    stage_with_cleanup,
    select_texts,
    unpack_rows,
)
from campaignmart.operators.joins import lookup_join, salted_join

# Stop halving a line's core (the substring used to generate variants) at this length.
_CORE_CHARS = 16
# Width of the line length buckets. Lines in the same bucket are filtered on prefixes and suffixes of equal length.
_LENGTH_STEP = 8


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Find lines (`doc_id`, zero-based `line_no`) within `max_edits` of an earlier line anywhere in the corpus.

    `earlier_doc_id` and `earlier_line_no` identify the first exact match or, failing that, the first near match, and
    `edits` is the edit distance to it. Lines are split on line feeds and compared with the original input, so the
    earlier line may itself be a duplicate. Blank lines, lines shorter than `min_chars` and rows with a null ID are
    ignored. Setting `max_edits` above 1 generates about length ** max_edits variants per distinct line, which is only
    practical for short lines.
    """
    if max_edits < 0:
        raise ValueError("The edit bound can't be negative.")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")

    def build() -> DataFrame:
        lines = texts.select(
            "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        lines = lines.withColumn("chars", F.length("line")).filter(
            F.col("line").rlike(WORD)
        )
        lines = lines.filter(F.col("chars") >= min_chars) if min_chars > 1 else lines
        lines = (
            _filter_shared_prefix_or_suffix(lines, texts) if max_edits <= 1 else lines
        )
        lines = stage(
            lines.select(F.struct("doc_id", "line_no").alias("place"), "line")
        )
        distinct_lines = stage(
            lines.groupBy("line").agg(
                F.min("place").alias("earlier"), F.count("*").alias("copies")
            )
        )

        repeated_lines = distinct_lines.filter("copies > 1").drop("copies")
        matches = salted_join(lines, repeated_lines, ["line"], "place", "inner").filter(
            "earlier < place"
        )
        matches = matches.select("place", "earlier", F.lit(0).alias("edits"))
        if max_edits:
            cores = distinct_lines.selectExpr(
                "earlier AS place", "0L AS context", "line AS core"
            )
            matches = matches.unionByName(
                _find_near_matches(
                    _narrow_cores(cores) if max_edits == 1 else cores, max_edits
                )
            )
        return matches.selectExpr(
            "place.*",
            "earlier.doc_id AS earlier_doc_id",
            "earlier.line_no AS earlier_line_no",
            "edits",
        )

    return stage_with_cleanup(docs.sparkSession, build)


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove the lines reported by `find_duplicate_lines` from `text`, and add `n_lines`, `n_removed` and `n_near`.

    `n_near` counts the removed lines that were near duplicates. Blank lines and null texts are preserved, and null or
    empty texts have zero lines. Duplicate rows get the same result, and rows with a null ID are left unchanged.
    """
    removals = (
        find_duplicate_lines(docs, max_edits, min_chars)
        .groupBy("doc_id")
        .agg(
            F.collect_set("line_no").alias("removed"),
            F.expr("collect_set(if(edits > 0, line_no, NULL)) AS near"),
        )
    )
    text = F.col("row.text").cast("string")
    removed = F.col("removed")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    output_columns = {
        "text": F.when(removed.isNull() | text.isNull(), text).otherwise(
            once(F.split(text, "\n"), rebuild_text)
        ),
        "n_lines": F.when(text != "", F.size(F.split(text, "\n")))
        .otherwise(0)
        .cast("long"),
        "n_removed": F.zeroifnull(F.array_size(removed)).cast("long"),
        "n_near": F.zeroifnull(F.array_size("near")).cast("long"),
    }
    rows = pack_rows(docs, doc_id=F.col("doc_id").cast("long")).join(
        removals, "doc_id", "left"
    )
    return unpack_rows(rows.withColumns(output_columns), *output_columns)


def _filter_shared_prefix_or_suffix(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep lines that share a prefix or suffix of about half their length with another line, comparing only hashes."""
    chars = F.col("chars")
    affix_length = F.col("reach")
    # The shorter line of a matching pair is either as long as this line or one character shorter.
    affix_lengths = F.array_distinct(
        F.array(*(F.shiftright(n - n % _LENGTH_STEP, 1) for n in (chars, chars - 1)))
    )
    hashes = F.array(
        *(
            F.xxhash64(F.lit(side), fn("line", affix_length))
            for side, fn in enumerate((F.left, F.right))
        )
    )
    affixes = stage(
        lines.withColumn("reach", F.explode(affix_lengths)).select(
            "doc_id", "line_no", F.explode(hashes).alias("end")
        )
    )
    shared_affixes = stage(
        affixes.groupBy("end").count().filter("count > 1").select("end")
    )
    candidates = salted_join(affixes, shared_affixes, ["end"], "doc_id", "left_semi")
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("numbers")
    )

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "numbers",
            lambda i: F.struct(i.alias("line_no"), F.get(all_lines, i).alias("line")),
        )

    return texts.join(candidates_by_doc, "doc_id").select(
        "doc_id", F.inline(once(F.split("text", "\n"), select_lines))
    )


def _narrow_cores(cores: DataFrame) -> DataFrame:
    """Repeatedly halve each line's `core`, the substring that may contain the edit, until it is within the limit.

    `context` is a hash of the stripped text, so lines with the same context differ only in their cores.
    """
    levels = [cores]
    while not (
        long_cores := levels[-1].filter(F.length("core") > _CORE_CHARS)
    ).isEmpty():
        halves = _split_cores(long_cores)
        shared = (
            halves.groupBy("context")
            .agg(F.expr("count(*) > 1 AND min(extra) = 0 AS shared"))
            .filter("shared")
        )
        halves = salted_join(
            halves.drop("extra"),
            shared.select("context"),
            ["context"],
            "place",
            "left_semi",
        )
        levels.append(stage(halves))
    return reduce(DataFrame.unionByName, levels).filter(
        F.length("core") <= _CORE_CHARS + 1
    )


def _split_cores(cores: DataFrame) -> DataFrame:
    """Emit each core without its prefix and without its suffix, for matches `extra` (0 or 1) characters shorter."""
    core = F.col("core")
    shorter_length = F.col("shorter")
    length_diff = F.col("extra")
    prefix_length = F.shiftright(shorter_length, 1)
    suffix_length = shorter_length - prefix_length

    def build_half(side: int, affix: Column, rest: Column) -> Column:
        return F.struct(
            F.xxhash64("context", shorter_length, F.lit(side), affix).alias("context"),
            rest.alias("core"),
        )

    halves = F.array(
        build_half(0, F.left(core, prefix_length), F.substr(core, prefix_length + 1)),
        build_half(
            1, F.right(core, suffix_length), F.left(core, prefix_length + length_diff)
        ),
    )
    return (
        cores.withColumn("extra", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("shorter", F.length(core) - length_diff)
        .filter(shorter_length > _CORE_CHARS)
        .select("place", "extra", F.inline(halves))
    )


def _deletion_variants(cores: DataFrame, max_edits: int) -> DataFrame:
    """Generate all variants with up to `max_edits` deletions, hashing the text (`key`) and the positions (`gaps`)."""
    variants = cores.withColumns(
        {"variant": F.col("core"), "gap": F.lit(0), "gaps": F.lit(0)}
    )
    for _ in range(max_edits):
        # Delete from left to right. `gap` is the one-based position to delete; 0 means no deletion.
        variants = (
            variants.filter("gap <= length(variant)")
            .withColumn("gap", F.expr("explode(sequence(gap, length(variant)))"))
            .withColumn(
                "variant",
                F.expr("concat(left(variant, gap - 1), substr(variant, gap + 1))"),
            )
            .withColumn("gaps", F.xxhash64("gaps", "gap"))
        )
    return variants.select(
        F.xxhash64("context", "variant").alias("key"), "gaps", "place", "core"
    )


def _find_near_matches(cores: DataFrame, max_edits: int) -> DataFrame:
    """Find the earliest preceding near duplicate of each distinct line.

    Lines with the same variant and deletion positions differ only in the deleted characters, so the earliest can
    represent the group. This bounds the join fan-out per key, regardless of how many lines share it.
    """
    variants = _deletion_variants(cores, max_edits)
    shared_keys = stage(
        variants.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates = stage(variants.join(shared_keys, "key", "left_semi"))
    earliest = (
        candidates.groupBy("key", "gaps")
        .agg(F.min(F.struct("place", "core")).alias("partner"))
        .drop("gaps")
    )
    return (
        lookup_join(candidates, earliest, ["key"], "inner", "partner.place < place")
        .withColumn("edits", F.levenshtein("core", "partner.core"))
        .filter(F.col("edits") <= max_edits)
        .groupBy("place")
        .agg(
            F.min(F.struct(F.col("partner.place").alias("earlier"), "edits")).alias(
                "first"
            )
        )
        .select("place", "first.*")
    )
