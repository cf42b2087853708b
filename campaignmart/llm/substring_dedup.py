"""Remove passages that already occur in an earlier document, using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks of words, and all blocks of earlier documents form the reference. A block is
parsed greedily into its longest matches in the reference (Kuruppu et al., 2010), and the factors of at least
`min_words` words are the duplicate spans. A greedy parse can split a match in two, so the windows that cross the end
of each factor are checked as well. As a result, the spans cover exactly the words of all duplicate windows.

Parsing against every reference block would take quadratic time. A distributed index from each window hash to the blocks
where it first occurs identifies the reference blocks that can yield a long factor, and only those are fetched. Factors
are matched on the words themselves, so a hash collision never causes text to be removed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.arrays import (
    MEGABYTE,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    split_words,
    slice_text_batches,
    window_hashes,
    word_hashes,
)
from campaignmart.llm.frames import stage, stage_with_cleanup, select_texts
from campaignmart.operators.joins import salted_join, shuffle_partitions

Batches = Iterable[pa.RecordBatch]

_BLOCK_WORDS = 256
_TEXT_BYTES_PER_BUCKET = 2 * MEGABYTE
# Above this fan-out, a batch slice would send so few windows to each bucket that an extra shuffle pass is cheaper.
_MAX_FAN_OUT = 16_384
_BUCKET_ENTRY_SCHEMA = "bucket long, salt long, windows binary, routes binary"
_BLOCK_PAIR_COLUMNS = ("doc_id", "block", "source_doc_id", "source_block")
_SPAN_COLUMNS = ("doc_id", "start", "n_words", "source_doc_id", "source_start")


def find_duplicate_spans(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Find spans of at least `min_words` words that also occur in an earlier document.

    In each row, the `n_words` words at word offset `start` of `doc_id` equal those at `source_start` of
    `source_doc_id`. Spans may overlap, and a long passage produces one span per block. Words are compared without
    normalisation. Repeats within a document, duplicate rows and rows with a null id are ignored.
    """
    if min_words < 1:
        raise ValueError("A duplicate span has at least one word.")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")

    def build_spans() -> DataFrame:
        block_pairs = stage(_find_candidate_block_pairs(texts, min_words))
        block_keys = block_pairs.selectExpr(
            "stack(2, doc_id, block, source_doc_id, source_block) AS (doc_id, block)"
        )
        candidates = texts.join(
            block_keys.groupBy("doc_id").agg(F.collect_set("block").alias("blocks")),
            "doc_id",
        )
        extract = partial(_extract_blocks, min_words=min_words)
        blocks = stage(
            candidates.dropDuplicates(["doc_id"]).mapInArrow(
                extract, "doc_id long, block long, text string"
            )
        )

        # A block has at most one reference block for each of its windows.
        sources = blocks.toDF("source_doc_id", "source_block", "source_text")
        references = (
            salted_join(
                block_pairs,
                sources,
                ["source_doc_id", "source_block"],
                "doc_id",
                "inner",
            )
            .groupBy("doc_id", "block")
            .agg(
                F.sort_array(F.collect_list(F.struct(*sources.columns))).alias(
                    "references"
                )
            )
        )
        parse = partial(_parse_blocks, min_words=min_words)
        return blocks.join(references, ["doc_id", "block"]).mapInArrow(
            parse, _long_schema(_SPAN_COLUMNS)
        )

    return stage_with_cleanup(docs.sparkSession, build_spans)


def remove_duplicate_spans(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, returning `doc_id`, `n_words`, `n_removed` and `text` per row.

    The remaining words are joined by single spaces; a null text becomes an empty string. Spans are detected on the
    original input, so the first occurrence of a passage always counts as a source. Duplicate rows all get the same
    result, and no words are removed from rows with a null id.
    """
    spans = (
        find_duplicate_spans(docs, min_words)
        .groupBy("doc_id")
        .agg(F.expr("collect_list((start, n_words)) AS spans"))
    )
    texts_with_spans = select_texts(docs).join(spans, "doc_id", "left")
    return texts_with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


@dataclass(frozen=True)
class Factor:
    """A Lempel-Ziv factor: `length` words at `start` match those at `reference_start` in block index `reference`."""

    start: int
    length: int
    reference: int
    reference_start: int


def find_long_factors(
    words: Sequence[str], references: Sequence[Sequence[str]], min_words: int
) -> Iterator[Factor]:
    """Yield the factors of at least `min_words` words from a greedy parse. Ties on length go to the first match."""
    index: dict[tuple[str, ...], list[tuple[int, int]]] = {}
    for reference_idx, reference in enumerate(references):
        for start, window in enumerate(
            zip(*(reference[shift:] for shift in range(min_words)))
        ):
            index.setdefault(window, []).append((reference_idx, start))

    def find_matches(start: int) -> list[tuple[int, int]]:
        return index.get(tuple(words[start : start + min_words]), [])

    position = 0
    while position + min_words <= len(words):
        longest = None
        for reference_idx, start in find_matches(position):
            reference, length = references[reference_idx], min_words
            max_length = min(len(words) - position, len(reference) - start)
            if longest and max_length <= longest.length:
                continue
            while (
                length < max_length
                and words[position + length] == reference[start + length]
            ):
                length += 1
            if not longest or length > longest.length:
                longest = Factor(position, length, reference_idx, start)
        if not longest:
            position += 1
            continue
        yield longest
        end = position + longest.length
        position = next(
            (
                start
                for start in range(end - 1, end - min_words, -1)
                if find_matches(start)
            ),
            end,
        )


def _long_schema(names: Sequence[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _find_candidate_block_pairs(texts: DataFrame, min_words: int) -> DataFrame:
    """Pair each block with blocks of earlier documents that together contain all of its duplicate windows.

    Windows are hash-partitioned into buckets that fit in a task's memory. If one pass can't create enough buckets, they
    are salted, and each further pass uses more buckets and fewer salts. A group emits each window for only one
    document, so group size does not grow with the corpus, even for very frequent windows.
    """
    total_bytes = texts.select(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        total_bytes / _TEXT_BYTES_PER_BUCKET,
        min(4 * shuffle_partitions(texts), _MAX_FAN_OUT),
    )
    passes = math.ceil(math.log(buckets, _MAX_FAN_OUT))
    fan_out = math.ceil(buckets ** (1 / passes))
    build_index = partial(_index_windows, min_words=min_words, fan_out=fan_out)
    # Sort so that a retried task produces the same batch slices regardless of input row order.
    entries = texts.sortWithinPartitions("doc_id").mapInArrow(
        build_index, _BUCKET_ENTRY_SCHEMA
    )
    for level in range(1, passes):
        entries = _repartition_buckets(
            entries,
            fan_out,
            buckets=fan_out ** (level + 1),
            salts=fan_out ** (passes - level),
        )
    return (
        entries.drop("salt")
        .groupBy("bucket")
        .applyInArrow(_pair_blocks_in_bucket, _long_schema(_BLOCK_PAIR_COLUMNS))
        .distinct()
    )


def _index_windows(
    batches: Batches, min_words: int, fan_out: int
) -> Iterator[pa.RecordBatch]:
    """Bucket each window's (hash, document, block) by hash. Duplicates within a slice become block pairs map-side."""
    for batch in slice_text_batches(batches):
        (words, offsets), ids = split_words(batch["text"]), batch["doc_id"].to_numpy()
        counts = np.maximum(np.diff(offsets) - min_words + 1, 0)
        hashes = window_hashes(word_hashes(words), min_words)[
            concat_ranges(offsets[:-1], counts)
        ].view(np.int64)
        blocks = concat_ranges(np.zeros_like(counts), counts) // _BLOCK_WORDS
        if len(hashes):
            first_occurrences, pairs = _split_first_occurrences(
                np.stack([hashes, np.repeat(ids, counts), blocks])
            )
            yield _entries(
                first_occurrences, pairs, fan_out, own=range(fan_out), salt=ids[0]
            )


def _repartition_buckets(
    entries: DataFrame, fan_out: int, buckets: int, salts: int
) -> DataFrame:
    """Merge each bucket's entries in `salts` groups and split it into `fan_out` sub-buckets, of `buckets` in total."""

    def split_bucket(group: pa.Table) -> pa.Table:
        start = group["bucket"][0].as_py() * fan_out
        salt = group["salt"][0].as_py()
        return pa.table(
            _entries(
                *_merged(group), buckets, own=range(start, start + fan_out), salt=salt
            )
        )

    salted = entries.withColumn("salt", F.pmod(F.xxhash64("salt"), F.lit(salts)))
    return salted.groupBy("bucket", "salt").applyInArrow(
        split_bucket, _BUCKET_ENTRY_SCHEMA
    )


def _entries(
    windows: np.ndarray, pairs: np.ndarray, buckets: int, own: range, salt: int
) -> pa.RecordBatch:
    """Build one packed row for each non-empty bucket in the range `own`.

    Each row contains the bucket's slice of the sorted windows and an even share of the block pairs.
    """
    bucket_ids = ((windows[0] >> 32) + 2**31) * buckets >> 32
    window_bounds = np.searchsorted(bucket_ids, np.arange(own.start, own.stop + 1))
    pair_bounds = np.arange(len(own) + 1) * pairs.shape[1] // len(own)
    nonempty = np.flatnonzero(np.diff(window_bounds) + np.diff(pair_bounds))

    def pack_slices(rows: np.ndarray, bounds: np.ndarray) -> list[bytes]:
        return [
            _pack(rows[:, start:end])
            for start, end in zip(
                bounds[nonempty].tolist(), bounds[nonempty + 1].tolist()
            )
        ]

    keys = {"bucket": own.start + nonempty, "salt": np.full(len(nonempty), salt)}
    return pa.record_batch(
        {
            **keys,
            "windows": pack_slices(windows, window_bounds),
            "routes": pack_slices(pairs, pair_bounds),
        }
    )


def _merged(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge entries into each window's first occurrences and all distinct block pairs, independent of row order."""
    first_occurrences, pairs = _split_first_occurrences(_unpack(entries["windows"], 3))
    return first_occurrences, _distinct_columns(
        np.hstack([pairs, _unpack(entries["routes"], len(_BLOCK_PAIR_COLUMNS))])
    )


def _pair_blocks_in_bucket(entries: pa.Table) -> pa.Table:
    _, pairs = _merged(entries)
    return pa.table(dict(zip(_BLOCK_PAIR_COLUMNS, pairs)))


def _split_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split (hash, document, block) columns into first occurrences and block pairs.

    First occurrences are the columns from each hash's earliest document. Block pairs link every occurrence in a later
    document to the first matching block of the earliest one.
    """
    hashes, doc_ids, blocks = windows = windows[:, np.argsort(windows[0])]
    bounds = run_bounds(hashes)
    starts, lengths = bounds[:-1], np.diff(bounds)
    first_doc_ids = np.repeat(np.minimum.reduceat(doc_ids, starts), lengths)
    is_later = doc_ids > first_doc_ids
    first_blocks = np.repeat(
        np.minimum.reduceat(np.where(is_later, np.iinfo(np.int64).max, blocks), starts),
        lengths,
    )
    pairs = np.stack(
        [
            doc_ids[is_later],
            blocks[is_later],
            first_doc_ids[is_later],
            first_blocks[is_later],
        ]
    )

    earliest = np.stack([hashes[starts], first_doc_ids[starts], first_blocks[starts]])
    same_doc = _distinct_columns(windows[:, ~is_later & (blocks != first_blocks)])
    return np.insert(
        earliest, np.searchsorted(earliest[0], same_doc[0]), same_doc, axis=1
    ), _distinct_columns(pairs)


def _distinct_columns(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix[:, np.lexsort(matrix[::-1])]
    is_distinct = np.ones(matrix.shape[1], dtype=bool)
    is_distinct[1:] = (matrix[:, 1:] != matrix[:, :-1]).any(axis=0)
    return matrix[:, is_distinct]


def _pack(rows: np.ndarray) -> bytes:
    """Serialise int64 rows as byte planes. Grouping bytes of equal significance improves shuffle compression."""
    return (
        np.ascontiguousarray(rows)
        .view(np.uint8)
        .reshape(*rows.shape, 8)
        .transpose(0, 2, 1)
        .tobytes()
    )


def _unpack(buffers: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    planes = [
        np.frombuffer(buf, np.uint8).reshape(n_rows, 8, len(buf) // (8 * n_rows))
        for buf in buffers.to_pylist()
    ]
    return np.ascontiguousarray(np.concatenate(planes, axis=2).transpose(0, 2, 1)).view(
        np.int64
    )[:, :, 0]


def _extract_blocks(batches: Batches, min_words: int) -> Iterator[pa.RecordBatch]:
    """Extract the text of the requested `blocks`. A block extends to the end of the last window that starts in it."""
    for batch in slice_text_batches(batches):
        words, offsets = split_words(batch["text"])
        rows = _parent_row_indices(batch["blocks"])
        block_ids = batch["blocks"].flatten().to_numpy()
        starts = offsets[rows] + block_ids * _BLOCK_WORDS
        lengths = np.clip(offsets[rows + 1] - starts, 0, _BLOCK_WORDS + min_words - 1)
        texts = _join_words(
            lengths_to_offsets(lengths), words.take(concat_ranges(starts, lengths))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"].take(rows), "block": block_ids, "text": texts}
        )


def _parse_blocks(batches: Batches, min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, MEGABYTE // 16):
        spans = []
        for block in batch.to_pylist():
            references = [
                reference["source_text"].split(" ") for reference in block["references"]
            ]
            for factor in find_long_factors(
                block["text"].split(" "), references, min_words
            ):
                source = block["references"][factor.reference]
                start = block["block"] * _BLOCK_WORDS + factor.start
                source_start = (
                    source["source_block"] * _BLOCK_WORDS + factor.reference_start
                )
                spans.append(
                    (
                        block["doc_id"],
                        start,
                        factor.length,
                        source["source_doc_id"],
                        source_start,
                    )
                )
        if spans:
            yield pa.record_batch(
                dict(zip(_SPAN_COLUMNS, np.array(spans, dtype=np.int64).T))
            )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words, offsets = split_words(batch["text"])
        rows = _parent_row_indices(batch["spans"])
        spans = batch["spans"].flatten()
        starts = offsets[rows] + spans.field("start").to_numpy()
        keep_mask = np.ones(len(words), dtype=bool)
        keep_mask[
            concat_ranges(
                starts,
                np.clip(
                    offsets[rows + 1] - starts, 0, spans.field("n_words").to_numpy()
                ),
            )
        ] = False
        output_offsets = lengths_to_offsets(keep_mask)[offsets]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - output_offsets),
                "text": _join_words(output_offsets, words.filter(keep_mask)),
            }
        )


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )


def _join_words(offsets: np.ndarray, words: pa.Array) -> pa.Array:
    return pc.binary_join(list_array(offsets, words), pa.scalar(" ", words.type))
