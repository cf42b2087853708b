"""Detect benchmark text in documents, including partial copies and copies with case, whitespace or minor edits.

Benchmark items are split into overlapping passages. Each task receives a block of passages, filters candidates with
the q-gram lemma and verifies them with banded alignment (see `qgram_filter`), so documents are never shuffled. A
benchmark that exceeds one block requires one scan of the documents per block.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.arrays import slice_text_batches
from campaignmart.llm.frames import (
    WORD,
    pack_rows,
    stage,
    select_texts,
    unpack_rows,
    text_or_empty,
)
from campaignmart.llm.qgram_filter import NormalizedTexts, PassageIndex
from campaignmart.operators.joins import lookup_join

Batches = Iterable[pa.RecordBatch]

_SPAN_SCHEMA = (
    "doc_id long, text_hash long, item_id long, start long, end long, edits long"
)
_ROW_KEY = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class MatchOptions:
    """Matching settings. A document is contaminated if it contains a passage within `error_rate` edits per character.

    Passages are `passage_chars` long and start every `stride` characters, so any copied span of at least
    `passage_chars + stride` characters is detected. An item shorter than `passage_chars` forms a single passage.
    Items under `min_chars`, such as "Yes.", are too short to indicate contamination and are skipped.
    """

    passage_chars: int = 100
    stride: int = 25
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 32
    passages_per_block: int = 20_000

    def __post_init__(self):
        if (
            not 0 < self.q <= self.min_chars <= self.passage_chars
            or not 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "The q-gram lemma needs q <= min_chars <= passage_chars and error_rate * q < 1."
            )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchOptions = MatchOptions()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag, the number of matched items (`n_items`) and `spans` for each row.

    `benchmark` must have an integer `item_id` and a `text` column. Each span (`start`, `end`, `item_id`, `edits`)
    merges the overlapping matches of one item, with zero-based character offsets and their minimum edit distance.
    Null and empty texts on either side never match, and duplicate items count once. Each row is evaluated on its own
    text, so IDs may be null or duplicated. Items with a null ID count as a single item.
    """
    matches = _find_contaminated_spans(docs, benchmark, matching).groupBy(*_ROW_KEY)
    matches = matches.agg(
        F.expr("sort_array(collect_set((start, `end`, item_id, edits))) AS spans")
    )
    return lookup_join(
        _with_text_hash(docs).drop("text"), matches, _ROW_KEY
    ).selectExpr(
        "doc_id",
        "spans IS NOT NULL AS contaminated",
        "bigint(zeroifnull(array_size(array_distinct(spans.item_id)))) AS n_items",
        "coalesce(spans, array()) AS spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchOptions = MatchOptions()
) -> DataFrame:
    """Drop the rows flagged by `detect_contamination`, preserving the input columns."""
    rows = pack_rows(
        docs, doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64(text_or_empty())
    )
    return unpack_rows(
        lookup_join(
            rows,
            _find_contaminated_spans(docs, benchmark, matching).select(*_ROW_KEY),
            _ROW_KEY,
            "left_anti",
        )
    )


def _with_text_hash(docs: DataFrame) -> DataFrame:
    return select_texts(docs).withColumn("text_hash", F.xxhash64("text"))


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, matching: MatchOptions
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty().alias("text")
    )
    extract_passages = partial(_extract_passages, matching=matching)
    passages = stage(
        items.mapInArrow(extract_passages, "item_id long, passage string").distinct()
    )
    n_blocks = max(math.ceil(passages.count() / matching.passages_per_block), 1)

    def search_block(block_id: int) -> DataFrame:
        block = passages.filter(
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(n_blocks)) == block_id
        ).toArrow()
        spans = _with_text_hash(docs).mapInArrow(
            partial(_search_passages, block=block, matching=matching), _SPAN_SCHEMA
        )
        # Matches are rare, so rebalance to avoid writing one small file per task.
        return stage(spans.hint("rebalance"))

    return reduce(DataFrame.union, map(search_block, range(n_blocks)))


def _extract_passages(
    batches: Batches, matching: MatchOptions
) -> Iterator[pa.RecordBatch]:
    passage_chars = matching.passage_chars
    for batch in slice_text_batches(batches):
        row_indices, passages = [], []
        for row_index, text in enumerate(pc.utf8_lower(batch["text"]).to_pylist()):
            text = " ".join(re.findall(WORD, text))
            if len(text) >= matching.min_chars:
                last_start = max(len(text) - passage_chars, 0)
                starts = [*range(0, last_start, matching.stride), last_start]
                row_indices += [row_index] * len(starts)
                passages += [text[start : start + passage_chars] for start in starts]
        if passages:
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), "passage": passages}
            )


def _search_passages(
    batches: Batches, block: pa.Table, matching: MatchOptions
) -> Iterator[pa.RecordBatch]:
    if not len(block):
        return
    index = PassageIndex(block["passage"].to_pylist(), matching.q, matching.error_rate)
    items = block["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    passage_to_item = items.indices.to_numpy()
    for batch in slice_text_batches(batches):
        texts = NormalizedTexts(batch["text"], index.max_edits + 1)
        spans = []
        for passages, starts, ends, edits in index.matches(texts.codes):
            rows, starts, ends = texts.locate(starts, ends)
            spans += _merged(
                zip(
                    *(
                        array.tolist()
                        for array in (
                            rows,
                            passage_to_item[passages],
                            starts,
                            ends,
                            edits,
                        )
                    )
                )
            )
        if spans:
            rows, item_indices, *span_fields = map(pa.array, zip(*_merged(spans)))
            columns = [
                *batch.select(_ROW_KEY).take(rows).columns,
                items.dictionary.take(item_indices),
                *span_fields,
            ]
            yield pa.record_batch(
                columns, names=[*_ROW_KEY, "item_id", "start", "end", "edits"]
            )


def _merged(matches: Iterable[tuple]) -> list[tuple]:
    """Merge overlapping (row, item, start, end, edits) matches per row and item, keeping the minimum edit distance."""
    spans = []
    for row, item, start, end, edits in sorted(matches):
        if spans and spans[-1][:2] == (row, item) and start <= spans[-1][3]:
            _, _, start, prev_end, prev_edits = spans.pop()
            end = max(end, prev_end)
            edits = min(edits, prev_edits)
        spans.append((row, item, start, end, edits))
    return spans
