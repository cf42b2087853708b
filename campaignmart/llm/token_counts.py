"""Exact token counts for texts and all of their prefixes.

`count_tokens` stores the token count of every prefix (see `prefix_bpe`). Counting the tokens in the first n characters,
or truncating a text to any token limit, is then an array lookup in Spark and needs no re-encoding.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.arrays import list_array, lengths_to_offsets, slice_text_batches
from campaignmart.llm.frames import select_texts
from campaignmart.llm.prefix_bpe import PrefixCounter, Vocabulary


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens in each row, returning `doc_id`, `text`, `n_tokens` and `prefix_tokens`.

    Element n of `prefix_tokens` is the token count of the first n characters. Counts match the `tokenizers` library
    without added tokens, truncation or padding; a special token string in a text counts as one token. The file must
    contain a byte-level BPE tokenizer and is read only on the driver. A null text is treated as empty and has no
    tokens. Rows are processed independently, so ids may be null or duplicated.
    """
    count_prefixes = partial(
        _count_prefixes, vocabulary=Vocabulary.from_file(tokenizer_file)
    )
    prefix_counts = select_texts(docs).mapInArrow(
        count_prefixes, "doc_id long, text string, prefix_tokens array<int>"
    )
    return prefix_counts.withColumn(
        "n_tokens", F.element_at("prefix_tokens", -1).cast("long")
    )


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if it is shorter."""
    last_index = F.size("prefix_tokens") - 1
    return F.col("prefix_tokens")[
        F.greatest(F.least(F.lit(n_chars), last_index), F.lit(0))
    ]


def max_prefix_length(max_tokens: int) -> Column:
    """Return the length in characters of the longest prefix with at most `max_tokens` tokens.

    Counts are not monotonic, since one more character can complete a long token, so the search starts from the end.
    """
    if max_tokens < 0:
        raise ValueError("A token budget can't be negative.")
    position_from_end = F.array_position(
        F.reverse(F.transform("prefix_tokens", lambda n: n <= max_tokens)), True
    )
    return F.size("prefix_tokens") - F.when(
        F.col("n_tokens") <= max_tokens, 1
    ).otherwise(position_from_end)


def truncate_to_tokens(max_tokens: int) -> Column:
    """Truncate the text to its longest prefix with at most `max_tokens` tokens."""
    return F.left("text", max_prefix_length(max_tokens).cast("int"))


def _count_prefixes(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    counter = PrefixCounter(vocabulary)
    for batch in slice_text_batches(batches):
        counts = [counter.counts(text) for text in batch["text"].to_pylist()]
        offsets = lengths_to_offsets([len(row) for row in counts])
        yield batch.append_column(
            "prefix_tokens", list_array(offsets, np.concatenate(counts))
        )
