"""Array helpers for executor-side code that processes Arrow batches of documents."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of about `size` bytes of `text` to limit task memory usage."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(run_bounds(byte_offsets // size)):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize on ASCII whitespace and return a flat array of words with each text's offsets into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        return words.filter(~is_empty), offsets - np.searchsorted(
            np.flatnonzero(is_empty), offsets
        )
    return words, offsets


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string in 8-byte blocks. Strings must be non-empty."""
    if not len(words):
        return np.empty(0, np.uint64)
    words = words.cast(pa.large_binary())
    _, offset_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(words) + 1, words.offset * 8)
    padded = np.concatenate(
        [np.frombuffer(data_buffer, np.uint8), np.zeros(8, np.uint8)]
    )
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    block_counts = (np.diff(offsets) + 7) // 8
    remaining = np.repeat(np.diff(offsets), block_counts) - 8 * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    excess_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
    blocks = (
        uint64_view[np.repeat(offsets[1:], block_counts) - remaining] << excess_bits
    )
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining.astype(np.uint64)),
        lengths_to_offsets(block_counts)[:-1],
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `width` hashes, indexed by start position."""
    windows = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for offset in range(width):
        windows *= _GOLDEN_GAMMA
        windows += hashes[offset : offset + len(windows)]
    return mix64(windows)
