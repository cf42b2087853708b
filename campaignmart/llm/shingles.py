"""Executor-side logic for near-duplicate detection: shingle sets, MinHash signatures and pair comparisons."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campaignmart.llm.arrays import (
    list_array,
    lengths_to_offsets,
    mix64,
    sorted_unique,
    split_words,
    slice_text_batches,
    window_hashes,
    word_hashes,
)

Batches = Iterable[pa.RecordBatch]

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, half_keys array<long>, parity binary"
SHINGLE_SET_SCHEMA = "doc_id long, shingles array<long>"
PAIR_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH parameters and batch operations for near-duplicate detection.

    Texts are near duplicates if their sets of `words`-word shingles have a Jaccard similarity of at least `percent`%.

    A signature has `collections` bands of `hashes` minhashes. Each band is hashed to a half key, and every pair of
    bands keys one LSH table. The defaults give 276 tables of eight minhashes each from 96 minhashes in total; see
    `miss_probability`.
    """

    words: int = 5
    percent: int = 80
    collections: int = 24
    hashes: int = 4

    def __post_init__(self):
        if (
            min(self.words, self.hashes, self.collections - 1) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"Not a usable similarity: {self}.")

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that a pair collides in no LSH table (a false negative).

        With the defaults, this is 6e-5 at a Jaccard similarity of 0.8, 6e-7 at 0.85 and 4e-10 at 0.9.
        """
        band_match_prob = jaccard**self.hashes
        return (1 - band_match_prob) ** (self.collections - 1) * (
            1 + (self.collections - 1) * band_match_prob
        )

    def signatures(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each document's shingle count, 128-bit set `fingerprint`, half key per band and `parity` sketch."""
        for batch in slice_text_batches(batches):
            sets = self._sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets], dtype=np.int64)
            shingles, starts = (
                np.concatenate(sets),
                lengths_to_offsets(sizes)[:-1][sizes > 0],
            )
            fingerprints = np.zeros((len(sets), 2), np.uint64)
            fingerprints[sizes > 0] = np.add.reduceat(
                np.stack([shingles, mix64(shingles)]), starts, axis=1
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [row.tobytes() for row in fingerprints],
                    "half_keys": list_array(
                        lengths_to_offsets((sizes > 0) * self.collections),
                        self._keys(shingles, starts),
                    ),
                    "parity": [_parity_sketch(shingles) for shingles in sets],
                }
            )

    def shingle_sets(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each document's full shingle set as 64-bit hashes."""
        for batch in slice_text_batches(batches):
            sets = self._sets(batch["text"])
            shingles = list_array(
                lengths_to_offsets([len(s) for s in sets]),
                np.concatenate(sets).view(np.int64),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    def confirmed(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs whose full sets, `shingles` and `other_shingles`, meet the Jaccard threshold."""
        for batch in batches:
            is_similar = [
                self._similar(*sets)
                for sets in zip(batch["shingles"], batch["other_shingles"])
            ]
            yield batch.select(["doc_id", "other_id"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    def possible_pairs(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield candidate pairs between two blocks of documents.

        Candidates collide in an LSH table, belong to different components and pass the parity sketch filter. Similar
        documents collide on many half keys, so a pair is emitted only when `half` is its smallest shared half key.
        """
        for batch in batches:
            for half_key, left, right in zip(
                batch["half"].to_pylist(), batch["members"], batch["other_members"]
            ):
                members = pa.concat_arrays([left.values, right.values])
                ids, keys = (
                    members.field("doc_id").to_numpy(),
                    members.field("half_keys").flatten().to_numpy(),
                )
                keys, is_same_block, pairs = (
                    keys.reshape(len(members), -1),
                    ids[0] == ids[len(left)],
                    [],
                )
                for row, candidates in self._screen(members, len(left)):
                    candidates = candidates[
                        _is_first_collision(half_key, keys[row], keys[candidates])
                    ]
                    pairs += [
                        (ids[row], other)
                        for other in ids[candidates]
                        if not is_same_block or other < ids[row]
                    ]
                if pairs:
                    yield pa.record_batch(
                        {
                            "doc_id": np.max(pairs, axis=1),
                            "other_id": np.min(pairs, axis=1),
                        }
                    )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        words, offsets = split_words(pc.ascii_lower(texts))
        hashes = word_hashes(words)
        shingles = window_hashes(hashes, self.words)
        return [
            (
                sorted_unique(shingles[start : end - self.words + 1])
                if end - start >= self.words
                else window_hashes(hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def _keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute one half key per band for each shingle set.

        Shingles are already hashed, so multiplying by an odd number is as good as a random permutation.
        """
        values = (shingles >> 32).astype(np.uint32)
        multipliers = (
            mix64(
                np.arange(1, self.collections * self.hashes + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        keys = np.tile(
            np.arange(self.collections, dtype=np.uint64) << 32, (len(starts), 1)
        )
        for row in multipliers.reshape(self.hashes, self.collections):
            keys = mix64(
                keys
                + np.stack(
                    [np.minimum.reduceat(values * mult, starts) for mult in row], axis=1
                )
            )
        return keys.view(np.int64).ravel()

    def _similar(self, left: pa.ListScalar, right: pa.ListScalar) -> bool:
        combined = np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
        union_size = len(sorted_unique(combined))
        return 100 * (len(combined) - union_size) >= self.percent * union_size

    def _screen(
        self, block: pa.StructArray, right_start: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index before `right_start` with its candidate matches at or after `right_start`.

        The Hamming distance between two sketches never exceeds the size of their sets' symmetric difference, so the
        sketch filter has no false negatives.
        """
        components, sizes = (
            block.field(name).to_numpy() for name in ("component_id", "n_shingles")
        )
        sketches = [
            np.frombuffer(sketch, np.uint64)
            for sketch in block.field("parity").to_pylist()
        ]
        widths = np.array([len(sketch) for sketch in sketches])
        # Each pair is compared once, at the width of its narrower sketch.
        for width in sorted_unique(widths):
            rows = np.flatnonzero(widths >= width)
            folded = np.stack(
                [
                    np.bitwise_xor.reduce(sketches[row].reshape(-1, width))
                    for row in rows
                ]
            )
            split = np.searchsorted(rows, right_start)
            candidates = rows[split:]
            for row, sketch in zip(rows[:split], folded):
                distances = np.bitwise_count(folded[split:] ^ sketch).sum(
                    axis=1, dtype=np.int64
                )
                distances = np.maximum(
                    distances, np.abs(sizes[candidates] - sizes[row])
                )
                mask = distances * (100 + self.percent) <= (
                    sizes[candidates] + sizes[row]
                ) * (100 - self.percent)
                mask &= components[candidates] != components[row]
                mask &= np.minimum(widths[candidates], widths[row]) == width
                if mask.any():
                    yield row, candidates[mask]


def _is_first_collision(
    half_key: int, half_keys: np.ndarray, other_half_keys: np.ndarray
) -> np.ndarray:
    is_shared = other_half_keys == half_keys
    return is_shared[:, half_keys > half_key].any(axis=1) & ~is_shared[
        :, half_keys < half_key
    ].any(axis=1)


def _parity_sketch(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each bit is the parity of the number of shingles that hash to it.

    The sketch uses two to four bits per shingle. XORing its two halves gives the sketch of half the width.
    """
    n_bits = 1 << max(2 * len(shingles) - 1, 255).bit_length()
    return np.packbits(
        np.bincount((shingles & (n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()
