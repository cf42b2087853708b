"""Find passages in texts despite a few edits: a q-gram filter, then banded alignment. This runs inside tasks.

One edit spoils at most q of a passage's q-grams, so a passage of n characters that occurs with k edits still shares
n - q + 1 - k * q of them with the text, all on k + 1 neighbouring diagonals (Jokinen and Ukkonen, 1991). Bands with
fewer hits can be skipped without losing a match.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campaignmart.llm.arrays import lengths_to_offsets, concat_ranges, sorted_unique

# Stands between texts and beyond their ends. It is no code point, so it matches nothing.
_PADDING_CODE_POINT = 0x110000
# Knuth's multiplier for 32-bit multiplicative hashing.
_MULTIPLIER = np.uint32(2654435761)
_SCAN_CHARS = 1 << 17
_MAX_HITS_AT_ONCE = 1 << 21
_ALIGNMENT_BATCH_SIZE = 2048


class NormalizedTexts:
    """Texts as one array of lower-case code points, with each run of white space as one space.

    `gap` cells follow each text, so that no alignment with fewer edits can reach from one into the next.
    """

    def __init__(self, texts: pa.Array, gap: int):
        lowered = pc.utf8_lower(texts).to_pylist()
        self._lengths = np.array([len(text) for text in lowered], dtype=np.int64)
        self._starts = lengths_to_offsets(self._lengths + gap)[:-1]
        codes = np.frombuffer(
            ("." * gap).join([*lowered, ""]).encode("utf-32-le"), np.uint32
        ).copy()
        codes[
            concat_ranges(self._starts + self._lengths, np.full(len(lowered), gap))
        ] = _PADDING_CODE_POINT
        codes[codes - np.uint32(0x09) <= 0x0D - 0x09] = ord(" ")
        space = codes == ord(" ")
        dropped = np.flatnonzero(space[1:] & space[:-1]) + 1
        self.codes = np.delete(codes, dropped) if len(dropped) else codes
        self._kept_before_dropped = dropped - np.arange(len(dropped))

    def locate(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For spans of `codes`: the text that each lies in, and its start and end in that text as it was given."""
        starts, middles, ends = (
            places + np.searchsorted(self._kept_before_dropped, places, side="right")
            for places in (starts, (starts + ends) // 2, ends)
        )
        texts = np.searchsorted(self._starts, middles, side="right") - 1
        return texts, *(
            np.clip(places - self._starts[texts], 0, self._lengths[texts])
            for places in (starts, ends)
        )


class PassageIndex:
    """The q-grams of normalised passages, each at least q characters long, in a hash table."""

    def __init__(self, passages: Sequence[str], q: int, error_rate: float):
        self._q = q
        self._lengths = np.array([len(passage) for passage in passages], dtype=np.int64)
        self._longest = int(self._lengths.max())
        # The budget stops where the lemma would no longer promise a shared q-gram.
        self._budgets = np.minimum(
            (self._lengths * error_rate + 1e-9).astype(np.int64), self._lengths // q - 1
        )
        self._least_hits = self._lengths - q + 1 - self._budgets * q
        self.max_edits = int(self._budgets.max())
        padded = "".join(passage.ljust(self._longest) for passage in passages)
        self._passages = np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(
            -1, self._longest
        )

        counts = self._lengths - q + 1
        owners = np.repeat(np.arange(len(passages)), counts)
        places = concat_ranges(np.zeros_like(counts), counts)
        self._bits = min(len(owners).bit_length() + 4, 23)
        slots = self._slots(self._passages.ravel())[owners * self._longest + places]
        # Adding a text position to an entry gives the hit's passage in the high half and its diagonal in the low.
        self._entries = (owners << 32 | self._longest - places)[np.argsort(slots)]
        self._first_entries = np.zeros((1 << self._bits) + 1, np.int32)
        np.add.at(self._first_entries, slots + 1, 1)
        self._filled = self._first_entries[1:] > 0
        np.cumsum(self._first_entries, out=self._first_entries)

    def matches(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Arrays of passage, start, end and edits, for the places where a passage occurs within its budget."""
        for start in range(0, len(codes), _SCAN_CHARS):
            for bands in self._dense_bands(codes, start, start + _SCAN_CHARS):
                for first in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
                    some = bands[first : first + _ALIGNMENT_BATCH_SIZE]
                    yield self._align(
                        codes, some >> 32, (some & 0xFFFFFFFF) - self._longest
                    )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """The table slot of each q-gram. Different q-grams may share one, which only adds hits."""
        hashes = np.zeros(max(len(codes) - self._q + 1, 0), np.uint32)
        for place in range(self._q):
            hashes += codes[place : place + len(hashes)]
            hashes *= _MULTIPLIER
        return (hashes >> 32 - self._bits).astype(np.intp)

    def _dense_bands(
        self, codes: np.ndarray, start: int, end: int
    ) -> Iterator[np.ndarray]:
        """The passage and lowest diagonal of each band with enough hits, for matches that begin in the range.

        A band starts at every diagonal that has a hit, so bands overlap and none can split a match.
        """
        slots = self._slots(codes[start : end + self._longest + self.max_edits])
        positions = np.flatnonzero(self._filled.take(slots))
        slots = slots[positions]
        firsts = self._first_entries.take(slots)
        counts = self._first_entries.take(slots + 1) - firsts
        if counts.sum() > _MAX_HITS_AT_ONCE and end - start > self._longest:
            yield from self._dense_bands(codes, start, (start + end) // 2)
            yield from self._dense_bands(codes, (start + end) // 2, end)
            return
        hits = self._entries.take(concat_ranges(firsts, counts)) + np.repeat(
            positions + start, counts
        )
        hits.sort()
        hits = np.append(hits, np.full(self._longest, np.iinfo(np.int64).max))
        # The loosest bound of any passage sorts out most bands before each is held to its own.
        real = len(hits) - self._longest
        loosest = int(self._least_hits.min()) - 1
        lowest = np.flatnonzero(
            hits[loosest : loosest + real] - hits[:real] <= self.max_edits
        )
        passages = hits[lowest] >> 32
        dense = (
            hits[lowest + self._least_hits[passages] - 1] - hits[lowest]
            <= self._budgets[passages]
        )
        yield sorted_unique(hits[lowest[dense]])

    def _align(
        self, codes: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Levenshtein alignment of whole passages to any part of the text within `max_edits` of their diagonals.

        A cell holds its edits times the band's width plus the diagonal on which its alignment started.
        """
        width = 2 * self.max_edits + 1
        corners = diagonals - self.max_edits
        places = corners + np.arange(self._longest + width)[:, None]
        text = np.where(
            (places >= 0) & (places < len(codes)),
            codes.take(places, mode="clip"),
            _PADDING_CODE_POINT,
        )
        letters = self._passages[passages].T
        lengths = self._lengths[passages]
        shifts = np.arange(width, dtype=np.int32)[:, None]
        cells = np.repeat(shifts, len(passages), axis=1)
        for row in range(self._longest):
            step = cells + (text[row : row + width] != letters[row]) * np.int32(width)
            np.minimum(step[:-1], cells[1:] + width, out=step[:-1])
            step = np.minimum.accumulate(step - shifts * width, axis=0) + shifts * width
            cells = np.where(row < lengths, step, cells)
        edits, first_shifts = np.divmod(cells.min(axis=0).astype(np.int64), width)
        found = edits <= self._budgets[passages]
        starts = corners + first_shifts
        ends = corners + lengths + cells.argmin(axis=0)
        return passages[found], starts[found], ends[found], edits[found]
