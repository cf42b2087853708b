"""Count the tokens in every prefix of a text under a byte-level BPE vocabulary, using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). Each prefix therefore ends in the unique token that is
compatible with the last token of the shorter prefix preceding it, and has one more token than that prefix.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from dataclasses import dataclass
from itertools import accumulate
from operator import sub

import numpy as np
from tokenizers import Tokenizer

# The byte-level pre-tokenizer regex, with placeholders for its letter (L), number (N) and whitespace (S) classes.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# A prefix is pre-tokenized differently from the full text if it ends at the end of a run of several whitespace
# characters, or in the middle of a contraction.
_RESPLIT_SUFFIX_PATTERN = "[{S}]{{2,}}|'[rvl]"
_MAX_BMP_CODE_POINT = 0xFFFF
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. Token ids cover the 256 bytes first, then `merges` in rank order."""

    merges: list[tuple[int, int]]
    special: list[str]
    character_ranges: dict[str, list[tuple[int, int]]]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a `tokenizers` file. Raises `ValueError` unless it is plain byte-level BPE."""
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        unsupported_options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "ignore_merges",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        tokenizer_type = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        )
        if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        token_ids = {symbol: byte for byte, symbol in _byte_symbols().items()}
        token_ids.update(
            {
                left + right: 256 + rank
                for rank, (left, right) in enumerate(model["merges"])
            }
        )
        merges = [
            (token_ids[left], token_ids[right]) for left, right in model["merges"]
        ]
        return cls(
            merges,
            [token["content"] for token in added_tokens],
            _character_ranges(tokenizer),
        )

    def pattern(self, template: str, max_code: int) -> re.Pattern:
        """Compile a regex template, filling in its character classes up to code point `max_code`."""
        char_classes = {
            name: "".join(
                f"\\U{low:08x}-\\U{min(high, max_code):08x}"
                for low, high in ranges
                if low <= max_code
            )
            for name, ranges in self.character_ranges.items()
        }
        return re.compile(template.format(**char_classes))


def _byte_symbols() -> dict[int, str]:
    """Map bytes to vocabulary symbols: visible characters to themselves, the rest to code points from U+0100."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        byte: chr(256 + invisible.index(byte) if byte in invisible else byte)
        for byte in range(256)
    }


def _character_ranges(tokenizer: Tokenizer) -> dict[str, list[tuple[int, int]]]:
    """Return the tokenizer's letter, number and whitespace ranges; its Unicode tables may differ from Python's."""
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    runs = [(code, code) for code in range(256)]
    for first, last in ((256, 0xD7FF), (0xE000, sys.maxunicode)):
        # The pre-tokenizer splits a string of consecutive code points wherever the character class changes.
        runs += [
            (first + a, first + b - 1)
            for _, (a, b) in split("".join(map(chr, range(first, last + 1))))
        ]
    probes = {"L": "a", "N": "1", "S": "\t"}
    return {
        name: [run for run in runs if len(split(probe + chr(run[0]))) == 1]
        for name, probe in probes.items()
    }


class _TokenCountDeltas(dict):
    """A cache mapping each pre-tokenized piece to its per-character token count deltas, packed as 32-bit integers."""

    def __init__(self, merges: list[tuple[int, int]]):
        super().__init__()
        self._parts = [None] * 256 + merges
        self._merged = {pair: 256 + rank for rank, pair in enumerate(merges)}
        token_bytes = [bytes([byte]) for byte in range(256)]
        for left, right in merges:
            token_bytes.append(token_bytes[left] + token_bytes[right])
        self._tokens = {data: token for token, data in enumerate(token_bytes)}
        self._neighbours: dict[int, bool] = {}

    def __missing__(self, piece: str) -> bytes:
        counts = self._byte_counts(piece.encode())
        if not piece.isascii():
            counts = [
                counts[end]
                for end in accumulate(map(len, map(str.encode, piece)), initial=0)
            ]
        deltas = array("i", map(sub, counts[1:], counts)).tobytes()
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = deltas
        return deltas

    def _byte_counts(self, data: bytes) -> list[int]:
        get_token = self._tokens.get
        get_cached_validity = self._neighbours.get
        last_tokens, counts = [0], [0]
        for end in range(1, len(data) + 1):
            start, token = end - 1, data[end - 1]
            while start:
                if token is not None:
                    is_valid = get_cached_validity(last_tokens[start] << 32 | token)
                    if (
                        is_valid
                        or is_valid is None
                        and self._may_follow(last_tokens[start], token)
                    ):
                        break
                start -= 1
                token = get_token(data[start:end])
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _may_follow(self, first: int, second: int) -> bool:
        """Check that no merge across the tokens' boundary takes priority, undoing their merges in reverse rank order."""
        left = first
        right = second
        limit = len(self._parts)
        while (is_valid := self._merged.get((left, right), limit) >= limit) and max(
            left, right
        ) >= 256:
            if left > right:
                limit, left = left, self._parts[left][1]
            else:
                limit, right = right + 1, self._parts[right][0]
        if len(self._neighbours) >= _MAX_CACHE_ENTRIES:
            self._neighbours.clear()
        self._neighbours[first << 32 | second] = is_valid
        return is_valid


class PrefixCounter:
    """Computes prefix token counts, sharing a bounded cache of pre-tokenized pieces across texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._steps = _TokenCountDeltas(vocabulary.merges)
        # Character classes limited to the Basic Multilingual Plane (BMP) match much faster and cover most texts.
        self._basic_pieces = vocabulary.pattern(
            _PRETOKENIZER_PATTERN, _MAX_BMP_CODE_POINT
        )
        self._all_pieces = vocabulary.pattern(_PRETOKENIZER_PATTERN, sys.maxunicode)
        self._recut = vocabulary.pattern(_RESPLIT_SUFFIX_PATTERN, sys.maxunicode)
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def counts(self, text: str) -> np.ndarray:
        """Return an array whose element n is the number of tokens in the encoding of `text[:n]`."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._special.finditer(text):
            # An incomplete special token is encoded as ordinary text.
            counts[start : match.end()] = counts[start] + self._ordinary_counts(
                text[start : match.end() - 1]
            )
            counts[match.end()] = counts[match.start()] + 1
            start = match.end()
        counts[start:] = counts[start] + self._ordinary_counts(text[start:])
        return counts

    def _ordinary_counts(self, text: str) -> np.ndarray:
        pieces = self._pieces(text)
        counts = self._running_counts(pieces)
        if ends := [match.end() for match in self._recut.finditer(text)]:
            # Re-splitting a prefix can only change its last two pieces.
            boundaries = np.fromiter(accumulate(map(len, pieces), initial=0), np.int64)
            starts = boundaries[np.maximum(np.searchsorted(boundaries, ends) - 2, 0)]
            tail_counts = [
                self._running_counts(self._pieces(text[start:end]))[-1]
                for start, end in zip(starts, ends)
            ]
            counts[ends] = counts[starts] + tail_counts
        return counts

    def _pieces(self, text: str) -> list[str]:
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_pieces if is_bmp else self._all_pieces).findall(text)

    def _running_counts(self, pieces: list[str]) -> np.ndarray:
        deltas = np.frombuffer(
            bytes(4) + b"".join(map(self._steps.__getitem__, pieces)), np.int32
        )
        return deltas.cumsum(dtype=np.int32)
