"""Karp-Rabin hashing of tokens and token windows, and greedy string tiling of two sequences."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel between non-adjacent token ranges. Token hashes are odd, so they never collide with it.
GAP = 0

_HASH_BASE = 0x9E3779B97F4A7C15
_SEPARATOR, _LETTER, _IDEOGRAPH = 0, 1, 2
_UNSPACED_SCRIPTS = slice(0x3040, 0xA000)


class KarpRabin:
    """Polynomial prefix sums of a sequence, for hashing any range in constant time."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._powers = np.cumprod(np.full(self._size + 1, _HASH_BASE, np.uint64))
        self._sums = np.zeros(self._size + 1, np.uint64)
        np.cumsum(values.astype(np.uint64) * self._powers[:-1], out=self._sums[1:])
        self._rescale = np.uint64(pow(_HASH_BASE, -self._size, 2**64))

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[
            self._size - starts
        ]
        hashes = aligned * self._rescale
        return ((hashes ^ (hashes >> 32)) * np.uint64(_HASH_BASE)).view(np.int64)

    def windows(self, length: int) -> np.ndarray:
        starts = np.arange(self._size - length + 1)
        return self.ranges(starts, starts + length)


class Tokens(NamedTuple):
    """Concatenated tokens of a batch of texts, each with its text index and offsets in the text."""

    hashes: np.ndarray
    text_no: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def seeds(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of ``length`` tokens within one text."""
        hashes = KarpRabin(self.hashes).windows(length)
        window_starts = np.flatnonzero(
            self.text_no[: len(hashes)] == self.text_no[length - 1 :]
        )
        return window_starts, hashes[window_starts]


class Tokenizer:
    """Splits texts into lowercase alphanumeric tokens. Each Kana or Han character is one token."""

    def __init__(self):
        characters = np.arange(0x110000, dtype=np.uint32).view("U1")
        self._kinds = np.where(
            np.strings.isalnum(characters), _LETTER, _SEPARATOR
        ).astype(np.uint8)
        self._kinds[_UNSPACED_SCRIPTS] *= _IDEOGRAPH

    def __call__(self, texts: pa.Array) -> Tokens:
        lowered = pc.utf8_lower(texts).to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *lowered, ""]).encode("utf-32-le"), np.uint32
        )
        char_kinds = self._kinds.take(code_points)
        prev_kinds = char_kinds[:-1]
        next_kinds = char_kinds[1:]
        is_boundary = (prev_kinds != next_kinds) | (next_kinds == _IDEOGRAPH)
        starts = np.flatnonzero(is_boundary & (next_kinds != _SEPARATOR))
        ends = np.flatnonzero(is_boundary & (prev_kinds != _SEPARATOR))

        text_starts = np.cumsum([0, *(len(text) + 1 for text in lowered)])
        text_no = np.repeat(
            np.arange(len(lowered)), np.diff(np.searchsorted(starts, text_starts))
        )
        hashes = KarpRabin(code_points[1:]).ranges(starts, ends) | 1
        offsets = text_starts[text_no]
        return Tokens(hashes, text_no, starts - offsets, ends - offsets)


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence that tracks which tokens are already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.hashes = KarpRabin(tokens)
        self.marked = tokens == GAP

    def free_windows(self, length: int) -> tuple[list[int], list[int]]:
        """Return the start indices and hashes of all windows of ``length`` unmarked tokens."""
        marked_counts = np.concatenate([[0], np.cumsum(self.marked)])
        starts = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
        return starts.tolist(), self.hashes.ranges(starts, starts + length).tolist()

    def is_free(self, start: int, length: int) -> bool:
        """Return whether the window overlaps no tile.

        No tile is shorter than the window, so checking its two endpoints is sufficient.
        """
        return not (self.marked[start] or self.marked[start + length - 1])


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest unmarked matches, down to length ``min_match`` (Wise, 1993).

    Each token belongs to at most one tile, and tiles may appear in any order. Ties on length are
    broken by earliest position in the pattern, then in the text. Each length is found by binary
    search using rolling hashes, which avoids enumerating position pairs even on repetitive input.
    """
    pattern_seq = _MarkedSequence(pattern)
    text_seq = _MarkedSequence(text)
    tiles = []

    def has_no_match(length: int) -> bool:
        return set(pattern_seq.free_windows(length)[1]).isdisjoint(
            text_seq.free_windows(length)[1]
        )

    lengths = range(min_match, min(len(pattern), len(text)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        length, lengths = lengths[-1], lengths[:-1]
        text_starts_by_hash = defaultdict(deque)
        for text_start, window_hash in zip(*text_seq.free_windows(length)):
            text_starts_by_hash[window_hash].append(text_start)
        for pattern_start, window_hash in zip(*pattern_seq.free_windows(length)):
            while text_starts_by_hash[window_hash] and pattern_seq.is_free(
                pattern_start, length
            ):
                text_start = text_starts_by_hash[window_hash].popleft()
                pattern_slice = slice(pattern_start, pattern_start + length)
                text_slice = slice(text_start, text_start + length)
                if text_seq.is_free(text_start, length) and np.array_equal(
                    pattern[pattern_slice], text[text_slice]
                ):
                    pattern_seq.marked[pattern_slice] = text_seq.marked[text_slice] = (
                        True
                    )
                    tiles.append(Tile(pattern_start, text_start, length))
    return tiles
