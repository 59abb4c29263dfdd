"""Words, shingles and their 64-bit hashes for whole Arrow columns of text, in numpy.

A text column arrives in a Spark task as one UTF-8 buffer with offsets. The functions here
find the words of many texts at once in that buffer, so no Python code runs per word. The
separators of both word rules are ASCII, hence bytes can be classified one by one. Columns are
worked through in slices of about a quarter of a megabyte, which bounds the memory of a task; a longer
text forms a slice of its own. NULL counts as a text without words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18


def _bytes_of(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Separators of words written between white space.
WHITE_SPACE = _bytes_of((0x09, 0x0D), (0x20, 0x20))
#: Separators of words made of ASCII letters, digits and all non-ASCII characters.
PUNCTUATION = _bytes_of((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64; kept for the next slice."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, SLICE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


@dataclass
class Slice:
    """Some consecutive texts of a column, as bytes."""

    first_row: int
    data: np.ndarray      # UTF-8 bytes of all texts
    offsets: np.ndarray   # where each text starts, and the end of the last

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged True each text has."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Words:
    """The words of a slice in text order; ``first[i]:first[i + 1]`` are those of text i."""

    first: np.ndarray
    start: np.ndarray     # byte positions in the slice
    end: np.ndarray
    key: np.ndarray       # 64-bit hash of the word's bytes

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into runs of whole texts of about ``limit`` bytes."""
    texts = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield Slice(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def split_words(part: Slice, separators: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of a slice: the longest runs of bytes outside ``separators``."""
    data = _LOWER[part.data] if lower else part.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(part.rows + 1, np.int64), none, none, np.zeros(0, np.uint64))
    inside = ~separators[data]
    borders = part.offsets[:-1]
    borders = borders[borders < len(data)]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[borders] = False
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[borders[borders > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    # A word's hash is its bytes read as a polynomial, taken from running sums over the slice.
    total = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data))[:len(data)])
    value = total[end - 1] - np.where(start > 0, total[start - 1], np.uint64(0))
    value *= _powers_of(_BASE_INVERSE, len(data))[start]
    key = mix(value + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return Words(np.searchsorted(start, part.offsets).astype(np.int64), start, end, key)


_STEPS = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def join_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive keys, across text borders too."""
    runs = max(len(keys) - length + 1, 0)
    total = np.full(runs, length, np.uint64)
    for step in range(length):
        total += keys[step:step + runs] * _STEPS[step]
    return mix(total)


def rolling_sums(keys: np.ndarray) -> np.ndarray:
    """Running sums of keys times powers of a base; one pass serves runs of every length."""
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(keys * _powers_of(_BASE, len(keys))[:len(keys)])))


def rolled_keys(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the runs of ``length`` keys at ``starts``, each from two of the :func:`rolling_sums`."""
    inverse = _powers_of(_BASE_INVERSE, len(sums))
    return mix((sums[starts + length] - sums[starts]) * inverse[starts] + np.uint64(length))


def run_fits(words: Words, length: int) -> np.ndarray:
    """Whether the run of ``length`` words that starts at each run position stays in one text."""
    runs = max(len(words.key) - length + 1, 0)
    left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.key))
    return left[:runs] >= length


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, ascending.

    A text with fewer than ``length`` words, but not none, has its whole sequence as its one
    shingle; a text without words has an empty set.
    """
    runs = join_keys(words.key, length)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        count = last - first
        if count >= length:
            found = np.sort(runs[first:last - length + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        elif count:
            yield join_keys(words.key[first:last], count)
        else:
            yield np.zeros(0, np.uint64)
