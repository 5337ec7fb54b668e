"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
A-Z count as a-z. Working on the bytes of a whole Arrow batch costs a few
nanoseconds a byte, where a Python object for each word would cost ten times that.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 0x20
_FOLD = np.full(256, SPACE, np.uint8)
for _range in (range(0x30, 0x3A), range(0x61, 0x7B), range(0x80, 0x100)):
    _FOLD[_range] = _range
_FOLD[0x41:0x5B] = range(0x61, 0x7B)

_PLACES = 1 << 16  # byte places in a word with a factor of their own
_FACTORS = np.cumprod(np.full(_PLACES, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Words(NamedTuple):
    """The words of a batch of texts, in order."""

    hashes: np.ndarray  # one for each word
    ends: np.ndarray  # words up to the end of text i: ends[i + 1]; ends[0] is 0
    starts: np.ndarray  # first byte of each word in folded
    stops: np.ndarray
    folded: np.ndarray  # the texts' bytes in lower case, others than word bytes as spaces

    def strings(self, first: int, last: int) -> list[str]:
        """Words ``first`` to ``last - 1`` of the batch, which must lie in one text."""
        span = self.folded[self.starts[first] : self.stops[last - 1]] if first < last else self.folded[:0]
        return [w.decode() for w in span.tobytes().split()]


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, fold: np.ndarray = _FOLD) -> Words:
    """Find and hash the words of ``texts`` (binary UTF-8; null has none).

    ``fold`` gives each byte's form in a word, SPACE for those that part words.
    """
    raw, bounds = bytes_of(texts)
    folded = fold[raw]
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = folded != SPACE
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    joints = bounds[(bounds > 0) & (bounds < len(raw))]
    first[joints] = inside[joints]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[joints - 1] = inside[joints - 1]
    stops = np.flatnonzero(last) + 1
    sizes = stops - starts
    letters = np.flatnonzero(inside[:-1])
    if len(starts):
        heads = np.cumsum(sizes) - sizes
        place = np.arange(len(letters)) - np.repeat(heads, sizes)
        hashes = mix(np.add.reduceat(folded[letters] * _FACTORS[place & (_PLACES - 1)], heads))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(hashes, np.searchsorted(starts, bounds), starts, stops, folded)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie in one text, and the place of each run's first word."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = (total + words.hashes[k : k + n]) * np.uint64(0xC2B2AE3D27D4EB4F)
        total ^= total >> np.uint64(29)
    whole = np.ones(n, bool)
    for k in range(1, size):  # runs that begin fewer than size words before the end of their text
        late = words.ends[1:] - k
        whole[late[(late >= words.ends[:-1]) & (late < n)]] = False
    places = np.flatnonzero(whole)
    return total[places], places
