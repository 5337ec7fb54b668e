"""Texts as weighted sets of shingles, and samples of them that agree as often as the sets do."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hirelens.llm.words import bytes_of, mix, shingles_of, words_of

SHINGLE = 5
_LEVELS = 1 << 16


class Sets(NamedTuple):
    """The weighted sets of a batch of texts; text i has elements bounds[i] to bounds[i + 1] - 1, in ascending order."""

    elements: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def sets_of(texts: pa.Array) -> Sets:
    """The distinct runs of five words of each text, with the times each occurs.

    A text of fewer words has all its words as one element; a text without words
    has its characters as one, so that only equal ones are alike.
    """
    words = words_of(texts)
    hashes, places = shingles_of(words, SHINGLE)
    owners = np.searchsorted(words.ends, places, side="right") - 1
    raw, ends = bytes_of(texts)
    short = np.flatnonzero(np.diff(words.ends) < SHINGLE)
    single = np.zeros(len(short), np.uint64)
    for n, i in enumerate(short.tolist()):
        own = words.hashes[words.ends[i] : words.ends[i + 1]]
        own = own if len(own) else raw[ends[i] : ends[i + 1]].astype(np.uint64)
        single[n] = sum(((k + 1) * int(h) for k, h in enumerate(own.tolist())), len(own)) & 0xFFFFFFFFFFFFFFFF
    hashes, owners = np.concatenate([hashes, mix(single)]), np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(first)
    return Sets(hashes[starts], np.diff(np.append(starts, len(hashes))), np.searchsorted(owners[starts], np.arange(len(texts) + 1)))


def _gamma_levels() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, at the middles of equal steps."""
    grid = np.linspace(0, 40, 1 << 20)
    return np.interp((np.arange(_LEVELS) + 0.5) / _LEVELS, 1 - np.exp(-grid) * (1 + grid), grid).astype(np.float32)


_GAMMA = _gamma_levels()
_LOG_GAMMA = np.log(_GAMMA)
# Pairs of a rate and a shift, spread evenly over both distributions.
_SHIFTS = ((np.arange(_LEVELS) + 0.5) / _LEVELS).astype(np.float32)
_RATES = _GAMMA[np.arange(_LEVELS) * 40_503 % _LEVELS]
_OF_WEIGHT_ONE = _RATES * (1 - _SHIFTS)


def consistent_samples(sets: Sets, log_weights: np.ndarray, samples: int) -> np.ndarray:
    """Improved consistent weighted sampling: a row of ``samples`` numbers for each text.

    For two texts, a sample is equal with the probability of their weighted
    Jaccard similarity. Each draw gives every element a rate r, a level c (both
    Gamma(2, 1)) and a shift b (uniform), all fixed by the element's hash; its
    weight is rounded down on a grid of ratio exp(r) shifted by b, and the
    element with the smallest c / (weight * exp(r)) is the sample. That smallest
    value stands for the element and its rounded weight.
    """
    out = np.zeros((len(sets.bounds) - 1, samples), np.uint32)
    if not len(out):
        return out
    heads, weighted = sets.bounds[:-1], np.flatnonzero(log_weights)
    factors = mix(np.arange(1, samples + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(samples):
        drawn = sets.elements * factors[k]
        level = _LOG_GAMMA[(drawn >> np.uint64(48)).view(np.int64)]
        pair = ((drawn >> np.uint64(32)) & np.uint64(_LEVELS - 1)).view(np.int64)
        value = level - _OF_WEIGHT_ONE[pair]
        if len(weighted):
            rate, shift = _RATES[pair[weighted]], _SHIFTS[pair[weighted]]
            steps = np.floor(log_weights[weighted] / rate + shift)
            value[weighted] = level[weighted] - rate * (steps - shift + 1)
        out[:, k] = np.minimum.reduceat(value, heads).view(np.uint32)
    return out
