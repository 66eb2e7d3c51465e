"""Suffix order by the difference-cover algorithm, on whole arrays.

Suffixes that start at places not divisible by three are sampled. Their first three
characters are sorted and named by rank. If names repeat, the string of names is
sorted in the same way first. The remaining suffixes are sorted by their first
character and the rank of the suffix behind it, and merged with the sample.
"""

from __future__ import annotations

import numpy as np

_HALF = np.int64(32)


def _named(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """The rank of each key among the distinct ones, from 1, and the greatest rank."""
    order = np.argsort(keys)
    ordered = keys[order]
    names = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    out = np.empty(len(keys), np.int64)
    out[order] = names
    return out, int(names[-1])


def _triples(text: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Keys that order places by the three characters from there."""
    if most < 1 << 21:
        return (text[at] << 42) | (text[at + 1] << 21) | text[at + 2]
    return (_named((text[at] << _HALF) | text[at + 1])[0] << _HALF) | text[at + 2]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in lexicographic order of their first `depth` characters at least.

    text: characters as integers from 1 to 2**31 - 1. Suffixes that agree in `depth`
    characters stand next to each other, in any order.
    """
    if not len(text):
        return np.zeros(0, np.int64)
    most, n = int(text.max()), len(text) + 1  # the closing 0 parts the halves of the sampled string
    padded = np.zeros(n + 3, np.int64)
    padded[: len(text)] = text
    ones, twos, rest = np.arange(1, n, 3), np.arange(2, n, 3), np.arange(0, n, 3)
    sample = np.concatenate([ones, twos])
    names, distinct = _named(_triples(padded, sample, most))
    if distinct < len(sample) and depth > 3:
        order = suffix_order(names, -(-depth // 3))
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]

    # Against suffixes of the first half, the first character and one rank decide; against the second half, two characters do.
    behind = (padded[:n] << _HALF) | rank[1 : n + 1]
    rest = rest[np.argsort(behind[rest])]
    pair = np.zeros(n + 3, np.int64)
    inner = np.concatenate([rest, ones])
    pair[inner] = _named(behind[inner])[0]
    farther = (padded[:n] << _HALF) | pair[1 : n + 1]
    place = np.searchsorted(np.sort(behind[ones]), behind[rest]) + np.searchsorted(np.sort(farther[twos]), farther[rest])
    # Suffixes that agree in `depth` characters may be counted in another order than they are sorted.
    place = np.maximum.accumulate(place) + np.arange(len(rest))

    out = np.empty(n, np.int64)
    others = np.ones(n, bool)
    others[place] = False
    out[place] = rest
    out[others] = sample
    return out[out < n - 1]
