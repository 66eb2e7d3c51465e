"""Sets of hashed word shingles for batches of texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bits of a shingle's hash; the others of a 64-bit key hold the number of its text.
HASH_BITS = 44
_SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every bit depends on all others (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct shingle of each text: the text's number, the hash and how often it occurs; sorted by both."""
    lists = pc.ascii_split_whitespace(texts)
    tokens = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    full = pc.not_equal(tokens, "")
    tokens, rows = tokens.filter(full), rows[full.to_numpy(zero_copy_only=False)]
    n = len(tokens) - words + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    coded = tokens.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
    key = np.zeros(n, np.uint64)
    for k in range(words):
        key += hashes[k : k + n] * _SPREAD[k]
    inside = rows[:n] == rows[words - 1 :]
    key = (mixed(key[inside]) >> np.uint64(64 - HASH_BITS)) | (rows[:n][inside].astype(np.uint64) << np.uint64(HASH_BITS))
    key.sort()
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
    counts = np.diff(np.append(first, len(key)))
    key = key[first]
    return (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1), counts
