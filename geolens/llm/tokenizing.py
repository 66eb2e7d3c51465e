"""Exact token ids of whole texts, encoding each distinct piece of text only once.

A tokenizer first splits text into words and never joins tokens across that split.
Texts are cut at places where every supported tokenizer splits as well, the
distinct pieces of a batch are encoded together, and the ids are put back in place.
Natural text repeats most of its words, so this takes a fraction of the time. Each
Python worker remembers pieces between batches, up to `MOST_PIECES`.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from geolens.llm.arrow_text import SPACE, as_text, pieces, slices, text_bytes

MOST_PIECES = 300_000
LONG_PIECE = 48
#: Texts handed to the tokenizer at once; it returns far more than the ids of each.
ENCODED_AT_ONCE = 4096
BATCH_BYTES = 16 << 20

#: White space beyond ASCII. Texts that hold it are encoded whole, as a tokenizer may join it with ASCII white space.
WIDE_SPACE = "\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_LETTER = np.zeros(256, bool)
_LETTER[ord("a") : ord("z") + 1] = _LETTER[ord("A") : ord("Z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True

_ENCODERS: dict[tuple[int, str], PieceEncoder] = {}


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file; tasks get it from the driver, so that executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(spec: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer, made once and kept for later batches."""
    key = (len(spec), spec[-4096:])
    if key not in _ENCODERS:
        _ENCODERS[key] = PieceEncoder(spec)
    return _ENCODERS[key]


class PieceEncoder:
    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        rules = json.loads(spec)
        normalizer = json.dumps(rules["normalizer"])
        #: Lower-casing tokenizers that drop white space let more pieces be equal.
        self.folds = "Lowercase" in normalizer and '"Removed"' in json.dumps(rules["pre_tokenizer"])
        special = [re.escape(x["content"]) for x in rules["added_tokens"]]
        self.whole = "|".join([*special, f"[{WIDE_SPACE}]"])
        if self.folds:
            self.whole = f"(?i){self.whole}"
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(MOST_PIECES + 1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each."""
        ids, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for i in range(0, len(texts), ENCODED_AT_ONCE):
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts[i : i + ENCODED_AT_ONCE], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter((i for own in found for i in own), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(ids), np.concatenate(lengths)

    def _remember(self, texts: list[str]) -> None:
        ids, lengths = self._encode(texts)
        first, at = len(self.known), self.ends[len(self.known)]
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[at : at + len(ids)] = ids
        self.ends[first + 1 : first + 1 + len(texts)] = at + np.cumsum(lengths)
        self.known.update(zip(texts, range(first, first + len(texts)), strict=True))

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Offsets at which the tokenizer is sure to split, with those of the texts."""
        space = SPACE[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before, here = space[:-1], space[1:]
        inner = cut[1:-1]
        inner |= here & ~before
        inner |= _MARK[data[1:]] & _LETTER[data[:-1]]
        if self.folds:
            inner |= before & ~here
        else:
            # A last blank belongs to the word behind it; a lone newline or tab stands by itself.
            inner[:-1] |= (data[1:-1] == 32) & ~space[2:]
            alone = before & ~here & (data[:-1] != 32)
            alone[1:] &= ~space[:-2] | cut[1:-2]
            inner |= alone
        return np.flatnonzero(cut)

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct pieces, where each piece's ids begin and how many they are, and the pieces of each text."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        if self.folds:
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
        cuts = self._cuts(data, offsets)
        coded = pieces(data, cuts).dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        new = [s for s in distinct if s not in self.known and len(s) <= LONG_PIECE]
        if len(self.known) + len(new) > MOST_PIECES:
            self._forget()
            new = [s for s in distinct if len(s) <= LONG_PIECE]
        long = [s for s in distinct if len(s) > LONG_PIECE]
        if len(new) > MOST_PIECES:
            long, new = list(distinct), []
        if new:
            self._remember(new)
        place = np.fromiter((self.known.get(s, -1) for s in distinct), np.int64, len(distinct))
        start, length, ids = self.ends[place], self.ends[place + 1] - self.ends[place], self.ids
        if long:
            own, lengths = self._encode(long)
            missing = np.flatnonzero(place < 0)
            start[missing] = self.ends[len(self.known)] + np.cumsum(lengths) - lengths
            length[missing] = lengths
            ids = np.concatenate([self.ids[: self.ends[len(self.known)]], own])
        which = coded.indices.to_numpy()
        return ids, start[which], length[which], np.searchsorted(cuts, offsets)

    def _held_whole(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts that may be cut, others left empty; the rows of the others."""
        whole = pc.match_substring_regex(texts, self.whole)
        rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        return (pc.if_else(whole, pa.scalar("", texts.type), texts) if len(rows) else texts), rows

    def counts(self, column: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null counts as empty."""
        texts = as_text(column)
        out = np.zeros(len(texts), np.int64)
        for i, j in slices(text_bytes(texts)[1], BATCH_BYTES):
            part = texts.slice(i, j - i)
            plain, rows = self._held_whole(part)
            _, _, length, bounds = self._pieces(plain)
            out[i:j] = np.diff(np.concatenate([[0], np.cumsum(length)])[bounds])
            if len(rows):
                out[i + rows] = self._encode(part.take(rows).to_pylist())[1]
        return out

    def encode(self, column: pa.Array):
        """The token ids of each text in turn, as arrays."""
        texts = as_text(column)
        for i, j in slices(text_bytes(texts)[1], BATCH_BYTES // 4):
            part = texts.slice(i, j - i)
            plain, rows = self._held_whole(part)
            ids, start, length, bounds = self._pieces(plain)
            ends = np.concatenate([[0], np.cumsum(length)])
            flat = ids[np.repeat(start - ends[:-1], length) + np.arange(ends[-1])]
            whole = set(rows.tolist())
            for k in range(j - i):
                yield self._encode([part[k].as_py()])[0] if k in whole else flat[ends[bounds[k]] : ends[bounds[k + 1]]]
