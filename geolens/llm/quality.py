"""Quality rules: word statistics and compression bands.

A text fails the base rules if it has under ten words, or if more than a fifth of
its words lie in five-word windows that occur at least twice in it. The others are
compressed with zstandard, whole and in fixed chunks. Repetitive text compresses
too well and random text hardly at all, so the ratio of the whole, and those of at least
four fifths of the chunks, must lie in the band for the number of bytes compressed. Random
digits or letters in a short text compress like prose; only long ones are told apart.

A null text counts as empty and fails. Rows keep their order, and a column that has
the name of a new one is replaced.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.arrow_text import SPACE, as_text, slices, sums, text_bytes

#: Limits of the ratio of plain to compressed size (level 3), which rises with the number of bytes. Between these
#: lengths the limits follow its logarithm. The greatest ratios leave room for about 99 of 100 stretches of manuals and
#: licences in 24 languages, and some more for tables and indented text. The least ratios lie below all but a few in a
#: thousand. They are lower for scripts with several bytes a character, whose prose compresses less in long texts.
LENGTHS = (64, 128, 256, 512, 1024, 2048, 4096, 8192, 32768, 131072, 524288)
GREATEST = (1.3, 1.6, 2.05, 2.4, 2.75, 3.1, 3.5, 4.0, 5.5, 7.5, 8.5)
LEAST = (0.0, 0.0, 1.0, 1.15, 1.3, 1.5, 1.65, 1.8, 2.1, 2.25, 2.25)
LEAST_WIDE = (0.0, 0.0, 0.95, 1.05, 1.2, 1.4, 1.5, 1.5, 1.5, 1.5, 1.5)
#: Bytes a character from which a text counts as one of the wide scripts.
WIDE = 1.3
CHUNK = 4096
WINDOW = 5
SLICE_BYTES = 2 << 20

RESULT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, least_chunk_ratio double, greatest_chunk_ratio double, base_failed boolean, kept boolean"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def _rows_of(lists: pa.Array) -> np.ndarray:
    """For each element of the lists, the number of its list."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    filled = pc.not_equal(pc.ascii_trim(coded.dictionary, " \t\v\f\r"), "").to_numpy(zero_copy_only=False)
    codes, rows = coded.indices.to_numpy().astype(np.int64), _rows_of(lines)
    keep = filled[codes]
    codes, rows = codes[keep], rows[keep]
    distinct = np.unique(rows * (len(filled) + 1) + codes) // (len(filled) + 1)
    return np.bincount(rows, minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and of those in five-word windows that occur twice or more in it."""
    lists = pc.ascii_split_whitespace(texts)
    words, rows = lists.flatten(), _rows_of(lists)
    full = pc.not_equal(words, "")
    words, rows = words.filter(full), rows[full.to_numpy(zero_copy_only=False)]
    n_words = np.bincount(rows, minlength=len(texts))
    n = len(words) - WINDOW + 1
    if n < 2:
        return n_words, np.zeros(len(texts), np.int64)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    key = rows[:n].astype(np.uint64) * _MIX[WINDOW]
    for k in range(WINDOW):
        key += codes[k : k + n] * _MIX[k]
    inside = np.flatnonzero(rows[:n] == rows[WINDOW - 1 :])
    order = inside[np.argsort(key[inside], kind="stable")]
    a, b = order[:-1], order[1:]
    maybe = np.flatnonzero(key[a] == key[b])
    a, b = a[maybe], b[maybe]
    same = rows[a] == rows[b]
    for k in range(WINDOW):  # equal keys are checked word by word
        same &= codes[a + k] == codes[b + k]
    repeated = np.zeros(len(words), bool)
    for k in range(WINDOW):
        repeated[a[same] + k] = repeated[b[same] + k] = True
    return n_words, np.bincount(rows[repeated], minlength=len(texts))


def _in_band(lengths: np.ndarray, ratios: np.ndarray, wide: np.ndarray) -> np.ndarray:
    """Whether each ratio lies within the limits for its number of bytes and kind of script."""
    limit = lambda values: np.interp(np.log2(np.maximum(lengths, 1)), np.log2(LENGTHS), values)
    return (np.where(wide, limit(LEAST_WIDE), limit(LEAST)) <= ratios) & (ratios <= limit(GREATEST))


def _ratios(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its ratio, and the least and greatest of its chunks; whether the whole and four fifths of the chunks lie in their bands."""
    press = zstandard.ZstdCompressor(level=3)
    lengths = np.diff(offsets)
    wide = lengths > WIDE * sums((data & 0xC0) != 0x80, offsets)
    view = memoryview(np.ascontiguousarray(data))
    ratio = lambda i, j: (j - i) / len(press.compress(view[i:j])) if j > i else 0.0
    out, good = np.zeros((len(lengths), 3)), np.zeros(len(lengths), bool)
    for row, (i, j) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        whole = ratio(i, j)
        starts = np.arange(i, max(j, i + 1), CHUNK)
        ends = np.minimum(starts + CHUNK, j)
        chunks = np.array([ratio(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)] if len(starts) > 1 else [whole])
        out[row] = whole, chunks.min(), chunks.max()
        fine = _in_band(np.append(j - i, ends - starts), np.append(whole, chunks), wide[row])
        good[row] = fine[0] and 5 * fine[1:].sum() >= 4 * len(chunks)
    return out, good


def judge(column: pa.Array) -> pa.Array:
    """The fields of RESULT for each text."""
    texts, parts = as_text(column), []
    for i, j in slices(text_bytes(texts)[1], SLICE_BYTES):
        part = texts.slice(i, j - i)
        data, offsets = text_bytes(part)
        chars = ~SPACE[data] & ((data & 0xC0) != 0x80)
        n_words, n_repeat = _words(part)
        failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
        ratios, good = _ratios(data, offsets)
        parts.append((n_words, sums(chars, offsets), sums(_SYMBOL[data], offsets), _repeated_lines(part), n_repeat, *ratios.T, failed, good & ~failed))
    names = [x.split()[0] for x in RESULT.split(", ")]
    kinds = [np.int64] * 5 + [np.float64] * 3 + [np.bool_] * 2
    columns = [pa.array(np.concatenate([p[k] for p in parts] or [[]]).astype(kind)) for k, kind in enumerate(kinds)]
    return pa.StructArray.from_arrays(columns, names)


def with_quality(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word statistics, compression ratios, base_failed and kept to each row."""

    @F.arrow_udf(RESULT)
    def rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(judge, batches)
        pa.default_memory_pool().release_unused()

    names = [x.split()[0] for x in RESULT.split(", ")]
    rest = [c for c in df.columns if c not in names]
    judged = df.select(*[F.col(f"`{c}`") for c in rest], rules(F.col(text)).alias("_quality"))
    return judged.select(*[F.col(f"`{c}`") for c in rest], *[F.col(f"_quality.{n}") for n in names])
