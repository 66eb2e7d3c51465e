"""Removal of passages that an earlier document holds already, byte for byte.

A passage is any run of `LENGTH` bytes. It is cut from a document if it also starts in
a document with a smaller id, and overlapping passages are cut together.

Passages are compared through suffix arrays that Spark builds in parts. The part of a
passage follows from its minimiser, the least hash of the short strings inside it, so
equal passages always meet in the same part. Neighbouring passages mostly share their
minimiser and travel as one fragment of text. Each part keeps the fragments whose
minimiser several documents have, sorts their suffixes by the difference-cover
algorithm and compares neighbours in that order. The least document of each group of
equal passages keeps its copy.

The number of parts grows with the corpus. Each slice of the input sends text to each
part, so parts of a large corpus are larger, lest the pieces sent grow with the square of
the corpus. What a part has to sort is sorted in turns of bounded size. Strings that
very many documents share would fill single parts. They are found in a sample and
become minimisers only where a passage has no other string, so the passages around
them spread over all parts; the sample affects balance, never the result. Of equal
fragments in one slice of the input, only those of the least document travel: the others
are cut as a whole. So a part gets a fragment once per slice, however many documents share it.

Null texts count as empty, and texts shorter than a passage are kept whole. Ids name
documents: rows that share an id must share their text. Rows without an id are kept
whole. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.arrow_text import as_text, slices, text_bytes
from geolens.llm.storage import written
from geolens.llm.suffix_array import suffix_order

LENGTH = 50
#: Bytes of the strings that can be a passage's minimiser.
GRAM = 16
#: Bytes of text per part, for up to MANY_PARTS parts and for more; its fragments take about four times as much.
PART_BYTES = 1 << 20
LARGE_PART_BYTES = 8 << 20
MANY_PARTS = 512
#: Bytes of fragments that are sorted at once, but for those of one minimiser.
SORTED_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
#: Documents sampled to find strings that many documents share, and the share from which a string counts as one.
SAMPLE_DOCUMENTS = 4000
COMMON_SHARE = 0.01
_SLOTS = 1 << 22
#: Passages whose minimisers are found at once, so that the hashes stay in the processor's cache.
_BLOCK = 1 << 15
#: Ranges of text that are joined at once.
_RANGES = 1 << 13


def part_count(size: int) -> int:
    """The number of parts for a corpus of `size` bytes."""
    return max(1, min(-(-size // PART_BYTES), max(MANY_PARTS, -(-size // LARGE_PART_BYTES))))


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each run of GRAM bytes."""
    word = np.lib.stride_tricks.sliding_window_view(data, 8)
    word = np.ascontiguousarray(word).view("<u8").ravel()
    return _mixed(word[: len(data) - GRAM + 1], word[GRAM - 8 :])


def _mixed(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    x = first * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += last
    x *= np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def ordered_grams(data: np.ndarray, common: np.ndarray | None) -> np.ndarray:
    """`gram_hashes` with common strings behind all others."""
    x = gram_hashes(data) >> np.uint64(1)
    if common is not None:
        x |= common[(x & np.uint64(_SLOTS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    return x


def keys_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The hashes of `gram_hashes` for strings at the given places alone."""
    if not len(at):
        return np.zeros(0, np.uint64)
    word = np.lib.stride_tricks.sliding_window_view(data, GRAM)[at].view("<u8")
    return _mixed(word[:, 0], word[:, 1])


def minimisers(data: np.ndarray, common: np.ndarray | None) -> Iterator[np.ndarray]:
    """For each passage the least hash of its strings, in blocks; the lowest six bits tell where that string stands, modulo 64."""
    for i in range(0, len(data) - LENGTH + 1, _BLOCK):
        least, wide = ordered_grams(data[i : i + _BLOCK + LENGTH - 1], common), 1
        least &= ~np.uint64(63)  # no window is wider than 64 places
        least |= np.arange(len(least), dtype=np.uint64) & np.uint64(63)
        while wide < LENGTH - GRAM + 1:
            step = min(wide, LENGTH - GRAM + 1 - wide)
            least = np.minimum(least[:-step], least[step:])
            wide += step
        yield least


def fragments(data: np.ndarray, offsets: np.ndarray, common: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Start, length, minimiser and its place for each run of neighbouring passages with the same minimiser in one text."""
    if len(data) < LENGTH:
        return (*[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64), np.zeros(0, np.int64))
    passages = len(data) - LENGTH + 1
    change = np.zeros(passages + 1, np.int8)  # 1 from where windows leave their text; what texts without bytes add goes off again
    ends = offsets[1:-1]
    np.add.at(change, np.clip(np.maximum(ends - LENGTH + 1, offsets[:-2]), 0, passages), 1)
    np.add.at(change, np.clip(ends, 0, passages), -1)
    inside = np.cumsum(change[:-1], dtype=np.int8) == 0
    first = np.concatenate([[True], inside[1:] != inside[:-1]])
    first[offsets[:-1][offsets[:-1] < passages]] = True
    # Only the minimisers of runs are kept: those of all passages take eight times as much as the text.
    found, at, last = [], 0, np.uint64(0)
    for least in minimisers(data, common):
        key = least >> np.uint64(6)
        start = np.flatnonzero(first[at : at + len(key)] | (key != np.concatenate([[last], key[:-1]])))
        found.append((at + start, key[start], (least[start] & np.uint64(63)).astype(np.int64)))
        at, last = at + len(key), key[-1]
    start, key, place = (np.concatenate(x) for x in zip(*found, strict=True))
    length = np.diff(np.append(start, passages)) + LENGTH - 1
    keep = inside[start]
    start, length, key, place = start[keep], length[keep], key[keep], place[keep]
    # A place counts from the beginning of its block, which is a multiple of 64.
    return start, length, key, (place - start) & 63


def _packed(press: zstandard.ZstdCompressor, texts: np.ndarray, *numbers: np.ndarray) -> bytes:
    """Columns of integers and the fragments' text as one compressed value."""
    # Bytes of equal weight stand together, as they compress best.
    columns = [np.ascontiguousarray(x, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for x in numbers]
    return press.compress(b"".join([np.int64(len(numbers[0])).tobytes(), *columns, texts.tobytes()]))


def _unpacked(press: zstandard.ZstdDecompressor, blob: bytes, numbers: int) -> tuple[np.ndarray, ...]:
    data = press.decompress(blob)
    n = int(np.frombuffer(data, "<i8", 1)[0])
    columns = np.frombuffer(data, np.uint8, 8 * n * numbers, 8).reshape(numbers, 8, n).transpose(0, 2, 1)
    columns = np.ascontiguousarray(columns).view("<i8").reshape(numbers, n)
    return np.frombuffer(data, np.uint8, offset=8 + 8 * n * numbers), *columns


def gathered(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given ranges of the data, one after another."""
    # Arrow needs several times the memory of short ranges while it joins them, so it gets a few at a time.
    ends, data = np.concatenate([[0], np.cumsum(length)]), pa.array(data)
    out = np.empty(ends[-1], np.uint8)
    for i in range(0, len(start), _RANGES):
        some = slice(i, i + _RANGES)
        ranges = pa.LargeListViewArray.from_arrays(pa.array(start[some], pa.int64()), pa.array(length[some], pa.int64()), data)
        out[ends[i] : ends[min(i + _RANGES, len(start))]] = ranges.flatten().to_numpy()
    return out


def held_whole(data: np.ndarray, start: np.ndarray, length: np.ndarray, key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a document with a smaller id has the same fragment among those given."""
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    several = np.zeros(len(key), bool)
    several[order[1:][equal]] = several[order[:-1][equal]] = True
    held, some = np.zeros(len(key), bool), np.flatnonzero(several)
    if len(some):
        ends, own = np.concatenate([[0], np.cumsum(length[some])]), gathered(data, start[some], length[some])
        coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(own)]).dictionary_encode()
        code = coded.indices.to_numpy()
        least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
        np.minimum.at(least, code, doc[some])
        held[some] = doc[some] > least[code]
    return held


def shared_fragments(texts: np.ndarray, length: np.ndarray, place: np.ndarray, doc: np.ndarray) -> Iterator[np.ndarray]:
    """The fragments whose minimiser several documents have, in sets of about SORTED_BYTES; each minimiser is in one set."""
    key = keys_at(texts, np.cumsum(length) - length + place)
    order = np.argsort(key)
    group = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))
    size = np.diff(np.append(group, len(order)))
    several = np.minimum.reduceat(doc[order], group) < np.maximum.reduceat(doc[order], group)
    kept = order[np.repeat(several, size)]
    if len(kept):
        group, size = np.cumsum(size[several]) - size[several], size[several]
        turn = np.repeat((np.cumsum(length[kept]) - length[kept])[group] // SORTED_BYTES, size)
        for own in np.split(kept, np.flatnonzero(np.diff(turn)) + 1):
            yield np.sort(own)


def repeats(texts: np.ndarray, at: np.ndarray, length: np.ndarray, start: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and end of runs of passages that a smaller document holds, from fragments at the given places of the text."""
    # Equal fragments are sorted once.
    own = gathered(texts, at, length)
    ends = np.concatenate([[0], np.cumsum(length)])
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(ends), pa.py_buffer(own)]).dictionary_encode()
    code = coded.indices.to_numpy()
    least = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, code, doc)
    distinct = np.frombuffer(coded.dictionary.buffers()[2], np.uint8)
    begin = np.frombuffer(coded.dictionary.buffers()[1], np.int64)[: len(least) + 1]
    distinct = distinct[: begin[-1]]

    suffixes = suffix_order(distinct.astype(np.int64) + 1, LENGTH)
    fragment = np.repeat(np.arange(len(least)), np.diff(begin))
    suffixes = suffixes[suffixes + LENGTH <= begin[fragment[suffixes] + 1]]
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(distinct, 8)).view("<u8").ravel()
    same = np.ones(len(suffixes) - 1, bool)
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        part = words[suffixes + k]
        same &= part[1:] == part[:-1]
    group = np.flatnonzero(np.concatenate([[True], ~same]))
    owner = np.empty(len(distinct), np.int64)  # the least document that holds the passage from here
    owner[suffixes] = np.repeat(np.minimum.reduceat(least[fragment[suffixes]], group), np.diff(np.append(group, len(suffixes))))

    passages = length - LENGTH + 1
    ends = np.cumsum(passages)
    which = np.repeat(np.arange(len(doc)), passages)
    place = np.arange(ends[-1]) - np.repeat(ends - passages, passages)
    cut = owner[begin[code][which] + place] < doc[which]
    edge = np.ones(len(cut), bool)
    edge[1:] = (cut[1:] != cut[:-1]) | (which[1:] != which[:-1])
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(cut)) - 1
    first, last = first[cut[first]], last[cut[first]]
    return doc[which[first]], start[which[first]] + place[first], start[which[first]] + place[last] + LENGTH


def common_strings(docs: DataFrame, rows: int) -> np.ndarray | None:
    """Marks for hashes of strings that more than COMMON_SHARE of sampled documents hold."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_text(batch.column(0))
            found = [np.zeros(0, np.int64)]
            for k in range(len(texts)):
                data, _ = text_bytes(texts.slice(k, 1))
                if len(data) >= LENGTH:
                    found.append(np.unique((gram_hashes(data) >> np.uint64(1)) & np.uint64(_SLOTS - 1)).astype(np.int64))
            slot, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot[n > 1]), pa.array(n[n > 1])], names=["slot", "n"])

    sample = docs.select("text").sample(fraction=min(1.0, SAMPLE_DOCUMENTS / max(1, rows)), seed=1)
    slots = sample.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = slots.where(F.col("n") > max(20, COMMON_SHARE * min(rows, SAMPLE_DOCUMENTS))).select("slot").toPandas()["slot"].to_numpy()
    if not len(found):
        return None
    marks = np.zeros(_SLOTS, bool)
    marks[found.astype(np.int64)] = True
    return marks


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Rows of doc_id, start and end (bytes) of text that smaller documents hold; ranges may overlap."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    rows, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    parts = part_count(size or 0)
    shared = docs.sparkSession.sparkContext.broadcast(common_strings(docs, rows))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=2)
        for batch in batches:
            texts, ids = as_text(batch.column(1)), batch.column(0).to_numpy()
            for i, j in slices(text_bytes(texts)[1], SLICE_BYTES):
                data, offsets = text_bytes(texts.slice(i, j - i))
                start, length, key, place = fragments(data, offsets, shared.value)
                doc = np.searchsorted(offsets, start, side="right") - 1
                # What an earlier document of the slice holds whole is cut for sure and need not travel.
                held = held_whole(data, start, length, key, ids[i + doc])
                if held.any():
                    begin, end, own = start[held], (start + length)[held], doc[held]
                    first = np.flatnonzero(np.concatenate([[True], (begin[1:] > end[:-1]) | (own[1:] != own[:-1])]))
                    begin, end, own = begin[first], end[np.append(first[1:], len(end)) - 1], own[first]
                    known = _packed(press, data[:0], ids[i + own], begin - offsets[own], end - offsets[own])
                    yield pa.RecordBatch.from_arrays([pa.array([-1 - int(ids[i]) % parts]), pa.array([known], pa.binary())], names=["part", "blob"])
                    start, length, key, place = start[~held], length[~held], key[~held], place[~held]
                part = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)).astype(np.int64) % parts
                order = np.argsort(part, kind="stable")
                start, length, part, place = start[order], length[order], part[order], place[order]
                doc = np.searchsorted(offsets, start, side="right") - 1
                text, ends = gathered(data, start, length), np.concatenate([[0], np.cumsum(length)])
                numbers = length, start - offsets[doc], ids[i + doc], place
                bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
                blobs = [_packed(press, text[ends[a] : ends[b]], *(x[a:b] for x in numbers)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]]), pa.array(blobs, pa.binary())], names=["part", "blob"])
            pa.default_memory_pool().release_unused()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdDecompressor()
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True))
        for part, blobs in groupby(rows, key=lambda r: r[0]):
            if part < 0:  # ranges that are known already
                for _, blob in blobs:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in _unpacked(press, blob.as_buffer(), 3)[1:]], names=["doc_id", "start", "end"])
                continue
            texts, length, start, doc, place = (np.concatenate(x) for x in zip(*(_unpacked(press, blob.as_buffer(), 4) for _, blob in blobs), strict=True))
            at = np.cumsum(length) - length
            for own in shared_fragments(texts, length, place, doc):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in repeats(texts, *(x[own] for x in (at, length, start, doc)))], names=["doc_id", "start", "end"])
                pa.default_memory_pool().release_unused()

    routed = docs.mapInArrow(route, "part long, blob binary")
    return routed.repartition("part").sortWithinPartitions("part").mapInArrow(compare, "doc_id long, start long, end long")


def kept_bytes(texts: pa.Array, ranges: pa.Array) -> Iterator[tuple[np.ndarray, int, int]]:
    """For each text the bytes outside its packed ranges, how many are gone and in how many runs."""
    data, offsets = text_bytes(as_text(texts))
    for k, own in enumerate(ranges):
        text, spans = data[offsets[k] : offsets[k + 1]], 0
        if own.is_valid:
            found = np.sort(own.values.to_numpy())
            start, end = found >> 32, np.maximum.accumulate((found >> 32) + (found & 0xFFFFFFFF))
            first = np.concatenate([[True], start[1:] > end[:-1]])
            start, end = start[first], end[np.append(np.flatnonzero(first)[1:], len(end)) - 1]
            gone = np.zeros(len(text) + 1, np.int8)
            gone[start], gone[end] = 1, -1
            text, spans = text[np.cumsum(gone[:-1]) == 0], len(start)
        yield text, int(offsets[k + 1] - offsets[k]) - len(text), spans


def with_ranges(docs: DataFrame) -> DataFrame:
    """Add _ranges, the packed ranges of `repeated_ranges` (null for none), to each document."""
    packed = F.shiftleft("start", 32) + F.col("end") - F.col("start")
    ranges = written(repeated_ranges(docs).select("doc_id", packed.alias("range")), "repeats")
    return docs.join(ranges.groupBy("doc_id").agg(F.collect_list("range").alias("_ranges")), "doc_id", "left")


def with_kept_bytes(docs: DataFrame) -> DataFrame:
    """Add kept (the UTF-8 bytes that stay, as binary), n_removed and n_spans (runs of removed bytes) to each document."""

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [{"kept": text.tobytes(), "n_removed": removed, "n_spans": spans} for text, removed, spans in kept_bytes(texts, ranges)]
        return pa.array(rows, pa.struct({"kept": pa.binary(), "n_removed": pa.int64(), "n_spans": pa.int64()}))

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("kept", "n_removed", "n_spans")]
    return with_ranges(docs.select(*rest)).select(*rest, cut("text", "_ranges").alias("_cut")).select(*rest, "_cut.*")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from `text`; a character that is cut in part goes as a whole."""

    # One function for cutting and decoding: with two, each task would hold two Python workers, which stay for later stages.
    @F.arrow_udf("string")
    def shortened(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array([text.tobytes().decode("utf-8", "ignore") if removed else None for text, removed, _ in kept_bytes(texts, ranges)], pa.string())

    text = F.coalesce(shortened("text", "_ranges"), "text").alias("text")
    return with_ranges(docs).select(*[text if c == "text" else F.col(f"`{c}`") for c in docs.columns])
