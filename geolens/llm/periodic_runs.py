"""Periodic runs of words: stretches that repeat with one period, wherever they lie in a text.

A run of period p is a stretch in which words p apart are equal, of at least two periods
and a least length, that no neighbouring word extends; p is its smallest period. Periods
are searched in bands, each about twice as wide as the one before. For each band a text
is laid out in overlapping tiles around evenly spaced boundaries, as far apart as the
shortest stretch of equal words that a run of the band can have. So every run meets a
boundary. A tile becomes a row only if a few words in a row recur in it within the band's
longest period, and tiles are dealt out over all tasks, so that one long text is shared.

In its tile, each boundary is solved by Z functions: how far the words after it, and
those before it, agree with the words one period on. What is found is a fragment of the
stretch on which a period holds. Fragments of one document and period are then put
together, and those that are long enough are runs.

A null text counts as empty. Runs depend on the text alone, so repeated rows and rows
that share an id each get their own. Other columns are kept; an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from geolens.llm.arrow_text import as_text, slices, text_bytes
from geolens.llm.storage import written
from geolens.llm.word_shingles import mixed

LEAST_WORDS = 12
SLICE_BYTES = 4 << 20


def recurrences(words: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next `length` words recur later in the same row, and the distance to the next time, if they can lie in a run.

    In a run of period p, at least p - length + 1 places one after another recur within p
    words. So places that recur farther away than their stretch of places allows are left out.
    """
    n = len(words) - length + 1
    if n < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    key = rows[:n].astype(np.uint64)
    for k in range(length):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n].astype(np.uint64))
    inside = np.flatnonzero(rows[:n] == rows[length - 1 :])
    order = inside[np.argsort(key[inside], kind="stable")]
    again = key[order[1:]] == key[order[:-1]]
    places, distance = order[:-1][again], (order[1:] - order[:-1])[again]
    order = np.argsort(places)
    places, distance = places[order], distance[order]
    stretch = np.cumsum(np.diff(places, prepend=-2) != 1) - 1
    can = distance < np.bincount(stretch)[stretch] + length if len(places) else np.zeros(0, bool)
    return places[can], distance[can]


def live_tiles(words: np.ndarray, rows: np.ndarray, starts: np.ndarray, least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Tiles in which a run may lie: row, boundary, its spacing, and the band's first and last period but one."""
    spacing = -(-least // 2)
    places, distance = recurrences(words, rows, spacing)
    sizes = np.diff(starts)
    low = 1
    while len(places):
        high = 2 * max(low, spacing)
        near = places[distance < high]
        row = rows[near]
        number = (near - starts[row]) // spacing
        # Of a stretch that goes on for `spacing` words at least, each boundary in it has a recurrence at most so far before it.
        found = np.unique(np.concatenate([row << 32 | number, row << 32 | (number + 1)]))
        row, at = found >> 32, (found & 0xFFFFFFFF) * spacing
        inside = at < sizes[row]
        for i, b in zip(row[inside].tolist(), at[inside].tolist(), strict=True):
            yield i, b, spacing, low, high
        low, spacing = high, high
        wide = sizes[rows[places]] >= 2 * low
        places, distance = places[wide], distance[wide]


def z_function(words: Sequence[int]) -> list[int]:
    """For each place, how many words from there on equal the first ones."""
    n = len(words)
    z = [n] * n
    left = right = 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and words[k] == words[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def fragments(words: list[int], before: int, spacing: int, low: int, high: int, least: int) -> Iterator[tuple[int, int, int]]:
    """Periods from `low` to below `high` that hold around a boundary: period, and how far words before and after it agree.

    `before` words of the tile lie before the boundary. A period is left out if its words
    are themselves a repetition, since a shorter period then holds there, and if what agrees
    is too short for a run and ends within the tile.
    """
    after = z_function(words[before:])
    high = min(high, len(after))
    back = z_function(words[:before][::-1] + [-1] + words[: before + high][::-1])
    smallest, reach = 1, 0
    for p in range(1, high):
        # The smallest period of the p words after the boundary.
        while reach < p:
            if smallest >= p:
                reach = p
            elif smallest + after[smallest] >= p:
                reach = smallest + after[smallest]
            else:
                smallest += 1
        if p < low:
            continue
        ahead = min(after[p], spacing)
        behind = min(back[before + 1 + high - p], spacing) if before else 0
        if not ahead + behind or (smallest < p and p % smallest == 0):
            continue
        if ahead == spacing or behind == spacing or ahead + behind >= max(p, least - p):
            yield p, behind, ahead


def packed(words: np.ndarray) -> bytes:
    """The words of a tile, numbered anew in one byte each if 256 numbers do, behind a byte that tells their width."""
    numbers: dict[int, int] = {}
    own = [numbers.setdefault(w, len(numbers)) for w in words.tolist()]
    width = 1 if len(numbers) <= 256 else 2 if len(numbers) <= 65536 else 4
    return bytes([width]) + np.array(own, f"<u{width}").tobytes()


def unpacked(tile: bytes) -> list[int]:
    return np.frombuffer(tile, f"<u{tile[0]}", offset=1).tolist()


def coded_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of texts: the first one's number, all words as numbers, the row of each word and where rows start."""
    for i, j in slices(text_bytes(texts)[1], SLICE_BYTES):
        lists = pc.ascii_split_whitespace(texts.slice(i, j - i))
        flat, rows = lists.flatten(), pc.list_parent_indices(lists)
        full = pc.not_equal(flat, "")
        rows = rows.filter(full).to_numpy()
        yield i, flat.filter(full).dictionary_encode().indices.to_numpy().astype("<i4"), rows, np.searchsorted(rows, np.arange(j - i + 1))


def may_repeat(text: Column, least: int) -> Column:
    """False only for texts without any run."""

    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), bool)
        for i, words, rows, starts in coded_words(as_text(texts)):
            out[i + rows[recurrences(words, rows, -(-least // 2))[0]]] = True
        return pa.array(out)

    # Not moved into other steps by the planner, where it would compute the text again.
    return found.asNondeterministic()(text)


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """All runs of the texts in docs (columns key and text): key, start, length and period, in words."""

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, words, rows, starts in coded_words(as_text(batch.column("text"))):
                found = [(i + r, b, s, low, high, packed(words[max(starts[r], starts[r] + b - s) : min(starts[r + 1], starts[r] + b + s + high)])) for r, b, s, low, high in live_tiles(words, rows, starts, least)]
                for k in range(0, len(found), 4096):
                    row, *columns = zip(*found[k : k + 4096], strict=True)
                    yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row)), *[pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 4 + [pa.binary()], strict=True)]], ["key", "at", "spacing", "low", "high", "words"])

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, period, begin, end = [], [], [], []
            for i, (at, spacing, low, high, words) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("at", "spacing", "low", "high", "words")], strict=True)):
                for p, behind, ahead in fragments(unpacked(words), min(at, spacing), spacing, low, high, least):
                    row.append(i)
                    period.append(p)
                    begin.append(at - behind)
                    end.append(at + ahead)
            yield pa.RecordBatch.from_arrays([batch.column("key").take(pa.array(row, pa.int64())), *[pa.array(x, pa.int64()) for x in (period, begin, end)]], ["key", "period", "begin", "end"])

    key = docs.schema["key"].dataType.simpleString()
    tiled = docs.select("key", "text").mapInArrow(tiles, f"key {key}, at int, spacing int, low int, high int, words binary")
    found = tiled.repartition("key", "at", "low").mapInArrow(solved, f"key {key}, period long, begin long, end long")
    # Fragments that overlap or touch belong to one stretch.
    own = Window.partitionBy("key", "period").orderBy("begin", "end")
    gap = F.col("begin") > F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    stretch = F.sum(F.when(gap, 1).otherwise(0)).over(own.rowsBetween(Window.unboundedPreceding, 0))
    joined = found.withColumn("stretch", stretch).groupBy("key", "period", "stretch").agg(F.min("begin").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    return joined.select("key", "start", length.alias("length"), "period").where((F.col("length") >= least) & (F.col("length") >= 2 * F.col("period")))


@F.arrow_udf(StringType())
def without_repeats(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Words joined by one space, without those after the first period of a run."""
    out = []
    for text, own in zip(as_text(texts), runs, strict=True):
        words = text.as_buffer().to_pybytes().split()
        if own.is_valid:
            change = np.zeros(len(words) + 1, np.int64)
            start, length, period = (own.values.field(c).to_numpy() for c in ("start", "length", "period"))
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        out.append(b" ".join(words).decode())
    return pa.array(out, pa.string())


def with_periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Adds runs (structs of start, length and period, in order) and collapsed, the text with each run cut to one period."""
    key = F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), "text").cast("binary")))
    runs = periodic_runs(docs.select(key.alias("key"), "text"), least)
    runs = runs.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("_runs"))
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    none_type = "array<struct<start:bigint,length:bigint,period:bigint>>"
    none = F.array().cast(none_type)
    marked = docs.withColumn("_may", may_repeat(F.col("text"), least))
    # Only texts in which words recur meet the runs; the others are done where they are read.
    found = marked.where("_may").withColumn("_key", key).join(written(runs, "runs").withColumnRenamed("key", "_key"), "_key", "left").drop("_key")
    found = found.unionByName(marked.where("NOT _may").withColumn("_runs", F.lit(None).cast(none_type)))
    return found.select(*kept, F.coalesce("_runs", none).alias("runs"), without_repeats("text", "_runs").alias("collapsed"))
