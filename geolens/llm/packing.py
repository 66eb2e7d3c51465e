"""Packing: documents of token ids into as few training sequences as possible.

Every text becomes token ids and an end id. Only texts longer than a sequence are
cut. Pieces are packed by bin completion: the largest piece left opens a sequence,
and the search tries the undominated sets of others that fill it. Best-fit packing
gives the first solution. Branch and bound improves on it while a bound on wasted
space allows a better one, for a bounded number of steps; then the best one found
stands. Every piece is always placed.

Pieces are packed in random groups of about `GROUP_PIECES`, each of which leaves less
than one sequence unfilled if packed perfectly. A null text counts as empty: one
piece that holds the end id alone. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from geolens.llm.storage import written
from geolens.llm.tokenizing import encoder, read_tokenizer

GROUP_PIECES = 50_000
#: Steps of branch and bound for each group of pieces.
MOST_STEPS = 20_000


def token_pieces(df: DataFrame, tokenizer_file: str, end_id: int, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length and ids_crc32 of its ids as little-endian unsigned 32-bit numbers."""
    spec = df.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(spec.value)
        end = np.array([end_id], "<u4")
        for batch in batches:
            rows = []
            for row, ids in enumerate(tokens.encode(batch.column(1))):
                ids = np.concatenate([ids.astype("<u4", copy=False), end])
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((row, piece, start, len(part), zlib.crc32(part)))
            row, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(rest[0].astype(np.int32)), *map(pa.array, rest[1:])]
            yield pa.RecordBatch.from_arrays(columns, names=["_key", "piece", "start", "length", "ids_crc32"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key).alias("_key"), text).mapInArrow(cut, f"_key {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("_key", key)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each size, largest first, goes to the fullest bin that still has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for size in sorted(sizes, reverse=True):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(size)
        else:
            room, at = capacity, len(bins)
            bins.append([size])
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def fillings(room: int, sizes: list[int], counts: dict[int, int], most_waste: int, branches: int = 4) -> list[list[int]]:
    """Undominated ways to fill `room`, least waste first.

    sizes: distinct sizes in ascending order. A filling is dominated if a size in it
    could be exchanged for a larger one left over that still fits, so only maximal
    fillings are kept, and of two with the same waste the one of fewer, larger sizes.
    """
    found: dict[int, list[int]] = {}
    tries = [0]

    def extend(left: int, top: int, chosen: list[int]) -> None:
        tries[0] += 1
        k = bisect_right(sizes, left, 0, top) - 1
        while k >= 0 and counts[sizes[k]] <= chosen.count(sizes[k]):
            k -= 1
        if k < 0:
            if left <= most_waste and (left not in found or len(chosen) < len(found[left])):
                found[left] = chosen[:]
            return
        for size in sizes[max(0, k - branches + 1) : k + 1][::-1]:
            if 0 in found or tries[0] > 64:
                return
            if counts[size] > chosen.count(size):
                extend(left - size, bisect_right(sizes, size), [*chosen, size])

    extend(room, len(sizes), [])
    return [found[waste] for waste in sorted(found)]


def complete_bins(sizes: list[int], capacity: int, most_steps: int = MOST_STEPS) -> list[list[int]]:
    """Bins of the given sizes, as few as the search finds."""
    best, total = best_fit(sizes, capacity), sum(sizes)
    counts = Counter(sizes)
    left = sorted(counts)  # distinct sizes that still need a bin
    bins: list[list[int]] = []
    untried: list[list[list[int]]] = []  # for each bin, its other fillings
    waste, steps = 0, 0

    def put(filling: list[int], sign: int) -> None:
        for size in filling:
            if sign > 0 and not counts[size]:
                insort(left, size)
            counts[size] += sign
            if sign < 0 and not counts[size]:
                del left[bisect_right(left, size) - 1]

    while len(best) > math.ceil(total / capacity) and steps < most_steps:
        steps += 1
        if not left:
            best = bins
            break
        largest = left[-1]
        put([largest], -1)
        # A solution with one bin less than the best may waste this much more.
        spare = (len(best) - 1) * capacity - total - waste
        choices = [[largest, *rest] for rest in fillings(capacity - largest, left, counts, spare)]
        put([largest], 1)
        while not choices and bins:
            undone = bins.pop()
            put(undone, 1)
            waste -= capacity - sum(undone)
            choices = untried.pop()
        if not choices:
            break
        put(choices[0], -1)
        waste += capacity - sum(choices[0])
        bins.append(choices[0])
        untried.append(choices[1:])
    return best


def packed(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset, the place in that sequence, to pieces that have a length."""
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    names = pieces.columns

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("length", ascending=False, kind="stable").reset_index(drop=True)
        lengths = rows["length"].to_numpy()
        bins = complete_bins(lengths.tolist(), capacity)
        size = np.fromiter((s for b in bins for s in b), np.int64, len(rows))
        sequence = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        offset = np.cumsum(size)
        offset -= size
        offset -= np.repeat(offset[np.flatnonzero(np.diff(sequence, prepend=-1))], [len(b) for b in bins])
        order = np.argsort(-size, kind="stable")  # places by size, as the rows are
        rows["sequence_id"] = rows["_group"] + groups * sequence[order]
        rows["offset"] = offset[order]
        return rows[[*names, "sequence_id", "offset"]]

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.withColumn("_group", F.pmod(F.xxhash64(*names), F.lit(groups))).groupBy("_group").applyInPandas(pack, schema)


def pack_documents(df: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a text, with its ids' checksum and its place in a sequence."""
    pieces = written(token_pieces(df, tokenizer_file, end_id, capacity, key, text), "token_pieces")
    return packed(pieces, capacity)
