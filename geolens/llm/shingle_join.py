"""Links between documents whose word shingles are nearly the same, found by an exact set join.

Two sets are linked if their Jaccard similarity reaches the threshold. A set may then lack
only a few of its partner's shingles, so in one order of all shingles, partners share
something near the start of both: the prefix. Shingles that many documents hold say little
there. They come last in the order and are indexed as combinations of two, which must lie
in the same of many small cells, while rare shingles are indexed alone. The prefix grows
by one shingle for each cell it touches, as a cell with one common shingle gives no
combination. Which shingles are frequent is told by counters over all documents, a fixed
number of them, that many shingles share; they change the work, never the links.

Under each index key, the set that shares most of its keys leads. All others are compared
with it, which settles groups of near copies with one comparison for each member. What is
left are pairs of different components under one key, one of them not in its leader's
component. They are all looked at too. Before the sets themselves are compared, parities
of hashed shingles give a lower bound for the number of shingles in which two sets differ.

A null text counts as empty. An empty set is linked with nothing. Equal sets count as one
throughout. Rows that share an id are one document, linked to all that one of them is
linked to. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from geolens.llm.arrow_text import as_text, pieces, slices, text_bytes
from geolens.llm.components import component_labels
from geolens.llm.storage import Scratch, written
from geolens.llm.word_shingles import mixed

THRESHOLD = 0.85
WORDS = 4
COUNTERS = 1 << 18
#: Shingles of a set for each cell, at its least size.
CELL_SHINGLES = 8
SLICE_BYTES = 2 << 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for i, j in slices(text_bytes(texts)[1], SLICE_BYTES):
        data, at = text_bytes(texts.slice(i, j - i))
        lists = pc.ascii_split_whitespace(pieces(data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8), at))
        flat, rows = lists.flatten(), pc.list_parent_indices(lists)
        full = pc.not_equal(flat, "")
        coded, rows = flat.filter(full).dictionary_encode(), rows.filter(full).to_numpy()
        names = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
        key, size = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)
        for k in range(min(words, len(rows))):
            n = len(rows) - k
            same = rows[:n] == rows[k:]
            key[:n] = np.where(same, mixed(key[:n] * _SPREAD + names[k:]), key[:n])
            size[:n] += same
        whole = size == words
        whole[np.searchsorted(rows, np.unique(rows))] = True
        key, rows = mixed(key + size)[whole], rows[whole]
        ends = np.searchsorted(rows, np.arange(j - i + 1))
        for k in range(j - i):
            yield np.unique(key[ends[k] : ends[k + 1]])


def frequent_counters(docs: DataFrame, words: int) -> np.ndarray:
    """Which counters hold clearly more shingles than chance gives: a fixed number of marks for any size of input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in shingle_sets(as_text(batch.column("text")), words):
                np.add.at(total, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["counter", "n"])

    counted = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS)
    total[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    return total > total.mean() + 6 * np.sqrt(total.mean()) + 1


def index_keys(shingles: np.ndarray, often: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of a set, of which it shares at least one with every set that it is linked to."""
    least = int(np.ceil(threshold * len(shingles) - 1e-9))
    needed = len(shingles) - least + 1
    rare, common = shingles[~often], shingles[often]
    if len(rare) >= needed or not len(common):
        return rare[:needed]
    keys = [rare]
    # Partners may differ in size, so a set takes the cells of each size class that a smaller partner can have.
    for size in {len(shingles).bit_length(), least.bit_length()}:
        cell = (common >> np.uint64(20)) % np.uint64(max(1, (1 << size - 1) // CELL_SHINGLES))
        again = np.ones(len(common), np.int64)
        again[np.unique(cell, return_index=True)[1]] = 0
        end = np.searchsorted(np.cumsum(again), needed - len(rare)) + 1
        order = np.argsort(cell[:end], kind="stable")
        own, cell = common[:end][order], cell[:end][order]
        for gap in range(1, len(own)):
            both = cell[gap:] == cell[:-gap]
            if not both.any():
                break
            keys.append(mixed(mixed(own[:-gap][both] + np.uint64(size)) * _SPREAD + own[gap:][both]))
    return np.concatenate(keys)


def parities(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of shingles fall on them: about one bit for each shingle, 512 at least."""
    width = 1 << max(9, len(shingles).bit_length() - 1)
    odd = np.bincount((shingles >> np.uint64(8)).astype(np.int64) & width - 1, minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(size_a: Column, bits_a: Column, size_b: Column, bits_b: Column, threshold: float) -> Column:
    """False only for sets that differ too much, by their sizes and parities."""

    def fitted(bits: Column, other: Column) -> Column:
        # A set of twice the other's number of bits: those that fall together there are added up.
        half = (F.size(bits) / 2).cast("int")
        first, second = F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half)
        return F.when(F.size(bits) > F.size(other), F.zip_with(first, second, lambda a, b: a.bitwiseXOR(b))).otherwise(bits)

    apart = F.zip_with(fitted(bits_a, bits_b), fitted(bits_b, bits_a), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    most = (1 - threshold) / (1 + threshold) * (size_a + size_b) + 1e-6
    return (F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b) - 1e-6) & (F.aggregate(apart, F.lit(0), lambda total, x: total + x) <= most)


@F.arrow_udf(LongType())
def common_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """How many hashes two packed sets share."""
    return pa.array([len(np.intersect1d(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), assume_unique=True)) for pair in zip(left, right, strict=True)], pa.int64())


class _Join:
    """The tables that both searches for links use."""

    def __init__(self, docs: DataFrame, words: int, threshold: float, scratch: Scratch):
        self.docs, self.words, self.threshold, self.scratch = docs, words, threshold, scratch

    def sketched(self) -> DataFrame:
        """doc_id, and of its set: digest, size, parities and index keys."""
        words, threshold = self.words, self.threshold
        marks = self.docs.sparkSession.sparkContext.broadcast(frequent_counters(self.docs, words))

        @F.arrow_udf("digest binary, size long, bits array<long>, keys array<long>")
        def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                digests, sizes, bits, keys = [], [], [], []
                for own in shingle_sets(as_text(batch), words):
                    often = marks.value[(own % np.uint64(COUNTERS)).astype(np.int64)]
                    digests.append(own.tobytes())
                    sizes.append(len(own))
                    bits.append(parities(own))
                    keys.append(index_keys(own, often, threshold).view(np.int64))
                yield pa.StructArray.from_arrays([pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), *[pa.array(x, pa.list_(pa.int64())) for x in (bits, keys)]], ["digest", "size", "bits", "keys"])

        rows = self.docs.select("doc_id", sketch("text").alias("_s"))
        return rows.select("doc_id", F.unhex(F.sha2("_s.digest", 256)).alias("digest"), "_s.size", "_s.bits", "_s.keys")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (columns a and b) whose sets are similar enough."""
        words = self.words

        @F.arrow_udf("binary")
        def packed(texts: pa.Array) -> pa.Array:
            return pa.array([own.tobytes() for own in shingle_sets(as_text(texts), words)], pa.binary())

        ids = self.scratch.written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
        sets = self.scratch.written(self.docs.join(ids, "doc_id", "left_semi").select("doc_id", packed("text").alias("set")), "sets")
        one, two = (sets.select(F.col("doc_id").alias(n), F.col("set").alias(f"set_{n}")) for n in "ab")
        both = pairs.join(one, "a").join(two, "b")
        shared = both.select("a", "b", ((F.length("set_a") + F.length("set_b")) / 8).alias("sizes"), common_shingles("set_a", "set_b").alias("n"))
        return self.scratch.written(shared.where(F.col("n") >= self.threshold * (F.col("sizes") - F.col("n")) - 1e-6).select("a", "b"), "links")


def linked_components(docs: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the least doc_id that links lead to."""
    if not 2 / 3 <= threshold <= 1:
        raise ValueError("combinations of two need a threshold from 2/3 to 1")
    docs = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        join = _Join(docs, words, threshold, scratch)
        sketches = scratch.written(join.sketched(), "sketches")
        sets = sketches.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), *[F.any_value(c).alias(c) for c in ("size", "bits", "keys")])
        sets = scratch.written(sets, "sets")

        # Dealt out by key once, for counting the sets of each key and for picking the shared keys.
        index = sets.select("id", F.explode("keys").alias("key")).repartition("key")
        shared = index.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
        index = scratch.written(index.join(shared, "key"), "index")
        rank = index.groupBy("id").agg(F.count("*").alias("n")).join(sets, "id").select("id", (F.col("n") / F.size("keys")).alias("rank"))
        leaders = index.join(rank, "id").groupBy("key").agg(F.max_by("id", F.struct("rank", -F.col("id"))).alias("leader"))
        leaders = scratch.written(leaders, "leaders")

        known = sets.select("id", "size", "bits")
        one, two = (known.select(*[F.col(c).alias(f"{c}_{n}") for c in known.columns]) for n in "ab")
        near = may_link(*[F.col(c) for c in ("size_a", "bits_a", "size_b", "bits_b")], threshold)
        pair = [F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")]
        led = index.join(leaders, "key").where("id != leader").select(F.least("id", "leader").alias("id_a"), F.greatest("id", "leader").alias("id_b")).distinct()
        tried = scratch.written(led.join(one, "id_a").join(two, "id_b").where(near).select(*pair), "led")
        labels = scratch.written(index.select(F.col("id").alias("node"), F.col("id").alias("label")).distinct(), "labels")
        labels = component_labels(join.links(tried), labels, scratch)

        placed = index.join(labels, index["id"] == labels["node"]).select("key", "id", "label")
        first = leaders.join(labels, leaders["leader"] == labels["node"]).select("key", F.col("label").alias("first"))
        apart = placed.join(first, "key").withColumn("other", F.col("label") != F.col("first"))
        mixed_keys = apart.where("other").select("key").distinct()
        apart = scratch.written(apart.join(mixed_keys, "key").join(known, "id"), "apart")
        apart = apart.repartition("key")
        one, two = (apart.select("key", *[F.col(c).alias(f"{c}_{n}") for c in ("id", "label", "other", "size", "bits")]) for n in "ab")
        # Of two components, one at least is not the leader's.
        rest = one.where("other_a").join(two, "key").where((F.col("label_a") != F.col("label_b")) & (~F.col("other_b") | (F.col("id_a") < F.col("id_b"))) & near)
        rest = scratch.written(rest.select(*pair).distinct().join(tried, ["a", "b"], "left_anti"), "rest")
        labels = component_labels(join.links(rest), labels, scratch)

        own = sets.select("digest", "id").join(labels, F.col("id") == F.col("node"), "left").select("digest", F.coalesce("label", "id").alias("component"))
        found = sketches.join(own, "digest", "left").groupBy("doc_id")
        return written(found.agg(F.max("size").alias("n_shingles"), F.coalesce(F.min("component"), F.col("doc_id")).alias("component_id")), "components")
