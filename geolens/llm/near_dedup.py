"""Near-duplicate documents by ProbMinHash, banding and verification.

Every text is a set of five-word shingles. Each shingle sends arrivals of a Poisson
process, at a rate equal to its weight, to random registers, and a register keeps the
shingle that arrived first. All weights are one, however often a shingle occurs, so two
texts agree in a register with the probability of the Jaccard similarity of their sets,
by which links are judged too. A text stops as soon as no later arrival can win a register.

Registers are grouped into bands, and texts that agree in a band share a bucket. In
each bucket every text is compared with the one of the least id, which settles most
buckets. In the others, `remaining_links` finds every link between classes that is
left, and compares only texts that share what is rare in their bucket. A link
needs a Jaccard similarity of the shingle sets of at least the threshold. Classes are
the connected components of the links. Exact copies count as one text throughout.

Null texts count as empty, and texts under five words have only exact copies. Rows
that share an id count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegerType, StructType

from geolens.llm.arrow_text import as_text, slices, text_bytes
from geolens.llm.components import component_labels
from geolens.llm.storage import Scratch, written
from geolens.llm.word_shingles import mixed, shingle_counts

THRESHOLD = 0.8
BANDS = 20
BAND_REGISTERS = 5
SLICE_BYTES = 2 << 20
#: Texts from which the centre of a large bucket is made; smaller buckets use an eighth of theirs.
CENTRE_TEXTS = 32
#: How often texts are compared with leaders before the search for all links that are left.
LEADER_ROUNDS = 3


def prob_min_hash(rows: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """For each text, the shingle that arrives first in each register (0 for texts without shingles)."""
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    time, arrival = np.zeros(len(rows)), np.zeros(1, np.uint64)
    while len(rows):
        arrival += np.uint64(0x9E3779B97F4A7C15)
        chance = mixed(shingles + arrival)
        time = time - np.log(((chance >> np.uint64(20)) + np.uint64(1)) * 2.0**-44) / weights
        place = rows * registers + (chance & np.uint64((1 << 20) - 1)).astype(np.int64) % registers
        np.minimum.at(first, place, time)
        won = time == first[place]
        winner[place[won]] = shingles[won]
        latest = first.reshape(texts, registers).max(axis=1)
        going = time < latest[rows]
        rows, shingles, weights, time = rows[going], shingles[going], weights[going], time[going]
    return winner.reshape(texts, registers)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One hash per band of registers."""
    parts = signatures.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def sketched(docs: DataFrame) -> DataFrame:
    """Rows of doc_id, digest of the text, its band keys (none without shingles) and its shingle set as packed 32-bit hashes."""

    @F.arrow_udf("bands array<long>, shingles binary")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = as_text(batch)
            bands: list[np.ndarray] = []
            sets: list[bytes] = []
            for i, j in slices(text_bytes(texts)[1], SLICE_BYTES):
                rows, shingles, _ = shingle_counts(texts.slice(i, j - i))
                keys = band_keys(prob_min_hash(rows, shingles, np.ones(len(rows)), j - i, BANDS * BAND_REGISTERS), BANDS)
                ends = np.searchsorted(rows, np.arange(j - i + 1))
                short = (shingles >> np.uint64(12)).astype("<u4")
                for k in range(j - i):
                    own = short[ends[k] : ends[k + 1]]
                    bands.append(keys[k] if len(own) else keys[k][:0])
                    sets.append(own.tobytes())
            yield pa.StructArray.from_arrays([pa.array(bands, pa.list_(pa.int64())), pa.array(sets, pa.binary())], ["bands", "shingles"])
        pa.default_memory_pool().release_unused()

    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")
    return docs.select("doc_id", digest, sketch("text").alias("_sketch")).select("doc_id", "digest", "_sketch.*")


@F.arrow_udf(DoubleType())
def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    """Similarity of two packed, sorted sets."""
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = (np.frombuffer(x.as_buffer(), "<u4") for x in (a, b))
        both = np.concatenate([a, b])
        both.sort()
        common = int((both[1:] == both[:-1]).sum())
        out.append(common / max(1, len(both) - common))
    return pa.array(out, pa.float64())


@F.arrow_udf(StructType().add("shingles", BinaryType()).add("counts", BinaryType()))
def profile(samples: pa.Array) -> pa.Array:
    """The shingles of some sets, and in how many of the sets each occurs: as a share of 250, so that over 125 is a majority."""
    out = []
    for sets in samples:
        found, n = np.unique(np.frombuffer(b"".join(x.as_py() for x in sets.values), "<u4"), return_counts=True)
        out.append((found.tobytes(), (250 * n // len(sets.values)).astype(np.uint8).tobytes()))
    return pa.StructArray.from_arrays([pa.array([x[k] for x in out], pa.binary()) for k in (0, 1)], ["shingles", "counts"])


@F.arrow_udf(StructType().add("size", IntegerType()).add("differences", ArrayType(IntegerType())))
def from_centre(sets: pa.Array, shingles: pa.Array, counts: pa.Array) -> pa.Array:
    """Size of each set, and the shingles that only the set or only its bucket's centre has, rare ones first."""
    sizes, out = [], []
    for own, known, count in zip(sets, shingles, counts, strict=True):
        own = np.frombuffer(own.as_buffer(), "<u4")
        known, count = (np.frombuffer(x.as_buffer() if x.is_valid else b"", t) for x, t in ((known, "<u4"), (count, np.uint8)))
        apart = np.setxor1d(own, known[count > 125])
        at = np.minimum(np.searchsorted(known, apart), max(0, len(known) - 1))
        often = np.where(known[at] == apart, count[at], 0) if len(known) else np.zeros(len(apart), np.uint8)
        sizes.append(len(np.unique(own)))
        out.append(apart[np.lexsort((apart, often))].view("<i4"))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(out, pa.list_(pa.int32()))], ["size", "differences"])


def similarities(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Columns a, b and similarity for pairs of texts."""
    one, two = (sets.select(F.col("doc_id").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", jaccard("set_a", "set_b").alias("similarity"))


def may_link(one: Callable[[str], Column], two: Callable[[str], Column], threshold: float) -> Column:
    """Whether two texts of different classes that share a difference can be similar, by their sizes and by what else they can share.

    A text's differences have one order throughout a bucket. If the shared one is the first
    that both hold, they share no more than either has `left` from there on.
    """
    sizes = F.least(one("size"), two("size")) >= threshold * F.greatest(one("size"), two("size")) - 1e-6
    return sizes & (one("label") != two("label")) & (one("excess") + two("excess") <= 2 * F.least(one("left"), two("left")) + 1e-6)


def open_keys(rare: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """The rows of keys that still hold several classes, with their class and a leader of the key, another one each turn."""
    columns = ["text_id", "size", "excess", "left", "label"]
    placed = rare.select("key", *columns[:4]).join(labels, F.col("text_id") == F.col("node")).select("key", *columns)
    leader = F.min_by(F.struct(*columns), F.xxhash64("text_id", F.lit(turn))).alias("leader")
    state = placed.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), leader)
    return placed.join(state.where("low < high").select("key", "leader"), "key")


def remaining_links(buckets: DataFrame, labels: DataFrame, sets: DataFrame, tried: DataFrame, threshold: float, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """All links that are left between classes with texts in one bucket: those yet to be joined, and the labels after the others.

    Two sets x and y are similar if they differ in at most r * (|x| + |y|) shingles, with
    r = (1 - threshold) / (1 + threshold). Each bucket has a centre, the shingles that
    most of a sample of its texts hold. Let the excess of x be the number of its
    differences from the centre less r * |x|. Then x and y are similar only if they share
    at least half the sum of their excesses in differences, and surely if that sum is not
    positive. So the text nearest to the centre is linked to all with which its sum is not
    positive, and any other link shares one of the rarest differences of both texts. This
    holds for every centre; a good one only leaves fewer pairs to compare.

    Texts that share a rare difference are first compared with one leader of it. This joins
    most classes at a cost in proportion to the texts. What is left is then compared pair by pair.
    """
    r = (1 - threshold) / (1 + threshold)
    placed = buckets.join(labels, buckets["text_id"] == labels["node"]).select("bucket", "text_id", "label")
    # The only pair of a bucket of two has been compared, and buckets of the same texts count once.
    state = placed.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("text_id")).alias("texts"))
    state = state.where("low < high AND n > 2").groupBy("n", "texts").agg(F.min("bucket").alias("bucket"))
    members = scratch.written(placed.join(state.select("bucket", "n"), "bucket").select("bucket", "text_id", "n"), "open")
    own = sets.select(F.col("doc_id").alias("text_id"), "shingles")

    sample = members.where(F.pmod(F.xxhash64("bucket", "text_id"), F.greatest("n", F.lit(8 * CENTRE_TEXTS))) < CENTRE_TEXTS)
    centres = sample.join(own, "text_id").groupBy("bucket").agg(F.collect_list("shingles").alias("sample"))
    centres = scratch.written(centres.select("bucket", profile("sample").alias("centre")), "centres")
    apart = members.join(own, "text_id").join(centres, "bucket", "left")
    apart = apart.select("bucket", "text_id", from_centre("shingles", "centre.shingles", "centre.counts").alias("_apart")).select("bucket", "text_id", "_apart.*")
    apart = scratch.written(apart.withColumn("excess", F.size("differences") - r * F.col("size")), "differences")

    nearest = apart.groupBy("bucket").agg(F.min(F.struct("excess", "text_id")).alias("nearest"))
    apart = apart.join(nearest, "bucket").withColumn("sum", F.col("excess") + F.col("nearest.excess"))
    sure = apart.where("sum <= 1e-6 AND text_id != nearest.text_id")
    links = scratch.written(sure.select(F.least("text_id", "nearest.text_id").alias("a"), F.greatest("text_id", "nearest.text_id").alias("b")).distinct(), "sure")
    labels = component_labels(links, labels, scratch)

    classes = apart.join(labels, apart["text_id"] == labels["node"]).groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    apart = apart.join(classes.where("low < high").select("bucket"), "bucket")
    # Texts linked to the nearest one can only gain links to texts whose excess is above the negative of its own.
    least = F.when(F.col("sum") > 1e-6, F.col("sum")).otherwise(F.col("excess") - F.col("nearest.excess")) / 2
    reach = F.size("differences") + 1 - F.greatest(F.lit(1), F.ceil(least - 1e-6))
    rare = apart.where(reach > 0).withColumn("all", F.size("differences"))
    rare = rare.select("bucket", "text_id", "size", "excess", "all", F.posexplode(F.slice("differences", F.lit(1), reach.cast("int"))).alias("place", "shingle"))
    rare = scratch.written(rare.select(F.xxhash64("bucket", "shingle").alias("key"), "text_id", "size", "excess", (F.col("all") - F.col("place")).alias("left")), "rare")

    for turn in range(LEADER_ROUNDS):
        rare = scratch.written(open_keys(rare, labels, turn), "open")
        led = rare.select("text_id", F.col("leader.text_id").alias("leader_id"), may_link(F.col, lambda c: F.col(f"leader.{c}"), threshold).alias("near")).where("near")
        led = led.select(F.least("text_id", "leader_id").alias("a"), F.greatest("text_id", "leader_id").alias("b")).distinct()
        compared = scratch.written(similarities(led.join(tried, ["a", "b"], "left_anti"), sets), "led")
        tried = tried.select("a", "b").union(compared.select("a", "b"))
        found = compared.where(F.col("similarity") >= threshold)
        if found.isEmpty():
            break
        labels = component_labels(found, labels, scratch)

    rare = scratch.written(open_keys(rare, labels, LEADER_ROUNDS), "open")
    one, two = (rare.select("key", *[F.col(c).alias(f"{c}_{n}") for c in ("text_id", "size", "excess", "left", "label")]) for n in "ab")
    near = (F.col("text_id_a") < F.col("text_id_b")) & may_link(lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"), threshold)
    pairs = one.join(two, "key").where(near).select(F.col("text_id_a").alias("a"), F.col("text_id_b").alias("b")).distinct()
    compared = scratch.written(similarities(pairs.join(tried, ["a", "b"], "left_anti"), sets), "compared")
    return compared.where(F.col("similarity") >= threshold), labels


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id and class_id, the least doc_id of its class."""
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.written(sketched(docs.select("doc_id", "text")), "sketches")
        copies = scratch.written(sketches.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.any_value("bands").alias("bands")), "texts")

        members = copies.select("text_id", F.explode("bands").alias("bucket"))
        shared = members.groupBy("bucket").agg(F.min("text_id").alias("a"), F.max("text_id").alias("b")).where("a < b")
        buckets = scratch.written(members.join(shared.select("bucket"), "bucket"), "buckets")
        suspects = buckets.select(F.col("text_id").alias("doc_id")).distinct()
        sets = scratch.written(sketches.select("doc_id", "shingles").join(suspects, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "suspects")

        labels = scratch.written(suspects.select(F.col("doc_id").alias("node"), F.col("doc_id").alias("label")), "labels")
        leaders = buckets.groupBy("bucket").agg(F.min("text_id").alias("a"))
        pairs = buckets.join(leaders, "bucket").where("a < text_id").select("a", F.col("text_id").alias("b")).distinct()
        tried = scratch.written(similarities(pairs, sets), "compared")
        labels = component_labels(tried.where(F.col("similarity") >= threshold), labels, scratch)
        found, labels = remaining_links(buckets, labels, sets, tried, threshold, scratch)
        labels = component_labels(found, labels, scratch)

        classes = copies.select("digest", "text_id").join(labels, F.col("text_id") == F.col("node"), "left")
        classes = classes.select("digest", F.coalesce("label", "text_id").alias("class_id"))
        found = sketches.select("doc_id", "digest").join(classes, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
        return written(found, "classes")
