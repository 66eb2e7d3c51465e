"""Benchmark decontamination: finds test items that stand inside documents.

An item counts as found if a document holds at least `threshold` of its distinct
five-word shingles, however long the document is. Items are partitioned by size, in
powers of two. Within a partition each item is represented by its smallest shingle
hashes, its MinHash sketch for containment. The sketch is one longer than the number
of shingles that the largest item of the partition may lack, so a document that holds
enough of an item always holds a part of its sketch and no match is lost. Documents
that hit a sketch are candidates. They are verified with the shingles themselves.

Everything runs as DataFrame operations. Only sketches and the items' shingles are
small enough to be broadcast, and Spark does so only if their written size allows it.

Null texts and those under five words have no shingles: they are never found and hold
nothing. Items that repeat are found each by its own id. Empty tables give an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geolens.llm.storage import written

WORDS = 5
THRESHOLD = 0.8


def words_of(text: Column) -> Column:
    """The text's words, parted by ASCII white space."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def with_words(df: DataFrame, key: str) -> DataFrame:
    """Rows of the key and the words. Shingles read them as a column, so that a text is split once and not for each shingle."""
    return df.select(key, words_of(F.col("text")).alias("words"))


def _windows(words: Column, make) -> Column:
    """`make` applied to each run of WORDS neighbouring words."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WORDS - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: make(first, *[F.get(words, i + k) for k in range(1, WORDS)]))


def shingle_hashes(words: Column) -> Column:
    return _windows(words, F.xxhash64)


def shingle_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per shingle of each text: the key, its words w0 to w4 and their hash."""
    names = [f"w{k}" for k in range(WORDS)]
    shifted = [F.slice("words", F.lit(1 + k), F.greatest(F.size("words"), F.lit(1))).alias(name) for k, name in enumerate(names)]
    runs = with_words(df, key).select(key, F.explode(F.arrays_zip(*shifted)).alias("run")).select(key, "run.*")
    return runs.where(F.col(names[-1]).isNotNull()).withColumn("hash", F.xxhash64(*names))


def sketches(items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size class needs: rows of item_id and hash."""
    hashed = with_words(items, "item_id").select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("words")))).alias("hashes"))
    most = F.pow(2.0, F.ceil(F.log2(F.size("hashes"))))
    length = F.floor(F.round((1 - threshold) * most, 6)).cast("int") + 1
    return hashed.where(F.size("hashes") > 0).select("item_id", F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"))


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Rows of doc_id, item_id, n_shingles (of the item), n_found and containment, for every item that a document holds."""
    texts = docs.select("doc_id", "text")
    small = written(sketches(items, threshold), "item_sketches")
    candidates = written(shingle_rows(texts, "doc_id").select("doc_id", "hash").join(small, "hash").select("doc_id", "item_id").distinct(), "item_candidates")

    run = [f"w{k}" for k in range(WORDS)]
    wanted = written(shingle_rows(items, "item_id").select("item_id", *run).distinct(), "item_shingles")
    sizes = wanted.groupBy("item_id").agg(F.count("*").alias("n_shingles"))
    suspects = texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    held = shingle_rows(suspects, "doc_id").select("doc_id", *run).join(wanted, run).select("doc_id", "item_id", *run).distinct()
    found = held.groupBy("doc_id", "item_id").agg(F.count("*").alias("n_found")).join(sizes, "item_id")
    share = F.col("n_found") / F.col("n_shingles")
    return found.select("doc_id", "item_id", "n_shingles", "n_found", share.alias("containment")).where(share >= threshold)
