"""The corpus operators applied to whole tables: functions of (spark, input folder).

The input folder holds the Parquet tables `documents`, `pages`, `benchmark` and
`conversations`. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm.chat_format import conversation_digests, format_conversations
from geolens.llm.decontaminate import contained_items
from geolens.llm.fill_in_middle import restored, with_middle_last
from geolens.llm.html_wrappers import with_main_text
from geolens.llm.near_dedup import near_duplicate_classes
from geolens.llm.packing import pack_documents
from geolens.llm.periodic_runs import with_periodic_runs
from geolens.llm.quality import with_quality
from geolens.llm.sharding import with_shards
from geolens.llm.shingle_join import linked_components
from geolens.llm.suffix_dedup import with_kept_bytes
from geolens.llm.token_counts import with_token_counts
from geolens.llm.url_filters import with_url_verdicts

SHARDS = 24
SEQUENCE_TOKENS = 4096


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 512."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer("byte_bpe_50k.json"), limit=512).drop("text")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Word statistics and compression ratios of each document, and whether it stays in the corpus."""
    return with_quality(table(spark, base, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The place of each piece of each document in sequences of 4096 tokens."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """A uniform shuffle of the documents into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return with_shards(docs, "doc_id", SHARDS).withColumn("grown_shard", F.lit(None).cast("int"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Formats all conversations for chat training and digests what the formatted texts say."""
    return conversation_digests(format_conversations(conversations))


def page_url_verdicts(spark: SparkSession, base: str, rules: DataFrame) -> DataFrame:
    """Which pages the URL rules allow."""
    return with_url_verdicts(table(spark, base, "pages").select("page_id", "url"), rules).drop("url")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return with_main_text(table(spark, base, "pages").select("page_id", "url", "html")).drop("html")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its shingles found."""
    return contained_items(table(spark, base, "documents"), table(spark, base, "benchmark"))


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicate_classes(table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document earlier ones hold already, and a digest of what stays."""
    docs = with_kept_bytes(table(spark, base, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rearranged_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fill-in-the-middle form of each document, as digests of it and of the text rebuilt from it."""
    docs = with_middle_last(table(spark, base, "documents").select("doc_id", "text"))
    digests = [F.sha2(x, 256).alias(name) for name, x in (("output_sha256", F.col("output")), ("restored_sha256", restored(F.col("output"), F.col("form"))))]
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def document_periods(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the longest one, and digests of all runs and of the text without repeats."""
    found = with_periodic_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def shingle_components(spark: SparkSession, base: str) -> DataFrame:
    """The component of documents with nearly the same shingles that each document belongs to."""
    return linked_components(table(spark, base, "documents"))
