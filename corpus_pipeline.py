"""From raw documents to packed training sequences, in stages.

Each stage gets all documents that the one before it kept. Its result is written as
Parquet and read again, so a stage that fails can start anew from the files of the
last. All stages but the last return documents with the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geolens.llm import jobs
from geolens.llm.decontaminate import contained_items
from geolens.llm.near_dedup import near_duplicate_classes
from geolens.llm.packing import pack_documents
from geolens.llm.quality import with_quality
from geolens.llm.storage import written
from geolens.llm.suffix_dedup import without_repeats


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    judged = with_quality(docs.withColumn("_given", F.struct("*")))
    return judged.where("kept").select("_given.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies, the one with the least id."""
    copies = near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(written(copies, "copies"), "doc_id", "left_anti").select(docs.columns)


def passage_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of a document that an earlier one holds already."""
    return without_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = contained_items(docs, jobs.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(written(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of 4096."""
    return pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"), end_id=1, capacity=jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("repeated passages", passage_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of the whole table `documents`."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
