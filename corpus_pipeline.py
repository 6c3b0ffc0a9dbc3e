"""Prepares a folder's documents for training: drops toxic texts and copies,
removes repeated passages, and packs what is left into sequences.

    from corpus_pipeline import run
    sequences = run(spark, "/path/to/tables")

Each stage is written to the session's shared folder before the next one reads
it, so a lost executor or a stopped job repeats one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, packing, repeats, simhash, toxicity
from tidemark.llm.columns import written
from tidemark.llm.queries import toxicity_model


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't listed. Rows of one id stay or go together, and a null id stays."""
    return docs.join(ids.select(ids[0].alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject. It is trained on the folder's labels."""
    return toxicity.keep_clean(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are equal but for white space, the longest."""
    return _without(docs, exact_dedup.find_copies(docs).where("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    groups = simhash.group_near(docs, max_bits=2, shingle_words=3)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that an earlier document has."""
    return repeats.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, capacity=1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of Parquet tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
