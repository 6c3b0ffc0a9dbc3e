"""The corpus operators over a folder of Parquet tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import exact_dedup, licences, packing, piece_tokens, repeats, simhash, token_store, toxicity, word_tokens
from tidemark.session import new_work_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out() -> Column:
    """A third of the documents, by checksum of the id, is never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """A classifier trained on the labelled documents that aren't held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    return toxicity.train_on(documents(spark, folder).where(~held_out()), labels)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, and whether its label was kept out of training."""
    scores = toxicity.score(documents(spark, folder), toxicity_model(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies but for white space, and which one of each group stays."""
    return exact_dedup.find_copies(documents(spark, folder), digest_all=True)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from each document because an earlier one has the same 50 bytes."""
    return repeats.repeat_report(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack_documents(documents(spark, folder), capacity=1024)


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and what they decode to, as digests."""
    return piece_tokens.encode_pieces(documents(spark, folder), digests=True)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in two bits at most from one to the next."""
    return simhash.group_near(documents(spark, folder), max_bits=2, shingle_words=3)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the corpus as compressed token shards and reads each document's place and checksum back."""
    path = new_work_folder(spark, "token-shards")
    token_store.write_shards(documents(spark, folder), path)
    return token_store.read_shards(spark, path).drop("ids")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and identifier tags in every document."""
    return licences.scan_licences(documents(spark, folder))


def word_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, with each distinct word of the corpus encoded once, and what they
    decode to, as digests."""
    found = word_tokens.decode_corpus(word_tokens.encode_corpus(documents(spark, folder)))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
