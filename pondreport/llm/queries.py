"""Each corpus operator applied to the tables of a data folder.

A folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
Every function returns one row per document (packing: per piece of a document; whitening: per vector
and component).
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.llm import decontamination, language, near_duplicates, packing, quality_rules, resampling, secrets, super_minhash, tokens, toxicity, whitening


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    return decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document; a third of the documents is held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language.train_on(docs.where(~held_out))
    return language.predict(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it passes the adaptive quality rules."""
    return quality_rules.apply_rules(table(spark, data_dir, "documents"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are drawn when resampling towards those labelled as good."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens."""
    return tokens.token_counts(table(spark, data_dir, "documents"), tokenizer_file())


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates of each document, and its number of links."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, and the
    CRC-32 of its token ids as little-endian 32-bit integers."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file(), digest=("ids_crc32", zlib.crc32))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other random strings in each document."""
    docs = table(spark, data_dir, "documents")
    return secrets.find_secrets(docs, secrets.train_on(docs))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is of poor quality and, given that, whether it is toxic."""
    labels = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("poor"), (F.col("toxic") == 1).alias("toxic"))
    docs = table(spark, data_dir, "documents")
    return toxicity.classify(docs, toxicity.train_on(docs, labels, ["poor", "toxic"]))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their first four principal axes, each with variance 1."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by near-equal texts, and the one of each that is kept."""
    return super_minhash.duplicate_components(table(spark, data_dir, "documents"))
