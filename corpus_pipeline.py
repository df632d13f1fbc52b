"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on everything the stage before it kept:

1. drop documents whose language is not recognised,
2. keep one document of each class of near duplicates,
3. drop documents that contain passages of the benchmark,
4. mask secrets in the texts,
5. pack the documents into sequences of 2048 tokens, and keep the token ids of each piece.

``run`` writes what a stage returns as Parquet to the shared folder of the session and reads
it again for the next one, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pondreport.llm import decontamination, language, near_duplicates, packing, secrets
from pondreport.llm.queries import table, tokenizer_file
from pondreport.session import fresh_run_dir


def recognise_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language.with_known_language(docs, language.train_on(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_duplicates.one_of_each_class(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    masked = secrets.mask_secrets(docs, secrets.train_on(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", recognise_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = table(spark, data_dir, "documents"), fresh_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
