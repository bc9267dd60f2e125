"""From raw documents to a training mix, in five stages.

Every stage reads what the one before it kept, written as Parquet. All but the last
return documents with their columns unchanged; the last adds `taken`, the words that a
reader takes of each document, counting repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwright.llm import exact, language, leaks, mixing, similar
from listwright.operators.common import write_out


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is clear, judged by the labelled ones."""
    dictionaries, least = language.learn_languages(docs)
    return language.identify_languages(docs, dictionaries, out="_language", least=least).where(
        "_language.accepted").drop("_language")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_copies(docs)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return similar.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with the words it takes of each."""
    return (
        mixing.mix_documents(docs, mixing.word_count("text"), out="_mix")
        .where("_mix.taken > 0").withColumn("taken", F.col("_mix.taken")).drop("_mix")
    )


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("similar documents", drop_similar_documents),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
