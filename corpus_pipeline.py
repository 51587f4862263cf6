"""Cleans a corpus for training: language, near-duplicates, repeats, benchmark items, mix.

Each stage takes (spark, docs, folder) and returns the documents it keeps; ``run`` stores the result
of each before the next begins. ``folder`` holds documents.parquet and benchmark.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonedispatch.llm.decontamination import without_benchmark
from zonedispatch.llm.language_id import in_known_languages
from zonedispatch.llm.mixing import mixed_documents
from zonedispatch.llm.near_duplicates import near_duplicate_groups
from zonedispatch.llm.repeated_passages import without_repeats
from zonedispatch.llm.text import stored


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language the model rejects."""
    return in_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that already stand in an earlier document."""
    return without_repeats(docs)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents until each source has its share; ``copies`` says how often each is used."""
    return mixed_documents(docs)


STAGES = [
    ("language ID", known_languages),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("benchmark decontamination", no_benchmark),
    ("source mix", weighted_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
