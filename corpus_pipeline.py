"""Clean a document table and mix it for training.

Stages run in the order of ``STAGES``.  Each takes the documents that the stage before it kept and returns those that
it keeps itself; the last returns the mix with the number of copies of each document.  Run it with

    spark-submit corpus_pipeline.py TABLES OUT

where TABLES is the folder of ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from tillmatch.llm.decontaminate import cut_passages
from tillmatch.llm.exact_dedup import drop_duplicates
from tillmatch.llm.language import drop_undetermined
from tillmatch.llm.mixing import mix_sources
from tillmatch.llm.simhash import drop_near_duplicates
from tillmatch.session import new_work_path
from tillmatch.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name the language where it is missing, and leave out texts in which none can be told."""
    return drop_undetermined(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest document of each text."""
    return drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_free(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts, and leave out documents with little else."""
    return cut_passages(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents to the target weights of domains, languages and sources."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_free),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
