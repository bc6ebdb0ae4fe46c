"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Every stage takes (spark, docs, tables_dir) and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from postmarket.llm import decontamination, jobs, simhash, toxicity
from postmarket.llm.stored import stored
from postmarket.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score under one half."""
    return docs.filter(toxicity.toxicity_score(F.col("text"), jobs.toxicity_model(spark, tables_dir)) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_per_group(docs, words_per_shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of scarce domains repeated until the target shares are met."""
    return jobs.mixture_of(docs, spark.read.parquet(table_path(tables_dir, "labels"))).apply(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the final corpus, and a row for each document in them."""
    return jobs.token_files_of(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_domains),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written as Parquet and read again by the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-" + name.replace(" ", "-"))
    return docs
