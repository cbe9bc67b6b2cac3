"""From raw documents to training sequences, one operator after the other, each stage stored before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.llm.decontamination import without_leaks
from viewlake.llm.language import with_known_language
from viewlake.llm.line_dedup import with_unique_lines
from viewlake.llm.packing import training_pieces
from viewlake.llm.simhash import without_near_duplicates
from viewlake.plans.warehouse import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return with_known_language(spark, docs, sf_dir)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that several documents repeat from all but one of them."""
    return with_unique_lines(spark, docs, sf_dir)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(spark, docs, sf_dir)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark items in ``sf_dir``."""
    return without_leaks(spark, docs, sf_dir)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences, one row per piece with its token ids."""
    return training_pieces(docs)


STAGES = [
    ("language identification", known_language),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", distinct_documents),
    ("benchmark decontamination", unseen_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
