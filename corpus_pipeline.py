"""From raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it works on all that
the stage before it kept.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontaminate, jobs, line_dedup, mixture, near_duplicates, quality
from strata.llm.common import store
from strata.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels of the folder."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.keep_good(docs, quality.train(docs, labels), jobs.LEAST_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of three or more lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles agree in 80 % or more."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_quotes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that quote no benchmark item at length."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, with the words that the mix takes of each."""
    return mixture.mix_sources(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_quotes),
    ("source mixture", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared folder and read again."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
