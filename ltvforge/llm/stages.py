"""Steps of the corpus pipeline: each takes documents and returns those that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import decontamination, near_duplicates, packing, quality, substrings
from ltvforge.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return quality.keep_good(docs, read_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of every near-duplicate class."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; those with nothing left go."""
    return substrings.cut_repeats(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document in the training sequences."""
    return packing.pack_texts(docs).where(F.col("sequence").isNotNull())
