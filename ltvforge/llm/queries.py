"""Jobs over the tables of a source folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ltvforge.llm import (
    decontamination,
    html,
    language_model,
    lengths,
    licenses,
    near_duplicates,
    neighbours,
    ordered_packing,
    packing,
    quality,
    substrings,
)
from ltvforge.sources.tables import read_table


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html.extract_text(read_table(spark, source_dir, "pages"), ["page_id", "url"])


def contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def licence_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.scan_licenses(read_table(spark, source_dir, "documents"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in training sequences of 8,192 bytes."""
    return packing.pack_texts(read_table(spark, source_dir, "documents"))


def token_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of all document lengths in tokens, with totals for every context limit."""
    documents = read_table(spark, source_dir, "documents")
    return lengths.length_histogram(lengths.token_lengths(documents, lengths.default_tokenizer(), []))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_scores(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document keeps once strings of 100 bytes that stand earlier are removed."""
    return substrings.remove_repeats(read_table(spark, source_dir, "documents")).drop("kept_text")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_table(spark, source_dir, "documents"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def text_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model of the corpus."""
    return language_model.score_texts(read_table(spark, source_dir, "documents"))


def ordered_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2,048 tokens, with a checksum of their ids."""
    documents = read_table(spark, source_dir, "documents")
    pieces = ordered_packing.pack_in_order(documents, ordered_packing.default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
