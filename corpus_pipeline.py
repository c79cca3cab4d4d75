"""Turn raw documents into packed training sequences, one written stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ltvforge.llm import stages
from ltvforge.session import workspace

STAGES = [
    ("quality classifier", stages.drop_low_quality),
    ("near duplicates", stages.drop_near_duplicates),
    ("repeated substrings", stages.cut_repeated_passages),
    ("benchmark decontamination", stages.drop_benchmark_copies),
    ("best-fit packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to ``documents``; each result is written to the workspace and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{workspace(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
