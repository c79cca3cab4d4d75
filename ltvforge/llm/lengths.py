"""Exact histogram of document lengths in tokens, and what it answers for any context limit."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ltvforge.session import checkpoint_dir

#: How byte-level BPE rank files split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space this long are counted apart, as the tokenizer's pattern can't read very long ones.
LONG_SPACE = re.compile("([\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]{10000,})")
#: Lengths are summed in ranges of this width first, then over the ranges.
RANGE = 4096


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    """Tokens of a text, however long its runs of white space are.

    A run is one piece up to its last character, which belongs to what follows.
    """
    if len(text) < 10_000:
        return len(encoding.encode_ordinary(text))
    total, held = 0, ""
    parts = LONG_SPACE.split(text)
    for i in range(0, len(parts), 2):
        total += len(encoding.encode_ordinary(held + parts[i]))
        if i + 1 < len(parts):
            space = parts[i + 1]
            held = space[-1] if parts[i + 2] else ""
            total += len(encoding._encode_single_piece(space[: len(space) - len(held)]))
    return total


def token_lengths(documents: DataFrame, tokenizer: str, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and ``n_tokens`` of each document; null and empty texts have none.

    ``tokenizer`` is the path of a byte-level BPE rank file that this process can read.
    """
    with open(tokenizer, "rb") as file:
        ranks = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(text_col).cast("string").alias("__text"), *keep)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            lengths = [count_tokens(encoding, text.as_py() or "") for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(lengths, pa.int64())], names=[*batch.schema.names[1:], "n_tokens"]
            )

    schema = rows.drop("__text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return rows.mapInArrow(count, schema)


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per length that occurs, in a form that answers questions about any limit.

    For a context limit equal to ``n_tokens``: ``documents`` have exactly that
    length, ``longer`` are cut by the limit, ``share_within`` is the share of
    documents that fit, ``total_tokens`` is what all documents up to it hold and
    ``truncated_total`` what the corpus holds once longer ones are cut.  Null
    lengths are left out; an empty table gives an empty histogram.
    """
    counts = lengths.where(F.col(length_col).isNotNull()).groupBy(F.col(length_col).cast("long").alias("n_tokens")).agg(
        F.count("*").alias("documents")
    ).withColumn("range", F.floor(F.col("n_tokens") / RANGE))
    # Several steps read this small table; without the checkpoint each would count all tokens again.
    checkpoint_dir(lengths.sparkSession)
    counts = counts.checkpoint()
    tokens = F.col("n_tokens") * F.col("documents")
    # One row per range of lengths: a window over all of them is small.
    above = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("documents").alias("n"), F.sum(tokens).alias("t"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("t_above"),
        F.sum("n").over(Window.partitionBy()).alias("n_all"),
        F.sum("t").over(Window.partitionBy()).alias("t_all"),
    )
    within = Window.partitionBy("range").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("n_in", F.coalesce(F.sum("documents").over(within), F.lit(0)))
        .withColumn("t_in", F.coalesce(F.sum(tokens).over(within), F.lit(0)))
        .join(ranges, "range")
        .select(
            "n_tokens",
            "documents",
            (F.col("n_in") + F.col("n_above")).alias("longer"),
            (1 - (F.col("n_in") + F.col("n_above")) / F.col("n_all")).alias("share_within"),
            (F.col("t_all") - F.col("t_in") - F.col("t_above")).alias("total_tokens"),
        )
        .withColumn("truncated_total", F.col("total_tokens") + F.col("n_tokens") * F.col("longer"))
    )


def at_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """What each context limit keeps: documents that fit and tokens left after cutting the rest."""
    rows = F.explode(F.array(*(F.lit(x).cast("long") for x in limits))).alias("context_limit")
    return (
        histogram.select("n_tokens", "documents", rows)
        .groupBy("context_limit")
        .agg(
            F.sum(F.when(F.col("n_tokens") <= F.col("context_limit"), F.col("documents")).otherwise(0)).alias("fitting"),
            F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("kept_tokens"),
        )
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
