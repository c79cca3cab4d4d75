"""Score document quality with a sparse ensemble of readable rules.

A small random forest over text statistics is taken apart into its tree paths,
each a conjunction such as ``symbols > 0.1 and distinct_words <= 0.6``.  A lasso
logistic regression weighs the rules and drops most of them.  What is left
compiles into one Spark column expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.llm.words import TOKEN_BYTES, CASED, gram_hashes, mix, prefix_hash, span_hash, text_blocks, word_spans
from ltvforge.session import checkpoint_dir

#: The rules are fitted on about this many labelled rows at most.
SAMPLE_ROWS = 20_000
KEEP_SCORE = 0.3

_CODES = np.arange(256)
_KINDS = {
    "upper": (_CODES >= 65) & (_CODES <= 90),
    "digits": (_CODES >= 48) & (_CODES <= 57),
    "stops": np.isin(_CODES, [ord(c) for c in ".,;:?!"]),
    "symbols": np.isin(_CODES, [ord(c) for c in "#$%&*+/<=>@\\^_`{|}~"]),
    "brackets": np.isin(_CODES, [ord(c) for c in "()[]\"'-"]),
    "foreign": _CODES >= 128,
    "lines": _CODES == 10,
}
STATISTICS = ["size", "words", "word_length", *_KINDS, "distinct_words", "repeated_runs", "most_used"]


def _per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of each document, and the count of its commonest one."""
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    packed = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (keys >> bits))
    new = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    docs = (packed[new] >> (np.uint64(64) - bits)).astype(np.int64)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, docs, np.diff(np.append(new, len(packed))))
    return np.bincount(docs, minlength=n), most


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch):
            n = end - row
            size = np.diff(offsets)
            start, stop, first = word_spans(data, offsets, TOKEN_BYTES)
            count = np.diff(first)
            owner = np.repeat(np.arange(n), count)
            hashes = mix(span_hash(prefix_hash(data, CASED), start, stop))
            runs = gram_hashes(hashes, 4)
            inside = owner[: len(runs)] == owner[3:] if len(runs) else np.zeros(0, bool)
            distinct, most = _distinct(hashes, owner, n)
            distinct_runs, _ = _distinct(runs[inside], owner[: len(runs)][inside], n)
            share = lambda part, whole: part / np.maximum(whole, 1)
            columns = {
                "size": np.log1p(size),
                "words": np.log1p(count),
                "word_length": share(_per_document(TOKEN_BYTES[data], offsets), count),
                **{name: share(_per_document(kind[data], offsets), size) for name, kind in _KINDS.items()},
                "distinct_words": share(distinct, count),
                "repeated_runs": 1 - share(distinct_runs, np.maximum(count - 3, 0)) * (count > 3) - (count <= 3),
                "most_used": share(most, count),
            }
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(row, n) for i in range(1, batch.num_columns)), *(pa.array(columns[c], pa.float64()) for c in STATISTICS)],
                names=[*batch.schema.names[1:], *STATISTICS],
            )


def text_statistics(documents: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and one row of statistics per document; null texts measure as empty."""
    rows = documents.select(F.col(text_col).cast("string").alias("__text"), *keep)
    schema = T.StructType([*rows.schema.fields[1:], *(T.StructField(c, T.DoubleType()) for c in STATISTICS)])
    renamed = lambda batches: _measure(pa.RecordBatch.from_arrays(b.columns, names=["text", *b.schema.names[1:]]) for b in batches)
    return rows.mapInArrow(renamed, schema)


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of (statistic, is above, threshold) tests."""

    rules: tuple[tuple[tuple[str, bool, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics."""
        total = reduce(
            lambda a, b: a + b,
            (F.when(rule_column(r), F.lit(w)).otherwise(F.lit(0.0)) for r, w in zip(self.rules, self.weights, strict=True)),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-total))


def rule_column(rule: tuple[tuple[str, bool, float], ...]) -> Column:
    return reduce(and_, (F.col(name) > value if above else F.col(name) <= value for name, above, value in rule))


def tree_rules(description: str, names: list[str]) -> list[tuple[tuple[str, bool, float], ...]]:
    """Every path from a root to another node in the printed form of a tree ensemble."""
    rules: dict[tuple[tuple[str, bool, float], ...], None] = {}
    path: list[tuple[int, tuple[str, bool, float]]] = []
    for line in description.splitlines():
        depth = len(line) - len(line.lstrip())
        if test := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [p for p in path if p[0] < depth]
            path.append((depth, (names[int(test[1])], test[2] == ">", float(test[3]))))
            rules[tuple(sorted({p[1] for p in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.001,
    seed: int = 7,
) -> RuleModel:
    """Fit on rows of ``labels(doc_id, label)``, label 0 or 1.

    With more than ``sample_rows`` labels, an even share of them is picked by a
    hash of the id.  Labels that are null are left out.  With one class only (or no
    labels) the model is a constant: the smoothed share of label 1.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("double").alias("label"))
    known = labels.count()
    share = -(-known // sample_rows) or 1
    picked = labels.where(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(share)) == 0)
    # At most about sample_rows pairs of an id and a label, so a broadcast is safe.
    rows = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    checkpoint_dir(documents.sparkSession)
    sample = text_statistics(rows, ["doc_id", "label"]).checkpoint()
    # One partition in a fixed order: the forest does not depend on how the input was split.
    sample = VectorAssembler(inputCols=STATISTICS, outputCol="measured").transform(
        sample.repartition(1).sortWithinPartitions("doc_id", *STATISTICS, "label")
    ).cache()
    count, ones = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    prior = float(np.log((ones + 1) / (count - ones + 1)))
    if ones in (0, count):
        return RuleModel((), (), prior)
    forest = RandomForestClassifier(
        featuresCol="measured", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird"
    ).fit(sample)
    rules = tree_rules(forest.toDebugString, STATISTICS)
    if not rules:
        return RuleModel((), (), prior)
    held = F.array(*(F.when(rule_column(r), 1.0).otherwise(0.0) for r in rules))
    lasso = LogisticRegression(
        featuresCol="held", labelCol="label", elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False
    ).fit(sample.select("label", array_to_vector(held).alias("held")))
    sample.unpersist()
    kept = [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray(), strict=True) if w]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(lasso.intercept))


def _training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted``.

    Only labels outside the held-out fold are learned from.  Empty and null texts
    are scored like any other, by statistics of zero.  Repeated rows keep their own
    score; other columns are not read.
    """
    model = fit_rules(documents, _training_labels(labels))
    measured = text_statistics(documents, ["doc_id"])
    return measured.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), model.score().alias("score")
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    model = fit_rules(documents, _training_labels(labels))
    columns = documents.columns
    packed = documents.select("text", F.struct(*columns).alias("row"))
    return text_statistics(packed, ["row"]).where(model.score() >= KEEP_SCORE).select("row.*")
