"""Score texts with a smoothed bigram model read as a weighted backoff automaton.

The state after a word is that word.  It has an arc for every word seen after it,
and a failure arc to the root, whose arcs are single words.  A text is read once from
left to right: each word adds the log-probability of its arc, or of the failure arc
and the root's arc.

The model grows with the corpus, so no task ever holds all of it.  Documents are
dealt to blocks of bounded size.  A block asks for the counts of the words and word
pairs that it contains, each once; the counts are summed by ranges of keys; every block
gets its answers back in the order in which it asked, and scores its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.llm.quality import is_held_out
from ltvforge.llm.words import FOLDED, TOKEN_BYTES, mix, prefix_hash, span_hash, text_blocks, word_spans

BLOCK_TEXT = 8 << 20
END = np.uint64(0xA0761D6478BD642F)
#: Words of the lower-order model that a context counts as having seen besides its own.
PRIOR = 100.0


def _pack(values: np.ndarray) -> bytes:
    """Bytes by significance, so that the mostly zero high ones compress away."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def read_tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of every token and of it with the one before, and the first token of each document.

    Each document closes with an end token, which is also the context of its first word.
    The lowest bit tells pairs from single tokens.
    """
    words, sizes = [], []
    for batch in table.select(["text"]).combine_chunks().to_batches():
        for _, _, data, offsets in text_blocks(batch):
            start, end, first = word_spans(data, offsets, TOKEN_BYTES)
            hashes = mix(span_hash(prefix_hash(data, FOLDED), start, end))
            words.append(np.insert(hashes, first[1:], END))
            sizes.append(np.diff(first) + 1)
    tokens = np.concatenate(words) if words else np.zeros(0, np.uint64)
    first = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    pairs = mix(before * np.uint64(0xC2B2AE3D27D4EB4F) + tokens)
    return tokens & ~np.uint64(1), pairs | np.uint64(1), first


def _distinct(*keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys, the end token's always among them."""
    every = np.sort(np.concatenate([*keys, [END & ~np.uint64(1)]]))
    return every[np.concatenate([[True], every[1:] != every[:-1]])]


def _count(buckets: int):
    def count(key: tuple, table: pa.Table) -> pa.Table:
        single, pairs, first = read_tokens(table)
        learn = np.repeat(~table["held_out"].to_numpy(), np.diff(first))
        asked = _distinct(single, pairs)
        known = np.sort(np.concatenate([single[learn], pairs[learn]]))
        counts = np.searchsorted(known, asked, side="right") - np.searchsorted(known, asked)
        edges = np.searchsorted(asked, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
        edges = np.concatenate([[0], edges, [len(asked)]])
        parts = [(b, edges[b], edges[b + 1]) for b in range(buckets) if edges[b + 1] > edges[b]]
        return pa.table({
            "bucket": pa.array([b for b, _, _ in parts], pa.int64()),
            "block": pa.array([key[0].as_py()] * len(parts), pa.int64()),
            "keys": pa.array([_pack(np.diff(asked[i:j], prepend=np.uint64(0))) for _, i, j in parts], pa.binary()),
            "counts": pa.array([_pack(counts[i:j].astype(np.uint32)) for _, i, j in parts], pa.binary()),
        })

    return count


def _total(table: pa.Table) -> pa.Table:
    """Sum the counts of each key over all blocks, and answer every block in its own order."""
    keys = [np.cumsum(_unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    every = _distinct(*keys)
    places = [np.searchsorted(every, k) for k in keys]
    total = np.zeros(len(every), np.int64)
    for place, counts in zip(places, table["counts"], strict=True):
        total[place] += _unpack(counts.as_py(), np.uint32)
    single = total[(every & np.uint64(1)) == 0]
    first = [1] + [0] * (len(keys) - 1)
    return pa.table({
        "block": table["block"],
        "bucket": table["bucket"],
        "counts": pa.array([_pack(total[p]) for p in places], pa.binary()),
        "tokens": pa.array([int(single.sum()) * f for f in first], pa.int64()),
        "distinct": pa.array([int((single > 0).sum()) * f for f in first], pa.int64()),
    })


def _score(prior: float):
    def score(documents: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, distinct = answers["all_tokens"][0].as_py(), answers["all_distinct"][0].as_py()
        single, pairs, first = read_tokens(documents)
        asked = _distinct(single, pairs)
        answers = answers.sort_by("bucket")
        counts = np.concatenate([_unpack(c.as_py(), np.int64) for c in answers["counts"]])
        seen = counts[np.searchsorted(asked, single)]
        arc = counts[np.searchsorted(asked, pairs)]
        root = (seen + 0.5) / (tokens + 0.5 * (distinct + 1))
        # The state before a token is the token before it, or an end.
        end = counts[np.searchsorted(asked, END & ~np.uint64(1))]
        state = np.concatenate([[end], seen[:-1]])
        failure = prior / (state + prior)
        step = np.where(arc > 0, np.log10(arc / (state + prior) + failure * root), np.log10(failure) + np.log10(root))
        total = lambda values: np.add.reduceat(values, first[:-1])
        return pa.table({
            "id": documents["id"],
            "held_out": documents["held_out"],
            "n_tokens": pa.array(np.diff(first)),
            "n_known": pa.array(total((seen > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(first) - 1, tokens)),
            "base_score": pa.array(total(np.log10(root))),
            "score": pa.array(total(step)),
        })

    return score


def score_texts(
    documents: DataFrame,
    prior: float = PRIOR,
    block_text: int = BLOCK_TEXT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Log-probability of every text under a model of all documents outside one fold.

    Tokens are the runs without white space, A-Z folded, and one end per text.
    Returns the id, ``held_out`` (never learned from), ``n_tokens``, ``n_known`` (tokens
    that the model has seen), ``train_tokens`` (tokens learned from), ``base_score`` (by
    single tokens) and ``score`` (by the automaton), both as sums of log10.

    Null and empty texts consist of their end.  Repeated rows are learned from and
    scored as often as they occur; other columns are not read.
    """
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(is_held_out(fold=1), F.lit(False)).alias("held_out") if id_col == "doc_id" else F.lit(False).alias("held_out"),
        F.col(text_col).cast("string").alias("text"),
    )
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_text + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    long_, binary = T.LongType(), T.BinaryType()
    fields = lambda **kinds: T.StructType([T.StructField(n, t) for n, t in kinds.items()])
    asked = rows.groupBy("block").applyInArrow(_count(blocks), fields(bucket=long_, block=long_, keys=binary, counts=binary))
    answers = (
        asked.groupBy("bucket")
        .applyInArrow(_total, fields(block=long_, bucket=long_, counts=binary, tokens=long_, distinct=long_))
        .withColumn("model", F.lit(1))
    )
    # One row for the whole model.  Everything stays one plan, in which the texts are shuffled once.
    size = answers.groupBy("model").agg(F.sum("tokens").alias("all_tokens"), F.sum("distinct").alias("all_distinct"))
    answers = answers.join(F.broadcast(size), "model")
    schema = fields(
        id=rows.schema["id"].dataType, held_out=T.BooleanType(), n_tokens=long_, n_known=long_, train_tokens=long_,
        base_score=T.DoubleType(), score=T.DoubleType(),
    )
    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_score(prior), schema)
        .withColumnRenamed("id", id_col)
    )
