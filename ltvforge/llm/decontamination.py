"""Find benchmark passages in training documents by winnowed word fingerprints.

A passage of ``window`` words is split into overlapping grams of half its length;
the smallest gram hash of each passage is its fingerprint.  Equal passages have
equal fingerprints, so looking up the fingerprints of a document among those of
the benchmark finds every shared passage.  Each hit is then extended word by word
to confirm the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.llm.words import gram_hashes, mix, sliding_max, sliding_min, text_blocks, word_hashes

#: Benchmark text is sent to the tasks in parts of at most about this size.
PART_BYTES = 16 << 20
RUNS = "array<struct<start:bigint,end:bigint>>"


def _padded(words: np.ndarray, first: np.ndarray, pad: int, mark: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with ``pad`` marks before, between and after the texts, and where each text starts."""
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    out = np.full(len(words) + pad * (len(counts) + 1), mark, np.uint64)
    out[np.arange(len(words)) + pad * (owner + 1)] = words
    return out, first[:-1] + pad * np.arange(1, len(counts) + 1)


def fingerprints(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Hashes and places of the grams that are the smallest of some run of ``window`` words."""
    size = (window + 1) // 2
    run = window - size + 1
    grams = gram_hashes(words, size)
    low = np.pad(sliding_min(grams, run), run - 1)
    at = np.flatnonzero(sliding_max(low, run) == grams) if len(grams) >= run else np.zeros(0, np.int64)
    return grams[at], at, size


class PassageIndex:
    """Fingerprints of one part of the benchmark, by passage length."""

    def __init__(self, ids: list, texts: list[str | None], window: int):
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        by_length: dict[int, list[tuple[object, np.ndarray]]] = {}
        for row, _, data, offsets in text_blocks(batch):
            words, first = word_hashes(data, offsets)
            for i in range(len(offsets) - 1):
                if first[i + 1] > first[i]:
                    own = words[first[i] : first[i + 1]]
                    by_length.setdefault(min(window, len(own)), []).append((ids[row + i], own))
        self.window = window
        self.names = [str(name) if name is not None else None for items in by_length.values() for name, _ in items]
        self.lengths = []
        before = passages = 0
        listed: list[np.ndarray] = []
        for length, items in by_length.items():
            first = np.cumsum([0, *(len(own) for _, own in items)])
            words, starts = _padded(np.concatenate([own for _, own in items]), first, window, 1)
            hashes, at, size = fingerprints(words, length)
            owner = np.searchsorted(starts, at, side="right") - 1 + before
            # Places whose words agree as far as a hit can reach are one place with several items.
            reach = length - size
            around = gram_hashes(np.pad(words, reach, constant_values=1), size + 2 * reach)[at]
            _, chosen, same = np.unique(mix(hashes * np.uint64(31) + around), return_index=True, return_inverse=True)
            order = np.argsort(hashes[chosen], kind="stable")
            number = np.empty(len(order), np.int64)
            number[order] = np.arange(len(order)) + passages
            listed.append(np.unique(np.stack([number[same], owner], axis=1), axis=0))
            self.lengths.append((length, size, words, hashes[chosen][order], at[chosen][order], passages))
            before += len(items)
            passages += len(order)
        pairs = np.concatenate([np.zeros((0, 2), np.int64), *listed])
        self.items, self.first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(passages + 1))

    def items_of(self, doc: np.ndarray, passage: np.ndarray) -> np.ndarray:
        """Distinct (document, item) of documents and the passages found in them."""
        found = np.unique(np.stack([doc, passage], axis=1), axis=0)
        count = np.diff(self.first)[found[:, 1]]
        at = np.repeat(self.first[found[:, 1]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.unique(np.stack([np.repeat(found[:, 0], count), self.items[at]], axis=1), axis=0)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words lie in a passage, and (place, passage) of each confirmed hit."""
        edge = np.zeros(len(words) + 1, np.int64)
        places, passages = [], []
        for length, size, own, hashes, at, before in self.lengths:
            grams, place, _ = fingerprints(words, length)
            low, high = np.searchsorted(hashes, grams), np.searchsorted(hashes, grams, side="right")
            found = high > low
            low, count, place = low[found], (high - low)[found], place[found]
            if not len(place):
                continue
            p = np.repeat(place, count)
            posting = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            q = at[posting]
            left, right = np.zeros(len(p), np.int64), np.zeros(len(p), np.int64)
            for step in range(1, length - size + 1):
                left += (left == step - 1) & (words[p - step] == own[q - step])
                right += (right == step - 1) & (words[p + size - 1 + step] == own[q + size - 1 + step])
            whole = left + size + right >= length
            p, left, right = p[whole], left[whole], right[whole]
            np.add.at(edge, p - left, 1)
            np.add.at(edge, p + size + right, -1)
            places.append(p)
            passages.append(posting[whole] + before)
        none = np.zeros(0, np.int64)
        return np.cumsum(edge[:-1]) > 0, np.concatenate([none, *places]), np.concatenate([none, *passages])


def _scan(shared: Broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch):
                hashes, first = word_hashes(data, offsets)
                words, starts = _padded(hashes, first, index.window, 0)
                inside, place, passage = index.find(words)
                step = np.diff(np.concatenate([[0], inside.astype(np.int8), [0]]))
                begin, stop = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
                run_doc = np.searchsorted(starts, begin, side="right") - 1
                runs = pa.StructArray.from_arrays(
                    [pa.array(begin - starts[run_doc]), pa.array(stop - starts[run_doc])], ["start", "end"]
                )
                doc = np.searchsorted(starts, place, side="right") - 1
                pairs = index.items_of(doc, passage)
                ends = np.arange(end - row + 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(run_doc, ends), pa.int32()), runs),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(pairs[:, 0], ends), pa.int32()),
                            pa.array([index.names[i] for i in pairs[:, 1]], pa.string()),
                        ),
                        pa.array(np.diff(offsets)),
                    ],
                    names=["id", "n_words", "runs", "items", "n_bytes"],
                )

    return scan


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Words of each document that lie inside a benchmark passage.

    Words are runs of letters, digits and non-ASCII characters, A-Z folded.  A
    passage is ``window`` consecutive words of an item, or the whole item if it is
    shorter.  Returns one row per document row: the id, ``n_words``, ``n_hit``,
    ``runs`` (word ranges that are hit) and ``items`` (sorted ids, as text, of the
    items with a passage in the document).

    Null and empty texts have no words and no hits; an item without words matches
    nothing; items that share an id count once, and an item without an id marks
    words but is not listed.  An empty benchmark hits nothing.  Repeated documents
    each keep their row.  Other columns are not read.

    The benchmark reaches the tasks in parts of about ``part_bytes``; with several
    parts the documents are scanned once for each.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    schema = T.StructType([
        T.StructField("id", docs.schema["id"].dataType),
        T.StructField("n_words", T.LongType()),
        T.StructField("runs", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("n_bytes", T.LongType()),
    ])
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(PassageIndex([r[0] for r in rows], [r[1] for r in rows], window))
        one = docs.mapInArrow(_scan(index), schema)
        found = one if found is None else found.unionByName(one)
    if parts > 1:
        # The same rows come from every part; equal ids with equal sizes are put together and then counted out again.
        found = (
            found.groupBy("id", "n_words", "n_bytes")
            .agg(
                F.flatten(F.collect_list("runs")).alias("runs"),
                F.flatten(F.collect_set("items")).alias("items"),
                (F.count("*") / parts).cast("int").alias("copies"),
            )
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        )
    merged = F.aggregate(
        F.array_sort("runs"),
        F.expr(f"cast(array() as {RUNS})"),
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= run["start"]),
            F.concat(
                F.slice(done, F.lit(1), F.size(done) - 1),
                F.array(F.struct(
                    F.element_at(done, -1)["start"].alias("start"),
                    F.greatest(F.element_at(done, -1)["end"], run["end"]).alias("end"),
                )),
            ),
        ).otherwise(F.concat(done, F.array(run))),
    )
    return found.select(
        F.col("id").alias(id_col),
        "n_words",
        (merged if parts > 1 else F.col("runs")).alias("runs"),
        F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"),
    ).withColumn(
        "n_hit", F.aggregate("runs", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    )


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those hit, and a digest of the items found in it."""
    found = find_passages(documents, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns kept."""
    hit = find_passages(documents, benchmark).where("n_hit > 0").select("doc_id").distinct()
    return documents.join(hit, "doc_id", "left_anti")
