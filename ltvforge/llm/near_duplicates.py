"""Group near-duplicate documents by consistent weighted sampling of their shingles.

Every document is a weighted set of five-word shingles, a weight being the count
in the document times the rarity over all documents.  Improved consistent weighted
sampling draws the same shingle from two sets with the probability of their weighted
Jaccard similarity.  Shingles that very many documents share weigh little there, so
edited copies of one text seem less alike the more of them there are; plain draws, in
which all shingles count the same, find those.  Documents that agree on a whole band of
draws are candidates, and candidates are verified on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.llm.words import gram_hashes, mix, text_blocks, word_hashes
from ltvforge.session import checkpoint_dir

SHINGLE = 5
BANDS, ROWS = 16, 4
#: Bands of plain draws, besides those of weighted ones.
PLAIN_BANDS = 8
#: Document frequency is counted in this many classes of shingles, so its table has a fixed size.
CLASSES = 1 << 16
#: Weights are rounded to powers of e**STEP; the draws for each then come from a table.
LEVELS, STEP = 32, 0.25
#: In a packed shingle the low bits hold its count (or, while sorting, its document).
_LOW = np.uint64((1 << 20) - 1)
#: Larger groups that share a band are compared with a few hubs at a time, not pair by pair.
SMALL_GROUP = 4
#: How many times more hubs a group gets in each round than in the one before.
HUB_GROWTH = 64
#: Texts whose sizes differ by less than this factor share the groups of a rare shingle.
SIZE_STEP = 1.05
#: Rows of one Arrow batch of shingles.
ENTRY_ROWS = 1 << 16
#: Sets of one group that a task compares with as many others of it.
BLOCK_SETS = 500


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed (shingle, count) of every document in order, the first entry of each, and a hash of its words."""
    words, first = word_hashes(data, offsets)
    n = len(offsets) - 1
    grams = gram_hashes(words, SHINGLE)
    owner = np.repeat(np.arange(n), np.diff(first))
    inside = owner[: len(grams)] == owner[SHINGLE - 1 :] if len(grams) else np.zeros(0, bool)
    owner_bits = owner[: len(grams)][inside].astype(np.uint64)
    # Sorting by (document, shingle): 20 bits and 44 bits.
    keys = np.sort((owner_bits << np.uint64(44)) | (grams[inside] >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.minimum(np.diff(np.append(new, len(keys))), int(_LOW)).astype(np.uint64)
    packed = (keys[new] << np.uint64(20)) | count
    starts = np.searchsorted(keys[new] >> np.uint64(44), np.arange(n + 1, dtype=np.uint64))
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)])
    return packed, starts, mix(total[first[1:]] - total[first[:-1]])


def _class(packed: np.ndarray) -> np.ndarray:
    return (packed >> np.uint64(48)).astype(np.int64)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each weight level and random triple: rank of the draw (shifted for packing) and its step; multipliers."""
    rng = np.random.default_rng(11)
    r, c, b = rng.gamma(2, 1, CLASSES), rng.gamma(2, 1, CLASSES), rng.random(CLASSES)
    weight = np.arange(LEVELS)[:, None] * STEP
    t = np.floor(weight / r + b)
    value = np.log(c) - r * (t - b) - r
    rank = np.empty(value.size, np.uint64)
    rank[np.argsort(value, axis=None)] = np.arange(value.size, dtype=np.uint64)
    multipliers = rng.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return rank << np.uint64(32), t.astype(np.int64).ravel().astype(np.uint64), multipliers


def weight_levels(packed: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Rounded logarithm of count times rarity."""
    weight = np.log((packed & _LOW).astype(float)) + rarity[_class(packed)]
    return np.clip(np.rint(weight / STEP), 0, LEVELS - 1).astype(np.int64)


def sketch(packed: np.ndarray, starts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Band hashes of each document that has shingles, which documents those are, and a byte for every two draws.

    The upper half of a byte comes from a weighted draw, the lower half from a plain one.
    """
    some = np.flatnonzero(starts[1:] > starts[:-1])
    ranks, steps, multipliers = _draws()
    shingle = packed & ~_LOW
    level = weight_levels(packed, rarity) * CLASSES
    place = np.arange(len(packed), dtype=np.uint64)
    bands = np.zeros((len(some), BANDS + PLAIN_BANDS), np.uint64)
    draws = np.zeros((len(some), BANDS * ROWS), np.uint8)
    for k, multiplier in enumerate(multipliers if len(some) else ()):
        hashed = shingle * multiplier
        entry = level + (hashed >> np.uint64(48)).astype(np.int64)
        drawn = (np.minimum.reduceat(ranks[entry] | place, starts[some]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        draw = shingle[drawn] + steps[entry[drawn]]
        plain = np.minimum.reduceat(hashed, starts[some])
        for band, value in ((k // ROWS, draw), (BANDS + k // ROWS, plain)):
            if band < bands.shape[1]:
                bands[:, band] = mix(bands[:, band] * np.uint64(31) + value + np.uint64(band))
        draws[:, k] = (mix(draw) >> np.uint64(60) << np.uint64(4)) | (mix(plain) >> np.uint64(60))
    return bands, some, draws


def _shingle_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch):
            total += np.bincount(_class(shingle_sets(data, offsets)[0]), minlength=CLASSES)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["class", "n"])


def shingle_rarity(rows: DataFrame) -> np.ndarray:
    """Logarithm of the inverse document frequency of each class of shingles, over all documents."""
    counts = rows.select("text").mapInArrow(_shingle_classes, "class long, n long").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(CLASSES)
    frequency[counts["class"].to_numpy()] = counts["n"].to_numpy()
    return np.log(np.log1p(rows.count() / (frequency + 1)) + 1)


def components(edges: DataFrame) -> DataFrame:
    """(``id``, ``label``) of every node of ``edges(a, b)``; the label is the smallest id of its component."""
    both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("label")).checkpoint()
    while True:
        # A node sees its neighbours, itself and its label, which is a node too: following it halves long chains.
        seen = both.union(labels.select("id", F.explode(F.array("id", "label"))))
        moved = (
            seen.join(labels.hint("merge"), seen.b == labels.id)
            .groupBy("a")
            .agg(F.min("label").alias("next"), F.min(F.when(F.col("a") == F.col("b"), F.col("label"))).alias("label"))
            .checkpoint()
        )
        labels = moved.select(F.col("a").alias("id"), F.col("next").alias("label"))
        if moved.where("next < label").isEmpty():
            return labels


def _likely(least: float):
    """Leave out pairs whose draws of both kinds agree too seldom: four standard deviations below what ``least`` makes expect."""
    n = BANDS * ROWS
    # Half a byte of two different draws is the same once in 16 times.
    expected = least + (1 - least) / 16
    agree = expected * n - 4 * (n * expected * (1 - expected)) ** 0.5

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, n) for c in ("x", "y"))
            differ = x ^ y
            likely = ((differ < 16).sum(axis=1) >= agree) | ((differ & 15 == 0).sum(axis=1) >= agree)
            yield batch.select(["a", "b", "part"]).filter(pa.array(likely))

    return likely


def _verify(rarity, least: float):
    """The pairs of a part whose sets are similar enough, weighted or plain; the part holds each set once."""

    def verify(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        place = {key: i for i, key in enumerate(sets["id"].to_pylist())}
        packed = [np.frombuffer(s.as_buffer(), np.uint64) for s in sets["shingles"]]
        weights = [np.exp(weight_levels(p, rarity.value) * STEP) for p in packed]
        shingles = [p & ~_LOW for p in packed]
        totals = [w.sum() for w in weights]
        keep = []
        for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist(), strict=True):
            i, j = place[a], place[b]
            both, size = totals[i] + totals[j], len(shingles[i]) + len(shingles[j])
            # What two sets share is at most the lighter or smaller one.
            if (
                min(totals[i], totals[j]) * (1 + least) < least * both
                and min(len(shingles[i]), len(shingles[j])) * (1 + least) < least * size
            ):
                keep.append(False)
                continue
            at = np.minimum(np.searchsorted(shingles[j], shingles[i]), len(shingles[j]) - 1)
            same = shingles[j][at] == shingles[i]
            shared, common = np.minimum(weights[i][same], weights[j][at[same]]).sum(), np.count_nonzero(same)
            keep.append(shared >= least * (both - shared) or common >= least * (size - common))
        return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return verify


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_blocks(batch):
            packed, starts, _ = shingle_sets(data, offsets)
            sets = pa.Array.from_buffers(
                pa.binary(), end - row, [None, pa.py_buffer((starts * 8).astype(np.int32)), pa.py_buffer(packed)]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").slice(row, end - row), sets, batch.column("blocks").slice(row, end - row)],
                names=["id", "shingles", "blocks"],
            )


def _entries(rarity):
    """Every shingle of a text with its weight, and the number and the weight of all shingles of that text."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch):
                packed, starts, _ = shingle_sets(data, offsets)
                starts = starts.astype(np.int64)
                size = np.diff(starts)
                owner = np.repeat(np.arange(end - row), size)
                weight = np.exp(weight_levels(packed, rarity.value) * STEP)
                total = np.bincount(owner, weight, minlength=end - row)
                ids = batch.column("id").slice(row, end - row)
                for at in range(0, len(packed), ENTRY_ROWS):
                    part = slice(at, at + ENTRY_ROWS)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(owner[part])),
                            pa.array((packed[part] & ~_LOW).view(np.int64)),
                            pa.array(weight[part]),
                            pa.array(size[owner[part]].astype(float)),
                            pa.array(total[owner[part]]),
                        ],
                        names=["id", "shingle", "weight", "size", "total"],
                    )

    return entries


def rare_groups(texts: DataFrame, rarity, least: float) -> DataFrame:
    """Groups (``band``) of ``texts(id, text)`` in which every pair of at least ``least`` similarity meets.

    The shingles of a text are put in order, the rarest first.  What two texts share is at
    most what either has left from their first common shingle on.  So a text joins only the
    groups of shingles that leave enough for a partner of a given size, and sizes within five
    per cent share a group.  An edited copy whose own shingles already rule out such a partner joins no
    group of a shingle that all copies hold.  Both kinds of similarity, by number and by weight, have their groups.
    """
    entries = texts.mapInArrow(
        _entries(rarity),
        T.StructType([texts.schema["id"], T.StructField("shingle", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in ("weight", "size", "total"))]),
    ).checkpoint()
    shared = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    onward = Window.partitionBy("id").orderBy(F.desc("n"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    measure = lambda kind, left, size: F.struct(F.lit(kind).alias("kind"), left.cast("double").alias("left"), F.col(size).alias("size"))
    bucket = lambda size: F.floor(F.log(size) / np.log(SIZE_STEP))
    needed = lambda other: least / (1 + least) * (F.col("size") + other) * (1 - 1e-9)
    return (
        entries.join(shared.hint("merge"), "shingle")
        .withColumns({"count_left": F.count("*").over(onward), "weight_left": F.sum("weight").over(onward)})
        .select("id", "shingle", F.explode(F.array(measure(0, F.col("count_left"), "size"), measure(1, F.col("weight_left"), "total"))).alias("m"))
        .select("id", "shingle", "m.*")
        .where(F.col("left") >= needed(F.col("size") * least))
        .withColumn("own", bucket(F.col("size")))
        .withColumn("other", F.explode(F.sequence(bucket(F.col("size") * least * (1 - 1e-9)), bucket(F.col("size") / least * (1 + 1e-9)))))
        .where(F.col("left") >= needed(F.pow(F.lit(SIZE_STEP), F.col("other"))))
        .select(
            F.xxhash64("kind", "shingle", F.least("own", "other"), F.greatest("own", "other")).alias("band"),
            "id",
            "left",
            "size",
            F.signum(F.col("own") - F.col("other")).alias("side"),
        )
    )


def near_duplicate_classes(
    documents: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near duplicates.

    Two documents are linked when the Jaccard similarity of their five-word shingles,
    weighted by rarity or plain, is at least ``least``, or when their words are the same;
    classes are the connected components.  In a group of more than a few texts that share a band, all
    are compared with one hub.  Those still in different classes meet again in groups by
    their rarest shingles, with more and more hubs.  This ends when every group is one class or all its classes have been
    compared; members of a class are not compared with each other.  A comparison first
    counts agreeing draws, then reads both sets if those may be similar enough.  Texts without words, null ones included, are alone in
    their class; texts of under five words are linked to equal ones only.  Ids must be
    unique; other columns are not read.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rarity = spark.sparkContext.broadcast(shingle_rarity(rows))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch):
                packed, starts, words = shingle_sets(data, offsets)
                bands, some, draws = sketch(packed, starts, rarity.value)
                size = np.zeros(end - row + 1, np.int32)
                size[some + 1] = bands.shape[1]
                signs = np.zeros((end - row, BANDS * ROWS), np.uint8)
                signs[some] = draws
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, end - row),
                        pa.array(words.view(np.int64), mask=words == mix(np.zeros(1, np.uint64))[0]),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(size, dtype=np.int32)), pa.array(bands.ravel().view(np.int64))),
                        pa.array([sign.tobytes() for sign in signs], pa.binary()),
                    ],
                    names=["id", "words", "bands", "draws"],
                )

    id_field = rows.schema["id"]
    sketches = rows.mapInArrow(
        draw,
        T.StructType([
            id_field,
            T.StructField("words", T.LongType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
            T.StructField("draws", T.BinaryType()),
        ]),
    ).checkpoint()
    # Texts with the same words are one from here on.
    texts = sketches.where("words is not null").groupBy("words").agg(
        F.min_by("bands", "id").alias("bands"), F.min_by("draws", "id").alias("draws"), F.min("id").alias("id")
    )
    texts = texts.checkpoint()
    banded = texts.select("id", "draws", F.explode("bands").alias("band"))
    groups = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")

    pair = T.StructType([T.StructField("a", id_field.dataType), T.StructField("b", id_field.dataType)])

    def linked(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id"), "part").groupBy("id").agg(F.collect_set("part").alias("blocks"))
        sets = rows.join(wanted.hint("merge"), "id").mapInArrow(
            _sets,
            T.StructType([id_field, T.StructField("shingles", T.BinaryType()), T.StructField("blocks", T.ArrayType(T.LongType()))]),
        )
        sets = sets.select("id", "shingles", F.explode("blocks").alias("block"))
        return pairs.groupBy("part").cogroup(sets.groupBy("block")).applyInArrow(_verify(rarity, least), pair).checkpoint()

    # The first hub of a group is the text whose bands are the most common ones.  Among edited
    # copies that is the original or close to it, so one comparison links nearly all of them.
    shared = banded.join(groups.hint("merge"), "band").checkpoint()
    common = shared.groupBy("id").agg((-F.sum("n")).alias("rare"))
    ranked = shared.select("band", "id").join(common.hint("merge"), "id")
    first = ranked.groupBy("band").agg(F.min(F.struct("rare", "id")).alias("first")).select("band", F.col("first.id").alias("first"))
    waiting = shared.join(first.hint("merge"), "band").select(
        "band", "id", "n", "draws", F.col("id").alias("label"), ((F.col("n") <= SMALL_GROUP) | (F.col("id") == F.col("first"))).alias("hub")
    ).checkpoint()

    def compared(waiting: DataFrame, able: str) -> DataFrame:
        """Links between the hubs of each group and its other texts, as far as they belong to different classes."""
        met = waiting.where("hub").select("band", *(F.col(c).alias(f"hub_{c}") for c in waiting.columns if c not in ("band", "n", "hub")))
        pairs = waiting.join(met.hint("merge"), "band").where(f"label != hub_label and (not hub or id < hub_id) and {able}")
        # A large group is compared in parts, each of which reads a bounded number of sets.
        block = lambda key: F.pmod(F.xxhash64(key), F.floor(F.col("n") / BLOCK_SETS) + 1)
        pairs = pairs.select(
            F.least("id", "hub_id").alias("a"),
            F.greatest("id", "hub_id").alias("b"),
            F.xxhash64("band", block("id"), block("hub_id")).alias("part"),
            F.col("draws").alias("x"),
            F.col("hub_draws").alias("y"),
        ).mapInArrow(_likely(least), T.StructType([*pair.fields, T.StructField("part", T.LongType())]))
        return linked(pairs.groupBy("a", "b").agg(F.min("part").alias("part")).checkpoint())

    def undecided(members: DataFrame) -> DataFrame:
        """The members of groups that still hold several classes, with their ``label`` and the size ``n`` of the group."""
        members = members.join(labels.hint("merge"), "id", "left").withColumn("label", F.coalesce("label", "id"))
        mixed = members.groupBy("band").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        return members.join(mixed.where("low < high").select("band", "n").hint("merge"), "band")

    labels = components(compared(waiting, "true"))
    # Hubs have met their whole group.  The rest of a group that is not one class meets again by rare shingles.
    rest = undecided(waiting.where("not hub").select("band", "id")).select("id").distinct()
    members = rare_groups(rows.join(rest.hint("merge"), "id"), rarity, least)
    able = f"(side = 0 or side != hub_side) and least(left, hub_left) >= {least / (1 + least) * (1 - 1e-9)!r} * (size + hub_size)"
    hubs = 1
    while True:
        hubs *= HUB_GROWTH
        is_hub = F.pmod(F.xxhash64("id", F.lit(hubs)), F.ceil(F.col("n") / hubs)) == 0
        waiting = undecided(members).withColumn("hub", is_hub)
        waiting = waiting.join(texts.select("id", "draws").hint("merge"), "id").checkpoint()
        if waiting.isEmpty():
            break
        found = compared(waiting, able)
        if not found.isEmpty():
            # A class is a star around its label, so only new links take time.
            labels = components(labels.where("id != label").select(F.col("id").alias("a"), F.col("label").alias("b")).union(found))
        members = waiting.where("not hub").select("band", "id", "left", "size", "side")
    return (
        sketches.select("id", "words")
        .join(texts.select("words", F.col("id").alias("text_id")), "words", "left")
        .join(labels.withColumnRenamed("id", "text_id"), "text_id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("label", "text_id", "id").alias("class_id"))
    )


def keep_one_of_each(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that have the smallest id of their class, with all their columns."""
    kept = near_duplicate_classes(documents, least).where("doc_id = class_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
