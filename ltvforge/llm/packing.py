"""Pack documents into fixed-size training sequences by best fit, keeping relatives apart."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents are dealt at random to groups of about this many, packed independently.
GROUP_ROWS = 4000


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Bin of each piece, largest pieces first.

    Bins are kept in order of the room left.  From the smallest sufficient room on,
    the search moves to the next bin until one holds neither the piece's source nor
    its cluster; a piece that no bin takes opens another.  A null conflicts with nothing.
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bits = {c: 1 << i for i, c in enumerate(dict.fromkeys(c for c in clusters if c is not None))}
    rooms: list[tuple[int, int]] = []
    held: list[list[int]] = []
    out = [0] * len(sizes)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        source, cluster = source_bits.get(sources[piece], 0), cluster_bits.get(clusters[piece], 0)
        at = bisect_left(rooms, (sizes[piece], -1))
        while at < len(rooms) and (held[rooms[at][1]][0] & source or held[rooms[at][1]][1] & cluster):
            at += 1
        if at < len(rooms):
            room, into = rooms.pop(at)
        else:
            room, into = capacity, len(held)
            held.append([0, 0])
        held[into][0] |= source
        held[into][1] |= cluster
        if room > sizes[piece]:
            insort(rooms, (room - sizes[piece], into))
        out[piece] = into
    return out


def pack(
    documents: DataFrame,
    capacity: int,
    length: Column,
    source: Column,
    cluster: Column,
    id_col: str = "doc_id",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Place every document in sequences of ``capacity`` units (of whatever ``length`` counts).

    No sequence holds two documents of one source or of one cluster of duplicates.
    A document longer than a sequence is cut; its full pieces are sequences of their
    own and its rest is packed.  Returns a row per piece: the id, ``piece`` (from 0),
    ``start`` and ``length`` in the document, ``sequence`` (its id) and ``offset`` (the
    place in it).  A document of length 0 or null gets one row without a sequence.
    Repeated rows are packed as often as they occur, in different sequences if they
    share a cluster.  Only the given columns are read, and texts are never moved.
    """
    rows = documents.select(
        F.col(id_col).alias("id"),
        F.coalesce(length.cast("long"), F.lit(0)).alias("n"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    )
    groups = documents.count() // group_rows + 1
    rest = F.when((F.col("n") % capacity == 0), 0).otherwise(F.col("n") % capacity)
    dealt = rows.withColumn("rest", rest).withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    number = F.lit(0).cast("long")
    schema = dealt.select("id", "group", "n", "rest", number.alias("bin"), number.alias("offset"), number.alias("row")).schema

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "n", "cluster"], kind="stable", ignore_index=True)
        some = rows[rows["rest"] > 0]
        none_as_null = lambda values: [None if pd.isna(v) else v for v in values]
        bins = best_fit(some["rest"].tolist(), none_as_null(some["source"]), none_as_null(some["cluster"]), capacity)
        rows["bin"] = pd.Series(bins, index=some.index, dtype="float").reindex(rows.index).fillna(-1).astype("int64")
        rows["offset"] = rows.groupby("bin")["rest"].cumsum() - rows["rest"]
        # Full pieces are sequences of their own, named after the row, as ids may repeat.
        rows["row"] = range(len(rows))
        return rows[["id", "group", "n", "rest", "bin", "offset", "row"]]

    packed = dealt.groupBy("group").applyInPandas(place, schema)
    whole = F.floor(F.col("n") / capacity)
    piece = F.struct(
        F.col("k").alias("piece"),
        (F.col("k") * capacity).alias("start"),
        F.least(F.lit(capacity).cast("long"), F.col("n") - F.col("k") * capacity).alias("length"),
    )
    last = F.col("k") == whole
    return (
        packed.withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.ceil(F.col("n") / capacity) - 1))))
        .select("*", piece.alias("p"))
        .select(
            F.col("id").alias(id_col),
            "p.*",
            F.when(last & (F.col("rest") > 0), F.concat_ws("-", F.col("group"), F.col("bin")))
            .when(F.col("n") > 0, F.concat_ws("-", F.col("group"), F.lit("full"), F.col("row"), F.col("k")))
            .alias("sequence"),
            F.when(F.col("n") == 0, F.lit(None)).when(last & (F.col("rest") > 0), F.col("offset")).otherwise(0).alias("offset"),
        )
    )


def pack_texts(documents: DataFrame, capacity: int = 8192) -> DataFrame:
    """Sequences of ``capacity`` UTF-8 bytes, apart by source and by exact copies of a text."""
    return pack(documents, capacity, F.octet_length("text"), F.col("source"), F.xxhash64("text"))
