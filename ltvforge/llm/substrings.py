"""Remove long repeated substrings, keeping the first occurrence of each.

A byte goes when a string of ``length`` bytes that covers it also starts earlier.
Only whether an earlier match has ``length`` bytes matters, not how long it is.  So no
suffix array or longest previous factor is computed: strings of ``length`` bytes are
sorted, and in a run of equal ones all but that with the smallest position go.

Sorting every suffix of a corpus would move each byte a hundred times.  Instead,
every string of ``length`` bytes is represented by its smallest gram (the same one
wherever the string stands).  Only strings whose gram occurs more than once can
repeat, and strings with equal grams meet in one partition.  Where all that a gram represents is the same in two places, the later one
goes as a whole, found by a hash; the bytes of the others are fetched and their strings sorted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ltvforge.llm.words import CASED, mix, prefix_hash, sliding_min, span_hash, text_blocks

LENGTH = 100
GRAM = 32
#: Strings sorted together in a task; a larger group of equal grams is sorted by relative place.
CHUNK = 150_000
_LOW = np.uint64(0xFFFFFFFF)


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each run of starts in a document that share a representative gram: the gram's hash, a hash of all
    bytes of the run's strings, the document, the first start, the number of starts and the gram's place."""
    run = length - GRAM + 1
    at = np.arange(max(0, len(data) - GRAM + 1))
    prefix = prefix_hash(data, CASED)
    grams = mix(span_hash(prefix, at, at + GRAM))
    best = (sliding_min((grams & ~_LOW) | at.astype(np.uint64), run) & _LOW).astype(np.int64)
    document = np.searchsorted(offsets, np.arange(len(best)), side="right") - 1
    valid = np.arange(len(best)) + length <= offsets[document + 1] if len(best) else np.zeros(0, bool)
    start = np.flatnonzero(valid)
    place, document = best[start], document[start]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (document[1:] != document[:-1])])) if len(start) else start
    first, doc = start[new], document[new]
    count = np.diff(np.append(new, len(start)))
    shift = place[new] - first
    whole = mix(span_hash(prefix, first, first + count - 1 + length) + (count << 10 | shift).astype(np.uint64))
    return grams[place[new]], whole, doc, first - offsets[doc], count, shift


def _find_anchors(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch):
                gram, whole, doc, first, count, shift = anchors(data, offsets, length)
                ids = batch.column(0).slice(row, end - row).take(pa.array(doc))
                packed = (first << 20) | (count << 10) | shift
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(packed)], names=["id", "gram", "whole", "run"]
                )

    return find


def _whole_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` rows or more in which no group of equal ``gram`` is cut; the input is sorted by it."""
    waiting: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        gram = batch.column("gram")
        if rows >= size and (cut := pc.index(pc.equal(gram, gram[-1]), True).as_py()):
            yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
            waiting, rows = [], 0
            batch = batch.slice(cut)
        elif rows >= size and waiting[-1].column("gram")[-1] != gram[0]:
            yield pa.Table.from_batches(waiting)
            waiting, rows = [], 0
        waiting.append(batch)
        rows += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting)


def _same_place(rows: pa.RecordBatch | pa.Table, last: pa.RecordBatch | None = None) -> np.ndarray:
    """Whether each row has the document and run of the one before it; ``last`` comes before the first."""
    out = np.ones(rows.num_rows, bool)
    for name in ("id", "run"):
        column = rows[name]
        out[0] &= last is not None and last[name][0] == column[0]
        out[1:] &= np.asarray(pc.fill_null(pc.equal(column.slice(1), column.slice(0, len(column) - 1)), False))
    return out


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop runs that cannot repeat; ``copy`` tells those that repeat as a whole from those to be looked at.

    Rows come by gram, then ``whole``, then place.  The first row of each ``whole``
    stays if another ``whole`` has its gram; one is held back until the next is known.
    The same place twice comes from a repeated document row and is no copy.
    """
    before = (None, None)
    last: pa.RecordBatch | None = None
    held: pa.RecordBatch | None = None
    held_before = None
    flagged = lambda rows, copy: rows.append_column("copy", pa.array(np.full(rows.num_rows, copy)))
    for batch in batches:
        if not batch.num_rows:
            continue
        gram, whole = batch.column("gram").to_numpy(), batch.column("whole").to_numpy()
        same = np.empty(len(gram), bool)
        same[0] = before == (gram[0], whole[0])
        same[1:] = (gram[1:] == gram[:-1]) & (whole[1:] == whole[:-1])
        before = (gram[-1], whole[-1])
        yield flagged(batch.filter(pa.array(same & ~_same_place(batch, last))), True)
        last = batch.slice(len(gram) - 1)
        firsts = batch.filter(pa.array(~same))
        if held is not None:
            firsts = pa.Table.from_batches([held, firsts]).combine_chunks().to_batches()[0]
        if not firsts.num_rows:
            continue
        gram = firsts.column("gram").to_numpy()
        near = np.zeros(len(gram) + 1, bool)
        near[1:-1] = gram[1:] == gram[:-1]
        near[0] = held_before == gram[0]
        yield flagged(firsts.slice(0, len(gram) - 1).filter(pa.array((near[:-1] | near[1:])[:-1])), False)
        held, held_before = firsts.slice(len(gram) - 1), gram[-2] if len(gram) > 1 else held_before
    if held is not None and held_before == held.column("gram")[0].as_py():
        yield flagged(held, False)


def _cut_strings(length: int) -> Callable:
    """The bytes around each repeated gram that its strings span."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_blocks(batch):
                runs = batch.column("runs").slice(row, end - row)
                doc = pc.list_parent_indices(runs).to_numpy()
                flat = runs.flatten()
                gram, run = flat.field("gram"), flat.field("run").to_numpy()
                first, count = offsets[doc] + (run >> 20), (run >> 10) & 1023
                size = count + length - 1
                ends = np.cumsum(size)
                pick = np.repeat(first - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)
                strings = pa.Array.from_buffers(
                    pa.binary(), len(size), [None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data[pick])]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, end - row).take(pa.array(doc)), gram, pa.array(run), strings],
                    names=["id", "gram", "run", "bytes"],
                )

    return cut


def has_earlier(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each fixed-length string equals one with a smaller ``order``.

    Strings are sorted; in a run of equal ones all but the smallest position have a
    smaller one there.
    """
    if not len(strings):
        return np.zeros(0, bool)
    suffixes = np.argsort(strings)
    ranked, places = strings[suffixes], order[suffixes]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    least = np.minimum.reduceat(places, np.flatnonzero(new))
    out = np.zeros(len(strings), bool)
    out[suffixes] = places > least[np.cumsum(new) - 1]
    return out


def _find_repeats(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, CHUNK // 40):
            table = table.sort_by([("id", "ascending"), ("run", "ascending")])
            table = table.filter(pa.array(~_same_place(table))).combine_chunks()
            run = table["run"].to_numpy()
            count, shift = (run >> 10) & 1023, run & 1023
            text = table["bytes"].combine_chunks()
            text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
            at = np.frombuffer(text.buffers()[1], np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
            data = np.frombuffer(text.buffers()[2], np.uint8)
            owner = np.repeat(np.arange(len(run)), count)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            every = np.lib.stride_tricks.sliding_window_view(data, length)
            repeated = np.zeros(len(owner), bool)
            # Equal strings have the gram at the same relative place, so a large chunk is sorted place by place.
            place = shift[owner] - step
            parts = [np.arange(len(owner))] if len(owner) <= 4 * CHUNK else [np.flatnonzero(place == p) for p in np.unique(place)]
            for part in parts:
                strings = np.ascontiguousarray(every[at[owner[part]] + step[part]]).view(f"V{length}").ravel()
                repeated[part] = has_earlier(strings.view(f"S{length}"), part)
            edge = np.flatnonzero(repeated)
            if not len(edge):
                continue
            new = np.concatenate([[True], (edge[1:] != edge[:-1] + 1) | (owner[edge[1:]] != owner[edge[:-1]])])
            begin = edge[new]
            end = edge[np.append(np.flatnonzero(new)[1:] - 1, len(edge) - 1)]
            first = run >> 20
            yield pa.RecordBatch.from_arrays(
                [
                    table["id"].combine_chunks().take(pa.array(owner[begin])),
                    pa.array(first[owner[begin]] + step[begin]),
                    pa.array(first[owner[end]] + step[end] + length),
                ],
                names=["id", "start", "end"],
            )

    return find


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``start``, ``end``: byte ranges of ``documents(id, text)`` that stand earlier too; they may overlap."""
    kind = documents.schema["id"]
    fields = lambda *more: T.StructType([kind, *(T.StructField(n, t) for n, t in more)])
    long_ = T.LongType()
    found = documents.mapInArrow(_find_anchors(length), fields(("gram", long_), ("whole", long_), ("run", long_)))
    sorted_out = (
        found.repartition("gram")
        .sortWithinPartitions("gram", "whole", "id", "run")
        .mapInArrow(_sort_out, fields(("gram", long_), ("whole", long_), ("run", long_), ("copy", T.BooleanType())))
    )
    start = F.shiftright("run", 20)
    copies = sorted_out.where("copy").select(
        "id", start.alias("start"), (start + F.shiftright("run", 10).bitwiseAND(1023) - 1 + length).alias("end")
    )
    by_document = sorted_out.where("not copy").groupBy("id").agg(F.collect_list(F.struct("gram", "run")).alias("runs"))
    # A left join, as in remove_repeats, so that both use the same shuffle of the texts.
    strings = documents.join(by_document, "id", "left").mapInArrow(
        _cut_strings(length), fields(("gram", long_), ("run", long_), ("bytes", T.BinaryType()))
    )
    repeats = strings.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _find_repeats(length), fields(("start", long_), ("end", long_))
    )
    return copies.union(repeats)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data = (text.as_py() or "").encode()
            pieces, kept, removed, runs = [], 0, 0, 0
            end = -1
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > end:
                    pieces.append(data[max(end, 0) : span[0]])
                    runs += 1
                    removed += span[1] - span[0]
                else:
                    removed += max(0, span[1] - end)
                end = max(end, span[1])
            pieces.append(data[max(end, 0) :])
            left = b"".join(pieces)
            out.append((len(data), removed, runs, hashlib.sha256(left).hexdigest(), left.decode(errors="ignore")))
        columns = zip(*out, strict=True) if out else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
        )


def remove_repeats(documents: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes that a string of ``length`` bytes standing earlier covers.

    Earlier means in a document with a smaller id, or before it in the same one;
    matches never cross documents.  Returns the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept_sha256`` of the bytes left and
    ``kept_text``, which leaves out characters that lost some of their bytes.

    Null texts are empty; texts under ``length`` bytes lose nothing.  Rows repeated in
    full count as one document, and each of them gets its result; different texts must
    have different ids.  Other columns are not read.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_spans(rows, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = T.StructType([
        rows.schema["id"],
        *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
        T.StructField("kept_sha256", T.StringType()),
        T.StructField("kept_text", T.StringType()),
    ])
    return rows.join(spans, "id", "left").mapInArrow(_remove, schema).withColumnRenamed("id", id_col)


def cut_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with their texts cut by :func:`remove_repeats`, all columns kept.

    ``n_chars`` is counted again where texts changed.  A document of which nothing is
    left is dropped; one that was empty before stays.
    """
    left = remove_repeats(documents, length).where("n_removed > 0").select("doc_id", F.col("kept_text").alias("__kept"))
    left = left.dropDuplicates(["doc_id"])
    cut = documents.join(left, "doc_id", "left").where("`__kept` is null or `__kept` != ''")
    changed = F.col("__kept").isNotNull()
    texts = {"text": F.coalesce("__kept", "text")}
    if "n_chars" in documents.columns:
        texts["n_chars"] = F.when(changed, F.length("__kept").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumns(texts).select(*documents.columns)
