"""Pack documents into training sequences in their order, cutting where it hurts least.

The documents of a part of the table form one stream of tokens.  Dynamic programming
chooses where to cut it: each sequence costs its padding, a cut at the end of a
document is free, one at the end of a sentence costs little and any other more.
"""

from __future__ import annotations

import os
import unicodedata
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Costs in tokens of padding: of a cut after a sentence, of any other cut inside a document, of one more sequence.
SENTENCE_CUT = 8
INNER_CUT = 64
NEXT_SEQUENCE = 16
#: Documents are packed together until they hold this many tokens.
GROUP_TOKENS = 1 << 20
#: Stretches without a sentence end get places to cut this far apart at most.
GRID = 32
#: Words whose ids are remembered, and the longest such word.
KNOWN_WORDS, KNOWN_LENGTH = 1_000_000, 64


class WordIds(dict):
    """Token ids of words as little-endian 32-bit values, for a tokenizer that drops white space."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.model = self.tokenizer.model
        self.bytes = {b: chr(c) for b, c in _byte_letters().items()}
        ends = [i for token, i in self.tokenizer.get_vocab().items() if token.removesuffix("</w>")[-1:] in (".", "!", "?")]
        self.ends_sentence = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_sentence[ends] = True

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) > 1 and word[-1] in ".,!?" and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and unicodedata.is_normalized("NFC", word) and not {"Σ", "İ"} & set(word):
            # Plain words need no normalising beyond lower case and are never split, so the merges alone decide.
            letters = word.lower().encode().decode("latin-1").translate(self.bytes)
            ids = np.array([token.id for token in self.model.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= KNOWN_LENGTH:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte: itself if printable, else the next free one from 256 on."""
    printable = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    others = iter(range(256, 512))
    return {b: b if b in printable else next(others) for b in range(256)}


@lru_cache(maxsize=1)
def _words(description: str) -> WordIds:
    return WordIds(description)


def places_to_cut(ends: np.ndarray, sentences: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a stream of tokens may be cut, from 0 to its end, and what each costs.

    ``ends`` and ``sentences`` are the positions after documents and after sentences.
    Long stretches between them can be cut on a grid, and the last ``capacity``
    tokens anywhere, so that they can be divided without a remainder.
    """
    marks = np.union1d(np.r_[0, ends], sentences)
    step = max(1, min(GRID, capacity // 16))
    wide = np.flatnonzero(np.diff(marks) > 4 * step)
    grid = [np.arange(marks[i] + step, marks[i + 1], step) for i in wide]
    places = np.unique(np.concatenate([marks, *grid, np.arange(max(1, ends[-1] - capacity), ends[-1])]))
    cost = np.full(len(places), INNER_CUT)
    cost[np.searchsorted(places, sentences)] = SENTENCE_CUT
    cost[np.searchsorted(places, np.r_[0, ends])] = 0
    return places, cost


def cut_stream(places: np.ndarray, cost: np.ndarray, capacity: int) -> list[int]:
    """The cheapest sequence ends among ``places``; the last one is always an end.

    A sequence is padded to ``capacity`` unless its length is a power of two.  The best
    start of a padded one is the front of a monotone queue over the starts in reach;
    starts at a distance of a power of two are tried one by one.
    """
    at = np.full(places[-1] + 1, -1, np.int64)
    at[places] = np.arange(len(places))
    exact: list[tuple[np.ndarray, np.ndarray]] = []
    power = 1
    while power <= capacity:
        to = np.flatnonzero(places >= power)
        start = at[places[to] - power]
        exact.append((to[start >= 0], start[start >= 0]))
        power *= 2
    to, start = (np.concatenate(x) for x in zip(*exact, strict=True))
    order = np.argsort(to, kind="stable")
    to, start = [*to[order].tolist(), -1], start[order].tolist()
    where, price = places.tolist(), (cost + NEXT_SEQUENCE).tolist()
    total, origin = [0] * len(where), [0] * len(where)
    queue = deque([(0, 0, 0)])
    next_exact = 0
    for i in range(1, len(where)):
        here = where[i]
        while queue[0][1] < here - capacity:
            queue.popleft()
        least, _, source = queue[0]
        least += capacity - here
        while to[next_exact] == i:
            j = start[next_exact]
            if total[j] < least:
                least, source = total[j], j
            next_exact += 1
        total[i] = least = least + price[i]
        origin[i] = source
        least += here
        while queue and queue[-1][0] > least:
            queue.pop()
        queue.append((least, here, i))
    cuts = [len(where) - 1]
    while origin[cuts[-1]]:
        cuts.append(origin[cuts[-1]])
    return [where[i] for i in reversed(cuts)]


def pack_in_order(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` tokens, in the order of the table.

    ``tokenizer`` is the file of a word-based BPE tokenizer that this process can read.
    Every document is its tokens and then ``end_id``; null and empty texts are ``end_id``
    alone.  Sequences are meant to be padded to ``capacity``, except those whose length
    is a power of two.  A row is a piece: the document's id, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (binary, 32-bit little-endian), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are packed as often as
    they occur.  Each partition is read once and packed by itself; nothing is shuffled.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = documents.sparkSession.sparkContext.broadcast(file.read())
    rows = documents.select(F.col(id_col), F.col(text_col).cast("string").alias("__text"))
    end = np.array([end_id], "<u4").tobytes()
    long = T.LongType()
    schema = T.StructType([
        rows.schema[0], T.StructField("start", long), T.StructField("length", long), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", long), T.StructField("sequence_id", long), T.StructField("offset", long),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(description.value)
        sequences = TaskContext.get().partitionId() << 40
        keys: list[pa.Array] = []
        texts: list[bytes] = []

        def pieces() -> pa.RecordBatch:
            nonlocal sequences
            ends = np.cumsum([len(x) // 4 for x in texts])
            stream = b"".join(texts)
            ids = np.frombuffer(stream, "<u4")
            inside = ids != end_id
            sentences = np.flatnonzero(inside & words.ends_sentence[np.where(inside, ids, 0)]) + 1
            cuts = np.array(cut_stream(*places_to_cut(ends, sentences, capacity), capacity))
            starts = np.union1d(np.r_[0, ends[:-1]], np.r_[0, cuts[:-1]])
            stops = np.r_[starts[1:], ends[-1]]
            document, sequence = np.searchsorted(ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            begins, opened = np.r_[0, ends[:-1]], np.r_[0, cuts[:-1]]
            out = [
                pa.concat_arrays(keys).take(pa.array(document)),
                pa.array(starts - begins[document]),
                pa.array(stops - starts),
                pa.array([stream[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.binary()),
                pa.array((ends - begins)[document]),
                pa.array(sequence + sequences),
                pa.array(starts - opened[sequence]),
            ]
            sequences += len(cuts)
            return pa.RecordBatch.from_arrays(out, names=schema.names)

        waiting = 0
        for batch in batches:
            for i, text in enumerate(batch.column(1)):
                keys.append(batch.column(0).slice(i, 1))
                texts.append(words.encode(text.as_py() or "") + end)
                waiting += len(texts[-1]) // 4
                if waiting >= group_tokens:
                    yield pieces()
                    keys, texts, waiting = [], [], 0
        if texts:
            yield pieces()

    return rows.mapInArrow(pack, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
