from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ltvforge.llm import ordered_packing as packing
from tests.llm.rows import documents


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def test_cuts_cost_as_little_as_trying_every_start():
    rng = np.random.default_rng(5)
    for _ in range(60):
        ends = np.cumsum(rng.integers(1, 90, rng.integers(1, 25)))
        sentences = np.setdiff1d(np.unique(rng.integers(1, ends[-1] + 1, 40)), ends)
        places, cost = packing.places_to_cut(ends, sentences, 64)
        best = [0] + [float("inf")] * (len(places) - 1)
        for i in range(1, len(places)):
            reach = [j for j in range(i) if places[i] - places[j] <= 64]
            best[i] = min(best[j] + padding(places[i] - places[j], 64) for j in reach) + cost[i] + packing.NEXT_SEQUENCE
        cuts = packing.cut_stream(places, cost, 64)
        price = dict(zip(places.tolist(), cost.tolist(), strict=True))
        paid = sum(padding(b - a, 64) + price[b] + packing.NEXT_SEQUENCE for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == ends[-1] and paid == best[-1]


def test_every_token_lies_in_one_piece(spark):
    # Made-up texts with what tokenizers find odd: marks, controls, long runs and special tokens.
    texts = [None, "", " ", "A short one.", "one word after another " * 900, "x" * 30_000, " " * 1_000_000, "Ünï, cöde! é ΣΑΣ İst don't 3.5\t\x1c\x85 a b <|endoftext|>."]
    texts += [f"Text {i} has {'many words and ' * (i % 40)}ends. Then? More: {'yes, ' * (i % 7)}no." for i in range(500)]
    found = packing.pack_in_order(documents(spark, texts).repartition(3), packing.default_tokenizer(), group_tokens=9000)
    rows = found.withColumn("crc", F.crc32("ids")).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 > 0
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = []
        for start, part, total in sorted(pieces[i]):
            assert start == len(ids)
            ids += part
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] and total == len(ids)
    lengths = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        lengths.append(end)
    assert max(lengths) <= 2048
    assert sum(padding(n, 2048) for n in lengths) < 0.02 * sum(lengths)


def test_empty_table_and_repeated_rows(spark):
    twice = documents(spark, ["Same text.", "Same text."]).withColumn("doc_id", F.lit(1)).withColumn("start", F.lit("x"))
    assert packing.pack_in_order(twice, packing.default_tokenizer()).agg(F.sum("length")).first()[0] == 8
    assert packing.pack_in_order(twice.limit(0), packing.default_tokenizer()).count() == 0
