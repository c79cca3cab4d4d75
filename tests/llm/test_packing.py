from collections import defaultdict

from pyspark.sql import functions as F

from ltvforge.llm.packing import best_fit, pack, pack_texts
from tests.llm.rows import documents


def test_takes_the_tightest_compatible_bin():
    # Rooms 4 and 3 are open; the piece of 3 fits best into 3, but its source is there.
    assert best_fit([7, 6, 3], ["a", "b", "a"], [None] * 3, 10) == [0, 1, 1]
    assert best_fit([7, 6, 3], ["a", "b", "c"], [None] * 3, 10) == [0, 1, 0]
    assert best_fit([5, 5, 5], ["a", "b", "c"], [1, 1, None], 10) == [0, 1, 0]


def test_sequences_hold_and_cover_everything(spark):
    texts = [None, "", "x" * 100, "y" * 250] + ["z" * (i % 90) + str(i) for i in range(300)] + ["same text"] * 40
    sources = [None if i % 9 == 0 else ("hot" if i % 3 == 0 else f"s{i % 50}") for i in range(len(texts))]
    docs = documents(spark, texts, sources)
    rows = pack(docs, 100, F.octet_length("text"), F.col("source"), F.xxhash64("text"), group_rows=100).collect()
    covered, bins = defaultdict(int), defaultdict(list)
    for r in rows:
        if r.sequence:
            covered[r.doc_id] += r.length
            bins[r.sequence].append((r.offset, r.length, r.doc_id))
        else:
            assert not texts[r.doc_id]
    assert all(covered[i] == len(t or "") for i, t in enumerate(texts))
    for pieces in bins.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
        for values in ([sources[d] for _, _, d in pieces], [texts[d] for _, _, d in pieces]):
            known = [v for v in values if v is not None]
            assert len(known) == len(set(known))
    assert pack_texts(docs.limit(0)).count() == 0


def test_repeated_long_rows_and_missing_ids_keep_sequences_apart(spark):
    docs = documents(spark, ["x" * 250] * 3).selectExpr("if(doc_id = 2, null, 7) doc_id", "text", "source", "1 bin", "2 as `group`")
    rows = pack(docs, 100, F.octet_length("text"), F.col("source"), F.lit(None))
    filled = rows.groupBy("sequence").agg(F.sum("length").alias("n")).collect()
    assert max(r.n for r in filled) <= 100 and sum(r.n for r in filled) == 750
