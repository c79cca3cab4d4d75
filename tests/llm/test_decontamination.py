import hashlib
import random

from ltvforge.llm.decontamination import contamination_report, drop_contaminated, find_passages
from tests.llm.rows import documents, words


def brute(texts, items, window=10):
    out = []
    item_words = [(i, words(t)) for i, t in items]
    for text in texts:
        own, hit, found = words(text), set(), set()
        for item, ws in item_words:
            size = min(window, len(ws))
            if not size:
                continue
            wanted = {tuple(ws[k : k + size]) for k in range(len(ws) - size + 1)}
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in wanted:
                    hit.update(range(k, k + size))
                    found.add(str(item))
        names = ",".join(sorted(found))
        out.append((len(own), len(hit), len(found), hashlib.sha256(names.encode()).hexdigest(), bool(hit)))
    return out


def cases():
    rng = random.Random(5)
    vocabulary = ["Aa", "bé", "c", "ñandú", "E5", "f", "漢字"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 5, 9, 10, 11, 14, 30]))) for i in range(2, 14)]
    items += [(40, None), (41, "  --"), (42, items[0][1])]
    items = [x for x in items if len(words(x[1])) != 1 or x[0] % 2]
    texts = [text(rng.randrange(0, 80)) for _ in range(40)]
    texts += [None, "", "!!", items[3][1], items[5][1].upper() + " x " + items[6][1], text(5) + items[7][1] + text(9)]
    texts += [texts[0], " ".join(["f"] * 3000)]
    return texts, items


def test_matches_brute_force_in_one_part_and_in_several(spark):
    texts, items = cases()
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumnRenamed("text", "text")
    expected = brute(texts, items)
    got = [tuple(r)[1:] for r in contamination_report(docs, benchmark).orderBy("doc_id").collect()]
    assert got == expected
    split = find_passages(docs, benchmark, part_bytes=60).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, len(r["items"])) for r in split] == [e[:3] for e in expected]


def test_repeated_documents_empty_tables_and_extra_columns(spark):
    docs = documents(spark, ["a b c d e f g h i j k", "other words"])
    benchmark = spark.createDataFrame([(1, "b c d e f g h i j k l", 3)], "item_id long, text string, n_words int")
    twice = docs.union(docs).selectExpr("*", "1 as id", "2 as runs")
    assert find_passages(twice, benchmark).count() == 4
    assert find_passages(twice, benchmark, part_bytes=10).count() == 4
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [1]
    assert find_passages(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert find_passages(docs.limit(0), benchmark).count() == 0


def test_repeated_words_take_time_in_proportion(spark):
    items = spark.createDataFrame([("a", "la " * 3_000), ("b", "la " * 12 + "end"), ("c", "la la la")], "item_id string, text string")
    rows = find_passages(documents(spark, ["la " * 100_000, "la la", None]), items).orderBy("doc_id").collect()
    assert [(r.n_hit, r.items) for r in rows] == [(100_000, ["a", "b", "c"]), (0, []), (0, [])]
