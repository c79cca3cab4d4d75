import random
import zlib

from ltvforge.llm.quality import quality_scores
from tests.llm.rows import documents


def test_learns_on_one_part_and_holds_on_the_other(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("aeioustrn") for _ in range(rng.randrange(2, 9)))
    texts, labels = [], []
    for i in range(500):
        good = rng.random() < 0.7
        text = " ".join(word() + ("" if good else rng.choice(["$$$", "%%", ""])) for _ in range(rng.randrange(5, 120)))
        texts.append(text)
        labels.append((i, int(good), 0))
    texts += [None, "", "x" * 100_000]
    docs = documents(spark, texts).selectExpr("*", "1 as size", "2 as words")
    table = spark.createDataFrame([*labels, (9999, None, None)], "doc_id long, quality int, toxic int")
    got = quality_scores(docs, table).orderBy("doc_id").collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)
    held = [(r.predicted, labels[r.doc_id][1]) for r in got[:500] if r.held_out]
    assert sum(p == q for p, q in held) >= 0.95 * len(held)
    again = quality_scores(docs.repartition(7), table).orderBy("doc_id").collect()
    assert again == got
    assert quality_scores(docs, table.limit(0)).where("score != 0.5").count() == 0
    assert quality_scores(docs.limit(0), table).count() == 0
