import random

import corpus_pipeline
from tests.llm.rows import documents


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    sentence = lambda n: " ".join(rng.choice("abcdefgh") + str(rng.randrange(300)) for _ in range(n))
    good = [sentence(120) for _ in range(150)]
    junk = ["#### $$$$ " * 60 + str(i) for i in range(50)]
    question, passage = sentence(14), sentence(60)
    extra = [good[0], good[1] + " end", good[2] + " " + question, good[3][:50] + passage, passage + good[4][:50], None, ""]
    docs = documents(spark, good + junk + extra)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, int(i < 150), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    assert not left[0] & set(range(150, 200)) and set(range(150)) <= left[0]
    assert {200, 201} & left[1] == set() and set(range(150)) <= left[1]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert not passage[:110] in (texts.get(204) or "")
    assert 202 not in left[3] and set(range(150)) <= left[3]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {i for i in left[3] if texts[i]}
