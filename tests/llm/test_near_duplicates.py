import random

import numpy as np

from ltvforge.llm import near_duplicates
from ltvforge.llm.near_duplicates import keep_one_of_each, near_duplicate_classes, sketch
from tests.llm.rows import documents, words


def shingles(text):
    w = words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def classes(texts, least=0.8):
    """Plain Jaccard classes over all pairs."""
    label = list(range(len(texts)))
    sets = [shingles(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            same = words(texts[i]) == words(texts[j]) != []
            if same or (sets[i] and sets[j] and len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j])):
                old, new = sorted((label[i], label[j]), reverse=True)
                label = [new if x == old else x for x in label]
    return label


def test_finds_copies_and_leaves_others_alone(spark):
    rng = random.Random(9)
    text = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randrange(40)) for _ in range(n)]
    texts = [None, "", "...", "one two", "One, two!", "one two three"]
    for _ in range(40):
        base = text(rng.randrange(150, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(3)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base[: len(base) // 2] + text(len(base) // 2)))
    family = text(300)
    for i in range(40):  # one text with many slightly different copies
        copy = list(family)
        copy[i * 7] = f"edit{i}"
        texts.append(" ".join(copy))
    texts += [texts[10]] * 5
    docs = documents(spark, texts).selectExpr("*", "1 as id", "2 as band", "3 as words")
    got = [r.class_id for r in near_duplicate_classes(docs).orderBy("doc_id").collect()]
    assert got == classes(texts)
    assert keep_one_of_each(docs).count() == len(set(got))
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_links_inside_a_group_of_different_texts(spark):
    rng = random.Random(4)
    text = lambda n: [rng.choice("abcdefghijklmnop") + str(rng.randrange(90)) for _ in range(n)]
    passage, texts = text(240), []
    for _ in range(40):  # all share a passage and so many bands; each has one near copy
        own = passage + text(80)
        texts += [" ".join(own), " ".join([*own[:-3], "changed", *own[-2:]])]
    got = [r.class_id for r in near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == classes(texts) == [i - i % 2 for i in range(80)]


def test_links_edited_copies_that_are_a_third_of_all_texts(spark):
    rng = random.Random(5)
    text = lambda: [rng.choice("abcdefghijklmnop") + str(rng.randrange(90)) for _ in range(300)]
    original = text()
    texts = [" ".join(original)]
    for i in range(99):  # 0.816 or 0.873 of the shingles are shared with the original, fewer with other copies
        copy = list(original)
        for k in range(6 - i % 2 * 2):
            copy[5 + k * 48 + rng.randrange(40)] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    texts += [" ".join(text()) for _ in range(200)]
    got = [r.class_id for r in near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == classes(texts) == [0] * 100 + list(range(100, 300))


def count_pairs(spark, monkeypatch):
    """An accumulator of the pairs that are compared shingle by shingle."""
    compared, likely = spark.sparkContext.accumulator(0), near_duplicates._likely

    def counted(least):
        inner = likely(least)

        def count(batches):
            for batch in inner(batches):
                compared.add(batch.num_rows)
                yield batch

        return count

    monkeypatch.setattr(near_duplicates, "_likely", counted)
    return compared


def test_copies_too_different_for_a_link_are_not_compared_pair_by_pair(spark, monkeypatch):
    rng = random.Random(7)
    original = [rng.choice("abcdefghijklmnop") + str(rng.randrange(90)) for _ in range(300)]
    texts = [" ".join(original)]
    for i in range(300):  # every other copy resembles the original by 0.5 to 0.75 only
        copy = list(original)
        for k in rng.sample(range(58), 4 if i % 2 else rng.randrange(10, 18)):
            copy[5 * k + 4] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    texts.append(texts[1] + " and its own near copy")
    compared = count_pairs(spark, monkeypatch)
    got = [r.class_id for r in near_duplicate_classes(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == classes(texts)
    assert got[1] == got[-1] == 1
    assert compared.value < 30 * len(texts)


def test_edited_copies_meet_their_original_first(spark, monkeypatch):
    rng = random.Random(6)
    original = [rng.choice("abcdefghijklmnop") + str(rng.randrange(90)) for _ in range(300)]
    texts = []
    for i in range(249):
        copy = list(original)
        for k in range(4):
            copy[rng.randrange(300)] = f"edit{i}x{k}"
        texts.append(" ".join(copy))
    texts.append(" ".join(original))  # the smallest ids are edited copies
    compared = count_pairs(spark, monkeypatch)
    got = {r.class_id for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert got == {0}
    assert compared.value < 24 * len(texts)


def test_draws_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(1)
    rarity = np.full(1 << 16, 1.5)
    shared = rng.integers(0, 1 << 44, 800, dtype=np.uint64)
    agree = []
    for _ in range(40):
        own = [rng.integers(0, 1 << 44, 100, dtype=np.uint64) for _ in range(2)]
        sets = [np.sort(np.concatenate([shared, o])) << np.uint64(20) | np.uint64(1) for o in own]
        bands, *_ = sketch(np.concatenate(sets), np.array([0, 900, 1800]), rarity)
        agree.append((bands[0] == bands[1]).mean())
        shared = rng.integers(0, 1 << 44, 800, dtype=np.uint64)
    assert abs(np.mean(agree) - 0.8**4) < 0.06
