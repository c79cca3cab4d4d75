import hashlib
import random

from ltvforge.llm.substrings import cut_repeats, remove_repeats
from tests.llm.rows import documents


def brute(texts, length=100):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            if piece in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(piece)
        left = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(data), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared = [text(n) for n in (90, 99, 100, 101, 140, 400, 900)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 350, "ab" * 300, "é" * 120]
    for _ in range(60):
        texts.append("".join(rng.choice([text(rng.randrange(0, 150)), rng.choice(shared), rng.choice(shared)[rng.randrange(60) :]]) for _ in range(5)))
    texts += [texts[10], texts[10], texts[11] + "tail", "y" + texts[12]]
    docs = documents(spark, texts).selectExpr("*", "1 as id", "2 as start", "3 as gram")
    got = remove_repeats(docs).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == brute(texts)


def test_empty_table_and_kept_text(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0
    passage = " ".join(f"word{i}" for i in range(40))
    got = remove_repeats(documents(spark, [passage + "!", "Start. " + passage])).orderBy("doc_id").collect()
    assert [r.kept_text for r in got] == [passage + "!", "Start. "]


def test_repeated_rows_count_as_one_document(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = text(300)
    texts = [passage, text(200) + passage[50:250] + text(30), text(500), passage + text(40), passage]
    docs = documents(spark, texts)
    twice = docs.union(docs).union(docs.where("doc_id = 2"))
    once = {r.doc_id: r for r in remove_repeats(docs).collect()}
    got = remove_repeats(twice).collect()
    assert len(got) == 11 and all(r == once[r.doc_id] for r in got)
    kept = sorted((r.doc_id, r.text) for r in cut_repeats(twice).collect())
    assert kept == sorted((i, once[i].kept_text) for i in [0, 0, 1, 1, 2, 2, 2, 3, 3])
