import math
import re
import zlib
from collections import Counter

import pytest

from ltvforge.llm.language_model import score_texts
from tests.llm.rows import documents


def brute(texts, prior=100.0):
    read = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    single, pairs = Counter(), Counter()
    for text, h in zip(texts, held):
        if not h:
            tokens = read(text)
            single.update(tokens)
            pairs.update(zip([None, *tokens], tokens))
    n, v = sum(single.values()), len(single)
    out = []
    for text, h in zip(texts, held):
        tokens = read(text)
        root = lambda w: (single[w] + 0.5) / (n + 0.5 * (v + 1))
        base = sum(math.log10(root(w)) for w in tokens)
        score = sum(
            math.log10((pairs[u, w] + prior * root(w)) / (single[u] + prior)) for u, w in zip([None, *tokens], tokens)
        )
        out.append((h, len(tokens), sum(single[w] > 0 for w in tokens), n, pytest.approx(base), pytest.approx(score)))
    return out


def test_matches_plain_counts_in_one_block_and_in_many(spark):
    texts = [None, "", " \n ", "The the THE a", "é É a b a b a b", "x " * 500]
    texts += [f"word{i % 7} and Word{i % 3} again the a {'é' * (i % 4)}" for i in range(60)]
    docs = documents(spark, texts).selectExpr("*", "1 as id", "2 as block")
    for size in (1 << 20, 300):
        got = [tuple(r)[1:] for r in score_texts(docs, block_text=size).orderBy("doc_id").collect()]
        assert got == brute(texts)
    assert score_texts(docs.limit(0)).count() == 0
