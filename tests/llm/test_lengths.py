import base64

from ltvforge.llm import lengths
from ltvforge.llm.lengths import at_limits, length_histogram, token_lengths
from tests.llm.rows import documents


def test_totals_for_every_limit(spark):
    lengths = [0, 0, 1, 5, 5, 4096, 4097, 9000, 9000, 12000]
    table = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")
    histogram = length_histogram(table)
    for r in histogram.collect():
        assert r.documents == lengths.count(r.n_tokens)
        assert r.longer == sum(n > r.n_tokens for n in lengths)
        assert r.total_tokens == sum(n for n in lengths if n <= r.n_tokens)
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in lengths)
        assert abs(r.share_within - sum(n <= r.n_tokens for n in lengths) / len(lengths)) < 1e-12
    got = {r.context_limit: (r.fitting, r.kept_tokens) for r in at_limits(histogram, [3, 5000]).collect()}
    assert got == {c: (sum(n <= c for n in lengths), sum(min(n, c) for n in lengths)) for c in (3, 5000)}
    assert length_histogram(table.limit(0)).count() == 0


def test_counts_tokens_by_the_rank_file(spark, tmp_path):
    merges = [bytes([i]) for i in range(256)] + [b"ab", b"abab"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(m) + b" " + str(i).encode() for i, m in enumerate(merges)))
    docs = documents(spark, ["abababc", "", None, "é", "x" * 5000])
    got = token_lengths(docs, str(path), ["doc_id"]).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [3, 0, 0, 2, 5000]


def test_long_white_space_is_counted_like_short():
    with open(lengths.default_tokenizer(), "rb") as file:
        encoding = lengths._encoding(file.read())
    for text in ("a" + " " * 20_000 + "b", " " * 15_000, "x" + "\n" * 12_000 + "\n y", " \t" * 9_000 + "z" + " " * 11_000):
        assert lengths.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert lengths.count_tokens(encoding, "a" + " " * 2_000_000 + "b") > 2
