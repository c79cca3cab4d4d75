from ltvforge.llm.licenses import scan_licenses
from tests.llm.rows import documents, words

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def test_places_and_labels(spark):
    texts = [
        None, "", "...", "Released under the MIT License.", "The MIT, license; apache-license and MIT LICENSE",
        "mit licenses", "émit license", "license mit license license", "General\nPublic  License" * 2,
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.", "x " * 4000 + "apache license", "license " * 50, "the of and",
    ]
    got = scan_licenses(documents(spark, texts).selectExpr("*", "1 as words", "2 as places")).orderBy("doc_id").collect()
    for text, r in zip(texts, got, strict=True):
        own, starts, labels = words(text), [], set()
        for label, phrase in PHRASES.items():
            p = phrase.split()
            at = [i for i in range(len(own)) if own[i : i + len(p)] == p]
            starts += at
            labels |= {label} if at else set()
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(own), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))
        )
        assert labels <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert got[10].labels == "cc-by-nc" and got[9].labels == "gpl" and got[13].labels == ""
    assert scan_licenses(documents(spark, ["a"]).limit(0)).count() == 0


def test_notice_without_its_rarest_word(spark):
    texts = ["Under the terms of the Mozilla Public License", "use in source and binary forms", "to the", "redistribution"]
    got = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.labels for r in got] == ["mpl", "bsd", "", ""]
