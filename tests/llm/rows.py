"""Small text tables for tests and plain reference versions of word splitting."""

from __future__ import annotations

import re

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def documents(spark, texts, sources=None, start: int = 0):
    """A documents table of the given texts (None allowed), ids counting from ``start``."""
    rows = [
        (start + i, t, "en", sources[i] if sources else f"s{i % 3}", len(t or ""))
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS)
