"""Find licence notices through a positional index of their rarest words.

Each notice is looked up by the rarest word of its key phrase, rarity being
counted over all documents.  Every place of that word fixes where the whole notice
would lie; the other words are compared there by relative position, and a licence
is only named where its key phrase stands complete.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ltvforge.llm.words import WORD_SPLIT


@dataclass(frozen=True)
class Notice:
    label: str
    words: tuple[str, ...]
    key: tuple[str, ...]


def notice(label: str, text: str, key: str) -> Notice:
    return Notice(label, tuple(text.split()), tuple(key.split()))


#: Phrases that name a licence wherever they stand.
PHRASES = (
    notice("mit", "mit license", "mit license"),
    notice("apache", "apache license", "apache license"),
    notice("gpl", "general public license", "general public license"),
)
#: Usual wordings of notices, and the phrase that must be complete.
NOTICES = (
    notice("mit", "released under the mit license", "mit license"),
    notice("apache", "licensed under the apache license version 2 0", "apache license"),
    notice("gpl", "licensed under the gnu general public license version 3", "general public license"),
    notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    notice("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    notice("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
    notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
)
#: The share of a notice's rarity that must be in place for the method to name it.
LEAST_SHARE = 0.6


def split_words(text: Column) -> Column:
    """Words of a text, lower-cased; an empty array for none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), WORD_SPLIT), lambda w: w != "")


def word_rarity(documents: DataFrame, words: set[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of each of a fixed set of words."""
    listed = F.array(*(F.lit(w) for w in sorted(words)))
    found = documents.select(F.explode(F.array_intersect(split_words(F.col(text_col)), listed)).alias("word"))
    counts = dict(found.groupBy("word").count().collect())
    total = documents.count()
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1 for w in words}


def _starts(words: Column, places: Column, template: tuple[str, ...], rarity: dict[str, float]) -> Column:
    """Where a template would start, for each place of its rarest word."""
    rarest = max(range(len(template)), key=lambda i: (rarity[template[i]], -i))
    own = F.filter(places, lambda p: F.get(words, p) == template[rarest])
    return F.transform(own, lambda p: p - rarest)


def _complete(words: Column, starts: Column, phrase: tuple[str, ...]) -> Column:
    """The starts at which a phrase stands whole."""
    return F.filter(starts, lambda s: _whole(words, s, phrase))


def _share(words: Column, starts: Column, template: tuple[str, ...], rarity: dict[str, float]) -> Column:
    """The largest share of a template's rarity that is in place at one of the starts."""
    total = sum(rarity[w] for w in template)

    def share(start: Column) -> Column:
        found = F.lit(0.0)
        for i, word in enumerate(template):
            found += F.when(F.get(words, start + i) == word, rarity[word] / total).otherwise(0.0)
        return found

    return F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0))


def _whole(words: Column, start: Column, phrase: tuple[str, ...]) -> Column:
    same = F.lit(True)
    for i, word in enumerate(phrase):
        same &= F.coalesce(F.get(words, start + i) == word, F.lit(False))
    return same


def scan_licenses(
    documents: DataFrame,
    phrases: tuple[Notice, ...] = PHRASES,
    notices: tuple[Notice, ...] = NOTICES,
    least_share: float = LEAST_SHARE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with the licences that it names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number, smallest and
    largest start (in words, from 0) of the places of ``phrases``; ``base_labels``:
    their labels; ``labels``: those and the notices found; ``score``: the largest share
    of a notice, weighted by rarity, that lies in place.  Label lists are sorted and
    comma-joined, empty for none.  Null and empty texts have no words and a score of 0.
    Repeated rows keep their own result; other columns are not read.
    """
    rarity = word_rarity(documents, {w for n in (*phrases, *notices) for w in n.words}, text_col)
    rarest = sorted({max(n.key, key=lambda w: rarity[w]) for n in (*phrases, *notices)})
    rows = documents.select(F.col(id_col), split_words(F.col(text_col)).alias("words"))
    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rarest), i)), lambda p: p.isNotNull())
    rows = rows.select(id_col, "words", places.alias("places"))
    words, at = F.col("words"), F.col("places")

    base = [_complete(words, _starts(words, at, p.words, rarity), p.words) for p in phrases]
    named = []
    for n in notices:
        key = next(i for i in range(len(n.words)) if n.words[i : i + len(n.key)] == n.key)
        starts = F.transform(_complete(words, _starts(words, at, n.key, rarity), n.key), lambda s: s - key)
        named.append(F.struct(F.lit(n.label).alias("label"), _share(words, starts, n.words, rarity).alias("share")))
    rows = rows.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        F.array(*base).alias("base"),
        F.array(*named).alias("named"),
    )
    every = F.flatten("base")
    base_labels = F.array_compact(F.array(*(F.when(F.size(F.col("base")[i]) > 0, p.label) for i, p in enumerate(phrases))))
    noticed = F.transform(F.filter("named", lambda n: n["share"] >= least_share), lambda n: n["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return rows.select(
        id_col,
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.concat(base_labels, noticed)).alias("labels"),
        F.least(F.lit(1.0), F.array_max(F.transform("named", lambda n: n["share"]))).alias("score"),
    )
