"""Extract the main text of web pages as a maximum-scoring run of words and tags.

A page is read as a sequence of words and tags.  Words score positive and tags
negative, the more so the more often that tag stands outside the main content of
pages that mark it.  One linear scan finds the run with the highest sum, which is
the article.  Menus, notices, forms and other parts that name themselves are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|"
TOKEN = re.compile(OTHER + r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[^<]+|<", re.S)
#: Read from the first tag on whose quotes don't end: a tag then ends at the next ">".
UNQUOTED = re.compile(OTHER + r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)([^>]*+)>|[^<]+|<", re.S)
#: Elements whose end tag may be left out, with the parts of a page that hold them: the next of their kind ends them.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
#: Elements before which an open paragraph ends.
ENDS_PARAGRAPH = set(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li dt dd main menu nav ol p pre "
    "section table ul".split()
)
#: Elements whose content is not markup, up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
#: Elements that never belong to an article's text.
LEFT_OUT = RAW | {"nav", "header", "footer", "aside", "form", "button", "select", "svg", "canvas", "object", "dialog", "menu", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements inside a line of text: their tags don't end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_PART = (
    r"(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|"
    r"disqus|footer|gdpr|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|"
    r"related|replies|respond|search|share|sharing|sidebar|signup|social|sponsored?|subscribe|toolbar|widget)"
)
_PLACE = (
    r"(?:area|articles|bar|block|body|bottom|box|buttons?|col|column|container|div|form|global|group|icons?|inner|item|items|left|links?|"
    r"list|main|mobile|outer|page|panel|posts?|primary|right|secondary|section|site|slot|text|top|unit|wrap|wrapper|\d+)"
)
#: A class, id or role that names a part beside the article.  What only tells of such a part, like "has-sidebar", does not.
BESIDE = re.compile(rf"(?:{_PLACE}[_-]+)*{_PART}(?:[_-]+(?:{_PART}|{_PLACE}))*", re.I)
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MARKED = {"article", "main"}
#: A tag that only stands outside articles weighs as much as this many words.
OUTSIDE_COST = 25.0
TAG_COST = 0.01


@lru_cache(maxsize=4096)
def names_beside(attributes: str) -> bool:
    """Whether a class, id or role among an element's attributes names a part beside the article."""
    return any(BESIDE.fullmatch(name) for a, b, c in NAMED.findall(attributes) for name in (a or b or c).split())


def read_page(html: str) -> Iterator[tuple[str, str, bool]]:
    """(kind, value, inside marked content) of each ``tag`` and ``text`` that is not left out.

    An element around the article is never left out, whatever its name.  Comments and
    teasers may be marked as articles too, so this holds for marked elements with at
    least half the text of the longest one that does not name itself a part beside it.
    """
    # Every part to leave out has a number above that of the part around it; 0 is the page.
    around = [0]
    open_: list[tuple[str, int, bool, int]] = []
    found: list[tuple[str, str, bool, int]] = []
    articles: list[tuple[int, int]] = []
    forms: list[tuple[int, int]] = []
    opened: Counter = Counter()
    part = marked = length = at = 0
    token, last = TOKEN, html.rfind(">")

    def close() -> str:
        nonlocal part, marked
        inside = part
        name, part, own, before = open_.pop()
        opened[name] -= 1
        marked -= name in MARKED
        if own:
            articles.append((length - before, part))
        elif name == "form":
            forms.append((length - before, inside))
        return name

    def close_through(names: set[str], within: set[str]) -> None:
        """End the innermost element of these names, unless one that holds such elements was opened since."""
        if any(opened[n] for n in names):
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth][0] in within:
                    return
                if open_[depth][0] in names:
                    while len(open_) > depth:
                        close()
                    return

    while at < len(html):
        if at > last:  # no tag can end any more
            rest = html[at:].partition("<!--")[0]
            found.append(("text", rest, marked > 0, part))
            length += len(rest.strip())
            break
        match = token.match(html, at)
        if match[0] == "<" and token is TOKEN and (html[at + 1 : at + 2].isalpha() or html[at + 1 : at + 2] == "/"):
            token = UNQUOTED
            match = token.match(html, at)
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            if not match[0].startswith(("<!", "<?")):
                found.append(("text", match[0], marked > 0, part))
                length += len(match[0].strip())
            continue
        outer = part
        if match[1]:
            if opened[name]:
                while close() != name:
                    pass
        elif name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if not match[1] and name in ENDS_PARAGRAPH:
            close_through({"p"}, {"button", "td", "th", "object", "table"})
        if not match[1] and name in IMPLIED:
            close_through(*IMPLIED[name])
        outer = max(part, outer) if match[1] else part
        if not match[1] and name not in VOID and not match[3].endswith("/"):
            beside = name in LEFT_OUT or (name not in ("html", "body") and names_beside(match[3]))
            open_.append((name, part, name in MARKED and not beside, length))
            opened[name] += 1
            marked += name in MARKED
            if beside and name not in MARKED:
                around.append(part)
                part = len(around) - 1
        found.append(("tag", name, marked > 0, max(outer, part)))
    while open_:
        close()
    # Some pages stand in a form as a whole.
    articles = articles or [form for form in forms if 2 * form[0] >= length]
    kept, longest = {0}, max(articles, default=(0, 0))[0]
    for size, inside in articles:
        while 2 * size >= longest > 0 and inside not in kept:
            kept.add(inside)
            inside = around[inside]
    return ((kind, value, inside) for kind, value, inside, part in found if part in kept)


def tag_counts(html: str) -> Counter:
    """How often each tag stands inside and outside the marked content of a page that marks it."""
    found = Counter((value, inside) for kind, value, inside in read_page(html) if kind == "tag" and value not in MARKED)
    return found if any(inside for _, inside in found) else Counter()


def main_text(html: str, costs: dict[str, float]) -> str:
    """Text of the run of words and tags with the highest sum; blocks are joined by one space."""
    best, best_range = 0.0, (0, 0)
    total, start = 0.0, 0
    parts: list[str] = []
    article = [0, 0]  # the stretch of marked content that was read last
    articles: list[list[int]] = []
    for kind, value, marked in read_page(html):
        if marked:
            if article[1] != len(parts) or not articles:
                article = [len(parts), 0]
                articles.append(article)
            article[1] = len(parts) + 1
        if total <= 0:
            total, start = 0.0, len(parts)
        if kind == "text":
            parts.append(value)
            total += len(value.split())
        else:
            parts.append(" " if value not in INLINE else "")
            total -= costs.get(value, TAG_COST)
        if total > best:
            best, best_range = total, (start, len(parts))
    # The run decides which article it is; the article is then taken as a whole.
    start, end = best_range
    for a, b in articles:
        if a < end and start < b:
            start, end = min(a, start), max(b, end)
    return " ".join(unescape("".join(parts[start:end])).split())


def tag_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Cost of each tag, learned from all pages that mark their main content."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for html in batch.column(0):
                seen.update(tag_counts(html.as_py()))
        yield pa.RecordBatch.from_pydict(
            {"tag": [t for t, _ in seen], "inside": [i for _, i in seen], "n": list(seen.values())},
            schema=pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]),
        )

    known = sorted(INLINE | VOID | {"p", "div", "section", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
                                    "table", "thead", "tbody", "tr", "td", "th", "blockquote", "pre", "figure", "figcaption"})
    counts = (
        pages.where(F.col(html_col).isNotNull())
        .select(F.col(html_col).cast("string").alias("html"))
        .mapInArrow(count, "tag string, inside boolean, n long")
        .where(F.col("tag").isin(known))
        .groupBy("tag")
        .agg(F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"), F.sum("n").alias("n"))
    )
    return {r.tag: TAG_COST + OUTSIDE_COST * r.outside / (r.n + 10) for r in counts.collect()}


def extract_text(pages: DataFrame, keep: list[str], html_col: str = "html") -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` of every page.

    Character references are decoded and white space becomes one space.  A null or
    empty page, or one without words, has an empty text.  Broken markup is read as far
    as it goes: an element that isn't closed ends with the one around it.
    """
    costs = tag_costs(pages, html_col)
    rows = pages.select(F.col(html_col).cast("string").alias("__html"), *keep)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", costs) for html in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*batch.schema.names[1:], "text", "n_chars"],
            )

    schema = rows.drop("__html").withColumn("text", F.lit("")).withColumn("n_chars", F.lit(0).cast("long")).schema
    return rows.mapInArrow(extract, schema)
