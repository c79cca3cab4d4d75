import time

import pytest

from ltvforge.llm.html import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/x">More</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site</div><!-- <p>hidden</p> -->
<article><h1>Title {n}</h1><p>First &eacute; <b>bo</b>ld&nbsp; text<br>next   line</p><div class="ad">Buy this now</div>
<form><input><p>Your name</p></form><p>Last one.</p><section id="comments"><p>I like it</p></section></article>
<aside>Beside it</aside><footer>&copy; owner</footer></body></html>"""


def test_article_without_what_surrounds_it(spark):
    pages = [PAGE.format(n=i) for i in range(30)]
    plain = pages[0].replace("<article>", "<div>").replace("</article>", "</div>")
    odd = [None, "", "no markup at all", "<p>open <b>tag", "<script>only()", "a < b and <", plain, PAGE.format(n=1).split("<footer>")[0]]
    rows = [(i, f"u{i}", h, "x") for i, h in enumerate(pages + odd)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(table, ["page_id", "url"]).collect()}
    body = "Title {} First é bold text next line Last one."
    assert [got[i].text for i in range(30)] == [body.format(i) for i in range(30)]
    assert [got[30 + i].text for i in range(6)] == ["", "", "no markup at all", "open tag", "", "a < b and <"]
    assert got[36].text == body.format(0) and got[37].text == body.format(1)
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert extract_text(table.limit(0), ["page_id"]).count() == 0


@pytest.mark.parametrize("name", ["layout has-sidebar", "content no-sidebar", "page header-fixed", "post has-comments"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_article_inside_an_element_that_tells_of_other_parts(name, tag):
    page = (
        f'<body><div class="{name}"><div class="site-header">Site</div><{tag}><p>All of the text stands here.</p>'
        f'<div class="comments-area"><article class="comment-body">I like it</article></div></{tag}>'
        f'<div id="sidebar-left"><{tag}>See this</{tag}></div></div></body>'
    )
    assert main_text(page, {}) == "All of the text stands here."


@pytest.mark.parametrize("around", ["<form>", "<div class=sidebar>"])
def test_article_inside_a_part_that_is_left_out_elsewhere(around):
    assert main_text(f"{around}<nav>Home</nav><main><p>The text</p></main>", {}) == "The text"


@pytest.mark.parametrize("page, text", [
    ('<article><p class="promo">Buy<p>The text continues here and goes on.</article>', "The text continues here and goes on."),
    ('<article><ul><li class="share">Send<li>One point<li>Another</ul><p>End.</article>', "One point Another End."),
    ("<body><form id=aspnet><div><p>A whole page stands in this form.</div><nav>Home</nav></form></body>", "A whole page stands in this form."),
    ("<table><tr><td class=menu>Go<td>Cell one<tr><td>Cell two</table>", "Cell one Cell two"),
])
def test_end_tags_may_be_left_out_and_pages_may_stand_in_forms(page, text):
    assert main_text(page, {}) == text


def test_articles_keep_their_last_paragraph():
    page = "<body><p>Ad</p><article><p>Quite a long paragraph of the article.</p><p>Bye.</p></article><p>More</p></body>"
    assert main_text(page, {"p": 2.5}) == "Quite a long paragraph of the article. Bye."


@pytest.mark.parametrize("piece", ['<a "', "<a href='x>", "<p></b>", "<b>x</i>", "<li><b>", "<!x", "<", '<p title="a>'])
def test_a_megabyte_of_broken_markup_is_read_quickly(piece):
    started = time.perf_counter()
    main_text(piece * (1_000_000 // len(piece)), {})
    assert time.perf_counter() - started < 8
