"""Main text of pages that the tests make up."""

import time

import pytest

from marquee.llm.html_text import Block, extract, main_text, matched

ARTICLE = """<!DOCTYPE html><html><head><title>T &amp; U</title><style>p{}</style><script>var t="</p>";</script></head><body class='page'>
<nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="top ad">Buy</div><header>Site</header>
<article><header><h1>Head &lt;1&gt;</h1></header><p><b>One
 two<br>three&nbsp;&#233;<p>Next <i>it</i>alic<div class="comments"><p>Nice!</div><form><p>Mail</p></form><ul><li>x<li>y</ul>tail</article>
<!-- <p>hidden</p> --><aside>Side</aside><footer>&copy;</footer></body></html>"""


def test_marked_article():
    assert main_text(ARTICLE) == "Head <1>\nOne two three\xa0é\nNext italic\nx\ny\ntail"


def test_broken_and_empty_pages():
    assert main_text("") == ""
    assert main_text("plain  text") == "plain text"
    assert main_text("<p>a<p>b</div></p>c <!-- open") == "a\nb\nc"
    assert main_text("<script>never closed <p>x") == ""
    assert main_text('<p title="a>b">x</p><p title="open>y</p>') == "x\ny"


def test_state_in_a_class_removes_nothing():
    for before, after in (('<body class="single has-sidebar">', ""), ('<body class="menu-open"><div>', "</div>"), ('<article class="post comments-open">', "</article>"), ('<div class="layout-sidebar"><article><h1>H</h1>', "</article></div>")):
        assert main_text(before + "<p>Story</p>" + after).endswith("Story")
    assert main_text('<div class="site-header">Name</div><div><div class="post-comments">Nice</div><p>Story</p></div>') == "Story"


def test_page_head_and_article_head():
    assert main_text("<header>Site name</header><div><p>Story</p></div>") == "Story"
    assert main_text('<article><div class="entry-header"><h1>Head</h1></div><p>Story</p></article>') == "Head\nStory"


def test_longer_discussion_is_left_out():
    talk = "<p>I do not agree with this at all.</p>" * 20
    assert main_text(f"<article><h1>Head</h1><p>Short.</p></article><div>{talk}</div>") == "Head\nShort."
    assert main_text(f'<article><p>Short.</p></article><ol class="commentlist">{talk}</ol>') == "Short."


@pytest.mark.parametrize("html, text", [
    ("<div>" * 5000 + "deep", "deep"), ("<b>" * 50_000 + "</i><p>x</p>" * 5000, "\n".join(["x"] * 5000)),
    ("a<b " * 250_000, ("a<b " * 250_000).strip()), ("a<b " * 250_000 + ">c", "ac"), ("<b '\"><i \"'>" * 50_000, None), ("<!-- " * 100_000, None)])
def test_odd_markup_takes_linear_time(html, text):
    begin = time.process_time()
    got = main_text(html)
    assert text is None or got == text
    assert time.process_time() - begin < 10


def test_children_match_in_order():
    lines = lambda *texts: [Block(("#",), text=t) for t in texts]
    assert matched(lines("a", "x", "b"), lines("y", "a", "b", "z")) == [1, -1, 2]
    assert matched(lines("p", "q"), lines("r")) == [0, -1]
    assert matched(lines("b", "a", "c"), lines("a", "b", "c")) in ([-1, 0, 2], [1, -1, 2])
    assert matched([], lines("a")) == [] and matched(lines("a"), []) == [-1]


def page(i):
    return f"<body><div><span>Daily News</span></div><section><h2>Story {i}</h2><p>Text {i}</p></section><div>All rights reserved</div></body>"


def texts(spark, pages):
    """The text of pages of one host."""
    rows = [(i, f"http://host.example/{i}", p) for i, p in enumerate(pages)]
    return [r.text for r in sorted(extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())]


def test_template_text_is_left_out(spark):
    assert texts(spark, [page(i) for i in (0, 1, 2, 3, 9)])[-1] == "Story 9\nText 9"
    assert main_text(page(9)) == "Daily News\nStory 9\nText 9\nAll rights reserved"
    assert texts(spark, [page(1), page(1), page(2)])[2] == "Daily News\nStory 2\nText 2\nAll rights reserved"


def test_story_beside_teasers_and_template_inside_articles(spark):
    story = lambda i: f"<body><article><p>Teaser {i}</p></article><div><p>The long story number {i} of the day</p></div></body>"
    assert "The long story number 2 of the day" in texts(spark, [story(i) for i in range(4)])[2]
    inside = lambda i: f"<body><article><p>Story {i}</p><div>Printed on recycled paper</div></article></body>"
    assert texts(spark, [inside(i) for i in range(4)]) == [f"Story {i}" for i in range(4)]


def test_repeated_headings_of_articles_stay(spark):
    recipe = lambda i: f"<body><div><h2>Cook book</h2></div><article><h1>Dish {i}</h1><h2>Ingredients</h2><ul><li>{i} eggs</ul><h2>Method</h2><p>Stir {i} times</p><p>Enjoy your meal</p></article></body>"
    assert texts(spark, [recipe(i) for i in range(4)]) == [f"Dish {i}\nIngredients\n{i} eggs\nMethod\nStir {i} times" for i in range(4)]


def test_near_copies_of_a_long_story_stay_whole(spark):
    story = lambda i, copy: "<body><article>" + "".join(f"<p>Part {n} of {i}</p>" for n in range(40 if copy else 3)) + f"<p>Seen {i} {copy}</p></article></body>"
    pages = [story(1, c) for c in "abc"] + [story(i, "") for i in range(2, 9)]
    assert sum("Part 39 of 1" in t for t in texts(spark, pages)) == 3


def test_every_layout_of_a_host_counts(spark):
    layout = lambda i: f"<body><div class='kind{i % 12}'><span>Part {i % 12}</span><p>Story {i}</p></div></body>"
    assert texts(spark, [layout(i) for i in range(36)]) == [f"Story {i}" for i in range(36)]
    assert texts(spark, [page(i) for i in range(3)]) == [f"Story {i}\nText {i}" for i in range(3)]


def test_pages_with_odd_rows(spark):
    rows = [(i, f"http://Host.example/{i}", page(i), "h") for i in range(40)]
    rows += [(100, None, page(1), "h"), (101, "http://host.example/", None, None), (101, "http://host.example/", None, None), (102, "nothing", ARTICLE, "h")]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    text = {r.page_id: r.text for r in got}
    assert text[7] == "Story 7\nText 7" and text[101] == "" and text[100].startswith("Daily News") and text[102].startswith("Head")
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
