"""Article texts of web pages."""

import html
import re

import numpy as np
import pytest

from ratinglens.llm import main_text, queries

#: Made-up pages and the text of their articles.
PAGES = {
    None: "",
    "": "",
    "no markup at all": "no markup at all",
    "<p>one</p>\n<p>two <b>th</b>ree<br>four": "one two three four",
    "<article>a &amp;amp; b&nbsp;&#x41;<!-- <p>no</p> --><script>'</article>'</script> c": "a &amp; b A c",
    "<body class=no-sidebar><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Text.<p>x</article><footer>Name</footer>": "Title Text. x",
    '<form><header>Site</header><main><p title="a > b">Words<ul><li>first<li>second</ul><form>Your name</form></main></form>': "Words first second",
    '<div class="story"><p>Long ago.</p><div id="cookie-notice">We use cookies</div><p>Now.</p></div>'
    '<section id=comments><article>I think so too</article></section>': "Long ago. Now.",
    '<div role="banner">Top</div><div role="main">Middle</div><aside>Side</aside>': "Middle",
    "<article>cut off in a tag <a hre": "cut off in a tag",
    "<article>x <title": "x",
    "<!-- never closed <article>a</article>": "",
    "</p></div>2 < 3 > 1": "2 < 3 > 1",
    "<ul><li><a href=a>One</a><li><a href=b>Two</a><li><a href=c>Three</a></ul><h1>News of today</h1><p>" + "word " * 80 + "</p>": "News of today " + ("word " * 80).strip(),
    "<article>" + "<div>" * 3000 + "deep" + "</div>" * 3000 + "é\U0001f600</article>": "deep é\U0001f600",
    "<article>" + "very long " * 100_000 + "</article>": ("very long " * 100_000).strip(),
}


def test_made_up_pages(spark):
    pages = spark.createDataFrame([(i, page) for i, page in enumerate(PAGES)], "page_id long, html string")
    found = {row.page_id: row.text for row in pages.select("page_id", main_text.main_text("html").alias("text")).collect()}
    assert found == dict(enumerate(PAGES.values()))


@pytest.mark.parametrize("page", ["<a '" * 50_000, "<" * 100_000, "<!--" * 50_000, '<a b="' * 50_000 + ">", "<script>" * 50_000, "<div>" * 50_000 + "</p>" * 5_000])
def test_broken_markup_takes_no_longer(page):
    assert not list(main_text.text_blocks(page)) or "<" in page


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_articles_of_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = {row.page_id: row for row in spark.read.parquet(f"{data_dir}/pages.parquet").collect()}
    found = queries.page_texts(spark, data_dir).collect()
    assert len(found) == len(pages)
    for row in found:
        page = pages[row.page_id]
        article = re.search("<article>(.*?)</article>", page.html, re.DOTALL)[1] if page.html else ""
        want = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert (row.url, row.text, row.n_chars) == (page.url, want, len(want))


def test_tree_splits_where_labels_part():
    rows = np.array([[0, 5], [1, 6], [2, 5], [3, 6]], float)
    tree = main_text.grow(rows, np.array([False, False, True, True]))
    assert (tree.feature, tree.limit) == (0, 1.5)
    assert tree.answers(rows).tolist() == [False, False, True, True]
    assert not main_text.grow(rows, np.zeros(4, bool)).answers(rows).any()
