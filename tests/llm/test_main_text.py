"""Main text of pages: exact where the page marks it, and learned where it does not."""

import random

import duckdb

from emporium.llm.main_text import Weights, extract_main_text, learn_weights, main_text, main_text_job

from tests.compare import data_dir

# Pages made up for this test.
SITE = """<html><body class="with-sidebar"><header><a href="/">Our site</a> news for everyone</header>
<div id="cookie-notice">We use cookies on this site <button>Fine</button></div><ul class="menu"><li><a>One</a><li><a>Two</a></ul>
<div class="story"><h1>A  title</h1><p>First <b>par</b>agraph with some words, A &amp; B &lt; C.<p>Second<br>one.<ul><li>item</ul>
<div class="ad">Buy this great thing now and save money</div><script>var t = "</p> words";</script><p>Last.</p></div>
<div class="sidebar">Popular stories of the week are listed here</div>
<div id="comments"><p>What a great story, thanks a lot for it!</p></div><footer>&copy; all rights</footer></body></html>"""


def test_marked_pages_give_their_article(spark):
    folder = data_dir("odd")
    got = {r.page_id: r for r in main_text_job(spark, folder).collect()}
    pages = duckdb.sql(f"SELECT page_id, html FROM '{folder}/pages.parquet'").fetchall()
    assert len(got) == len(pages)
    for page, html in pages:
        body = (html or "<article></article>").split("<article>")[1].split("</article>")[0]
        for tag in ("h1", "p", "br", "/h1", "/p"):
            body = body.replace(f"<{tag}>", " ")
        body = body.replace("<b>", "").replace("</b>", "").replace("&quot;", '"').replace("&lt;", "<").replace("&gt;", ">")
        want = " ".join(body.replace("&#x27;", "'").replace("&amp;", "&").split())
        assert (got[page].text, got[page].n_chars) == (want, len(want))


def test_pages_without_marks(spark):
    marked = spark.createDataFrame([(
        f"<body><nav><ul><li><a>Item {i}</a></ul></nav><main><h1>T</h1><p>{'word ' * 40}</p></main><footer>end {i}</footer>",)
        for i in range(50)], "html string")
    want = "A title First paragraph with some words, A & B < C. Second one. item Last."
    for weights in (learn_weights(marked), learn_weights(marked.limit(0)), Weights({}, {})):
        assert main_text(SITE, weights) == want


def test_headers_and_comments_within_an_article():
    page = ("<article><header><h1>Title</h1><p>By someone</p></header><p>Body.</p><aside>See also</aside><p>End."
            "<section class=comments><article><p>A comment of many words by a reader</p></article></section></article>"
            "<p>Words that stand outside of the article, more of them than inside")
    assert main_text(page, Weights({}, {})) == "Title Body. End."


def test_odd_pages(spark):
    # Made up: nulls, broken markup, no markup, a very long page, and columns whose names clash with the results.
    long = "<article>" + "<div><b>" * 20_000 + "deep" + "</i></section>" * 20_000 + "</article>"
    pages = [None, "", "  ", "a < b", "<p title='>'>it's</p", "<p>cut <a href=", "<!-- open", "<script>x", long]
    rows = spark.createDataFrame([(i, "old", 1, p) for i, p in enumerate(pages)], "id int, TEXT string, n_chars int, html string")
    out = extract_main_text(rows, Weights({}, {}))
    assert out.columns == ["id", "html", "text", "n_chars"]
    assert [r.text for r in out.orderBy("id").collect()] == ["", "", "", "a < b", "it's", "cut", "", "", "deep"]
    assert extract_main_text(rows.limit(0), Weights({}, {})).count() == 0


def test_random_markup_never_fails():
    rng = random.Random(5)
    parts = ["<p>", "</p>", "<li>", "</ul>", "<td", ">", "<", "\"", "'", "=", "x y", "<article>", "</article>", "<!--", "-->", "&amp;"]
    for _ in range(500):
        main_text("".join(rng.choices(parts, k=40)), Weights({}, {}))
