"""Main texts of invented pages with known parts, and of the given pages."""

import re
from html import unescape

from layerhouse.llm.page_text import extract_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p><article>no</article>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<{main}><header><h1>Title {n}</h1></header><p>First <b>bo</b>ld &amp; more{n}<p>Second
 one<br>line</p><aside>Ad</aside><form>Sign up<input></form><div class="comments">Great!</div></{main}><p>{tail}</p><footer>&copy; X</footer>"""


def test_only_the_article_is_left(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n, main="article", tail="x")) for n in range(4)]
    rows += [(7, None, None), (8, "nonsense", ""), (9, "https://b.example/", "just text"), (10, "https://b.example/", "<p>a</p>b")]
    got = {r.id: r.main_text for r in extract_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert got == {n: f"Title {n} First bold & more{n} Second one line" for n in range(4)} | {7: "", 8: "", 9: "just text", 10: "a b"}


def test_names_around_the_article_do_not_hide_it(spark):
    text, more = "<p>Own text</p>", '<div class="related"><article>Teaser</article></div>'
    pages = [
        f'<article class="post has-sidebar">{text}<div class="comments"><article>Great!</article></div></article>{more}',
        f'<div class="layout with-sidebar"><article>{text}</article>{more}</div>',
        f'<main><div class="content-sidebar-wrap"><article class="hentry comments-open">{text}</article></div></main>',
        f"<form><nav>Home</nav><article>{text}<form>Sign up</form></article></form>",
        f'<form><nav>Home</nav><div>{text}</div><div class="newsletter">Sign up</div></form>',
        f"<html><head><title>T</title><meta charset=utf-8><body><article>{text}</article>",
        f"<html><head><title>T</title>{text}",
    ]
    table = spark.createDataFrame([(n, f"https://{n}.example/", page) for n, page in enumerate(pages)], "id int, url string, html string")
    assert {r.id: r.main_text for r in extract_text(table).collect()} == dict.fromkeys(range(len(pages)), "Own text")


def test_the_template_shows_notices_inside_articles_but_copies_make_none(spark):
    notice = '<div class="box-7">Read this first</div>'
    pages = [(f"https://a.example/{n}", f"<article>{notice}<div><p>Text {n}<p>Same</div></article>", f"Text {n} Same") for n in range(4)]
    pages += [(f"https://b.example/{n}", "<div><p>One page</div>", "One page") for n in range(4)]
    pages += [(f"https://c.example/{n}", f"<title>{n}</title><article><div>Shared</div></article>", "Shared") for n in range(4)]
    for row in extract_text(spark.createDataFrame(pages, "url string, html string, wanted string")).collect():
        assert row.main_text == row.wanted


def test_the_template_tells_asides_from_sections_with_similar_names(spark):
    own = [f'<section id="related-work"><p>Older {n}</p></section>' for n in range(2)]
    own += ['<div class="share-price">7 euros</div>', '<section class="menu-planning">Soup first</section>']
    aside = '<div class="comments-area"><p>Nice, {n}</p></div><div class="cookie-notice">Cookies {n}</div>'
    pages = [(n, f"https://a.example/{n}", f"<article><p>Text {n}</p>{part}{aside.format(n=n)}</article>") for n, part in enumerate(own)]
    pages += [(9, "https://lone.example/", f"<article>Text{own[2]}{aside.format(n=9)}</article>")]
    got = {r.id: r.main_text for r in extract_text(spark.createDataFrame(pages, "id int, url string, html string")).collect()}
    wanted = {0: "Text 0 Older 0", 1: "Text 1 Older 1", 2: "Text 2 7 euros", 3: "Text 3 Soup first"}
    assert got == wanted | {9: "Text 7 euros Nice, 9"}  # one page alone doesn't show that its comments are an aside
    # Without the template all pages would keep their comments.
    assert all("Nice" in main_text(html, frozenset()) for _, _, html in pages)


def test_without_an_article_the_template_shows_what_is_constant(spark):
    rows = [(n, f"https://a.example/{n}", PAGE.format(n=n, main="div", tail="Same on all pages")) for n in range(5)]
    got = {r.id: r.main_text for r in extract_text(spark.createDataFrame(rows, "id int, url string, html string")).collect()}
    assert all("Same on all pages" not in text and f"more{n}" in text for n, text in got.items())


def test_given_pages_give_their_whole_articles(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/odd/pages.parquet")
    rows = extract_text(pages).collect()
    assert len(rows) == pages.count()
    for row in rows:
        article = re.search(r"<article>(.*)</article>", row.html or "", re.DOTALL)
        text = re.sub(r"<[^>]*>", lambda m: "" if m[0] in ("<b>", "</b>") else " ", article[1]) if article else ""
        assert row.main_text == " ".join(unescape(text).split())


def test_an_empty_table(spark):
    assert extract_text(spark.createDataFrame([], "url string, html string")).collect() == []
