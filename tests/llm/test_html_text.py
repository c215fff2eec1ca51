"""Main text of made-up pages in several layouts."""

import time

from pyspark.sql import functions as F

from plyframe.llm import html_text


WORDS = " ".join(f"word{i}" for i in range(60))
PAGES = {
    "marked": (f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li><a>Home</a></li></ul></nav><div class='ad'>Buy "
               f"now</div><article><h1>Title &amp; more</h1><p><b>{WORDS}\n  x</b></p><p>Short.</p><form><input>Sign up</form>"
               "<div class=\"reader comments\">Nice one</div></article><footer>&copy; us</footer></body></html>",
               f"Title & more\n{WORDS} x\nShort."),
    "unmarked": (f"<body><ul><li><a href='/'>Home page</a></li><li><a>News</a></li></ul><h1>Head</h1><p>{WORDS}</p><!-- <p>no</p> -->"
                 f"<script>if (a < b) x('</p>')</script><p>a&nbsp;&lt;b&gt;&#33;</p><aside>side bar</aside><ul><li><a>About</a></li></ul>",
                 f"Head\n{WORDS}\na <b>!"),
    "plain": ("just  some\nwords", "just some words"),
    "broken": ("<p title=\"a>b\">one<p>two <b>three<div class=ad>four", "one\ntwo three\nfour"),
    "empty": ("", ""), "null": (None, ""), "tags": ("<p></p><br>", ""),
}


def test_pages(spark):
    pages = spark.createDataFrame([(k, v[0]) for k, v in PAGES.items()], "url string, html string")
    menus = "".join("<ul><li><a>x</a></li></ul>" for _ in range(9))
    learned = spark.createDataFrame([(f"<body>{menus}<main><h1>h</h1><p>a</p><p>b</p></main>{menus}</body>",)], "html string")
    costs = html_text.tag_costs(learned)
    assert costs["li"] > 40 and costs["p"] < 1
    got = {r.url: r.text for r in pages.select("url", html_text.extracted(F.col("html"), costs).alias("text")).collect()}
    assert got == {k: v[1] for k, v in PAGES.items()}
    assert html_text.tag_costs(pages.where("false")) == {}


def test_elements_around_an_article_stay(spark):
    body = f"<h1>Head</h1><p>{WORDS}</p><h2 id='related'>Social media</h2><p data-id='share'>End.</p>"
    want = f"Head\n{WORDS}\nSocial media\nEnd."
    for opening in ["div class='content-sidebar-wrap'", "div class='site has-sidebar'", "div class='sidebar'", "form id=page"]:
        tag = opening.split()[0]
        assert html_text.main_text(f"<body><{opening}><article>{body}</article></{tag}></body>", {}) == want, opening
        assert html_text.main_text(f"<div class='no-sidebar'>{body}</div>", {}) == want
    comments = "<ol class='comments'><li><article class='comment'>Nice one</article></li></ol>"
    assert html_text.main_text(f"<main>{body}{comments}<div class='wide cookie-banner'>Accept</div></main>", {}) == want


def test_menus_do_not_make_links_and_lists_costly(spark):
    menu = "<nav><ul>" + "<li><a href='/'>x</a></li>" * 20 + "</ul></nav>"
    page = (f"<body>{menu}<article><p>Few words <a href='/'>here</a> and there.</p><ul><li>One</li><li>Two</li></ul>"
            f"<div class='ad'><span>Buy</span></div><p>The end.</p></article>{menu}</body>")
    plain = f"<body>{menu}<article><p>Only <b>text</b>.</p></article><div><span>Elsewhere</span></div></body>"
    pages = spark.createDataFrame([(page,)] + [(plain,)] * 9, "html string")
    costs = html_text.tag_costs(pages)
    assert costs["span"] > 40 and "nav" not in costs and "/nav" not in costs
    assert html_text.main_text(page, costs) == "Few words here and there.\nOne\nTwo\nThe end."


def test_broken_pages_take_no_longer_than_others():
    for unit in ["<a ", "<script>", '<a href="x ', "<!-- ", "<title>a"]:
        started = time.process_time()
        html_text.main_text(unit * (1_000_000 // len(unit)), {})
        assert time.process_time() - started < 5, unit
    assert html_text.main_text("<p>one</p><script>two</script > three <!-- four", {}) == "one\nthree"
