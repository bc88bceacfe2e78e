"""Main texts of pages: markup, templates and damaged pages."""

from __future__ import annotations

import html
import random
import re

from fleetpulse.llm.html_text import Node, content_slot, extract_text, match, numbered, parse


def text_of(spark, *pages: tuple) -> list[str]:
    frame = spark.createDataFrame([(i, *p, 0) for i, p in enumerate(pages)], "page_id long, url string, html string, text int")
    return [r.text for r in extract_text(frame).orderBy("page_id").collect()]


def test_surroundings_are_left_out(spark):
    # Made up: a page with everything that is not its article, and odd pages.
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><main><article><header><h1>A &amp; B</h1></header><script>var a = "</p>";</script>
      <p>One <b>bold</b><br>two&nbsp;&#233; <!-- no --> 1 < 2<p>Un<i>bro</i>ken\n\n text<ul><li>x<li>y</ul><div class="ad">Buy</div>
      <form><input value=">">Send</form></article><section id="comments"><p>First!</p></section></main><aside>More</aside><footer>&copy;</footer>"""
    want = "A & B\nOne bold two é 1 < 2\nUnbroken text\nx\ny"
    assert text_of(spark, ("http://a/", page), (None, None), ("", ""), ("x", "<p>cut <b>off &amp; gone</b> <a hre"), ("http://a/", page)) == [want, "", "", "cut off & gone", want]
    assert text_of(spark, *[("http://deep/", "<div>" * 5000 + "x" + "</div>" * 5000)] * 2) == ["x", "x"]


def test_names_of_outer_elements_do_not_hide_the_article(spark):
    # Made up: pages whose outer elements are named after a part beside the article.
    article = '<article class="post tag-search"><p>Text</p><div class="share">Share</div></article>'
    beside = '<div class="sidebar">More</div><div class="related"><article>Teaser</article></div>'
    comments = '<section id="comments"><article>First!</article></section>'
    pages = [
        f'<body class="has-sidebar">{article}{beside}</body>',
        f'<html class="no-sidebar"><body><div id="page" class="search-results">{article}{beside}</div></body></html>',
        f'<body><main class="search"><div class="no-sidebar">{article}</div>{beside}{comments}</main></body>',
        f'<body class="has-sidebar"><main><p>Text</p>{comments}</main>{beside}</body>',
        '<body class="has-sidebar"><p>Text</p><div class="sidebar">More</div></body>',
    ]
    assert text_of(spark, *((f"http://{i}/", page) for i, page in enumerate(pages))) == ["Text"] * len(pages)


def test_a_template_is_learned_where_markup_says_nothing(spark):
    # Made up: pages of one host whose surroundings carry no telling names.
    page = "<body><div>Our great shop</div><div><p>News {0}</p><p>Text {0} of the day</p></div><div>Call us now</div></body>"
    got = text_of(spark, *((f"https://shop.example/{i}", page.format(i)) for i in range(12)), ("https://other.example/", page.format(99)))
    assert got[:12] == [f"News {i}\nText {i} of the day" for i in range(12)]
    assert got[12] == "Our great shop\nNews 99\nText 99 of the day\nCall us now"


def test_the_template_decides_on_marked_pages_too(spark):
    # Made up: main elements that also hold a notice without a telling name, articles that repeat a text, and copies of a page.
    page = "<body><div>Shop</div><main><div>Order by phone</div><p>News {0}</p><p>Text {0}</p></main><div>Call</div></body>"
    article = "<body><div>Shop</div><main><div>Order by phone</div><article><p>Dear readers</p><p>Text {0}</p></article></main></body>"
    copy = "<body><div>Shop</div><main><p>News</p></main></body>"
    pages = [(f"http://{host}/{i}", html.format(i)) for host, html in (("main", page), ("article", article), ("copy", copy)) for i in range(8)]
    want = [f"News {i}\nText {i}" for i in range(8)] + [f"Dear readers\nText {i}" for i in range(8)] + ["News"] * 8
    assert text_of(spark, *pages) == want


def test_the_slot_is_the_smallest_element_around_the_content():
    # Made up: a page whose menu and second block are its template.
    root = parse("<body><nav>Menu</nav><div>Shop</div><div id='a'><p>One</p><p>Two</p></div></body>")
    places = numbered(root)
    varying = [places[id(x)] for x in root.children[0].children[2].children]
    assert content_slot(root, places, varying).names == "a"
    assert content_slot(root, places, varying[:1]).tag == "p"


def test_the_tables_articles_are_whole(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = extract_text(spark.read.parquet(f"{sf01}/pages.parquet")).collect()
    assert {r.page_id for r in rows} == set(pages)
    for r in rows:
        inner = re.search(r"<article>(.*?)(</article>|\Z)", pages[r.page_id] or "", re.DOTALL)
        blocks = re.split(r"</?(?:p|h1)>", inner[1] if inner else "")
        blocks = [" ".join(html.unescape(re.sub("<[^<]*?(?:>|$)", " " if "br" in b else "", b.replace("<b>", "").replace("</b>", ""))).split()) for b in blocks]
        assert r.text == "\n".join(b for b in blocks if b)


def pairs(a: Node, b: Node) -> int:
    if a.tag != b.tag:
        return 0
    row = [0] * (len(b.children) + 1)
    for x in a.children:
        last = row[:]
        for j, y in enumerate(b.children):
            row[j + 1] = max(last[j] + pairs(x, y), last[j + 1], row[j])
    return 1 + row[-1]


def test_matching_finds_the_most_pairs():
    rng = random.Random(2)

    def tree(depth: int) -> str:
        tag = rng.choice(["div", "ul", "span"])
        return f"<{tag}>{''.join(tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0))}</{tag}>"

    for _ in range(200):
        a, b = parse(tree(3)), parse(tree(3))
        found = match(a, b)
        assert len(found) == pairs(a, b)
        assert len({id(x) for x, _ in found}) == len({id(y) for _, y in found}) == len(found)


def test_deep_and_long_pages(spark):
    # Made up: articles with 20,000 nested elements, menus within them, and pages of 5,000 comments of several shapes.
    deep = "<div>" * 20_000 + "in" + "</div>" * 20_000
    pages = [f"<article><p>Before</p>{deep}<p>After</p></article>", "<article>" + "<div>" * 300 + "<aside>" + "<b>" * 300 + "Menu</aside>Text</article>"]
    assert text_of(spark, *((f"http://{i}/", page) for i, page in enumerate(pages))) == ["Before\nin\nAfter", "Text"]
    rng = random.Random(3)
    comment = lambda: "<li>" + "".join(f"<p>{rng.random()}</p>" for _ in range(rng.randrange(1, 9))) + "</li>"
    long = ["<body><div>Shop</div><ul>" + "".join(comment() for _ in range(5000)) + "</ul><div>Call</div></body>" for _ in range(6)]
    texts = text_of(spark, *(("http://long/", page) for page in long))
    assert [t.split("\n") for t in texts] == [re.findall(r"[0-9][^<]*", page) for page in long]
