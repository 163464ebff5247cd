"""Main text of made-up pages, and the line alignment against a plain search."""

import itertools
import os
import random
import re
from html import unescape

from newsloom.llm import html_text
from newsloom.llm.tables import table

ARTICLE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>x="</p>"</script></head>
<body><header>Site name</header><nav><a>Home</a></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>
 line<br>goes on<p>a < b &eacute;<![x[ y ]]></p><div class="comments"><p>First!</p></div></article>
<aside>Also read</aside><form><input name=q>Search</form><footer>&copy; 2024</footer>"""
PLAIN = "<body><div>Top line</div><div>{}</div><div>Bottom line</div>"


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in html_text.extract(pages).collect()}


def test_markup_decides_inside_articles(spark):
    got = texts(spark, [(1, "https://a.example/x/1", ARTICLE), (2, "https://a.example/x/2", ARTICLE)])
    assert got == dict.fromkeys((1, 2), "A & B\nOne bold line goes on\na < b é")


def test_names_never_drop_the_article():
    def kept(html):
        return [x.text for x in html_text.page_lines(html) if not x.dropped]

    comments = '<div class="comments"><article>A comment that is longer than the story</article></div>'
    for wrapper in ("site-content has-sidebar", "sidebar", "widget share"):
        assert kept(f'<div class="{wrapper}"><article class="post no-comments">Story</article></div>') == ["Story"]
        assert kept(f'<div class="{wrapper}"><main>Story{comments}</main></div>') == ["Story"]
    assert kept(f'<main><article class="related">Story{comments}</article></main>') == ["Story"]
    assert kept('<main><article class="comments">Story</article></main>') == ["Story"]
    assert kept('<div class="page has-sidebar">Story<div class="sidebar">Aside</div></div>') == ["Story"]


def test_forms_and_open_menus_never_drop_the_article():
    def kept(html):
        return [x.text for x in html_text.page_lines(html) if not x.dropped]

    story = "<article><p>Story</p><form>Search</form></article>"
    assert kept(f"<form>{story}</form>") == ["Story"]
    assert kept(f"<nav><a>Home</a>{story}<footer>End</footer>") == ["Home", "Story"]
    assert kept("<form><main>Story</main><aside>More</aside></form>") == ["Story"]
    assert kept("<form><div>Story</div><button>Go</button></form>") == ["Story"]
    assert kept("<div>Story</div><form>Search</form><header>Site</header>") == ["Story"]


def test_pages_of_very_many_lines():
    page = [f"own {i}" if i % 2 else f"menu {i}" for i in range(200_000)]
    other = [f"menu {i}" for i in range(200_000) if i % 500 == 0]
    assert html_text.shared_lines(page, other) == set(range(0, 200_000, 500))


def test_lines_shared_with_the_nearest_page_are_template(spark):
    got = texts(spark, [(i, f"https://b.example/news/{i}", PLAIN.format(f"Story {i}")) for i in range(5)]
                + [(9, "https://c.example/", PLAIN.format("Alone"))])
    assert got == {i: f"Story {i}" for i in range(5)} | {9: "Top line\nAlone\nBottom line"}


def test_copies_keep_their_text(spark):
    stories = {1: ("a", "One"), 2: ("a", "One"), 3: ("a", "One, corrected"), 4: ("a-copy", "One"), 5: ("b", "Two"),
               6: ("c", "Three"), 7: ("c-copy", "Three")}
    got = texts(spark, [(i, f"https://e.example/{path}", PLAIN.format(story)) for i, (path, story) in stories.items()])
    assert got == {i: story for i, (_, story) in stories.items()}


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "http://[bad", "<p>x"), (3, "", ""), (None, "u", "<<<a b>&#x0;</"),
            (4, "http://d.example", "<!-- open"), (4, "http://d.example", "<p>" + "w " * 50_000)]
    got = texts(spark, rows)
    assert got[1] == got[3] == "" and got[2] == "x"
    assert texts(spark, []) == {}


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(8))] for _ in range(2))
        found = [a[i] for i in sorted(html_text.shared_lines(a, b))]
        rest = iter(b)
        assert all(x in rest for x in found)
        longest = max(n for n in range(len(a) + 1) for c in itertools.combinations(a, n)
                      if any(c == d for d in itertools.combinations(b, n)))
        assert len(found) == longest


def test_articles_of_crawled_pages(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    html = {r.page_id: r.html for r in table(spark, root, "pages").collect()}
    got = {r.page_id: r for r in html_text.main_text_job(spark, root).collect()}
    assert got.keys() == html.keys()
    for i, page in html.items():
        inner = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", inner)]
        assert got[i].text == "\n".join(filter(None, blocks))
        assert got[i].n_chars == len(got[i].text)
