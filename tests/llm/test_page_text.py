"""Main text of pages. All pages are made up for the tests."""

import html
import re

import pytest

from saleboard.llm import page_text as pt

PAGES = "page_id long, url string, html string"


def texts(spark, pages):
    return {r.page_id: r.text for r in pt.page_texts(spark.createDataFrame(pages, PAGES)).collect()}


def wrapper_of(*pages):
    first, *rest = (pt.loaded(pt.dumped(pt.read_page(p)[0])) for p in pages)
    for other in rest:
        first = pt.aligned(first, other)
    return " ".join(map(str, first))


def test_alignment_finds_repeated_and_optional_parts():
    one = "<body><ul><li><a>x</a><li><a>y</a></ul><h1>T</h1><p>a<p>b</body>"
    two = "<body><ul><li><a>x</a></ul><div class='ad 17'>buy</div><h1>U</h1><p>c</p></body>"
    assert wrapper_of(one, two) == wrapper_of(two, one) == "body( ul( li+ ) div.ad? h1 p+ )"


def test_a_repeated_run_is_one_group():
    assert wrapper_of("<dl><dt>a<dd>b<dt>c<dd>d<dd>e<dt>f<dd>g</dl>") == "dl( ( dt dd+ )+ )"
    assert wrapper_of("".join(f"<h2>{k}</h2><p>a</p><p>b</p>" for k in range(50))) == "( h2 p+ )+"


def test_article_without_its_surroundings(spark):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head>
    <body class="has-sidebar"><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><div id="cookie-notice">We use cookies</div>
    <main><article class="post"><header><h1>Head &amp; line {k}</h1><span>by me</span></header>
    <p>One <b>bold</b>
      text&nbsp;{k}.<br>Same block <!-- not this --> ends<p>Two &lt;b&gt; &#8364;</p><div class="ad-box">Buy</div>
    <ul><li>first<li>second</ul><table><tr><td>a<td>b</table><form><p>Your mail</p></form>
    <section class="comments"><article><p>Nice!</p></article></section></article></main>
    <aside><p>More</p></aside><footer>&copy; me</footer></body></html>"""
    pages = [(k, "https://a.example.com/x?y", page.format(k=k)) for k in range(3)]
    expected = "Head & line {k}\nOne bold text {k}.Same block ends\nTwo <b> €\nfirst\nsecond\na\nb".replace(".Same", ". Same")
    assert texts(spark, pages) == {k: expected.format(k=k) for k in range(3)}


def test_pages_of_plain_boxes_are_told_apart_by_what_their_host_repeats(spark):
    """No names to go by: the menu is mostly links, the note is on every page."""
    page = "<div><a href=1>Home</a> <a href=2>News</a></div><table><tr><td>We never sleep</td></tr></table><div><p>Story number {k}.</p><p>It ends.</p></div>"
    menu = page.replace("<div><a", "<ul><li><a", 1).replace("</a></div>", "</a></ul>", 1).replace("It ends.", "It ends {k}.")
    pages = [(k, "http://B.example.com:80/", menu.format(k=k)) for k in range(12)]
    assert texts(spark, pages) == {k: f"Story number {k}.\nIt ends {k}." for k in range(12)}


def test_copies_of_a_page_do_not_count_as_a_template(spark):
    page = "<div><p>A story that was sent many times.</p></div>"
    assert set(texts(spark, [(k, "http://c.example.com/", page) for k in range(20)]).values()) == {"A story that was sent many times."}


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 10
    pages = [(1, None, None), (2, "", ""), (3, "nonsense", "just text & more"), (4, "http://d/", "<p>open <b>a <i>b"), (5, "http://d/", deep),
             (None, "http://d/", "</p></div><li>x"), (6, "http://d/", "<article></article>"), (7, "http://d/", "<!-- never closed <p>x"), (7, "http://d/", "<script>x"),
             (8, "http://d/", "<p>" + "long " * 200_000), (9, "http://d/", "a < b <3 <a 'b> c")]
    rows = pt.page_texts(spark.createDataFrame(pages, PAGES)).collect()
    assert len(rows) == len(pages) and all(r.n_chars == len(r.text) for r in rows)
    found = {r.page_id: r.text for r in rows}
    assert (found[1], found[2], found[3], found[4], found[5], found[None], found[6], found[7]) == ("", "", "just text & more", "open a b", "deep", "x", "", "")
    assert found[8] == " ".join(["long"] * 200_000) and found[9].startswith("a < b <3")
    assert pt.page_texts(spark.createDataFrame([], PAGES)).isEmpty()


def test_many_streams_are_aligned_some_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(pt, "TOGETHER", 3)
    extra = ["", "<h2>s</h2>", "<table><tr><td>t</table>", "<pre>u</pre>", "<blockquote>v</blockquote>", "<ol><li>w</ol>", "<dl><dt>x</dl>"]
    pages = [(k, "http://e/", f"<nav>n</nav><article><p>{k}</p>{a}{b}</article>") for k, (a, b) in enumerate((a, b) for a in extra for b in extra)]
    bare = {k: re.sub("<nav>n</nav>|<[^>]*>", "\n", p) for k, _, p in pages}
    assert texts(spark, pages) == {k: "\n".join(x.split()) for k, x in bare.items()}


def test_stored_pages_equal_their_article_elements(spark, data_dir):
    """The stored pages all have one article element of headings and paragraphs."""
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").collect()
    found = {r.page_id: r.text for r in pt.article_texts(spark, f"{data_dir}/sf0.001").collect()}
    for page in pages:
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split("</?(?:p|h1)>", article)]
        assert found[page.page_id] == "\n".join(x for x in blocks if x)
