import html
import re
import time

import pytest

from conftest import data_dir
from triplake.llm import html_text

TREE = html_text.train_tree(html_text.LABELLED)
LONG = "A paragraph of an article has many words that follow one another and holds hardly any links at all, " \
       "which is how it differs from menus and from the short notes around it."


def text(page):
    return html_text.main_text(page, TREE)


def test_the_tree_fits_its_table():
    assert all(html_text.classify(TREE, row) == row[-1] for row in html_text.LABELLED)


def test_only_the_article_is_left():
    page = f"""<!doctype html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body><header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies for many good reasons that we list here.</div>
    <article><header><h1>The <i>Head</i>line</h1></header><!-- <p>hidden</p> --><p>{LONG}<p>Tom &amp; &#74;erry&nbsp;
    ran<br>away.</p><div class="ad">Buy this now</div><p>Short.</p></article><aside><p>{LONG}</p></aside>
    <section id=comments><p>{LONG}</p></section><form><p>Your name</p></form><footer>&copy; us</footer></body></html>"""
    assert text(page) == "\n\n".join(["The Headline", LONG, "Tom & Jerry ran away.", "Short."])


def test_pages_that_do_not_name_their_parts():
    page = f"<div><a href=/>Home</a></div><div><a href=/x>News</a></div><div>{LONG}</div><div>{LONG}</div><div><a href=/y>More</a></div>"
    assert text(page) == f"{LONG}\n\n{LONG}"


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "<article><p>Cut off in the mid"), (4, "<article><p>Cut off in the mid"),
             (5, "<script>never closed <p>x</p>"), (None, "<article>" + "<p>word</p>" * 20000 + "</article>"),
             (6, "</div></article><p>"), (7, "<article><p title='a > b'>kept</p><!-- open")]
    rows = spark.createDataFrame([(i, h, "old") for i, h in pages], "page_id long, html string, text string")
    got = [(r.page_id, r.text) for r in html_text.extract(rows).collect()]
    assert [t for _, t in got[:6]] == ["", "", text("<"), "Cut off in the mid", "Cut off in the mid", ""]
    assert got[6][1] == "\n\n".join(["word"] * 20000) and got[8][1] == "kept"
    assert html_text.extract(rows.limit(0)).count() == 0


def test_elements_around_the_whole_article_are_no_furniture():
    body = f"<h1>The Headline</h1><p>{LONG}</p><p>{LONG}</p>"
    want = "\n\n".join(["The Headline", LONG, LONG])
    for before, after in [("<form action=/>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"),
                          ("<div class=has-sidebar><form>", "</form></div>"), ("<div class=ad>", "")]:
        assert text(f"{before}<article>{body}</article>{after}") == want
        assert text(f"{before}<main>{body}</main>{after}") == want
        assert text(f"{before}<div>{body}</div>{after}") == want
    for around in ("aside", "section id=comments"):
        page = f"<article>{body}</article><{around}><article><p>{LONG}</p></article></{around.split()[0]}>"
        assert text(page) == want


def test_short_blocks_between_paragraphs():
    longer = f"{LONG} {LONG}"
    for tag in ("article", "div"):
        for paragraph in (LONG, longer):
            for short in ("Results", "What we found there", "Nobody had expected it to end so soon."):
                page = f"<{tag}><p>{paragraph}</p><h2>{short}</h2><p>{paragraph}</p></{tag}>"
                assert text(page) == "\n\n".join([paragraph, short, paragraph])
            for name in ("ad", "notice", "comment"):
                for short in ("Buy now", "Buy two and get one free", "Sign up today and never miss our offers"):
                    page = f"<{tag}><p>{paragraph}</p><div class={name}>{short}</div><p>{paragraph}</p></{tag}>"
                    assert text(page) == f"{paragraph}\n\n{paragraph}"


def test_quotes_outside_values_are_text():
    page = "<article><p title=it's>First words</p><p>don't stop</p><p title = 'a>b'>third</p><p x=\">\">last</article>"
    assert text(page) == "First words\n\ndon't stop\n\nthird\n\nlast"


@pytest.mark.parametrize("page", ["<a" * 500_000, "<!" * 500_000, "<a=\"" * 200_000, "<div>" * 100_000 + "x",
                                  "<div class=ad>x" * 30_000, "<div>" * 50_000 + "</div></p></form>" * 50_000,
                                  "<a" * 200_000 + "<script"])
def test_broken_markup_takes_no_longer_than_its_length(page):
    started = time.monotonic()
    text(page)
    assert time.monotonic() - started < 10


def plain_article(page):
    """The blocks between the article tags of a generated page, whose other parts all lie outside."""
    inside = re.search(r"<article>(.*)</article>", page or "", re.S)
    blocks = re.split(r"</?(?:p|h1|h2|div|ul|li)\b[^>]*>", inside[1]) if inside else []
    blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks]
    return "\n\n".join(b for b in blocks if b)


def test_whole_pages(spark):
    pages = {r.page_id: r.html for r in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()}
    got = html_text.page_texts(spark, data_dir("sf0.01")).collect()
    assert len(got) == len(pages)
    for r in got:
        assert r.text == plain_article(pages[r.page_id]) and r.n_chars == len(r.text)


def test_word_counts_and_links_decide_where_no_tag_tells(spark):
    """Pages with every telling tag and name taken away; none of them was used to label blocks."""
    pages = [r.html or "" for r in spark.read.parquet(data_dir("sf0.01") + "/pages.parquet").collect()]
    right = 0
    for page in pages:
        bare = re.sub(r"<(/?)(article|nav|footer|aside|form|header|main|section)\b[^>]*>", r"<\1div>", page)
        bare = re.sub(r'<(\w+) (?:class|id|role)="[^"]*"', r"<\1", bare)
        right += text(bare) == text(page)
    assert right > 0.85 * len(pages)
