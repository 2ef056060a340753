"""Extract the main text of web pages from flat text blocks.

A page is cut into blocks of text at its block-level tags. Each block is
described by its words and link density, those of its neighbours, and whether
its surroundings name themselves as article or as furniture (menus, footers,
adverts ...). A decision tree trained on a small labelled table keeps the
blocks of the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read

#: Tags that end one block of text and start another.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre search section "
    "select summary table tbody td textarea tfoot th thead tr ul".split())
#: Block tags that are never left open around later blocks.
LOOSE_TAGS = frozenset("dd dt h1 h2 h3 h4 h5 h6 hr li option p td th tr html body".split())
FURNITURE_TAGS = frozenset("aside button dialog footer form head menu nav search select textarea".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Furniture that stays furniture even around an article tag: other pages' teasers and readers' comments.
FIRM_TAGS = frozenset("aside footer nav".split())
FIRM_WORDS = frozenset("comment comments discussion related replies reply respond".split())
#: Words in class, id or role that name furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer discussion footer form gdpr login menu modal nav navbar navigation "
    "newsletter notice pagination popup promo promoted promotion related reply replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())

# In a tag, quotes hold back a ">" only after "="; an apostrophe elsewhere is a character like others.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|(\Z))|<(script|style|noscript|template|title|svg|iframe)\b.*?(?:</\2\s*+>|(\Z))"""
    r"""|<[!?][^>]*+>|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+|[^>]*+)>""", re.I | re.S)
_UNCLOSED = re.compile(r"<(?:!--|script|style|noscript|template|title|svg|iframe)", re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)


class Block(NamedTuple):
    text: str
    words: int
    links: float  # share of the words inside links
    place: int  # 1 inside an article, -1 inside furniture, 0 if nothing says


#: Labelled blocks: words and link density of the block, of the one before and of the one after, place, and
#: whether the block belongs to the article.
LABELLED = (
    # menus, breadcrumbs and link lists, with and without telling tags
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 1, 1.0, -1, 0), (2, 1.0, 1, 1.0, 8, 0.0, -1, 0),
    (1, 1.0, 0, 0.0, 2, 1.0, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 0, 0), (3, 1.0, 2, 1.0, 9, 0.0, 0, 0),
    (6, 0.9, 4, 1.0, 5, 1.0, 0, 0), (9, 1.0, 45, 0.0, 8, 1.0, 0, 0), (12, 0.8, 3, 1.0, 30, 0.1, 0, 0),
    (1, 1.0, 1, 1.0, 30, 0.0, 0, 0), (2, 1.0, 0, 0.0, 60, 0.0, 0, 0), (4, 1.0, 3, 1.0, 45, 0.0, 0, 0),
    # adverts, notices, sidebars, forms, comments and footers
    (8, 0.0, 1, 1.0, 10, 0.0, -1, 0), (35, 0.0, 1, 1.0, 12, 0.0, -1, 0), (20, 0.1, 60, 0.0, 0, 0.0, -1, 0),
    (60, 0.0, 25, 0.0, 40, 0.0, -1, 0), (3, 0.0, 5, 0.0, 1, 0.0, -1, 0), (110, 0.0, 80, 0.0, 4, 0.5, -1, 0),
    (4, 0.0, 2, 1.0, 2, 1.0, 0, 0), (5, 0.2, 70, 0.0, 0, 0.0, 0, 0), (7, 0.0, 3, 1.0, 1, 1.0, 0, 0),
    (9, 0.4, 30, 0.0, 3, 1.0, 0, 0), (3, 0.0, 0, 0.0, 4, 1.0, 0, 0),
    # headings, short and long paragraphs of an article
    (10, 0.0, 8, 0.0, 55, 0.0, 1, 1), (2, 0.0, 120, 0.0, 9, 0.0, 1, 1), (1, 0.0, 40, 0.0, 0, 0.0, 1, 1),
    (75, 0.0, 10, 0.0, 120, 0.0, 1, 1), (30, 0.3, 50, 0.0, 20, 0.1, 1, 1), (4, 1.0, 60, 0.0, 45, 0.0, 1, 1),
    (12, 0.0, 1, 1.0, 1, 0.0, 1, 1), (9, 0.0, 30, 0.0, 10, 0.0, 1, 1), (200, 0.05, 2, 0.0, 7, 0.0, 1, 1),
    (5, 0.6, 12, 0.2, 30, 0.0, 1, 1), (1, 1.0, 25, 0.0, 14, 0.0, 1, 1), (3, 0.0, 3, 0.0, 3, 0.0, 1, 1),
    (3, 0.0, 40, 0.0, 2, 1.0, 1, 1), (9, 0.0, 1, 1.0, 5, 1.0, 1, 1), (2, 0.5, 10, 0.0, 1, 1.0, 1, 1),
    (6, 1.0, 3, 1.0, 4, 1.0, 1, 1), (2, 1.0, 1, 1.0, 1, 1.0, 1, 1), (1, 0.0, 2, 0.0, 1, 1.0, 1, 1),
    # the same where no tag says so
    (45, 0.0, 8, 0.0, 60, 0.0, 0, 1), (80, 0.05, 50, 0.0, 30, 0.0, 0, 1), (25, 0.0, 60, 0.0, 40, 0.0, 0, 1),
    (6, 0.0, 50, 0.0, 70, 0.0, 0, 1), (8, 0.0, 2, 1.0, 60, 0.0, 0, 1), (150, 0.1, 3, 1.0, 5, 1.0, 0, 1),
    (18, 0.0, 35, 0.0, 22, 0.0, 0, 1), (40, 0.2, 30, 0.1, 4, 1.0, 0, 1), (10, 0.0, 45, 0.0, 16, 0.0, 0, 1),
    (33, 0.0, 33, 0.0, 1, 1.0, 0, 1), (30, 0.0, 1, 1.0, 35, 0.0, 0, 1), (28, 0.0, 30, 0.0, 2, 1.0, 0, 1),
    (22, 0.05, 40, 0.0, 3, 0.5, 0, 1), (17, 0.0, 1, 1.0, 20, 0.0, 0, 1),
    # short adverts, notices and links before and between long paragraphs
    (5, 0.0, 60, 0.0, 60, 0.0, -1, 0), (7, 0.0, 40, 0.0, 80, 0.0, -1, 0), (9, 0.0, 25, 0.0, 70, 0.0, -1, 0),
    (6, 0.0, 0, 0.0, 90, 0.0, -1, 0), (3, 0.0, 35, 0.0, 30, 0.0, -1, 0), (8, 0.0, 1, 1.0, 55, 0.0, -1, 0),
    (5, 1.0, 40, 0.0, 60, 0.0, 0, 0), (8, 1.0, 60, 0.0, 80, 0.0, 0, 0), (3, 1.0, 30, 0.0, 25, 0.0, 0, 0),
    # headings and short paragraphs between ordinary ones where no tag says so
    (2, 0.0, 40, 0.0, 50, 0.0, 0, 1), (4, 0.0, 30, 0.0, 25, 0.0, 0, 1), (7, 0.0, 45, 0.0, 20, 0.0, 0, 1),
    (5, 0.0, 20, 0.0, 30, 0.0, 0, 1), (1, 0.0, 35, 0.0, 40, 0.0, 0, 1), (8, 0.0, 60, 0.0, 15, 0.0, 0, 1),
    (3, 0.0, 15, 0.0, 40, 0.0, 0, 1), (3, 0.0, 1, 1.0, 35, 0.0, 0, 1), (6, 0.0, 2, 1.0, 25, 0.0, 0, 1),
    # untold adverts between a menu and a heading, and closing lines at the end of a page
    (7, 0.0, 1, 1.0, 10, 0.0, 0, 0), (9, 0.0, 1, 1.0, 8, 0.0, 0, 0), (12, 0.0, 1, 1.0, 12, 0.0, 0, 0),
    (6, 0.0, 1, 1.0, 7, 0.0, 0, 0), (14, 0.0, 2, 1.0, 9, 0.0, 0, 0), (10, 0.0, 1, 1.0, 16, 0.0, 0, 0),
    (3, 0.0, 1, 1.0, 9, 0.0, 0, 0), (17, 0.0, 1, 1.0, 11, 0.0, 0, 0), (8, 0.0, 1, 1.0, 2, 0.0, 0, 0),
    (9, 0.0, 50, 0.0, 0, 0.0, 0, 0), (12, 0.1, 30, 0.0, 0, 0.0, 0, 0), (20, 0.0, 70, 0.0, 0, 0.0, 0, 0),
    (7, 0.0, 4, 0.0, 0, 0.0, 0, 0), (26, 0.0, 20, 0.0, 0, 0.0, 0, 0), (15, 0.0, 120, 0.0, 0, 0.0, 0, 0),
    # headings after such an advert, short lines after headings, and last paragraphs before a closing line
    (10, 0.0, 8, 0.0, 9, 0.0, 0, 1), (8, 0.0, 9, 0.0, 12, 0.0, 0, 1), (10, 0.0, 7, 0.0, 55, 0.0, 0, 1),
    (12, 0.0, 12, 0.0, 1, 0.0, 0, 1), (2, 0.0, 10, 0.0, 60, 0.0, 0, 1), (14, 0.0, 10, 0.0, 45, 0.0, 0, 1),
    (9, 0.0, 60, 0.0, 30, 0.0, 0, 1), (1, 0.0, 10, 0.0, 2, 0.0, 0, 1), (5, 0.0, 4, 0.0, 40, 0.0, 0, 1),
    (40, 0.0, 30, 0.0, 9, 0.0, 0, 1), (5, 0.0, 40, 0.0, 12, 0.0, 0, 1), (12, 0.0, 50, 0.0, 20, 0.0, 0, 1),
    (1, 0.0, 1, 0.0, 70, 0.0, 0, 1), (3, 0.0, 90, 0.0, 8, 0.0, 0, 1), (2, 0.0, 3, 0.0, 10, 0.0, 0, 1),
    # long paragraphs at the start and the end of a page
    (33, 0.0, 33, 0.0, 0, 0.0, 0, 1), (30, 0.0, 1, 0.0, 0, 0.0, 0, 1), (60, 0.0, 40, 0.0, 0, 0.0, 0, 1),
    (33, 0.0, 0, 0.0, 1, 0.0, 0, 1), (35, 0.0, 0, 0.0, 8, 0.0, 0, 1), (30, 0.0, 2, 1.0, 9, 0.0, 0, 1),
    (40, 0.0, 0, 0.0, 0, 0.0, 0, 1), (45, 0.0, 1, 1.0, 15, 0.0, 0, 1), (31, 0.0, 7, 0.0, 0, 0.0, 0, 1),
    (90, 0.0, 1, 1.0, 5, 0.0, 0, 1), (120, 0.0, 15, 0.0, 0, 0.0, 0, 1), (70, 0.0, 0, 0.0, 12, 0.0, 0, 1),
)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, comments and the title are no text."""
    found: list[Block] = []
    raw: list[str] = []
    linked: list[str] = []
    around: list[tuple[str, int, int]] = []  # tag, place, and the innermost element that looks like furniture
    opened: Counter[str] = Counter()
    parents = [0]  # of each element that looks like furniture, the next one around it; 0 stands for none
    inside: list[int] = []
    in_link, at = False, 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(raw)).split())
        if text:
            words = text.count(" ") + 1
            of_links = len(html.unescape(" ".join(linked)).split())
            _, place, element = around[-1] if around else ("", 0, 0)
            found.append(Block(text, words, min(of_links / words, 1.0), place))
            inside.append(element)
        raw.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            raw.append(text)
            if in_link:
                linked.append(text)

    # No tag can end behind the last ">". That part is text, up to a comment or script that is never closed.
    tags_end = page.rfind(">") + 1
    for m in _MARKUP.finditer(page, 0, tags_end):
        add(page[at:m.start()])
        at = m.end() if m[1] is None and m[3] is None else len(page)
        if not m[5]:
            continue
        closing, tag, attributes = bool(m[4]), m[5].lower(), m[6]
        if tag == "a":
            in_link = not closing
        elif tag == "br":
            raw.append(" ")
        elif tag in BLOCK_TAGS:
            flush()
            if tag in LOOSE_TAGS:
                continue
            if not closing:
                if not attributes.endswith("/"):
                    _, place, element = around[-1] if around else ("", 0, 0)
                    place, furniture = _place(tag, attributes, place)
                    if furniture:
                        parents.append(element)
                        element = len(parents) - 1
                    elif tag in ARTICLE_TAGS:
                        element = 0
                    around.append((tag, place, element))
                    opened[tag] += 1
            elif opened[tag]:
                last = None
                while last != tag:
                    last = around.pop()[0]
                    opened[last] -= 1
    add(_UNCLOSED.split(page[at:], maxsplit=1)[0])
    flush()
    return _without_wrappers(found, inside, parents)


def _without_wrappers(found: list[Block], inside: list[int], parents: list[int]) -> list[Block]:
    """Blocks in elements that look like furniture get place -1, unless the element encloses the main content.

    That is so if it holds several blocks and more than half of the words of
    the articles, or of the whole page if no tag names an article. Words in
    links and in firm furniture don't count. A form around a whole page is
    such an element; a long advert beside a short article is none.
    """
    named = max((b.place for b in found), default=0)
    plain = [b.words * (1 - b.links) if b.place == named >= 0 else 0.0 for b in found]
    held, blocks_held = [0.0] * len(parents), [0] * len(parents)
    for words, element in zip(plain, inside):
        held[element] += words
        blocks_held[element] += words > 0
    for element in range(len(parents) - 1, 0, -1):  # inner elements come after those around them
        held[parents[element]] += held[element]
        blocks_held[parents[element]] += blocks_held[element]
    half, open_ = sum(plain) / 2, [True] * len(parents)
    for element in range(1, len(parents)):
        open_[element] = open_[parents[element]] and held[element] > half and blocks_held[element] > 1
    return [b if open_[element] else b._replace(place=-1) for b, element in zip(found, inside)]


def _place(tag: str, attributes: str, outside: int) -> tuple[int, bool]:
    """An element's place, and whether it looks like furniture but may also enclose an article."""
    if outside < 0 or tag in FIRM_TAGS:
        return -1, False
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
    if tag in ARTICLE_TAGS:
        return 1, False
    words = FURNITURE_WORDS.intersection(re.split(r"[^a-z]+", names))
    if words & FIRM_WORDS:
        return -1, False
    if words or tag in FURNITURE_TAGS or (tag == "header" and outside == 0):
        return outside, True
    return 1 if "main" in names.split() else outside, False


def describe(page: Sequence[Block]) -> list[tuple]:
    """Each block's features, in the order of the labelled table."""
    edge = Block("", 0, 0.0, 0)
    padded = [edge, *page, edge]
    return [(b.words, b.links, a.words, a.links, c.words, c.links, b.place)
            for a, b, c in zip(padded, page, padded[2:])]


def train_tree(rows: Sequence[tuple], depth: int = 8) -> tuple | int:
    """A decision tree over rows that end in their label: a label, or (column, bound, up to it, above it)."""
    labels = [r[-1] for r in rows]
    common = max(sorted(set(labels)), key=labels.count)
    if depth == 0 or len(set(labels)) == 1:
        return common

    def mixed(part: list[int]) -> float:
        return len(part) - sum(part.count(x) ** 2 for x in set(part)) / len(part)

    splits = []
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:]):
            bound = (low + high) / 2
            sides = [r[-1] for r in rows if r[column] <= bound], [r[-1] for r in rows if r[column] > bound]
            splits.append((mixed(sides[0]) + mixed(sides[1]), column, bound))
    if not splits:
        return common
    _, column, bound = min(splits)
    return (column, bound, train_tree([r for r in rows if r[column] <= bound], depth - 1),
            train_tree([r for r in rows if r[column] > bound], depth - 1))


def classify(tree: tuple | int, row: tuple) -> int:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(page: str, tree: tuple | int) -> str:
    """The article's blocks joined by empty lines."""
    found = blocks(page)
    return "\n\n".join(b.text for b, row in zip(found, describe(found)) if classify(tree, row))


def extract(pages: DataFrame, markup: str = "html", labelled: Sequence[tuple] = LABELLED) -> DataFrame:
    """``pages`` with ``text``, the main text, in place of ``markup`` and any earlier ``text``.

    Null and empty pages and pages without an article have an empty text.
    Repeated rows, null keys and other columns are kept.
    """
    tree = train_tree(labelled)

    @F.pandas_udf("string")
    def text(markups: pd.Series) -> pd.Series:
        return pd.Series([main_text(m or "", tree) for m in markups], dtype=object)

    kept = [c for c in pages.columns if c.lower() not in (markup.lower(), "text")]
    return pages.select(*kept, text(F.col(markup)).alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return extract(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
