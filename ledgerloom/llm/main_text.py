"""Main text of web pages by two passes of rules over their blocks.

The markup is cut into blocks at every tag that starts a new line of text.  Regions that the page itself
declares as navigation, header, footer, sidebar, notice, advert, form or comments are left out first.  The first pass
looks at each other block alone and adds up what speaks for text: stop words, length, few links, and its place if the page
declares an article.  Strong evidence decides, and weak evidence leaves the block open.  The second pass gives open blocks
the label of their nearest decided neighbours; between neighbours that disagree, the nearer one counts, and a
heading follows what comes after it.  Where nothing is decided, open blocks are text.

Null and empty pages, and pages without any text, give an empty text.  Character references are decoded,
white space inside a block becomes one space, and blocks are joined by one space.  Every
row is handled by itself, so repeated rows give equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French, Spanish and Italian.
STOP_WORDS = frozenset("""
the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you were her
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach
le la les de des du et à en un une est que qui pour dans ce il au sur pas plus par avec elle se sont ne
el los las y del que se por con no una su para es al lo como más pero sus le ya o este sí porque esta
il di che e la per un sono non con del si una da le dei nel alla
""".split())

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea)\b[^<>]*>.*?(?:</\1\s*>|\Z)|"
                 r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*>", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
BOILERPLATE = frozenset("nav footer aside form button select option menu dialog head title".split())
ARTICLE = {"article": 2, "main": 1}
NAMES = re.compile(r"""(?<![\w-])(?:(?:class|id|role)|(aria-label))\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names of regions with text of others, articles inside them included, and of parts of a page's frame, which may surround its article.
FOREIGN = "ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|related|comments?|replies|respond|disqus"
FRAME = ("banner|cookies?|consent|notice|popup|modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|widget|share|social|footer|header|"
         "subscribe|newsletter|login|search")
#: Words that may stand beside them in a name; with any other word it names something else, as in ``has-sidebar`` or ``related-work``.
BESIDE = "site|page|main|top|list|links?|items?|box|bar|block|area|section|container|wrapper|posts|articles|form|buttons?|slot|unit"
FOREIGN_NAME, FRAME_NAME = (re.compile(rf"(?:(?:{FRAME}|{BESIDE})[\s_-]+)*(?:{n})(?:[\s_-]+(?:{FOREIGN}|{FRAME}|{BESIDE}|[0-9]+))*", re.I) for n in (FOREIGN, FRAME))
#: Reader comments, whoever they are said to be by.
COMMENT_NAME = re.compile(r"(?:[a-z0-9]+[_-]+)+(?:comments|replies)(?:[_-]+(?:list|section|area|thread|[0-9]+))*", re.I)
WORD = re.compile(r"\w+")
SPACE = re.compile(r"\s+")
#: Block rules: characters of a short and of a long block, and the limits of link and stop-word density.
SHORT, LONG, MOST_LINKED, FEW_STOPS, MANY_STOPS = 70, 200, 0.33, 0.08, 0.2
#: Evidence for text: a place in the declared article, or outside of it, weighs more than any words.
IN_ARTICLE, OUTSIDE, LINKED, TEXT = 5, -5, -2, 2


def declared(attributes: str) -> tuple[bool, bool]:
    """Whether an element's names declare a region with text of others, and a part of the page's frame."""
    names = []
    for label, *values in NAMES.findall(attributes):
        value = "".join(values).strip()
        names += [value] if label else value.split()
    return any(FOREIGN_NAME.fullmatch(n) or COMMENT_NAME.fullmatch(n) for n in names), any(map(FRAME_NAME.fullmatch, names))


def page_blocks(html: str) -> list[tuple[str, int, bool, int, bool]]:
    """Blocks of text: the text, its characters inside links, whether it lies in boilerplate, in an article (2) or main part (1), and in a heading."""
    blocks, text, linked = [], [], 0
    open_: list[tuple[str, bool, bool, int]] = []  # element, boilerplate, frame, article
    named: Counter[str] = Counter()  # how often each element is open
    links, heading, at = 0, False, 0

    def close() -> None:
        nonlocal text, linked
        if text and (block := SPACE.sub(" ", unescape("".join(text))).strip()):
            _, boilerplate, frame, article = open_[-1] if open_ else ("", False, False, 0)
            blocks.append((block, linked, boilerplate or frame, article, heading))
        text, linked = [], 0

    for m in TAG.finditer(html):
        if m.start() > at:
            text.append(html[at:m.start()])
            linked += links > 0 and m.start() - at
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        if name == "a":
            links = 0 if m[2] else 1
        if name in HEADING:
            heading = not m[2]
        above = open_[-1] if open_ else ("", False, False, 0)
        article = max(above[3], ARTICLE.get(name, 0))
        foreign = frame = False
        if m[4] and not m[2] and name not in ("html", "body", *ARTICLE) and not (article and (name in HEADING or heading and name in INLINE)):
            foreign, frame = declared(m[4])
        if name in VOID:
            continue
        if name in INLINE:
            if not (foreign or frame or above[0] == name):
                continue
            close()  # a named part of a line is a block of its own
        if m[2]:
            while named[name]:
                closed = open_.pop()[0]
                named[closed] -= 1
                if closed == name:
                    break
        elif name != "p":  # paragraphs are often left open
            site_header = name == "header" and not article
            named[name] += 1
            open_.append((name, above[1] or name in BOILERPLATE or site_header or foreign, name not in ARTICLE and (above[2] or frame), article))
    text.append(html[at:])
    close()
    return blocks


def first_pass(text: str, linked: int, place: int) -> bool | None:
    """Whether a block is text; None if its own words and its ``place`` are too weak to tell."""
    words = WORD.findall(text.lower())
    stops = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    evidence = place
    if linked > MOST_LINKED * len(text):
        evidence += LINKED
    elif len(text) >= SHORT and stops >= MANY_STOPS or len(text) > LONG and stops >= FEW_STOPS:
        evidence += TEXT
    return True if evidence >= TEXT else False if evidence <= LINKED else None


def main_text(html: str | None) -> str:
    """Text of the blocks that both passes keep, in page order."""
    blocks = [(text, linked, article, heading) for text, linked, boilerplate, article, heading in page_blocks(html or "") if not boilerplate]
    best = max((article for _, _, article, _ in blocks), default=0)
    decided = [first_pass(text, linked, (IN_ARTICLE if article == best else OUTSIDE) if best else 0) for text, linked, article, _ in blocks]
    before, after = [], []  # label and distance of the nearest decided block on either side
    for out, order in ((before, range(len(blocks))), (after, reversed(range(len(blocks))))):
        label, far = True, len(blocks) + 1
        for k in order:
            far += 1
            if decided[k] is not None:
                label, far = decided[k], 0
            out.append((label, far))
    after.reverse()
    kept = []
    for k, (text, _, _, heading) in enumerate(blocks):
        keep = decided[k]
        if keep is None:
            (b, near_b), (a, near_a) = before[k], after[k]
            keep = a if heading or near_a < near_b else b if near_b < near_a else a or b
        if keep:
            kept.append(text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame, html_col: str = "html", column: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each row's markup in a new column."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return pages.withColumn(column, extracted(F.coalesce(F.col(html_col), F.lit(""))))
