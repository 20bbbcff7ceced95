"""Extract the main text of web pages by line-block distribution.

Markup is stripped into lines, one for each block of the page.  Text lengths are
summed over a window that slides over the lines.  Where the sum surges the main
text begins, where it dives to the ground it ends.  Lines of menus, adverts and
other page furniture have length zero, so they separate text instead of joining it.
"""

from __future__ import annotations

import html as references
import re
from statistics import median

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3
#: On pages without an article, a window of more characters than this always counts as text.
GROUND_CHARS = 40

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NO_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template svg math object select".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_FURNITURE = frozenset("nav header footer aside form menu button dialog head".split())
_BODIES = frozenset(("article", "main"))
# Words in a class, id or role that mark page furniture.
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter "
    "notice notices pager pagination popup promo promotion related search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE = _HEADINGS | {"p"}
# Opening one of these ends an open one of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


def _names_furniture(tag: str, attributes: str, body: bool) -> bool:
    """Whether an element's attributes mark it as furniture.

    Inside an article (``body``) a name counts only as a whole, and never for headings and
    paragraphs, since authors name these by their subject.
    """
    if tag in ("html", "body", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True
        if name in ("class", "id", "role") and not (body and tag in _PROSE):
            for word in value.split():
                parts = [word] if body else re.split(r"[^a-z0-9]+", word)
                if parts[0] not in ("has", "no", "with", "without") and not _FURNITURE_NAMES.isdisjoint(parts):
                    return True
    return False


def _lines(page: str) -> list[tuple[str, int, bool]]:
    """``(text, length outside links, inside an article)`` per block; furniture has no text."""
    lines: list[tuple[str, int, bool]] = []
    texts: list[str] = []
    linked = 0
    # Open elements: tag, whether it is furniture, whether it is in an article or the main part, whether in a link.
    opened: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text or opened[-1][1]:
            lines.append((text, max(0, len(text) - linked), opened[-1][2]))
        texts.clear()
        linked = 0

    at = 0
    while True:
        match = _MARKUP.search(page, at)
        piece = page[at : match.start() if match else len(page)]
        _, furniture, _, link = opened[-1]
        if piece and not furniture:
            text = references.unescape(piece)
            texts.append(text)
            linked += len(text.strip()) if link else 0
        if not match:
            break
        at = match.end()
        closing, tag = match[1] or match[4], (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS:
            end_line()
        elif tag == "br":
            texts.append(" ")
        if closing:
            for k in range(len(opened) - 1, 0, -1):
                if opened[k][0] == tag:
                    del opened[k:]
                    break
            continue
        attributes = match[3] or match[6] or ""
        if tag in _NO_END:
            continue
        if tag in _RAW:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag in _BLOCKS and opened[-1][0] == "p":
            opened.pop()
        if opened[-1][0] in _ENDS.get(tag, ()):
            opened.pop()
        _, furniture, body, link = opened[-1]
        named = bool(attributes) and _names_furniture(tag, attributes, body)
        if tag in _BODIES and not named:
            # A wrapper named like furniture does not hide an article, a comment list does.
            furniture = any(o[1] and (o[0] in _FURNITURE or o[0] in _BODIES) for o in opened)
            body = True
        elif tag in _HEADINGS and body and opened[-1][0] == "header" and not named:
            furniture = False  # the title of an article stands in its header
        else:
            furniture = furniture or named or tag in _FURNITURE
        opened.append((tag, furniture, body, link or tag == "a"))
    end_line()
    return lines


def main_text(page: str | None, window: int = WINDOW_LINES) -> str:
    """The blocks of a page's main text, joined by line feeds; empty if there are none.

    If the page marks an article or main part, only its lines have a length and
    any sum above zero counts as text.  Otherwise text inside links has no length
    and a sum counts above a fifth of the median line or ``GROUND_CHARS``, whichever
    is less.  So one very long paragraph does not hide short ones.
    """
    lines = _lines(page or "")
    marked = any(text and inside for text, _, inside in lines)
    lengths = [(len(text) if inside else 0) if marked else free for text, free, inside in lines]
    sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    ground = 0 if marked else min(GROUND_CHARS, median([n for n in lengths if n] or [0]) / 5)
    high = [i for i, total in enumerate(sums) if total > ground]
    if not high:
        return ""
    surge, dive = high[0], high[-1] + window
    while not lengths[surge]:
        surge += 1
    return "\n".join(text for text, _, inside in lines[surge:dive] if text and (inside or not marked))


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page; a null page gives an empty text.

    An existing column named like ``text_col`` is replaced; all others stay.
    """

    @F.pandas_udf("string")
    def extract(rows: pd.Series) -> pd.Series:
        return rows.map(main_text)

    return pages.withColumn(text_col, extract(F.col(html_col)))
