"""The main text of web pages by the distribution of text over line blocks.

Markup is stripped so that each block element gives one line. Furniture that a page marks
(menus, forms, scripts and the like) turns into empty lines, and so do the ends of
containers. The lengths of a few neighbouring lines, links not counted, are summed in a
sliding window: the sums surge where running text begins and dive where it ends, and the
lines between are kept. Inside an article or main element, they widen to all of it."""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
#: Text surges where a window has as many characters, or the share of the page's fullest window.
SURGE, SHARE = 80, 0.25

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
FURNITURE = frozenset("nav header footer aside form menu dialog button head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of text; the end of any other one that holds blocks parts the text.
TEXT = HEADINGS | frozenset("p li dt dd tr td th tbody thead tfoot pre blockquote figcaption caption summary address ul ol dl table figure center".split())
#: Start tags that end an open element, with what they end and what they look through for it.
ENDS_P = frozenset(
    "address article aside blockquote center details dialog dir div dl dd dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
THROUGH = INLINE | {"p", "div", "address"}
IMPLIED = {
    "li": ({"li"}, THROUGH), "dt": ({"dt", "dd"}, THROUGH), "dd": ({"dt", "dd"}, THROUGH), "option": ({"option"}, INLINE),
    "td": ({"td", "th"}, THROUGH), "th": ({"td", "th"}, THROUGH), "tr": ({"tr"}, THROUGH | {"td", "th"}),
}
CELLS = frozenset("td th caption".split())
TABLE = CELLS | {"table", "tbody", "thead", "tfoot", "tr"}

NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORD = (
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|banner|promo|menu|nav(?:bar|igation)?|breadcrumbs?|sidebar|side-bar"
    r"|footer|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|recommended|comments?|respond|replies|disqus)"
)
ASIDE = frozenset("related recommended sidebar respond replies disqus sponsored promo".split())
BESIDE = r"(?:bar|box|list|links|buttons?|posts|widget|site|top|bottom|main|left|right|[0-9]+)"
#: A whole name made of such words: "share-bar" is furniture, "no-sidebar" and "has-comments" aren't.
MARKED = re.compile(rf"(?:{BESIDE}[-_]+)*{WORD}(?:[-_]+(?:{WORD}|{BESIDE}))*", re.IGNORECASE)


#: Words beside "comment" in the name of an element that isn't one.
STATES = frozenset("has no with without open closed enabled disabled".split())


def marked(attributes: str) -> tuple[bool, bool]:
    """Whether a name among the attributes marks furniture, and whether it marks something
    that has articles of its own, such as reader comments and related pages."""
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).split()]
    parts = [set(re.split("[-_]", name.lower())) for name in names]
    comments = any(p & {"comment", "comments"} and not p & STATES for p in parts)
    beside = any(MARKED.fullmatch(name) and p & ASIDE for name, p in zip(names, parts, strict=True))
    return comments or any(map(MARKED.fullmatch, names)), comments or beside


def _open(stack: list[str], wanted: set[str], through: frozenset[str]) -> int | None:
    """The place of the innermost open element of ``wanted`` with only ``through`` inside it."""
    for place in range(len(stack) - 1, -1, -1):
        if stack[place] in wanted:
            return place
        if stack[place] not in through:
            return None
    return None


FORM_END = re.compile("</form", re.IGNORECASE)


def lines(page: str) -> list[tuple[str, int, int]]:
    """Text, length without links and the number of the article or main element around it (0:
    none), for each block in page order. Empty ones stand for furniture and the ends of containers."""
    out, current, plain, at = [], [], [], 0
    stack, skipped, article, link = [], None, None, False
    names, firm, articles = Counter(), False, 0
    form_ends = [m.start() for m in FORM_END.finditer(page)]
    blocks, since = [], SURGE

    def add(text: str) -> None:
        current.append(text)
        if not link:
            plain.append(text)

    def close() -> None:
        nonlocal since
        if text := " ".join(html.unescape("".join(current)).split()):
            heading = bool(stack) and stack[-1] in HEADINGS
            length = len(text) if heading or len(plain) == len(current) else len(" ".join(html.unescape("".join(plain)).split()))
            out.append((text, length, articles if article is not None else 0))
            since = 0 if heading else since + length
            if blocks:
                blocks[-1] += 1
        current.clear()
        plain.clear()

    def leave(place: int) -> None:
        """Ends the element at a place of the stack and all inside it."""
        nonlocal skipped, article, link
        if skipped is None:
            close()
            link = False
        for name, held in zip(reversed(stack[place:]), reversed(blocks[place:]), strict=True):
            if skipped is None and held and name not in TEXT and since >= SURGE:
                out.extend([("", 0, 0)] * (WINDOW - 1))
        held = sum(blocks[place:])
        names.subtract(stack[place:])
        del stack[place:], blocks[place:]
        if blocks:
            blocks[-1] += held
        if skipped is not None and place <= skipped:
            skipped = None
        if article is not None and place <= article:
            article = None
            out.extend([("", 0, 0)] * WINDOW)

    for tag in MARKUP.finditer(page):
        if skipped is None:
            add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if tag[2]:
            place = len(stack) - 1
            if not names[name]:
                place = None
            elif stack[-1] != name:
                place = _open(stack, {name}, INLINE if name in INLINE else frozenset(stack) - (frozenset() if name in TABLE else CELLS))
            if place is not None:
                leave(place)
            elif skipped is None and name not in INLINE:
                close()
            link = link and name != "a"
            continue
        if name in ENDS_P and (place := _open(stack, {"p"}, INLINE)) is not None:
            leave(place)
        if name in IMPLIED and (place := _open(stack, *IMPLIED[name])) is not None:
            leave(place)
        furniture, aside = marked(tag[4]) if "=" in tag[4] else (False, False)
        if name == "main" or (name == "article" and not aside and not (skipped is not None and firm)):
            if article is None:
                if skipped is None:
                    close()
                out.extend([("", 0, 0)] * WINDOW)
                article, articles = len(stack), articles + 1
            skipped = None
        empty = name in VOID or (tag[4].endswith("/") and tag[4][-2:-1] in "\"' \t\r\n")
        if skipped is None:
            if name == "br":
                add(" ")
            elif name not in INLINE:
                close()
            if name == "form":  # one that holds most of the page is no search box
                end = bisect(form_ends, tag.end())
                furniture |= 2 * ((form_ends[end] if end < len(form_ends) else len(page)) - tag.end()) < len(page)
            elif name in FURNITURE:
                furniture |= name != "header" or article is None
            if furniture and not empty and name not in ("html", "body", "main") and (name != "article" or aside):
                close()
                out.append(("", 0, 0))
                skipped, firm = len(stack), aside or name in ("aside", "nav", "footer")
            link = link or name == "a"
        if not empty and (name not in INLINE or skipped is not None):
            stack.append(name)
            names[name] += 1
            blocks.append(0)
    if skipped is None:
        add(page[at:])
    close()
    return out


def extract(page: str) -> str:
    """The main text of a page, blocks joined by a line feed; empty if it has none."""
    rows = lines(page)
    if not any(text for text, *_ in rows):
        return ""
    sums = np.convolve([length for _, length, _ in rows], np.ones(WINDOW, int))
    bar = max(1, min(SURGE, SHARE * sums.max()))
    # A surge inside an article or main element widens to all of it, so that its short blocks stay.
    around = {rows[min(max(i + shift, 0), len(rows) - 1)][2] for i in np.flatnonzero(sums >= bar) for shift in range(1 - WINDOW, 1)} - {0}
    kept, start = [], 0
    for end in [*(i for i, (text, *_) in enumerate(rows) if not text), len(rows)]:
        own = rows[start:end]
        surges = end > start and any(length for _, length, _ in own) and sums[start : end + WINDOW - 1].max() >= bar
        # A window full of nothing but links is a dive inside the stretch.
        dives = [i for i in range(start, end - WINDOW + 1) if not sums[i + WINDOW - 1]]
        links = {i + j for i in dives for j in range(WINDOW)}
        kept += [text for i, (text, _, held) in enumerate(own, start) if held in around or (not held and surges and i not in links)]
        start = end + 1
    return "\n".join(kept)


def main_text(page: Column | str) -> Column:
    """The main text of an HTML column; null pages have an empty one."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p or "") for p in pages.to_pylist()], pa.string())

    return of(page)
