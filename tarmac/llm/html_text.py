"""Main text of web pages by the distribution of text over lines.

Markup is stripped to one line for each block of the page. Lines of elements
that never hold the article (menus, forms, adverts, reader comments, ...) are
left out. Text lengths are summed over a sliding window of lines: a stretch of
the article begins where the sum surges, or at the headings before, and ends
where it dives back to nothing. Stretches of one container belong together.

Names of elements are only evidence. A form, or an element named after a search
box, a menu or the like, is left out unless its own lines surge as an article's do.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.shared import extended, ship

ship(__name__)

RAW = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|title|iframe|svg)\b.*?(?:</\1\s*>|$)", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^<>"'])*)>|<[!?/][^>]*>""")
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
NESTED = frozenset("article aside body details dialog div dl figure footer form header main menu nav ol section table ul".split())
BESIDE = frozenset("nav footer aside menu dialog button select head".split())

# Words in class, id and role that mark what stands beside an article.
BESIDE_NAMES = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|banner|complementary|consent|contentinfo|cookies?|footer|masthead|modal|newsletter|"
    r"notices?|popup|sidebar|subscribe)(?:$|[_-])", re.I)
# What is named so may hold articles, but never the page's own.
OTHERS_NAMES = re.compile(
    r"(?:^|[_-])(?:comments?|disqus|promo\w*|replies|sponsor\w*|related(?:[_-](?:articles?|content|items?|links?|news|posts?|stories))?$)"
    r"(?:$|[_-])", re.I)
# Controls and lists of links. Prose in an element of such a name shows that the name means something else.
LINKS_NAMES = re.compile(r"(?:^|[_-])(?:breadcrumbs?|menu|nav\w*|related|search|share|sharing|social|toolbar|widget)(?:$|[_-])", re.I)
# A layout that has or lacks such a part, as in has-sidebar, is not the part itself.
LAYOUT = re.compile(r"(?:^|[_-])(?:has|no|with|without|layout)[_-]", re.I)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Main text may stand here; if the lines read like an article; only in an article element; never.
CLEAR, DOUBTED, WRAPPED, APART = range(4)


def _beside(name: str, attributes: str, in_article: bool) -> int:
    if name in BESIDE:
        return APART
    if name in ("body", "html", "article", "main"):
        return CLEAR
    words = [w for v in NAMED.findall(attributes) for w in v.strip("\"'").split() if not LAYOUT.search(w)] if "=" in attributes else []
    if any(map(OTHERS_NAMES.search, words)):
        return APART
    if name == "header" and not in_article or any(map(BESIDE_NAMES.search, words)):
        return WRAPPED
    return DOUBTED if name == "form" or any(map(LINKS_NAMES.search, words)) else CLEAR


class Line(NamedTuple):
    """A block of text.

    `inside` is 2 in an article element, 1 in one that stands inside an element
    beside the article, such as a wrapper named after its sidebar, and 0
    elsewhere. `within` numbers the elements around the block, outermost first;
    `doubted` those of them whose name or kind speaks against main text.
    """

    text: str
    unlinked: int  # characters outside links
    inside: int
    heading: bool
    within: tuple[int, ...]
    doubted: tuple[int, ...]


def lines(html: str) -> tuple[list[Line], set[int]]:
    """Each block that may be main text, and which elements are forms; blocks beside the article are left out."""
    html = RAW.sub(" ", html)
    out: list[Line] = []
    open_: list[tuple[str, int, int, int, bool]] = []  # element, beside the article, in the article, where it starts, doubted itself
    pieces: list[str] = []
    forms: set[int] = set()
    linked, in_link, at, heading = 0, False, 0, False

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            beside, inside = (open_[-1][1], open_[-1][2]) if open_ else (CLEAR, 0)
            if beside < WRAPPED:
                within = tuple(o[3] for o in open_ if o[0] != "body")
                doubted = tuple(o[3] for o in open_ if o[4])
                out.append(Line(text, max(0, len(text) - linked), inside, heading, within, doubted))
        pieces.clear()
        linked = 0

    for tag in TAG.finditer(html):
        piece = html[at:tag.start()]
        at = tag.end()
        pieces.append(piece)
        linked += len(piece) * in_link
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = not tag[1]
        if not name or name in INLINE and not (open_ and not tag[1] and "=" in tag[3] and _beside(name, tag[3], True)):
            continue
        close()
        heading = name in HEADINGS and not tag[1]
        if name in NESTED:
            if tag[1]:
                for k in range(len(open_) - 1, -1, -1):
                    if open_[k][0] == name:
                        del open_[k:]
                        break
            elif not tag[3].endswith("/"):
                beside, inside = (open_[-1][1], open_[-1][2]) if open_ else (CLEAR, 0)
                if name in ("article", "main"):
                    if beside == WRAPPED:
                        beside, inside = CLEAR, 2 if name == "main" else 1
                    inside = inside or 2
                own = _beside(name, tag[3], inside > 0)
                if name == "form":
                    forms.add(tag.start())
                open_.append((name, max(beside, own), inside, tag.start(), own == DOUBTED))
    pieces.append(html[at:])
    close()
    return out, forms


def _stretches(weights: list[int], window: int, surge: int) -> Iterator[tuple[int, int]]:
    """Line ranges from each surge of the windowed sums to the dive that follows."""
    sums, i = [sum(weights[i:i + window]) for i in range(len(weights))], 0
    while i < len(sums):
        if sums[i] >= surge:
            start = next(k for k in range(i, len(weights)) if weights[k])
            while i < len(sums) and sums[i]:
                i += 1
            yield start, i
        i += 1


def _without_controls(found: list[Line], forms: set[int], window: int, surge: int) -> list[Line]:
    """`found` without the doubted elements that do not read like an article.

    Those that do have most of their text in surges of unlinked lines. A form
    must also hold most of the page, as a sentence beside a field is no article.
    """
    held: dict[int, list[Line]] = {}
    for line in found:
        for element in line.doubted:
            held.setdefault(element, []).append(line)
    page, out = sum(line.unlinked for line in found), set()
    for element, own in held.items():
        weights = [_weight(line) for line in own]
        prose = sum(sum(weights[slice(*s)]) for s in _stretches(weights, window, surge))
        most = 2 * prose > page
        if prose < (0.5 if most else 0.75) * sum(len(line.text) for line in own) or element in forms and not most:
            out.add(element)
    return [line for line in found if out.isdisjoint(line.doubted)]


def _weight(line: Line) -> int:
    """Characters outside links; lines that are mostly links weigh nothing."""
    return line.unlinked if 2 * line.unlinked >= len(line.text) else 0


def _container(found: list[Line], weights: list[int], stretch: tuple[int, int], held: Counter[int]) -> tuple[int, ...]:
    """The innermost element with several lines that holds most of a stretch; empty for the page itself."""
    own: Counter[tuple[int, ...]] = Counter()
    for i in range(*stretch):
        own[found[i].within] += weights[i]
    parts: Counter[tuple[int, ...]] = Counter()
    for within, weight in own.items():
        for k in range(1, len(within) + 1):
            if held[within[k - 1]] > 1:
                parts[within[:k]] += weight
    return max((p for p, weight in parts.items() if 2 * weight > own.total()), key=len, default=())


def _article(found: list[Line], weights: list[int], window: int, surge: int) -> list[int]:
    """Lines of the longest stretch and of all others in its container, with the headings that lead to them."""
    most = max((sum(weights[i:i + window]) for i in range(len(weights))), default=0)
    if not most:
        return []
    stretches = list(_stretches(weights, window, min(surge, most)))  # a page may be shorter than a surge
    held = Counter(element for line in found for element in line.within)
    containers = [_container(found, weights, s, held) for s in stretches]
    best = containers[max(range(len(stretches)), key=lambda k: sum(weights[slice(*stretches[k])]))]
    kept, before = [], 0
    for (start, end), container in zip(stretches, containers, strict=True):
        if container == best or best and container[:len(best)] == best:
            first = start
            for i in range(start - 1, before - 1, -1):
                if not any(weights[i:i + window]):
                    break
                if found[i].heading:
                    first = i
            kept += range(first, end)
        before = end
    return kept


def main_text(html: str, window: int, surge: int) -> str:
    """Text of the article elements if the page has some, else of the longest stretch and what belongs to it.

    Articles inside elements beside the main text count if no other article
    does and they hold more than that.
    """
    found = _without_controls(*lines(html), window, surge)
    # an article is main text however short it is, and may be interrupted
    kept = [i for i, line in enumerate(found) if line.inside == 2]
    if not kept:
        wrapped = [i for i, line in enumerate(found) if line.inside]
        free = [line for line in found if not line.inside]
        weights = [_weight(line) for line in free]
        chosen = _article(free, weights, window, surge)
        if sum(found[i].unlinked for i in wrapped) <= sum(weights[i] for i in chosen):
            return " ".join(free[i].text for i in chosen)
        kept = wrapped
    return " ".join(found[i].text for i in kept)


def _extract(html_at: int, window: int, surge: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h or "", window, surge) for h in batch.column(html_at).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "main_text"])


def extract_main_text(pages: DataFrame, html_col: str = "html", window: int = 3, surge: int = 80) -> DataFrame:
    """`pages` with `main_text`: the article's blocks in page order, joined by one space.

    A stretch of text counts from `surge` characters in `window` lines, or from
    the most that a shorter page has; an article element counts at any length.
    A null or empty page has an empty text. A column called main_text is replaced.
    """
    pages = pages.drop("main_text")
    return pages.mapInArrow(partial(_extract, pages.columns.index(html_col), window, surge), extended(pages, "main_text string"))
