"""Main text of web pages by scoring the page's tree.

Every paragraph gives points for its length and commas to the elements around
it, fewer the further out they are. An element's points are discounted by the
share of its text that stands in links. The best element and the siblings that
come near it hold the article, with the headings, lists, quotes and tables
beside them. Navigation, comments and the like are left out first, unless they
turn out to be wrapped around the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firedamp.session import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^<>])*+)>|<[!?/][^>]*>""", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var".split())
#: Elements that never hold the article's own text.
OUTSIDE = frozenset("nav header footer aside form button menu dialog".split())
#: The same said by an element's class, id or role.
UNWANTED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|menu|nav\w*|breadcrumbs?"
    r"|sidebar|related|recommend\w*|share|sharing|social|comments?|disqus|replies|footer|header|masthead|login|search)(?:$|[\s_-])", re.IGNORECASE)
#: Sections for readers' comments, which can be longer than the article.
THREAD = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies)(?:$|[\s_-])", re.IGNORECASE)
#: Blocks whose points go to the element around them.
LINES = frozenset("p li h1 h2 h3 h4 h5 h6".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Parts of an article that are wanted however short they are.
PARTS = frozenset("h1 h2 h3 h4 h5 h6 hgroup ul ol dl blockquote table pre figure section".split())
#: Opening one of these closes an open element of the same set, up to the list or table around it.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FENCE = frozenset("ul ol dl table article section div body blockquote td th main".split())


@dataclass
class Element:
    name: str
    parent: Element | None
    unwanted: bool = False
    thread: bool = False
    parts: list = field(default_factory=list)
    points: float = 0.0
    size: int = 0
    linked: int = 0
    prose: int = 0
    chosen: bool = False


def parse(page: str) -> list[Element]:
    """Elements of a page, outer ones first; scripts, styles and comments are left out, missing end tags are supplied."""
    at = Element("html", None)
    elements, open_ = [at], Counter({"html": 1})

    def leave(to: Element) -> Element:
        """Close all open elements up to this one, too."""
        inner = at
        while inner is not to.parent:
            open_[inner.name] -= 1
            inner = inner.parent
        return to.parent

    end = 0
    for found in TOKEN.finditer(page):
        if found.start() > end:
            at.parts.append(page[end : found.start()])
        end = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if found[2]:
            if open_[name]:
                to = at
                while to.name != name:
                    to = to.parent
                if to.parent is not None and not (name in INLINE and _crosses(at, to)):
                    at = leave(to)
            continue
        if name in VOID:
            at.parts.append(" ")
            continue
        if name not in INLINE:
            ended = CLOSES.get(name, {"p"})
            to = _nearest(at, ended) if any(open_[x] for x in ended) else None
            at = leave(to) if to is not None else at
        names = " ".join("".join(m) for m in NAMES.findall(found[4])) if found[4] else ""
        child = Element(name, at, name in OUTSIDE or bool(names and name not in ("html", "body", "article", "main") and UNWANTED.search(names)),
                        bool(THREAD.search(names)))
        elements.append(child)
        at.parts.append(child)
        if not found[4].endswith("/"):
            at = child
            open_[name] += 1
    if end < len(page):
        at.parts.append(page[end:])
    _want_wrappers(elements)
    _want_titles(elements)
    return elements


def _want_wrappers(elements: list[Element]) -> None:
    """Clear the mark of unwanted elements that hold the article.

    These are the elements around ``main``, around the longest ``article`` if it
    has a quarter of the page's prose, or around most of the prose. Comments are
    wanted only if there is no other prose. ``elements`` lists outer elements first.
    """
    idle: set[int] = set()
    for e in elements:
        if id(e.parent) in idle or e.name == "a" or (e.name in OUTSIDE and e.name != "form"):
            idle.add(id(e))
        else:
            e.prose = sum(len("".join(part.split())) for part in e.parts if isinstance(part, str))
    for e in reversed(elements):
        if e.parent is not None:
            e.parent.prose += e.prose
    total = elements[0].prose
    longest = max((e for e in elements if e.name == "article"), key=lambda e: e.prose, default=None)
    hearts = [e for e in elements if e.name == "main"] + ([longest] if longest is not None and 4 * longest.prose >= total else [])
    around: set[int] = set()
    for e in hearts:
        while e is not None and e.prose and id(e) not in around:
            around.add(id(e))
            e = e.parent
    for e in elements:
        if e.unwanted and e.prose and (e.prose == total if e.thread else id(e) in around or 2 * e.prose > total):
            e.unwanted = False


def _want_titles(elements: list[Element]) -> None:
    """Clear the mark of an article's own header that holds a heading, and of that heading."""
    within: set[int] = set()
    for e in elements:
        if id(e.parent) in within and e.unwanted and e.name == "header" and any(isinstance(x, Element) and x.name in HEADINGS for x in e.parts):
            e.unwanted = False
            for x in e.parts:
                if isinstance(x, Element) and x.name in HEADINGS:
                    x.unwanted = False
        if not e.unwanted and (e.name in ("article", "main") or id(e.parent) in within):
            within.add(id(e))


def _crosses(at: Element, to: Element) -> bool:
    """Whether closing an inline element would close a block inside it too."""
    while at is not to:
        if at.name not in INLINE:
            return True
        at = at.parent
    return False


def _nearest(at: Element, names: set[str]) -> Element | None:
    """The nearest open element of these names, if no fence stands between."""
    while at is not None and at.name not in names:
        if at.name in FENCE:
            return None
        at = at.parent
    return at if at is not None and at.parent is not None else None


def blocks(top: Element) -> list[tuple[Element, str, int]]:
    """Texts of the wanted blocks in page order, each with its element and how much of it is in links."""
    out: list[tuple[Element, str, int]] = []
    run: list[str] = []
    linked = 0

    def flush(owner: Element) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            out.append((owner, text, min(linked, len(text))))
        run.clear()
        linked = 0

    # An explicit stack: pages can nest deeper than Python's own.
    stack = [(top, iter(top.parts), top, False)]
    while stack:
        element, parts, owner, link = stack[-1]
        part = next(parts, None)
        if part is None:
            stack.pop()
            if element is owner:
                flush(owner)
        elif isinstance(part, str):
            run.append(part)
            linked += len(part) if link else 0
        elif not part.unwanted:
            inline = part.name in INLINE
            if not inline:
                flush(owner)
            stack.append((part, iter(part.parts), owner if inline else part, link or part.name == "a"))
        elif part.name not in INLINE:
            flush(owner)
    return out


def main_text(page: str | None) -> str:
    """The article of one page: its blocks joined by one space; empty for null and empty pages."""
    if not page:
        return ""
    elements = parse(page)
    found = blocks(elements[0])
    for owner, text, linked in found:
        owner.size += len(text)
        owner.linked += linked
        scored = owner.parent if owner.name in LINES else owner
        scored.points += min(len(text) / 25, 1) + text.count(",") + min(len(text) / 100, 3)
    for e in reversed(elements):
        if e.parent is not None:
            e.parent.points += e.points / 2
            e.parent.size += e.size
            e.parent.linked += e.linked
    if not found:
        return ""

    def worth(e: Element) -> float:
        return e.points * (1 - e.linked / e.size)

    best = max((e for e in elements if e.points), key=worth)
    # An article that is split into sections is wanted as a whole.
    outer = best
    while outer is not None and outer.name not in ("article", "main"):
        outer = outer.parent
    best = outer or best
    chosen = {id(best)}
    if best.parent is not None and outer is None:
        chosen |= {id(e) for e in best.parent.parts if isinstance(e, Element) and e.name == "p"}
        # The title and other parts can also stand beside an element around the best one.
        inner, around = best, best.parent
        while around is not None:
            beside = [e for e in around.parts if isinstance(e, Element) and e is not inner and e.size]
            chosen |= {id(e) for e in beside if (e.name in PARTS and 2 * e.linked < e.size) or worth(e) >= max(3, 0.2 * worth(best))}
            inner, around = around, around.parent

    for e in elements:
        e.chosen = id(e) in chosen or (e.parent is not None and e.parent.chosen)
    return " ".join(text for owner, text, _ in found if owner.chosen)


def extract_pages(pages: DataFrame, page: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to each row. Null, empty and text-free pages give an empty text."""

    @F.pandas_udf("string")
    def extract(column: pd.Series) -> pd.Series:
        return column.map(main_text, na_action=None)

    return pages.withColumn("text", extract(page)).withColumn("n_chars", F.length("text").cast("long"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
