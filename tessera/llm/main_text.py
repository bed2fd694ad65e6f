"""The article of a web page, by the distribution of text over its lines.

Markup is stripped so that every block of the page becomes a line and every
piece of furniture (menu, footer, advert, comments ...) an empty one. Over
windows of a few lines the amount of running text, which links are not part
of, then surges where the article begins and dives where it ends; what lies
between is kept.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import text_blocks

#: Comments, declarations and tags (quoted attributes may hold ">").
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
#: Elements whose content is not text of the page; one that is never closed has no content, but for the first two.
UNREAD = {
    name: re.compile(rf"</{name}\s*>", re.IGNORECASE)
    for name in "script style noscript template title svg math iframe object canvas textarea select button".split()
}
#: Elements that never hold article text.
FURNITURE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
#: Words in class, id or role that mark furniture.
FURNITURE_NAMES = re.compile(
    r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"[^"]*?|'[^']*?|)(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promos?|banner|cookies?|consent|gdpr|notices?|alert"""
    r"""|popup|modal|overlay|sidebar|side-?bar|side|navigation|nav|navbar|menu|breadcrumbs?|pagination|pager|footer|header|masthead|complementary|contentinfo|search|comments?|comment-?list|disqus|replies"""
    r"""|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|toolbar|widget)(?![a-z])""",
    re.IGNORECASE,
)
#: Words that a furniture name may hold besides; any other, as in has-sidebar or entry-header, makes it a name of something else.
PLAIN_NAMES = set(
    "a above area bar below block body bottom box btn button buttons center col column container content desktop fixed float global group holder icon "
    "icons inner item items left link links list main message mobile outer page panel placeholder posts primary right row secondary section site slot "
    "sticky sub the this top unit web wrap wrapper".split()
)
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that end a line and begin a new one; the text of all others runs on.
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody tfoot thead tr ul".split()
) | FURNITURE
#: Elements whose end tag may be left out: they end where a sibling or, for a paragraph, any block begins.
OPEN_ENDED = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements that are never closed.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Inline elements that separate words.
SPACED = {"br", "td", "th", "img"}
WINDOW = 3


@lru_cache(maxsize=10_000)
def named_furniture(attributes: str) -> bool:
    """Whether a class, id, role or label is the name of furniture as a whole."""
    if not FURNITURE_NAMES.search(attributes):
        return False
    for m in NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").lower().split():
            words = set(re.findall("[a-z]+", name)) - PLAIN_NAMES
            if words and all(FURNITURE_NAMES.fullmatch(f"id={word}") for word in words):
                return True
    return False


class Tag(NamedTuple):
    """A tag and the text before it."""

    text: str
    name: str
    closing: bool
    attributes: str


def page_tags(html: str) -> list[Tag]:
    """The tags of a page in order; the last one only carries the text after all others."""
    tags, at, text_from = [], 0, 0
    # Nothing after the last ">" is a tag, so a search never runs to the end in vain.
    last, unclosed, before = html.rfind(">") + 1, set(), []
    while m := MARKUP.search(html, at, last):
        before.append(html[text_from : m.start()])
        at = text_from = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        closing, attributes = bool(m[1] or m[4]), m[3] or m[6] or ""
        tags.append(Tag("".join(before), name, closing, attributes))
        before = []
        if name in UNREAD and not closing and name not in unclosed and not (name in ("svg", "math") and attributes.endswith("/")):
            end = UNREAD[name].search(html, at)
            if end:
                at = text_from = end.end()
            elif name in ("script", "style"):
                return [*tags, Tag("", "", True, "")]
            else:
                unclosed.add(name)
    rest = re.sub(r"<[/!?a-zA-Z].*", "", html[text_from:], flags=re.DOTALL)
    return [*tags, Tag("".join(before) + rest, "", True, "")]


def element_ends(tags: list[Tag]) -> dict[int, int]:
    """Where each element ends: at its end tag, where one that may lack it must end, or with the element around it.

    An element that only the page itself ends is left out.
    """
    ends: dict[int, int] = {}
    stack: list[int] = []
    is_open: Counter[str] = Counter()

    def end_last(at: int) -> None:
        first = stack.pop()
        is_open[tags[first].name] -= 1
        ends[first] = at

    for i, tag in enumerate(tags):
        if tag.closing:
            if is_open[tag.name] and tag.name not in ("body", "html"):
                while tags[stack[-1]].name != tag.name:
                    end_last(i)
                end_last(i)
        elif tag.name not in VOID and tag.name not in UNREAD:
            last = tags[stack[-1]].name if stack else ""
            if last in OPEN_ENDED and (last == tag.name or (last == "p" and tag.name in BLOCKS)):
                end_last(i)
            stack.append(i)
            is_open[tag.name] += 1
    return ends


def page_lines(html: str) -> list[tuple[str, int]]:
    """The text of each block in page order and how much of it counts as running text.

    Furniture outside articles gives an empty line. If the page has an article
    or main element outside furniture, only the text in such elements is given,
    and all of it counts; else text in links doesn't. An element that holds the
    main element, or a form that holds an article, is no furniture.
    """
    tags = page_tags(html)
    ends = element_ends(tags)
    mains = [i for i, t in enumerate(tags) if t.name == "main" and not t.closing]
    articles = [i for i, t in enumerate(tags) if t.name == "article" and not t.closing]

    def holds(places: list[int], first: int) -> bool:
        at = bisect_right(places, first)
        return at < len(places) and places[at] < ends[first]

    def furniture(i: int) -> bool:
        name = tags[i].name
        if i not in ends or name in ("html", "body") or not ((name in FURNITURE and not (name == "header" and inside)) or named_furniture(tags[i].attributes)):
            return False
        return not (holds(mains, i) or (name == "form" and holds(articles, i)))

    lines: list[tuple[str, int, bool]] = []
    line: list[str] = []
    plain, inside, links, i = 0, 0, 0, 0

    def end_line() -> None:
        nonlocal plain
        text = " ".join(unescape("".join(line)).split())
        if text:
            lines.append((text, len(text) if inside else plain, inside > 0))
        line.clear()
        plain = 0

    while i < len(tags):
        text, name, closing, _ = tags[i]
        line.append(text)
        if not links:
            plain += len(text.strip())
        if name in BLOCKS or not name:
            end_line()
        elif name in SPACED:
            line.append(" ")
        if name == "a":
            links = 0 if closing else 1
        if name in ("article", "main"):
            if not inside or (closing and inside == 1):
                lines += [("", 0, True)] * WINDOW
            inside = max(0, inside - 1) if closing else inside + 1
        elif not closing and name not in VOID and name not in UNREAD and furniture(i):
            if not inside:
                end_line()
                lines.append(("", 0, False))
            i, links = ends[i], 0
            # An element that another tag ended leaves that tag to be read.
            if not (tags[i].closing and tags[i].name == name):
                tags[i] = tags[i]._replace(text="")
                continue
        i += 1
    focused = any(within and text for text, _, within in lines)
    return [(text, size) for text, size, within in lines if within or not focused]


def between_surge_and_dive(lines: list[tuple[str, int]], window: int = WINDOW) -> list[str]:
    """The lines from where running text surges to where it dives, of the stretch that has most of it.

    A stretch ends where a whole window of lines has no running text. Lines
    without any, such as the entries of a menu, also part the stretch itself:
    of its parts, those at either end with less than a tenth of the longest go.
    """
    size = [n for _, n in lines] + [0] * window
    best, held, begin = (0, 0, 0), 0, None
    for i in range(len(lines) + 1):
        block = sum(size[i : i + window])
        if begin is None and size[i]:
            begin, held = i, 0
        if begin is not None:
            held += size[i]
            if not block:
                best = max(best, (held, -begin, -i))
                begin = None
    first, last = -best[1], -best[2]
    parts: list[list[int]] = []
    for i in range(first, last):
        if size[i]:
            if i == first or not size[i - 1] and lines[i - 1][0]:
                parts.append([i, i, 0])
            parts[-1][1], parts[-1][2] = i + 1, parts[-1][2] + size[i]
    longest = max((part[2] for part in parts), default=0)
    kept = [p for p in parts if p[2] * 10 >= longest]
    return [text for text, _ in lines[kept[0][0] : kept[-1][1]] if text] if kept else []


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of each page as text, one line per block.

    Returns one row per input row: page_id, url, text (empty if the html is
    null, empty or has no article). Character references are decoded and
    white space inside a block is one space. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in text_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [keys.field(0), keys.field(1), pa.array(["\n".join(between_surge_and_dive(page_lines(t))) for t in texts], pa.string())],
                ["page_id", "url", "text"],
            )

    key = F.struct(F.col("page_id").cast("long"), F.col("url").cast("string"))
    return pages.select(key, F.col("html").cast("string")).mapInArrow(run, "page_id long, url string, text string")
