"""HTML extraction: the main text of a page by minimum-cut labelling.

A page becomes a row of text blocks.  A small linear classifier (how long the block
is, how much of its section is links, where it stands) gives each block a cost for
being called content and one for being called boilerplate; these are the capacities
to the two terminals of a graph.  Neighbouring blocks and blocks of one section are
joined by smoothness edges.  The maximum flow splits the graph where the summed
cost is least, so an unclear block goes with what surrounds it.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import text_function
from marquee.shipping import by_value

#: Elements whose content is never text of the page.  What the first ones hold is not
#: markup, so it goes on to their end tag or the end of the page.
_RAW = "script|style|title|textarea"
_SKIPPED = frozenset(["template", "noscript", "svg", "iframe", "object", "select", "button"])
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})(?=[\s/>])(?!\s*/>).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S | re.I)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split())
_EMPTY = frozenset(["hr"])
_INLINE = frozenset(["span", "ins", "a", "b", "i", "em", "strong", "small", "font", "label"])
#: Parts of a section that make no section of their own.
_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th".split())
#: What an element's name or its class, id and role say about its content.
_MAIN = frozenset(["article", "main"])
_WHOLE = frozenset(["html", "body"])
_ASIDE = frozenset(["nav", "menu", "footer", "aside", "form", "dialog", "header"])
#: They count as whole names only: "has-sidebar" tells of a page with a sidebar.
_WORD = (r"(?:ads?|adsby\w+|disqus|advert\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|header|"
         r"masthead|menu|nav(?:bar|igation)?|newsletter|notices?|popup|promo\w*|related|replies|"
         r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)")
_ASIDE_NAME = re.compile(
    rf"(?:(?:site|main|top|user|reader)[-_])?{_WORD}(?:[-_]{_WORD})*"
    r"(?:[-_](?:area|articles|bar|box|buttons?|container|form|holder|icons?|links?|list|posts|"
    r"section|slot|thread|unit|wrap|wrapper))?"
    r"(?:[-_]?\d+)?", re.I)
_HEADER_NAME = re.compile(r"(?:(?:site|main|top)[-_])?(?:header|masthead)(?:[-_]?\d+)?", re.I)
_TITLE_NAME = re.compile(r"(?:article|entry|post|story)[-_]header", re.I)
_REPLY_NAME = re.compile(r"(?:(?:user|reader)[-_])?(?:comments?|replies|disqus)(?:[-_].*)?", re.I)
_OTHER_NAME = re.compile(r"(?:sidebar|related)(?:[-_].*)?", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
#: Weights of the classifier, and of the edges between neighbours and siblings.  An
#: article only speaks for its blocks; named boilerplate is nearly certain, so over LONG
#: characters length tells no more.
INSIDE, ASIDE, LINKS, LENGTH, BIAS = 2.0, -6.0, 4.0, 0.5, -0.5
NEAR, SIBLING = 0.3, 0.8
LONG = 500
REPLIES, OTHERS = -2, -3


def element_names(attributes: str) -> list[str]:
    """The single names in an element's class, id and role."""
    return [name for a in _ATTRIBUTE.finditer(attributes) if a[1].lower() in ("class", "id", "role")
            for name in (a[2] or a[3] or a[4] or "").split()]


def element_place(element: str, attributes: str, around: int) -> int:
    """Place of an element's content, given the place ``around`` it.

    1 is content, -1 is not, 0 is unknown.  REPLIES is not content either, nor are
    the articles in it that are named comments.  Articles in OTHERS are other stories.
    """
    if element in _WHOLE:
        return around
    names = element_names(attributes) if attributes else []
    if around == OTHERS:
        return OTHERS
    if element in _MAIN:
        return REPLIES if around == REPLIES and any(map(_REPLY_NAME.fullmatch, names)) else 1
    aside = [n for n in names if _ASIDE_NAME.fullmatch(n)]
    if any(map(_REPLY_NAME.fullmatch, aside)):
        return REPLIES
    if element == "aside" or any(map(_OTHER_NAME.fullmatch, aside)):
        return OTHERS
    # An article's own header has its title.
    if around == 1:
        aside = [n for n in aside if not _HEADER_NAME.fullmatch(n)]
    own = element == "header" and (around == 1 or any(map(_TITLE_NAME.fullmatch, names)))
    if aside or element in _ASIDE and not own:
        return min(around, -1)
    return around


def skipped_parts(tokens: list[re.Match]) -> dict[int, int]:
    """Where each skipped element ends, by its start.  One that closes itself or is
    never closed has no content, and is left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in _SKIPPED}
    for m in tokens:
        if m[3] and (starts := opened.get(m[3].lower())) is not None:
            if not m[2]:
                if not m[4].endswith("/"):
                    starts.append(m.start())
            elif starts:
                ends[starts.pop()] = m.end()
    return ends


def page_blocks(page: str) -> list[tuple[str, int, float, int]]:
    """``(text, place, link share, section number)`` of each block, in page order.

    ``place`` is 1 inside an article, -1 inside navigation and the like, else 0;
    the innermost element that says anything decides.  What an inline element such as a
    span named "ad" holds is left out of its block.
    """
    out, held, linked, in_link, at, parents = [], [], 0, False, 0, 0
    stack = [("", 0, 0)]
    # Name, depth, first held part and linked characters before an inline aside.
    inline = None

    def flush():
        nonlocal linked, inline
        if inline:
            del held[inline[2]:]
            linked = inline[3]
            inline = (*inline[:2], 0, 0)
        text = "".join(held)
        if "&" in text:
            text = html.unescape(text)
        text = " ".join(text.split())
        if text:
            out.append((text, max(-1, stack[-1][1]), min(1.0, linked / len(text)), stack[-1][2]))
        held.clear()
        linked = 0

    tokens = list(_TOKEN.finditer(page))
    skipped = skipped_parts(tokens)
    for m in tokens:
        if m.start() < at:
            continue
        if m.start() > at:
            held.append(page[at:m.start()])
            if in_link:
                linked += m.start() - at
        at = skipped.get(m.start(), m.end())
        name = m[3]
        if not name:
            continue
        name = name.lower()
        if name == "a":
            in_link = not m[2]
        if inline and name == inline[0]:
            inline = (name, inline[1] + (-1 if m[2] else 1), *inline[2:])
            if not inline[1]:
                del held[inline[2]:]
                linked, inline = inline[3], None
        elif name not in _BLOCKS and not inline and not m[2] and m[4] and not m[4].endswith("/") \
                and name in _INLINE and element_place(name, m[4], 0) < 0:
            inline = (name, 1, len(held), linked)
        if name == "br":
            held.append(" ")
        elif name in _BLOCKS:
            flush()
            if m[2]:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == name:
                        del stack[i:]
                        break
            elif name not in _EMPTY:
                if stack[-1][0] == "p":
                    stack.pop()
                place = element_place(name, m[4], stack[-1][1])
                parents += 1
                stack.append((name, place, stack[-1][2] if name in _PARTS else parents))
    held.append(page[at:])
    flush()
    return out


def minimum_cut(source: list[float], sink: list[float],
                edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    Node i is cut off at cost ``source[i]`` or kept at cost ``sink[i]``; an edge
    (i, j, c) costs c if it is cut.  Ties go to the sink's side.
    """
    more = [a - b for a, b in zip(source, sink)]
    to, room, out = [], [], [[] for _ in more]
    for i, j, c in edges:
        out[i].append(len(to))
        out[j].append(len(to) + 1)
        to += (j, i)
        room += (c, c)
    while True:
        # Distances from the nodes that still have flow to give.
        queue = [i for i, m in enumerate(more) if m > 1e-9]
        level = dict.fromkeys(queue, 0)
        found = False
        for i in queue:
            for e in out[i]:
                j = to[e]
                if room[e] > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    found = found or more[j] < -1e-9
                    queue.append(j)
        if not found:
            return [i in level for i in range(len(more))]
        # Send flow along all shortest paths; each edge is given up at most once.
        left = [list(edges) for edges in out]
        for start in [i for i in queue if not level[i]]:
            path, i = [], start
            while more[start] > 1e-9:
                if more[i] < -1e-9:
                    flow = min(more[start], -more[i], *(room[e] for e in path))
                    more[start] -= flow
                    more[i] += flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, i = [], start
                elif left[i]:
                    e = left[i][-1]
                    if room[e] > 1e-9 and level.get(to[e]) == level[i] + 1:
                        path.append(e)
                        i = to[e]
                    else:
                        left[i].pop()
                elif path:
                    i = to[path.pop() ^ 1]
                    left[i].pop()
                else:
                    break


def main_text(page: str | None) -> str:
    """The page's content blocks, joined by line feeds."""
    blocks = page_blocks(page or "")
    size: dict[int, list[float]] = {}
    for text, _, links, section in blocks:
        total = size.setdefault(section, [0, 0])
        total[0] += links * len(text)
        total[1] += len(text)
    source, sink, edges, last = [], [], [], {}
    for i, (text, place, links, parent) in enumerate(blocks):
        # A list of links is a menu, unless it belongs to a section of text.
        if parent:
            links = min(links, size[parent][0] / size[parent][1])
        score = BIAS + (INSIDE, 0, ASIDE)[1 - place] - LINKS * links + LENGTH * math.log(min(len(text), LONG))
        likely = 1 / (1 + math.exp(-score))
        source.append(-math.log(1 - likely + 1e-9))
        sink.append(-math.log(likely + 1e-9))
        if i:
            edges.append((i - 1, i, NEAR))
        if parent in last:
            edges.append((last[parent], i, SIBLING))
        last[parent] = i
    kept = minimum_cut(source, sink, edges)
    return "\n".join(b[0] for b, k in zip(blocks, kept) if k)


def with_main_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """Add each page's main text: character references decoded, white space inside a
    block turned into one space, blocks in page order.  Null and empty pages, and
    pages without content, get an empty text; unclosed elements end with the page."""
    return pages.withColumn(into, text_function(
        lambda texts: [main_text(t.decode()) if t else "" for t in texts],
        pa.string(), "string")(page))


def page_texts(spark, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return with_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


by_value(__name__)
