"""Main text of web pages by minimum-cut labelling of their text blocks.

Each block of a page gets a cost for being called content and one for being
called boilerplate, from its place in the document and its share of link text.
Neighbours in the page and in the document tree pay for differing labels.  The
cheapest labelling is a minimum cut, found by a maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A comment, a declaration, or a tag.  A quote opens a value only after "=", and only there may ">" be part of the tag.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""", re.S)
# Elements whose content is no markup and never text of the page.
_RAW = {"script", "style", "noscript", "template", "svg", "iframe", "object", "textarea", "select", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
           "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr", "img"}
_BOILERPLATE = {"head", "nav", "header", "footer", "aside", "button", "menu", "dialog"}
_CONTENT = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Names of what is no part of an article, even if the element is also called one.
_FOREIGN = r"(?:ads?|advert\w*|comments?|cookies?|consent|disqus|sponsor\w*)"
_UNWANTED = (
    rf"(?:{_FOREIGN}|banner|breadcrumbs?|footer|header|login|masthead|menu|modal|nav\w*|newsletter|notices?|popup|promo\w*|"
    r"related|share|sharing|sidebar|signup|social|subscribe|toolbar|widget)")
_WANTED = r"(?:article|body|content|entry|main|post|story|text)"
_part = lambda names: re.compile(rf"(?:^|[\s_-]){names}(?:$|[\s_-])", re.I)
_whole = lambda names: re.compile(rf"(?:^|\s){names}(?:$|\s)", re.I)
# Containers of the article have names like "fixed-header" too, so only a whole name is strong evidence.
_FOREIGN_NAME, _UNWANTED_NAME, _WANTED_NAME = _whole(_FOREIGN), _whole(_UNWANTED), _whole(_WANTED)
_UNWANTED_PART, _WANTED_PART = _part(_UNWANTED), _part(_WANTED)
# Names that say what else is on the page, not what the element is.
_LAYOUT_NAMES = re.compile(r"(?:^|(?<=\s))(?:has|hide|no|with|without)[_-]\S+", re.I)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# What the place of a block counts for; its neighbours can outweigh a few units.
_STRONG, _UNLIKELY, _LIKELY, _PULL = 10.0, 6.0, 3.0, 1.0


@dataclass
class _Element:
    name: str
    place: float  # above 0 for content, below for boilerplate
    depth: int
    form: int = 0  # the outermost form around it, numbered from 1


@dataclass
class _Block:
    parent: _Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def _place(name: str, attributes: str, above: float) -> float:
    """Strong evidence for boilerplate holds for all inside; a named container speaks for what is in it.

    A name that only contains a word for boilerplate makes it likely, until an
    article inside says otherwise.  An article's own header may hold its title, so
    there the text and its neighbours decide.
    """
    if name == "header" and above >= _STRONG:
        return 0.0
    if above <= -_STRONG or name in _BOILERPLATE:
        return -_STRONG
    named = " ".join(x for m in _NAMED.findall(attributes) for x in m if x) if attributes else ""
    if name in {"html", "body"}:
        return above
    if _FOREIGN_NAME.search(named):
        return -_STRONG
    if name in _CONTENT:
        return _STRONG
    if _UNWANTED_NAME.search(named) and not _WANTED_NAME.search(named):
        return -_STRONG
    named = _LAYOUT_NAMES.sub("", named)
    if _WANTED_NAME.search(named) or _WANTED_PART.search(named) and not _UNWANTED_PART.search(named):
        return 0.0 if above < 0 else max(above, _LIKELY)
    if _UNWANTED_PART.search(named):
        return -_UNLIKELY
    return above


def blocks(html: str) -> list[_Block]:
    """The page's text blocks in order, with the element that holds each."""
    stack = [_Element("", 0.0, 0)]
    found, links, at, forms = [_Block(stack[0])], 0, 0, 0

    def text(upto: int) -> None:
        if upto > at:
            found[-1].parts.append(html[at:upto])
            found[-1].linked += (upto - at) * (links > 0)

    while m := _MARKUP.search(html, at):
        text(m.start())
        at = m.end()
        name, closing = (m[2] or "").lower(), bool(m[1])
        if not name:
            continue
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            links = 0 if closing else 1
        elif closing:
            open_ = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].name == name), 0)
            if open_:
                del stack[open_:]
            if name not in _INLINE:
                links = 0
            if name not in _INLINE or stack[-1].place != found[-1].parent.place:
                found.append(_Block(stack[-1]))
        elif name in _VOID:
            found[-1].parts.append(" ")
        else:
            if stack[-1].name == name and name in {"p", "li", "dt", "dd", "option", "tr", "td", "th"}:
                stack.pop()  # its end tag may be left out
            place = _place(name, m[3], stack[-1].place)
            if name in _INLINE and place == stack[-1].place:
                if any(x.name == name for x in stack):  # so that its end tag closes no outer one
                    stack.append(_Element(name, place, stack[-1].depth, stack[-1].form))
                continue
            forms += name == "form"
            stack.append(_Element(name, place, stack[-1].depth + 1, stack[-1].form or forms * (name == "form")))
            found.append(_Block(stack[-1]))
    text(len(html))
    return [b for b in found if b.parts]


def minimum_cut(surplus: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Label each node True or False at the least cost.

    ``surplus`` is what a node pays for False less what it pays for True; an edge
    costs its weight if its ends differ.
    """
    near: list[dict[int, float]] = [{} for _ in surplus]
    for (a, b), w in edges.items():
        near[a][b] = near[a].get(b, 0) + w
        near[b][a] = near[b].get(a, 0) + w
    rest, label = list(surplus), [None] * len(surplus)
    # A node that outweighs all its edges has its label in every cheapest labelling.
    open_ = list(range(len(rest)))
    while open_:
        k = open_.pop()
        if label[k] is None and abs(rest[k]) >= sum(near[k].values()):
            label[k] = rest[k] > 0
            for j, w in near[k].items():
                rest[j] += w if label[k] else -w
                del near[j][k]
                open_.append(j)
    open_ = [k for k, x in enumerate(label) if x is None]
    reached = _after_flow(rest, near, open_)
    return [k in reached if x is None else x for k, x in enumerate(label)]


def _after_flow(rest: list[float], near: list[dict[int, float]], nodes: list[int]) -> dict[int, int]:
    """Push all flow that fits from nodes above zero to nodes below; return what nodes still above zero reach.

    Each pass measures distances once and then fills all shortest ways, every node
    going on from the neighbour it tried last.
    """
    least = 1e-9
    ways = {k: list(near[k]) for k in nodes}
    while True:
        level = dict.fromkeys((k for k in nodes if rest[k] > least), 0)
        starts, queue, ends = list(level), list(level), False
        for k in queue:
            ends |= rest[k] < -least
            for j in ways[k]:
                if j not in level and near[k][j] > least:
                    level[j] = level[k] + 1
                    queue.append(j)
        if not ends:
            return level
        tried = dict.fromkeys(queue, 0)
        for start in starts:
            path = [start]
            while path and rest[start] > least:
                k = path[-1]
                if rest[k] < -least:
                    flow = min([rest[start], -rest[k], *(near[a][b] for a, b in zip(path, path[1:]))])
                    rest[start] -= flow
                    rest[k] += flow
                    for a, b in zip(path, path[1:]):
                        near[a][b] -= flow
                        near[b][a] += flow
                    path = [start]
                elif tried[k] == len(ways[k]):
                    path.pop()
                    if path:
                        tried[path[-1]] += 1
                else:
                    j = ways[k][tried[k]]
                    if near[k][j] > least and level.get(j) == level[k] + 1:
                        path.append(j)
                    else:
                        tried[k] += 1


def main_text(html: str | None) -> str:
    """The page's main text, its blocks joined by one space; empty if it has none."""
    found = [(b, t) for b in blocks(html or "") if (t := b.text())]
    inside = Counter()
    for b, t in found:
        inside[b.parent.form] += len(t) * (b.parent.place > -_STRONG)
    # Some sites wrap the whole page in a form; one that holds most of the text is no form of the page.
    form = {k: k > 0 and 2 * n <= inside.total() for k, n in inside.items()}
    surplus = []
    for b, t in found:
        linked = min(1.0, b.linked / len(t))
        if len(t) > 80:
            own = min(4.0, len(t) / 30)
        elif t[-1] in ".!?:;\"'”»。":
            own = 1.0
        else:
            own = 0.5 if b.parent.name in _HEADINGS else -0.5
        surplus.append((-_STRONG if form[b.parent.form] else b.parent.place) + own - 3 * linked)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, (b, _) in enumerate(found):
        if k:  # the next block on the page, less so the farther apart they are in the tree
            edges[k - 1, k] = _PULL / (1 + abs(b.parent.depth - found[k - 1][0].parent.depth))
        if (j := last.get(b.parent.depth)) is not None:  # the last block at the same depth
            edges[j, k] = edges.get((j, k), 0) + _PULL / 2
        last[b.parent.depth] = k
    return " ".join(t for (_, t), keep in zip(found, minimum_cut(surplus, edges)) if keep)


def extract_text(html: Column) -> Column:
    """The main text of each page: never null, and empty for a null, empty or text-free page."""
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda x: main_text(None if pd.isna(x) else x)).astype(object)

    extract.__annotations__ = {"pages": pd.Series, "return": pd.Series}
    return F.pandas_udf(extract, "string")(html.cast("string"))
