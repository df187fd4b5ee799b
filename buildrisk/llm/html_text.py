"""The main text of a web page, separated from boilerplate by a minimum cut.

A page is read into blocks of text.  What surrounds a block and what it is made of give the cost
of calling it content or boilerplate.  Neighbouring blocks, and blocks side by side under one
element, pay for getting different labels.  The labelling with the least total cost is a
minimum cut between content and boilerplate, found by maximum flow.

Defined results: a null or empty page, and one without content, give an empty text; markup that
is cut off or never closed ends with its page; repeated rows get equal results; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements whose text is never shown, and those that stand in a line of text.
_HIDDEN = frozenset("script style template noscript head title svg math iframe object canvas audio video "
                    "select textarea button datalist".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label "
                    "mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open element of the same group, as their end tags may be missing.
_CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
           "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

# Costs in favour of content (above 0) or boilerplate.
_CONTENT_TAGS = {"article": 6.0, "main": 4.0}
_BOILERPLATE_TAGS = {"nav": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "menu": -12.0,
                     "dialog": -12.0, "header": -6.0}
_CONTENT_NAMES = re.compile(r"(^|[-_ ])(article|main|content|post|entry|story|body|text)([-_ ]|$)", re.I)
_BOILERPLATE_NAMES = re.compile(
    r"(^|[-_ ])(ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|masthead|"
    r"side-?bar|widget|related|recommend\w*|share|sharing|social|comments?|disqus|replies|respond|cookies?|"
    r"consent|notice|alert|popup|modal|newsletter|subscribe|login|search|pagination|pager|copyright|legal)"
    r"([-_ ]|$)", re.I)
_PART_OF_NAME = -3.0
_LEAVES_DRAWING = {"p", "div", "ul", "ol", "table", "h1", "h2", "h3", "h4", "h5", "h6"}  # end an open drawing
_NEXT, _SIBLING = 0.3, 0.7  # smoothness between neighbours, and between blocks of one element


@dataclass
class Block:
    """A block of text: its words, how many characters are links, and where it stands."""

    text: str
    linked: int
    parent: int
    surroundings: float
    heading: bool

    def evidence(self) -> float:
        """How much cheaper the block is as content than as boilerplate."""
        words = self.text.count(" ") + 1
        return (self.surroundings - 4.0 * self.linked / len(self.text) + min(words, 40) / 20 - 0.75
                + 0.5 * (self.text[-1] in ".!?:;\"'”»…") + 1.0 * self.heading)


def _name_cost(names: str, tag: str, before: float) -> float:
    """What the names of an element that sound like boilerplate add to its surroundings.

    Inside an article a name counts in full only if it is one word and no other name speaks for
    content: ``share`` does, but neither ``notice-period`` nor ``text share``.
    """
    if before <= 0:
        return -12.0
    if tag == "header":
        return -1.0
    own = names.split()
    whole = any(_BOILERPLATE_NAMES.fullmatch(n) for n in own)
    return -12.0 if whole and not any(_CONTENT_NAMES.fullmatch(n) for n in own) else _PART_OF_NAME


class _Blocks(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int]] = [("", 0.0, 0)]  # tag, surroundings, number
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.links = self.numbers = 0
        self.hidden: list[tuple[str, int]] = []  # open elements without text, and how many lie around each
        self.depths: dict[str, int] = {}

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, surroundings, number = self.open[-1]
            heading = any(f"h{k}" == tag for k in range(1, 7))
            parent = self.open[-2][2] if len(self.open) > 1 else 0
            self.blocks.append(Block(text, min(self.linked, len(text)), parent, surroundings, heading))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID:
            if tag in ("br", "hr", "img", "input"):
                self.parts.append(" ")
            return
        if tag == "a":
            self.links += 1
        elif tag in _LEAVES_DRAWING:
            self.hidden = [h for h in self.hidden if h[0] != "svg"]
        if tag in _INLINE:
            return
        if tag == "body":
            self.hidden = []  # whatever the head has left open
        self._end_block()
        if tag != "p" and tag not in _HIDDEN and self.open[-1][0] == "p":
            self._close("p")
        for other in _CLOSES.get(tag, ()):
            if self.open[-1][0] == other:
                self._close(other)
        before = self.open[-1][1]
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        own = _CONTENT_TAGS.get(tag, 0.0) or _BOILERPLATE_TAGS.get(tag, 0.0)
        if tag == "header" and before > 0:
            own = -1.0  # the headline of an article
        if tag not in ("body", "html", "article", "main") and names:
            if _BOILERPLATE_NAMES.search(names):
                own = min(own, _name_cost(names, tag, before))
            elif _CONTENT_NAMES.search(names):
                own = max(own, 3.0) if own >= 0 else own
        if tag in _HIDDEN:
            self.hidden.append((tag, len(self.open)))
        self.numbers += 1
        inside = before + own if own < 0 or before < -2 else max(before, own)
        self.open.append((tag, inside, self.numbers))
        self.depths[tag] = self.depths.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if self.depths.get(tag):
            while True:
                name = self.open.pop()[0]
                self.depths[name] -= 1
                if name == tag:
                    break
            while self.hidden and self.hidden[-1][1] > len(self.open):  # their own end tags are missing
                self.hidden.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag in _HIDDEN:
            own = [k for k, h in enumerate(self.hidden) if h[0] == tag]
            del self.hidden[own[-1] if own else len(self.hidden):]
        elif tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in _INLINE and tag not in _VOID:
            self._end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_block()


def read_blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.blocks


def minimum_cut(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are on the side of content in the cheapest labelling.

    A node pays its evidence for the label that speaks against it; an edge pays its weight if its
    ends differ.  A node whose evidence outweighs all its edges has its label settled and passes
    the edges on to its neighbours; maximum flow decides the nodes that are left.
    """
    near: list[dict[int, float]] = [{} for _ in evidence]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    own, label = list(evidence), [None] * len(evidence)
    queue = deque(range(len(own)))
    while queue:
        node = queue.popleft()
        if label[node] is None and abs(own[node]) >= sum(near[node].values()):
            label[node] = own[node] > 0
            for other, weight in near[node].items():
                own[other] += weight if label[node] else -weight
                del near[other][node]
                queue.append(other)
    content = _reached([k for k, x in enumerate(label) if x is None], own, near)
    return [k in content if x is None else x for k, x in enumerate(label)]


def _reached(nodes: list[int], own: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes that the content side still reaches after a maximum flow (shortest paths first)."""
    left = {k: dict(near[k]) for k in nodes}
    source = {k: own[k] for k in nodes if own[k] > 0}
    sink = {k: -own[k] for k in nodes if own[k] < 0}
    while True:
        came = dict.fromkeys((k for k, c in source.items() if c > 1e-9), -1)
        queue, end = deque(came), None
        while queue and end is None:
            node = queue.popleft()
            if sink.get(node, 0) > 1e-9:
                end = node
                break
            for other, room in left[node].items():
                if room > 1e-9 and other not in came:
                    came[other] = node
                    queue.append(other)
        if end is None:
            return set(came)
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min([sink[end], source[path[-1]], *(left[a][b] for a, b in steps)])
        sink[end] -= flow
        source[path[-1]] -= flow
        for a, b in steps:
            left[a][b] -= flow
            left[b][a] += flow


def main_text(html: str | None) -> str:
    """The blocks of a page that are content, one to a line."""
    blocks = read_blocks(html or "")
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, _NEXT))
        if block.parent in last:
            edges.append((last[block.parent], k, _SIBLING))
        last[block.parent] = k
    chosen = minimum_cut([b.evidence() for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, chosen) if content)


@F.pandas_udf(T.StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    """The main text of each page."""
    return pages.map(main_text, na_action=None)
