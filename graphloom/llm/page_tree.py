"""Parse raw web pages into trees of blocks, and align two trees by simple tree matching."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.I | re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split())
# Starting one of these ends an open one of the same group.
ENDS_ITSELF = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
               "th": ("td", "th")}
# Elements that seldom hold an article's text.
ASIDE = frozenset("nav aside footer form menu dialog head button search".split())
# Words in classes, ids and roles that often mark what surrounds an article.
ASIDE_NAMES = frozenset("""ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login menu
    modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promotion
    recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe toolbar widget""".split())
MASTHEAD_NAMES = frozenset("header masthead topbar".split())


@dataclass(eq=False)
class Node:
    """A block element; ``texts`` are its own blocks as (place in the page, text).

    ``aside`` says that its own name speaks against an article's text, ``main`` that it lies in an article.
    """

    label: str
    tag: str
    aside: bool = False
    main: bool = False
    children: list[Node] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)


def describe(tag: str, attributes: str, parent: Node) -> Node:
    label, names, hidden = tag, set(), False
    if attributes.strip(" /"):
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name in ("class", "id", "role"):
                names |= {x.lower() for x in NAME_PART.findall(value)}
                # Parts with digits number a page or a block and would keep equal places from aligning.
                label += "".join(f" {name}={x}" for x in value.split() if not re.search(r"\d", x))
            else:
                hidden |= name == "hidden" or value == "true" or "display:none" in value.replace(" ", "")
    main = parent.main or tag in ("article", "main")
    aside = (hidden or tag in ASIDE or tag not in ("article", "main", "body", "html")
             and (bool(names & ASIDE_NAMES) or not main and (tag == "header" or bool(names & MASTHEAD_NAMES))))
    return Node(label + " aside" * aside, tag, aside, main)


def parse_page(html: str) -> Node:
    """The page's tree; unclosed and misplaced tags are mended as browsers do, roughly."""
    root = Node("", "")
    stack, held, at, place = [root], [], 0, 0

    def flush() -> None:
        nonlocal held, place
        text = " ".join(unescape("".join(held)).split()) if held else ""
        held = []
        if text:
            stack[-1].texts.append((place, text))
            place += 1

    for found in TOKEN.finditer(html):
        if found.start() > at:
            held.append(html[at:found.start()])
        at = found.end()
        closes, tag, attributes = found.group(2, 3, 4)
        tag = tag and tag.lower()
        if tag == "br":
            held.append("\n")
        if tag not in BLOCKS:
            continue
        flush()
        if closes:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p":
            stack.pop()
        if tag in ENDS_ITSELF and stack[-1].tag in ENDS_ITSELF[tag]:
            while stack[-1].tag in ENDS_ITSELF[tag]:
                stack.pop()
        if tag != "hr":
            node = describe(tag, attributes, stack[-1])
            stack[-1].children.append(node)
            stack.append(node)
    held.append(html[at:])
    flush()
    return root


def fold_repeats(node: Node) -> Node:
    """Join siblings of one label, so that lists and paragraphs of any length align."""
    merged: dict[str, Node] = {}
    for child in node.children:
        known = merged.setdefault(child.label, child)
        if known is not child:
            known.texts += child.texts
            known.children += child.children
    node.children = [fold_repeats(child) for child in merged.values()]
    return node


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Size and pairs of the largest matching that keeps labels, parents and the order of siblings."""
    if a.label != b.label:
        return 0, []
    n, m = len(a.children), len(b.children)
    best = [[(0, None)] * (m + 1) for _ in range(n + 1)]
    pairs = {}
    for i in range(n):
        for j in range(m):
            size, inside = match_trees(a.children[i], b.children[j])
            pairs[i, j] = inside
            best[i + 1][j + 1] = max((best[i][j + 1][0], (i, j + 1)), (best[i + 1][j][0], (i + 1, j)),
                                     (best[i][j][0] + size, (i, j)), key=lambda x: x[0])
    found, i, j = [(a, b)], n, m
    while i and j:
        before = best[i][j][1]
        if before == (i - 1, j - 1):
            found += pairs[i - 1, j - 1]
        i, j = before
    return best[n][m][0] + 1, found
