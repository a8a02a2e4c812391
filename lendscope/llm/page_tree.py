"""Web pages as small trees of block elements, and their alignment by simple tree matching."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

# Elements whose content is no text of the page; a self-closed one has none.
RAW = ("script", "style", "noscript", "template", "textarea", "iframe", "svg", "object")
# Elements that stand in a line of text and do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag on the left ends open elements named on the right.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}

_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({'|'.join(RAW)})(?=[\s/>])[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Block(NamedTuple):
    """A block of text: the tree node that holds it, the text, and how much of it is links."""

    node: int
    text: str
    linked: int


def parse_page(source: str) -> tuple[str, list[Block]]:
    """The page's tree and its text blocks in page order.

    Siblings with the same tag and names are one node, so the tree shows the page's
    layout and not its length.  It is written as ``parent label`` pairs, one a line.
    """
    labels: list[str] = ["0 page"]
    children: dict[tuple[int, str], int] = {}
    stack: list[tuple[str, int]] = [("page", 0)]
    blocks: list[Block] = []
    parts: list[str] = []
    linked = link_from = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked, link_from
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                total = sum(map(len, parts))
                blocks.append(Block(stack[-1][1], text, linked + (total - link_from if in_link else 0)))
            parts.clear()
        linked = link_from = 0

    at = 0
    for found in _MARKUP.finditer(source):
        start = found.start()
        if start > at:
            parts.append(source[at:start])
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        closing = found[2]
        if tag in INLINE:
            if tag == "a":
                if closing and in_link:
                    linked += sum(map(len, parts)) - link_from
                in_link = not closing
                link_from = sum(map(len, parts))
            elif tag == "br":
                parts.append(" ")
            continue
        close_block()
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
            continue
        ends = _ENDS.get(tag, _TEXT_BLOCKS)
        while len(stack) > 1 and stack[-1][0] in ends:
            stack.pop()
        names = _NAMES.findall(found[4]) if found[4] else ()
        label = " ".join([tag, *sorted(re.sub(r"\d+", "", "".join(name)).lower() for name in names)])
        parent = stack[-1][1]
        node = children.get((parent, label))
        if node is None:
            node = children[parent, label] = len(labels)
            labels.append(f"{parent} {' '.join(label.split())}")
        if tag not in VOID:
            stack.append((tag, node))
    if at < len(source):
        parts.append(source[at:])
    close_block()
    return "\n".join(labels), blocks


class Tree(NamedTuple):
    """Label, parent and children of each node; parents come before their children."""

    labels: list[str]
    parents: list[int]
    children: list[list[int]]


@lru_cache(maxsize=4096)
def read_tree(written: str) -> Tree:
    """The tree that ``parse_page`` wrote."""
    pairs = [line.split(" ", 1) for line in written.split("\n")]
    parents = [int(parent) for parent, _ in pairs]
    children: list[list[int]] = [[] for _ in pairs]
    for node, parent in enumerate(parents):
        if node:
            children[parent].append(node)
    return Tree([label for _, label in pairs], parents, children)


@lru_cache(maxsize=4096)
def align_trees(page: str, reference: str) -> dict[int, int]:
    """Nodes of a page's tree with their partners in the reference, by simple tree matching.

    Partners have equal labels, matched parents and the same order among siblings.
    The alignment has as many pairs as possible.
    """
    if page == reference:
        return {node: node for node in range(page.count("\n") + 1)}
    a, b = read_tree(page), read_tree(reference)
    known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def match(x: int, y: int) -> tuple[int, list[tuple[int, int]]]:
        """Size of the best alignment of two subtrees, and the child pairs it uses."""
        if a.labels[x] != b.labels[y]:
            return 0, []
        if (x, y) not in known:
            left, right = a.children[x], b.children[y]
            best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
            for i, child in enumerate(left, 1):
                for j, other in enumerate(right, 1):
                    best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + match(child, other)[0])
            pairs, i, j = [], len(left), len(right)
            while i and j:
                if best[i][j] == best[i - 1][j]:
                    i -= 1
                elif best[i][j] == best[i][j - 1]:
                    j -= 1
                else:
                    i, j = i - 1, j - 1
                    pairs.append((left[i], right[j]))
            known[x, y] = 1 + best[-1][-1], pairs
        return known[x, y]

    partners, waiting = {}, [(0, 0)]
    while waiting:
        x, y = waiting.pop()
        partners[x] = y
        waiting += match(x, y)[1]
    return partners
