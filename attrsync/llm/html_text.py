"""Extract the main text of web pages by composite text density.

A node's density is its characters per tag, lowered by the share of them that
lies in links.  The subtree whose children have the largest density in total
is taken for the heart of the article; everything beside the path from the
page's body to it stays if it is at least as dense as the sparsest node on that path.
Blocks that are mostly links are left out only outside the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.llm.text import small_batches

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'<>][^\s<>]*+)?+)*+)>""",
    re.DOTALL,
)
"""A comment, a declaration or a tag.  Quotes count at the start of a value only; a tag that the next one cuts off is text."""

NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

RAW_TEXT = frozenset("script style textarea title xmp iframe noframes noscript".split())
"""Elements whose content is not markup."""

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
"""Elements that do not start a new block of text."""

NOT_ARTICLE = frozenset(
    "aside audio button canvas dialog footer head iframe input menu nav noscript object script select style svg template textarea video".split()
)

ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs footer header menu nav navbar navigation"
    " notice promo promos promoted share sharing sidebar social sponsor sponsored sponsors subscribe widget main-menu main-nav nav-links"
    " nav-menu post-navigation share-buttons site-footer site-header site-navigation social-links social-share widget-area".split()
)
"""Classes, ids and roles of parts that do not belong to an article, unless they hold it."""

APART_NAMES = frozenset(
    "comment comments consent cookie cookies disqus modal newsletter popup related replies respond comment-list comments-area"
    " cookie-banner cookie-consent cookie-notice disqus_thread newsletter-signup related-articles related-posts".split()
)
"""Names of parts that can be longer than the article, or hold small articles, and still are not the page's own."""

FORM = "<form>"
"""Stands for the name of every form: like other parts, it is left out unless it holds the article."""

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())


class Node:
    """An element with the counts that its density needs."""

    __slots__ = ("tag", "parent", "children", "skipped", "named", "chars", "tags", "link_chars", "link_tags")

    def __init__(self, tag: str, parent: Node | None, skipped: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        self.named = frozenset()
        self.children: list[Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        if parent is not None:
            parent.children.append(self)

    def density(self, page_links: float) -> float:
        """Characters per tag, adjusted for links; ``page_links`` is the page's share of characters in links."""
        if not self.chars:
            return 0.0
        tags, links = max(self.tags, 1), max(self.link_chars, 1)
        base = math.log(self.chars / max(self.chars - self.link_chars, 1) * self.link_chars + page_links * self.chars + math.e)
        return self.chars / tags * math.log(self.chars / links * tags / max(self.link_tags, 1) + 1) / base


def _in_article(node: Node | None) -> bool:
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    return node is not None


def _is_furniture(tag: str, parent: Node) -> bool:
    return tag in NOT_ARTICLE or tag == "header" and not _in_article(parent)


def _names(tag: str, attributes: str, parent: Node) -> frozenset[str]:
    """The classes, ids and roles of an element that tell it from the article; headings and the page's frame have none."""
    if tag == "form":
        return frozenset([FORM])
    if not attributes or tag in HEADINGS or tag in ("html", "body", "main", "article", "header"):
        return frozenset()
    found = {name for values in NAMES.findall(attributes) for name in "".join(values).lower().split()}
    found &= ASIDE_NAMES | APART_NAMES
    return frozenset(found - {"header"} if "header" in found and _in_article(parent) else found)


def parse(page: str) -> tuple[Node, list[tuple[Node, int, str]]]:
    """The page's tree, and its pieces of text with their node and block number."""
    root = node = Node("", None)
    pieces: list[tuple[Node, int, str]] = []
    at = block = 0
    while at < len(page):
        found = MARKUP.search(page, at)
        text = page[at : found.start() if found else len(page)]
        if text and not node.skipped:
            pieces.append((node, block, html.unescape(text)))
        if not found:
            break
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            block += 1
        elif tag == "br" and not node.skipped:
            pieces.append((node, block, " "))
        if closing:
            open_node = node
            while open_node is not None and open_node.tag != tag:
                open_node = open_node.parent
            if open_node is not None and open_node.parent is not None:
                node = open_node.parent
            continue
        if tag not in INLINE:
            # A new block ends an open paragraph, a new item the item before it.
            ends = ("p", tag) if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else ("p",)
            open_node = node
            while open_node is not None and (open_node.tag in INLINE or open_node.tag in ends):
                if open_node.tag in ends:
                    node = open_node.parent
                open_node = open_node.parent
        new = Node(tag, node, node.skipped or _is_furniture(tag, node))
        new.named = _names(tag, attributes, node)
        if tag in RAW_TEXT:
            end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not attributes.endswith("/"):
            node = new
    return root, pieces


def _count(root: Node, pieces: list[tuple[Node, int, str]], left_out: frozenset[str]) -> list[Node]:
    """Fill in every node's counts; returns the nodes, parents first, without elements that have a name in ``left_out``."""
    nodes = [root]
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        nodes += [child for child in node.children if not child.skipped and left_out.isdisjoint(child.named)]
    counted = {id(node) for node in nodes}
    for node, _, text in pieces:
        if id(node) in counted:
            node.chars += len("".join(text.split()))
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, 1
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.tags += node.tags + 1
            node.parent.link_chars += node.link_chars
            node.parent.link_tags += node.link_tags
    return nodes


def _heart(nodes: list[Node]) -> tuple[Node, dict[int, float]]:
    """The node whose children have the largest density in total, and every node's density."""
    page_links = nodes[0].link_chars / max(nodes[0].chars, 1)
    density = {id(node): node.density(page_links) for node in nodes}
    return max(nodes, key=lambda node: sum(density.get(id(child), 0.0) for child in node.children)), density


def _marked(nodes: list[Node]) -> Node | None:
    """The outermost element with text that the page marks as its article."""
    return next((node for node in nodes if node.tag in ("article", "main") and node.chars), None)


def _article_nodes(root: Node, pieces: list[tuple[Node, int, str]]) -> list[Node]:
    """The counted nodes without the parts whose names tell them from the article; what holds the article stays."""
    names = ASIDE_NAMES | APART_NAMES | {FORM}
    nodes = _count(root, pieces, names)
    if _marked(nodes):
        return nodes
    for left_out in (APART_NAMES, frozenset()):
        nodes = _count(root, pieces, left_out)
        if root.chars:
            node = _marked(nodes) or _heart(nodes)[0]
            while node is not None:
                node.named = frozenset()
                node = node.parent
            break
    return _count(root, pieces, names)


def _kept_whole(nodes: list[Node], heart: Node) -> set[int]:
    """Ids of the nodes that are never left out for their links: all inside ``heart`` and inside elements marked as articles.

    A short article can make the whole body the heart; then what the page
    marks as its article counts instead, if anything, with the elements around it.
    """
    with_text = {node.tag for node in nodes if node.chars}
    wide = heart.tag in ("body", "html", "")
    top = "main" if wide and "article" not in with_text else "article"
    from_heart = not wide or top not in with_text
    inside: set[int] = set()
    for node in nodes[1:]:
        above = node.parent
        if id(above) in inside or above.tag == top or from_heart and above is heart:
            inside.add(id(node))
    around: set[int] = set()
    for node in nodes if wide else ():
        if node.tag == top:
            while node is not None and id(node) not in around:
                around.add(id(node))
                node = node.parent
    return inside | around


def main_text(page: str) -> str:
    """The article of a page, one line per block; empty when there is none."""
    root, pieces = parse(page)
    nodes = _article_nodes(root, pieces)
    if not root.chars:
        return ""
    heart, density = _heart(nodes)
    path, node = [], heart
    while node is not None and node.tag not in ("body", "html", ""):
        path.append(node)
        node = node.parent
    threshold = min((density[id(node)] for node in path), default=0.0)
    on_path = {id(node) for node in path}
    whole = _kept_whole(nodes, heart)
    kept = {id(nodes[0])}
    for node in nodes[1:]:
        headline = node.tag in HEADINGS and id(node.parent) in on_path
        links_rule = node.tag not in INLINE and node.link_chars * 2 > node.chars and id(node) not in whole and not headline
        beside_path = id(node.parent) in on_path and node.parent is not heart and id(node) not in whole
        beside_path |= bool(path) and node.parent.tag in ("body", "html", "") and node.tag not in ("html", "body")
        sparse = beside_path and density[id(node)] < threshold
        if id(node.parent) in kept and (id(node) in on_path or not (links_rule or sparse and node.tags > 1)):
            kept.add(id(node))
    blocks: dict[int, list[str]] = {}
    for node, block, text in pieces:
        if id(node) in kept:
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every page; a NULL or empty page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(page or "") for page in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    columns = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return columns.mapInArrow(extract, "page_id long, url string, text string")
