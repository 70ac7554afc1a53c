"""Main text of web pages by site style trees.

Pages of one host share templates. Merged over the host, the elements at one place of
the template form a node with everything that pages put there. A node whose content and
layout hardly differ between pages has little entropy and carries no text of its own, so
its branch is removed from every page. Elements that declare their role, as ``nav`` or
``article`` do, or a class named ``sidebar``, have a fixed importance.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.storage import written
from lodgelens.llm.url_rules import url_host
from lodgelens.llm.words import slices

#: One match for each comment, whole script or style, declaration or tag. Quotes enclose a value only
#: right after its equals sign. Nothing is tried twice, so broken pages take no longer than others.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)

_BLOCKS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_REMOVABLE = _BLOCKS - {"html", "body"}
_WITHOUT_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES_PARAGRAPH = _BLOCKS - {"html", "body", "head", "td", "th", "tr", "tbody", "thead", "tfoot"}
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
_SCOPES = frozenset("html body table ul ol dl article section main div td th aside nav header footer form".split())

_MAIN_TAGS = frozenset(["article", "main"])
_OTHER_TAGS = frozenset("aside button dialog footer head header menu nav object".split())
#: Words of a class, id or role that declare an element to be something other than main text. As part
#: of a longer name, as in ``has-sidebar``, they don't hold for an article in the element or the article itself.
_OTHER_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    copyright disclaimer discussion disqus footer header login masthead menu modal nav navbar navigation newsletter
    notice notices pagination popup promo related replies respond search share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget""".split()
)
_WRAPPERS = frozenset(["html", "body", "main"])
_UNKNOWN, _MAIN, _OTHER, _OTHER_UNLESS_ARTICLE = 0, 1, -1, -2
#: Elements nested deeper share the template place of the one at this depth.
_DEEPEST = 64
_PRIME, _BASE = (1 << 61) - 1, 0x9E3779B97F4A7C1

#: A node of less importance is removed. Too few pages tell nothing about a node.
LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 8


def _declared_role(tag: str, attributes: str, outer: int) -> int:
    """Whether an element says that it is main text or something else; by default as its parent."""
    if outer == _OTHER or tag in _OTHER_TAGS:
        return _OTHER
    if attributes and tag not in _WRAPPERS:
        names = " ".join(match[1].strip("\"'") for match in _NAMES.finditer(attributes)).lower()
        if not _OTHER_NAMES.isdisjoint(names.split()):
            return _OTHER
        if tag not in _MAIN_TAGS and not _OTHER_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
            return _OTHER_UNLESS_ARTICLE
    if tag in _MAIN_TAGS:
        return _MAIN
    return _OTHER_UNLESS_ARTICLE if tag == "form" else outer


def _number(*parts: object) -> int:
    """A stable 64-bit number for some values."""
    return xxhash.xxh3_64_intdigest("\x1f".join(map(str, parts)).encode("utf-8", "replace")) - (1 << 63)


class PageTree:
    """Text blocks of a page in order, and its elements of undeclared role as style-tree nodes.

    ``blocks`` holds ``(text, places)``, with the template places of the undeclared elements
    around the text that can be removed: never the whole page, nor what holds declared main
    text. ``nodes`` holds ``(place, content, layout)`` as hashes. Once a page has an
    article, only the article's blocks count.
    """

    def __init__(self, source: str):
        self.blocks: list[tuple[str, list[int]]] = []
        self.nodes: list[tuple[int, int, int]] = []
        self._in_main: list[bool] = []
        self._text: list[str] = []
        # Each open element: tag, role, template place, first block, tags of its children, removable places around.
        self._open: list[tuple[str, int, int, int, list[str], list[int]]] = [("", _UNKNOWN, 0, 0, [], [])]
        self._counts: Counter[str] = Counter()  # open elements by tag
        self._sums = [0]  # a polynomial in the hashes of all blocks so far
        at = 0
        for match in _MARKUP.finditer(source, 0, source.rfind(">") + 1):
            if match.start() > at:
                self._text.append(source[at : match.start()])
            at = match.end()
            tag = match[3]
            if tag is None:
                continue
            tag = tag.lower()
            if match[2]:
                self._end(tag)
            else:
                self._start(tag, match[4])
        self._text.append(source[at:])
        self._close(0)
        if any(self._in_main):
            self.blocks = [block for block, inside in zip(self.blocks, self._in_main) if inside]

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag in _BLOCKS:
            self._finish_block()
            if tag in _CLOSES_PARAGRAPH:
                self._close_nearest({"p"})
            if tag in _SIBLINGS:
                self._close_nearest(_SIBLINGS[tag])
        if tag in _WITHOUT_END or attributes.endswith("/") and tag not in _BLOCKS:
            return
        _, role, place, _, children, places = self._open[-1]
        role = _declared_role(tag, attributes, role)
        if role != _open_role(self._open) and tag not in _BLOCKS:
            self._finish_block()
        children.append(tag)
        names = " ".join(match[1].strip("\"'") for match in _NAMES.finditer(attributes)) if attributes else ""
        if role == _UNKNOWN and len(self._open) <= _DEEPEST:
            place = _number(place, tag, names)
            if tag in _REMOVABLE:
                places = [*places, place]
        self._open.append((tag, role, place, len(self.blocks), [], places))
        self._counts[tag] += 1

    def _end(self, tag: str) -> None:
        for depth in [] if not self._counts[tag] else range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                if tag in _BLOCKS or self._open[depth][1] != self._open[depth - 1][1]:
                    self._finish_block()
                self._close(depth)
                return
        if tag in _BLOCKS:
            self._finish_block()

    def _close_nearest(self, tags: set[str]) -> None:
        if not any(self._counts[tag] for tag in tags):
            return None
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                return self._close(depth)
            if self._open[depth][0] in _SCOPES:
                return None
        return None

    def _close(self, depth: int) -> None:
        if depth == 0:
            self._finish_block()
        while len(self._open) > max(depth, 1):
            tag, role, place, first, children, _ = self._open.pop()
            self._counts[tag] -= 1
            if role == _UNKNOWN and tag in _REMOVABLE:
                content = (self._sums[-1] - self._sums[first] * pow(_BASE, len(self.blocks) - first, _PRIME)) % _PRIME
                self.nodes.append((place, content, _number(*children)))

    def _finish_block(self) -> None:
        if not self._text:
            return
        text = "".join(self._text)
        self._text = []
        role = _open_role(self._open)
        if role < _UNKNOWN:
            return
        if "&" in text:
            text = html.unescape(text)
        text = " ".join(text.split())
        if text:
            self.blocks.append((text, self._open[-1][-1] if role != _MAIN else []))
            self._sums.append((self._sums[-1] * _BASE + _number(text)) % _PRIME)
            self._in_main.append(role == _MAIN)


def _open_role(elements: list) -> int:
    return elements[-1][1]


_NODE = pa.struct([("place", pa.int64()), ("content", pa.int64()), ("layout", pa.int64())])
_BLOCK = pa.struct([("text", pa.string()), ("places", pa.list_(pa.int64()))])


def _parsed(pages: DataFrame) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "html"):
                trees = [PageTree(source or "") for source in piece.column("html").to_pylist()]
                blocks = [[{"text": text, "places": places} for text, places in tree.blocks] for tree in trees]
                nodes = [[dict(zip(("place", "content", "layout"), node)) for node in tree.nodes] for tree in trees]
                columns = [piece.column(name) for name in ("row", "page_id", "url", "host")]
                columns += [pa.array(blocks, pa.list_(_BLOCK)), pa.array(nodes, pa.list_(_NODE))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "page_id", "url", "host", "blocks", "nodes"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.mapInArrow(
        parse,
        f"row long, page_id {kind}, url string, host string, blocks array<struct<text:string,places:array<long>>>,"
        "nodes array<struct<place:long,content:long,layout:long>>",
    )


def node_importance(nodes: DataFrame) -> DataFrame:
    """Importance of every style-tree node of ``nodes(host, place, content, layout)``, from 0 to 1.

    It is the larger of two entropies over the pages that have the node, that of its content
    and that of its layout, each as a share of the entropy if all pages differed. Returns
    ``host, place, pages, importance``. Counts are summed before they meet, so a host with a
    third of all pages is no burden.
    """
    entropies = []
    for feature in ("content", "layout"):
        counts = nodes.groupBy("host", "place", feature).count()
        total, spread = F.sum("count"), F.sum(F.col("count") * F.log("count"))
        share = F.when(total > 1, (F.log(total) - spread / total) / F.log(total)).otherwise(1.0)
        entropies.append(counts.groupBy("host", "place").agg(total.alias("pages"), share.alias("importance")))
    return entropies[0].unionByName(entropies[1]).groupBy("host", "place").agg(F.max("pages").alias("pages"), F.max("importance").alias("importance"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every row of ``pages(page_id, url, html)``.

    Returns ``page_id, url, text, n_chars``; further columns are ignored. White space inside a
    block becomes one space, and blocks are joined by line breaks. Null and empty pages give an
    empty text. Pages without a host form a site of their own. Repeated rows give equal rows.
    """
    host = url_host(F.col("url"))
    rows = pages.select(F.xxhash64("page_id", "url", "html").alias("row"), "page_id", "url", host.alias("host"), "html")
    parsed = written(_parsed(rows), "parsed-pages")
    content = F.xxhash64(F.transform("blocks", lambda block: block["text"]))
    nodes = parsed.select("row", "host", content.alias("page"), F.explode("nodes").alias("node"))
    nodes = written(nodes.select("row", "host", "page", "node.*"), "style-nodes")
    # Equal texts are one page of their site, however often and under whatever addresses they were fetched.
    template = node_importance(nodes.drop("row").distinct()).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    template = written(template.select("host", "place"), "repeated-nodes")
    removed = nodes.join(template, ["host", "place"]).groupBy("row").agg(F.collect_set("place").alias("removed"))
    removed = written(removed, "removed-branches")
    kept = F.filter("blocks", lambda block: F.isnull("removed") | ~F.arrays_overlap(block["places"], F.col("removed")))
    text = F.array_join(F.transform(kept, lambda block: block["text"]), "\n")
    texts = parsed.join(removed, "row", "left").select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main texts of all pages."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
