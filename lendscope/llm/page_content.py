"""Main text of web pages by wrapper induction over the pages of each host."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.page_tree import Block, align_trees, parse_page, read_tree
from lendscope.llm.text_arrays import bounded_slices
from lendscope.session import work_path

# A node is template if one text fills it on so large a share of at least so many pages.
TEMPLATE_SHARE = 0.8
LEAST_PAGES = 5
MOSTLY_LINKS = 0.5
CONTAINERS = frozenset("page html body main article section div table tbody tr td center".split())
FURNITURE_TAGS = frozenset("head nav footer aside form menu dialog button select fieldset".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav navbar navigation "
    "newsletter notice notices popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

Slot = tuple[int, int, int, int, int, int]  # node, pages that fill it, pages with its commonest text, characters, characters in links, digest of that text


class Wrapper(NamedTuple):
    """What a page's nodes are: content, template text by its digest, and parts of an article element."""

    content: frozenset[int]
    template: dict[int, int]
    in_article: list[bool]


def _is_furniture(label: str, in_article: bool) -> bool:
    """Whether an element is page furniture by its tag or one of its names."""
    tag, *names = label.split(" ")
    if tag in FURNITURE_TAGS or (tag == "header" and not in_article):
        return True
    return tag not in ("html", "body", "article", "main") and any(word in FURNITURE_NAMES for name in names for word in re.split(r"[-_]", name))


@lru_cache(maxsize=4096)
def _places(tree: str) -> tuple[list[bool], list[bool]]:
    """For each node whether neither it nor an element around it is page furniture, and whether it is part of an article."""
    nodes = read_tree(tree)
    shown, in_article = [True], [False]
    for label, parent in list(zip(nodes.labels, nodes.parents))[1:]:
        shown.append(shown[parent] and not _is_furniture(label, in_article[parent]))
        in_article.append(in_article[parent] or label.split(" ")[0] in ("article", "main"))
    return shown, in_article


@lru_cache(maxsize=4096)
def wrap_page(page: str, reference: str, slots: tuple[Slot, ...]) -> Wrapper:
    """Where a page has its main text, given what its host's pages put into the reference tree.

    Text that varies between pages is content, text that stays is template.  The main
    region is the deepest container with all of the varying text.  Its nodes are
    content unless they are furniture.  If the region's largest node is itself constant,
    the pages are copies and nothing counts as template.
    """
    nodes, (shown, _) = read_tree(reference), _places(reference)
    weight = [0] * len(nodes.labels)
    fixed = {}
    largest = max((slot for slot in slots if shown[slot[0]]), key=lambda slot: slot[3] - slot[4], default=None)
    for node, pages, same, _, _, text in slots:
        if pages >= LEAST_PAGES and same >= TEMPLATE_SHARE * pages:
            fixed[node] = text
    if largest is not None and largest[0] in fixed:
        fixed.clear()
    for node, pages, same, size, links, _ in slots:
        # A headline that most pages share still varies on the others.
        if shown[node] and (node not in fixed or same < pages):
            while True:
                weight[node] += size - links
                if not node:
                    break
                node = nodes.parents[node]
    region = 0
    while True:
        inner = max(nodes.children[region], key=weight.__getitem__, default=None)
        if inner is None or nodes.labels[inner].split(" ")[0] not in CONTAINERS or not weight[inner] or weight[inner] < weight[0]:
            break
        region = inner
    partners = align_trees(page, reference)
    own, (own_shown, in_article) = read_tree(page), _places(page)
    inside = [partners.get(0) == region]
    for node in range(1, len(own.labels)):
        inside.append(inside[own.parents[node]] or partners.get(node) == region)
    # A page laid out unlike its host's other pages has no main region: all but furniture is kept.
    anywhere = not any(inside)
    return Wrapper(frozenset(node for node in range(len(own.labels)) if own_shown[node] and (inside[node] or anywhere)),
                   {node: fixed[partner] for node, partner in partners.items() if partner in fixed}, in_article)


def _filled(blocks: list[Block]) -> dict[int, list[int]]:
    """Digest, characters and linked characters of what a page puts into each node; node 0 is always there."""
    filled: dict[int, list[int]] = {0: [0, 0, 0]}
    for node, text, linked in blocks:
        slot = filled.setdefault(node, [0, 0, 0])
        slot[0] = zlib.crc32(text.encode("utf-8", "replace"), slot[0])
        slot[1] += len(text)
        slot[2] += linked
    return filled


def main_text(blocks: list[Block], wrapper: Wrapper) -> str:
    """The page's content blocks, without those that repeat the template's text.

    Outside an article element, a node that is mostly links on this page is a menu.
    """
    kept = {node for node, (text, size, linked) in _filled(blocks).items()
            if node in wrapper.content and wrapper.template.get(node) != text and (wrapper.in_article[node] or linked <= MOSTLY_LINKS * size)}
    return "\n".join([block.text for block in blocks if block.node in kept])


def _host() -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _read_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page puts into each node of its tree, summed over equal rows."""
    for rows in bounded_slices(batches, "html"):
        sums: dict[tuple[str, str, int, int], list[int]] = {}
        for host, source in zip(rows.column("host").to_pylist(), rows.column("html").to_pylist()):
            tree, blocks = parse_page(source or "")
            for node, (content, size, linked) in _filled(blocks).items():
                total = sums.setdefault((host, tree, node, content), [0, 0, 0])
                total[0] += 1
                total[1] += size
                total[2] += linked
        keys, values = zip(*sums.items())
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*zip(*keys), *zip(*values))], names=["host", "tree", "node", "content", "pages", "size", "linked"])


def _move_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace nodes of a page's tree by their partners in the reference tree of the host."""
    for batch in batches:
        moved = [align_trees(tree, reference).get(node) for tree, reference, node in zip(*(batch.column(c).to_pylist() for c in ("tree", "reference", "node")))]
        yield batch.select(["host", "content", "pages", "size", "linked"]).append_column("node", pa.array(moved, pa.int64()))


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host: its commonest tree and what all its pages put into the nodes of that tree.

    Every page counts.  Counts are summed within tasks first, so a host with a third of
    all pages is spread over the tasks until only one row per node is left.
    """
    spark = pages.sparkSession
    path = work_path(spark, "page_slots")
    counted = "host string, tree string, node long, content long, pages long, size long, linked long"
    pages.select(_host().alias("host"), "html").mapInArrow(_read_slots, counted).groupBy("host", "tree", "node", "content").agg(
        *(F.sum(name).alias(name) for name in ("pages", "size", "linked"))).write.parquet(path)
    slots = spark.read.parquet(path)
    trees = slots.filter("node = 0").groupBy("host", "tree").agg(F.sum("pages").alias("pages"))
    references = trees.groupBy("host").agg(F.max_by("tree", F.struct("pages", "tree")).alias("reference"))
    moved = slots.join(references, "host").mapInArrow(_move_slots, "host string, content long, pages long, size long, linked long, node long").filter("node is not null")
    by_text = moved.groupBy("host", "node", "content").agg(*(F.sum(name).alias(name) for name in ("pages", "size", "linked")))
    by_node = by_text.groupBy("host", "node").agg(F.sum("pages").alias("pages"), F.max("pages").alias("same"), F.max_by("content", F.struct("pages", "content")).alias("text"),
                                                   F.sum("size").alias("size"), F.sum("linked").alias("linked"))
    gathered = by_node.groupBy("host").agg(F.sort_array(F.collect_list(F.array("node", "pages", "same", "size", "linked", "text"))).alias("slots"))
    return references.join(gathered, "host")


def extract_content(pages: DataFrame) -> DataFrame:
    """The main text of every page: one line per block, in page order.

    Character references are decoded and white space within a block becomes one space.
    A null or empty page has an empty text.  Pages without a host are treated as pages
    of one host.  Repeated rows get equal results; columns other than ``page_id``,
    ``url`` and ``html`` are ignored.
    """
    spark = pages.sparkSession
    path = work_path(spark, "page_wrappers")
    learn_wrappers(pages).write.parquet(path)
    wrappers = spark.read.parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "html"):
            texts = []
            for source, reference, slots in zip(*(rows.column(c).to_pylist() for c in ("html", "reference", "slots"))):
                tree, blocks = parse_page(source or "")
                texts.append(main_text(blocks, wrap_page(tree, reference, tuple(map(tuple, slots)))))
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    found = pages.select("page_id", "url", "html", _host().alias("host")).join(wrappers, "host").select("page_id", "url", "html", "reference", "slots")
    return found.mapInArrow(extract, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_content(spark.read.parquet(f"{base_dir}/pages.parquet"))
