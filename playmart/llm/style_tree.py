"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged: containers with the same path from the root become one node of the
site tree. A node is important if its child layout or its text varies across pages, with both
measured by entropy. Low-importance subtrees are pruned from every page.

The tree is a table keyed by a hash of host and path, and is built by aggregation, so no task has to
hold an entire host, regardless of its page count.

Entropy cannot distinguish reader comments or rotating ads from an article, and gives no signal for
single-page hosts. Markup hints and link density therefore also contribute to a subtree's score.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playmart.llm.frames import Workspace, text_or_empty
from playmart.llm.markup import Node, parse_page
from playmart.operators.joins import lookup_join

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot"
    " footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo"
    " related replies reply respond responses search share sharing side sidebar signup social sponsor"
    " sponsored subscribe tags toolbar topbar widget".split()
)
_HEADER_WORDS = {"banner", "header", "masthead", "nav", "navbar", "topbar"}
# Classes such as "has-sidebar" or "tag-social" describe page state rather than a page region.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|no|with|without|tag|category)[-_]\S*"
)
# A token may have a numeric suffix, as in "ad2". Letters mixed with digits, as in "c3ad9", are ignored.
_NAME_TOKEN_PATTERN = re.compile(r"(?<![a-z0-9])([a-z]+)[0-9]*(?![a-z0-9])")
_LETTERS = re.compile(r"[a-z]+")
# Siblings with the same signature get separate nodes up to this limit; the rest share a node.
_MAX_DISTINCT_SIBLINGS = 16
# Maximum contribution of layout entropy to a subtree's importance.
_PRESENTATION_WEIGHT = 0.25
# Minimum fraction and number of a node's pages that must contain a block for it to count as template text.
_TEMPLATE_SHARE, _TEMPLATE_PAGES = 0.9, 5

_OUTLINE_SCHEMA = "version bigint, nodes array<struct<node bigint, style int, blocks array<struct<feature int, size int>>>>"


class _SiteNodeStats(NamedTuple):
    """Site-level statistics for a node; see :func:`_merge_outlines`."""

    presentation: float
    content: float
    volume: int
    template: Sequence[int] | None


def extract_main_texts(pages: DataFrame, min_importance: float = 0.5) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for every row of ``(page_id, url, html)``.

    A subtree is pruned if its importance is below ``min_importance`` times that of the page's main
    text. Blocks are joined with newlines, and a line break ends a block. Null or empty HTML yields
    empty text. A page without a host is treated as its own site. Duplicate pages count once in the
    tree, but every input row is returned, including duplicates and rows with a null id.
    """
    pages = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    pages = pages.withColumns(
        {
            "page": F.xxhash64(*pages.columns),
            "site": _site_key(F.col("url"), F.col("html")),
        }
    )
    workspace = Workspace(pages.sparkSession)
    outlines = workspace.save(_build_outlines(pages))
    tree = workspace.save(_merge_outlines(outlines))
    page_nodes = outlines.select("page", F.explode("nodes.node").alias("node"))
    stats_agg = F.collect_set(F.struct("node", *_SiteNodeStats._fields)).alias("known")
    page_stats = workspace.save(
        lookup_join(page_nodes, tree, "node", "inner").groupBy("page").agg(stats_agg)
    )
    workspace.keep_only(page_stats)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, 500)
            for batch in batches
            for start in range(0, len(batch), 500)
        ):
            texts = []
            for (nodes, keys), entries in zip(
                _parse_pages(rows), rows["known"].to_pylist()
            ):
                stats_by_key = {
                    entry.pop("node"): _SiteNodeStats(**entry)
                    for entry in entries or ()
                }
                node_stats = [
                    stats_by_key.get(key)
                    or _SiteNodeStats(0, 1, _text_length(node), None)
                    for node, key in zip(nodes, keys)
                ]
                texts.append(_extract_main_text(nodes, node_stats, min_importance))
            yield rows.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    schema = pages.select("page_id", "url", F.col("html").alias("text")).schema
    # Force a shuffle join: the stats grow with the pages, but are so small on disk that Spark would broadcast them.
    pages_with_stats = pages.join(page_stats.hint("shuffle_hash"), "page", "left").drop(
        "page"
    )
    return pages_with_stats.mapInArrow(extract_batches, schema).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _site_key(url: Column, html: Column) -> Column:
    host = F.lower(
        F.regexp_extract(url, r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )
    return F.when(host != "", F.xxhash64(host)).otherwise(F.xxhash64(html))


def _merge_outlines(outlines: DataFrame) -> DataFrame:
    """Return ``(node, presentation, content, volume, template)`` for nodes on multiple distinct pages.

    ``presentation`` is the entropy of a node's layouts across its pages. ``content`` is 1 minus the
    length-weighted mean entropy of its blocks across its pages: 1 if each page has unique text, and
    near 0 if all have the same. Entropies use the page count plus one as the log base, so small
    samples count as weaker evidence. ``volume`` is the total length of the node's distinct blocks,
    and ``template`` lists the blocks that appear on nearly all of its pages.
    """
    page_nodes = outlines.select("version", F.inline("nodes"))
    n = F.col("n")
    layouts = (
        page_nodes.groupBy("node", "version")
        .agg(F.min("style").alias("style"))
        .groupBy("node", "style")
        .agg(F.count("*").alias("n"))
        .groupBy("node")
        .agg(
            F.sum(n).alias("n_pages"),
            (F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)).alias("of_layouts"),
        )
        .where(F.col("n_pages") > 1)
    )
    blocks = (
        page_nodes.select("node", "version", F.inline("blocks"))
        .groupBy("node", "feature", "size")
        .agg(F.count_distinct("version").alias("n"))
    )
    size = F.col("size")
    text_stats = blocks.groupBy("node").agg(
        (F.sum(n * size * F.log(n)) / F.sum(n * size)).alias("of_text"),
        F.sum(size).alias("volume"),
    )
    templates = (
        lookup_join(blocks.where(n >= _TEMPLATE_PAGES), layouts, "node", "inner")
        .where(n >= _TEMPLATE_SHARE * F.col("n_pages"))
        .groupBy("node")
        .agg(F.collect_list("feature").alias("template"))
    )
    normalizer = F.log(F.col("n_pages") + 1)
    return (
        layouts.join(text_stats, "node", "left")
        .join(templates, "node", "left")
        .select(
            "node",
            F.round(F.col("of_layouts") / normalizer, 6).alias("presentation"),
            F.round(1 - F.coalesce("of_text", F.lit(0.0)) / normalizer, 6).alias(
                "content"
            ),
            F.coalesce("volume", F.lit(0)).alias("volume"),
            "template",
        )
    )


def _build_outlines(pages: DataFrame) -> DataFrame:
    """Hash each page's nodes, layouts and blocks into an outline. Duplicate pages share a ``version``."""
    outline_type = to_arrow_type(DataType.fromDDL(_OUTLINE_SCHEMA))

    def build_outline(nodes: list[Node], keys: list[int]) -> tuple:
        features = [
            list(map(_feature_and_size, node.blocks.values())) for node in nodes
        ]
        styles = [_short_hash(" ".join(node.layout).encode()) for node in nodes]
        content_features = [
            node_features
            for node_features, prior in zip(features, _compute_content_priors(nodes))
            if prior
        ]
        return xxhash.xxh3_64_intdigest(repr(content_features).encode()) >> 1, list(
            zip(keys, styles, features)
        )

    def outline_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, 500)
            for batch in batches
            for start in range(0, len(batch), 500)
        ):
            outlines = pa.array(
                [build_outline(nodes, keys) for nodes, keys in _parse_pages(rows)],
                outline_type,
            )
            yield pa.RecordBatch.from_struct_array(outlines).append_column(
                "page", rows["page"]
            )

    return pages.select("page", "site", "html").mapInArrow(
        outline_batches, f"{_OUTLINE_SCHEMA}, page bigint"
    )


def _feature_and_size(block: str) -> tuple[int, int]:
    """Return a block's hash and byte length, ignoring digits so dates and counters do not count as new text."""
    raw = block.encode()
    without_digits = raw.translate(None, b"0123456789")
    # A block that is mostly digits is numeric data, such as a table cell, so keep it unchanged.
    normalized = without_digits if 2 * len(without_digits) > len(raw) else raw
    return _short_hash(normalized), len(normalized)


def _short_hash(data: bytes) -> int:
    return xxhash.xxh32_intdigest(data) - 2**31


def _parse_pages(rows: pa.RecordBatch) -> Iterator[tuple[list[Node], list[int]]]:
    """Yield each page's container nodes and their keys in the site tree."""
    for site, html in zip(rows["site"].to_pylist(), rows["html"]):
        nodes = parse_page(html.as_buffer().to_pybytes().decode(errors="replace"))
        keys, sibling_counts = [site], Counter()
        for node in nodes[1:]:
            group = node.parent, _node_signature(node)
            sibling_counts[group] = min(
                sibling_counts[group] + 1, _MAX_DISTINCT_SIBLINGS
            )
            keys.append(
                xxhash.xxh3_64_intdigest(
                    f"{keys[node.parent]} {group[1]} {sibling_counts[group]}".encode()
                )
                >> 1
            )
        yield nodes, keys


def _node_signature(node: Node) -> str:
    return " ".join(
        [node.tag, *_LETTERS.findall(_STATE_CLASS_PATTERN.sub("", node.names))]
    )


def _text_length(node: Node) -> int:
    return sum(map(len, node.blocks.values()))


def _sum_subtrees(nodes: list[Node], values: list[float]) -> list[float]:
    totals = list(values)
    for idx in range(len(nodes) - 1, 0, -1):
        totals[nodes[idx].parent] += totals[idx]
    return totals


def _is_declared_main(node: Node) -> bool:
    return node.tag in ("article", "main") or not {"main", "articlebody"}.isdisjoint(
        node.names.split()
    )


def _compute_content_priors(nodes: list[Node]) -> list[float]:
    """Score how likely each node's own text is to be article content, using only this page.

    A subtree with a title and most of the text is an article wrapper regardless of boilerplate hints,
    as is one with the only title, unless it is a header. A header is boilerplate unless it contains
    the title and is inside an element marked up as main content.
    """
    non_link_sizes = [max(_text_length(node) - node.n_linked, 0) for node in nodes]
    subtree_sizes = _sum_subtrees(nodes, non_link_sizes)
    title_counts = _sum_subtrees(nodes, [node.has_title for node in nodes])
    n_blocks = _sum_subtrees(
        nodes,
        [len(node.blocks) if size else 0 for node, size in zip(nodes, non_link_sizes)],
    )
    in_boilerplate, in_main = [False], [False]
    for idx, node in enumerate(nodes[1:], 1):
        words = [
            node.tag,
            *_NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", node.names)),
        ]
        has_boilerplate_hint = (
            node.tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        has_boilerplate_hint |= "header" in words and not (
            in_main[node.parent] and title_counts[idx]
        )
        has_all_titles = title_counts[idx] == title_counts[
            0
        ] and _HEADER_WORDS.isdisjoint(words)
        is_wrapper = (
            title_counts[idx]
            and n_blocks[idx] > 2
            and (has_all_titles or subtree_sizes[idx] > 0.8 * subtree_sizes[0])
        )
        in_boilerplate.append(
            in_boilerplate[node.parent]
            or node.hidden
            or (has_boilerplate_hint and not is_wrapper)
        )
        in_main.append(in_main[node.parent] or _is_declared_main(node))
    return [
        (
            0.0
            if is_boilerplate
            else (
                1.0 if is_main and node.has_title else size / max(_text_length(node), 1)
            )
        )
        for node, size, is_boilerplate, is_main in zip(
            nodes, non_link_sizes, in_boilerplate, in_main
        )
    ]


def _extract_main_text(
    nodes: list[Node], node_stats: list[_SiteNodeStats], min_importance: float
) -> str:
    """Prune low-importance subtrees, always keeping the main content node, where the site has most of its text."""
    priors = _compute_content_priors(nodes)
    sizes = [_text_length(node) * (prior > 0) for node, prior in zip(nodes, priors)]
    scores = [prior * stats.content for prior, stats in zip(priors, node_stats)]
    title_counts = _sum_subtrees(nodes, [node.has_title for node in nodes])
    in_titled_article = [False]
    for node, n_titles in zip(nodes[1:], title_counts[1:]):
        in_titled_article.append(
            in_titled_article[node.parent] or (node.tag == "article" and n_titles > 0)
        )

    def rank_candidate(idx: int) -> tuple[bool, float]:
        follows_title = nodes[idx].has_title and len(nodes[idx].blocks) > 2
        return in_titled_article[idx], node_stats[idx].volume * scores[idx] ** 2 * (
            3 if follows_title else 1
        )

    candidates = [
        idx for idx, size in enumerate(sizes) if size and priors[idx] >= min_importance
    ]
    if not candidates:
        return ""
    main_path = _path_to_root(nodes, max(candidates, key=rank_candidate))
    threshold = min_importance * scores[main_path[0]]
    weighted_scores = _sum_subtrees(
        nodes, [size * importance for size, importance in zip(sizes, scores)]
    )
    keep_subtree = dict.fromkeys(main_path, True)
    for idx, size in enumerate(_sum_subtrees(nodes, sizes)):
        content = weighted_scores[idx] / max(size, 1)
        importance = (
            content
            + (1 - content) * _PRESENTATION_WEIGHT * node_stats[idx].presentation
        )
        keep_subtree.setdefault(
            idx, importance >= threshold and keep_subtree.get(nodes[idx].parent)
        )
    keep_mask = [
        bool(keep_subtree[idx] and size) and scores[idx] >= threshold
        for idx, size in enumerate(sizes)
    ]

    article_nodes = {_find_article_root(nodes, keep_mask, main_path)}
    blocks = {}
    for idx, (node, stats) in enumerate(zip(nodes, node_stats)):
        if node.parent in article_nodes:
            article_nodes.add(idx)
        if idx in article_nodes and keep_mask[idx]:
            # Low variation means the pages are near duplicates, so shared blocks are content, not template.
            template = (
                set(stats.template or ()) if stats.content >= min_importance else ()
            )
            for position, text in node.blocks.items():
                if not template or _feature_and_size(text)[0] not in template:
                    blocks[position] = text
    return "\n".join(blocks[position] for position in sorted(blocks))


def _path_to_root(nodes: list[Node], idx: int) -> list[int]:
    path = [idx]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path


def _find_article_root(
    nodes: list[Node], keep_mask: list[bool], main_path: list[int]
) -> int:
    """Find the lowest common ancestor of the main content node and a title, or its enclosing ``<article>``.

    A subtree with same-signature siblings is only a section and is skipped. Without a title, fall back
    to the last heading at or before the main content node, or else to that node itself.
    """
    is_title = [node.has_title and keep for node, keep in zip(nodes, keep_mask)]
    if not any(is_title):
        heading_nodes = (
            idx
            for idx in range(main_path[0], -1, -1)
            if keep_mask[idx] and not {"h2", "h3"}.isdisjoint(nodes[idx].layout)
        )
        is_title[next(heading_nodes, main_path[0])] = True
    title_counts = _sum_subtrees(nodes, is_title)
    candidates = [idx for idx in main_path if title_counts[idx]]
    sibling_counts = Counter(
        (node.parent, _node_signature(node))
        for node, n_kept in zip(nodes, _sum_subtrees(nodes, keep_mask))
        if n_kept
    )
    articles = [idx for idx in candidates if nodes[idx].tag == "article"]
    return (
        articles
        or [
            idx
            for idx in candidates
            if sibling_counts[nodes[idx].parent, _node_signature(nodes[idx])] == 1
        ]
    )[0]
