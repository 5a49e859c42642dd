"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

Content has many characters per tag and few links. Each node is scored with this density and with
the sum of its children's densities. The node with the highest sum is the main content node. The
minimum density on its path to the body is the threshold other nodes must reach to be included.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from insightmill.llm.batches import map_slices, sanitize_text
from insightmill.llm.page_tree import HEADINGS, Node, parse_page

# Without CSS classes to compare, a sibling must reach this fraction of the content node's density
# and density sum to count as part of the article.
_MIN_PEER_RATIO = 0.35
_WRAPPER_TEXT_RATIO = 0.8
_HEADLINE_WEIGHT = 4
_CONTAINER_TAGS = frozenset({"div", "section", "ul", "ol"})
_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}


def main_text(html: Column | str) -> Column:
    """Extract the article from a full page, one block per line, with character references decoded.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and comments are removed.
    Whitespace within a block collapses to one space, and `<br>` ends a block. Malformed markup is
    parsed on a best-effort basis. Null, empty or boilerplate-only pages yield an empty string.
    Unmarked boilerplate may be included if it outweighs the article.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_article_text(page) for page in pages.to_pylist()], pa.string()
        )

    return map_slices(sanitize_text(html), extract_batch, "string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace `html` with its main `text`, overwriting any existing `text`. Does not shuffle."""
    return pages.withColumn("text", main_text("html")).drop("html")


def _extract_article_text(html: str) -> str:
    nodes = parse_page(html)
    semantic_root = _resolve_boilerplate(nodes)
    _compute_densities(nodes)
    content_node = _find_content_node(
        semantic_root if semantic_root.density_sum else nodes[0]
    )
    path = [content_node, *_ancestors(content_node)]
    threshold = min(node.density for node in path)
    selected = _select_article_parts(path, threshold)
    path_nodes = set(path)
    for node in nodes:
        if node.parent in selected and not node.furniture:
            if node in path_nodes or not _is_link_list(node, threshold):
                selected.add(node)
    return "\n".join(node.text for node in nodes if node.text and node in selected)


def _resolve_boilerplate(nodes: list[Node]) -> Node:
    """Unflag wrappers, propagate boilerplate flags to descendants and return the semantic root.

    The semantic root is the longest article with a headline, falling back to `<main>` and then the
    body. A wrapper contains either the semantic root, or a headline and nearly all non-link text.
    """
    prose_chars, with_headline = Counter(), set()
    for node in reversed(nodes[1:]):
        prose_chars[node.parent] += prose_chars[node] + node.chars - node.link_chars
        if node.tag == "h1" or node in with_headline:
            with_headline.add(node.parent)
    articles = (node for node in nodes if node.is_article and node in with_headline)
    main = next((node for node in nodes if node.tag == "main"), nodes[0])
    semantic_root = max(articles, key=prose_chars.__getitem__, default=main)
    for wrapper in (semantic_root, *_ancestors(semantic_root)):
        wrapper.furniture = False
    for node in nodes[1:]:
        is_wrapper = (
            node in with_headline
            and prose_chars[node] > _WRAPPER_TEXT_RATIO * prose_chars[nodes[0]]
        )
        is_boilerplate = node.furniture and (node.tag == "header" or not is_wrapper)
        node.furniture = is_boilerplate or node.parent.furniture
    return semantic_root


def _compute_densities(nodes: list[Node]) -> None:
    """Aggregate the counts of each subtree, then set its density and density sum.

    Boilerplate counts as link text and has zero density, so it can never be the content node.
    """
    for node in reversed(nodes[1:]):
        if node.furniture:
            node.link_chars = node.chars
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links
        node.parent.tags += node.tags + bool(node.tag)
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        if node.chars and not node.furniture:
            node.density = _composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density


def _composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, penalised for links in the node and in the whole page."""
    chars = node.chars
    link_chars = node.link_chars
    tags = max(node.tags, 1)
    inverse_link_ratio = chars / max(link_chars, 1) * tags / max(node.links, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    return (
        chars
        / tags
        * math.log(inverse_link_ratio, math.log(max(link_penalty, 1) + math.e))
    )


def _find_content_node(root: Node) -> Node:
    """Return the element with the highest density sum, or its parent if it is a prose block.

    Paragraphs directly under a headline are boosted so long unmarked comments do not outscore them.
    """

    def score_node(node: Node) -> float:
        tag_counts = Counter(child.tag for child in node.children)
        return node.density_sum * (
            _HEADLINE_WEIGHT if tag_counts["h1"] and tag_counts["p"] > 1 else 1
        )

    best_node = max(
        (node for node in _iter_content_nodes(root) if node.tag), key=score_node
    )
    return best_node.parent if best_node.tag in _PROSE_TAGS else best_node


def _select_article_parts(path: list[Node], threshold: float) -> set[Node]:
    """Return the article's subtrees, given the `path` from the content node up to the body.

    Use the enclosing article element if there is one. Otherwise combine the content node with its
    headline and with similar siblings along the path that reach the threshold.
    Nodes before the headline are excluded.
    """
    if article := next((node for node in path if node.is_article), None):
        return {article, *_find_missing_headline(article, {article})}
    content_node = article_root = path[0]
    parts, seen_headline = {content_node}, False
    for node in path[:-1]:
        siblings = [
            sibling for sibling in node.parent.children if not sibling.furniture
        ]
        if seen_headline := seen_headline or any(
            child.tag == "h1" for child in node.children
        ):
            siblings = siblings[siblings.index(node) :]
        peer_indices = [
            index
            for index, sibling in enumerate(siblings)
            if sibling is node
            or (
                sibling.density >= threshold
                and _is_similar_node(sibling, node, content_node)
            )
        ]
        selected = {*siblings[peer_indices[0] : peer_indices[-1] + 1]}
        if node is article_root and node.parent.parent:
            selected.update(
                sibling for sibling in siblings if _is_continuation(sibling, node)
            )
        selected = {
            sibling for sibling in selected if not _is_link_list(sibling, threshold)
        } - {node}
        parts |= selected
        if selected or (node is article_root and node.chars == node.parent.chars):
            article_root = node.parent
    return parts | _find_missing_headline(article_root, parts)


def _is_similar_node(sibling: Node, path_node: Node, content_node: Node) -> bool:
    if sibling.classes or path_node.classes:
        return (sibling.tag, sibling.classes) == (path_node.tag, path_node.classes)
    if {child.tag for child in sibling.children}.isdisjoint(
        c.tag for c in path_node.children
    ):
        return False
    ratios = (
        sibling.density / (content_node.density or 1),
        sibling.density_sum / (content_node.density_sum or 1),
    )
    return min(ratios) >= _MIN_PEER_RATIO


def _is_continuation(sibling: Node, part: Node) -> bool:
    """Return whether `sibling` continues the prose in `part`, regardless of its length."""
    same_markup = (sibling.tag, sibling.classes) == (part.tag, part.classes)
    return sibling.tag in _PROSE_TAGS or (
        same_markup and part.tag in ("section", "li", "dd")
    )


def _find_missing_headline(article_root: Node, parts: set[Node]) -> set[Node]:
    """Find the `<h1>` just before the article, unless the article already contains one."""
    if any(node.tag == "h1" for part in parts for node in _iter_content_nodes(part)):
        return set()
    for node in (article_root, *_ancestors(article_root)):
        preceding = (
            node.parent.children[: node.parent.children.index(node)]
            if node.parent
            else []
        )
        for sibling in reversed(preceding):
            if headline := next(
                (n for n in _iter_content_nodes(sibling) if n.tag == "h1"), None
            ):
                return {headline}
        if any(sibling.density for sibling in preceding):
            break
    return set()


def _is_link_list(node: Node, threshold: float) -> bool:
    return (
        node.tag in _CONTAINER_TAGS
        and node.density < threshold
        and 2 * node.link_chars > node.chars
    )


def _ancestors(node: Node) -> Iterator[Node]:
    while node := node.parent:
        yield node


def _iter_content_nodes(root: Node) -> Iterator[Node]:
    stack = [root]
    while stack:
        node = stack.pop()
        if not node.furniture:
            yield node
            stack += node.children
