"""Parse a web page into a tree of block elements, flagging boilerplate in `Node.furniture`.

Inline markup such as `<b>` or `<span>` creates no node; its text merges into the enclosing block.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# HTML elements grouped by layout and parsing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_NON_PROSE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Start tags that implicitly close an open element: tag -> (tags to close, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, _BLOCK_TAGS),
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner comment complementary contentinfo dialog form menu menubar
    navigation search""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class prefixes that describe an element's topic or layout, as in "tag-cookies".
_MODIFIERS = frozenset("category has is no tag with without".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Headings that introduce a boilerplate section, such as "3 Comments".
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*((readers?'? )?comments?|replies|responses|advertisement|related \w+)[\W\d]*",
    re.I,
)
# Numeric character references that could exceed Python's digit limit for int conversion.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Node:
    """A block element, or a text node if `tag` is empty. Counts initially exclude descendants."""

    tag: str
    parent: "Node | None" = None
    classes: str = ""
    furniture: bool = False
    is_article: bool = False
    text: str = ""
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, body first. Tolerates malformed or deeply nested HTML."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    builder.close()
    return builder.nodes


class _OpenElement(NamedTuple):
    """An element that is still open, with the parser state that applies to its text."""

    tag: str
    block: Node
    in_link: bool = False
    in_article: bool = False
    muted: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body")]
        self._open = [_OpenElement("", self.nodes[0])]
        self._open_tags = Counter()
        self._run: list[str] = []
        self._linked: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._open[-1].muted:
                self._end_run()
            return
        self._close_implied(tag)
        _, block, in_link, in_article, skip_text = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_boilerplate = _is_boilerplate(tag, attributes, in_article)
        skip_text = skip_text or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            # In a sentence or code block a class describes the text; elsewhere it can mark a widget.
            skip_text = skip_text or (
                is_boilerplate and block.tag not in ("p", "pre") and not self._run
            )
        elif not skip_text:
            self._end_run()
            block = self._add(
                Node(tag, block, attributes.get("class", ""), is_boilerplate)
            )
            block.is_article = tag == "article" or attributes.get("role") == "article"
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._open.append(
            _OpenElement(tag, block, in_link, in_article or block.is_article, skip_text)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_tags = HEADINGS if tag in HEADINGS else {tag}
        self._close(
            target_tags,
            () if tag in _BLOCK_TAGS or tag in _NON_PROSE_TAGS else _BLOCK_TAGS,
        )

    def handle_data(self, data: str) -> None:
        innermost = self._open[-1]
        if not innermost.muted and (self._run or not data.isspace()):
            self._run.append(data)
            if innermost.in_link:
                self._linked.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse `<![...>` as a comment, as HTML specifies; the base class would raise."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, dropping any truncated tag or comment at the end of the input."""
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_run()

    def _close_implied(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close({"p"}, _NON_PROSE_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, target_tags: set[str], boundary_tags: set[str]) -> None:
        """Close the innermost element in `target_tags`, unless a boundary tag is open inside it."""
        if not any(map(self._open_tags.get, target_tags)):
            return
        depth = len(self._open) - 1
        while self._open[depth].tag not in target_tags:
            if self._open[depth].tag in boundary_tags:
                return
            depth -= 1
        if self._open[-1].block is not self._open[depth - 1].block:
            self._end_run()
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            text_node = self._add(
                Node("", self._open[-1].block, text=text, chars=len(text))
            )
            text_node.tags = text_node.links = len(self._linked)
            text_node.link_chars = min(
                len(" ".join("".join(self._linked).split())), len(text)
            )
            container = text_node.parent.parent
            if (
                text_node.parent.tag in HEADINGS
                and container.parent
                and len(container.children) == 1
            ):
                container.furniture |= text_node.parent.tag != "h1" and bool(
                    _BOILERPLATE_HEADING_PATTERN.fullmatch(text)
                )
        self._run, self._linked = [], []

    def _add(self, node: Node) -> Node:
        node.parent.children.append(node)
        self.nodes.append(node)
        return node


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    """Return whether the markup indicates boilerplate. An article's own header is content."""
    if attributes.get("role") in _BOILERPLATE_ROLES:
        return True
    # Ignore heading ids, which are usually generated from the heading text.
    names = attributes.get("class", "").split()
    names += [] if tag in HEADINGS else attributes.get("id", "").split()
    words = set()
    for name in names:
        parts = [part.lower() for part in _NAME_WORD_PATTERN.findall(name)]
        if _MODIFIERS.isdisjoint(parts[:-1]):
            words.update(parts)
    indicators = (words & _BOILERPLATE_WORDS) | ({tag} & _BOILERPLATE_TAGS)
    if in_article or tag in HEADINGS or words & _ARTICLE_WORDS:
        indicators.discard("header")
    return bool(indicators)
