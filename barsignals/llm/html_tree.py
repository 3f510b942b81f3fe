"""Parse a web page into a tree of block elements with text nodes as leaves.

Anything the markup identifies as non-content is dropped: scripts, styles, controls, hidden elements, and boilerplate
such as menus, ads and comments. Unmarked boilerplate is detected later using the host's wrapper.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

TEXT = "#text"
# Elements nested deeper than this still end a text block, but do not get their own node.
MAX_DEPTH = 64

# Standard HTML elements, grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption address".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup main menu nav section summary "
    "table tbody td tfoot th thead tr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
DOCUMENT_TAGS = frozenset("html head body".split())
# Maps a start tag to the open elements it implicitly closes and the ancestors that stop the search for them.
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# Boilerplate markers: tags, ARIA roles, and common keywords in classes and IDs.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_NAME_PATTERN = re.compile("article|entry|post|story", re.IGNORECASE)
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a leaf with `text`.

    Attributes:
        label: The tag plus its first class or ID, used to match nodes across pages.
        own_chars: The number of characters in this subtree that are outside links.
        is_marked: Whether the markup identifies the node as boilerplate.
    """

    tag: str
    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    own_chars: int = 0
    is_marked: bool = False

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack.extend(reversed(node.children))


def parse_page(html: str | None) -> Node:
    """Parse HTML into a tree, tolerating malformed markup. Nodes without text are dropped."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    _drop_boilerplate(builder.root, _count_chars(builder.root), in_article=False)
    return builder.root


def _count_chars(node: Node) -> int:
    node.own_chars += sum(map(_count_chars, node.children))
    return node.own_chars


def _drop_boilerplate(node: Node, page_chars: int, in_article: bool) -> None:
    content_nodes = []
    for child in node.children:
        if child.is_marked and not _wraps_article(child, page_chars):
            if "header" in child.label.lower() and (
                in_article or _ARTICLE_NAME_PATTERN.search(child.label)
            ):
                content_nodes += [
                    descendant
                    for descendant in child.walk()
                    if descendant.tag == "h1" and descendant.children
                ]
            continue
        if child.children:
            _drop_boilerplate(
                child, page_chars, in_article or child.tag in ("article", "main")
            )
        if child.text or child.children:
            content_nodes.append(child)
    node.children = content_nodes


def _wraps_article(node: Node, page_chars: int) -> bool:
    """Return whether the node contains the main content.

    Some pages are wrapped entirely in a form or in an element such as `<div class="with-sidebar">`.
    """
    tags = {descendant.tag for descendant in node.walk()}
    return "main" in tags or (
        "h1" in tags
        and ("article" in tags or "p" in tags and 2 * node.own_chars > page_chars)
    )


def _has_boilerplate_marker(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    words = _NAME_WORD_PATTERN.findall(
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    return not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    hidden_by_style = _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(hidden_by_style)
    )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body", "body")
        # Stack of open elements: (tag, block that receives its text, whether that text is skipped).
        self._open: list[tuple[str, Node, bool]] = [("body", self.root, False)]
        self._open_tags: Counter[str] = Counter()
        self._depth = 0
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr":
            self._end_text()
        elif tag in BLOCK_TAGS:
            self._start_block(tag, dict(attrs))
        elif tag not in VOID_TAGS and tag not in DOCUMENT_TAGS:
            attributes, (_, block, skip_text) = dict(attrs), self._open[-1]
            # Ignore markers inside code, where syntax highlighters emit spans with the class "comment".
            is_boilerplate = (
                attrs
                and not self._open_tags["pre"] + self._open_tags["code"]
                and _has_boilerplate_marker(tag, attributes)
            )
            self._push(
                tag,
                block,
                bool(
                    skip_text
                    or tag in IGNORED_TAGS
                    or is_boilerplate
                    or attrs
                    and _is_hidden(attributes)
                ),
            )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_text()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._link_chars += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do. The base class raises an error for unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_text()

    def _start_block(self, tag: str, attributes: dict[str, str | None]) -> None:
        self._end_text()
        if self._open_tags["p"] and not any(
            self._open_tags[name] for name in IGNORED_TAGS
        ):
            self.handle_endtag("p")
        if tag in IMPLIED_END_TAGS:
            tags_to_close, boundary_tags = IMPLIED_END_TAGS[tag]
            candidates = (
                name
                for name, _, _ in reversed(self._open[-MAX_DEPTH:])
                if name in tags_to_close or name in boundary_tags
            )
            if (nearest := next(candidates, None)) in tags_to_close:
                self.handle_endtag(nearest)
        _, block, skip_text = self._open[-1]
        if self._depth < MAX_DEPTH:
            node = Node(tag, tag, is_marked=tag in BOILERPLATE_TAGS)
            if attributes:
                names = _DIGITS_PATTERN.sub(
                    "", attributes.get("class") or attributes.get("id") or ""
                ).split()
                node.label, node.is_marked = ".".join([tag, *names[:1]])[
                    :64
                ], _has_boilerplate_marker(tag, attributes)
            block.children.append(node)
            block, self._depth = node, self._depth + 1
        self._push(tag, block, skip_text or bool(attributes) and _is_hidden(attributes))

    def _push(self, tag: str, block: Node, skip_text: bool) -> None:
        self._open.append((tag, block, skip_text))
        self._open_tags[tag] += 1

    def _pop(self) -> str:
        tag, block, _ = self._open[-1]
        if block is not self._open[-2][1]:
            self._end_text()
            self._depth -= 1
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                leaf = Node(
                    TEXT,
                    TEXT,
                    text=text,
                    own_chars=max(len(text) - self._link_chars, 0),
                )
                self._open[-1][1].children.append(leaf)
            self._pieces, self._link_chars = [], 0
