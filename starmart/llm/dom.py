"""Parse HTML into a tree of visible block elements, removing boilerplate identified by markup."""

import re
from collections.abc import Container
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Text content elements, as opposed to layout elements.
PROSE_TAGS = HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption caption".split()
)

_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog search".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        """address article center details div fieldset hgroup legend main section summary
    table tbody td tfoot th thead tr""".split()
    )
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Start tag -> (open tags it implicitly closes, ancestor tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tokens in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr
    masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup
    promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)

# Classes with these prefixes describe an element's state or topic, not its role in the page.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(has|with|without|no|is|tag|category)[-_]")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Generic elements nested deeper than this are flattened into their parents, as in browsers.
_MAX_DEPTH = 64
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.7

# Structural signature of a subtree: its label and the distinct shapes of its children.
Shape = tuple[str, tuple["Shape", ...]]


class Element(NamedTuple):
    """A block element. Its ``children`` are elements and text blocks, in document order."""

    tag: str
    shape: Shape
    children: tuple["Element | str", ...]
    holds_landmark: bool


def parse_page(html: str | None) -> Element:
    """Parse possibly malformed HTML into a tree. Null or empty input returns an empty tree."""
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    root = builder.root
    return _finalize_node(root, root.chars - root.link_chars) or Element(
        "body", ("body", ()), (), False
    )


@dataclass(slots=True)
class _Node:
    """A mutable element used during parsing. Its counts exclude boilerplate descendants."""

    tag: str
    kind: str = ""
    label: str = ""
    is_furniture: bool = False
    is_hidden: bool = False
    children: list = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_title: bool = False


class _TreeBuilder(HTMLParser):
    """Tracks open block and hidden elements on a stack. Inline elements only contribute text."""

    def __init__(self) -> None:
        super().__init__()
        self.root = _Node("", "body", "body", holds_title=True)
        self._open, self._text = [self.root], []
        self._link_depth: int | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        is_block = tag in _BLOCK_TAGS or "-" in tag
        if is_block:
            self._close_implied(tag)
        parent = self._open[-1]
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not parent.is_hidden:
                self._end_block()
        elif parent.is_hidden or tag in _INVISIBLE_TAGS or _is_hidden(attributes):
            if len(self._open) < 2 * _MAX_DEPTH or not parent.is_hidden:
                self._open.append(_Node(tag, is_hidden=True))
        elif is_block:
            self._end_block()
            node = self._describe(tag, attributes)
            is_generic = not node.is_furniture and node.kind not in ("article", "main")
            if len(self._open) < _MAX_DEPTH * (1 if is_generic else 2):
                parent.children.append(node)
                self._open.append(node)
        elif tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
            parent.links += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        if (
            not self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())
            and tag in _BLOCK_TAGS
        ):
            self._end_block()

    def handle_data(self, data: str) -> None:
        node = self._open[-1]
        if not node.is_hidden:
            self._text.append(data)
            num_chars = len(data.strip())
            node.chars += num_chars
            if self._link_depth is not None:
                node.link_chars += num_chars

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip marked sections as browsers do. The base class raises on all but a few types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if _INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._close_from(1)
        self._end_block()

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Node:
        names = [
            *attributes.get("class", "").split(),
            *attributes.get("id", "").split(),
        ]
        role = attributes.get("role", "")
        hints = [
            role,
            tag,
            *(name for name in names if not _MODIFIER_PREFIX_PATTERN.match(name)),
        ]
        tokens = {
            token.lower() for token in _NAME_TOKEN_PATTERN.findall(" ".join(hints))
        }
        kind = role if role in ("article", "main") else tag
        # A header inside the article contains its title. Any other header is site boilerplate.
        is_site_header = "header" in tokens and not tokens & {
            "article",
            "entry",
            "post",
            "story",
        }
        is_site_header &= not any(
            node.kind in ("article", "main") for node in self._open
        )
        is_boilerplate_tag = tag in _BOILERPLATE_TAGS and tag != "header"
        is_boilerplate = (
            is_site_header
            or is_boilerplate_tag
            or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        label = f"{kind}.{re.sub(r'[0-9]+', '', names[0])}" if names else kind
        return _Node(
            tag, kind, label, is_boilerplate, holds_title=kind in ("h1", "main")
        )

    def _close_implied(self, tag: str) -> None:
        current_tag = self._open[-1].tag
        if current_tag == "p" or (current_tag in HEADING_TAGS and tag in PROSE_TAGS):
            self._close_from(len(self._open) - 1)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])

    def _close(self, tags: Container[str], boundary_tags: Container[str]) -> bool:
        """Close the innermost open element in ``tags``, unless a boundary tag is reached first."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                self._close_from(depth)
                return True
            if self._open[depth].tag in boundary_tags:
                break
        return False

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            if not self._open[-1].is_hidden:
                self._end_block()
            node, parent = self._open.pop(), self._open[-1]
            parent.holds_title |= node.holds_title
            if node.holds_title or not node.is_furniture:
                parent.chars += node.chars
                parent.link_chars += node.link_chars
                parent.links += node.links
        if self._link_depth is not None and self._link_depth > depth:
            self._link_depth = None

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            next(
                node for node in reversed(self._open) if not node.is_hidden
            ).children.append(text)
        self._text.clear()


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )


def _finalize_node(node: _Node, page_chars: int) -> Element | None:
    """Convert a node to an ``Element``, or return None for boilerplate, menus and empty nodes.

    A node that wraps the whole article is not treated as boilerplate or as a menu.
    """
    wraps_article = node.holds_title and 2 * (node.chars - node.link_chars) > page_chars
    is_menu = (
        node.links >= _MENU_LINKS and node.link_chars > _MENU_LINK_SHARE * node.chars
    )
    if node.is_furniture and not wraps_article:
        return None
    finalized = (
        child if isinstance(child, str) else _finalize_node(child, page_chars)
        for child in node.children
    )
    children = tuple(child for child in finalized if child)
    elements = [child for child in children if isinstance(child, Element)]
    has_landmark = node.kind in ("article", "main") or any(
        child.holds_landmark for child in elements
    )
    all_children_kept = len(children) == len(node.children)
    if not children or (
        is_menu and all_children_kept and not has_landmark and not node.holds_title
    ):
        return None
    shape = node.label, tuple(dict.fromkeys(child.shape for child in elements))
    return Element(node.kind, shape, children, has_landmark)
