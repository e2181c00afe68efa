"""Wrapper induction: learn a site's template from its pages and use it to extract articles.

The wrapper is the union of the pages' trees, aligned by simple tree matching (Yang, 1991; Zhai and
Liu, "Web data extraction based on partial tree alignment", 2005). Text that nearly every page has
in the same slot is template text. The article is the slot where the varying text is concentrated.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from starmart.llm.dom import PROSE_TAGS, Element, Shape

_CONSTANT_SHARE = 0.8

# Share of its parent's varying text a container needs to be the article, without and with a title.
_DOMINANT_SHARE, _TITLED_SHARE = 2 / 3, 1 / 4

# Minimum pages for text to count as constant. Prose needs more, as articles may share a paragraph.
_LAYOUT_WITNESSES, _PROSE_WITNESSES = 2, 5


@dataclass(eq=False)
class Slot:
    """A wrapper node, with text statistics for its subtree across all pages.

    ``listed_chars`` counts varying text in containers that repeat within a page, such as comments.
    """

    label: str
    children: list["Slot"] = field(default_factory=list)
    pages: int = 0
    boxes: int = 0
    texts: Counter = field(default_factory=Counter)
    varying_chars: int = 0
    listed_chars: int = 0
    constant_chars: int = 0
    has_varying_title: bool = False

    def is_constant(self, text: str, pages: int, min_pages: int) -> bool:
        return self.texts[text] >= max(min_pages, _CONSTANT_SHARE * pages)


class Match(NamedTuple):
    """A shape's alignment: its slot, the matched node count and the match for each child shape."""

    slot: Slot
    size: int
    children: dict[Shape, "Match"]


class Wrapper:
    """The template learned from one site's pages. Duplicate pages are counted once."""

    def __init__(self, pages: Iterable[Element]):
        self.root = Slot("body")
        self._matches: dict[Shape, Match] = {}
        for page in dict.fromkeys(pages):
            if page.shape not in self._matches:
                self._matches[page.shape] = _insert_unmatched_nodes(
                    match_trees(self.root, page.shape), page.shape
                )
            texts_by_slot: dict[Slot, set[str]] = {}
            for element, match in _walk(page, self._matches[page.shape]):
                blocks = (child for child in element.children if isinstance(child, str))
                texts_by_slot.setdefault(match.slot, set()).update(blocks)
                match.slot.boxes += element.tag not in PROSE_TAGS or element.tag == "li"
            for slot, blocks in texts_by_slot.items():
                slot.pages += 1
                slot.texts.update(blocks)
        _update_slot_weights(self.root)

    def article(self, page: Element) -> list[str]:
        """Return the article text blocks of a training page, in document order."""
        return [
            block
            for element, match in _find_article_content(page, self._matches[page.shape])
            for block in _extract_non_template_blocks(element, match, match.slot)
        ]


def match_trees(slot: Slot, shape: Shape) -> Match:
    """Align two trees with the same root label using simple tree matching.

    Maximises the number of matched nodes while preserving ancestry and sibling order.
    """
    _, child_shapes = shape
    common_labels = {child.label for child in slot.children} & {
        label for label, _ in child_shapes
    }
    child_slots = [child for child in slot.children if child.label in common_labels]

    # Each DP cell holds the size of the best matching so far, and its pairs as a linked list.
    row = [(0, None)] * (len(child_slots) + 1)
    for child in (child for child in child_shapes if child[0] in common_labels):
        prev_row, row = row, [(0, None)]
        for index, candidate in enumerate(child_slots):
            best = max(row[index], prev_row[index + 1], key=lambda cell: cell[0])
            if candidate.label == child[0]:
                match, (size, pairs) = match_trees(candidate, child), prev_row[index]
                if size + match.size > best[0]:
                    best = size + match.size, (child, match, pairs)
            row.append(best)

    (size, pairs), children = row[-1], {}
    while pairs:
        child, children[child], pairs = pairs
    return Match(slot, size + 1, children)


def _insert_unmatched_nodes(match: Match, shape: Shape) -> Match:
    """Insert a new slot for each unmatched node of the shape, after its preceding sibling."""
    siblings, index = match.slot.children, 0
    for child in shape[1]:
        if child not in match.children:
            match.children[child] = Match(Slot(child[0]), 0, {})
            siblings.insert(index, match.children[child].slot)
        index = (
            siblings.index(
                _insert_unmatched_nodes(match.children[child], child).slot, index
            )
            + 1
        )
    return match


def _get_matched_children(
    element: Element, match: Match
) -> list[tuple[Element, Match]]:
    elements = (child for child in element.children if isinstance(child, Element))
    return [(child, match.children[child.shape]) for child in elements]


def _walk(element: Element, match: Match) -> Iterator[tuple[Element, Match]]:
    yield element, match
    for pair in _get_matched_children(element, match):
        yield from _walk(*pair)


def _update_slot_weights(slot: Slot) -> None:
    for text, page_count in slot.texts.items():
        if slot.is_constant(text, slot.pages, _LAYOUT_WITNESSES):
            slot.constant_chars += len(text) * page_count
        else:
            slot.varying_chars += len(text) * page_count
    slot.has_varying_title = slot.label.split(".")[0] == "h1" and slot.varying_chars > 0
    for child in slot.children:
        _update_slot_weights(child)
        slot.varying_chars += child.varying_chars
        slot.constant_chars += child.constant_chars
        slot.listed_chars += child.listed_chars
        slot.has_varying_title |= child.has_varying_title
    if slot.boxes > slot.pages:
        slot.listed_chars = slot.varying_chars


def _find_article_content(
    element: Element, match: Match
) -> Iterator[tuple[Element, Match]]:
    """Locate the article by landmarks, falling back to the title and the share of varying text.

    A title found outside the article container during the descent is also yielded.
    """
    container = _find_article_container(element, match)
    if container is None:
        yield element, match
        return
    for child, child_match in _get_matched_children(element, match):
        if child_match is container:
            yield from _find_article_content(child, child_match)
        elif (
            child_match.slot.has_varying_title and not container.slot.has_varying_title
        ):
            yield from (
                pair for pair in _walk(child, child_match) if pair[0].tag == "h1"
            )


def _find_article_container(element: Element, match: Match) -> Match | None:
    """Return the match of the child containing the article, or None if no single child does."""
    children = sorted(
        _get_matched_children(element, match),
        key=lambda pair: -pair[1].slot.varying_chars,
    )
    if element.tag == "article" or not children:
        return None
    if landmarks := [
        child_match for child, child_match in children if child.holds_landmark
    ]:
        return landmarks[0]

    def contains_article(pair: tuple[Element, Match], min_share: float) -> bool:
        candidate, candidate_match = pair
        similar_count = sum(
            _is_similar_sibling(child, candidate) and child_match.slot.varying_chars > 0
            for child, child_match in children
        )
        is_large = (
            candidate_match.slot.varying_chars > min_share * match.slot.varying_chars
        )
        return is_large and candidate.tag not in PROSE_TAGS and similar_count == 1

    _, largest = children[0]
    titled = next((pair for pair in children if pair[1].slot.has_varying_title), None)
    if titled and contains_article(titled, _TITLED_SHARE):
        if (
            titled[1] is largest
            or 2 * largest.slot.listed_chars > largest.slot.varying_chars
        ):
            return titled[1]
    is_article_root = element.tag == "main" or (
        titled is not None and titled[0].tag == "h1"
    )
    return (
        largest
        if not is_article_root and contains_article(children[0], _DOMINANT_SHARE)
        else None
    )


def _is_similar_sibling(element: Element, other: Element) -> bool:
    """Return whether two siblings share a label or, for a bare div or td, the entire shape."""
    is_bare_container = element.shape[0] in ("div", "td")
    return (
        element.shape == other.shape
        if is_bare_container
        else element.shape[0] == other.shape[0]
    )


def _extract_non_template_blocks(
    element: Element, match: Match, article: Slot
) -> Iterator[str]:
    """Yield the text blocks that are not part of the template.

    Articles with the same title and mostly the same text are treated as versions of one
    article, so their shared prose is kept.
    """
    is_prose = (
        element.tag in PROSE_TAGS
        or element.tag in ("td", "th")
        or match.slot is article
    )
    is_same_article = (
        article.constant_chars > article.varying_chars and not article.has_varying_title
    )
    min_pages = _PROSE_WITNESSES if is_prose else _LAYOUT_WITNESSES
    keep_constant_text = not article.varying_chars or (is_prose and is_same_article)
    if not keep_constant_text and not is_prose and not match.slot.varying_chars:
        if match.slot.pages >= _CONSTANT_SHARE * article.pages:
            return
    for child in element.children:
        if isinstance(child, Element):
            yield from _extract_non_template_blocks(
                child, match.children[child.shape], article
            )
        elif keep_constant_text or not match.slot.is_constant(
            child, article.pages, min_pages
        ):
            yield child
