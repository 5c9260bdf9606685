"""Parse HTML pages into trees of block elements with their text, and align two such trees."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# As in browsers, elements nested deeper than this become siblings. No text is lost.
MAX_DEPTH = 100

# HTML element categories.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | set("address blockquote dl figure ol p pre ul".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BLOCK_TAGS = (
    PROSE
    | _BOILERPLATE_TAGS
    | set(
        """article caption center dd details div dt fieldset figcaption form hgroup hr legend li main
    section summary table tbody td tfoot th thead tr""".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_OPTIONAL_TAGS = frozenset("body head html".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDING_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")

# A node's label followed by its children's shapes. Identical sibling shapes are deduplicated.
Shape = tuple


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``place`` is the path to its node in the page's shape.

    Elements align only if their labels are equal. A label consists of the tag, the first word of
    the class, id and role attributes, and ``!`` if those indicate boilerplate.
    """

    tag: str
    label: str
    parent: Element | None = None
    named_furniture: bool = False
    children: list[Element] = field(default_factory=list)
    place: str = ""

    @property
    def is_furniture(self) -> bool:
        """Whether the element's tag marks it as boilerplate."""
        return self.tag in _BOILERPLATE_TAGS

    def lineage(self) -> Iterator[Element]:
        """Yield the element and its ancestors, innermost first."""
        element = self
        while element is not None:
            yield element
            element = element.parent


class Block(NamedTuple):
    """The text between two block tags, and whether it is mostly link text."""

    element: Element
    text: str
    linked: bool


class Page(NamedTuple):
    """A page's tree shape and its text blocks in document order."""

    shape: Shape
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML, tolerating missing or unmatched end tags and decoding character references."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    shape = _build_shape(builder.elements[0])
    for element in builder.elements[1:]:
        element.place = element.parent.place + element.place
    return Page(shape, builder.blocks)


def slots(shape: Shape, pivot: Shape) -> dict[str, str]:
    """Map each node path in a page to its slot, the path of the pivot node it aligns with.

    An unmatched node's slot is its label appended to its parent's slot. No two paths share a
    slot.
    """
    slot_by_path = {}

    def assign_slots(
        node: Shape, matches: Mapping[int, tuple], path: str, slot: str
    ) -> None:
        slot_by_path[path], name_counts = slot, Counter()
        for i, child in enumerate(node[1:]):
            name, child_matches = matches.get(i, (child[0], {}))
            unique_name = f"{name}#{name_counts[name]}" if name in name_counts else name
            name_counts[name] += 1
            assign_slots(child, child_matches, f"{path}/{i}", f"{slot}/{unique_name}")

    assign_slots(shape, simple_tree_matching(shape, pivot)[1], "", "")
    return slot_by_path


def simple_tree_matching(one: Shape, other: Shape) -> tuple[int, dict[int, tuple]]:
    """Find the maximum tree matching that preserves labels, parents and order (Yang, 1991).

    Returns the number of matched pairs, and a mapping from the index of each matched child of
    ``one`` to the index of its match in ``other`` and the matching of their subtrees.

    An identical subtree is always an optimal match, so the children's common prefix and suffix are
    paired first. The cost is then linear where two pages share a layout, and quadratic only where
    they differ.
    """
    if one[0] != other[0]:
        return 0, {}
    labels = {child[0] for child in one[1:]} & {child[0] for child in other[1:]}
    left, right = (
        deque((n, child) for n, child in enumerate(tree[1:]) if child[0] in labels)
        for tree in (one, other)
    )
    n_pairs, matches = 1, {}
    for end, pop in ((0, deque.popleft), (-1, deque.pop)):
        while left and right and left[end][1] == right[end][1]:
            (i, child), (j, _) = pop(left), pop(right)
            size, child_matches = simple_tree_matching(child, child)
            n_pairs, matches[i] = n_pairs + size, (j, child_matches)
    size, middle_matches = _match_children(left, right)
    return n_pairs + size, matches | middle_matches


def _match_children(
    left: Sequence[tuple[int, Shape]], right: Sequence[tuple[int, Shape]]
) -> tuple[int, dict[int, tuple]]:
    """Find the maximum matching of two sequences of indexed children by dynamic programming."""
    # Each cell holds the pair count so far and a linked list of the matched children.
    row = [(0, None)] * (len(right) + 1)
    for i, child in left:
        prev_row, row = row, [(0, None)]
        for column, (j, candidate) in enumerate(right):
            best = (
                row[-1]
                if row[-1][0] >= prev_row[column + 1][0]
                else prev_row[column + 1]
            )
            n_pairs, child_matches = simple_tree_matching(child, candidate)
            if prev_row[column][0] + n_pairs > best[0]:
                best = prev_row[column][0] + n_pairs, (
                    i,
                    j,
                    child_matches,
                    prev_row[column][1],
                )
            row.append(best)
    (n_pairs, link), matches = row[-1], {}
    while link:
        i, j, child_matches, link = link
        matches[i] = j, child_matches
    return n_pairs, matches


def _build_shape(element: Element) -> Shape:
    """Build the element's shape and set each child's ``place`` relative to its parent."""
    index_by_shape: dict[Shape, int] = {}
    for child in element.children:
        child.place = (
            f"/{index_by_shape.setdefault(_build_shape(child), len(index_by_shape))}"
        )
    return element.label, *index_by_shape


class _OpenTag(NamedTuple):
    """An open tag, the block element that owns its text, and the state that text inherits."""

    tag: str
    element: Element
    depth: int = 0
    unseen: bool = False
    linked: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("html", "html")]
        self.blocks = []
        self._open = [_OpenTag("html", self.elements[0])]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
            if not self._open[-1].unseen:
                self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _OPTIONAL_TAGS:
            return
        _, element, depth, skip, linked = self._open[-1]
        attr_map = {name: value or "" for name, value in attrs}
        names = " ".join(
            attr_map[name] for name in ("class", "id", "role") if name in attr_map
        )
        words = [word.lower() for word in _NAME_WORD.findall(names)]
        # On headings and inside code blocks, class, id and role describe the content itself.
        boilerplate = tag == "form" or not (
            _BOILERPLATE_WORDS.isdisjoint(words)
            or tag in HEADINGS
            or self._open_tags["pre"]
        )
        hidden = "hidden" in attr_map or _HIDING_STYLE.search(attr_map.get("style", ""))
        skip = bool(
            skip
            or hidden
            or tag in _NON_CONTENT_TAGS
            or (boilerplate and tag not in _BLOCK_TAGS)
        )
        if tag in _BLOCK_TAGS and not skip:
            parent, depth = (
                (element, depth + 1) if depth < MAX_DEPTH else (element.parent, depth)
            )
            effective_tag = (
                attr_map["role"] if attr_map.get("role") in ("article", "main") else tag
            )
            label = ".".join([tag, *words[:1]]) + "!" * boilerplate
            element = Element(effective_tag, label, parent, boilerplate)
            parent.children.append(element)
            self.elements.append(element)
        self._open.append(
            _OpenTag(tag, element, depth, skip, linked or "href" in attr_map)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].unseen:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._pieces.append((data, self._open[-1].linked))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as HTML specifies. The base class would raise."""
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        """Finish parsing, dropping any unterminated tag or comment so it is not emitted as text."""
        if re.match("<[!/?A-Za-z]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_implied(self, tag: str) -> None:
        if self._open_tags["p"] and not any(
            map(self._open_tags.get, _NON_CONTENT_TAGS)
        ):
            self.handle_endtag("p")
        closable, boundaries = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(map(self._open_tags.get, closable)):
            nearest = next(
                o.tag for o in reversed(self._open) if o.tag in closable | boundaries
            )
            if nearest in closable:
                self.handle_endtag(nearest)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        fragments, self._pieces = self._pieces, []
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            link_chars = sum(
                len(fragment.strip()) for fragment, linked in fragments if linked
            )
            self.blocks.append(
                Block(self._open[-1].element, text, 2 * link_chars > len(text))
            )
