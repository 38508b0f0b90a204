"""Parse HTML, including malformed markup, into a tree of block elements with text blocks as leaves."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

# Elements that start a new text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption li ol p pre table tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body center details dialog div fieldset figure footer form header hgroup html legend main "
    "menu nav search section summary".split()
)
# Elements without an end tag, and elements whose content is excluded from the extracted text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title "
    "video".split()
)
# Ignored elements whose nested blocks do not implicitly close any outer element.
ENCLOSING_TAGS = ("noscript", "object", "template")
# Maps each start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, {"p"}),
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
    **dict.fromkeys(("dt", "dd"), {"p", "dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr"},
}
TEXT_NODE_TAG = "#text"

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text block if the tag is `TEXT_NODE_TAG`.

    The subtree occupies indices [`place`, `end`) in the page's node list. Equal subtrees have equal digests,
    regardless of attributes, inline markup, whitespace and wrapper elements. `parts` holds the digests of the
    children that contain text.
    """

    tag: str
    attributes: dict[str, str]
    place: int
    end: int
    parent: int
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    digest: int = 0
    parts: list[int] = field(default_factory=list)

    def holds(self, other: "Node") -> bool:
        """Return whether `other` is this node or one of its descendants."""
        return self.place <= other.place < self.end


def read_page(html: str) -> list[Node]:
    """Return a page's nodes in document order, root first. Parsing is iterative, so nesting depth is unlimited."""
    parser = _PageParser()
    parser.feed(html)
    parser.close()
    nodes = parser.nodes
    for node in reversed(nodes):
        parent = nodes[node.parent]
        if node.text:
            node.digest = _digest(f"{parent.tag} {node.text}")
        elif node.parts:
            node.digest = (
                node.parts[0]
                if len(node.parts) == 1
                else _digest(f"{node.tag}{node.parts}")
            )
        if node.chars and node is not parent:
            parent.parts.append(node.digest)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
        parent.end = max(parent.end, node.end)
    return nodes


def _digest(text: str) -> int:
    return int.from_bytes(
        blake2b(text.encode(), digest_size=8).digest(), "big", signed=True
    )


class _PageParser(HTMLParser):
    """Lenient, browser-style parser: unmatched end tags are ignored, and unclosed elements end with their parent.

    An inline end tag never closes a block, and an unclosed link ends no later than the start of the next link.
    """

    def __init__(self):
        super().__init__()
        self.nodes = [Node("html", {}, place=0, end=1, parent=0)]
        # Stack of open elements as (tag, enclosing block, whether its text is ignored).
        self._open = [("", self.nodes[0], False)]
        # Maps each tag to the enclosing blocks of its open elements.
        self._open_tags = defaultdict(list)
        self._in_link = False
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            self._break(tag)
            return
        if tag == "body" and self._open_tags["head"]:
            self.handle_endtag("head")
        while self._open[-1][1].tag in IMPLIED_END_TAGS.get(tag, ()) and not any(
            map(self._open_tags.get, ENCLOSING_TAGS)
        ):
            self.handle_endtag(self._open[-1][1].tag)
        attributes = {name: value or "" for name, value in attrs}
        _, block, is_ignored = self._open[-1]
        if tag in BLOCK_TAGS and not is_ignored:
            self._end_block()
            block = self._add(tag, attributes)
        is_ignored = (
            is_ignored or tag in IGNORED_TAGS or bool(attrs and _is_hidden(attributes))
        )
        self._open.append((tag, block, is_ignored))
        self._open_tags[tag].append(block)
        if tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag):
        self._in_link &= tag != "a"
        blocks, closed_tag = self._open_tags[tag], None
        if not blocks or (
            tag not in BLOCK_TAGS and blocks[-1] is not self._open[-1][1]
        ):
            return
        while closed_tag != tag:
            if self._open[-1][1] is not self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag].pop()
            self._in_link &= closed_tag != "a"

    def handle_data(self, data):
        _, _, is_ignored = self._open[-1]
        if not is_ignored:
            self._pieces.append(data)
            self._link_chars += self._in_link * len(data)
            self._after_break &= data.isspace()

    def parse_marked_section(self, i, report=1):
        # The base class raises on unknown marked sections; browsers skip them as comments.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()

    def _break(self, tag: str) -> None:
        """Treat a single `<br>` as whitespace, and end the block on `<hr>` or two consecutive `<br>` tags."""
        if tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            leaf = self._add(TEXT_NODE_TAG, {})
            leaf.text, leaf.chars, leaf.link_chars = (
                text,
                len(text),
                min(self._link_chars, len(text)),
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _add(self, tag: str, attributes: dict[str, str]) -> Node:
        index = len(self.nodes)
        self.nodes.append(
            Node(tag, attributes, index, index + 1, self._open[-1][1].place)
        )
        return self.nodes[-1]


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or (
        "style" in attributes
        and bool(_HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )
