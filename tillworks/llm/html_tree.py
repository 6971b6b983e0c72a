"""A lenient DOM for text extraction: nodes in document order, each with subtree counts."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre dt caption figcaption summary address".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """article aside blockquote body center dd details dialog div dl fieldset figure footer form
    header hgroup hr li main menu nav ol section table tbody td tfoot th thead tr ul""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_NON_RENDERED_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_FORM_CONTROL_TAGS = frozenset("button label select textarea".split())
# Maps a start tag to the open elements it implicitly closes. Block tags also close a paragraph.
_IMPLICIT_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
    "a": {"a"},
}
# Elements nested deeper than this are flattened, as they are in browsers.
_MAX_DEPTH = 512
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree is ``nodes[index:end]``."""

    tag: str
    parent: "Node | None"
    index: int
    end: int = 0
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    in_link: bool = False
    hidden: bool = False
    characters: int = 0
    link_characters: int = 0
    tags: int = 0
    link_tags: int = 0


def parse_page(html: str) -> list[Node]:
    """Parse HTML into a list of nodes in document order, starting with the root ``body`` node."""
    builder = _TreeBuilder()
    # HTMLParser fails on an unknown marked section, whereas browsers treat it as a comment.
    builder.feed(html.replace("<![", "<! ["))
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None, 0)]
        self.open = self.nodes.copy()
        self.open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCK_TAGS:
            self._end_implicitly(
                HEADING_TAGS | {"p"} if tag in PARAGRAPH_TAGS else {"p"}
            )
        if tag in _IMPLICIT_END_TAGS:
            self._end_implicitly(_IMPLICIT_END_TAGS[tag])
        node = self._add(tag)
        node.attributes = attributes = dict(attrs)
        node.in_link |= tag in _FORM_CONTROL_TAGS or (
            tag == "a" and "href" in attributes
        )
        node.hidden |= (
            tag in _NON_RENDERED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        can_nest = len(self.open) < _MAX_DEPTH or (
            node.hidden and not node.parent.hidden
        )
        if tag not in _VOID_TAGS and can_nest:
            self.open.append(node)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._pop().tag != tag:
                pass
        elif tag == "p":
            self._add(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].hidden:
            self._add("").text = data

    def finish(self) -> list[Node]:
        # Flush remaining input if it is text; discard it if it is a truncated tag or comment.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self.open:
            self._pop()
        return self.nodes

    def _add(self, tag: str) -> Node:
        parent, index = self.open[-1], len(self.nodes)
        node = Node(
            tag, parent, index, index + 1, in_link=parent.in_link, hidden=parent.hidden
        )
        self.nodes.append(node)
        return node

    def _pop(self) -> Node:
        node = self.open.pop()
        node.end = len(self.nodes)
        self.open_tags[node.tag] -= 1
        return node

    def _end_implicitly(self, tags: set[str]) -> None:
        """Close open elements matching ``tags``, stopping at the nearest non-matching block."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                while len(self.open) > depth:
                    self._pop()
            elif self.open[depth].tag in BLOCK_TAGS:
                break
