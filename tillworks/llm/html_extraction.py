"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few links; menus and teasers are the opposite. A density
is computed for every node, and the block with the highest sum of child densities is the core of the
article. The minimum density on the path from the core to the body is the threshold for including
other parts of the article. Density cannot distinguish a long notice or comment from an article, so
anything the markup identifies as boilerplate counts as link text and is never returned. The same
applies to a comment thread that follows a complete text under the page title. The search for the
core covers the whole body: an article declared in the markup only breaks ties, expands a core
inside it, and exempts its own wrappers and header from being treated as boilerplate.
"""

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import to_python_list, map_text_batches
from tillworks.llm.corpus import sanitize_text
from tillworks.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Node,
    parse_page,
)

# Tags, ARIA roles and keywords in class names or ids that identify boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select textarea".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Blocks that are parts of running text rather than containers of a whole article.
_CONTENT_TAGS = PARAGRAPH_TAGS | frozenset("blockquote dl figure ol table ul".split())
_CONTAINER_TAGS = BLOCK_TAGS - PARAGRAPH_TAGS
# Text under a title that exceeds this length is treated as an article, not just a lead and byline.
_MAX_LEAD_CHARS = 500
_POST_TAGS = frozenset("article div li".split())
_MIN_POSTS = 3
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars`` (the text length in code points). Null,
    empty and boilerplate-only pages produce an empty text. Unclosed and misnested tags are
    repaired. When blocks tie on density sum, one in the declared article or under the title is
    chosen as the core; otherwise the first is.
    """
    extracted_df = map_text_batches(
        pages.select("page_id", "url", sanitize_text("html")),
        lambda batch: {
            "text": [extract_main_text(html) for html in to_python_list(batch)]
        },
        "text string",
        column="html",
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, separated by blank lines."""
    page = _Page(parse_page(html))
    blocks = (" ".join(block.split()) for block in page.blocks())
    return "\n\n".join(filter(None, blocks))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, weighted to penalize link content relative to the whole page."""
    if not node.characters:
        return 0.0
    tag_count = max(node.tags, 1)
    non_link_chars = max(node.characters - node.link_characters, 1)
    inverse_link_ratio = (
        node.characters
        / max(node.link_characters, 1)
        * tag_count
        / max(node.link_tags, 1)
    )
    link_weight = (
        node.link_characters / non_link_chars
        + max(body.link_characters, 1) / body.characters
    )
    base = math.log(node.characters * link_weight + math.e)
    return node.characters / tag_count * math.log(inverse_link_ratio) / math.log(base)


class _Page:
    """A parsed page with each node's density and the sum of its children's densities."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self._count(noise=set())
        self.titled = self._titled()
        self.landmarks = {self._declared(), self.titled} - {nodes[0]}
        self.furniture = self._furniture()
        self._count(noise=self.furniture)
        self.density = {node: composite_density(node, nodes[0]) for node in nodes}
        self.density_sum = dict.fromkeys(nodes, 0.0)
        for node in nodes[1:]:
            self.density_sum[node.parent] += self.density[node]

    def blocks(self) -> Iterator[str]:
        """Yield the raw text of the article, split at block boundaries."""
        core = self._core()
        threshold = min(self.density[node] for node in _iter_ancestors(core))
        fragments = []
        current_block = None
        after_break = False
        for subtree in self._article(core, threshold):
            for node in self._shown(subtree, core, threshold):
                block = current_block if node.tag else _enclosing_block(node)
                if (
                    block is not current_block
                    or node.tag in BLOCK_TAGS
                    or (node.tag == "br" and after_break)
                ):
                    yield "".join(fragments)
                    fragments, current_block = [], block
                fragments.append(" " if node.tag == "br" else node.text)
                after_break = node.tag == "br" or (
                    after_break and not node.text.strip()
                )
        yield "".join(fragments)

    def _count(self, noise: set[Node]) -> None:
        for node in self.nodes:
            node.characters, node.tags, node.link_tags = len(node.text.strip()), 0, 0
            node.link_characters = (
                node.characters if node.in_link or node in noise else 0
            )
        for node in reversed(self.nodes[1:]):
            parent = node.parent
            is_visible_tag = bool(node.tag) and not node.hidden
            parent.characters += node.characters
            parent.link_characters += node.link_characters
            parent.tags += node.tags + is_visible_tag
            parent.link_tags += node.link_tags + (
                is_visible_tag and (node.in_link or node in noise)
            )

    def _declared(self) -> Node:
        """Return the only eligible ``article`` or ``main`` element, falling back to the body."""
        for name in ("article", "main"):
            candidates = [
                node
                for node in self.nodes
                if name in (node.tag, node.attributes.get("role"))
                and self._may_be_main(node)
            ]
            if len(candidates) == 1:
                return candidates[0]
        return self.nodes[0]

    def _titled(self) -> Node:
        """Return the nearest ancestor of the page title with enough paragraph text, or the body.

        The title is the page's only ``h1``, or its only ``h1`` outside boilerplate.
        """
        titles = [node for node in self.nodes if node.tag == "h1"]
        if len(titles) > 1:
            titles = [
                node
                for node in titles
                if not any(map(_has_boilerplate_marker, _iter_ancestors(node)))
            ]
        body = self.nodes[0]
        min_chars = min(
            _MAX_LEAD_CHARS,
            max(self._in_paragraphs(body) / 2, _non_link_chars(body) / 5),
        )
        title_ancestors = _iter_ancestors(titles[0] if len(titles) == 1 else None)
        return next(
            (node for node in title_ancestors if self._in_paragraphs(node) > min_chars),
            body,
        )

    def _in_paragraphs(self, block: Node) -> int:
        return sum(
            _non_link_chars(node)
            for node in self.nodes[block.index : block.end]
            if node.tag == "p"
        )

    def _may_be_main(self, block: Node) -> bool:
        """Return whether a block could be the main content.

        Teasers and comments are also marked up as articles, but are small or inside boilerplate.
        """
        is_large = 5 * _non_link_chars(block) >= _non_link_chars(self.nodes[0])
        is_large_unmarked = is_large and not any(
            map(_has_boilerplate_marker, _iter_ancestors(block))
        )
        return _is_mostly_text(block) and (is_large_unmarked or self._has_title(block))

    def _has_title(self, block: Node) -> bool:
        return any(node.tag == "h1" for node in self.nodes[block.index : block.end])

    def _furniture(self) -> set[Node]:
        """Return the boilerplate nodes: comment threads and subtrees with a boilerplate marker.

        Markers on the article's own wrappers and header are ignored.
        """
        wrappers = {
            node for landmark in self.landmarks for node in _iter_ancestors(landmark)
        }
        boilerplate = set()
        for node in self.nodes[1:]:
            if node.parent in boilerplate or (
                node not in wrappers
                and (
                    self._is_thread(node)
                    or (_has_boilerplate_marker(node) and not self._holds_article(node))
                )
            ):
                boilerplate.add(node)
        return boilerplate

    def _is_thread(self, block: Node) -> bool:
        """Return whether a block is a comment thread.

        A thread follows the titled text and has several identically styled posts as children, but
        no paragraphs of its own.
        """
        if block.index < self.titled.end or block.tag not in _CONTAINER_TAGS:
            return False
        non_empty_children = (node for node in self._children(block) if node.characters)
        posts = [node for node in non_empty_children if node.tag not in HEADING_TAGS]
        is_uniform = len(set(map(_style_key, posts))) == 1
        return is_uniform and len(posts) >= _MIN_POSTS and posts[0].tag in _POST_TAGS

    def _in_landmark(self, node: Node) -> bool:
        return any(
            landmark.index <= node.index < landmark.end for landmark in self.landmarks
        )

    def _holds_article(self, marked_node: Node) -> bool:
        """Return whether a node marked as boilerplate is the article's header or a page wrapper."""
        subtree = self.nodes[marked_node.index : marked_node.end]
        if _boilerplate_markers(marked_node) == {"header"} and (
            self._in_landmark(marked_node) or not self.landmarks
        ):
            return bool(self.landmarks) and any(
                node.tag in HEADING_TAGS for node in subtree
            )
        if 2 * _non_link_chars(marked_node) < _non_link_chars(self.nodes[0]) or any(
            map(self._has_title, self.landmarks)
        ):
            return False
        return self._has_title(marked_node) or (
            marked_node.tag == "form"
            and marked_node.characters == self.nodes[0].characters
            and sum(node.tag == "p" for node in subtree) > 1
        )

    def _core(self) -> Node:
        """Return the container with the highest density sum in the whole body."""
        containers = (node for node in self.nodes if node.tag in _CONTAINER_TAGS)
        return max(
            containers,
            key=lambda node: (self.density_sum[node], self._in_landmark(node)),
        )

    def _article(self, core: Node, threshold: float) -> list[Node]:
        """Return the ``article`` enclosing the core, or else the core and its matching siblings."""
        for node in _iter_ancestors(core):
            if node.tag == "article":
                return [node]
        while core.parent and (
            core.tag in _CONTENT_TAGS | {"li", "dd"}
            or core.parent.characters == core.characters
        ):
            core = core.parent
        if not core.parent:
            return [core]

        def is_article_part(node: Node) -> bool:
            if node.index < core.index and node.tag in HEADING_TAGS | {"header"}:
                return True
            is_text = node.tag in _CONTENT_TAGS and core.parent.tag != "body"
            return self.density[node] >= threshold and (
                is_text or self._continues(node, core)
            )

        return [
            node
            for node in self._children(core.parent)
            if node is core or is_article_part(node)
        ]

    def _children(self, parent: Node) -> list[Node]:
        return [
            node
            for node in self.nodes[parent.index : parent.end]
            if node.parent is parent
        ]

    def _continues(self, sibling: Node, core: Node) -> bool:
        """Return whether a sibling has the same tag and class as the core.

        A ``div`` without a class also needs multiple paragraphs and at least half the core's
        density.
        """
        if _style_key(sibling) != _style_key(core):
            return False
        return _style_key(core) != ("div", None) or (
            sum(child.tag == "p" for child in self._children(sibling)) > 1
            and 2 * self.density[sibling] >= self.density[core]
        )

    def _shown(self, subtree: Node, core: Node, threshold: float) -> Iterator[Node]:
        """Yield a subtree's nodes, skipping boilerplate and link lists below the threshold."""
        index = subtree.index
        while index < subtree.end:
            node = self.nodes[index]
            is_link_list = (
                node.tag in _CONTAINER_TAGS
                and not node.index <= core.index < node.end
                and self.density[node] < threshold
                and not _is_mostly_text(node)
            )
            is_dropped = is_link_list or node in self.furniture
            if node.tag or not is_dropped:
                yield node
            index = node.end if is_dropped else index + 1


def _iter_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _enclosing_block(node: Node) -> Node:
    return next(
        ancestor for ancestor in _iter_ancestors(node) if ancestor.tag in BLOCK_TAGS
    )


def _non_link_chars(node: Node) -> int:
    return node.characters - node.link_characters


def _is_mostly_text(node: Node) -> bool:
    return _non_link_chars(node) > node.link_characters


def _style_key(node: Node) -> tuple[str, str | None]:
    return node.tag, node.attributes.get("class")


def _boilerplate_markers(node: Node) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {node.tag}
    if node.attributes:
        # The id of a heading or section is usually derived from its title, not from its role.
        attribute_names = (
            ("class",)
            if node.tag in HEADING_TAGS or node.tag == "section"
            else ("class", "id")
        )
        attribute_text = " ".join(
            node.attributes.get(attribute) or "" for attribute in attribute_names
        )
        words = {
            word.lower() for word in _NAME_TOKEN_PATTERN.findall(attribute_text)
        } | {node.attributes.get("id")}
        markers |= _BOILERPLATE_KEYWORDS & words | _BOILERPLATE_ROLES & {
            node.attributes.get("role")
        }
    return markers


def _has_boilerplate_marker(node: Node) -> bool:
    return bool(node.tag and _boilerplate_markers(node))
