"""Split HTML into leaf blocks and extract features from each block's DOM ancestors and text."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Collection
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: void elements, elements whose text is not rendered, and block-level elements.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements that group blocks, and the open elements that each start tag implicitly closes.
CONTAINER_TAGS = frozenset(
    "article aside body dialog div footer form header main nav section td".split()
)
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Page landmarks, mapped to the tags, roles and class or id tokens that identify them.
LANDMARK_WORDS = {
    "comments": "comment comments replies reply respond responses discussion guestbook",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog alertdialog overlay disclaimer paywall",
    "form": "form button newsletter subscribe subscription signup login search",
    "extras": "share sharing social related recommended popular trending teaser tags widget",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar",
    "sidebar": "aside sidebar side rail complementary",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead banner topbar",
    "content": "article main content post entry story",
}
LANDMARK_BY_WORD = {
    word: landmark
    for landmark, words in LANDMARK_WORDS.items()
    for word in words.split()
}
# A "form" or "sidebar" containing the headline and more than this fraction of the text is a page wrapper.
WRAPPER_RATIO_THRESHOLD = 0.6
MAX_WRAPPERS = 3
WORD_COUNT_BIN_EDGES = (2, 4, 8, 16, 32, 64)
LINK_DENSITY_BIN_EDGES = (0.01, 0.3, 0.6, 0.9)
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element(NamedTuple):
    """An open element and its inherited state, stored to avoid walking up the tree.

    ``frame`` is the ID of the outermost enclosing container marked as boilerplate, such as a sidebar or form.
    """

    tag: str = ""
    block_depth: int = 0
    container: int = 0
    tags: frozenset[str] = frozenset()
    landmarks: frozenset[str] = frozenset()
    nearest_landmark: str = "none"
    frame: int = 0
    linked: bool = False
    unseen: bool = False


class Block(NamedTuple):
    """A run of text between block boundaries, with its innermost enclosing block element."""

    text: str
    link_share: float
    element: Element

    @property
    def furniture(self) -> frozenset[str]:
        """The boilerplate (non-article) landmarks that enclose this block."""
        return self.element.landmarks - {"content", "heading"}


class Page(HTMLParser):
    """Parser that collects a page's ``title`` and leaf ``blocks``. Malformed HTML is parsed on a best-effort basis.

    Landmarks on the containers listed in ``wrapper_ids`` are ignored.
    """

    def __init__(self, html: str | None, wrapper_ids: Collection[int] = ()):
        super().__init__()
        self._wrappers = wrapper_ids
        self.title, self.blocks = "", []
        self.container_parents = [0]
        self._open = [Element()]
        self._open_tags = Counter()
        self._pieces, self._linked_chars = [], 0
        self.feed(html or "")
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        landmark = _detect_landmark(tag, attributes)
        is_block = (
            tag in BLOCK_TAGS
            or landmark in ("advert", "notice")
            and tag not in VOID_TAGS
        )
        if is_block and not self._open[-1].unseen:
            self._end_block()
        while (
            tag in BLOCK_TAGS
            and self._block().tag in {"p", *IMPLIED_END_TAGS.get(tag, ())}
            and self._open[-1].tag not in NON_TEXT_TAGS
        ):
            self._end_block()
            self._close_from(self._block().block_depth)
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(self._child(tag, attributes, is_block, landmark))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        # An inline end tag cannot close an element outside the current block.
        min_depth = (
            1
            if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS
            else self._block().block_depth
        )
        for depth in range(len(self._open) - 1, min_depth - 1, -1):
            if self._open[depth].tag == tag:
                if depth <= self._block().block_depth and not self._open[depth].unseen:
                    self._end_block()
                self._close_from(depth)
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append(data)
            self._linked_chars += len(data.strip()) if element.linked else 0
        elif element.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def _child(
        self, tag: str, attributes: dict[str, str], is_block: bool, landmark: str | None
    ) -> Element:
        parent = self._open[-1]
        (
            _,
            block_depth,
            container,
            tags,
            landmarks,
            nearest_landmark,
            boilerplate_root,
            in_link,
            is_invisible,
        ) = parent
        if is_block:
            block_depth = len(self._open)
            tags = tags | {tag} & BLOCK_TAGS
        if tag in CONTAINER_TAGS and (tag != "section" or attributes):
            container = len(self.container_parents)
            self.container_parents.append(parent.container)
            landmark = None if container in self._wrappers else landmark
            if not boilerplate_root and landmark not in (
                None,
                "content",
                "header",
                "comments",
            ):
                boilerplate_root = container
        if is_block and landmark:
            nearest_landmark = (
                "heading" if landmark == "header" and "article" in tags else landmark
            )
            landmarks |= {nearest_landmark}
        is_marked_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_invisible = (
            is_invisible
            or tag in NON_TEXT_TAGS
            or is_marked_hidden
            and tag not in ("html", "body")
        )
        in_link = in_link or tag == "a" and "href" in attributes
        return Element(
            tag,
            block_depth,
            container,
            tags,
            landmarks,
            nearest_landmark,
            boilerplate_root,
            in_link,
            is_invisible,
        )

    def _block(self) -> Element:
        return self._open[self._open[-1].block_depth]

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, self._linked_chars / len(text), self._block())
            )
        self._pieces, self._linked_chars = [], 0


def parse(html: str | None) -> Page:
    """Parse ``html``, reparsing if a container classified as boilerplate actually wraps the article."""
    page, wrapper_ids = Page(html), []
    while len(wrapper_ids) < MAX_WRAPPERS and (wrapper_id := _find_wrapper(page)):
        wrapper_ids.append(wrapper_id)
        page = Page(html, wrapper_ids)
    return page


def describe(page: Page) -> tuple[list[list[str]], list[int]]:
    """Return each block's features and a flag for whether it shares a container with the previous block."""
    has_article = any(
        "article" in block.element.tags and not block.furniture for block in page.blocks
    )
    features = []
    same_container_flags = []
    prev_container = None
    for block, region in zip(page.blocks, _classify_regions(page), strict=True):
        text, link_density, element = block
        context = (
            "furniture"
            if block.furniture
            else "content" if element.landmarks else "plain"
        )
        block_features = [
            f"tag={element.tag if element.tag in BLOCK_TAGS else 'other'},{region}",
            f"nearest={element.nearest_landmark}",
            f"setting={context}",
            f"region={region},{context}",
            f"article={has_article},{'article' in element.tags},{context}",
            f"words={bisect_right(WORD_COUNT_BIN_EDGES, text.count(' ') + 1)}",
            f"links={bisect_right(LINK_DENSITY_BIN_EDGES, link_density)},{context}",
            f"sentence={text[-1] in '.!?…。'}",
            f"copyright={'©' in text},{region}",
            f"title={len(text) > 9 and text in page.title}",
        ]
        features.append(
            [
                *block_features,
                *map("in={}".format, element.tags),
                *map("landmark={}".format, element.landmarks),
            ]
        )
        same_container_flags.append(int(element.container == prev_container))
        prev_container = element.container
    return features, same_container_flags


def extract_article_by_markup(page: Page) -> str | None:
    """Return the non-boilerplate text of ``article`` elements, falling back to ``main``, or None if there is none."""
    for tag in ("article", "main"):
        if texts := [
            block.text
            for block in page.blocks
            if tag in block.element.tags and not block.furniture
        ]:
            return " ".join(texts)
    return None


def label_blocks(page: Page, main_text: str) -> list[int]:
    """Label blocks 1 if they align with ``main_text``, else 0. Longer blocks match first, and matches keep page order."""
    main_text = " ".join(main_text.split())
    matches = [(-1, 0, 0), (len(page.blocks), len(main_text), 0)]
    labels = [0] * len(page.blocks)
    for index, block in sorted(
        enumerate(page.blocks),
        key=lambda item: (-len(item[1].text), len(item[1].furniture)),
    ):
        insert_at = bisect_right(matches, (index,))
        start = main_text.find(
            block.text, matches[insert_at - 1][2], matches[insert_at][1]
        )
        if start >= 0:
            matches.insert(insert_at, (index, start, start + len(block.text)))
            labels[index] = 1
    return labels


def _detect_landmark(tag: str, attributes: dict[str, str]) -> str | None:
    if tag in ("html", "body") or attributes.keys().isdisjoint(("class", "id", "role")):
        return LANDMARK_BY_WORD.get(tag)
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    candidates = {
        LANDMARK_BY_WORD.get(word.lower())
        for word in (tag, *_NAME_TOKEN_PATTERN.findall(names))
    }
    return next(
        (landmark for landmark in LANDMARK_WORDS if landmark in candidates), None
    )


def _find_wrapper(page: Page) -> int | None:
    weights = Counter()
    for block in page.blocks:
        weights[block.element.frame] += len(block.text) * (1 - block.link_share)
    headline_containers = {
        block.element.frame for block in page.blocks if "h1" in block.element.tags
    } - {0}
    return next(
        (
            container
            for container in headline_containers
            if weights[container] > WRAPPER_RATIO_THRESHOLD * weights.total()
        ),
        None,
    )


def _classify_regions(page: Page) -> list[str]:
    """Classify each block by its position relative to ``core``, the container with the most nearby non-link text.

    ``story`` is the smallest container enclosing both the core and the last headline before the core ends.
    """
    parents = page.container_parents
    weights = Counter()
    for block in page.blocks:
        weight = (
            len(block.text) * (1 - block.link_share) * (0.01 if block.furniture else 1)
        )
        # A container that holds text directly may just be a paragraph of its parent, so the parent gets more weight.
        weights[block.element.container] += weight
        weights[parents[block.element.container]] += weight * (
            0.9 if block.element.tag in CONTAINER_TAGS else 0.5
        )
    if not weights:
        return []

    def get_block_range(container: int) -> range:
        subtree = {container}
        for child, parent in enumerate(parents):
            if parent in subtree:
                subtree.add(child)
        indices = [
            index
            for index, block in enumerate(page.blocks)
            if block.element.container in subtree
        ]
        return range(indices[0], indices[-1] + 1)

    [(content_container, _)] = weights.most_common(1)
    core_range = get_block_range(content_container)
    for block in reversed(page.blocks[: core_range.stop]):
        if block.element.tag == "h1" and not block.furniture:
            # IDs follow document order, so the first ancestor opened no later than the headline's container encloses it.
            while content_container > block.element.container:
                content_container = parents[content_container]
            break
    story_range = get_block_range(content_container)
    sides = (
        "before" if index < core_range.start else "after"
        for index in range(len(page.blocks))
    )
    return [
        (
            "core"
            if block_index in core_range
            else f"story {side}" if block_index in story_range else side
        )
        for block_index, side in enumerate(sides)
    ]
