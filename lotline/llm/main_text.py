"""Extract the main article text from a web page by scoring its DOM tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with
a weight that decays with distance. Container scores are penalised by link density. The top-scoring
container is kept, along with siblings that appear to continue the article. Elements identified as
boilerplate by tag, class, id or role do not propagate scores and are excluded.
"""

import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column

from lotline.llm.markup import (
    CLOSE,
    HEADING_TAGS,
    INLINE_TAGS,
    OPEN,
    parse_attributes,
    iter_html_events,
)
from lotline.llm.texts import Texts
from lotline.llm.workers import apply_text_udf

# Tags and class/id/role keywords for elements that never contain the article.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright
    dialog disclaimer disqus gdpr modal newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing signup social sponsor sponsored subscribe""".split()
)
# Layout elements are also boilerplate, but may wrap an element marked as content.
LAYOUT_TAGS = frozenset({"form", "header"})
LAYOUT_WORDS = frozenset(
    """aside banner foot footer header masthead menu nav navbar navigation search side sidebar
    toolbar topbar widget""".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
CONTENT_WORDS = ARTICLE_WORDS | {"body", "content", "main", "text"}

# Modifier classes describe the page's layout, state or topics rather than the element itself.
MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|no|tag|category)[-_]\S*|\S*[-_](?:open|closed|enabled|free)(?!\S))"
)
COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader )?(?:comments?|replies|responses)(?: \(\d+\))?:?",
    re.IGNORECASE,
)
CLASS_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "figcaption"}
LIST_ITEM_TAGS = frozenset({"li", "dt", "dd"})
SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
FLOW_TAGS = PARAGRAPH_TAGS | {"ul", "ol", "dl", "table", "figure"}

PLAIN, CONTENT, FRAME, UNWANTED = range(4)

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
FULL_PARAGRAPH_CHARS = 25
CONTENT_BONUS = 25
LAYOUT_WEIGHT = 0.2
SIBLING_SHARE, SIBLING_POINTS = 0.2, 10
STORY_PARAGRAPHS = 2
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.25, 0.7


def main_text(html: Column) -> Column:
    """Extract the article text and headings, joining blocks in document order with single spaces.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only
    pages return an empty string. Handles malformed markup and pages of any size or nesting depth.
    """

    def extract_batch(pages: Texts) -> pa.Array:
        return pa.array(
            (extract_article_text(page.decode(errors="replace")) for page in pages),
            pa.string(),
        )

    return apply_text_udf(html, "string", extract_batch)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    names: str = ""
    kind: int = PLAIN
    parent: "Element | None" = None
    frame: int = 0
    in_link: bool = False
    in_article: bool = False
    in_content: bool = False
    chars: int = 0
    link_chars: int = 0
    points: float = 0
    headings: int = 0
    headlines: int = 0
    paragraphs: int = 0
    kept: bool = False

    @property
    def is_candidate(self) -> bool:
        """Whether this element could be the article container.

        Inside a layout element a class name is not enough, since sidebars also use "content".
        """
        is_marked_content = self.in_content and (self.in_article or self.headings > 0)
        has_article_structure = (
            self.headlines > 0 and self.paragraphs >= STORY_PARAGRAPHS
        )
        return self.points > 0 and (
            not self.frame or is_marked_content or has_article_structure
        )

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        base_score = self.points + CONTENT_BONUS * (self.kind == CONTENT)
        return (
            base_score * (1 - self.link_density) * (LAYOUT_WEIGHT if self.frame else 1)
        )


@dataclass(slots=True)
class TextBlock:
    """A run of text between block-level tags. `owner` is the enclosing block element."""

    owner: Element
    pieces: list[str] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def extract_article_text(html: str) -> str:
    elements, blocks = _parse(html)
    blocks = _remove_comment_sections(elements, blocks)
    for block in blocks:
        _score_ancestors(block)
    for element in reversed(elements[1:]):
        if element.frame == element.parent.frame:
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars

    candidates = [element for element in elements if element.is_candidate]
    if not candidates:
        return ""
    root = _find_article_root(max(candidates, key=lambda element: element.score))
    root.kept = True
    for element in elements[1:]:
        include = element.parent.kept or (
            element.parent is root.parent and _is_article_continuation(element, root)
        )
        element.kept |= include and element.frame == root.frame
    _keep_headline(blocks)
    return " ".join(
        block.text for block in blocks if block.owner.kept and not _is_menu(block)
    )


def _parse(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (in pre-order) and non-empty text blocks outside `UNWANTED` elements."""
    current = Element("")
    elements = [current]
    owner_stack = [current]
    blocks = [TextBlock(current)]
    for event, value, attributes in iter_html_events(html):
        if event == OPEN:
            current = _create_child_element(
                current, value, attributes, number=len(elements)
            )
            elements.append(current)
            if value not in INLINE_TAGS:
                owner_stack.append(current)
                blocks.append(TextBlock(current))
        elif event == CLOSE:
            current = current.parent
            if value not in INLINE_TAGS:
                owner_stack.pop()
                blocks.append(TextBlock(owner_stack[-1]))
        elif current.kind != UNWANTED and current.frame == owner_stack[-1].frame:
            blocks[-1].pieces.append(value)
            blocks[-1].link_chars += (
                len(" ".join(value.split())) if current.in_link else 0
            )
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return elements, [block for block in blocks if block.text]


def _remove_comment_sections(
    elements: list[Element], blocks: list[TextBlock]
) -> list[TextBlock]:
    """Drop the blocks of containers that start with a heading like "3 Comments".

    Containers with direct child paragraphs are treated as article sections and kept.
    """
    headings = (block for block in blocks if block.owner.tag in SUBHEADING_TAGS)
    comment_headings = {
        block.owner
        for block in headings
        if COMMENTS_HEADING_PATTERN.fullmatch(block.text)
    }
    if not comment_headings:
        return blocks
    paragraph_parents = {
        block.owner.parent for block in blocks if block.owner.tag == "p"
    }
    for element, following in pairwise(elements):
        if (
            following in comment_headings
            and following.parent is element
            and element not in paragraph_parents
        ):
            element.kind = UNWANTED
        if following.parent.kind == UNWANTED and following.tag != "main":
            following.kind = UNWANTED
    return [block for block in blocks if block.owner.kind != UNWANTED]


def _create_child_element(
    parent: Element, tag: str, attributes: str, number: int
) -> Element:
    """Create a child element. Every tag except `main` inherits `UNWANTED` from its parent."""
    kind, classes = _classify(tag, attributes, parent.in_article)
    return Element(
        tag,
        classes,
        UNWANTED if parent.kind == UNWANTED and tag != "main" else kind,
        parent,
        frame=number if kind == FRAME else parent.frame,
        in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
        in_article=parent.in_article or tag in ARTICLE_TAGS,
        in_content=kind == CONTENT or (parent.in_content and kind != FRAME),
    )


@lru_cache(maxsize=1024)
def _classify(tag: str, attributes: str, in_article: bool) -> tuple[int, str]:
    """Return an element's kind and class names.

    An article's own header is not classified as layout, because it contains the title.
    """
    attrs = parse_attributes(attributes)
    classes = attrs.get("class", "")
    # Ignore heading ids: they are anchors derived from the text and do not indicate a role.
    names = f"{classes} {attrs.get('role', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
    words = {
        word.lower()
        for word in CLASS_WORD_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", names))
    }
    layout_markers = {tag} & LAYOUT_TAGS | words & LAYOUT_WORDS
    if (in_article and "site" not in words) or words & ARTICLE_WORDS:
        layout_markers -= {"header"}
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    if tag in ("html", "body"):
        return PLAIN, classes
    if is_hidden or HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return UNWANTED, classes
    if tag in BOILERPLATE_TAGS or (words & BOILERPLATE_WORDS and tag != "main"):
        return UNWANTED, classes
    if layout_markers and tag not in ARTICLE_TAGS:
        return FRAME, classes
    is_content = tag in ARTICLE_TAGS or (
        words & CONTENT_WORDS and tag not in INLINE_TAGS
    )
    return CONTENT if is_content else PLAIN, classes


def _score_ancestors(block: TextBlock) -> None:
    element, length = block.owner, len(block.text)
    element.chars += length
    element.link_chars += block.link_chars
    score = (
        min(length / FULL_PARAGRAPH_CHARS, 1)
        + block.text.count(",")
        + min(length // 100, 3)
    )
    if element.tag in PARAGRAPH_TAGS or element.tag in LIST_ITEM_TAGS:
        element = element.parent
        element.headings += block.owner.tag in HEADING_TAGS
        element.headlines += _is_headline(block)
        element.paragraphs += block.owner.tag == "p" and length >= FULL_PARAGRAPH_CHARS
    for weight in ANCESTOR_WEIGHTS:
        if element is None or element.frame != block.owner.frame:
            break
        element.points += weight * score
        element = element.parent


def _find_article_root(top_candidate: Element) -> Element:
    """Return the article root, preferring an enclosing `article`, then the nearest content element."""
    ancestors, element = [], top_candidate
    while element is not None and element.frame == top_candidate.frame:
        ancestors.append(element)
        element = element.parent
    articles = [node for node in ancestors if node.tag == "article"]
    content_nodes = [node for node in ancestors if node.kind == CONTENT]
    containers = [
        node
        for node in ancestors
        if node.tag not in FLOW_TAGS and node.tag not in INLINE_TAGS
    ]
    return (
        articles
        or content_nodes
        or _expand_to_headline_container(containers)
        or containers
        or ancestors
    )[0]


def _expand_to_headline_container(containers: list[Element]) -> list[Element]:
    """Find the ancestor with the headline, if only bare wrappers separate it from the top candidate.

    Site builders wrap each paragraph this way, which hides the others from the sibling check.
    """
    larger_containers = [
        node for node in containers if node.chars > containers[0].chars
    ]
    is_wrapped = (
        len(containers) - len(larger_containers) > 1 and not containers[0].headlines
    )
    return [
        node
        for node in larger_containers[:1]
        if is_wrapped and node.headlines and node.tag == "div"
    ]


def _keep_headline(blocks: list[TextBlock]) -> None:
    """Keep the immediately preceding headline if the article does not start with a heading."""
    start = next((index for index, block in enumerate(blocks) if block.owner.kept), 0)
    previous_block = blocks[start - 1]
    first_element = blocks[start].owner
    if (
        start
        and first_element.tag not in HEADING_TAGS
        and previous_block.owner.frame == first_element.frame
    ):
        previous_block.owner.kept = _is_headline(previous_block)


def _is_headline(block: TextBlock) -> bool:
    return block.owner.tag == "h1" and not block.link_chars


def _is_article_continuation(sibling: Element, root: Element) -> bool:
    if sibling.link_density > PROSE_LINK_DENSITY:
        return False
    matches_root = (sibling.tag, sibling.names) == (root.tag, root.names)
    has_high_score = sibling.points >= max(SIBLING_POINTS, SIBLING_SHARE * root.points)
    if root.tag in ARTICLE_TAGS:
        return sibling.tag == "h1" or (matches_root and has_high_score)
    return (
        sibling.tag in FLOW_TAGS
        or has_high_score
        or (matches_root and (bool(root.names) or root.tag == "section"))
    )


def _is_menu(block: TextBlock) -> bool:
    """Return whether a block is link-heavy non-prose, or an item or heading of a link-heavy list."""
    if block.owner.tag in LIST_ITEM_TAGS or block.owner.tag in SUBHEADING_TAGS:
        return block.owner.parent.link_density > MENU_LINK_DENSITY
    mostly_links = block.link_chars > MENU_LINK_DENSITY * len(block.text)
    return mostly_links and block.owner.tag not in PARAGRAPH_TAGS
