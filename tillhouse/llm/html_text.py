"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decreasing weight.
A container's score is discounted by its link density. The top-scoring container is kept, along with any siblings that
score well or look like prose. Boilerplate, detected by tag, role, class or id, is excluded from both scoring and
output.

Pages are processed independently in a single pass with no shuffle, in time linear in page size.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import to_utf8_bytes

# HTML tags grouped by their role in text extraction.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | set("address caption dd dt figcaption li p pre summary".split())
PROSE = PARAGRAPHS | set("blockquote dl figure ol table ul".split())
BOILERPLATE_BLOCKS = frozenset("aside dialog footer form header menu nav".split())
CONTAINERS = frozenset(
    "article body center details div fieldset hr html main section tbody td th thead tr".split()
)
BLOCKS = PROSE | BOILERPLATE_BLOCKS | CONTAINERS
BOILERPLATE = BOILERPLATE_BLOCKS | set(
    "audio button canvas label noscript object select svg template video".split()
)
RAW_TEXT = frozenset("iframe script style textarea title".split())
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLICITLY_CLOSED_BY = {
    "p": BLOCKS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion footer gdpr header masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
PAGE_HEADER_NAMES = frozenset("banner header masthead".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())

FULL_PARAGRAPH_CHARS = 25
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 10
SIBLING_SCORE_RATIO = 0.2
PROSE_LINK_DENSITY, MENU_LINK_DENSITY = 0.33, 0.8

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Skip modifiers such as `has-sidebar` or `tag-social`, which do not describe the element's own role.
_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    tag: str
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    furniture: bool = False
    in_link: bool = False
    chars: int = 0
    link_chars: int = 0
    has_prose: bool = False
    points: float = 0

    def lineage(self) -> Iterator["Element"]:
        element = self
        while element:
            yield element
            element = element.parent

    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    def score(self) -> float:
        has_bonus = self.points and (
            self.tag in ARTICLE_NAMES or self.names & ARTICLE_NAMES
        )
        return (self.points + (ARTICLE_BONUS if has_bonus else 0)) * (
            1 - self.link_density()
        )


@dataclass
class TextBlock:
    """Text between two block boundaries, stored as (containing element, text fragment) pairs."""

    owner: Element
    pieces: list[tuple[Element, str]] = field(default_factory=list)
    text: str = ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` column with extracted `text`, overwriting any existing one. Keep all rows and other columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined in document
    order with a blank line. Null HTML and boilerplate-only pages produce an empty string. Malformed markup never
    raises: unclosed elements end with their parent and unmatched end tags are ignored. Ties between containers are
    broken by document order.
    """

    @F.arrow_udf("string")
    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(source.as_py().decode(errors="replace")) for source in sources],
            pa.string(),
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on `text`.
    return pages.withColumn(
        "text", extract.asNondeterministic()(to_utf8_bytes("html"))
    ).drop("html")


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    elements, blocks = _parse(html.removeprefix("\ufeff"))
    _propagate_boilerplate(elements, blocks)
    _score_elements(elements, blocks)
    selected = _select_article_elements(elements)
    for element in elements:
        is_menu = (
            element.tag in ("div", "ol", "section", "ul") and not element.has_prose
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    return "\n\n".join(
        block.text for block in blocks if block.text and block.owner in selected
    )


def _propagate_boilerplate(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Propagate the boilerplate flag to descendants, exempting wrappers that contain the headline and most text."""
    text_chars, headline_ancestors = Counter(), set()
    for parent, text in (fragment for block in blocks for fragment in block.pieces):
        text_chars[parent] += 0 if parent.in_link else len(text.strip())
    for element in reversed(elements[1:]):
        text_chars[element.parent] += text_chars[element]
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)
    for element in elements[1:]:
        is_wrapper = (
            element in headline_ancestors
            and 2 * text_chars[element] > text_chars[elements[0]]
        )
        is_wrapper = is_wrapper and PAGE_HEADER_NAMES.isdisjoint(
            {element.tag, *element.names}
        )
        element.furniture = element.parent.furniture or (
            element.furniture and not is_wrapper
        )


def _score_elements(elements: list[Element], blocks: list[TextBlock]) -> None:
    for block in blocks:
        fragments = [
            (parent, text) for parent, text in block.pieces if not parent.furniture
        ]
        block.text = " ".join("".join(text for _, text in fragments).split())
        if chars := len(block.text):
            link_chars = sum(
                len(" ".join(text.split()))
                for parent, text in fragments
                if parent.in_link
            )
            block.owner.chars += chars
            block.owner.link_chars += link_chars
            block.owner.has_prose |= link_chars <= MENU_LINK_DENSITY * chars
            commas = sum(map(block.text.count, ",،、，"))
            points = (1 + commas + min(chars / 100, 3)) * min(
                chars / FULL_PARAGRAPH_CHARS, 1
            ) ** 2
            container = (
                block.owner.parent if block.owner.tag in PARAGRAPHS else block.owner
            )
            for weight, ancestor in zip(ANCESTOR_WEIGHTS, container.lineage()):
                ancestor.points += weight * points
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.has_prose |= element.has_prose


def _select_article_elements(elements: list[Element]) -> set[Element]:
    """Select the best container and qualifying siblings, expanding a section, list or quote to its parent article."""
    best = max(elements, key=Element.score)
    min_score = SIBLING_SCORE_RATIO * best.score()
    if not min_score:
        return set()
    best = next(
        (element for element in best.lineage() if element.tag == "article"), best
    )
    is_article = best.tag == "article"
    while (
        not is_article
        and best.parent
        and (best.parent.chars == best.chars or best.parent.tag in PROSE)
    ):
        best = best.parent

    def should_include(sibling: Element) -> bool:
        matches_best = (sibling.tag, sibling.names) == (best.tag, best.names)
        if is_article:
            return matches_best and sibling.points >= SIBLING_SCORE_RATIO * best.points
        is_continuation = sibling.tag in PROSE or (
            matches_best and bool(best.names or best.tag == "section")
        )
        meets_threshold = sibling.has_prose and sibling.score() >= min_score
        return meets_threshold or (
            is_continuation and sibling.link_density() < PROSE_LINK_DENSITY
        )

    return {
        best,
        *(
            element
            for element in elements
            if element.parent is best.parent and should_include(element)
        ),
    }


def _parse(html: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (parents before children) and text blocks in document order."""
    root = Element("")
    elements = [root]
    blocks = [TextBlock(root)]
    stack = [root]
    open_blocks = [root]
    open_tags = Counter()

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element is open_blocks[-1]:
                open_blocks.pop()
                blocks.append(TextBlock(open_blocks[-1]))
            if element.tag == tag:
                return

    for text, tag, is_end, attributes in _tokenise(html):
        if text:
            blocks[-1].pieces.append(
                (stack[-1], unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)))
            )
        if tag == "br":
            blocks[-1].pieces.append((stack[-1], " "))
        elif is_end:
            close_tag(
                open_blocks[-1].tag if {tag, open_blocks[-1].tag} <= HEADINGS else tag
            )
        elif tag:
            while tag in IMPLICITLY_CLOSED_BY.get(open_blocks[-1].tag, ()):
                close_tag(open_blocks[-1].tag)
            if tag == "a":
                close_tag(tag)
            elements.append(
                _build_element(
                    tag, attributes, stack[-1], in_article=open_tags["article"] > 0
                )
            )
            stack.append(elements[-1])
            open_tags[tag] += 1
            if tag in BLOCKS:
                open_blocks.append(elements[-1])
                blocks.append(TextBlock(elements[-1]))
            if tag in VOID or (attributes.endswith("/") and tag != "a"):
                close_tag(tag)
    return elements, blocks


def _tokenise(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield (preceding text, tag, is end tag, attributes) tuples, skipping raw-text elements such as scripts."""
    position = 0
    while markup := _MARKUP.search(html, position):
        text = html[position : markup.start()]
        tag = (markup[2] or "").lower()
        position = markup.end()
        if tag in RAW_TEXT and not markup[1] and not markup[3].endswith("/"):
            end = re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I).search(html, position)
            tag, position = "", end.start()
        yield text, tag, bool(markup[1]), markup[3] or ""
    yield html[position:], "", False, ""


def _build_element(
    tag: str, raw_attributes: str, parent: Element, in_article: bool
) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    }
    labels = (
        " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
        if attributes
        else ""
    )
    names = frozenset(name.lower() for name in _NAME.findall(labels) if name)
    markers = (names & BOILERPLATE_NAMES) | ({tag} & BOILERPLATE)
    # Not boilerplate: an article's own header, which holds its headline, and a `comment` in highlighted code.
    if in_article or names & ARTICLE_NAMES - {"main"}:
        markers -= {"header"}
    if tag in ("body", "html", "main") or parent.tag in ("code", "pre"):
        markers = set()
    hidden = "hidden" in attributes or _HIDDEN.search(attributes.get("style", ""))
    return Element(
        tag,
        parent,
        names,
        bool(markers or hidden),
        parent.in_link or (tag == "a" and "href" in attributes),
    )
