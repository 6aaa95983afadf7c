"""Parse a web page into visible text blocks, each linked to its node in the element tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text extraction.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set("b big code em font head i mark s small strong sub sup u".split())
NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noframes noscript object script select style svg template
    textarea title video""".split()
)
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "a": {"a"},
}
# Class and ID keywords that indicate boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    byline comment commentlist comments consent cookie cookies copyright disclaimer discussion foot
    footer gdpr login masthead menu meta modal nav navbar navigation newsletter notice notification
    pager pagination popup promo promotion rail recommended related replies reply respond responses
    share sharing side sidebar signup social sponsor sponsored subscribe tags teaser toolbar topbar
    trending widget widgets""".split()
)
# Keywords that indicate an advert, even on inline elements, and keywords for the article itself.
ADVERT_WORDS = {"ad", "ads", "advert", "advertisement", "promo", "sponsored"}
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Classes like `has-sidebar` or `tag-cookies` do not identify the element's own role.
DESCRIPTIVE_CLASS = re.compile(r"\S*\b(?:has|with|no|tag|category)[-_]\S+")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Input that `HTMLParser` rejects: marked sections and overlong numeric character references.
MARKED_SECTION = "<!["
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. `furniture` is true if its own markup identifies it as boilerplate.

    `role` holds the element's role attribute, falling back to its tag.
    """

    tag: str
    parent: "Element | None" = None
    depth: int = 0
    names: str = ""
    furniture: bool = False
    unseen: bool = False
    linked: bool = False
    role: str = ""
    inline_advert: bool = False


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its containing element and link density."""

    text: str
    element: Element
    link_share: float


@dataclass
class Page:
    """A parsed page: its title, elements (parents before children) and blocks in document order."""

    title: str
    elements: list[Element]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse possibly malformed HTML, decoding character references and collapsing whitespace.

    A single `<br>` is treated as whitespace, while two in a row end the block.
    """
    parser = _PageParser()
    parser.feed(
        OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.replace(MARKED_SECTION, "<! ["))
    )
    parser.close()
    parser.end_block()
    return Page(" ".join("".join(parser.title).split()), parser.elements, parser.blocks)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.title = []
        self.elements = [Element("")]
        self.blocks = []
        self._current = self.elements[0]
        self._open = Counter()
        self._runs = []
        self._link_chars = 0
        self._holder = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._runs.append(" ")
            self._after_break = True
        # A block tag implicitly ends an unclosed paragraph or formatting element, even if hidden.
        closes_implicitly = (
            self._current.tag == "p" or self._current.tag in IGNORED_TAGS
        )
        if tag in BLOCK_TAGS and (closes_implicitly or not self._current.unseen):
            self.end_block()
            self._close("p")
        while self._current.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._current.tag)
        attributes = {name: value or "" for name, value in attrs}
        if tag not in VOID_TAGS and (tag not in IGNORED_TAGS or _is_hidden(attributes)):
            self._current = self._element(tag, attributes)
            self.elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(self._current.tag if {tag, self._current.tag} <= HEADINGS else tag)
        if tag == "p" and not self._current.unseen:
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._current
        if element.tag == "title" and not self._open["svg"]:
            self.title.append(data)
        if element.unseen or element.inline_advert:
            return
        self._runs.append(data)
        if not data.isspace():
            self._after_break = False
            if element.linked:
                self._link_chars += len(" ".join(data.split()))
            if self._holder is None or element.depth < self._holder.depth:
                self._holder = element

    def end_block(self) -> None:
        if text := " ".join("".join(self._runs).split()):
            container = self._holder
            while (
                container.parent
                and container.tag not in BLOCK_TAGS
                and not container.furniture
            ):
                container = container.parent
            self.blocks.append(Block(text, container, self._link_chars / len(text)))
        self._runs, self._link_chars, self._holder = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            if self._current.tag in BLOCK_TAGS and not self._current.unseen:
                self.end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent

    def _element(self, tag: str, attributes: dict[str, str]) -> Element:
        parent = self._current
        classes = attributes.get("class", "")
        role = attributes.get("role")
        use_attributes = bool(attributes) and tag not in ("html", "body", "main")
        words = (
            _class_and_id_words(tag, classes, attributes.get("id", ""))
            if use_attributes
            else set()
        )
        in_article = self._open["article"] > 0
        is_boilerplate = bool(words & BOILERPLATE_WORDS) or (
            use_attributes and role in BOILERPLATE_ROLES
        )
        is_boilerplate |= tag in BOILERPLATE_TAGS and tag != "header"
        # Keep an article's header because it holds the title. Treat nested articles as comments.
        if (tag == "header" or "header" in words) and not (
            in_article or self._open["main"]
        ):
            parent_words = (
                _class_and_id_words(parent.tag, parent.names)
                if parent.tag != "body"
                else set()
            )
            is_boilerplate |= not (words | parent_words) & ARTICLE_WORDS
        is_boilerplate |= tag == "article" and in_article
        # Keep sponsored link text because it is part of the surrounding sentence.
        is_advert = parent.inline_advert or (tag != "a" and bool(words & ADVERT_WORDS))
        return Element(
            tag,
            parent,
            parent.depth + 1,
            classes,
            is_boilerplate,
            unseen=parent.unseen
            or tag in NON_TEXT_TAGS
            or (use_attributes and _is_hidden(attributes)),
            linked=parent.linked or (tag == "a" and "href" in attributes),
            role=role or tag,
            inline_advert=is_advert and tag not in BLOCK_TAGS,
        )


def _class_and_id_words(tag: str, classes: str, element_id: str = "") -> set[str]:
    """Return the lowercase keywords in an element's classes and ID that indicate its role."""

    def extract_words(names: str) -> set[str]:
        return {
            word.lower() for word in NAME_WORD.findall(DESCRIPTIVE_CLASS.sub("", names))
        }

    id_words = extract_words(element_id)
    # A heading's ID is usually a slug of its text, such as `side-effects`.
    if tag in HEADINGS and id_words - BOILERPLATE_WORDS - {"heading", "title"}:
        return extract_words(classes)
    return extract_words(classes) | id_words


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        HIDDEN_STYLE.search(attributes.get("style", ""))
    )
