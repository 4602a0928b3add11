"""Parse an HTML page into text blocks, each annotated with the role implied by its enclosing markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Content zones, ordered from no signal to the strongest signal that an element contains the main text.
UNMARKED, HINTED, MAIN, ARTICLE = range(4)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements: those that contain body text, and those that divide the page into sections.
_TEXT_TAGS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
_SECTION_TAGS = frozenset(
    """address article aside body center details dialog div fieldset footer form header html main menu nav section
    table tbody td tfoot th thead tr""".split()
)
_BLOCK_TAGS = _TEXT_TAGS | _SECTION_TAGS | {"hr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SELF_CLOSING_ENDS = ("/", " /", '"/', "'/")
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps each element whose end tag may be omitted to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS,
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(
    ("td", "th"), {"td", "th", "tr"}
) | dict.fromkeys(HEADINGS, HEADINGS | {"p"})

# Tags, ARIA roles and class or id keywords that indicate boilerplate or main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    disclaimer disqus foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply respond search share sharing side sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Boilerplate keywords that also appear on layout wrappers, as in ``content-sidebar-wrap`` or ``page nav-open``.
_LAYOUT_WORDS = frozenset("ad ads aside menu nav navbar side sidebar widget".split())
# Class names such as ``has-sidebar`` or ``tag-social`` describe the page, not the element.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|no|with|without)[-_]|^(?:tag|category)-", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MARKUP_PATTERN = re.compile(
    r"""
    <(?: !--(?:-?>|.*?(?:--!?>|\Z))
       | (?P<raw>script|style|textarea|title|noscript|iframe)(?=[\s>])[^>]*+(?<!/).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
       | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
       | [!?/][^>]*+>?
    )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# The standard library rejects integers with thousands of digits, and no valid code point is that large.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Furniture:
    """Marks an element as boilerplate (a menu, advert, etc.), unless it is later found to wrap the main text."""

    outer: "Furniture | None"
    spares_headings: bool
    is_form: bool
    may_be_layout: bool
    is_wrapper: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element, with the state inherited from its ancestors and the range of blocks it contains.

    ``box`` is the nearest block-level element and ``section`` the nearest section; either may be the element itself.
    """

    tag: str
    attributes: str = ""
    parent: "Element | None" = None
    zone: int = UNMARKED
    furniture: Furniture | None = None
    is_unseen: bool = False
    is_link: bool = False
    is_code: bool = False
    box: "Element | None" = None
    section: "Element | None" = None
    first_block: int = 0
    end_block: int | None = None


@dataclass(slots=True)
class Block:
    """The text between two block boundaries, with its enclosing block-level element."""

    text: str
    link_density: float
    box: Element

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this block as boilerplate."""
        marker = self.box.furniture
        if marker and marker.spares_headings and self.box.tag in HEADINGS:
            marker = marker.outer
        return marker is not None and not marker.is_wrapper


def extract_blocks(page: str) -> list[Block]:
    """Return a page's visible text blocks in document order. Runs in linear time, even on malformed HTML."""
    parser, position = _BlockParser(), 0
    for token in _MARKUP_PATTERN.finditer(page):
        parser.add_text(page[position : token.start()])
        position = token.end()
        if token["closing"]:
            parser.close(token["tag"].lower())
        elif token["tag"]:
            parser.open(token["tag"].lower(), token["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._current = Element("html")
        self._current.box = self._current.section = self._current
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_characters = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        if not text or self._current.is_unseen:
            return
        text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
        self._texts.append(text)
        self._after_break &= text.isspace()
        if self._current.is_link:
            self._link_characters += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, self._link_characters / len(text), self._current.box)
            )
        self._texts, self._link_characters, self._after_break = [], 0, False

    def open(self, tag: str, attributes: str) -> None:
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.box.tag, ()):
            self.close(self._current.box.tag)
        if tag == self._current.tag == "a":
            self.close(tag)
        # A single <br> counts as whitespace; two in a row end the paragraph.
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS and attributes[-2:] not in _SELF_CLOSING_ENDS:
            self._current = _create_child_element(self._current, tag, attributes)
            self._current.first_block = len(self.blocks)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._current
            if element.box is element:
                self.end_block()
            element.end_block = len(self.blocks)
            self._current = element.parent
            self._open_tags[element.tag] -= 1
            if element.tag == tag:
                break


def _create_child_element(parent: Element, tag: str, raw_attrs: str) -> Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    # Inside code, a class such as ``comment`` is syntax highlighting rather than a boilerplate signal.
    words = (
        set()
        if tag in ("html", "body") or (parent.is_code and tag == "span")
        else _extract_attribute_words(attrs)
    )
    boilerplate_hints = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    if tag == "article" and parent.zone == ARTICLE:
        boilerplate_hints.add("comment")
    is_block = tag in _BLOCK_TAGS
    element = Element(tag, raw_attrs, parent, parent.zone, parent.furniture)
    element.box = element if is_block else parent.box
    element.section = element if tag in _SECTION_TAGS else parent.section
    element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
    element.is_code = parent.is_code or tag in ("code", "pre")
    element.is_unseen = (
        parent.is_unseen
        or tag in _NON_TEXT_TAGS
        or _is_hidden(attrs)
        or bool(boilerplate_hints and not is_block)
    )

    is_main = (
        tag == "main"
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articleBody"
    )
    own_zone = (
        ARTICLE
        if tag == "article"
        else MAIN if is_main else HINTED if words & _CONTENT_WORDS else UNMARKED
    )
    element.zone = max(parent.zone, own_zone)

    parent_marker = parent.furniture
    if is_main or (
        tag == "h1"
        and parent_marker
        and (parent_marker.is_form or parent.section.tag == "article")
    ):
        mark_content_wrappers(parent_marker)
    if boilerplate_hints and not is_main:
        is_content_header = boilerplate_hints == {"header"} and element.zone > UNMARKED
        may_be_layout = (
            boilerplate_hints <= _LAYOUT_WORDS and tag not in _BOILERPLATE_TAGS
        )
        element.furniture = Furniture(
            parent_marker,
            is_content_header,
            is_form=boilerplate_hints == {"form"},
            may_be_layout=may_be_layout,
        )
    return element


def mark_content_wrappers(marker: Furniture | None) -> None:
    """Flag a boilerplate marker and all its ancestors as wrappers of the main text."""
    while marker and not marker.is_wrapper:
        marker.is_wrapper = True
        marker = marker.outer


def _is_hidden(attrs: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")) is not None
    return has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _extract_attribute_words(attrs: dict[str, str]) -> set[str]:
    names = " ".join(
        attrs.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    return {
        word.lower()
        for name in names
        if not _MODIFIER_NAME_PATTERN.search(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
