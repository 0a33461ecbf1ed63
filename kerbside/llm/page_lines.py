"""Convert an HTML page to one line per text block, with gaps marking layout and boilerplate.

Malformed HTML is handled roughly as in browsers: unmatched end tags are ignored, and an unclosed
element ends with its parent.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>)
        .*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
_SIBLING_CLOSED_TAGS = {"a", "dd", "dt", "li", "option", "td", "th", "tr"}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo recommended related replies reply search share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
_MAX_LINK_DENSITY = 0.7

# Keywords that distinguish an article header from the site header.
_ARTICLE_WORDS = {"article", "entry", "post", "story"}

# How strongly a tag or role indicates that the element contains the main content.
_CONTENT_RANKS = {"main": 1, "article": 2}
_ARTICLE_RANK = _CONTENT_RANKS["article"]


class Line(NamedTuple):
    """A block's ``text`` and the ``length`` that counts as content, which excludes link text.

    ``container`` is the id of the innermost container holding this block and at least one other.
    ``series`` is a key shared by sibling containers with the same tag and attribute keywords.
    """

    text: str
    length: int
    is_headline: bool = False
    container: int = 0
    series: tuple = ()


GAP = Line("", 0)


def strip_markup(page: str) -> list[Line]:
    """Return a line for each text block and a `GAP` for each layout container boundary.

    A container with multiple blocks emits two gaps per boundary. Boilerplate such as menus and
    comments is stripped, leaving only its boundaries. Link text does not count towards a line's
    length. If the page marks up its main content, everything else is treated as boilerplate.
    """
    parser, position = _BlockParser(), 0
    for match in _MARKUP.finditer(page):
        parser.add_text(page[position : match.start()])
        position = match.end()
        if match["tag"] and match["end"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[position:])
    return parser.finish()


class _Element:
    """An HTML element. After parsing, its flags include those inherited from its ancestors."""

    def __init__(
        self, number: int, tag: str, parent: "_Element | None", attributes: str = ""
    ):
        words, role = _parse_keywords_and_role(attributes)
        self.number, self.tag, self.parent, self.container = number, tag, parent, self
        self.series = (parent and parent.number, tag, frozenset(words))
        self.is_link = tag == "a"
        self.is_headline = tag == "h1"
        self.mark = _CONTENT_RANKS.get(tag) or _CONTENT_RANKS.get(role, 0)
        self.has_headline = tag in ("h1", "main") or role == "main"
        self.is_header = (
            tag == "header" or "header" in words
        ) and _ARTICLE_WORDS.isdisjoint(words)
        self.is_furniture = (
            tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        self.is_furniture |= "hidden" in words
        self.size = self.blocks = 0


class _BlockParser:
    """Collects a page's text blocks, each a list of (text, enclosing element) pairs."""

    def __init__(self):
        self._elements = [_Element(0, "", None)]
        self._current = self._elements[0]
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[list[tuple[str, _Element]] | _Element] = []
        self._texts: list[tuple[str, _Element]] = []
        self._after_break = False

    def add_text(self, text: str) -> None:
        if text:
            self._texts.append((text, self._current))
            if not text.isspace():
                self._current.size += len(text)
                self._after_break = False

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single <br> is whitespace within a block; two in a row start a new paragraph.
            self.add_text(" ")
            if self._after_break:
                self._end_block()
            self._after_break = True
        if tag in _PARAGRAPH_TAGS or tag in _CONTAINER_TAGS:
            self.close("p")
        if tag in _SIBLING_CLOSED_TAGS and self._current.tag == tag:
            self.close(tag)
        if (
            tag in _VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        relevant_attributes = "" if tag in ("html", "body", "main") else attributes
        self._current = _Element(
            len(self._elements), tag, self._current, relevant_attributes
        )
        self._elements.append(self._current)
        self._open_tags[tag] += 1
        if tag in _CONTAINER_TAGS:
            self._blocks.append(self._current)

    def close(self, tag: str) -> None:
        if tag in _PARAGRAPH_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            closed, self._current = self._current, self._current.parent
            self._open_tags[closed.tag] -= 1
            if closed.tag in _CONTAINER_TAGS:
                self._end_block()
                self._blocks.append(closed)
            if closed.tag == tag:
                break

    def finish(self) -> list[Line]:
        self._end_block()
        self._settle_flags()
        # Ignore the content rank of small elements with no headline, such as teasers.
        size_threshold = self._elements[0].size / 4
        candidates = (
            elem
            for elem in self._elements
            if elem.has_headline or elem.size > size_threshold
        )
        best_rank = max(
            (elem.mark for elem in candidates if not elem.is_furniture), default=0
        )
        lines = []
        for block in self._blocks:
            if isinstance(block, _Element):
                within_article = best_rank == block.parent.mark == _ARTICLE_RANK
                if not (within_article or block.parent.is_furniture):
                    lines += [GAP] * (2 if block.blocks > 1 else 1)
            elif line := _read_block(block, best_rank):
                lines.append(line)
        return lines

    def _end_block(self) -> None:
        if self._texts:
            self._blocks.append(self._texts)
            self._texts[0][1].blocks += not all(
                text.isspace() for text, _ in self._texts
            )
            self._texts = []

    def _settle_flags(self) -> None:
        root, *elements = self._elements
        for element in reversed(elements):
            element.parent.size += element.size
            element.parent.blocks += element.blocks
            element.parent.has_headline |= element.has_headline
        for element in elements:
            parent = element.parent
            if (
                element.blocks < 2
                or element.tag not in _CONTAINER_TAGS
                and element.tag != "td"
            ):
                element.container = parent.container
            element.is_headline |= parent.is_headline
            element.is_link |= parent.is_link and element.tag not in _PARAGRAPH_TAGS
            is_nested_article = element.mark == parent.mark == _ARTICLE_RANK
            element.mark = max(element.mark, parent.mark)
            element.is_furniture |= (
                is_nested_article or element.is_header and not element.mark
            )
            # A wrapper around the headline and most of the text is not boilerplate, even if its
            # tag or attributes suggest so.
            is_wrapper = element.has_headline and 2 * element.size > root.size
            element.is_furniture = (
                parent.is_furniture or element.is_furniture and not is_wrapper
            )


def _parse_keywords_and_role(attributes: str) -> tuple[set[str], str]:
    """Return the class, id and role keywords (plus ``hidden`` if not displayed), and the role."""
    words, role = set(), ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "role":
            role = value.strip("\"' ").lower()
        if name in ("class", "id", "role"):
            cleaned = re.sub(r"\b(?:category|has|no|tag|with)-[\w-]+", "", value)
            words.update(
                word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", cleaned)
            )
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display\s*:\s*none", value)
        ):
            words.add("hidden")
    return words, role


def _read_block(block: list[tuple[str, _Element]], best_rank: int) -> Line | None:
    fragments = [
        (html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)), element.is_link)
        for text, element in block
        if not element.is_furniture and element.mark >= best_rank
    ]
    text = " ".join("".join(fragment for fragment, _ in fragments).split())
    if not text:
        return None
    link_length = sum(
        len(fragment.strip()) for fragment, is_link in fragments if is_link
    )
    _, element = block[0]
    may_be_menu = best_rank != _ARTICLE_RANK and not element.is_headline
    if may_be_menu and link_length > _MAX_LINK_DENSITY * len(text):
        return GAP
    length = max(len(text) - link_length, 1)
    container = element.container
    return Line(text, length, element.is_headline, container.number, container.series)
