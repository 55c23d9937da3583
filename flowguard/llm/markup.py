"""Convert HTML to lines of text, with blank lines at structural boundaries.

The parser tolerates unclosed, unmatched and truncated tags, and runs in time linear in the page size.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass

IN_ARTICLE = 2

# Tags grouped by how they affect text extraction.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe noembed noframes"
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_PARAGRAPH_TAGS = set(
    "p br hr pre blockquote ul ol li dl dt dd table tr th caption figure figcaption summary".split()
)
_CONTAINER_TAGS = set(
    "body main article section div td details address center fieldset hgroup".split()
)
_BOILERPLATE_TAGS = set("nav menu header footer aside form dialog".split())
_WIDGET_TAGS = set(
    "button select datalist label svg canvas video audio object template".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _HEADING_TAGS | _PARAGRAPH_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_CONTENT_LEVELS = {"main": 1, "article": IN_ARTICLE, "articleBody": IN_ARTICLE}
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Class, id and role keywords that indicate boilerplate. Names with a modifier ("has-sidebar") describe layout instead.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising adsbygoogle alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_MODIFIERS = {"has", "with", "without", "no", "tag", "category"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
            | (?P<raw>{_RAW_TEXT_TAGS.replace(" ", "|")})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=raw)\b[^>]*+>?|\Z))
            | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits, and eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(frozen=True, slots=True)
class Line:
    """A block of text and the number of blank lines left before it by stripped markup.

    ``marked`` is the content level: 2 inside an article, 1 elsewhere in the main content, and 0 otherwise.
    """

    text: str
    link_chars: int
    blanks_before: int
    marked: int
    is_heading: bool


@dataclass(slots=True)
class _Element:
    name: str
    parent: "_Element | None" = None
    marked: int = 0
    in_link: bool = False
    in_heading: bool = False
    stripped: bool = False
    holds_blocks: bool = False
    holds_article: bool = False

    def blank_lines(self, section_gap: int) -> int:
        """Return the blank line count at each boundary. A container with no child blocks counts as a paragraph."""
        if not self.parent or self.parent.marked == IN_ARTICLE or self.parent.stripped:
            return 0
        if (
            self.marked > self.parent.marked
            or self.name in _BOILERPLATE_TAGS
            and self.stripped
            and not self.parent.marked
        ):
            return section_gap
        return (
            -(-section_gap // 2)
            if self.name in _CONTAINER_TAGS and self.holds_blocks and not self.stripped
            else 0
        )


def extract_text_lines(page: str, section_gap: int) -> list[Line]:
    """Return the page's visible text blocks in order, excluding scripts, forms, navigation and other boilerplate.

    Section boundaries add ``section_gap`` blank lines, and other container boundaries add half as many.
    Elements inside an article add none, so an inline advert does not split the article.
    """
    lines = []
    parts = []
    link_chars = 0
    blanks = 0
    text_element = None
    for element, text in _events(page):
        if text is None:
            if block := " ".join("".join(parts).split()):
                lines.append(
                    Line(
                        block,
                        link_chars,
                        blanks,
                        text_element.marked,
                        text_element.in_heading,
                    )
                )
                blanks = 0
            parts = []
            link_chars = 0
            blanks = blanks + element.blank_lines(section_gap)
        elif not element.stripped:
            parts.append(html.unescape(text))
            link_chars = link_chars + len(parts[-1].strip()) * element.in_link
            text_element = element
    return lines


def _events(page: str) -> list[tuple[_Element, str | None]]:
    """Parse a page into ``(element, text)`` events for text nodes and ``(element, None)`` for block boundaries."""
    page = _LONG_REFERENCE.sub(r"&#\1", page.removeprefix("\ufeff"))
    stack, position = _OpenElementStack(), 0
    for tag in _MARKUP.finditer(page):
        stack.add_text(page[position : tag.start()])
        position = tag.end()
        if tag["closing"]:
            stack.close(tag["name"].lower())
        elif tag["name"]:
            stack.open(tag["name"].lower(), tag["attributes"])
    stack.add_text(page[position:])
    return stack.finish()


class _OpenElementStack:
    """Tracks open elements and implicitly closes those whose end tag is optional in HTML."""

    def __init__(self) -> None:
        self._stack = [_Element("")]
        self._open_names = Counter()
        self._elements: list[_Element] = []
        self._events: list[tuple[_Element, str | None]] = []

    def add_text(self, text: str) -> None:
        if text:
            self._events.append((self._stack[-1], text))

    def open(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS and name != "br" and self._open_names["p"]:
            self.close("p")
        if self._stack[-1].name in _IMPLIED_END_TAGS.get(name, ()):
            self.close(self._stack[-1].name)
        parent = self._stack[-1]
        markers = {name} & (
            _BOILERPLATE_TAGS | _WIDGET_TAGS | _CONTENT_LEVELS.keys()
        ) | _extract_attribute_markers(attributes)
        if parent.marked == IN_ARTICLE:
            markers.discard("header")
        element = _Element(
            name,
            parent,
            max(
                [parent.marked, *(_CONTENT_LEVELS.get(marker, 0) for marker in markers)]
            ),
        )
        element.in_link = name == "a" or parent.in_link and name not in _CONTAINER_TAGS
        element.in_heading = (
            name in _HEADING_TAGS or parent.in_heading and name not in _BLOCK_TAGS
        )
        element.stripped = bool(markers - _CONTENT_LEVELS.keys()) and name not in (
            "html",
            "body",
        )
        element.holds_article = (
            "main" in markers or name == "h1" and parent.marked == IN_ARTICLE
        )
        parent.holds_blocks |= name in _BLOCK_TAGS and name != "br"
        self._elements.append(element)
        if name in _BLOCK_TAGS:
            self._events.append((element, None))
        if name not in _VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            self._stack.append(element)
            self._open_names[name] += 1

    def close(self, name: str) -> None:
        if not self._open_names[name] and name in _BLOCK_TAGS:
            self._events.append((self._stack[0], None))
        while self._open_names[name]:
            element = self._stack.pop()
            self._open_names[element.name] -= 1
            if element.name in _BLOCK_TAGS:
                self._events.append((element, None))
            if element.name == name:
                break

    def finish(self) -> list[tuple[_Element, str | None]]:
        """Keep forms and containers that wrap the article, strip descendants of boilerplate, and return the events."""
        for element in reversed(self._elements):
            if element.holds_article and (
                element.name == "form"
                or element.name not in _BOILERPLATE_TAGS | _WIDGET_TAGS
            ):
                element.stripped, element.parent.holds_article = False, True
        for element in self._elements:
            element.stripped |= element.parent.stripped
        return [*self._events, (self._stack[0], None)]


def _extract_attribute_markers(attributes: str) -> set[str]:
    """Return the keywords in a tag's attributes that mark it as boilerplate or content."""
    markers = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("role", "itemprop") and value in _CONTENT_LEVELS:
            markers.add(value)
        elif name in ("class", "id", "role"):
            for token in value.split():
                words = [word.lower() for word in _NAME_PART.findall(token)]
                if _MODIFIERS.isdisjoint(words[:-1]):
                    markers.update(_BOILERPLATE_KEYWORDS.intersection(words))
        elif name == "hidden" or name == "style" and _INVISIBLE_STYLE.search(value):
            markers.add("hidden")
    return markers
