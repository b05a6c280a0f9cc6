"""Parse HTML into an element tree and its text blocks.

Like a browser, the parser accepts any input: it infers missing end tags and ignores unmatched ones.
It runs in linear time without recursion, even on malformed or deeply nested markup.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<raw>script|style|title|textarea|noscript|noframes|iframe)(?=[\s/>])
            (?:[^>]*+(?<=/)>|.*?(?:</(?P=raw)[^>]*+>?|\Z))
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Python raises an error when parsing an integer with thousands of digits.
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd address caption figcaption summary".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header"
    " hgroup hr main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(("html", "head", "body"))
# Maps each start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "tbody": ("td", "th", "tr", "thead", "tbody"),
    **dict.fromkeys(["p", *HEADING_TAGS], HEADING_TAGS),
}


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``block`` is its nearest block-level ancestor, or itself if block-level."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = field(repr=False)
    block: "Element" = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.block = (
            self if self.tag in _BLOCK_TAGS or not self.parent else self.parent.block
        )


@dataclass(slots=True)
class TextRun:
    """Decoded text between two tags."""

    text: str
    element: Element
    is_link: bool


class Page:
    """A parsed page: ``elements`` in document order, root first, and ``blocks`` of text runs."""

    def __init__(self, source: str) -> None:
        self._current = Element("body", {}, None)
        self._open: Counter[str] = Counter()
        self._after_line_break = False
        self.elements = [self._current]
        self.blocks: list[list[TextRun]] = [[]]
        position = int(source.startswith("\ufeff"))
        for match in _MARKUP_PATTERN.finditer(source):
            if position < match.start():
                self._add_text(source[position : match.start()])
            position = match.end()
            tag = (match["tag"] or "").lower()
            if match["end"]:
                self._end(tag)
            elif tag and tag not in _IGNORED_TAGS:
                self._start(tag, match["attributes"])
        self._add_text(source[position:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
        if text.strip():
            self._after_line_break = False
        elif not self.blocks[-1]:
            return
        self.blocks[-1].append(TextRun(text, self._current, self._open["a"] > 0))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost := self._current.block.tag
            ) == "p" or innermost in tags_to_close:
                self._end(innermost)
            self._new_block()
        elif (
            tag == "br"
        ):  # A single <br> is whitespace; two in a row start a new paragraph.
            if self._after_line_break:
                self._new_block()
            self._add_text(" ")
            self._after_line_break = True
        elif tag == "a":
            self._end(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            matches = _ATTRIBUTE_PATTERN.findall(attributes)
            values = {
                name.lower(): "".join(value_groups) for name, *value_groups in matches
            }
            self._current = Element(tag, values, self._current)
            self._open[tag] += 1
            self.elements.append(self._current)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._new_block()
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return
            if closed.tag in _BLOCK_TAGS:
                self._new_block()

    def _new_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
