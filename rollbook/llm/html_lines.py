"""Event-based parsing of HTML into text lines with per-line tag and link counts.

A line is the text between two block boundaries, so line breaks in the source are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q
    rt ruby s samp script small span strike strong style sub sup time tt u var wbr""".split()
)

# Elements whose content is not rendered as page text.
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
}

_TAG_START = re.compile(r"<[A-Za-z/!?]")
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{20,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Block:
    """A block element spanning the lines from ``first`` to ``end`` (exclusive)."""

    tag: str
    classes: str = ""
    id: str = ""
    role: str = ""
    in_article: bool = False
    parent: "Block | None" = None
    first: int = 0
    end: int = 0


@dataclass
class Line:
    """A line's text, tag count since the previous line, link count, link text length and block."""

    text: str
    tags: int
    links: int
    linked: int
    block: Block


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's lines and its non-empty block elements, children before parents."""
    # Drop an unterminated tag, as browsers do. The parser would repeatedly rescan for its end.
    if unterminated_tag := _TAG_START.search(html, html.rfind(">") + 1):
        html = html[: unterminated_tag.start()]
    parser = _LineParser()
    parser.feed(_OVERLONG_CHAR_REF.sub("&#65533", html))
    parser.close()
    return parser.lines, parser.blocks


@dataclass
class _OpenElement:
    """An element on the parser stack, with the state that its text inherits."""

    tag: str
    block: Block
    hidden: bool = False
    linked: bool = False


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", Block(""))]
        self._open_tags = Counter([""])
        self._parts: list[str] = []
        self._holder = self._stack[0].block
        self._tags = self._links = self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS and tag not in _INVISIBLE_TAGS
        if is_block and not self._stack[-1].hidden:
            self._end_line()
        if is_block and tag != "br":
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while self._stack[-1].block.tag in tags_to_close:
                self._close(self._stack[-1].block.tag)
        self._tags += 1
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = tag in _INVISIBLE_TAGS or _is_hidden(attributes)
        is_link = tag == "a" and "href" in attributes
        block = parent.block
        if is_block:
            # Inside <pre>, these attributes describe syntax highlighting, not a block's purpose.
            semantic_attrs = {} if self._open_tags["pre"] else attributes
            attr_values = (
                semantic_attrs.get(name, "") for name in ("class", "id", "role")
            )
            block = Block(
                tag,
                *attr_values,
                self._open_tags["article"] > 0,
                block,
                len(self.lines),
            )
        self._stack.append(
            _OpenElement(
                tag, block, parent.hidden or is_hidden, parent.linked or is_link
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            self._parts.append(data)
            self._holder = element.block
            if element.linked and not data.isspace():
                self._links += 1
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base parser would raise on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._close("")

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while True:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            if element.tag == element.block.tag:
                if not (self._stack and self._stack[-1].hidden):
                    self._end_line()
                element.block.end = len(self.lines)
                if element.block.end > element.block.first:
                    self.blocks.append(element.block)
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._tags, self._links, self._linked, self._holder)
            )
            self._tags = 0
        self._parts, self._links, self._linked = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
