"""Parse HTML into elements and text fragments in linear time, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup hr legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": _CELL_TAGS | {"tr"},
    **dict.fromkeys(
        ["thead", "tbody", "tfoot"], _CELL_TAGS | {"tr", "thead", "tbody", "tfoot"}
    ),
    **dict.fromkeys(PARAGRAPH_TAGS, HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Numbers this large are not valid code points, and Python refuses to parse very long integers.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.I) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False)
class Element:
    """An HTML element. Its counts cover the whole subtree once the element is closed."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    in_link: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    has_headline: bool = False
    has_main: bool = False


class Page:
    """A parsed page: ``elements`` in document order from the body, and ``lines`` of text fragments between breaks."""

    def __init__(self, markup: str):
        self.body = Element("body", {}, None)
        self.elements, self.lines = [self.body], [[]]
        self._current, self._blocks, self._open = self.body, [self.body], Counter()
        position = 0
        while token := _MARKUP_PATTERN.search(markup, position):
            self._add_text(markup[position : token.start()])
            position = token.end()
            tag = (token[2] or "").lower()
            if tag in BLOCK_TAGS or tag == "br":
                self.lines.append([])
            if token[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                position = (
                    position
                    if token[3].endswith("/")
                    else _END_TAG_PATTERNS[tag].search(markup, position).end()
                )
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, token[3])
        self._add_text(markup[position:])
        while self._current is not self.body:
            self._pop()

    def _add_text(self, raw_text: str) -> None:
        if not raw_text:
            return
        text = html.unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("&#0;", raw_text)).replace(
            "\N{BYTE ORDER MARK}", ""
        )
        chars = len(text.strip())
        # Wrap text directly inside a container in an implicit paragraph, so that it gets its own density.
        if (
            chars
            and self._current is self._blocks[-1]
            and self._current.tag not in PARAGRAPH_TAGS
        ):
            self._start("p", "")
        self._current.chars += chars
        self._current.link_chars += chars * self._current.in_link
        self.lines[-1].append((self._current, text))

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (
                block_tag := self._blocks[-1].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
        elif tag == "a":
            self._end("a")
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_link = tag == "a" and "href" in attributes
        element = Element(
            tag, attributes, self._current, is_link or self._current.in_link
        )
        element.has_headline, element.has_main = tag == "h1", tag == "main"
        self._current.link_tags += is_link
        self._current = element
        self.elements.append(element)
        self._open[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and not is_link and raw_attributes.endswith("/")
        ):
            self._pop()

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and its descendants. Unmatched end tags are ignored."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._pop()

    def _pop(self) -> None:
        element = self._current
        parent = self._current.parent
        parent.chars += element.chars
        parent.link_chars += element.link_chars
        parent.tags += element.tags + 1
        parent.link_tags += element.link_tags
        parent.has_headline |= element.has_headline
        parent.has_main |= element.has_main
        self._current = parent
        self._open[element.tag] -= 1
        if element is self._blocks[-1]:
            self._blocks.pop()
