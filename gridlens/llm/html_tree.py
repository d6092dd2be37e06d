"""Parse HTML into an element tree, inferring the optional tags that authors may omit.

The element tables follow the parsing and rendering chapters of the HTML standard.
"""

import re
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
NON_RENDERED_TAGS = _tag_set(
    """
    audio canvas datalist defs desc iframe noembed noframes noscript rp script style template title video"""
)
FOREIGN_TAGS = _tag_set("math svg")
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
PREFORMATTED_TAGS = _tag_set("listing pre textarea xmp")
# Block elements with vertical margins, followed by the full set of block elements.
MARGIN_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCK_TAGS = MARGIN_TAGS | _tag_set("""
    address article aside center dd details dialog div dt fieldset figcaption footer form header hgroup legend li main
    nav search section summary""")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
# Scope boundaries: tags within these elements don't close anything outside them.
SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
TABLE_SCOPE_TAGS = _tag_set("table template")
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), SCOPE_TAGS | BLOCK_TAGS),
    "li": (_tag_set("li"), SCOPE_TAGS | LIST_TAGS),
    "option": (_tag_set("option"), SCOPE_TAGS | _tag_set("select")),
    "optgroup": (_tag_set("optgroup option"), SCOPE_TAGS | _tag_set("select")),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, TABLE_SCOPE_TAGS),
    **dict.fromkeys(
        CELL_TAGS, (CELL_TAGS | _tag_set("caption colgroup"), TABLE_SCOPE_TAGS)
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | _tag_set("caption colgroup"),
        (TABLE_PART_TAGS, TABLE_SCOPE_TAGS),
    ),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), SCOPE_TAGS | _tag_set("dl"))),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), SCOPE_TAGS | _tag_set("ruby"))),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
}

_MARKUP_RE = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+) >?
           | [!?/][^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element. ``is_block`` and ``keeps_space`` are set once the page's styles have been applied."""

    tag: str
    attributes: dict[str, str]
    children: list["Element | str"] = field(default_factory=list)
    is_block: bool = True
    keeps_space: bool = False


class Page(NamedTuple):
    """A parsed page: the root ``html`` element, with all content in its body, and its ``style`` elements."""

    html: Element
    styles: list[Element]


def parse(html: str) -> Page:
    """Parse any string as HTML, in linear time regardless of nesting depth."""
    html = (
        html.removeprefix("\N{BYTE ORDER MARK}")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_RE.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if markup["end"]:
            builder.end(tag)
        elif tag:
            builder.start(tag, markup["attributes"])
            if tag in RAW_TEXT_TAGS and builder.open.current.tag == tag:
                content_end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
                builder.add_text(html[position:content_end])
                position = content_end
    builder.add_text(html[position:])
    return Page(builder.implied["html"], builder.styles)


class _TreeBuilder:
    """Tree builder that always implies html, head and body, since head content is hidden wherever it appears."""

    def __init__(self) -> None:
        head = Element("head", {})
        body = Element("body", {})
        self.implied = {
            "html": Element("html", {}, [head, body]),
            "head": head,
            "body": body,
        }
        self.open = _OpenElements(body)
        self.styles: list[Element] = []

    def add_text(self, text: str) -> None:
        if text:
            parent = self.open.current
            skip_leading_newline = (
                parent.tag in PREFORMATTED_TAGS
                and not parent.children
                and text[0] == "\n"
            )
            parent.children.append(_decode_entities(text[skip_leading_newline:]))

    def start(self, tag: str, attribute_text: str) -> None:
        if tag in self.implied:
            for name, value in _parse_attributes(attribute_text).items():
                self.implied[tag].attributes.setdefault(name, value)
            return
        if tag in TABLE_PART_TAGS and not self.open.find(("table",)):
            return
        if tag in BLOCK_TAGS:
            self.open.close(("p",), SCOPE_TAGS)
        while tag in IMPLIED_END_TAGS and self.open.close(*IMPLIED_END_TAGS[tag]):
            pass
        if tag in CELL_TAGS and not self.open.find(("tr",), TABLE_SCOPE_TAGS):
            self.start("tr", "")

        element = Element(tag, _parse_attributes(attribute_text))
        self.open.current.children.append(element)
        if tag == "style" and not self.open.find(("template",)):
            self.styles.append(element)
        is_self_closing = attribute_text.endswith("/") and (
            tag in FOREIGN_TAGS or self.open.find(FOREIGN_TAGS)
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self.open.push(element)

    def end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self.open.find(("p",), SCOPE_TAGS)):
            self.start(tag, "")
        if tag in TABLE_PART_TAGS or tag in TABLE_SCOPE_TAGS:
            self.open.close((tag,), TABLE_SCOPE_TAGS if tag != "template" else ())
        elif tag in BLOCK_TAGS or tag in SCOPE_TAGS or tag in NON_RENDERED_TAGS:
            self.open.close(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS,
            )
        else:
            self.open.close_inline(tag, SCOPE_TAGS)


class _OpenElements:
    """The stack of open elements. Depths are indexed by tag, so lookups never scan the stack."""

    def __init__(self, body: Element) -> None:
        self.current = body
        self._stack: list[Element | None] = [body]
        self._depths: dict[str, list[int]] = {}
        self._inline_depths: list[int] = []

    def push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._stack))
        if element.tag not in BLOCK_TAGS:
            self._inline_depths.append(len(self._stack))
        self._stack.append(element)
        self.current = element

    def find(self, tags: Iterable[str], scopes: Iterable[str] = ()) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if absent or one of ``scopes`` is deeper."""
        depth = max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )
        return 0 if depth and scopes and self.find(scopes) > depth else depth

    def close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        """Close the element matched by :meth:`find`, if any, and all its open descendants."""
        if depth := self.find(tags, scopes):
            self._end(range(len(self._stack) - 1, depth - 1, -1))
        return depth > 0

    def close_inline(self, tag: str, scopes: Iterable[str]) -> None:
        """Close an inline element without closing the block elements opened inside it."""
        if depth := self.find((tag,), scopes):
            self._end(
                self._inline_depths[bisect_left(self._inline_depths, depth) :][::-1]
            )

    def _end(self, descending_depths: Iterable[int]) -> None:
        for depth in descending_depths:
            if element := self._stack[depth]:
                self._stack[depth] = None
                self._depths[element.tag].pop()
                if not self._depths[element.tag]:
                    del self._depths[element.tag]
                if element.tag not in BLOCK_TAGS:
                    self._inline_depths.pop()
        while self._stack[-1] is None:
            self._stack.pop()
        self.current = self._stack[-1]


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    return (
        {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE_RE.findall(text))
        }
        if text
        else {}
    )


def _decode_entities(text: str) -> str:
    """Decode character references. Oversized numeric ones are replaced first to avoid Python's integer digit limit."""
    return (
        unescape(re.sub(r"&#[0-9]{100,}+;?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
