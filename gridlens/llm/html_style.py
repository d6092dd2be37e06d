"""Apply the CSS cascade to a page's own styles to determine what is visible in a desktop browser.

Declarations are ranked by importance, then inline style, specificity and source order. A rule with an unsupported
condition can show content but never hide it, so text is retained when its visibility is unknown.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from gridlens.llm.html_selectors import (
    ElementPosition,
    Step,
    get_index_keys,
    parse_selectors,
)
from gridlens.llm.html_tree import (
    BLOCK_TAGS,
    NON_RENDERED_TAGS,
    PREFORMATTED_TAGS,
    TABLE_PART_TAGS,
    Element,
    Page,
)

VIEWPORT_WIDTH_PX = 1280
PIXELS_PER_UNIT = {"px": 1, "em": 16, "rem": 16}
HIDDEN_VALUES = ("none", "hidden", "collapse")
# Three-valued logic for conditions, ordered so that AND is min() and OR is max().
NO, PERHAPS, YES = 0, 1, 2

_DECLARATION_RE = re.compile(
    r"(?<![\w-])(display|visibility|white-space)\s*+:\s*+([\w-]++)[^;!]*+(!\s*+important)?"
)
_COMMENT_RE = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_MEDIA_WIDTH_RE = re.compile(
    r"\(\s*(min|max)-width\s*:\s*(\d+(?:\.\d+)?)(px|r?em)\s*\)"
)

Steps = frozenset[Step]


class _Declaration(NamedTuple):
    """A CSS declaration. For a given property, the one that compares greatest takes precedence."""

    is_important: bool
    is_inline: bool
    specificity: int
    order: tuple[int, int]
    name: str
    value: str


class _VisibleElement(NamedTuple):
    """A displayed element with the steps it ``matched``. ``inherited`` also includes its ancestors' matches."""

    element: Element
    matched: Steps
    inherited: Steps
    is_visible: bool


def remove_hidden_elements(page: Page) -> Element:
    """Prune hidden content from the page's tree and return the root. Each element is visited once."""
    stylesheet = _Sheet(page.styles)
    document = Element("", {}, [page.html])
    stack = [_VisibleElement(document, Steps(), Steps(), True)]
    while stack:
        stack.extend(_prune_hidden_children(stack.pop(), stylesheet))
    return document


def _prune_hidden_children(
    parent_state: _VisibleElement, stylesheet: "_Sheet"
) -> Iterator[_VisibleElement]:
    """Remove an element's hidden children in place and yield the remaining child elements."""
    parent = parent_state.element
    children = parent_state.element.children
    is_collapsed = parent.tag == "details" and "open" not in parent.attributes
    # Matched steps that can serve as a step's predecessor, keyed by combinator.
    context = {
        " ": parent_state.inherited,
        ">": parent_state.matched,
        "+": Steps(),
        "~": Steps(),
    }
    position = 0
    n_siblings = sum(isinstance(child, Element) for child in children)
    parent.children = []
    for child in children:
        if isinstance(child, str):
            parent.children += [child] * (parent_state.is_visible and not is_collapsed)
            continue
        position += 1
        matched = stylesheet.matches(
            ElementPosition(child, position, n_siblings), context
        )
        context["+"], context["~"] = matched, context["~"] | matched
        style = stylesheet.style(child, matched)
        if (
            style["display"] != "none"
            and child.tag not in NON_RENDERED_TAGS
            and (child.tag == "summary" or not is_collapsed)
        ):
            child.is_block = not style["display"].startswith(("inline", "contents"))
            white_space = style.get(
                "white-space", "pre" if child.tag in PREFORMATTED_TAGS else "inherit"
            )
            child.keeps_space = (
                parent.keeps_space
                if white_space == "inherit"
                else white_space.startswith(("pre", "break"))
            )
            visibility = style.get("visibility")
            is_visible = visibility == "visible" or (
                parent_state.is_visible and visibility not in HIDDEN_VALUES
            )
            parent.children.append(child)
            yield _VisibleElement(
                child, matched, parent_state.inherited | matched, is_visible
            )


class _Sheet:
    """The combined rules of all ``<style>`` elements, wherever they appear in the page."""

    def __init__(self, styles: list[Element]) -> None:
        self.by_key: dict[str, list[Step]] = {}
        self.declared: dict[Step, list[_Declaration]] = {}
        for rule_index, (selectors, body, condition) in enumerate(
            rule for style in styles for rule in _parse_rules(style)
        ):
            for step in parse_selectors(selectors):
                may_hide = step.certain and condition == YES
                declarations = _parse_declarations(body, step.specificity, rule_index)
                self.declared[step] = [
                    decl
                    for decl in declarations
                    if may_hide or decl.value not in HIDDEN_VALUES
                ]
                while step:
                    self.by_key.setdefault(step.key, []).append(step)
                    step = step.previous

    def matches(self, node: ElementPosition, context: dict[str, Steps]) -> Steps:
        if not self.by_key:
            return Steps()
        candidates = [
            step
            for key in get_index_keys(node.element)
            for step in self.by_key.get(key, ())
        ]
        reachable = [
            step
            for step in candidates
            if not step.previous or step.previous in context[step.combinator]
        ]
        return Steps(step for step in reachable if step.passes(node))

    def style(self, element: Element, matched: Steps) -> dict[str, str]:
        tag, attributes = element.tag, element.attributes
        declarations = [
            decl for step in matched for decl in self.declared.get(step, ())
        ]
        if "style" in attributes:
            declarations += _parse_declarations(attributes["style"], is_inline=True)
        style = {decl.name: decl.value for decl in sorted(declarations)}
        # Always show html and body: pages that hide them rely on a script to reveal them.
        if tag in ("html", "body"):
            return style | {"display": "block", "visibility": "visible"}
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        is_block = tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag == "option"
        return {
            "display": "none" if is_hidden else "block" if is_block else "inline"
        } | style


def _parse_declarations(
    text: str, specificity: int = 0, rule_index: int = 0, is_inline: bool = False
) -> list[_Declaration]:
    return [
        _Declaration(
            bool(important), is_inline, specificity, (rule_index, index), name, value
        )
        for index, (name, value, important) in enumerate(
            _DECLARATION_RE.findall(text.lower())
        )
    ]


def _parse_rules(style: Element) -> Iterator[tuple[str, str, int]]:
    """Yield the selectors, body and evaluated enclosing condition of each rule that affects text rendering."""
    css = _COMMENT_RE.sub("", "".join(style.children))
    conditions = [_evaluate_media_query(style.attributes.get("media", ""))]
    selectors = ""
    for text, brace in re.findall(r"([^{}]*+)([{}]|\Z)", css):
        if brace == "{":
            selectors = text.rpartition(";")[2].strip()
            conditions.append(min(conditions[-1], _evaluate_prelude(selectors.lower())))
            continue
        if len(conditions) > 1:
            conditions.pop()
        if selectors and conditions[-1] != NO and _DECLARATION_RE.search(text.lower()):
            yield selectors, text, conditions[-1]
        selectors = ""


def _evaluate_prelude(prelude: str) -> int:
    """Evaluate whether the rules nested in a block with this prelude apply."""
    if prelude.startswith("@media"):
        return _evaluate_media_query(prelude.removeprefix("@media"))
    return (
        YES
        if prelude.startswith("@layer")
        else PERHAPS if prelude.startswith(("@supports", "@container")) else NO
    )


def _evaluate_media_query(media: str) -> int:
    def evaluate_term(term: str) -> int:
        if width_match := _MEDIA_WIDTH_RE.fullmatch(term):
            excess_px = (
                VIEWPORT_WIDTH_PX
                - float(width_match[2]) * PIXELS_PER_UNIT[width_match[3]]
            )
            return (
                YES
                if (excess_px >= 0 if width_match[1] == "min" else excess_px <= 0)
                else NO
            )
        return (
            PERHAPS
            if term[0] == "("
            else YES if term in ("all", "and", "not", "only", "screen") else NO
        )

    results = []
    for query in media.lower().split(","):
        terms = re.findall(r"\([^)]*+\)?|[\w-]++", query)
        result = min(map(evaluate_term, terms), default=YES)
        results.append(YES - result if "not" in terms else result)
    return max(results)
