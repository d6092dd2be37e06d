"""CSS selector parsing and matching for a static page with no user interaction."""

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

from gridlens.llm.html_tree import Element


class ElementPosition(NamedTuple):
    """An element and its 1-based ``position`` among its parent's ``n_siblings`` child elements."""

    element: Element
    position: int
    n_siblings: int


Test = Callable[[ElementPosition], bool]

# Specificity weights of id, class and tag selectors.
ID, CLASS, TAG = 2**40, 2**20, 1
ATTRIBUTE_MATCHERS: dict[str | None, Callable[[str, str], bool]] = {
    None: lambda actual, expected: True,
    "": str.__eq__,
    "~": lambda actual, expected: expected in actual.split(),
    "|": lambda actual, expected: f"{actual}-".startswith(f"{expected}-"),
    "^": str.startswith,
    "$": str.endswith,
    "*": str.__contains__,
}
# Pseudo-elements, and pseudo-classes that require user interaction.
NEVER_MATCHING_PSEUDOS = "active after before first-letter first-line focus focus-visible focus-within hover target visited".split()
PSEUDO_CLASSES: dict[str, Test] = {
    **dict.fromkeys(NEVER_MATCHING_PSEUDOS, lambda node: False),
    "root": lambda node: node.element.tag == "html",
    "empty": lambda node: not node.element.children,
    "checked": lambda node: not node.element.attributes.keys().isdisjoint(
        ("checked", "selected")
    ),
    "first-child": lambda node: node.position == 1,
    "last-child": lambda node: node.position == node.n_siblings,
    "only-child": lambda node: node.n_siblings == 1,
}

_NAME_PATTERN = r"(?:[\w-]|\\.)++"
_SELECTOR_PART_RE = re.compile(
    rf"""(?P<sign>[.#]?) (?P<name>{_NAME_PATTERN}|\*)
       | \[\s*+ (?P<attribute>{_NAME_PATTERN}) \s*+ (?:(?P<relation>[~|^$*]?)=\s*+(?P<value>"[^"]*+"|'[^']*+'|[^\]]*+)\s*+)? \]
       | :(?P<pseudo>:?[\w-]++) (?:\((?P<argument>(?:[^()]|\([^()]*+\))*+)\))?
       | \s* (?P<combinator>[\s>+~,]) \s*+""",
    re.VERBOSE,
)
_NTH_RE = re.compile(r"(?:([+-]?)(\d{0,9})n)?([+-]?\d{1,9})?")


@dataclass(eq=False, repr=False)
class Step:
    """A compound selector: the predicates one element must satisfy. The last step represents the whole selector.

    ``combinator`` specifies where the ``previous`` step must have matched. ``key`` is a required id, class or tag,
    or ``*``. Unsupported parts of a selector are treated as matching and set ``certain`` to False.
    """

    previous: "Step | None" = None
    combinator: str = " "
    specificity: int = 0
    certain: bool = True
    key: str = "*"
    tests: list[Test] = field(default_factory=list)

    def passes(self, node: ElementPosition) -> bool:
        """Return whether the element satisfies this step's predicates, ignoring previous steps."""
        return all(predicate(node) for predicate in self.tests)


def get_index_keys(element: Element) -> list[str]:
    """Return the index keys used to look up candidate steps for an element."""
    classes = [f".{name}" for name in element.attributes.get("class", "").split()]
    return ["*", element.tag, f"#{element.attributes.get('id', '')}", *classes]


def parse_selectors(text: str) -> list[Step]:
    """Parse a selector list and return each selector's last step, or an empty list if the input is malformed."""
    text = text.strip()
    position = 0
    selectors = [Step()]
    while token := _SELECTOR_PART_RE.match(text, position):
        position, step = token.end(), selectors[-1]
        if token["combinator"] == ",":
            selectors.append(Step())
        elif token["combinator"]:
            selectors[-1] = Step(
                step, token["combinator"].strip() or " ", step.specificity, step.certain
            )
        else:
            predicate, specificity = _parse_simple_selector(token)
            step.tests.append(predicate or (lambda node: True))
            step.specificity += specificity
            step.certain &= predicate is not None
            step.key = _get_index_key(token) if token["name"] else step.key
    return (
        selectors
        if position == len(text) and all(step.tests for step in selectors)
        else []
    )


def _get_index_key(token: re.Match) -> str:
    return (
        token["sign"] + token["name"].replace("\\", "")
        if token["sign"]
        else token["name"].lower()
    )


def _parse_simple_selector(token: re.Match) -> tuple[Test | None, int]:
    if token["name"]:
        key = _get_index_key(token)
        return (lambda node: key in get_index_keys(node.element)), {
            "#": ID,
            ".": CLASS,
            "*": 0,
        }.get(key[0], TAG)
    if token["pseudo"]:
        return _parse_pseudo_class(token["pseudo"].lower(), token["argument"] or "")
    name = token["attribute"].lower()
    expected = (token["value"] or "").strip().strip("\"'")
    matcher = ATTRIBUTE_MATCHERS[token["relation"]]
    return (
        lambda node: name in node.element.attributes
        and matcher(node.element.attributes[name], expected)
    ), CLASS


def _parse_pseudo_class(name: str, argument: str) -> tuple[Test | None, int]:
    if name in ("is", "not", "where"):
        selectors = parse_selectors(argument)
        specificity = max(
            [0, *[step.specificity for step in selectors if name != "where"]]
        )
        if not selectors or any(
            step.previous or not step.certain for step in selectors
        ):
            return None, specificity
        return (
            lambda node: any(step.passes(node) for step in selectors) != (name == "not")
        ), specificity
    formula = "".join(argument.lower().split())
    if name == "nth-child" and (
        nth := _NTH_RE.fullmatch({"odd": "2n+1", "even": "2n"}.get(formula, formula))
    ):
        offset = int(nth[3] or 0)
        stride = 0 if nth[2] is None else int(nth[1] + (nth[2] or "1"))
        positions = (
            range(offset, 2**62 if stride > 0 else 0, stride) if stride else [offset]
        )
        return (lambda node: node.position in positions), CLASS
    return (
        (lambda node: False) if name.startswith(":") else PSEUDO_CLASSES.get(name)
    ), CLASS
