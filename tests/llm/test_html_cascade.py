"""Compare visible text from random pages and stylesheets with a recursive reference CSS cascade."""

import random
from dataclasses import dataclass, field
from itertools import count

from hypothesis import given, settings
from hypothesis import strategies as st

from gridlens.llm.html_text import render

TAGS = ["div", "span", "nav"]
SIMPLE_SELECTORS = [".a", ".b", "#x", "[hidden]", ":first-child"]
VALUES = [
    ("display", "none"),
    ("display", "block"),
    ("visibility", "hidden"),
    ("visibility", "visible"),
]


@dataclass(eq=False)
class Node:
    traits: set
    inline: list
    word: str
    ancestors: list
    elders: list
    children: list = field(default_factory=list)


HTML = Node({":first-child"}, [], "", [], [])
BODY = Node(set(), [], "", [HTML], elders=[Node({":first-child"}, [], "", [HTML], [])])


def random_declaration(rng):
    return *rng.choice(VALUES), rng.random() < 0.2


def format_declaration(name, value, is_important):
    return f"{name}: {value}{' !important' * is_important};"


def random_page(rng, word_ids, ancestors):
    """Generate random sibling nodes and return them with their HTML."""
    nodes, html = [], ""
    for _ in range(rng.randint(ancestors[0] is BODY, 6 - len(ancestors))):
        tag, selectors = rng.choice(TAGS), {
            selector for selector in SIMPLE_SELECTORS[:4] if rng.random() < 0.3
        }
        inline = [random_declaration(rng) for _ in range(rng.choice([0, 0, 0, 1, 2]))]
        node = Node(
            {tag, *selectors, *[":first-child"] * (not nodes)},
            inline,
            f"w{next(word_ids)}",
            ancestors,
            nodes[::-1],
        )
        node.children, inner_html = random_page(rng, word_ids, [node, *ancestors])
        classes = " ".join(selector[1:] for selector in selectors if selector[0] == ".")
        attrs = " id=x" * ("#x" in selectors) + " hidden" * ("[hidden]" in selectors)
        style = " ".join(format_declaration(*decl) for decl in inline)
        html += f"<{tag} class='{classes}' style='{style}'{attrs}> {node.word} {inner_html}</{tag}>"
        nodes.append(node)
    return nodes, html


def random_selector(rng):
    """Return random (combinator, compound selector) pairs. The first combinator is ignored."""
    compounds = [
        rng.choice([[tag], [simple], [tag, simple]])
        for tag in TAGS
        for simple in SIMPLE_SELECTORS
    ]
    return [
        (rng.choice("  >+~"), compound)
        for compound in rng.choices(compounds, k=rng.randint(1, 3))
    ]


def matches(node, selector):
    *prefix, (combinator, compound) = selector
    related = {
        " ": node.ancestors,
        ">": node.ancestors[:1],
        "~": node.elders,
        "+": node.elders[:1],
    }[combinator]
    return node.traits >= set(compound) and (
        not prefix or any(matches(other, prefix) for other in related)
    )


def specificity(selector):
    first_chars = [simple[0] for _, compound in selector for simple in compound]
    return (
        first_chars.count("#"),
        sum(char in ".[:" for char in first_chars),
        sum(map(str.isalpha, first_chars)),
    )


def visible_words(nodes, rules, inherited_visibility):
    for node in nodes:
        ranked = [
            ((decl[2], 0, specificity(selector)), decl)
            for selector, decl in rules
            if matches(node, selector)
        ]
        ranked += [((decl[2], 1), decl) for decl in node.inline]
        style = {
            "display": "none" if "[hidden]" in node.traits else "block",
            "visibility": inherited_visibility,
        }
        style |= {
            name: value
            for _, (name, value, _) in sorted(ranked, key=lambda pair: pair[0])
        }
        if style["display"] != "none":
            yield from [node.word] * (style["visibility"] == "visible")
            yield from visible_words(node.children, rules, style["visibility"])


@settings(deadline=None, max_examples=600)
@given(st.integers())
def test_visible_words_match_reference_cascade(seed):
    rng = random.Random(seed)
    nodes, html = random_page(rng, count(), [BODY, HTML])
    rules = [
        (random_selector(rng), random_declaration(rng))
        for _ in range(rng.randrange(12))
    ]
    stylesheet = ""
    for selector, decl in rules:
        stylesheet += (
            "".join(
                combinator + "".join(compound) for combinator, compound in selector
            )[1:]
            + f"{{{format_declaration(*decl)}}}"
        )
    assert render(f"{html}<style>{stylesheet}</style>").split() == list(
        visible_words(nodes, rules, "visible")
    )
