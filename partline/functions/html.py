"""Tolerant HTML reading for stored pages (runs inside Arrow batches).

Pages are not well-formed, so Spark's XPath functions do not apply.  This
module builds a small element tree with the standard library's
``html.parser`` and answers the CSS selector subset the extraction profiles
use: tag, ``.class``, ``#id``, ``[attr]``, ``[attr=value]``,
``:nth-child(n)``, ``:is(.a,.b)``, descendant (space) and child (``>``)
combinators.  ``:eq(n)`` keeps the n-th match (from 0) and ``:gt(n)`` those
after it, counted inside each element that the step before matched.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
             "meta", "param", "source", "track", "wbr"}
# An open element of the first kind is closed when one of the second opens.
IMPLIED_CLOSE = {"p": {"p", "div", "ul", "ol", "table", "h1", "h2", "h3", "section"},
                 "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
                 "tr": {"tr"}, "option": {"option"}}
HTML_SPACE = " \t\n\r\f"


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                parts.append(n)
            elif n.tag not in ("script", "style"):
                stack.extend(reversed(n.children))
        return " ".join("".join(parts).split())

    def classes(self):
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        closes = {t for t, openers in IMPLIED_CLOSE.items() if tag in openers}
        n = self.cur
        while n is not self.root and n.tag in closes:
            n = n.parent
            self.cur = n
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


_STEP = re.compile(r"([a-zA-Z0-9_*-]*)((?:[.#][\w-]+|\[[^\]]+\]|:(?:nth-child|eq|gt|is)\([^)]+\))*)")
_PART = re.compile(r"[.#][\w-]+|\[[^\]]+\]|:(?:nth-child|eq|gt|is)\([^)]+\)")


def _compile_step(text):
    m = _STEP.fullmatch(text)
    if not m:
        raise ValueError(f"unsupported selector step {text!r}")
    tag = m.group(1).lower() or "*"
    tests = []
    for part in _PART.findall(m.group(2)):
        if part.startswith("."):
            tests.append(("class", part[1:]))
        elif part.startswith("#"):
            tests.append(("id", part[1:]))
        elif part.startswith("["):
            body = part[1:-1]
            if "=" in body:
                k, v = body.split("=", 1)
                tests.append(("attr", (k.strip().lower(), v.strip().strip("'\""))))
            else:
                tests.append(("has", body.strip().lower()))
        else:
            kind, arg = part[1:-1].split("(")
            tests.append((kind, [c.strip(".") for c in arg.split(",")] if kind == "is" else int(arg)))
    return tag, tests


def compile_selector(selector: str):
    """Selector text to a list of ``(combinator, step)`` pairs."""
    tokens = selector.replace(">", " > ").split()
    steps, comb = [], " "
    for t in tokens:
        if t == ">":
            comb = ">"
            continue
        steps.append((comb, _compile_step(t)))
        comb = " "
    return steps


def _matches(node, step):
    tag, tests = step
    if tag != "*" and node.tag != tag:
        return False
    for kind, arg in tests:
        if kind == "class" and arg not in node.classes():
            return False
        if kind == "id" and node.attrs.get("id") != arg:
            return False
        if kind == "has" and arg not in node.attrs:
            return False
        if kind == "attr" and node.attrs.get(arg[0]) != arg[1]:
            return False
        if kind == "is" and not set(arg) & set(node.classes()):
            return False
        if kind == "nth-child":
            sibs = node.parent.elements() if node.parent else [node]
            if sibs.index(node) + 1 != arg:
                return False
    return True


def _descendants(node):
    out = []
    stack = list(reversed(node.elements()))
    while stack:
        n = stack.pop()
        out.append(n)
        stack.extend(reversed(n.elements()))
    return out


def select(node: Node, selector) -> list[Node]:
    """Elements under ``node`` matching ``selector``, in document order."""
    steps = compile_selector(selector) if isinstance(selector, str) else selector
    current = [node]
    for comb, step in steps:
        found, seen = [], set()
        for c in current:
            pool = c.elements() if comb == ">" else _descendants(c)
            matched = [n for n in pool if _matches(n, step)]
            for kind, arg in step[1]:
                if kind in ("eq", "gt"):
                    matched = matched[arg:arg + 1] if kind == "eq" else matched[arg + 1:]
            for n in matched:
                if id(n) not in seen:
                    seen.add(id(n))
                    found.append(n)
        current = found
    return current


def anchors(html: str):
    """``href`` values of ``a`` elements in document order, script, style
    and comment content excluded, character references decoded."""
    out = []

    class _A(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a":
                for k, v in attrs:
                    if k == "href" and v is not None:
                        out.append(v)
                        break

        handle_startendtag = handle_starttag

    p = _A(convert_charrefs=True)
    p.feed(html or "")
    p.close()
    return out
