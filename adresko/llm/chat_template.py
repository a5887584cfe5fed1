"""Chat templates in a small sandboxed language, compiled to Python closures.

A template is text with tags::

    {% for turn in turns %}### {{ turn.role | title }}: {% generation %}{{ turn.text }}{% endgeneration %} </turn>{% endfor %}

``{{ ... }}`` prints a value, ``{% if %}``/``{% else %}``/``{% endif %}`` and ``{% for %}``/
``{% endfor %}`` control the flow, and what a ``{% generation %}`` block prints is marked
as text to train on. Expressions know strings, the loop variable's fields, ``==``, ``!=``,
``+`` and the filters below, and nothing else: no calls, attributes or globals of Python.
The template is parsed to a tree once, expressions without variables are computed while
compiling, neighbouring texts are joined, and each remaining node becomes a closure.

Printed fields are escaped, so that a control string inside a message cannot pass for the
template's own. ``unescape`` restores them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

FILTERS: dict[str, Callable[[str], str]] = {"title": str.title, "upper": str.upper, "lower": str.lower, "trim": str.strip}

_TAGS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKENS = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<name>[A-Za-z_]\w*(?:\.[A-Za-z_]\w*)?)|(?P<op>==|!=|\+|\||\(|\)))""")


class TemplateError(ValueError):
    """The template does not follow the language."""


@dataclass(frozen=True)
class Constant:
    value: str | bool


@dataclass(frozen=True)
class Field:
    variable: str
    name: str


@dataclass(frozen=True)
class Apply:
    """An operator or filter over parsed operands."""

    name: str
    operands: tuple


@dataclass(frozen=True)
class Print:
    value: object


@dataclass(frozen=True)
class Branch:
    test: object
    then: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Loop:
    variable: str
    body: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


_OPERATORS: dict[str, Callable] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: f"{a}{b}", **FILTERS}


def _fold(name: str, *operands: object) -> object:
    """The operation, or its value when all operands are constants."""
    if all(isinstance(o, Constant) for o in operands):
        return Constant(_OPERATORS[name](*(o.value for o in operands)))
    return Apply(name, operands)


class _Expression:
    """Recursive descent over one expression: comparison of sums of filtered terms."""

    def __init__(self, source: str, variables: tuple[str, ...]) -> None:
        self.tokens, self.variables, at = [], variables, 0
        source = source.strip()
        while at < len(source):
            if not (m := _TOKENS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.at = 0

    def take(self, *ops: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][1] in ops and self.tokens[self.at][0] == "op":
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def whole(self) -> object:
        value = self.comparison()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return value

    def comparison(self) -> object:
        left = self.total()
        op = self.take("==", "!=")
        return _fold(op, left, self.total()) if op else left

    def total(self) -> object:
        left = self.filtered()
        while self.take("+"):
            left = _fold("+", left, self.filtered())
        return left

    def filtered(self) -> object:
        value = self.term()
        while self.take("|"):
            _, name = self.tokens[self.at] if self.at < len(self.tokens) else ("", "nothing")
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name!r}")
            self.at += 1
            value = _fold(name, value)
        return value

    def term(self) -> object:
        if self.take("("):
            value = self.comparison()
            if not self.take(")"):
                raise TemplateError("a bracket is not closed")
            return value
        kind, text = self.tokens[self.at] if self.at < len(self.tokens) else ("", "")
        self.at += 1
        if kind == "string":
            return Constant(text[1:-1])
        variable, _, name = text.partition(".")
        if kind != "name" or not name or variable not in self.variables:
            raise TemplateError(f"{text!r} is not a field of a loop variable")
        return Field(variable, name)


def parse(template: str) -> tuple:
    """The template's syntax tree; raises TemplateError for anything outside the language."""
    pieces = iter(_TAGS.split(template))

    def block(variables: tuple[str, ...], *ends: str) -> tuple[tuple, str]:
        nodes: list = []
        for piece in pieces:
            if piece.startswith("{{"):
                nodes.append(Print(_Expression(piece[2:-2], variables).whole()))
            elif piece.startswith("{%"):
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return _joined(nodes), word
                if word == "if":
                    test = _Expression(rest, variables).whole()
                    then, end = block(variables, "else", "endif")
                    otherwise = block(variables, "endif")[0] if end == "else" else ()
                    nodes += (then if test.value else otherwise) if isinstance(test, Constant) else [Branch(test, then, otherwise)]
                elif word == "for" and (m := re.fullmatch(r"([A-Za-z_]\w*) in turns", rest.strip())):
                    nodes.append(Loop(m[1], block((*variables, m[1]), "endfor")[0]))
                elif word == "generation":
                    nodes.append(Generation(block(variables, "endgeneration")[0]))
                else:
                    raise TemplateError(f"unknown tag {piece!r}")
            elif piece:
                nodes.append(Print(Constant(piece)))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return _joined(nodes), ""

    return block(())[0]


def _joined(nodes: list) -> tuple:
    """The nodes with neighbouring constant texts made one."""
    out: list = []
    for node in nodes:
        if out and all(isinstance(n, Print) and isinstance(n.value, Constant) for n in (out[-1], node)):
            node = Print(Constant(f"{out.pop().value.value}{node.value.value}"))
        out.append(node)
    return tuple(out)


class Escape:
    """Reversible escaping of control strings (two characters or more, without a backslash).

    The first character of every control string found in a text, and every backslash, is
    written as ``\\`` + its code + ``;``. So no control string is left in an escaped text.
    """

    def __init__(self, controls: tuple[str, ...]) -> None:
        if any(len(c) < 2 or "\\" in c for c in controls):
            raise ValueError("a control string has two characters or more and no backslash")
        self.pattern = re.compile("|".join([r"\\", *(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in controls)]))

    def escape(self, text: str) -> str:
        return self.pattern.sub(lambda m: f"\\{ord(m[0]):x};", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"\\([0-9a-f]+);", lambda m: chr(int(m[1], 16)), text)


Scope = dict[str, dict[str, str]]
Render = Callable[[list[dict[str, str]]], tuple[str, list[tuple[int, int]]]]


def compile_template(template: str, escape: Escape) -> Render:
    """A function from turns (dicts of strings) to the text and the (start, end) spans to train on."""

    def value(node: object) -> Callable[[Scope], object]:
        if isinstance(node, Constant):
            return lambda scope: node.value
        if isinstance(node, Field):
            return lambda scope: scope[node.variable].get(node.name, "")
        operands, run = [value(o) for o in node.operands], _OPERATORS[node.name]
        return lambda scope: run(*(o(scope) for o in operands))

    def body(nodes: tuple) -> Callable:
        steps = [step(n) for n in nodes]

        def run(turns: list, scope: Scope, out: _Output) -> None:
            for s in steps:
                s(turns, scope, out)

        return run

    def step(node: object) -> Callable:
        if isinstance(node, Print):
            if isinstance(node.value, Constant):
                text = str(node.value.value)
                return lambda turns, scope, out: out.add(text)
            get = value(node.value)
            return lambda turns, scope, out: out.add(escape.escape(str(get(scope))))
        if isinstance(node, Branch):
            test, then, otherwise = value(node.test), body(node.then), body(node.otherwise)
            return lambda turns, scope, out: (then if test(scope) else otherwise)(turns, scope, out)
        inner = body(node.body)
        if isinstance(node, Loop):

            def loop(turns: list, scope: Scope, out: _Output) -> None:
                for turn in turns:
                    inner(turns, {**scope, node.variable: turn}, out)

            return loop

        def generation(turns: list, scope: Scope, out: _Output) -> None:
            start = out.length
            inner(turns, scope, out)
            out.spans.append((start, out.length))

        return generation

    root = body(parse(template))

    def render(turns: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        out = _Output()
        root(turns, {}, out)
        return "".join(out.parts), out.spans

    return render


class _Output:
    """The text so far, its length in code points, and the spans to train on."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def read_turns(text: str, begin: str, middle: str, end: str, escape: Escape) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, from the template's own marks."""
    at = 0
    while at < len(text):
        role_end = text.index(middle, at + len(begin))
        turn_end = text.index(end, role_end + len(middle))
        yield escape.unescape(text[at + len(begin) : role_end]), escape.unescape(text[role_end + len(middle) : turn_end])
        at = turn_end + len(end)
