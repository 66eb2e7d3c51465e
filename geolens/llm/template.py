"""A small sandboxed template language, compiled to Python closures.

Templates mix text with `{{ expression }}` and the blocks `{% for x in xs %}`,
`{% if a %}`, `{% elif b %}`, `{% else %}` and `{% generation %}`, each closed by its
`end...`. Text under `generation` is what a model learns to produce. Expressions know
strings, numbers, names, fields (`turn.role`), `loop.first` and `loop.last`, filters
(`x | name`), `==`, `!=`, `+`, `not`, `and` and `or`. There are no calls and no access
to Python objects, so a template can only read the values that it is given.

A template is parsed into a syntax tree of tuples, constant parts are folded, and each
node becomes a generator function that yields (text, is generated) in order. A loop
reads its values one by one, so a conversation never has to be held as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

_PARTS = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.S)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}

Filters = dict[str, Callable[[str], str]]


class TemplateError(ValueError):
    """The template is malformed or uses an unknown name."""


class _Expression:
    """Recursive descent over the tokens of one expression; gives a tree of tuples."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at, source = 0, source.strip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"unexpected {source[at:]!r}")
            kind = found.lastindex
            self.tokens.append((("text", "number", "name", "sign")[kind - 1], found[kind]))
            at = found.end()

    def _next(self, *values: str) -> str | None:
        if self.tokens and self.tokens[0][0] in ("sign", "name") and self.tokens[0][1] in values:
            return self.tokens.pop(0)[1]
        return None

    def whole(self) -> tuple:
        tree = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def _either(self) -> tuple:
        left = self._both()
        while self._next("or"):
            left = ("or", left, self._both())
        return left

    def _both(self) -> tuple:
        left = self._negated()
        while self._next("and"):
            left = ("and", left, self._negated())
        return left

    def _negated(self) -> tuple:
        return ("not", self._negated()) if self._next("not") else self._compared()

    def _compared(self) -> tuple:
        left = self._sum()
        sign = self._next("==", "!=")
        return (sign, left, self._sum()) if sign else left

    def _sum(self) -> tuple:
        left = self._filtered()
        while self._next("+"):
            left = ("+", left, self._filtered())
        return left

    def _filtered(self) -> tuple:
        value = self._value()
        while self._next("|"):
            value = ("filter", self._name(), value)
        return value

    def _name(self) -> str:
        if not self.tokens or self.tokens[0][0] != "name":
            raise TemplateError("a name is missing")
        return self.tokens.pop(0)[1]

    def _value(self) -> tuple:
        if self._next("("):
            inner = self._either()
            if not self._next(")"):
                raise TemplateError("a bracket is not closed")
            return inner
        if not self.tokens:
            raise TemplateError("a value is missing")
        kind, word = self.tokens.pop(0)
        if kind == "text":
            return ("constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), word[1:-1], flags=re.S))
        if kind == "number":
            return ("constant", int(word))
        if kind == "sign":
            raise TemplateError(f"unexpected {word!r}")
        value: tuple = ("name", word)
        while self._next("."):
            value = ("field", value, self._name())
        return value


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    parts = [p for p in _PARTS.split(source) if p]

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while parts:
            part = parts.pop(0)
            if part.startswith("{{"):
                nodes.append(("print", _Expression(part[2:-2]).whole()))
            elif part.startswith("{%"):
                word, _, rest = part[2:-2].strip().partition(" ")
                if word in ends:
                    return ("all", *nodes), f"{word} {rest}"
                nodes.append(statement(word, rest))
            else:
                nodes.append(("print", ("constant", part)))
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return ("all", *nodes), ""

    def statement(word: str, rest: str) -> tuple:
        if word == "for":
            found = re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.S)
            if not found:
                raise TemplateError(f"malformed loop: {rest!r}")
            return ("for", found[1], _Expression(found[2]).whole(), block("endfor")[0])
        if word == "generation":
            return ("generation", block("endgeneration")[0])
        if word in ("if", "elif"):
            body, end = block("elif", "else", "endif")
            end, _, test = end.partition(" ")
            other = statement("elif", test) if end == "elif" else block("endif")[0] if end == "else" else ("all",)
            return ("if", _Expression(rest).whole(), body, other)
        raise TemplateError(f"unknown block {word!r}")

    return block()[0]


_BINARY: dict[str, Callable] = {"==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else f"{a}{b}"}


def fold(tree: tuple, filters: Filters) -> tuple:
    """The tree with constant expressions computed, decided branches removed and neighbouring texts joined."""
    kind, *rest = tree
    if kind in ("constant", "name"):
        return tree
    if kind == "filter" and rest[0] not in filters:
        raise TemplateError(f"unknown filter {rest[0]!r}")
    parts = [fold(x, filters) if isinstance(x, tuple) else x for x in rest]
    trees = [x for x in parts if isinstance(x, tuple)]
    if kind in ("==", "!=", "+", "not", "and", "or", "filter") and all(x[0] == "constant" for x in trees):
        return ("constant", expression((kind, *parts), filters)({}))
    if kind == "if" and parts[0][0] == "constant":
        return parts[1] if parts[0][1] else parts[2]
    if kind == "all":
        nodes: list[tuple] = []
        for node in (y for x in parts for y in (x[1:] if x[0] == "all" else (x,))):
            if nodes and all(x[0] == "print" and x[1][0] == "constant" for x in (nodes[-1], node)):
                nodes[-1] = ("print", ("constant", f"{nodes[-1][1][1]}{node[1][1]}"))
            else:
                nodes.append(node)
        return nodes[0] if len(nodes) == 1 else ("all", *nodes)
    return (kind, *parts)


def expression(tree: tuple, filters: Filters) -> Callable[[dict], object]:
    """A closure that computes an expression from the names in scope."""
    kind, *rest = tree
    if kind == "constant":
        return lambda scope: rest[0]
    if kind == "name":

        def name(scope: dict) -> object:
            if rest[0] not in scope:
                raise TemplateError(f"unknown name {rest[0]!r}")
            return scope[rest[0]]

        return name
    if kind == "filter":
        inner, apply = expression(rest[1], filters), filters[rest[0]]
        return lambda scope: apply(str(inner(scope)))
    left = expression(rest[0], filters)
    if kind == "field":

        def field(scope: dict) -> object:
            value = left(scope)
            if not isinstance(value, dict) or rest[1] not in value:
                raise TemplateError(f"unknown field {rest[1]!r}")
            return value[rest[1]]

        return field
    if kind == "not":
        return lambda scope: not left(scope)
    right = expression(rest[1], filters)
    if kind == "and":
        return lambda scope: left(scope) and right(scope)
    if kind == "or":
        return lambda scope: left(scope) or right(scope)
    return lambda scope, join=_BINARY[kind]: join(left(scope), right(scope))


Piece = tuple[str, bool | None]

#: Comes between two rounds of a loop, so that a reader can cut the text there; it is neither generated nor not.
BREAK: Piece = ("", None)


def renderer(tree: tuple, filters: Filters, generated: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """A closure that yields the pieces of text of a node in order."""
    kind, *rest = tree
    if kind == "print":
        value = expression(rest[0], filters)

        def write(scope: dict) -> Iterator[Piece]:
            yield str(value(scope)), generated

        return write
    if kind == "generation":
        return renderer(rest[0], filters, True)
    if kind == "all":
        nodes = [renderer(x, filters, generated) for x in rest]

        def every(scope: dict) -> Iterator[Piece]:
            for node in nodes:
                yield from node(scope)

        return every
    if kind == "if":
        test, yes, no = expression(rest[0], filters), renderer(rest[1], filters, generated), renderer(rest[2], filters, generated)
        return lambda scope: yes(scope) if test(scope) else no(scope)
    name, values, body = rest[0], expression(rest[1], filters), renderer(rest[2], filters, generated)

    def repeat(scope: dict) -> Iterator[Piece]:
        end, first = object(), True
        rows = iter(values(scope))
        row = next(rows, end)
        while row is not end:
            after = next(rows, end)
            if not first:
                yield BREAK
            yield from body({**scope, name: row, "loop": {"first": first, "last": after is end}})
            row, first = after, False

    return repeat


def compile_template(source: str, filters: Filters) -> Callable[[dict], Iterator[Piece]]:
    """The template as a function from names to pieces of text, each with whether it is generated."""
    return renderer(fold(parse(source), filters), filters)
