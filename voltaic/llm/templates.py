"""A small sandboxed template language, compiled to Python closures.

``{{ value }}`` writes a value, ``{% for x in xs %}``, ``{% if %}``, ``{% elif %}``
and ``{% else %}`` control what is written, and text inside ``{% generation %}``
is marked as generated.  Values are literals, names, ``a.b`` and ``a["b"]`` on
dictionaries, ``==``, ``!=``, ``+``, ``and``, ``or``, ``not``, and filters after ``|``.
Nothing else can be reached: no attributes, calls or imports.

A source becomes a syntax tree of tuples, constant parts of the tree are worked
out once, and each node becomes a generator function, so a template can write
a sequence of any length piece by piece.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Callable, Iterable, Iterator

Piece = tuple[str, bool]
TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|(\d+)|([A-Za-z_]\w*)|(==|!=|[.\[\]()|+]))""")
WORDS = {"true": True, "false": False, "none": None}
TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)


class TemplateError(ValueError):
    """The template's source is not in the language."""


class Expression:
    """Reads one expression into a tree; the lowest-binding operator first."""

    def __init__(self, source: str):
        self.tokens: list[tuple[str, str]] = []
        at = 0
        while source[at:].strip():
            match = TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:].strip()!r}")
            kind = ("text", "number", "name", "sign")[match.lastindex - 1]
            self.tokens.append((kind, match[match.lastindex]))
            at = match.end()
        self.at = 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] in ("name", "sign") and self.tokens[self.at][1] in wanted:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def need(self, sign: str) -> None:
        if not self.take(sign):
            raise TemplateError(f"expected {sign!r}")

    def name(self) -> str:
        if self.at == len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("expected a name")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def whole(self) -> tuple:
        tree = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return tree

    def chain(self, part: Callable[[], tuple], *signs: str) -> tuple:
        tree = part()
        while sign := self.take(*signs):
            tree = (sign, tree, part())
        return tree

    def either(self) -> tuple:
        return self.chain(lambda: self.chain(self.negated, "and"), "or")

    def negated(self) -> tuple:
        return ("not", self.negated()) if self.take("not") else self.chain(lambda: self.chain(self.value, "+"), "==", "!=")

    def value(self) -> tuple:
        if self.take("("):
            tree = self.either()
            self.need(")")
        elif self.at < len(self.tokens) and self.tokens[self.at][0] in ("text", "number"):
            tree = ("constant", ast.literal_eval(self.tokens[self.at][1]))
            self.at += 1
        else:
            name = self.name()
            tree = ("constant", WORDS[name]) if name in WORDS else ("name", name)
        while sign := self.take(".", "[", "|"):
            if sign == "[":
                tree = ("item", tree, self.either())
                self.need("]")
            else:
                tree = ("item", tree, ("constant", self.name())) if sign == "." else ("filter", tree, self.name())
        return tree


def parse(source: str) -> tuple:
    """The template's syntax tree."""
    parts: list[tuple[str, str]] = []
    at = 0
    for tag in TAG.finditer(source):
        parts += [("text", source[at : tag.start()]), ("write", tag[1]) if tag[1] is not None else ("do", tag[2].strip())]
        at = tag.end()
    parts.append(("text", source[at:]))
    position = 0

    def block(*ends: str) -> tuple[tuple, str]:
        """Nodes up to one of the given tags, and that tag."""
        nonlocal position
        nodes = []
        while position < len(parts):
            kind, body = parts[position]
            position += 1
            word, _, rest = body.partition(" ") if kind == "do" else ("", "", "")
            if kind == "text":
                nodes.append(("constant", body))
            elif kind == "write":
                nodes.append(Expression(body).whole())
            elif word in ends:
                return ("block", *nodes), body
            elif word == "for" and (loop := re.fullmatch(r"([A-Za-z_]\w*) in (.+)", rest, re.S)):
                nodes.append(("for", loop[1], Expression(loop[2]).whole(), block("endfor")[0]))
            elif word == "if":
                nodes.append(branch(rest))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return ("block", *nodes), ""

    def branch(condition: str) -> tuple:
        then, end = block("elif", "else", "endif")
        other = branch(end[5:]) if end.startswith("elif ") else block("endif")[0] if end == "else" else ("block",)
        return "if", Expression(condition).whole(), then, other

    return block()[0]


def fold(tree: tuple, filters: dict[str, Callable[[str], str]]) -> tuple:
    """The tree with its constant parts worked out and neighbouring texts joined."""
    kind, *parts = tree
    parts = [fold(p, filters) if isinstance(p, tuple) else p for p in parts]
    if kind == "block":
        nodes: list[tuple] = []
        for node in parts:
            for one in node[1:] if node[0] == "block" else [node]:
                if one[0] == "constant" and nodes and nodes[-1][0] == "constant":
                    nodes[-1] = ("constant", written(nodes[-1][1]) + written(one[1]))
                elif one != ("constant", ""):
                    nodes.append(one)
        return ("block", *nodes)
    if kind == "if" and parts[0][0] == "constant":
        return parts[1] if parts[0][1] else parts[2]
    values = [p for p in parts if isinstance(p, tuple)]
    if kind not in ("constant", "name", "for", "if", "generation") and all(v[0] == "constant" for v in values):
        return "constant", evaluator((kind, *parts), filters)({})
    return (kind, *parts)


def written(value: object) -> str:
    return "" if value is None else str(value)


def evaluator(tree: tuple, filters: dict[str, Callable[[str], str]]) -> Callable[[dict], object]:
    """A function from the names' values to the expression's value."""
    kind, *parts = tree
    if kind == "constant":
        return lambda names: parts[0]
    if kind == "name":
        return lambda names: names.get(parts[0])
    one = evaluator(parts[0], filters)
    if kind == "not":
        return lambda names: not one(names)
    if kind == "filter":
        if parts[1] not in filters:
            raise TemplateError(f"no filter {parts[1]!r}")
        change = filters[parts[1]]
        return lambda names: change(written(one(names)))
    other = evaluator(parts[1], filters)
    if kind == "item":
        return lambda names: found.get(other(names)) if isinstance(found := one(names), dict) else None
    return {
        "==": lambda names: one(names) == other(names),
        "!=": lambda names: one(names) != other(names),
        "+": lambda names: written(one(names)) + written(other(names)),
        "and": lambda names: one(names) and other(names),
        "or": lambda names: one(names) or other(names),
    }[kind]


def writer(tree: tuple, filters: dict[str, Callable[[str], str]], marked: bool = False) -> Callable[[dict], Iterator[Piece]]:
    """A generator function that writes the node."""
    kind, *parts = tree
    if kind == "block":
        writers = [writer(p, filters, marked) for p in parts]

        def write_all(names: dict) -> Iterator[Piece]:
            for write in writers:
                yield from write(names)

        return write_all
    if kind == "generation":
        return writer(parts[0], filters, True)
    if kind == "for":
        items, body = evaluator(parts[1], filters), writer(parts[2], filters, marked)

        def write_each(names: dict) -> Iterator[Piece]:
            for item in items(names) or ():
                yield from body({**names, parts[0]: item})

        return write_each
    if kind == "if":
        condition, then, other = evaluator(parts[0], filters), *(writer(p, filters, marked) for p in parts[1:])

        def write_one(names: dict) -> Iterator[Piece]:
            yield from then(names) if condition(names) else other(names)

        return write_one
    value = evaluator(tree, filters)

    def write_value(names: dict) -> Iterator[Piece]:
        yield written(value(names)), marked

    return write_value


def compile_template(source: str, filters: dict[str, Callable[[str], str]] | None = None) -> Callable[..., Iterable[Piece]]:
    """A function of the template's names that yields pieces of text, each with whether it is marked as generated."""
    filters = filters or {}
    write = writer(fold(parse(source), filters), filters)
    return lambda **names: write(names)
