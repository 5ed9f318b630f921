"""A small template language for chats, compiled to Python functions.

::

    {% for turn in turns %}<|{{ turn.role | escape }}|>
    {% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}
    {% else %}{{ turn.text | escape }}{% endif %}<|end|>{% endfor %}

Statements: ``for ... in``, ``if``/``elif``/``else``, and ``generation``, which marks what a
model should learn to write.  Expressions: names, ``.fields``, strings, whole numbers,
``true``, ``false``, ``none``, ``==``, ``!=``, ``+``, ``not``, ``and``, ``or``, parentheses,
and the filters ``escape``, ``trim``, ``lower`` and ``upper``.  Inside a loop ``loop.first``,
``loop.last`` and ``loop.index`` are known.  A field is a key of a dictionary, never a Python
attribute, and nothing can be called: a template from elsewhere can do no more than print.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

_TAGS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|()+]))")
_CONSTANTS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}


class TemplateError(ValueError):
    """A template that can't be read, or a name that isn't there."""


class Text(NamedTuple):
    value: str


class Show(NamedTuple):
    value: tuple


class Loop(NamedTuple):
    name: str
    items: tuple
    body: list


class Choice(NamedTuple):
    cases: list  # (condition, body)


class Generation(NamedTuple):
    body: list


def escaper(controls: list[str]) -> tuple[Callable[[str], str], Callable[[str], str]]:
    """Functions that keep control strings out of a text, and bring the text back.

    Backslashes double, and one is put behind the first character of every control string.
    """
    if any(len(x) < 2 or "\\" in x for x in controls):
        raise TemplateError("control strings need two characters or more, and no backslash")
    begin = re.compile(f"(?={'|'.join(map(re.escape, controls))})(.)", re.S)
    back = re.compile(r"\\(.)", re.S)
    return (lambda text: begin.sub(r"\1\\", text.replace("\\", "\\\\"))), (lambda text: back.sub(r"\1", text))


def _expression(source: str) -> tuple:
    """Syntax tree of an expression: ``(kind, ...)``."""
    tokens, at = [], 0
    source = source.strip()
    while at < len(source):
        found = _TOKENS.match(source, at)
        if not found:
            raise TemplateError(f"can't read {source[at:]!r}")
        tokens.append(found.groups())
        at = found.end()
    tokens.append((None, None, None, None))
    place = 0

    def take(*wanted: str) -> str | None:
        nonlocal place
        word = tokens[place][2] or tokens[place][3]
        if word in wanted:
            place += 1
            return word
        return None

    def either() -> tuple:
        left = both()
        while take("or"):
            left = ("or", left, both())
        return left

    def both() -> tuple:
        left = negated()
        while take("and"):
            left = ("and", left, negated())
        return left

    def negated() -> tuple:
        return ("not", negated()) if take("not") else compared()

    def compared() -> tuple:
        left = added()
        while sign := take("==", "!="):
            left = (sign, left, added())
        return left

    def added() -> tuple:
        left = filtered()
        while take("+"):
            left = ("+", left, filtered())
        return left

    def filtered() -> tuple:
        left = single()
        while sign := take(".", "|"):
            name = tokens[place][2]
            if name is None:
                raise TemplateError(f"a name must follow {sign!r} in {source!r}")
            take(name)
            left = ("field" if sign == "." else "filter", left, name)
        return left

    def single() -> tuple:
        nonlocal place
        text, number, name, _ = tokens[place]
        if take("("):
            inner = either()
            if not take(")"):
                raise TemplateError(f"a bracket stays open in {source!r}")
            return inner
        if text is None and number is None and name is None:
            raise TemplateError(f"a value is missing in {source!r}")
        place += 1
        if text is not None:
            return "constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S)
        if number is not None:
            return "constant", int(number)
        return ("constant", _CONSTANTS[name]) if name in _CONSTANTS else ("name", name)

    tree = either()
    if place != len(tokens) - 1:
        raise TemplateError(f"can't read the end of {source!r}")
    return tree


def parse(template: str) -> list:
    """Syntax tree of a template."""
    parts, at = [], 0
    for tag in _TAGS.finditer(template):
        parts += [("text", template[at : tag.start()]), ("show", tag[1]) if tag[1] is not None else ("do", tag[2].strip())]
        at = tag.end()
    parts.append(("text", template[at:]))
    parts.reverse()

    def body(*ends: str) -> tuple[list, str]:
        found = []
        while parts:
            kind, value = parts.pop()
            if kind == "text":
                found.append(Text(value))
            elif kind == "show":
                found.append(Show(_expression(value)))
            else:
                word, _, rest = value.partition(" ")
                if word in ends:
                    return found, value
                if word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip(), re.S)):
                    found.append(Loop(loop[1], _expression(loop[2]), body("endfor")[0]))
                elif word == "if":
                    cases, condition = [], rest
                    while True:
                        inner, end = body("elif", "else", "endif")
                        cases.append((_expression(condition), inner))
                        word, _, condition = end.partition(" ")
                        if word == "else":
                            cases.append((("constant", True), body("endif")[0]))
                        if word != "elif":
                            break
                    found.append(Choice(cases))
                elif word == "generation":
                    found.append(Generation(body("endgeneration")[0]))
                else:
                    raise TemplateError(f"can't read {{% {value} %}}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return found, ""

    return body()[0]


def _value(tree: tuple, filters: dict[str, Callable]) -> tuple[bool, Callable]:
    """Whether an expression is constant, and the function of the names that gives its value."""
    kind, rest = tree[0], tree[1:]
    if kind == "constant":
        return True, lambda names, value=rest[0]: value
    if kind == "name":
        def named(names: dict, name: str = rest[0]):
            if name not in names:
                raise TemplateError(f"{name} isn't known")
            return names[name]

        return False, named
    fixed, left = _value(rest[0], filters)
    if kind == "field":
        def work(names):
            holder = left(names)
            if not isinstance(holder, dict) or rest[1] not in holder:
                raise TemplateError(f"there is no field {rest[1]}")
            return holder[rest[1]]
    elif kind == "filter":
        if rest[1] not in filters:
            raise TemplateError(f"there is no filter {rest[1]}")
        change = filters[rest[1]]
        work = lambda names: change(_shown(left(names)))
    elif kind == "not":
        work = lambda names: not left(names)
    else:
        also, right = _value(rest[1], filters)
        fixed = fixed and also
        work = {
            "==": lambda names: left(names) == right(names), "!=": lambda names: left(names) != right(names),
            "and": lambda names: left(names) and right(names), "or": lambda names: left(names) or right(names),
            "+": lambda names: left(names) + right(names) if isinstance(left(names), int) and isinstance(right(names), int) else _shown(left(names)) + _shown(right(names)),
        }[kind]
    if fixed:  # fold
        result = work({})
        return True, lambda names: result
    return False, work


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def _fold(tree: list, filters: dict[str, Callable]) -> list:
    """Print constants now, choose constant branches, and join neighbouring texts."""
    out: list = []
    for node in tree:
        if isinstance(node, Show):
            fixed, value = _value(node.value, filters)
            node = Text(_shown(value({}))) if fixed else node
        elif isinstance(node, Choice):
            cases = []
            for condition, inner in node.cases:
                fixed, value = _value(condition, filters)
                if fixed and not value({}):
                    continue
                cases.append((condition, _fold(inner, filters)))
                if fixed:
                    break
            if not cases:
                continue
            if cases[0][0][0] == "constant":
                out += cases[0][1]
                continue
            node = Choice(cases)
        elif isinstance(node, Loop):
            node = node._replace(body=_fold(node.body, filters))
        elif isinstance(node, Generation):
            node = Generation(_fold(node.body, filters))
        if isinstance(node, Text) and out and isinstance(out[-1], Text):
            out[-1] = Text(out[-1].value + node.value)
        elif node != Text(""):
            out.append(node)
    return out


class Page:
    """What has been printed: pieces, their length, and the spans to learn."""

    def __init__(self):
        self.pieces, self.length, self.spans = [], 0, []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def compile_template(template: str, controls: list[str]) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that gives the text and its generation spans."""
    filters = {"escape": escaper(controls)[0], "trim": str.strip, "lower": str.lower, "upper": str.upper}

    def block(tree: list) -> Callable[[dict, Page], None]:
        steps = [step(node) for node in tree]

        def run(names: dict, page: Page) -> None:
            for each in steps:
                each(names, page)

        return run

    def step(node) -> Callable[[dict, Page], None]:
        if isinstance(node, Text):
            return lambda names, page: page.add(node.value)
        if isinstance(node, Show):
            value = _value(node.value, filters)[1]
            return lambda names, page: page.add(_shown(value(names)))
        if isinstance(node, Choice):
            cases = [(_value(condition, filters)[1], block(inner)) for condition, inner in node.cases]

            def choose(names: dict, page: Page) -> None:
                for condition, inner in cases:
                    if condition(names):
                        return inner(names, page)

            return choose
        inner = block(node.body)
        if isinstance(node, Generation):
            def mark(names: dict, page: Page) -> None:
                start = page.length
                inner(names, page)
                page.spans.append((start, page.length))

            return mark
        items = _value(node.items, filters)[1]

        def repeat(names: dict, page: Page) -> None:
            found = items(names)
            if not isinstance(found, list):
                raise TemplateError("a loop needs a list")
            for i, item in enumerate(found):
                inner({**names, node.name: item, "loop": {"index": i + 1, "first": i == 0, "last": i == len(found) - 1}}, page)

        return repeat

    run = block(_fold(parse(template), filters))

    def render(names: dict) -> tuple[str, list[tuple[int, int]]]:
        page = Page()
        run(names, page)
        return "".join(page.pieces), page.spans

    return render
