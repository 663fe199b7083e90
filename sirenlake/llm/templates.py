"""A small sandboxed template language, compiled to Python closures.

    {{ expression }}                                 outputs a value
    {% for name in expression %} ... {% endfor %}    sets loop.first, loop.last and loop.index
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% set name = expression %}                      scoped to the rest of the enclosing block
    {% generation %} ... {% endgeneration %}         marks the output a model is trained to generate

A minus sign, as in `{%-` or `-}}`, strips whitespace on that side of a tag. Expressions use Python
syntax, restricted to literals, names, `.field`, `[index]`, comparisons, `+`, `-`, `%`, `and`, `or`,
`not`, conditionals and calls to supplied functions. Nothing is passed to `eval`, and `.field` is a
mapping lookup rather than attribute access, so a template can only access the values passed to it.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

Scope = Mapping[str, Any]
Evaluator = Callable[[Scope], Any]

_TAG_PATTERN = re.compile(
    r"(?:\s*\{([{%])-|\{([{%]))(.*?)(?:-[}%]\}\s*|[}%]\})", re.DOTALL
)
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.USub: operator.neg,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


@dataclass(frozen=True)
class OutputNode:
    """Literal text or `{{ value }}`."""

    value: ast.expr


@dataclass(frozen=True)
class IfNode:
    """An `if` block. An `elif` is represented as a nested `IfNode` in `otherwise`."""

    test: ast.expr
    body: list["Node"]
    otherwise: list["Node"]


@dataclass(frozen=True)
class ForNode:
    """A `for` loop."""

    name: str
    items: ast.expr
    body: list["Node"]


@dataclass(frozen=True)
class SetNode:
    """A `set` assignment, whose body is the rest of the enclosing block."""

    name: str
    value: ast.expr
    body: list["Node"]


@dataclass(frozen=True)
class GenerationNode:
    """A block whose output is included in the loss mask."""

    body: list["Node"]


Node = OutputNode | IfNode | ForNode | SetNode | GenerationNode


@dataclass
class RenderResult:
    """Rendered output, with the `(start, end)` code point offsets of each generation block."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generations: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        """The full rendered text."""
        return "".join(self.parts)


ChunkRenderer = Callable[[Sequence, int, int], RenderResult]


def compile_template(
    source: str, variables: set[str], constants: Scope
) -> Callable[[Scope], RenderResult]:
    """Compile a template into a render function that takes values for `variables`.

    `constants` holds values and pure functions known at compile time. Expressions that depend only
    on them are evaluated once, during compilation. Raises `TemplateError` for undefined names or
    malformed source.
    """
    render_body = _compile_block(fold_constants(parse(source), constants), variables)

    def render(scope: Scope) -> RenderResult:
        render_body(scope, output := RenderResult())
        return output

    return render


def compile_chunked_template(
    source: str, variable: str, constants: Scope
) -> ChunkRenderer | None:
    """Compile a template into a function that renders one chunk of the list `variable`.

    The function takes the chunk's items, its offset and the total item count. Concatenating the
    outputs of consecutive chunks gives the output for the full list. Returns None unless the
    template's only use of the list is a single top-level loop.
    """
    nodes = fold_constants(parse(source), constants)
    _compile_block(nodes, {variable})
    for loop_position, node in enumerate(nodes):
        match node:
            case ForNode(name, ast.Name(iterable_name)) if iterable_name == variable:
                break
    else:
        return None
    try:
        render_prefix = _compile_block(nodes[:loop_position], set())
        render_suffix = _compile_block(nodes[loop_position + 1 :], set())
        render_body = _compile_block(node.body, {name, "loop"})
    except TemplateError:
        # The full template compiled, so the undefined name must be another reference to the list.
        return None

    def render(items: Sequence, offset: int, total: int) -> RenderResult:
        output = RenderResult()
        if offset == 0:
            render_prefix({}, output)
        for index, item in enumerate(items, start=offset + 1):
            render_body({name: item, "loop": _loop_state(index, total)}, output)
        if offset + len(items) == total:
            render_suffix({}, output)
        return output

    return render


def parse(source: str) -> list[Node]:
    """Parse a template into a syntax tree."""
    return _parse_until(_tokenize(source), "")[0]


def fold_constants(nodes: list[Node], known: Scope) -> list[Node]:
    """Inline `known` values, fold constant expressions, drop dead branches and merge literals."""
    folded: list[Node] = []
    for node in (
        folded_node for node in nodes for folded_node in _fold_node(node, known)
    ):
        match folded[-1:], node:
            case [OutputNode(ast.Constant(previous))], OutputNode(
                ast.Constant(current)
            ):
                folded[-1] = OutputNode(
                    ast.Constant(_as_text(previous) + _as_text(current))
                )
            case _:
                folded.append(node)
    return folded


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield `(keyword, rest)` for each text segment and tag. An empty keyword marks the end."""
    position = 0
    for tag in (*_TAG_PATTERN.finditer(source), None):
        text = source[position : tag.start() if tag else None]
        if "{{" in text or "{%" in text:
            raise TemplateError(f"A tag is not closed in {text!r}")
        if text:
            yield "{{", repr(text)
        if tag:
            position, content = tag.end(), tag[3].strip()
            keyword, *rest = content.split(maxsplit=1) or ["{%"]
            yield (
                ("{{", content) if "{" in tag.group(1, 2) else (keyword, "".join(rest))
            )
    yield "", ""


def _parse_until(
    tokens: Iterator[tuple[str, str]], *end_keywords: str
) -> tuple[list[Node], str, str]:
    nodes: list[Node] = []
    while True:
        keyword, rest = next(tokens)
        if keyword in end_keywords:
            return nodes, keyword, rest
        if keyword == "{{":
            nodes.append(OutputNode(_parse_expression(rest)))
        elif keyword == "if":
            nodes.append(_parse_if(tokens, rest))
        elif keyword == "generation":
            nodes.append(GenerationNode(_parse_until(tokens, "endgeneration")[0]))
        elif keyword == "for" and (
            header := re.fullmatch(r"(\w+)\s+in\s(.+)", rest, re.DOTALL)
        ):
            nodes.append(
                ForNode(
                    header[1],
                    _parse_expression(header[2]),
                    _parse_until(tokens, "endfor")[0],
                )
            )
        elif keyword == "set" and (
            header := re.fullmatch(r"(\w+)\s*=(.+)", rest, re.DOTALL)
        ):
            body, keyword, rest = _parse_until(tokens, *end_keywords)
            return (
                [*nodes, SetNode(header[1], _parse_expression(header[2]), body)],
                keyword,
                rest,
            )
        else:
            raise TemplateError(
                f"Unexpected {keyword} {rest}"
                if keyword
                else f"Missing {end_keywords[-1]}"
            )


def _parse_if(tokens: Iterator[tuple[str, str]], test: str) -> IfNode:
    body, keyword, rest = _parse_until(tokens, "elif", "else", "endif")
    if keyword == "elif":
        return IfNode(_parse_expression(test), body, [_parse_if(tokens, rest)])
    else_body = _parse_until(tokens, "endif")[0] if keyword == "else" else []
    return IfNode(_parse_expression(test), body, else_body)


def _parse_expression(source: str) -> ast.expr:
    try:
        return ast.parse(f"({source})", mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"Not an expression: {source}") from error


class _ConstantFolder(ast.NodeTransformer):
    def __init__(self, known: Scope) -> None:
        self._known = known

    def visit(self, node: ast.AST) -> ast.AST:
        match node := self.generic_visit(node):
            case ast.Name(name) if name in self._known:
                return ast.Constant(self._known[name])
            case ast.IfExp(ast.Constant(test), body, else_body):
                return body if test else else_body
            case ast.expr() if not any(
                isinstance(child, ast.Name) for child in ast.walk(node)
            ):
                return ast.Constant(_compile_expression(node, set())({}))
        return node


def _fold_node(node: Node, known: Scope) -> list[Node]:
    fold_expression = _ConstantFolder(known).visit

    def exclude_constant(name: str) -> Scope:
        return {key: value for key, value in known.items() if key != name}

    match node:
        case OutputNode(value):
            return [OutputNode(fold_expression(value))]
        case GenerationNode(body):
            return [GenerationNode(fold_constants(body, known))]
        case ForNode(name, items, body):
            return [
                ForNode(
                    name,
                    fold_expression(items),
                    fold_constants(body, exclude_constant(name)),
                )
            ]
        case SetNode(name, value, body):
            if isinstance(value := fold_expression(value), ast.Constant):
                return fold_constants(body, {**known, name: value.value})
            return [SetNode(name, value, fold_constants(body, exclude_constant(name)))]
        case IfNode(test, body, else_body):
            if isinstance(test := fold_expression(test), ast.Constant):
                return fold_constants(body if test.value else else_body, known)
            return [
                IfNode(
                    test, fold_constants(body, known), fold_constants(else_body, known)
                )
            ]


def _compile_expression(node: ast.expr, names: set[str]) -> Evaluator:
    """Compile an expression into a closure. Only the node types allowlisted here can run."""

    def compile_call(function: Callable[..., Any], *operands: ast.expr) -> Evaluator:
        evaluators = [_compile_expression(operand, names) for operand in operands]
        return lambda scope: function(*[evaluate(scope) for evaluate in evaluators])

    match node:
        case ast.Constant(constant):
            return lambda scope: constant
        case ast.Name(name) if name in names:
            return operator.itemgetter(name)
        case ast.Attribute(container, name):
            return compile_call(operator.itemgetter(name), container)
        case ast.Subscript(container, index):
            return compile_call(operator.getitem, container, index)
        case ast.List(items) | ast.Tuple(items):
            return compile_call(lambda *values: values, *items)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], operand)
        case ast.BinOp(left, op, right) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], left, right)
        case ast.Compare(left, [op], [right]) if type(op) in _OPERATORS:
            return compile_call(_OPERATORS[type(op)], left, right)
        case ast.Call(ast.Constant(function), arguments, []) if callable(function):
            return compile_call(function, *arguments)
        case ast.BoolOp(op, [first, *rest]):
            eval_left = _compile_expression(first, names)
            eval_right = _compile_expression(
                ast.BoolOp(op, rest) if rest[1:] else rest[0], names
            )
            if isinstance(op, ast.And):
                return lambda scope: eval_left(scope) and eval_right(scope)
            return lambda scope: eval_left(scope) or eval_right(scope)
        case ast.IfExp():
            eval_test, eval_left, eval_right = (
                _compile_expression(child, names)
                for child in (node.test, node.body, node.orelse)
            )
            return lambda scope: (
                eval_left(scope) if eval_test(scope) else eval_right(scope)
            )
    raise TemplateError(f"Unknown or not allowed in a template: {ast.unparse(node)}")


NodeRenderer = Callable[[Scope, RenderResult], None]


def _compile_block(nodes: list[Node], names: set[str]) -> NodeRenderer:
    renderers = [_compile_node(node, names) for node in nodes]

    def render_block(scope: Scope, output: RenderResult) -> None:
        for render in renderers:
            render(scope, output)

    return renderers[0] if len(renderers) == 1 else render_block


def _compile_node(node: Node, names: set[str]) -> NodeRenderer:
    """Compile a node into a closure that renders it."""
    match node:
        case OutputNode():
            eval_value = _compile_expression(node.value, names)

            def render(scope: Scope, output: RenderResult) -> None:
                output.parts.append(text := _as_text(eval_value(scope)))
                output.length += len(text)

        case IfNode():
            eval_test, render_body = _compile_expression(
                node.test, names
            ), _compile_block(node.body, names)
            render_else = _compile_block(node.otherwise, names)

            def render(scope: Scope, output: RenderResult) -> None:
                (render_body if eval_test(scope) else render_else)(scope, output)

        case SetNode(name):
            eval_value, render_body = _compile_expression(
                node.value, names
            ), _compile_block(node.body, names | {name})

            def render(scope: Scope, output: RenderResult) -> None:
                render_body({**scope, name: eval_value(scope)}, output)

        case ForNode(name):
            eval_value, render_body = _compile_expression(
                node.items, names
            ), _compile_block(node.body, names | {name, "loop"})

            def render(scope: Scope, output: RenderResult) -> None:
                for index, item in enumerate(items := eval_value(scope), start=1):
                    render_body(
                        {**scope, name: item, "loop": _loop_state(index, len(items))},
                        output,
                    )

        case GenerationNode():
            render_body = _compile_block(node.body, names)

            def render(scope: Scope, output: RenderResult) -> None:
                start = output.length
                render_body(scope, output)
                output.generations.append((start, output.length))

    return render


def _loop_state(index: int, total: int) -> Scope:
    return {"index": index, "first": index == 1, "last": index == total}


def _as_text(value: Any) -> str:
    return "" if value is None else str(value)
